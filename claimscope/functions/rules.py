"""Business classifiers as native column expressions.

Every classifier is an ordered ``CASE`` chain: the first rule that matches
wins. Substring tests are case-sensitive, and a null input never contains
anything, so it falls through to the default. All of them stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _contains_any(col: Column, needles) -> Column:
    """True when ``col`` contains any needle; null input gives false."""
    test = reduce(lambda a, b: a | b, [col.contains(n) for n in needles])
    return F.coalesce(test, F.lit(False))


def _equals_any(col: Column, values) -> Column:
    return F.coalesce(col.isin(list(values)), F.lit(False))


# Vehicle class rules, in order: warranty-level codes for medium duty (MD)
# and cab-over (FCC), then base-model prefixes for the P4 and P3 platforms;
# everything else is heavy duty (HD).
MD_WARRANTY_LEVELS = ("995-006", "995-091", "995-1AT")
FCC_WARRANTY_LEVELS = ("995-011", "995-037")
P4_BASE_MODELS = ("PT126", "PE116")
P3_BASE_MODELS = ("CA125", "CA113")


def vehicle_class(warranty_level: Column, base_model: Column) -> Column:
    """MD, FCC, P4, P3 or HD, first match wins."""
    return (F.when(_contains_any(warranty_level, MD_WARRANTY_LEVELS), F.lit("MD"))
            .when(_contains_any(warranty_level, FCC_WARRANTY_LEVELS), F.lit("FCC"))
            .when(_contains_any(base_model, P4_BASE_MODELS), F.lit("P4"))
            .when(_contains_any(base_model, P3_BASE_MODELS), F.lit("P3"))
            .otherwise(F.lit("HD")))


# Vehicle engine model codes and the engine family each belongs to; any other
# code is its own family.
ENGINE_FAMILIES = {
    "DD15GHG17AT": "DD15",
    "D15E10": "DD15",
    "DD15GHG14TC": "DD15",
    "D13E10": "DD13",
    "DD13GHG17": "DD13",
    "DD13GHG14": "DD13",
    "DD8GHG17": "DD8",
    "DD16GHG17": "DD16",
}


def engine_family(engine_model: Column) -> Column:
    """Exact-match mapping of vehicle engine codes to families; others unchanged."""
    expr = None
    for code, family in ENGINE_FAMILIES.items():
        expr = (F.when(engine_model == code, F.lit(family)) if expr is None
                else expr.when(engine_model == code, F.lit(family)))
    return expr.otherwise(engine_model)


def engine_model_code(product: Column, emission_year: Column) -> Column:
    """Coverage engine code of a planning engine name and emission-year.

    GHG17 years: ``DD15 AT`` -> ``DD15GHG17AT``, ``DD13`` -> ``DD13GHG17``.
    GHG14 years: ``DD13`` -> ``DD13GHG14``. Any other engine in those two
    groups gives the empty string; other years keep the product unchanged.
    A null product or year gives null.
    """
    ghg17 = emission_year.contains("GHG17")
    ghg14 = emission_year.contains("GHG14")
    return (F.when(product.isNull() | emission_year.isNull(), F.lit(None).cast("string"))
            .when(ghg17, F.when(product == "DD15 AT", F.lit("DD15GHG17AT"))
                  .when(product == "DD13", F.lit("DD13GHG17"))
                  .otherwise(F.lit("")))
            .when(ghg14, F.when(product == "DD13", F.lit("DD13GHG14")).otherwise(F.lit("")))
            .otherwise(product))


# Emission groups, tested in this order against an emission-year label or
# engine code.
EMISSION_GROUPS = ("GHG17", "GHG14", "EPA10", "OTHER_EPA", "EPA98", "EPA07")


def emission_group(text: Column) -> Column:
    """First known emission token contained in ``text``, else null."""
    expr = None
    for token in EMISSION_GROUPS:
        test = text.contains(token)
        expr = F.when(test, F.lit(token)) if expr is None else expr.when(test, F.lit(token))
    return expr.otherwise(F.lit(None).cast("string"))


def vocation_category(vocation: Column) -> Column:
    """``STANDARD`` is on-highway; anything else, null included, vocational."""
    return F.when(F.coalesce(vocation == "STANDARD", F.lit(False)), F.lit("ON HIGHWAY")) \
        .otherwise(F.lit("VOCATIONAL"))


def torque_class(torque: Column) -> Column:
    """``H`` is high torque; anything else, null included, low."""
    return F.when(F.coalesce(torque == "H", F.lit(False)), F.lit("HIGH")).otherwise(F.lit("LOW"))


def manually_planned(planning_group: Column) -> Column:
    """0 for extended-warranty groups (name contains ``EW``), else 1."""
    extended = F.coalesce(planning_group.contains("EW"), F.lit(False))
    return F.when(extended, F.lit(0)).otherwise(F.lit(1))


def reference_term(months: Column) -> Column:
    """The priced reference term a sold term is scaled from: 36, 48, 60 or 72."""
    return (F.when(months <= 36, F.lit(36))
            .when(months <= 48, F.lit(48))
            .when(months <= 60, F.lit(60))
            .otherwise(F.lit(72)))


def unit_maturity(months: Column, mis: Column) -> Column:
    """1 when a unit has seen enough of its term to assess its cost, else 0."""
    mature = ((months < 48) & (mis >= 30)) | ((months >= 48) & (mis >= 36))
    return F.when(F.coalesce(mature, F.lit(False)), F.lit(1)).otherwise(F.lit(0))


# Dealer type codes of dealers that are also warranty centers.
WARRANTY_CENTER_TYPE_CODES = ("DWC", "DSDWC")


def dealer_type(dealer_type_code: Column) -> Column:
    """``DWC`` for warranty-center codes, ``Dealer`` otherwise (null included)."""
    return F.when(_equals_any(dealer_type_code, WARRANTY_CENTER_TYPE_CODES), F.lit("DWC")) \
        .otherwise(F.lit("Dealer"))


# Maintenance service rules: which equipment variant prices a service.
# Air-filter codes of the high-capacity and the two-stage safety filters.
HIGH_CAPACITY_AIR_FILTERS = ("014-1B5", "014-1CP", "014-1CR")
SAFETY_AIR_FILTERS = ("014-107", "014-108", "014-109")
AIR_FILTER_SERVICES = ("SPM-080-000", "SPM-092-000")
AIR_DRYER_SERVICE = "SPM-076-000"
DIFFERENTIAL_SERVICE = "SPM-033-000"
ENGINE_SERVICES = ("SPM-B00-000", "SPM-038-000", "SPM-081-000", "SPM-081-001",
                   "SPM-081-002", "SPM-081-003", "SPM-081-004")
TRANSMISSION_SERVICE = "SPM-069-000"
EATON_SERVICE = "SPM-088-000"
ENGINE_FILTER_SERVICE = "SPM-083-000"
STARTER_SERVICE = "STA-B00-000"
ALLISON_FULL_SERVICES = ("SPM-055-000", "SPM-056-000")
ALLISON_FILTER_SERVICE = "SPM-057-000"
ALLISON_3000_FILTER_SERVICE = "SPM-058-000"


def service_item_model(service: Column, engine: Column, transmission: Column,
                       differential: Column, air_dryer: Column, air_filter: Column) -> Column:
    """Equipment variant that prices a maintenance service, first rule wins.

    ``engine`` is the engine family, or the alternate engine model when the
    vehicle has no engine.
    """
    t = transmission
    return (
        F.when(_equals_any(service, AIR_FILTER_SERVICES),
               F.when(_equals_any(air_filter, HIGH_CAPACITY_AIR_FILTERS), F.lit("High Capacity"))
               .when(_equals_any(air_filter, SAFETY_AIR_FILTERS), F.lit("1-stage safety"))
               .otherwise(F.lit("1-stage")))
        .when(service == AIR_DRYER_SERVICE,
              F.when(_contains_any(air_dryer, ["WABCO"]), F.lit("Wabco"))
              .when(_contains_any(air_dryer, ["BW"]), F.lit("Bendix"))
              .otherwise(F.lit("No Air Dryer")))
        .when(service == DIFFERENTIAL_SERVICE,
              F.when(_contains_any(differential, ["TANDEM"]), F.lit("Tandem"))
              .when(_contains_any(differential, ["SINGLE"]), F.lit("Single"))
              .otherwise(F.lit("NA")))
        .when(_equals_any(service, ENGINE_SERVICES), engine)
        .when(service == STARTER_SERVICE,
              F.when(_contains_any(engine, ["DD5"]), F.lit("DD5"))
              .when(_contains_any(engine, ["DD15"]), F.lit("DD15"))
              .otherwise(engine))
        .when(service == TRANSMISSION_SERVICE, F.lit("DT12"))
        .when(service == EATON_SERVICE, F.lit("EATON"))
        .when(service == ENGINE_FILTER_SERVICE, engine)
        .when(_equals_any(service, ALLISON_FULL_SERVICES),
              F.when(_contains_any(t, ["ALLISON 3000"]), F.lit("ALLISON 3000 FULL"))
              .when(_contains_any(t, ["ALLISON 4500"]), F.lit("ALLISON 4000 FULL"))
              .otherwise(F.lit("Wrong Allison Model")))
        .when(service == ALLISON_FILTER_SERVICE,
              F.when(_contains_any(t, ["ALLISON 2500", "ALLISON 2100"]),
                     F.lit("ALLISON 2000 FILTER"))
              .otherwise(F.lit("ALLISON 1000 FILTER")))
        .when(F.coalesce((service == ALLISON_3000_FILTER_SERVICE) & (t == "ALLISON 3000"),
                         F.lit(False)),
              F.lit("ALLISON 3000 FILTER"))
        .when(F.coalesce(t == "ALLISON 4500", F.lit(False)), F.lit("ALLISON 4000 FILTER"))
        .otherwise(F.lit("ALL"))
    )


def contains_none_ci(col: Column, patterns) -> Column:
    """True when ``col`` contains none of ``patterns`` ignoring case; null gives false."""
    upper = F.upper(col)
    test = reduce(lambda a, b: a & b, [~upper.contains(p.upper()) for p in patterns])
    return F.coalesce(test, F.lit(False))


def guarded_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double when the denominator is positive, else 0."""
    return F.when(denominator > 0, numerator.cast("double") / denominator.cast("double")) \
        .otherwise(F.lit(0.0))


def dealer_label(code: Column, name: Column) -> Column:
    """``code_name``; null when either part is null."""
    return F.concat(code, F.lit("_"), name)
