"""Rate-plan accuracy: planned against actual cost per engine cohort and component.

Two branches meet at the end:

* the **plan branch** works on the fixed-size plan tables (failure rates,
  cost per claim, historical component cost, time and mileage factors) and
  yields a planned rate per plan, emission-year, engine, component and sold
  term;
* the **unit branch** works on the growing tables (engine coverages, unit
  forecasts, claim lines): it joins forecasts and actual cost to coverages on
  VIN and aggregates units into cohorts (engine, emission group, in-service
  year and month, term, miles, package, status).

The cohort grid is then joined to the planned rates, missing rates are
filled from neighbouring emission-years, and each rate is split into a paid
and a remaining part by the cohort's forecast shares.

Nothing is collected to the driver, and no join carries a broadcast hint:
a lookup becomes a broadcast only when adaptive execution has measured it
below ``spark.sql.autoBroadcastJoinThreshold`` at runtime, and stays a
shuffle join otherwise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.dates import completed_months, month_year_label, reporting_cutoffs
from ..operators.fill import group_fill
from ..session import run_folder
from ..sources import extracts, sinks
from ..sources.tables import Tables

# Standard run settings: the accuracy cutoff and the first in-service date of
# the coverage population.
DEFAULT_CUTOFF = dt.date(2021, 3, 31)
MIN_IN_SERVICE = dt.date(2014, 1, 1)
# The rating coverage whose time and mileage factors scale every term.
RATING_COVERAGE = "EW4"
# Reference terms a sold term is scaled from: (months, miles).
REFERENCE_TERMS = ((36, 300000), (48, 400000), (60, 500000), (72, 600000))

# The rating segment of a coverage: torque class (HIGH, LOW), vocation
# category (ON HIGHWAY, VOCATIONAL) and deductible. Failure rates are set
# per torque and vocation; rating factors per all three.
SEGMENT_KEY = ("torque_class", "vocation_category", "deductible")

COHORT_KEY = ("engine_model", "emission_group", "in_service_year", "in_service_month", "months",
              "miles", "package", "status")
COHORT_MEASURES = ("emission_year", "current_rate", "remaining_cost", "units", "avg_mis",
                   "mature_share", "remaining_share", "paid_share")


def _plans(df: DataFrame, plan_ids: Sequence[str] | None) -> DataFrame:
    return df if plan_ids is None else df.where(F.col("plan_id").isin(list(plan_ids)))


# ------------------------------------------------------------- plan branch

def plan_metadata(rate_plans: DataFrame, plan_ids: Sequence[str] | None = None) -> DataFrame:
    """Cutoff date, product and base emission-year per plan, validated.

    Evaluating the result fails (naming the plan) when a requested plan has
    more than one distinct value of any of the three, or is absent.
    """
    per_plan = (rate_plans.groupBy("plan_id")
                .agg(F.count_distinct("cutoff_text").alias("_n_cutoff"),
                     F.count_distinct("product").alias("_n_product"),
                     F.count_distinct("base_emission_year").alias("_n_base"),
                     F.min("cutoff_text").alias("cutoff_text"),
                     F.min("product").alias("product"),
                     F.min("base_emission_year").alias("base_emission_year")))
    if plan_ids is not None:
        wanted = rate_plans.sparkSession.createDataFrame([(p,) for p in dict.fromkeys(plan_ids)],
                                                         "plan_id string")
        per_plan = wanted.join(per_plan, "plan_id", "left")
    conflict = (F.col("_n_cutoff") > 1) | (F.col("_n_product") > 1) | (F.col("_n_base") > 1)
    missing = F.col("_n_cutoff").isNull()
    # The check is a filter, so it runs under any action, a bare count included.
    valid = (F.when(missing, F.raise_error(F.concat(F.lit("rate plan not found: "),
                                                    F.col("plan_id"))).cast("boolean"))
             .when(conflict, F.raise_error(F.concat(
                 F.lit("rate plan has conflicting definition lines: "),
                 F.col("plan_id"))).cast("boolean"))
             .otherwise(F.lit(True)))
    return per_plan.where(valid).select(
        "plan_id", F.to_date("cutoff_text", "M/d/yyyy").alias("cutoff_date"),
        "product", "base_emission_year")


def consistent_plans(rate_plans: DataFrame) -> DataFrame:
    """Plans whose lines agree on product and base emission-year.

    Rates depend on these two only, so a plan with several cutoff texts is kept.
    """
    return (rate_plans.groupBy("plan_id")
            .agg(F.count_distinct("product").alias("products"),
                 F.count_distinct("base_emission_year").alias("base_years"),
                 F.min("product").alias("product"),
                 F.min("base_emission_year").alias("base_emission_year"))
            .where("products = 1 and base_years = 1")
            .select("plan_id", "product", "base_emission_year"))


def plan_products(rate_plans: DataFrame) -> DataFrame:
    """The single product of each plan (plans with several products are left out)."""
    return (rate_plans.groupBy("plan_id")
            .agg(F.count_distinct("product").alias("_n"), F.min("product").alias("product"))
            .where(F.col("_n") == 1).select("plan_id", "product"))


def plan_component_groups(component_groups: DataFrame,
                          plan_ids: Sequence[str] | None = None) -> DataFrame:
    """Distinct component-to-group pairs per plan, with the manual-planning flag."""
    return (_plans(component_groups, plan_ids)
            .select("plan_id", "component_code", "planning_group").distinct()
            .withColumn("manually_planned", rules.manually_planned(F.col("planning_group"))))


FAILURE_RATE_KEYS = ("plan_id", "planning_group", "months", "emission_year", "product", "country",
                     "torque", "vocation", "deductible")


def plan_failure_rates(failure_rates: DataFrame,
                       plan_ids: Sequence[str] | None = None) -> DataFrame:
    """Failure rates and technical adjustments summed over repeated keys."""
    return (_plans(failure_rates, plan_ids).groupBy(*FAILURE_RATE_KEYS)
            .agg(F.sum("real_rate").alias("real_rate"),
                 F.sum("strategic_rate").alias("strategic_rate"),
                 F.sum("tech_adj_1").alias("tech_adj_1"),
                 F.sum("tech_adj_2").alias("tech_adj_2")))


def plan_cpc(planned_cpc: DataFrame, rate_plans: DataFrame,
             plan_ids: Sequence[str] | None = None) -> DataFrame:
    """Planned cost per claim per plan, group and emission-year, with the coverage engine code."""
    summed = (_plans(planned_cpc, plan_ids).groupBy("plan_id", "planning_group", "emission_year")
              .agg(F.sum("real_cpc").alias("real_cpc"),
                   F.sum("strategic_cpc").alias("strategic_cpc")))
    return (summed.join(plan_products(rate_plans), "plan_id")
            .withColumn("engine_model",
                        rules.engine_model_code(F.col("product"), F.col("emission_year")))
            .select("plan_id", "planning_group", "emission_year", "product", "engine_model",
                    "real_cpc", "strategic_cpc"))


COMPONENT_COST_KEYS = ("plan_id", "emission_year", "component_code", "component_desc", "rank",
                       "selection_flag")


def plan_component_costs(component_costs: DataFrame, rate_plans: DataFrame,
                         plan_ids: Sequence[str] | None = None) -> DataFrame:
    """Historical cost and claim count per plan, emission-year and component."""
    summed = (_plans(component_costs, plan_ids).groupBy(*COMPONENT_COST_KEYS)
              .agg(F.sum("cost").alias("cost"), F.sum("claim_count").alias("claim_count")))
    return (summed.join(plan_products(rate_plans), "plan_id")
            .withColumn("engine_model",
                        rules.engine_model_code(F.col("product"), F.col("emission_year")))
            .select(*COMPONENT_COST_KEYS, "product", "engine_model", "cost", "claim_count"))


def plan_time_factors(rating_factors: DataFrame,
                      plan_ids: Sequence[str] | None = None) -> DataFrame:
    """Time factors with the coverage engine code and emission group of each row."""
    return (_plans(rating_factors, plan_ids).where(F.col("factor_set") == "TIME")
            .select("plan_id", "coverage_code", "months", "emission_year", "product",
                    rules.engine_model_code(F.col("product"), F.col("emission_year"))
                    .alias("engine_model"),
                    rules.emission_group(F.col("emission_year")).alias("emission_group"),
                    "torque", "vocation", "deductible", "real_cost", "strategic_cost",
                    "month_factor", "net_factor"))


MILEAGE_KEYS = ("plan_id", "coverage_code", "miles", "months", "emission_year", "torque",
                "vocation", "deductible")


def plan_mileage_factors(rating_factors: DataFrame, rate_plans: DataFrame,
                         plan_ids: Sequence[str] | None = None) -> DataFrame:
    """Mileage factors summed per key, with the plan's product and coverage engine code."""
    summed = (_plans(rating_factors, plan_ids).where(F.col("factor_set") == "MILEAGE")
              .groupBy(*MILEAGE_KEYS)
              .agg(F.sum("mileage_factor").alias("mileage_factor"),
                   F.sum("final_auf_factor").alias("final_auf_factor")))
    return (summed.join(plan_products(rate_plans), "plan_id")
            .withColumn("engine_model",
                        rules.engine_model_code(F.col("product"), F.col("emission_year")))
            .select(*MILEAGE_KEYS, "product", "engine_model", "mileage_factor",
                    "final_auf_factor"))


def share_of_group(component_costs: DataFrame, component_groups: DataFrame) -> DataFrame:
    """Each component's share of historical cost in its plan, emission-year and group.

    ``component_costs`` and ``component_groups`` are the plan-level tables
    (:func:`plan_component_costs`, :func:`plan_component_groups`).
    """
    joined = component_costs.join(component_groups, ["plan_id", "component_code"]).distinct()
    group = Window.partitionBy("plan_id", "emission_year", "planning_group")
    return (joined.withColumn("group_cost", F.sum("cost").over(group))
            .withColumn("share", F.when(F.col("group_cost") != 0,
                                        F.col("cost").cast("double")
                                        / F.col("group_cost").cast("double")))
            .select("plan_id", "emission_year", "component_code", "planning_group",
                    "engine_model", "cost", "group_cost", "share"))


def base_year_share(shares: DataFrame, plans: DataFrame) -> DataFrame:
    """Shares of the plan's base emission-year, carried to the component's other years.

    ``plans`` has one ``base_emission_year`` per plan. Within a plan and
    component, rows ordered by emission-year, group and cost take the
    nearest earlier base share, else the nearest later one.
    """
    based = (shares.join(plans.select("plan_id", "base_emission_year"), "plan_id")
             .withColumn("share", F.when(F.col("emission_year") == F.col("base_emission_year"),
                                         F.col("share"))))
    filled = group_fill(based, ["plan_id", "component_code"],
                        ["emission_year", "planning_group", "cost"], ["share"])
    return filled.select("plan_id", "emission_year", "component_code", "planning_group",
                         "engine_model", "cost", "share")


def component_shares(shares: DataFrame, plans: DataFrame) -> DataFrame:
    """Base-year share per plan, emission-year, component and planning group, one row each.

    Unlike :func:`base_year_share`, a component in two planning groups keeps each group's own
    share, and the shares of a component listed twice in the base year add up.
    """
    keys = ["plan_id", "component_code", "planning_group"]
    base = (shares.join(plans.select("plan_id", "base_emission_year"), "plan_id")
            .where(F.col("emission_year") == F.col("base_emission_year"))
            .groupBy(*keys).agg(F.sum("share").alias("share")))
    years = shares.select(*keys, "emission_year", "engine_model").distinct()
    return years.join(base, keys, "left").select(
        "plan_id", "emission_year", "component_code", "planning_group", "engine_model", "share")


def _reference_grid() -> Column:
    return F.explode(F.array(*[
        F.struct(F.lit(m).alias("reference_months"), F.lit(mi).alias("reference_miles"))
        for m, mi in REFERENCE_TERMS]))


def _as_segment(df: DataFrame) -> DataFrame:
    """Plan tables name the segment ``torque``/``vocation``; cohorts use the class names."""
    return (df.withColumnRenamed("torque", "torque_class")
            .withColumnRenamed("vocation", "vocation_category"))


def gross_component_rate(shares: DataFrame, failure_rates: DataFrame,
                         cpc: DataFrame) -> DataFrame:
    """Per component, reference term and rating segment: failure rate, CPC and their product.

    ``shares`` comes from :func:`component_shares`; ``failure_rates`` and
    ``cpc`` are the plan-level tables. Failure rates match plan, group,
    emission-year, engine and the reference months, and keep their torque
    and vocation segment; CPC matches plan, group, emission-year and engine.
    All three inputs are plan tables of fixed size, so the result does not
    grow with the claim data.
    """
    fr = _as_segment(failure_rates
                     .withColumn("engine_model",
                                 rules.engine_model_code(F.col("product"), F.col("emission_year"))))
    fr = fr.select("plan_id", "planning_group", F.col("months").alias("reference_months"),
                   "emission_year", "engine_model", *SEGMENT_KEY[:2],
                   "strategic_rate", "real_rate").distinct()
    cp = cpc.select("plan_id", "planning_group", "emission_year", "engine_model",
                    "strategic_cpc", "real_cpc").distinct()
    keyed = shares.select("*", _reference_grid().alias("_t")).select(
        "*", "_t.reference_months", "_t.reference_miles").drop("_t")
    out = (keyed.join(fr, ["plan_id", "planning_group", "reference_months", "emission_year",
                           "engine_model"], "left")
           .join(cp, ["plan_id", "planning_group", "emission_year", "engine_model"], "left"))
    return out.withColumn("gross_strategic_rate", F.col("strategic_rate") * F.col("strategic_cpc"))


_FACTOR_KEY = ("plan_id", "emission_year", "engine_model", *SEGMENT_KEY)


def _rating_factors(time_factors: DataFrame, mileage_factors: DataFrame):
    """Rating-coverage time, mileage and net factors, one row per key and segment."""
    tf = _as_segment(time_factors.where(F.col("coverage_code") == RATING_COVERAGE))
    mf = _as_segment(mileage_factors.where(F.col("coverage_code") == RATING_COVERAGE))
    time = tf.select(*_FACTOR_KEY, "months", "month_factor", "strategic_cost",
                     "real_cost").distinct()
    mileage = mf.select(*_FACTOR_KEY, "miles", "months", "mileage_factor").distinct()
    net = tf.select(*_FACTOR_KEY, "months", "net_factor").distinct()
    return time, mileage, net


def reference_term_rate(time_factors: DataFrame, mileage_factors: DataFrame) -> DataFrame:
    """Rating-coverage base cost x month factor x mileage factor at each reference term,
    per plan, emission-year, engine and rating segment."""
    time, mileage, _ = _rating_factors(time_factors, mileage_factors)
    keys = time.select(*_FACTOR_KEY).distinct()
    grid = keys.select("*", _reference_grid().alias("_t")).select(
        *_FACTOR_KEY, "_t.reference_months", "_t.reference_miles")
    t = time.withColumnRenamed("months", "reference_months")
    m = (mileage.withColumnRenamed("months", "reference_months")
         .withColumnRenamed("miles", "reference_miles"))
    out = (grid.join(t, [*_FACTOR_KEY, "reference_months"], "left")
           .join(m, [*_FACTOR_KEY, "reference_months", "reference_miles"], "left"))
    return out.select(
        *_FACTOR_KEY, "reference_months", "reference_miles",
        (F.col("strategic_cost") * F.col("month_factor") * F.col("mileage_factor"))
        .alias("ref_rate_strategic"),
        (F.col("real_cost") * F.col("month_factor") * F.col("mileage_factor"))
        .alias("ref_rate_real"))


def sold_term_scaling(time_factors: DataFrame, mileage_factors: DataFrame,
                      sold_terms: DataFrame) -> DataFrame:
    """Sold-term rate over reference-term rate for each observed sold (months, miles).

    Each sold term is paired only with its own reference term (an
    equi-join on the bucketed months, never all four). The sold mileage
    factor is looked up at the reference months (there is no interpolation);
    a missing factor gives a null ratio.
    """
    time, mileage, _ = _rating_factors(time_factors, mileage_factors)
    ref = reference_term_rate(time_factors, mileage_factors)
    terms = (sold_terms.select("months", "miles").distinct()
             .withColumn("reference_months", rules.reference_term(F.col("months"))))
    keyed = ref.join(terms, "reference_months")
    t = time.select(*_FACTOR_KEY, "months",
                    F.col("month_factor").alias("sold_month_factor"),
                    F.col("strategic_cost").alias("sold_strategic_cost"),
                    F.col("real_cost").alias("sold_real_cost"))
    m = mileage.select(*_FACTOR_KEY, F.col("months").alias("reference_months"), "miles",
                       F.col("mileage_factor").alias("sold_mileage_factor"))
    out = (keyed.join(t, [*_FACTOR_KEY, "months"], "left")
           .join(m, [*_FACTOR_KEY, "reference_months", "miles"], "left"))
    sold_s = (F.col("sold_strategic_cost") * F.col("sold_month_factor")
              * F.col("sold_mileage_factor"))
    sold_r = F.col("sold_real_cost") * F.col("sold_month_factor") * F.col("sold_mileage_factor")
    return out.select(
        *_FACTOR_KEY, "months", "miles", "reference_months",
        "reference_miles", "ref_rate_strategic", "ref_rate_real",
        sold_s.alias("sold_rate_strategic"), sold_r.alias("sold_rate_real"),
        F.try_divide(sold_s, F.col("ref_rate_strategic")).alias("scaling_strategic"),
        F.try_divide(sold_r, F.col("ref_rate_real")).alias("scaling_real"))


def component_rates(gross: DataFrame, scaling: DataFrame, time_factors: DataFrame,
                    mileage_factors: DataFrame) -> DataFrame:
    """Real and strategic planned cost per unit, component, sold term and rating segment.

    rate = failure rate x CPC x share x (sold rate / reference rate) x net factor,
    every factor taken from the same segment; the net factor is the one of
    the sold months.
    """
    _, _, net = _rating_factors(time_factors, mileage_factors)
    sc = scaling.select(*_FACTOR_KEY, "reference_months", "months", "miles",
                        "scaling_strategic", "scaling_real")
    out = (gross.join(sc, ["plan_id", "emission_year", "engine_model", "reference_months",
                           *SEGMENT_KEY[:2]])
           .join(net, [*_FACTOR_KEY, "months"], "left"))
    base_s = F.col("strategic_rate") * F.col("strategic_cpc") * F.col("share")
    base_r = F.col("real_rate") * F.col("real_cpc") * F.col("share")
    return out.select(
        "plan_id", "emission_year", "engine_model", *SEGMENT_KEY, "component_code",
        "planning_group", "months", "miles", "reference_months",
        (base_r * F.col("scaling_real") * F.col("net_factor")).alias("real_rate"),
        (base_s * F.col("scaling_strategic") * F.col("net_factor")).alias("strategic_rate"))


# ------------------------------------------------------------- unit branch

def coverage_maturity(coverages: DataFrame, cutoff=DEFAULT_CUTOFF,
                      carry: Sequence[str] = ()) -> DataFrame:
    """Status at the cutoff, months in service, maturity and reference term per coverage.

    ``carry`` names further coverage columns to keep (the rating segment).
    """
    cutoff, _, report_date = reporting_cutoffs(cutoff)
    expired = F.coalesce(F.col("end_date") <= F.lit(cutoff), F.lit(False))
    mis = completed_months(F.col("in_service_date"), F.lit(report_date))
    return (coverages
            .withColumn("status", F.when(expired, F.lit("EXPIRED")).otherwise(F.lit("ACTIVE")))
            .withColumn("mis", F.when(expired, F.col("months")).otherwise(mis).cast("int"))
            .withColumn("mature", rules.unit_maturity(F.col("months"), F.col("mis")))
            .withColumn("reference_term", rules.reference_term(F.col("months")))
            .select("vin", "engine_model", "emission_group", "in_service_date", "months", "miles",
                    "package", "end_date", "status", "mis", "mature", "reference_term", *carry)
            .distinct())


def segment_semi_join(coverages: DataFrame, time_factors: DataFrame) -> DataFrame:
    """Coverages whose engine, torque, vocation, emission group and deductible occur in the
    time factors (all five together; a null part never matches)."""
    seg = (time_factors.select(F.col("engine_model").alias("_e"),
                               F.col("torque").alias("_t"), F.col("vocation").alias("_v"),
                               F.col("emission_group").alias("_g"),
                               F.col("deductible").alias("_d")).distinct())
    cond = ((coverages["engine_model"] == seg["_e"]) & (coverages["torque_class"] == seg["_t"])
            & (coverages["vocation_category"] == seg["_v"])
            & (coverages["emission_group"] == seg["_g"]) & (coverages["deductible"] == seg["_d"]))
    return coverages.join(seg, cond, "left_semi")


def coverage_forecast(maturity: DataFrame, forecasts: DataFrame,
                      carry: Sequence[str] = ()) -> DataFrame:
    """Coverages with forecast rate and remaining cost (expired: rate 1, nothing remaining).

    Joined on VIN alone, so a VIN with several forecast rows fans out;
    active rows left without a rate are dropped.
    """
    fc = forecasts.select("vin", F.col("current_rate").alias("_rate"),
                          F.col("remaining_cost").alias("_rem"))
    expired = F.col("status") == "EXPIRED"
    return (maturity.join(fc, "vin", "left")
            .withColumn("current_rate", F.when(expired, F.lit(1).cast("decimal(18,2)"))
                        .otherwise(F.col("_rate")))
            .withColumn("remaining_cost", F.when(expired, F.lit(0).cast("decimal(28,2)"))
                        .otherwise(F.col("_rem")))
            .where(F.col("current_rate").isNotNull())
            .withColumn("in_service_year", F.year("in_service_date").cast("string"))
            .withColumn("in_service_month", month_year_label(F.col("in_service_date")))
            .select("vin", "engine_model", "emission_group", "in_service_date", "in_service_year",
                    "in_service_month", "months", "miles", "package", "status", "mis", "mature",
                    "current_rate", "remaining_cost", *carry))


def unforecast_units(maturity: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Active coverages whose VIN has no forecast row with a rate."""
    rated = forecasts.where(F.col("current_rate").isNotNull()).select("vin")
    return (maturity.where(F.col("status") == "ACTIVE").join(rated, "vin", "left_anti")
            .distinct())


def _complete_key(df: DataFrame, cols) -> DataFrame:
    for c in cols:
        df = df.where(F.col(c).isNotNull())
    return df


def cohort_summary(forecast: DataFrame, actuals: DataFrame, weighting: str = "claim_rows",
                   keys: Sequence[str] = COHORT_KEY) -> DataFrame:
    """Per cohort: summed rate and remaining cost, units, mean MIS and maturity, shares.

    ``weighting="claim_rows"`` joins actual cost on VIN first, so a unit with
    k claimed components weighs k times in sums and means (the established
    report); ``"unit"`` weighs each coverage row once.
    """
    if weighting == "claim_rows":
        rows = forecast.join(actuals.select("vin", "component_code"), "vin", "left")
    elif weighting == "unit":
        rows = forecast
    else:
        raise ValueError(f"unknown weighting {weighting!r}")
    summary = (_complete_key(rows, keys).groupBy(*keys)
               .agg(F.sum("current_rate").cast("decimal(38,2)").alias("current_rate"),
                    F.sum("remaining_cost").cast("decimal(38,2)").alias("remaining_cost"),
                    F.count_distinct("vin").alias("units"),
                    F.avg("mis").alias("avg_mis"),
                    F.avg("mature").alias("mature_share")))
    remaining = F.when(F.col("current_rate") != 0,
                       F.col("remaining_cost").cast("double") / F.col("current_rate").cast("double"))
    return (summary
            .withColumn("emission_year", F.concat_ws("-", "emission_group", "in_service_year"))
            .withColumn("remaining_share", remaining)
            .withColumn("paid_share", F.lit(1.0) - F.col("remaining_share"))
            .select(*keys, "emission_year", "current_rate", "remaining_cost", "units",
                    "avg_mis", "mature_share", "remaining_share", "paid_share"))


def cohort_actuals(forecast: DataFrame, actuals: DataFrame,
                   keys: Sequence[str] = COHORT_KEY) -> DataFrame:
    """Actual cost to the cutoff per cohort and component (once per coverage row)."""
    rows = forecast.join(actuals.select("vin", "component_code", "actual_cost"), "vin")
    return (_complete_key(rows, [*keys, "component_code"])
            .groupBy(*keys, "component_code")
            .agg(F.sum("actual_cost").cast("decimal(38,2)").alias("actual_cost")))


def package_components(forecasts: DataFrame, coverage_components: DataFrame) -> DataFrame:
    """Components covered by each forecast package (from coverage codes seen in forecasts)."""
    pairs = forecasts.select("coverage_code", "package").distinct()
    return (coverage_components.join(pairs, "coverage_code", "left")
            .where(F.col("is_covered") == "INCLUDE")
            .select("package", "component_code", "component_name").distinct())


def _with_costs(summary: DataFrame, actuals_by_cohort: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cohorts with their actual cost by component in a map, ``costs``."""
    costs = actuals_by_cohort.groupBy(*keys).agg(F.map_from_entries(F.collect_list(
        F.struct("component_code", "actual_cost"))).alias("costs"))
    return summary.join(costs, list(keys), "left")


def _by_package(components: DataFrame) -> DataFrame:
    """The covered components of each package in a list, ``components``, ordered by code."""
    return components.groupBy("package").agg(F.array_sort(F.collect_list(
        F.struct("component_code", "component_name"))).alias("components"))


def _component_rows(cohorts: DataFrame) -> DataFrame:
    """A row for each of a cohort's ``components`` with its cost; one without component if none is covered."""
    return (cohorts.select("*", F.inline_outer("components"))
            .withColumn("actual_cost", F.try_element_at("costs", "component_code"))
            .drop("components", "costs"))


def cohort_component_grid(summary: DataFrame, components: DataFrame,
                          actuals_by_cohort: DataFrame,
                          keys: Sequence[str] = COHORT_KEY) -> DataFrame:
    """Cohorts expanded to their package's covered components, with actual cost attached.

    A package covers hundreds of components, so cohorts are joined first and expanded last.
    """
    cohorts = _with_costs(summary, actuals_by_cohort, keys).join(_by_package(components), "package", "left")
    return _component_rows(cohorts).select(*keys, *COHORT_MEASURES, "component_code", "component_name",
                                           "actual_cost")


def term_combinations(coverages: DataFrame, planned_engines: DataFrame) -> DataFrame:
    """Distinct sold terms (months, miles) of planned engines with their coverage row counts."""
    return (coverages.join(planned_engines.select("engine_model").distinct(), "engine_model",
                      "left_semi")
            .groupBy("months", "miles").agg(F.count(F.lit(1)).alias("rows")))


_RATE_KEY = ("plan_id", "engine_model", *SEGMENT_KEY, "component_code", "months", "miles")
SCENARIO_RATES = ("strategic_rate", "real_rate")


def rates_by_year(rates: DataFrame) -> DataFrame:
    """Planned rates per engine, segment, component and sold term: ``years`` lists them in order
    of emission-year. A component in several planning groups costs the sum of its groups' rates."""
    return (rates.groupBy(*_RATE_KEY, "emission_year")
            .agg(F.sum("strategic_rate").alias("strategic_rate"), F.sum("real_rate").alias("real_rate"))
            .groupBy(*_RATE_KEY)
            .agg(F.array_sort(F.collect_list(F.struct("emission_year", "strategic_rate", "real_rate")))
                 .alias("years")))


def rates_by_year_of_factors(gross: DataFrame, scaling: DataFrame, time_factors: DataFrame,
                             mileage_factors: DataFrame) -> DataFrame:
    """What :func:`rates_by_year` makes of :func:`component_rates`, without a row for each year.

    A component's reference rates and the factors of a sold term are each listed by year first,
    and multiplied year by year only where both meet.
    """
    _, _, net = _rating_factors(time_factors, mileage_factors)
    reference = ["plan_id", "engine_model", *SEGMENT_KEY[:2], "reference_months"]
    base = (gross.groupBy(*reference, "component_code", "emission_year")
            .agg(*(F.sum(F.col(f"{s}_rate") * F.col(f"{s}_cpc") * F.col("share")).alias(s) for s in ("strategic", "real")))
            .groupBy(*reference, "component_code")
            .agg(F.array_sort(F.collect_list(F.struct("emission_year", "strategic", "real"))).alias("base")))
    term = [*reference, SEGMENT_KEY[2], "months", "miles"]
    scale = (scaling.join(net, [*_FACTOR_KEY, "months"], "left").groupBy(*term, "emission_year")
             .agg(*(F.sum(F.col(f"scaling_{s}") * F.col("net_factor")).alias(s) for s in ("strategic", "real")))
             .groupBy(*term).agg(F.map_from_entries(F.collect_list(
                 F.struct("emission_year", F.struct("strategic", "real")))).alias("scale")))
    priced = F.filter("base", lambda y: F.map_contains_key("scale", y["emission_year"]))
    years = F.transform(priced, lambda y: F.struct(y["emission_year"].alias("emission_year"), *(
        (y[s] * F.element_at("scale", y["emission_year"])[s]).alias(f"{s}_rate") for s in ("strategic", "real"))))
    return base.join(scale, reference).select(*_RATE_KEY, years.alias("years")).where(F.size("years") > 0)


def _nearest_rate(years: Column, rate: str) -> Column:
    """The rate of the row's emission-year, else of the nearest earlier year that has one, else
    of the nearest later; 0 for a component that is planned but has no rate in any year."""
    known = F.filter(years, lambda y: y[rate].isNotNull())
    upto = F.filter(known, lambda y: y["emission_year"] <= F.col("emission_year"))
    return F.coalesce(F.get(upto, F.size(upto) - 1)[rate], F.get(known, F.lit(0))[rate],
                      F.when(years.isNotNull(), F.lit(0.0))).alias(rate)


def planned_vs_actual(grid: DataFrame, rates: DataFrame, planned_engines: DataFrame
                      ) -> DataFrame:
    """Planned rate per cohort and component, split into paid and remaining, beside actuals.

    ``grid`` is the cohort-component grid keyed by cohort and rating segment.
    Cohorts of planned engines take the plan from their engine, and the rate
    of their engine, segment, component, sold term and emission-year, or of
    the nearest year that has one. Every grid row appears once per plan; its
    rates are null where the plan does not price the component.
    """
    engines = planned_engines.select("plan_id", "engine_model").distinct()
    priced = (grid.join(engines, "engine_model").join(rates_by_year(rates), list(_RATE_KEY), "left")
              .withColumns({c: _nearest_rate(F.col("years"), c) for c in SCENARIO_RATES}).drop("years"))
    return _paid_and_remaining(priced)


def _paid_and_remaining(priced: DataFrame) -> DataFrame:
    units = F.col("units").cast("double")
    return (priced
            .withColumn("actual_cost", F.coalesce("actual_cost", F.lit(0).cast("decimal(38,2)")))
            .withColumn("paid_strategic", F.col("strategic_rate") * F.col("paid_share") * units)
            .withColumn("remaining_strategic",
                        F.col("strategic_rate") * F.col("remaining_share") * units)
            .withColumn("paid_real", F.col("real_rate") * F.col("paid_share") * units)
            .withColumn("remaining_real", F.col("real_rate") * F.col("remaining_share") * units))


def priced_cohorts(cohorts: DataFrame, components: DataFrame, by_year: DataFrame,
                   planned_engines: DataFrame) -> DataFrame:
    """Cohorts of planned engines, once per plan, each with its ``components`` and their rates in a list.

    ``components`` are those of each package and ``by_year`` their rates (:func:`rates_by_year`).
    Cohorts that differ in in-service month and status only have the same rates and are priced
    together. :func:`priced_components` makes the report's rows of the result, which is much
    smaller than they are.
    """
    engines = planned_engines.select("plan_id", "engine_model").distinct()
    term = [c for c in _RATE_KEY if c != "component_code"]
    alike = [*term, "emission_year", "package"]
    own = F.struct(*(c for c in cohorts.columns if c not in alike))
    rates = by_year.groupBy(*term).agg(F.map_from_entries(F.collect_list(
        F.struct("component_code", "years"))).alias("rates"))
    sold = (cohorts.join(engines, "engine_model").groupBy(*alike).agg(F.collect_list(own).alias("cohorts"))
            .join(rates, term, "left").join(_by_package(components), "package", "left"))
    known = F.transform("components", lambda c: F.struct(
        c["component_code"].alias("component_code"), c["component_name"].alias("component_name"),
        F.try_element_at("rates", c["component_code"]).alias("years")))
    priced = F.transform(known, lambda c: F.struct(
        c["component_code"].alias("component_code"), c["component_name"].alias("component_name"),
        *(_nearest_rate(c["years"], rate) for rate in SCENARIO_RATES)))
    return (sold.select(*alike, "cohorts", priced.alias("components"))
            .select(*alike, "components", F.inline("cohorts")))


def priced_components(cohorts: DataFrame) -> DataFrame:
    """The rows of :func:`planned_vs_actual` from :func:`priced_cohorts`, in the order of its rows."""
    columns = dict.fromkeys((*_RATE_KEY, *COHORT_KEY, *COHORT_MEASURES, "component_name", "actual_cost",
                             *SCENARIO_RATES))
    return _paid_and_remaining(_component_rows(cohorts).select(*columns))


# ---------------------------------------------------------------- assembly

#: What cohorts and their cost are made of; all but the packages' components grow with the fleet.
COHORT_INPUTS = ("coverages", "forecasts", "actuals", "components")


class RatePlanInputs:
    """The plan-branch and unit-branch inputs of one accuracy run."""

    def __init__(self, spark: SparkSession, base_dir: str, cutoff=DEFAULT_CUTOFF,
                 plan_ids: Sequence[str] | None = None, min_in_service=MIN_IN_SERVICE,
                 segment_filter: bool = False):
        t = Tables(spark, base_dir)
        self.tables = t
        self.cutoff = cutoff
        repair_cutoff, paid_cutoff, _ = reporting_cutoffs(cutoff)
        self.plans = (consistent_plans(t.rate_plans) if plan_ids is None
                      else plan_metadata(t.rate_plans, plan_ids))
        ids = None if plan_ids is None else list(plan_ids)
        keep = self.plans.select("plan_id")
        self.groups = plan_component_groups(t.component_groups, ids).join(keep, "plan_id",
                                                                          "left_semi")
        self.costs = plan_component_costs(t.component_costs, t.rate_plans, ids) \
            .join(keep, "plan_id", "left_semi")
        self.failure_rates = plan_failure_rates(t.failure_rates, ids).join(keep, "plan_id",
                                                                           "left_semi")
        self.cpc = plan_cpc(t.planned_cpc, t.rate_plans, ids).join(keep, "plan_id", "left_semi")
        self.time_factors = plan_time_factors(t.rating_factors, ids).join(keep, "plan_id",
                                                                          "left_semi")
        self.mileage_factors = plan_mileage_factors(t.rating_factors, t.rate_plans, ids) \
            .join(keep, "plan_id", "left_semi")
        coverages = extracts.engine_coverages(t.contracts, min_in_service)
        forecasts = extracts.forecast_inputs(t.unit_forecasts)
        if segment_filter:
            coverages = segment_semi_join(coverages, self.time_factors)
            forecasts = segment_semi_join(
                forecasts.withColumn("emission_group", rules.emission_group(F.col("engine_model")))
                .withColumn("vocation_category", F.col("vocation")), self.time_factors) \
                .drop("emission_group", "vocation_category")
        self.coverages = coverages
        self.forecasts = forecasts
        self.actuals = extracts.actuals_to_cutoff(t.claim_lines, repair_cutoff, paid_cutoff)
        self.components = package_components(self.forecasts, t.coverage_components)

    def written(self, *names: str) -> RatePlanInputs:
        """These inputs with the named ones, by default all, written once.

        A report uses each of them in several branches that need other columns, so otherwise
        contracts, claim lines and plan tables would be scanned and summed for every branch.
        """
        for name in names or (*COHORT_INPUTS, "groups", "costs", "failure_rates", "cpc", "time_factors",
                              "mileage_factors"):
            setattr(self, name, sinks.write_table(getattr(self, name), name))
            if name == "forecasts":
                self.components = package_components(self.forecasts, self.tables.coverage_components)
        return self

    def maturity(self, carry: Sequence[str] = ()) -> DataFrame:
        return coverage_maturity(self.coverages, self.cutoff, carry)

    def forecast(self, carry: Sequence[str] = ()) -> DataFrame:
        return coverage_forecast(self.maturity(carry), self.forecasts, carry)

    def summary(self) -> DataFrame:
        return cohort_summary(self.forecast(), self.actuals)

    def grid(self, segmented: bool = False) -> DataFrame:
        """Cohort-component grid; ``segmented`` adds the rating segment to the cohort key."""
        carry = SEGMENT_KEY if segmented else ()
        keys = (*COHORT_KEY, *carry)
        fc = self.forecast(carry)
        return cohort_component_grid(cohort_summary(fc, self.actuals, keys=keys), self.components,
                                     cohort_actuals(fc, self.actuals, keys), keys)

    def planned_engines(self) -> DataFrame:
        return self.costs.select("plan_id", "engine_model").distinct()

    def shares(self) -> DataFrame:
        return component_shares(share_of_group(self.costs, self.groups), self.plans)

    def gross(self) -> DataFrame:
        return gross_component_rate(self.shares(), self.failure_rates, self.cpc)

    def sold_terms(self) -> DataFrame:
        """Sold terms of the planned engines, from the coverages that form cohorts."""
        return term_combinations(_complete_key(self.forecast(), COHORT_KEY), self.planned_engines())

    def scaling(self) -> DataFrame:
        return sold_term_scaling(self.time_factors, self.mileage_factors, self.sold_terms())

    def rates(self) -> DataFrame:
        return component_rates(self.gross(), self.scaling(), self.time_factors,
                               self.mileage_factors)

    def priced(self) -> DataFrame:
        """The report by cohort, see :func:`priced_cohorts`."""
        by_year = rates_by_year_of_factors(self.gross(), self.scaling(), self.time_factors,
                                           self.mileage_factors)
        keys = (*COHORT_KEY, *SEGMENT_KEY)
        fc = self.forecast(SEGMENT_KEY)
        cohorts = _with_costs(cohort_summary(fc, self.actuals, keys=keys),
                              cohort_actuals(fc, self.actuals, keys), keys)
        return priced_cohorts(cohorts, self.components, by_year, self.planned_engines())

    def report(self) -> DataFrame:
        return priced_components(self.priced())


# ---------------------------------------------------- reports over tables

def plan_metadata_report(spark: SparkSession, base_dir: str,
                         plan_ids: Sequence[str] | None = None) -> DataFrame:
    """Validated plan metadata; with every plan requested, any conflicting plan fails the run."""
    return plan_metadata(Tables(spark, base_dir).rate_plans, plan_ids)


def plan_component_groups_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan_component_groups(Tables(spark, base_dir).component_groups)


def plan_failure_rates_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan_failure_rates(Tables(spark, base_dir).failure_rates)


def plan_cpc_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return plan_cpc(t.planned_cpc, t.rate_plans)


def plan_component_costs_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return plan_component_costs(t.component_costs, t.rate_plans)


def plan_time_factors_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan_time_factors(Tables(spark, base_dir).rating_factors)


def plan_mileage_factors_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return plan_mileage_factors(t.rating_factors, t.rate_plans)


def share_of_group_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return share_of_group(plan_component_costs(t.component_costs, t.rate_plans),
                          plan_component_groups(t.component_groups))


def base_year_share_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    bases = (t.rate_plans.groupBy("plan_id")
             .agg(F.count_distinct("base_emission_year").alias("_n"),
                  F.min("base_emission_year").alias("base_emission_year"))
             .where(F.col("_n") == 1))
    return base_year_share(share_of_group_report(spark, base_dir), bases)


def engine_model_code_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coverage engine code of each plan product and emission-year in the cost history."""
    t = Tables(spark, base_dir)
    pairs = (t.component_costs.select("plan_id", "emission_year")
             .join(t.rate_plans.select("plan_id", "product"), "plan_id")
             .select("product", "emission_year").distinct())
    return pairs.withColumn("engine_model",
                            rules.engine_model_code(F.col("product"), F.col("emission_year")))


def emission_group_of_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Emission group of each distinct emission-year label and forecast engine code."""
    t = Tables(spark, base_dir)
    texts = (t.rating_factors.select(F.col("emission_year").alias("text"))
             .unionByName(t.unit_forecasts.select(F.col("engine_model").alias("text")))
             .where(F.col("text").isNotNull()).distinct())
    return texts.withColumn("emission_group", rules.emission_group(F.col("text")))


def engine_coverages_report(spark: SparkSession, base_dir: str,
                            min_in_service=MIN_IN_SERVICE) -> DataFrame:
    return extracts.engine_coverages(Tables(spark, base_dir).contracts, min_in_service)


def forecast_inputs_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return extracts.forecast_inputs(Tables(spark, base_dir).unit_forecasts)


def actuals_to_cutoff_report(spark: SparkSession, base_dir: str,
                             cutoff=DEFAULT_CUTOFF) -> DataFrame:
    repair_cutoff, paid_cutoff, _ = reporting_cutoffs(cutoff)
    return extracts.actuals_to_cutoff(Tables(spark, base_dir).claim_lines, repair_cutoff,
                                      paid_cutoff)


def coverage_maturity_report(spark: SparkSession, base_dir: str,
                             cutoff=DEFAULT_CUTOFF) -> DataFrame:
    return RatePlanInputs(spark, base_dir, cutoff).maturity()


def coverage_forecast_report(spark: SparkSession, base_dir: str,
                             cutoff=DEFAULT_CUTOFF) -> DataFrame:
    return RatePlanInputs(spark, base_dir, cutoff).forecast()


def unforecast_units_report(spark: SparkSession, base_dir: str,
                            cutoff=DEFAULT_CUTOFF) -> DataFrame:
    r = RatePlanInputs(spark, base_dir, cutoff)
    return unforecast_units(r.maturity(), r.forecasts)


def cohort_summary_report(spark: SparkSession, base_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    return RatePlanInputs(spark, base_dir, cutoff).summary()


def cohort_actuals_report(spark: SparkSession, base_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    r = RatePlanInputs(spark, base_dir, cutoff)
    return cohort_actuals(r.forecast(), r.actuals)


def package_components_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return package_components(extracts.forecast_inputs(t.unit_forecasts), t.coverage_components)


def cohort_component_grid_report(spark: SparkSession, base_dir: str,
                                 cutoff=DEFAULT_CUTOFF) -> DataFrame:
    return RatePlanInputs(spark, base_dir, cutoff).written(*COHORT_INPUTS).grid()


def term_combinations_report(spark: SparkSession, base_dir: str,
                             cutoff=DEFAULT_CUTOFF) -> DataFrame:
    r = RatePlanInputs(spark, base_dir, cutoff)
    return term_combinations(r.forecast(), r.planned_engines())


def gross_component_rate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return RatePlanInputs(spark, base_dir).gross()


def reference_term_rate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    r = RatePlanInputs(spark, base_dir)
    return reference_term_rate(r.time_factors, r.mileage_factors)


def sold_term_scaling_report(spark: SparkSession, base_dir: str,
                             cutoff=DEFAULT_CUTOFF) -> DataFrame:
    return RatePlanInputs(spark, base_dir, cutoff).scaling()


def component_rates_report(spark: SparkSession, base_dir: str,
                           cutoff=DEFAULT_CUTOFF) -> DataFrame:
    return RatePlanInputs(spark, base_dir, cutoff).rates()


def planned_vs_actual_report(spark: SparkSession, base_dir: str,
                             cutoff=DEFAULT_CUTOFF) -> DataFrame:
    return RatePlanInputs(spark, base_dir, cutoff).written().report()


#: Order of the exported cohorts; each one's components follow by code.
REPORT_ORDER = ("plan_id", *COHORT_KEY, *SEGMENT_KEY)


def rate_report_export(cohorts: DataFrame, path: str, run_date, n_parts: int | None = None) -> str:
    """Write the planned-versus-actual report as ordered, date-stamped parts.

    ``cohorts`` is the report by cohort (:func:`priced_cohorts`); it gets its row for each
    component once the cohorts are in order. ``n_parts`` sets the number of parts, and with it
    that of the writing tasks; by default Spark does.
    """
    return sinks.write_dated_parts(cohorts, path, REPORT_ORDER, n_parts, run_date, expand=priced_components)


def rate_report_export_report(spark: SparkSession, base_dir: str, cutoff=DEFAULT_CUTOFF,
                              output_dir: str | None = None, run_date=None,
                              n_parts: int | None = None) -> DataFrame:
    """Export the report as dated parts and return the exported rows as read back."""
    cohorts = RatePlanInputs(spark, base_dir, cutoff).written().priced()
    path = output_dir or run_folder(spark, "rate_report")
    run_date = run_date or reporting_cutoffs(cutoff)[2]
    rate_report_export(cohorts, path, run_date, n_parts)
    return sinks.read_extract(spark, path, priced_components(cohorts).schema.add("run_date", "string"))


def rate_plan_accuracy_report(spark: SparkSession, base_dir: str, cutoff=DEFAULT_CUTOFF,
                              plan_ids: Sequence[str] | None = None,
                              output_dir: str | None = None, run_date=None,
                              n_parts: int | None = None) -> DataFrame:
    """The whole accuracy job for the chosen plans (default: every plan whose lines agree).

    Coverages and forecasts are limited to the segments the plans price.
    The report is written once by cohort, exported as dated parts, and returned.
    """
    inputs = RatePlanInputs(spark, base_dir, cutoff, plan_ids, segment_filter=True).written()
    cohorts = sinks.write_table(inputs.priced(), "rate_report")
    path = output_dir or run_folder(spark, "rate_plan_accuracy")
    rate_report_export(cohorts, path, run_date or reporting_cutoffs(cutoff)[2], n_parts)
    return priced_components(cohorts)
