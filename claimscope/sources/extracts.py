"""Filtered, projected extracts of the warehouse tables.

Each extract is a ``where`` plus ``select`` (and, for claims, a roll-up of
lines to claims). Filters are written as plain comparisons on the stored
columns so that Spark pushes them into the Parquet scan (a comparison with
a null is not true, so a null in a tested column drops the row); the roll-ups use a
hash aggregate with map-side partial aggregation, so a hot key (one fleet
customer holds a large share of all lines) is pre-aggregated before the
shuffle.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.dates import _as_date

REGISTERED = "REGISTERED"


def _all(*conds: Column) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


# ---------------------------------------------------------------- contracts

@dataclass(frozen=True)
class ChassisContractRules:
    """Which chassis contracts count as standard coverage packages."""

    # Standard chassis packages, by code and by exact package name.
    packages: tuple = ("STANDALONE", "TC1", "TC2", "TC3", "TC4")
    package_names: tuple = ("STANDALONE", "TC1 - TRUCK CVRG PKG 1", "TC2 - TRUCK CVRG PKG 2",
                            "TC3 - TRUCK CVRG PKG 3", "TC4 - TRUCK CVRG PKG 4")
    # Coverage codes of add-on coverages that are not part of a standard package.
    excluded_coverage_codes: tuple = (
        "00086 E", "00272 E", "00226 E", "00475 E", "00115 E", "00141 E", "00136 E",
        "00154 E", "00273 E", "00068 E", "00224 E", "00326 E", "00339 E")
    # Coverage-name fragments (any case) of add-on and engine coverages.
    excluded_name_patterns: tuple = (
        "FILE DIRECT", "EXT MB", "EXT ENGINE", "EXT TRANSMISSION", "DVCM", "TBB", "CPP",
        "EXT ROADWAY")


CHASSIS_CONTRACT_COLUMNS = ("vin", "begin_date", "end_date", "in_service_date", "package",
                            "customer", "base_model", "warranty_level")


def chassis_contracts(contracts: DataFrame, start, end,
                      rules_: ChassisContractRules = ChassisContractRules()) -> DataFrame:
    """Distinct registered chassis contracts of the standard packages overlapping [start, end].

    Comparisons are exact (a status with a trailing space does not count);
    a null in any tested column drops the row.
    """
    start, end = _as_date(start), _as_date(end)
    cond = _all(
        F.col("status") == REGISTERED,
        F.col("product_type") == "CHASSIS",
        F.col("package").isin(list(rules_.packages)),
        F.col("package_name").isin(list(rules_.package_names)),
        ~F.col("coverage_code").isin(list(rules_.excluded_coverage_codes)),
        rules.contains_none_ci(F.col("coverage_name"), rules_.excluded_name_patterns),
        F.col("end_date") >= F.lit(start),
        F.col("begin_date") <= F.lit(end),
    )
    return contracts.where(cond) \
        .select(*CHASSIS_CONTRACT_COLUMNS).distinct()


@dataclass(frozen=True)
class EngineContractRules:
    """Which engine contracts are rated extended engine coverage."""

    # Packages that are not extended engine coverage (engine-only and maintenance).
    excluded_packages: tuple = ("EN", "PM")
    # Price books of rated coverage.
    price_books: tuple = ("PB-NA-STD", "PB-NA-FLEET")
    # Transmission and clutch options sold on engine contracts.
    excluded_options: tuple = ("TRN-A12", "CLU-330", "TRN-DT12")


ENGINE_CONTRACT_COLUMNS = ("vin", "customer", "begin_date", "end_date", "in_service_date",
                           "package", "package_name", "engine_model", "emission_group")


def engine_contracts(contracts: DataFrame,
                     rules_: EngineContractRules = EngineContractRules()) -> DataFrame:
    """Distinct registered engine contracts of the rated price books; no date filter."""
    cond = _all(
        F.col("status") == REGISTERED,
        F.col("product_type") == "ENGINE",
        F.col("product_subtype") == "ENGINE",
        ~F.col("package").isin(list(rules_.excluded_packages)),
        F.col("price_book").isin(list(rules_.price_books)),
        ~F.col("coverage_option").isin(list(rules_.excluded_options)),
    )
    return contracts.where(cond) \
        .select(*ENGINE_CONTRACT_COLUMNS).distinct()


ENGINE_COVERAGE_COLUMNS = ("vin", "engine_model", "emission_group", "in_service_date", "months",
                           "miles", "package", "begin_date", "end_date", "torque",
                           "torque_class", "vocation", "vocation_category", "deductible",
                           "package_type")


def engine_coverages(contracts: DataFrame, min_in_service="2014-01-01") -> DataFrame:
    """Distinct registered engine coverages in service from ``min_in_service``.

    The population of the rate-accuracy job; dates are kept as stored.
    """
    cond = _all(F.col("product_type") == "ENGINE",
                F.col("status") == REGISTERED,
                F.col("in_service_date") >= F.lit(_as_date(min_in_service)))
    return (contracts.where(cond)
            .withColumn("torque_class", rules.torque_class(F.col("torque")))
            .withColumn("vocation_category", rules.vocation_category(F.col("vocation")))
            .select(*ENGINE_COVERAGE_COLUMNS).distinct())


# ------------------------------------------------------------------- claims

@dataclass(frozen=True)
class ChassisClaimRules:
    # Component codes containing this fragment (any case) are excluded.
    excluded_component_fragment: str = "F9"
    # Failed-part text containing this word (any case) marks a towing claim.
    excluded_text_fragment: str = "TOWING"


CHASSIS_CLAIM_KEYS = ("vin", "claim_id", "paid_date", "in_service_date", "customer",
                      "base_model", "component_code", "warranty_level", "dealer_name",
                      "dealer_code", "dealer_type_code", "component_desc", "build_date",
                      "odometer", "failure_date")


def chassis_claims(claim_lines: DataFrame, start, end,
                   rules_: ChassisClaimRules = ChassisClaimRules()) -> DataFrame:
    """Extended chassis claims paid in [start, end], cost summed over the descriptive keys.

    Repeated identical lines each count, as the warehouse view sums them.
    """
    start, end = _as_date(start), _as_date(end)
    cond = _all(
        F.col("claim_type") == "EXTENDED",
        F.col("product_type") == "CHASSIS",
        F.col("paid_date").between(F.lit(start), F.lit(end)),
        rules.contains_none_ci(F.col("component_code"), [rules_.excluded_component_fragment]),
        rules.contains_none_ci(F.col("failed_part_text"), [rules_.excluded_text_fragment]),
    )
    return (claim_lines.where(cond)
            .groupBy(*CHASSIS_CLAIM_KEYS)
            .agg(F.sum("cost").alias("total_cost")))


@dataclass(frozen=True)
class EngineClaimRules:
    # Claim statuses of settled claims.
    statuses: tuple = ("PAID_IN_FULL", "MODIFIED")
    replacement_flag: str = "N"


ENGINE_CLAIM_KEYS = ("vin", "claim_id", "paid_date", "in_service_date", "customer",
                     "engine_model", "emission_group", "failed_part_code", "failed_part_desc",
                     "dealer_name", "dealer_type_code", "build_date", "odometer", "failure_date")


def engine_claims(claim_lines: DataFrame, start, end,
                  rules_: EngineClaimRules = EngineClaimRules()) -> DataFrame:
    """Settled, non-replacement extended engine claims paid in [start, end]."""
    start, end = _as_date(start), _as_date(end)
    cond = _all(
        F.col("claim_type") == "EXTENDED",
        F.col("product_type") == "ENGINE",
        F.col("claim_status").isin(list(rules_.statuses)),
        F.col("replacement_flag") == rules_.replacement_flag,
        F.col("paid_date").between(F.lit(start), F.lit(end)),
    )
    return (claim_lines.where(cond)
            .groupBy(*ENGINE_CLAIM_KEYS)
            .agg(F.sum("cost").alias("total_cost")))


MAINTENANCE_CLAIM_KEYS = ("vin", "claim_id", "paid_date", "in_service_date", "component_code")


def maintenance_claims(claim_lines: DataFrame, service_prices: DataFrame,
                       first_year: int = 2018, last_year: int = 2022) -> DataFrame:
    """Maintenance-contract claims for priced services paid in the given years.

    The service list is a semi-join against the price list (never collected
    to the driver); paid, labour and parts amounts are summed per claim.
    """
    lines = claim_lines.where(
        (F.col("claim_type") == "MAINTENANCE_CONTRACT")
        & (F.col("paid_date") >= F.lit(dt.date(first_year, 1, 1)))
        & (F.col("paid_date") <= F.lit(dt.date(last_year, 12, 31))))
    services = service_prices.select("component_code").distinct()
    return (lines.join(services, "component_code", "left_semi")
            .groupBy(*MAINTENANCE_CLAIM_KEYS)
            .agg(F.sum("cost").alias("paid_amount"),
                 F.sum("labor_amount").alias("labor_amount"),
                 F.sum("parts_amount").alias("parts_amount")))


def vehicle_specs(vehicles: DataFrame, claims: DataFrame) -> DataFrame:
    """Distinct vehicle rows (with build options) of the VINs in ``claims``."""
    return vehicles.join(claims.select("vin").distinct(), "vin", "left_semi").distinct()


# ------------------------------------------------------- rate-job extracts

FORECAST_KEYS = ("vin", "engine_model", "package", "coverage_code", "months", "miles", "torque",
                 "vocation", "deductible", "current_rate")


def forecast_inputs(unit_forecasts: DataFrame) -> DataFrame:
    """Registered unit forecasts, remaining cost summed per unit and coverage attributes."""
    return (unit_forecasts
            .where((F.col("status") == REGISTERED) & F.col("engine_model").isNotNull())
            .groupBy(*FORECAST_KEYS)
            .agg(F.sum("remaining_cost").alias("remaining_cost"))
            .withColumn("torque_class", rules.torque_class(F.col("torque")))
            .select("vin", "engine_model", "package", "coverage_code", "months", "miles", "torque",
                    "torque_class", "vocation", "deductible", "current_rate", "remaining_cost"))


def lines_to_cutoff(claim_lines: DataFrame, repair_cutoff, paid_cutoff,
                    first_paid_year: int = 2014) -> DataFrame:
    """Extended, non-replacement engine lines repaired by ``repair_cutoff`` and paid from
    ``first_paid_year`` up to ``paid_cutoff``."""
    return claim_lines.where(_all(
        F.col("claim_type") == "EXTENDED",
        F.col("product_type") == "ENGINE",
        F.col("replacement_flag") == "N",
        F.col("paid_date") >= F.lit(dt.date(first_paid_year, 1, 1)),
        F.col("paid_date") <= F.lit(_as_date(paid_cutoff)),
        F.col("repair_date") <= F.lit(_as_date(repair_cutoff)),
    ))


def actuals_to_cutoff(claim_lines: DataFrame, repair_cutoff, paid_cutoff,
                      first_paid_year: int = 2014) -> DataFrame:
    """Cost per unit, component and in-service date of :func:`lines_to_cutoff`.

    Repeated lines count each time.
    """
    return (lines_to_cutoff(claim_lines, repair_cutoff, paid_cutoff, first_paid_year)
            .groupBy("vin", "component_code", "in_service_date")
            .agg(F.sum("cost").alias("actual_cost")))
