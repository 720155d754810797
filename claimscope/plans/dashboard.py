"""Chassis and engine warranty dashboards.

The same panels serve both products; a :class:`DashboardPreset` says which
contracts and claims to load, what identifies a covered unit, which column
classifies claims and components, and which portfolios to cut.

Panels (all keyed by ``portfolio`` when built for a dashboard):

* monthly cost and claim count per vehicle class or engine model
* monthly active units, cost, claims, cost per claim and per unit
* customer scorecard and dealer scorecard for the latest three months
* component trend: latest three months against the three before
* failure profiles: cost by build year, claims by odometer, cost by months in service
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.dates import ReportingPeriod, calendar_month_diff
from ..operators import exposure
from ..sources import extracts
from ..sources.tables import Tables

# Standard run settings: the month the dashboards are produced in and the
# number of whole months they cover.
DEFAULT_AS_OF = dt.date(2023, 7, 15)
DEFAULT_MONTHS = 13
# Customers need this many active units to enter the top-customer list.
TOP_CUSTOMER_MIN_UNITS = 500
TOP_CUSTOMER_COUNT = 20

CHASSIS_UNIT_KEY = ("vin", "customer", "in_service_date", "base_model", "warranty_level")
ENGINE_UNIT_KEY = ("vin", "customer", "in_service_date", "engine_model", "emission_group",
                   "package_name")


# ------------------------------------------------------------------ panels

def with_vehicle_class(claims: DataFrame) -> DataFrame:
    return claims.withColumn("vehicle_class",
                             rules.vehicle_class(F.col("warranty_level"), F.col("base_model")))


def monthly_cost_by_model(claims: DataFrame, period: ReportingPeriod, model_col: str,
                          keys: Sequence[str] = ()) -> DataFrame:
    """Cost and claim rows for every month x model (full, zero-filled grid)."""
    return exposure.monthly_totals(claims, period, [*keys, model_col]) \
        .select(*keys, "month_end", model_col, "total_cost", "claim_count")


def monthly_cpc_cpu(contracts: DataFrame, claims: DataFrame, period: ReportingPeriod,
                    unit_key: Sequence[str]) -> DataFrame:
    """Active units, cost, claim rows, cost per claim and per unit for each month."""
    units = exposure.active_units_by_month(exposure.clear_sentinel_dates(contracts), period,
                                           unit_key)
    totals = exposure.monthly_totals(claims, period)
    return (units.join(totals, "month_end", "left")
            .select("month_end", "active_units", "total_cost", "claim_count",
                    rules.guarded_ratio(F.col("total_cost"), F.col("claim_count")).alias("cpc"),
                    rules.guarded_ratio(F.col("total_cost"), F.col("active_units")).alias("cpu")))


def customer_scorecard(contracts: DataFrame, claims: DataFrame, period: ReportingPeriod,
                       window: tuple[int, int] = (1, 3), mode: str = "any",
                       keys: Sequence[str] = ()) -> DataFrame:
    """Cost, claims, active units, CPU and CPC per customer in a trailing window.

    A customer needs a claim somewhere in the period and at least one unit
    with a contract overlapping the window.
    """
    keys = list(keys)
    lo, hi = period.window(*window)
    units = exposure.overlapping_units(exposure.clear_sentinel_dates(contracts), lo, hi, mode,
                                       keys)
    totals = exposure.window_totals(claims.where(F.col("customer").isNotNull()),
                                    [*keys, "customer"], {"w": (lo, hi)})
    return (totals.join(units, [*keys, "customer"], "inner")
            .where(F.col("active_units") > 0)
            .select(*keys, "customer", F.col("w_cost").alias("total_cost"),
                    F.col("active_units").cast("bigint").alias("active_units"),
                    F.col("w_count").alias("claim_count"))
            .withColumn("cpu", rules.guarded_ratio(F.col("total_cost"), F.col("active_units")))
            .withColumn("cpc", rules.guarded_ratio(F.col("total_cost"), F.col("claim_count"))))


def top_customers(scorecard: DataFrame, min_units: int = TOP_CUSTOMER_MIN_UNITS,
                  n: int = TOP_CUSTOMER_COUNT) -> DataFrame:
    """The ``n`` costliest customers with at least ``min_units`` active units, ranked."""
    ranked = Window.orderBy(F.col("total_cost").desc(), F.col("customer").asc())
    return (scorecard.where(F.col("active_units") >= min_units)
            .orderBy(F.col("total_cost").desc(), F.col("customer").asc()).limit(n)
            .withColumn("rank", F.row_number().over(ranked).cast("int"))
            .select("rank", "customer", "total_cost", "active_units", "claim_count", "cpu", "cpc"))


def dealer_scorecard(claims: DataFrame, period: ReportingPeriod,
                     window: tuple[int, int] = (1, 3), keys: Sequence[str] = ()) -> DataFrame:
    """Cost, claims and CPC per dealer (``code_name``) and type code in a trailing window.

    Totals are per dealer over all its type codes, so a dealer listed with
    two type codes shows the same totals on both rows. One aggregate per
    dealer computes the totals and collects the dealer's type codes (a set
    bounded by the code list; wrapped in a struct so a null code is kept),
    which are then exploded into one row each.
    """
    keys = list(keys)
    lo, hi = period.window(*window)
    label = (rules.dealer_label(F.col("dealer_code"), F.col("dealer_name"))
             if "dealer_code" in claims.columns else F.col("dealer_name"))
    labelled = (claims.withColumn("dealer", label)
                .where(F.col("dealer").isNotNull()))
    types = F.collect_set(F.struct("dealer_type_code")).alias("_types")
    totals = exposure.window_totals(labelled, [*keys, "dealer"], {"w": (lo, hi)},
                                    extra=[types])
    return (totals.select(*keys, "dealer", F.explode("_types").alias("_t"),
                          F.col("w_cost").alias("total_cost"),
                          F.col("w_count").alias("claim_count"))
            .select(*keys, "dealer", F.col("_t.dealer_type_code").alias("dealer_type_code"),
                    "total_cost", "claim_count")
            .withColumn("cpc", rules.guarded_ratio(F.col("total_cost"), F.col("claim_count"))))


def component_change(claims: DataFrame, period: ReportingPeriod, desc_col: str,
                     keys: Sequence[str] = ()) -> DataFrame:
    """Cost in the latest three months, the three before, and the relative change."""
    windows = {"latest": period.window(1, 3), "prior": period.window(4, 6)}
    totals = exposure.window_totals(claims.where(F.col(desc_col).isNotNull()),
                                    [*keys, desc_col], windows, with_counts=False)
    change = F.when(F.col("prior_cost") > 0,
                    (F.col("latest_cost") - F.col("prior_cost")).cast("double")
                    / F.col("prior_cost").cast("double")).otherwise(F.lit(0.0))
    return totals.select(*keys, desc_col, "latest_cost", "prior_cost",
                         change.alias("change_ratio"))


def failure_profiles(claims: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Cost by build year, distinct claims by odometer and in-service year, cost by MIS.

    One row per profile and bucket; rows with a null key are left out. The
    claims are read once: each claim becomes one row per profile it has a
    bucket in. Only the odometer profile keeps the claim id, to count it once,
    so the cost profiles are summed in every task before the shuffle.
    """
    keys = list(keys)
    isd, fd, bd = F.col("in_service_date"), F.col("failure_date"), F.col("build_date")

    def entry(profile: str, bucket: Column, in_service_year: Column) -> Column:
        return F.struct(F.lit(profile).alias("profile"), bucket.cast("bigint").alias("bucket"),
                        in_service_year.cast("int").alias("in_service_year"))

    no_year = F.lit(None)
    entries = F.array(
        F.when(bd.isNotNull(), entry("build_year", F.year(bd), no_year)),
        F.when(F.col("odometer").isNotNull() & isd.isNotNull(),
               entry("odometer", F.col("odometer"), F.year(isd))),
        F.when(fd.isNotNull() & isd.isNotNull(),
               entry("mis", calendar_month_diff(isd, fd), no_year)))
    counted = F.when(F.col("_p.profile") == "odometer", F.col("claim_id"))
    rows = (claims.select(*keys, "claim_id", "total_cost",
                          F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("_p"))
            .select(*keys, counted.alias("_claim"), "total_cost", "_p.profile", "_p.bucket",
                    "_p.in_service_year"))
    bucket = [*keys, "profile", "bucket", "in_service_year"]
    grouped = (rows.groupBy(*bucket, "_claim").agg(F.sum("total_cost").alias("_cost"))
               .groupBy(*bucket).agg(F.sum("_cost").alias("_cost"), F.count("_claim").alias("_claims")))
    value = F.when(F.col("profile") == "odometer", F.col("_claims")).otherwise(F.col("_cost"))
    return grouped.select(*keys, "profile", "bucket", "in_service_year",
                          value.cast("decimal(38,2)").alias("value"))


def with_dealer_type(claims: DataFrame) -> DataFrame:
    """Claims with the dealer's type in place of its code; rows then equal count once."""
    typed = rules.dealer_type(F.col("dealer_type_code"))
    return claims.withColumn("dealer_type_code", typed).distinct()


def dealer_types(claims: DataFrame) -> DataFrame:
    """Distinct (dealer_name, dealer_type) with the type derived from the type code."""
    return (claims.select("dealer_name",
                          rules.dealer_type(F.col("dealer_type_code")).alias("dealer_type"))
            .distinct())


# -------------------------------------------------------------- portfolios

@dataclass(frozen=True)
class Portfolio:
    """A named slice of contracts and claims.

    ``kind`` is ``broad`` (three-month scorecards plus the component trend)
    or ``component`` (scorecards over all months plus failure profiles).
    ``contracts`` and ``claims`` are SQL predicates over the cleaned rows;
    None means every row.
    """

    name: str
    kind: str
    contracts: str | None = None
    claims: str | None = None


# Chassis portfolios: all contracts; the P4 platform (contracts by exact
# base model, claims by vehicle class with both service and failure dates);
# and six P4 components by component code: oil seal, heated mirror,
# radiator, wiring harness, auxiliary heater and A/C compressor.
P4_CONTRACT_MODELS = ("PT126SLP", "PT126DC", "PE116SLP", "PE116DC")
P4_COMPONENTS = ("018-002-011", "002-010-037", "042-002-001", "034-004-217", "001-003-034",
                 "001-001-002")
_P4_CONTRACTS = "base_model IN ({})".format(", ".join(f"'{m}'" for m in P4_CONTRACT_MODELS))
_P4_CLAIMS = ("vehicle_class = 'P4' AND in_service_date IS NOT NULL "
              "AND failure_date IS NOT NULL")
CHASSIS_PORTFOLIOS = (
    Portfolio("ALL", "broad"),
    Portfolio("P4", "broad", _P4_CONTRACTS, _P4_CLAIMS),
    *[Portfolio(code, "component", _P4_CONTRACTS, f"{_P4_CLAIMS} AND component_code = '{code}'")
      for code in P4_COMPONENTS],
)

# Engine portfolios: all engines; the GHG17 emission group (claims also need
# both dates); and five GHG17 failed parts: fuel pump, injector, NOx sensor
# (two part codes), belt tensioner and air compressor.
_GHG17_CONTRACTS = "emission_group = 'GHG17'"
_GHG17_CLAIMS = ("emission_group = 'GHG17' AND in_service_date IS NOT NULL "
                 "AND failure_date IS NOT NULL")
ENGINE_PART_PORTFOLIOS = (
    ("FUEL_PUMP", ("07206",)),
    ("INJECTOR", ("07091",)),
    ("NOX_SENSOR", ("14501", "14502")),
    ("BELT_TENSIONER", ("20266",)),
    ("AIR_COMPRESSOR", ("13001",)),
)
ENGINE_PORTFOLIOS = (
    Portfolio("ALL", "broad"),
    Portfolio("GHG17", "broad", _GHG17_CONTRACTS, _GHG17_CLAIMS),
    *[Portfolio(name, "component", _GHG17_CONTRACTS,
                "{} AND failed_part_code IN ({})".format(
                    _GHG17_CLAIMS, ", ".join(f"'{c}'" for c in codes)))
      for name, codes in ENGINE_PART_PORTFOLIOS],
)


@dataclass(frozen=True)
class DashboardPreset:
    product: str
    unit_key: tuple
    model_col: str
    desc_col: str
    customer_mode: str
    portfolios: tuple = field(default_factory=tuple)

    def load_contracts(self, tables: Tables, period: ReportingPeriod) -> DataFrame:
        if self.product == "CHASSIS":
            return extracts.chassis_contracts(tables.contracts, period.start, period.end)
        return extracts.engine_contracts(tables.contracts)

    def load_claims(self, tables: Tables, period: ReportingPeriod) -> DataFrame:
        if self.product == "CHASSIS":
            return with_vehicle_class(
                extracts.chassis_claims(tables.claim_lines, period.start, period.end))
        return with_dealer_type(extracts.engine_claims(tables.claim_lines, period.start, period.end))


CHASSIS = DashboardPreset("CHASSIS", CHASSIS_UNIT_KEY, "vehicle_class", "component_desc", "any",
                          CHASSIS_PORTFOLIOS)
ENGINE = DashboardPreset("ENGINE", ENGINE_UNIT_KEY, "engine_model", "failed_part_desc",
                         "exactly_one", ENGINE_PORTFOLIOS)


def _tag(df: DataFrame, portfolios: Sequence[Portfolio], attr: str) -> DataFrame:
    """Explode each row into one row per portfolio whose predicate it meets."""
    names = [F.when(F.expr(getattr(p, attr)) if getattr(p, attr) else F.lit(True),
                    F.lit(p.name)) for p in portfolios]
    matched = F.filter(F.array(*names), lambda x: x.isNotNull())
    return df.withColumn("portfolio", F.explode(matched))


# ---------------------------------------------------- reports over tables
#
# Each report reads the warehouse tables under ``base_dir`` and returns the
# panel for the standard run (``as_of`` and period length are parameters).

def _period(as_of, n_months) -> ReportingPeriod:
    return ReportingPeriod.of(as_of, n_months)


def chassis_claims_for(tables: Tables, period: ReportingPeriod) -> DataFrame:
    return with_vehicle_class(extracts.chassis_claims(tables.claim_lines, period.start,
                                                      period.end))


def monthly_cpc_cpu_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                           n_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Chassis: active units, cost, claims, CPC and CPU per month of the period."""
    t, p = Tables(spark, base_dir), _period(as_of, n_months)
    return monthly_cpc_cpu(extracts.chassis_contracts(t.contracts, p.start, p.end),
                           extracts.chassis_claims(t.claim_lines, p.start, p.end), p,
                           CHASSIS_UNIT_KEY)


def engine_monthly_cpc_cpu_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                                  n_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Engine: active units (a VIN once per package name), cost, claims, CPC and CPU per month."""
    t, p = Tables(spark, base_dir), _period(as_of, n_months)
    return monthly_cpc_cpu(extracts.engine_contracts(t.contracts),
                           extracts.engine_claims(t.claim_lines, p.start, p.end), p,
                           ENGINE_UNIT_KEY)


def engine_active_units_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                               n_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Distinct engine units under an active contract at each month end."""
    t, p = Tables(spark, base_dir), _period(as_of, n_months)
    contracts = exposure.clear_sentinel_dates(extracts.engine_contracts(t.contracts))
    return exposure.active_units_by_month(contracts, p, ENGINE_UNIT_KEY)


def monthly_cost_by_model_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                                 n_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Chassis cost and claim rows per month and vehicle class, zero-filled."""
    t, p = Tables(spark, base_dir), _period(as_of, n_months)
    return monthly_cost_by_model(chassis_claims_for(t, p), p, "vehicle_class")


def engine_monthly_cost_by_model_report(spark: SparkSession, base_dir: str,
                                        as_of=DEFAULT_AS_OF,
                                        n_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Engine cost and claim rows per month and engine model, zero-filled."""
    t, p = Tables(spark, base_dir), _period(as_of, n_months)
    return monthly_cost_by_model(extracts.engine_claims(t.claim_lines, p.start, p.end), p,
                                 "engine_model")


def customer_scorecard_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                              n_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Chassis customers: cost, claims, active units, CPU and CPC over the latest three months."""
    t, p = Tables(spark, base_dir), _period(as_of, n_months)
    return customer_scorecard(extracts.chassis_contracts(t.contracts, p.start, p.end),
                              extracts.chassis_claims(t.claim_lines, p.start, p.end), p)


def engine_customer_scorecard_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                                     n_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Engine customers: cost, claims, active units, CPU and CPC over the latest three months.

    A unit is active when its VIN has exactly one contract row in the window.
    """
    t, p = Tables(spark, base_dir), _period(as_of, n_months)
    claims = with_dealer_type(extracts.engine_claims(t.claim_lines, p.start, p.end))
    return customer_scorecard(extracts.engine_contracts(t.contracts), claims, p,
                              mode="exactly_one")


def top_customers_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                         n_months: int = DEFAULT_MONTHS,
                         min_units: int = TOP_CUSTOMER_MIN_UNITS,
                         n: int = TOP_CUSTOMER_COUNT) -> DataFrame:
    """The costliest chassis customers among those with many active units."""
    return top_customers(customer_scorecard_report(spark, base_dir, as_of, n_months),
                         min_units, n)


def engine_customer_units_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                                 n_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Engine customers' units whose VIN has exactly one contract row in the latest three months."""
    t, p = Tables(spark, base_dir), _period(as_of, n_months)
    lo, hi = p.window(1, 3)
    contracts = exposure.clear_sentinel_dates(extracts.engine_contracts(t.contracts))
    return exposure.overlapping_units(contracts, lo, hi, "exactly_one") \
        .select("customer", F.col("active_units").cast("bigint"))


def engine_dealer_scorecard_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                                   n_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Engine dealers by name and type: cost, claims and CPC over the latest three months."""
    t, p = Tables(spark, base_dir), _period(as_of, n_months)
    claims = with_dealer_type(extracts.engine_claims(t.claim_lines, p.start, p.end))
    return (dealer_scorecard(claims.drop("dealer_code"), p)
            .withColumnsRenamed({"dealer": "dealer_name", "dealer_type_code": "dealer_type"}))


def dealer_scorecard_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                            n_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Chassis dealers: cost, claims and CPC over the latest three months."""
    t, p = Tables(spark, base_dir), _period(as_of, n_months)
    return dealer_scorecard(extracts.chassis_claims(t.claim_lines, p.start, p.end), p)


def component_change_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                            n_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Chassis component descriptions: latest three months against the three before."""
    t, p = Tables(spark, base_dir), _period(as_of, n_months)
    return component_change(extracts.chassis_claims(t.claim_lines, p.start, p.end), p,
                            "component_desc")


def engine_part_change_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                              n_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Engine failed-part descriptions: latest three months against the three before."""
    t, p = Tables(spark, base_dir), _period(as_of, n_months)
    return component_change(extracts.engine_claims(t.claim_lines, p.start, p.end), p,
                            "failed_part_desc")


def failure_profiles_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                            n_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Chassis failure profiles over the period's claims."""
    t, p = Tables(spark, base_dir), _period(as_of, n_months)
    return failure_profiles(extracts.chassis_claims(t.claim_lines, p.start, p.end))


def dealer_types_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                        n_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Distinct engine-claim dealers with their dealer type."""
    t, p = Tables(spark, base_dir), _period(as_of, n_months)
    return dealer_types(extracts.engine_claims(t.claim_lines, p.start, p.end))


def vehicle_class_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicle class of each distinct (warranty level, base model) on claim lines."""
    t = Tables(spark, base_dir)
    return (t.claim_lines.select("warranty_level", "base_model").distinct()
            .withColumn("vehicle_class",
                        rules.vehicle_class(F.col("warranty_level"), F.col("base_model"))))


def portfolio_monthly_cost_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                                  n_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Monthly chassis cost and claims for each chassis portfolio, overlaps in each."""
    t, p = Tables(spark, base_dir), _period(as_of, n_months)
    claims = _tag(chassis_claims_for(t, p), CHASSIS_PORTFOLIOS, "claims")
    names = spark.createDataFrame([(x.name,) for x in CHASSIS_PORTFOLIOS], "portfolio string")
    totals = exposure.monthly_totals(claims, p, ["portfolio"])
    grid = names.select("portfolio",
                        F.explode(exposure.month_ends_array(p)).alias("month_end"))
    return (grid.join(totals, ["portfolio", "month_end"], "left")
            .select("portfolio", "month_end",
                    F.coalesce("total_cost", F.lit(0).cast("decimal(38,2)")).alias("total_cost"),
                    F.coalesce("claim_count", F.lit(0).cast("bigint")).alias("claim_count")))


def portfolio_component_share(tagged_claims: DataFrame, desc_col: str = "component_desc"
                              ) -> DataFrame:
    """Per portfolio, month and component description: claim cost, claim count and the
    component's share of the portfolio's cost in that month.

    Claims without a description form their own row, so the shares of a
    portfolio-month sum to 1; the share is null when the month's cost nets
    to 0. The share window is partitioned by portfolio and month, so each
    group holds one row per component description, however many claims
    the month has.
    """
    per = (tagged_claims
           .groupBy("portfolio", F.last_day("paid_date").alias("month_end"), desc_col)
           .agg(F.coalesce(F.sum("total_cost"), F.lit(0)).cast("decimal(38,2)")
                .alias("total_cost"),
                F.count(F.lit(1)).alias("claim_count")))
    month_cost = F.sum("total_cost").over(Window.partitionBy("portfolio", "month_end"))
    return per.withColumn("cost_share", F.when(month_cost != 0, F.col("total_cost").cast("double")
                                               / month_cost.cast("double")))


def portfolio_component_share_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                                     n_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Chassis component cost shares per portfolio and month of the period."""
    t, p = Tables(spark, base_dir), _period(as_of, n_months)
    return portfolio_component_share(_tag(chassis_claims_for(t, p), CHASSIS_PORTFOLIOS,
                                          "claims"))


def chassis_contracts_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                             n_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Chassis contracts of the standard packages overlapping the period."""
    t, p = Tables(spark, base_dir), _period(as_of, n_months)
    return extracts.chassis_contracts(t.contracts, p.start, p.end)


def engine_contracts_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rated engine contracts, no date filter."""
    return extracts.engine_contracts(Tables(spark, base_dir).contracts)


def chassis_claims_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                          n_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Extended chassis claims paid in the period."""
    t, p = Tables(spark, base_dir), _period(as_of, n_months)
    return extracts.chassis_claims(t.claim_lines, p.start, p.end)


def engine_claims_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                         n_months: int = DEFAULT_MONTHS) -> DataFrame:
    """Settled, non-replacement extended engine claims paid in the period."""
    t, p = Tables(spark, base_dir), _period(as_of, n_months)
    return extracts.engine_claims(t.claim_lines, p.start, p.end)
