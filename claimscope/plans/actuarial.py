"""Actuarial reports: reserves, survival of components, batch alerts, loss experience, dealer index.

Each first reduces claim lines or contracts to histograms by calendar month, day count or
component, whose size depends on the calendar and the parts list and not on the fleet. What
needs an order (cumulative cost, numbers at risk, running products) runs on those.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import calendar_month_diff, null_sentinel
from ..sources.sinks import write_table
from ..sources.tables import Tables
from .claims import MONEY, distinct_lines

AS_OF = dt.date(2023, 6, 30)
OBSERVED_TO = dt.date(2023, 12, 31)
#: A contract's years are counted in so many days, and a vehicle's first year has as many.
YEAR_DAYS = 365
#: A batch is reported from so many failures, this many standard deviations above the expected.
LEAST_FAILURES = 3
ALERT_DEVIATIONS = 3
REPAIR_TYPES = ("EXTENDED", "BASE")


def _ratio(numerator: Column, denominator: Column) -> Column:
    """Quotient of two sums as a double, null where the second isn't positive."""
    return F.when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


# ------------------------------------------------------------------ reserve

def payment_triangle(claim_lines: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Extended cost per product type, failure month and lag, in months from failure to payment."""
    known = (F.col("failure_date") <= F.lit(as_of)) & (F.col("paid_date") <= F.lit(as_of))
    lines = distinct_lines(claim_lines.where((F.col("claim_type") == "EXTENDED") & known),
                           ["product_type", "failure_date", "paid_date", "cost"])
    lag = F.greatest(calendar_month_diff(F.col("failure_date"), F.col("paid_date")), F.lit(0))
    return (lines.groupBy("product_type", F.trunc("failure_date", "month").alias("failure_month"), lag.alias("lag"))
            .agg(F.coalesce(F.sum("cost"), F.lit(0)).cast(MONEY).alias("cost")))


def development_factors(triangle: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """By what the cost paid up to each lag grows to the next one, over all months old enough.

    ``factor`` is 1 where nothing, or less, was paid up to the lag.
    """
    month = ["product_type", "failure_month"]
    age = calendar_month_diff(F.col("failure_month"), F.lit(as_of))
    cells = (triangle.select(*month).distinct().withColumn("age", age)
             .withColumn("lag", F.explode(F.sequence(F.lit(0), "age"))).join(triangle, [*month, "lag"], "left"))
    by_lag = Window.partitionBy(*month).orderBy("lag")
    paid = cells.withColumn("paid", F.coalesce(F.sum("cost").over(by_lag), F.lit(0)))
    return (paid.withColumn("next_paid", F.lead("paid").over(by_lag)).where("lag < age")
            .groupBy("product_type", "lag").agg(F.coalesce(_ratio(F.sum("next_paid"), F.sum("paid")), F.lit(1.0)).alias("factor")))


def warranty_reserve(triangle: DataFrame, factors: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Cost still to be paid for past failures, per product type and failure month.

    A month's cost so far grows by the factors of all lags it has yet to reach, up to the age
    of the oldest month.
    """
    later = Window.partitionBy("product_type").orderBy(F.desc("lag"))
    to_come = factors.select("product_type", F.col("lag").alias("age"), F.product("factor").over(later).alias("development_factor"))
    months = (triangle.groupBy("product_type", "failure_month").agg(F.sum("cost").cast(MONEY).alias("paid_cost"))
              .withColumn("age", calendar_month_diff(F.col("failure_month"), F.lit(as_of))))
    ultimate = F.col("paid_cost").cast("double") * F.col("development_factor")
    return (months.join(to_come, ["product_type", "age"], "left")
            .withColumn("development_factor", F.coalesce("development_factor", F.lit(1.0)))
            .select("product_type", "failure_month", "paid_cost", "development_factor", ultimate.alias("ultimate_cost"),
                    (ultimate - F.col("paid_cost").cast("double")).alias("reserve")))


# -------------------------------------------------- failures of components

def _fleet(vehicles: DataFrame, column: str) -> DataFrame:
    """Each vehicle in service once, with a further column."""
    return vehicles.where("in_service_date is not null").select("vin", "in_service_date", column).dropDuplicates(["vin"])


def _failures(claim_lines: DataFrame) -> DataFrame:
    return claim_lines.where(F.col("claim_type").isin(*REPAIR_TYPES) & F.col("component_code").isNotNull()
                             & F.col("failure_date").isNotNull()).select("vin", "component_code", "failure_date")


def component_survival(vehicles: DataFrame, claim_lines: DataFrame, observed_to: dt.date = OBSERVED_TO) -> DataFrame:
    """Kaplan-Meier estimate of vehicles without a first failure, per component and month in service.

    Vehicles observed for at least ``t`` months are at risk at ``t`` unless they failed before.
    Those that failed before are counted from two histograms of the failing vehicles only, by
    month of failure and by last month observed, so no row per vehicle and month arises.
    """
    end = F.lit(observed_to)
    fleet = (_fleet(vehicles, "vin").where(F.col("in_service_date") <= end)
             .withColumn("observed", calendar_month_diff(F.col("in_service_date"), end)))
    first = _failures(claim_lines).where(F.col("failure_date") <= end).groupBy("vin", "component_code").agg(
        F.min("failure_date").alias("failure_date"))
    month = F.greatest(calendar_month_diff(F.col("in_service_date"), F.col("failure_date")), F.lit(0))
    failed = (first.join(fleet, "vin").groupBy("component_code", month.alias("months"), "observed")
              .agg(F.count("*").alias("n")))
    events = F.inline(F.array(F.struct("months", F.col("n").alias("failures"), F.lit(0).cast("long").alias("last_seen")),
                              F.struct(F.col("observed").alias("months"), F.lit(0).cast("long").alias("failures"),
                                       F.col("n").alias("last_seen"))))
    by_month = Window.partitionBy("component_code").orderBy("months")
    before = by_month.rowsBetween(Window.unboundedPreceding, -1)
    gone = (failed.select("component_code", events).groupBy("component_code", "months")
            .agg(F.sum("failures").alias("failures"), F.sum("last_seen").alias("last_seen"))
            .withColumn("gone", F.coalesce(F.sum(F.col("failures") - F.col("last_seen")).over(before), F.lit(0)))
            .where("failures > 0"))

    # One row for each month that any vehicle was observed, as the fleet's ages have gaps.
    ages = fleet.groupBy("observed").agg(F.count("*").alias("n"))
    seen = (ages.select(F.explode(F.sequence(F.lit(0), "observed")).alias("months"), "n")
            .groupBy("months").agg(F.sum("n").alias("seen")))
    at_risk = F.col("seen") - F.col("gone")
    return (gone.join(seen, "months").withColumn("at_risk", at_risk)
            .withColumn("survival", F.product(1 - F.col("failures") / F.col("at_risk")).over(by_month))
            .select("component_code", "months", "at_risk", "failures", "survival"))


def build_batch_alerts(vehicles: DataFrame, claim_lines: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Build months whose vehicles fail unusually often for a component in their first year.

    ``expected`` failures are the component's share of failing vehicles in the whole fleet times
    the month's vehicles. Only vehicles whose first year is over count.
    """
    fleet = (_fleet(vehicles, "build_date").where(F.date_add("in_service_date", YEAR_DAYS) <= F.lit(as_of))
             .withColumn("build_month", F.trunc("build_date", "month")))
    age = F.date_diff("failure_date", "in_service_date")
    failing = (_failures(claim_lines).distinct().join(fleet, "vin").where(age.between(0, YEAR_DAYS - 1))
               .select("vin", "component_code", "build_month").distinct()
               .groupBy("component_code", "build_month").agg(F.count("*").alias("failures")))
    built = write_table(fleet.groupBy("build_month").agg(F.count("*").alias("vehicles")), "vehicles_built")
    everyone = built.agg(F.sum("vehicles").alias("all_vehicles"))
    component = Window.partitionBy("component_code")
    expected = F.col("vehicles") * F.sum("failures").over(component) / F.col("all_vehicles")
    limit = F.col("expected") + ALERT_DEVIATIONS * F.sqrt("expected")
    return (failing.join(built, "build_month").join(F.broadcast(everyone)).withColumn("expected", expected)
            .select("component_code", "build_month", "vehicles", "failures", "expected",
                    ((F.col("failures") >= LEAST_FAILURES) & (F.col("failures") > limit)).alias("alert")))


# --------------------------------------------------------- loss experience

def package_loss_experience(contracts: DataFrame, claim_lines: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Vehicle-years covered, extended claims and cost per vehicle-year, by package and year of cover.

    A claim line counts in every contract of its vehicle and product type that covers its
    failure. Contracts are counted by their length in days before they are split into years.
    """
    known = [null_sentinel(F.col(c)).isNotNull() for c in ("begin_date", "end_date")]
    valid = contracts.where((F.col("status") == "REGISTERED") & known[0] & known[1]
                            & (F.col("begin_date") <= F.least("end_date", F.lit(as_of))))
    covers = valid.select("vin", "product_type", "package", "begin_date", "end_date").distinct()
    group = ["product_type", "package", "coverage_year"]

    days = F.date_diff(F.least("end_date", F.lit(as_of)), "begin_date") + 1
    year = F.explode(F.sequence(F.lit(1), F.ceil(F.col("days") / YEAR_DAYS).cast("int")))
    in_year = F.least(F.col("days") - YEAR_DAYS * (F.col("coverage_year") - 1), F.lit(YEAR_DAYS))
    exposure = (covers.groupBy("product_type", "package", days.alias("days")).agg(F.count("*").alias("n"))
                .withColumn("coverage_year", year).groupBy(*group)
                .agg((F.sum(in_year * F.col("n")) / YEAR_DAYS).alias("exposure_years")))

    lines = distinct_lines(claim_lines.where((F.col("claim_type") == "EXTENDED") & (F.col("failure_date") <= F.lit(as_of))),
                           ["claim_id", "vin", "product_type", "failure_date", "cost"])
    inside = F.col("failure_date").between(F.col("begin_date"), F.col("end_date"))
    of_year = 1 + F.floor(F.date_diff("failure_date", "begin_date") / YEAR_DAYS)
    losses = (lines.join(covers, ["vin", "product_type"]).where(inside).withColumn("coverage_year", of_year.cast("int"))
              .groupBy(*group, "claim_id").agg(F.sum("cost").alias("cost"))
              .groupBy(*group).agg(F.count("*").alias("claims"), F.sum("cost").alias("cost")))
    return exposure.join(losses, on=[exposure[c].eqNullSafe(losses[c]) for c in group], how="left").select(
        *(exposure[c] for c in group), "exposure_years", F.coalesce("claims", F.lit(0)).alias("claims"),
        F.coalesce("cost", F.lit(0)).cast(MONEY).alias("cost"),
        (F.coalesce("cost", F.lit(0)).cast("double") / F.col("exposure_years")).alias("cost_per_year"))


def dealer_cost_index(claim_lines: DataFrame) -> DataFrame:
    """Per dealer, extended repair cost over what the same repairs cost on average at all dealers.

    A repair is one component in one claim. Repairs are summed by dealer and component first, so
    the averages over all dealers come from those sums.
    """
    lines = distinct_lines(claim_lines.where("claim_type = 'EXTENDED' and component_code is not null and cost is not null"),
                           ["dealer_code", "claim_id", "component_code", "cost"])
    repairs = (lines.groupBy("dealer_code", "claim_id", "component_code").agg(F.sum("cost").alias("cost"))
               .groupBy("dealer_code", "component_code").agg(F.count("*").alias("repairs"), F.sum("cost").alias("cost")))
    everywhere = Window.partitionBy("component_code")
    average = F.sum("cost").over(everywhere).cast("double") / F.sum("repairs").over(everywhere)
    return (repairs.withColumn("average", average).groupBy("dealer_code")
            .agg(F.sum("repairs").alias("repairs"), F.sum("cost").cast(MONEY).alias("actual_cost"),
                 F.sum(F.col("repairs") * F.col("average")).alias("expected_cost"))
            .withColumn("cost_index", _ratio(F.col("actual_cost"), F.col("expected_cost"))))


# ---------------------------------------------------- reports over tables

def warranty_reserve_report(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF,
                            factors_path: str | None = None) -> DataFrame:
    """The whole reserve job; its table of development factors is written to ``factors_path``."""
    triangle = write_table(payment_triangle(Tables(spark, base_dir).claim_lines, as_of), "payment_triangle")
    factors = write_table(development_factors(triangle, as_of), "development_factors", factors_path)
    return warranty_reserve(triangle, factors, as_of)


def component_survival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return component_survival(t.vehicles, t.claim_lines)


def build_batch_alerts_report(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF,
                              alerts_path: str | None = None) -> DataFrame:
    """The whole early-warning job; its rows are written to ``alerts_path`` and read back."""
    t = Tables(spark, base_dir)
    return write_table(build_batch_alerts(t.vehicles, t.claim_lines, as_of), "build_batch_alerts", alerts_path)


def package_loss_experience_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return package_loss_experience(t.contracts, t.claim_lines)


def dealer_cost_index_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return dealer_cost_index(Tables(spark, base_dir).claim_lines)
