"""Claim-line analyses: late loads, repeat repairs, coverage gaps, cost spreads and trends.

Every report starts from distinct claim lines. Rows that share a line_id
are copies of one line, so deduplication is a ``dropDuplicates`` on
``line_id`` over just the columns a report needs: the shuffle carries a
handful of columns, not the whole line, and map-side partial aggregation
drops most copies before they leave their task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import calendar_month_diff
from ..sources.sinks import write_table
from ..sources.tables import Tables

LATE_AFTER_DAYS = 30
REPEAT_WITHIN_DAYS = 90
MAX_MIS = 120
EXPOSURE_END = dt.date(2023, 12, 1)
DEALER_COST_YEAR = 2022

MONEY = "decimal(38,2)"


def distinct_lines(claim_lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per line_id with the given columns (repeated deliveries dropped).

    Deliveries of one line are equal, so callers filter before this.
    """
    return claim_lines.select(*dict.fromkeys(["line_id", *columns])).distinct()


def _money_sum(col: str) -> Column:
    """Sum of a money column as decimal(38,2), 0 when every value is null."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY)


def late_claim_lines(claim_lines: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per paid month: lines, lines loaded more than ``late_after_days`` after payment,
    their cost and share."""
    lines = distinct_lines(claim_lines, ["paid_date", "loaded_at", "cost"])
    due = F.date_add("paid_date", late_after_days).cast("timestamp_ntz")
    late = F.col("loaded_at") > due
    return (lines.groupBy(F.trunc("paid_date", "month").alias("paid_month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(late).alias("late_lines"),
                 F.coalesce(F.sum(F.when(late, F.col("cost"))), F.lit(0)).cast(MONEY)
                 .alias("late_cost"))
            .withColumn("late_share", F.col("late_lines") / F.col("lines")))


def approx_dealer_claims(claim_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct claims per dealer code (HyperLogLog++, relative error ``rsd``).

    Sketches merge map-side, so a dealer with a third of all lines costs
    one small sketch per task, never a shuffle of its claim ids.
    """
    return (claim_lines.groupBy("dealer_code")
            .agg(F.approx_count_distinct("claim_id", rsd).alias("claims"))
            .select("dealer_code", F.greatest(F.col("claims"), F.lit(1)).cast("bigint")
                    .alias("claims")))


def component_cost_quantiles(claim_lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Line count and approximate median and 90th percentile of extended chassis
    line cost per component (rank error at most lines / ``accuracy``)."""
    lines = distinct_lines(
        claim_lines.where((F.col("claim_type") == "EXTENDED") & (F.col("product_type") == "CHASSIS")
                          & F.col("cost").isNotNull() & F.col("component_code").isNotNull()),
        ["component_code", "cost"])
    q = F.percentile_approx("cost", [0.5, 0.9], accuracy)
    return (lines.groupBy("component_code")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("component_code", "lines", F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(18,2)").alias("p90")))


def claim_frequency_by_mis(claim_lines: DataFrame, vehicles: DataFrame,
                           max_mis: int = MAX_MIS, exposure_end=EXPOSURE_END) -> DataFrame:
    """Extended claims per exposed vehicle by calendar months in service at failure.

    A vehicle is exposed at ``mis`` when its in-service month plus ``mis``
    months is no later than the month of ``exposure_end``. Exposure is a
    histogram of each vehicle's last observable month count, summed from
    the top; the histogram has one row per calendar month, whatever the
    fleet size.
    """
    spark = claim_lines.sparkSession
    first = (claim_lines
             .where((F.col("claim_type") == "EXTENDED") & F.col("failure_date").isNotNull()
                    & F.col("in_service_date").isNotNull())
             .groupBy("claim_id")
             .agg(F.min(F.struct("line_id", "in_service_date", "failure_date")).alias("_l")))
    claims = (first.select(calendar_month_diff(F.col("_l.in_service_date"),
                                               F.col("_l.failure_date")).alias("mis"))
              .where(F.col("mis").between(0, max_mis))
              .groupBy("mis").agg(F.count(F.lit(1)).alias("claims")))
    end = F.lit(exposure_end)
    horizon = (vehicles.where(F.col("in_service_date").isNotNull())
               .select("vin", "in_service_date").dropDuplicates(["vin"])
               .select(calendar_month_diff(F.col("in_service_date"), end).alias("horizon"))
               .where(F.col("horizon") >= 0)
               .groupBy("horizon").agg(F.count(F.lit(1)).alias("vins")))
    # The spine has max_mis + 1 rows whatever the data, so it is the side
    # that is broadcast into the range join with the horizon histogram.
    spine = spark.range(0, max_mis + 1).select(F.col("id").cast("int").alias("mis"))
    exposed = (horizon.join(F.broadcast(spine), F.col("horizon") >= F.col("mis"))
               .groupBy("mis").agg(F.sum("vins").alias("exposed")))
    return (spine.join(claims, "mis", "left").join(exposed, "mis", "left")
            .select("mis", F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"),
                    F.coalesce("exposed", F.lit(0)).cast("bigint").alias("exposed"),
                    F.when(F.col("exposed") > 0, F.coalesce("claims", F.lit(0))
                           / F.col("exposed")).alias("rate")))


def repair_spans(claim_lines: DataFrame,
                 claim_types: Sequence[str] = ("EXTENDED", "BASE"),
                 with_dealer: bool = False) -> DataFrame:
    """One repair per vehicle, component and claim: earliest failure and latest repair
    (and, ``with_dealer``, the dealer of the claim's first line for that component)."""
    aggs = [F.min("failure_date").alias("failure_date"),
            F.max("repair_date").alias("repair_date")]
    if with_dealer:
        aggs.append(F.min(F.struct("line_id", "dealer_code")).dealer_code.alias("dealer_code"))
    return (claim_lines
            .where(F.col("claim_type").isin(*claim_types) & F.col("vin").isNotNull()
                   & F.col("component_code").isNotNull() & F.col("failure_date").isNotNull()
                   & F.col("repair_date").isNotNull())
            .groupBy("vin", "component_code", "claim_id")
            .agg(*aggs))


def _repair_roles(spans: DataFrame, within_days: int, carry: Sequence[str] = ()) -> DataFrame:
    """Each repair twice over: as a possible prior (keyed by the bucket of its repair date and
    the next bucket) and as a possible repeat (keyed by the bucket of its failure date).

    Both roles come from one explode over both dates, so the two sides of
    the pair join share one span aggregate and Spark reuses its shuffle
    instead of scanning and rolling up the claim lines once per side.
    """
    epoch = F.lit(dt.date(1970, 1, 1))

    def bucket(day: str) -> Column:
        return F.floor(F.datediff(F.col(day), epoch) / within_days)

    def role(name: str, key: Column) -> Column:
        return F.struct(F.lit(name).alias("role"), key.alias("bucket"))

    roles = F.array(role("prior", bucket("repair_date")),
                    role("prior", bucket("repair_date") + 1),
                    role("repeat", bucket("failure_date")))
    return (spans.select("vin", "component_code", "claim_id", "failure_date", "repair_date",
                         *carry, F.explode(roles).alias("_r"))
            .select("vin", "component_code", "claim_id", "failure_date", "repair_date", *carry,
                    "_r.role", "_r.bucket"))


def _pairs_of(roles: DataFrame, within_days: int, carry: Sequence[str] = ()) -> DataFrame:
    prior = roles.where(F.col("role") == "prior").select(
        "vin", "component_code", "bucket", F.col("claim_id").alias("prior_claim_id"),
        F.col("repair_date").alias("prior_repair"), *carry)
    repeat = roles.where(F.col("role") == "repeat").select(
        "vin", "component_code", "bucket", F.col("claim_id").alias("repeat_claim_id"),
        F.col("failure_date").alias("repeat_failure"))
    days = F.datediff("repeat_failure", "prior_repair")
    return (prior.join(repeat, ["vin", "component_code", "bucket"])
            .where((F.col("prior_claim_id") != F.col("repeat_claim_id"))
                   & (days >= 1) & (days <= within_days))
            .select("vin", "component_code", "prior_claim_id", "repeat_claim_id",
                    days.cast("int").alias("days"), *carry))


def repeat_pairs(spans: DataFrame, within_days: int = REPEAT_WITHIN_DAYS) -> DataFrame:
    """Pairs of repairs on one vehicle and component where the later failure follows the
    earlier repair by 1 to ``within_days`` days.

    A range join by time bucket: a pair is tested only inside one bucket of
    ``within_days`` days, so a vehicle with many claims on one part is never
    expanded to all its pairs, only to claims less than two buckets apart.
    """
    return _pairs_of(_repair_roles(spans, within_days), within_days)


def repeat_repairs(claim_lines: DataFrame, within_days: int = REPEAT_WITHIN_DAYS,
                   claim_types: Sequence[str] = ("EXTENDED", "BASE")) -> DataFrame:
    """Claims that repair a component on a vehicle again within ``within_days`` days
    after an earlier claim's repair, one row per (prior, repeat) pair."""
    return repeat_pairs(repair_spans(claim_lines, claim_types), within_days)


def dealer_repeat_rate(claim_lines: DataFrame, within_days: int = REPEAT_WITHIN_DAYS,
                       claim_types: Sequence[str] = ("EXTENDED", "BASE")) -> DataFrame:
    """Per dealer: repairs, repairs followed by a repeat repair within ``within_days``
    days, and their share.

    A repair is counted as repeated once, however many repeats follow it.
    Repairs are counted from their "repeat" role rows (one per repair) and
    repeated repairs from the distinct priors of the pairs. Counts per
    dealer combine map-side, so a dealer with a large share of all repairs
    is pre-aggregated in every task before the shuffle. The repairs are
    written once, as the counts and both sides of the pairs read them.
    """
    spans = write_table(repair_spans(claim_lines, claim_types, with_dealer=True), "repairs")
    roles = _repair_roles(spans, within_days, ["dealer_code"])
    repairs = (roles.where(F.col("role") == "repeat").groupBy("dealer_code")
               .agg(F.count(F.lit(1)).alias("repairs")))
    repeated = (_pairs_of(roles, within_days, ["dealer_code"])
                .select("dealer_code", "vin", "component_code", "prior_claim_id").distinct()
                .groupBy("dealer_code").agg(F.count(F.lit(1)).alias("repeated")))
    return (repairs.join(repeated, "dealer_code", "left")
            .select("dealer_code", "repairs",
                    F.coalesce("repeated", F.lit(0)).cast("bigint").alias("repeated"))
            .withColumn("repeat_rate", F.col("repeated") / F.col("repairs")))


def claims_outside_coverage(claim_lines: DataFrame, contracts: DataFrame,
                            sentinel: str = "1900-01-01") -> DataFrame:
    """Extended claims whose vehicle had no registered contract of the claim's product
    covering the failure date (a null failure date is never covered)."""
    claims = (distinct_lines(claim_lines.where(F.col("claim_type") == "EXTENDED"),
                             ["claim_id", "vin", "product_type", "failure_date", "cost"])
              .groupBy("claim_id", "vin", "product_type", "failure_date")
              .agg(F.sum("cost").cast(MONEY).alias("cost")))
    day = F.lit(dt.date.fromisoformat(sentinel))
    cover = (contracts.where(F.col("status") == "REGISTERED")
             .select("vin", "product_type",
                     F.nullif(F.col("begin_date"), day).alias("begin_date"),
                     F.nullif(F.col("end_date"), day).alias("end_date"))
             .where(F.col("begin_date").isNotNull() & F.col("end_date").isNotNull())
             .distinct())
    cond = ((claims["vin"] == cover["vin"]) & (claims["product_type"] == cover["product_type"])
            & (cover["begin_date"] <= claims["failure_date"])
            & (claims["failure_date"] <= cover["end_date"]))
    return claims.join(cover, cond, "left_anti")


def normalized_name(col: Column) -> Column:
    """Trimmed, inner white space collapsed to one space, upper case."""
    return F.upper(F.trim(F.regexp_replace(col, r"\s+", " ")))


def customer_name_variants(*tables: DataFrame) -> DataFrame:
    """Raw customer spellings that share a normalised name with another spelling.

    Rows are counted per exact spelling first, so the later grouping by
    normalised name works on distinct spellings, never on raw rows.
    """
    spellings = None
    for t in tables:
        counted = (t.where(F.col("customer").isNotNull()).groupBy("customer")
                   .agg(F.count(F.lit(1)).alias("rows")))
        spellings = counted if spellings is None else spellings.unionByName(counted)
    per_spelling = (spellings.groupBy("customer").agg(F.sum("rows").cast("bigint").alias("rows"))
                    .withColumn("normalized_name", normalized_name(F.col("customer"))))
    n_spellings = F.count(F.lit(1)).over(Window.partitionBy("normalized_name"))
    return (per_spelling.withColumn("_spellings", n_spellings).where(F.col("_spellings") >= 2)
            .select("normalized_name", "customer", "rows"))


def dealer_component_cost(claim_lines: DataFrame, year: int = DEALER_COST_YEAR) -> DataFrame:
    """Extended chassis cost and lines per dealer and component in one paid year,
    with the dealer's share of the component's cost."""
    lines = distinct_lines(
        claim_lines.where((F.col("claim_type") == "EXTENDED") & (F.col("product_type") == "CHASSIS")
                          & (F.col("paid_date") >= F.lit(dt.date(year, 1, 1)))
                          & (F.col("paid_date") <= F.lit(dt.date(year, 12, 31)))
                          & F.col("component_code").isNotNull()),
        ["dealer_code", "component_code", "cost"])
    per_dealer = (lines.groupBy("dealer_code", "component_code")
                  .agg(_money_sum("cost").alias("cost"), F.count(F.lit(1)).alias("lines")))
    totals = (per_dealer.groupBy("component_code")
              .agg(F.sum("cost").alias("_total")))
    return (per_dealer.join(totals, "component_code")
            .select("dealer_code", "component_code", "cost", "lines",
                    F.when(F.col("_total") != 0, F.col("cost").cast("double")
                           / F.col("_total").cast("double")).alias("share")))


def customer_cost_trend(claim_lines: DataFrame) -> DataFrame:
    """Extended cost per customer and paid year, beside the previous calendar year's."""
    lines = distinct_lines(
        claim_lines.where((F.col("claim_type") == "EXTENDED") & F.col("customer").isNotNull()),
        ["customer", "paid_date", "cost"])
    yearly = (lines.groupBy("customer", F.year("paid_date").alias("paid_year"))
              .agg(_money_sum("cost").alias("cost")))
    years = Window.partitionBy("customer").orderBy("paid_year")
    adjoins = F.lag("paid_year").over(years) == F.col("paid_year") - 1
    prior = F.when(adjoins, F.lag("cost").over(years))
    return (yearly.select("customer", F.col("paid_year").cast("int").alias("paid_year"), "cost",
                          F.coalesce(prior, F.lit(0)).cast(MONEY).alias("prior_cost"))
            .withColumn("change", (F.col("cost") - F.col("prior_cost")).cast(MONEY)))


# ---------------------------------------------------- reports over tables

def late_claim_lines_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_claim_lines(Tables(spark, base_dir).claim_lines)


def approx_dealer_claims_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_dealer_claims(Tables(spark, base_dir).claim_lines)


def component_cost_quantiles_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return component_cost_quantiles(Tables(spark, base_dir).claim_lines)


def claim_frequency_by_mis_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return claim_frequency_by_mis(t.claim_lines, t.vehicles)


def repeat_repairs_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return repeat_repairs(Tables(spark, base_dir).claim_lines)


def dealer_repeat_rate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return dealer_repeat_rate(Tables(spark, base_dir).claim_lines)


def claims_outside_coverage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return claims_outside_coverage(t.claim_lines, t.contracts)


def customer_name_variants_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customer_name_variants(t.claim_lines, t.contracts, t.vehicles)


def dealer_component_cost_report(spark: SparkSession, base_dir: str,
                                 year: int = DEALER_COST_YEAR) -> DataFrame:
    return dealer_component_cost(Tables(spark, base_dir).claim_lines, year)


def customer_cost_trend_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_cost_trend(Tables(spark, base_dir).claim_lines)
