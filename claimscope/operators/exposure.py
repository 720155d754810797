"""Exposure and period aggregates.

Two range conditions drive the dashboards: a contract is active at a month
end when ``begin < month_end < end``, and a claim falls in a month when its
paid date lies inside it. Neither needs a join against the month list:

* a claim's month is an arithmetic function of its paid date, so monthly
  sums are one grouped aggregate with one conditional buffer per month;
* a contract's active month ends are a bit mask computed from its own row
  (bit k set when it is active at the k-th month end), so counting units per
  month needs no row per contract and month: masks are OR-ed per unit in
  one shuffle keyed by the unit, and each month's count is a sum of one bit
  in a second, map-side combined aggregate.

Distinct counts of units shuffle on (group, unit) first, so one large
customer is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import ReportingPeriod, months_back_of, null_sentinel


def clear_sentinel_dates(contracts: DataFrame, columns=("begin_date", "end_date"),
                         sentinel: str = "1900-01-01") -> DataFrame:
    """Contracts with the warehouse's unknown-date sentinel read as null."""
    return contracts.withColumns({c: null_sentinel(F.col(c), sentinel) for c in columns})


def month_ends_array(period: ReportingPeriod) -> Column:
    """Literal array of the period's month ends, oldest first."""
    return F.array(*[F.lit(d) for d in period.month_ends()])


# Months that one 64-bit mask holds (its sign bit stays clear).
MASK_MONTHS = 60


def active_month_masks(period: ReportingPeriod, begin: str = "begin_date",
                       end: str = "end_date") -> list[Column]:
    """Masks of ``MASK_MONTHS`` months each, oldest first: a month's bit is set when
    ``begin < month_end < end``.

    A null bound is never active, so its bits stay clear.
    """
    b, e = F.col(begin), F.col(end)
    masks, ends = [], period.month_ends()
    for first in range(0, len(ends), MASK_MONTHS):
        bits = [F.when((F.lit(me) > b) & (F.lit(me) < e), F.lit(1 << k).cast("bigint"))
                .otherwise(F.lit(0).cast("bigint"))
                for k, me in enumerate(ends[first:first + MASK_MONTHS])]
        masks.append(reduce(Column.__add__, bits).alias(f"_mask{len(masks)}"))
    return masks


def active_units_by_month(contracts: DataFrame, period: ReportingPeriod,
                          unit_key: Sequence[str], keys: Sequence[str] = (),
                          key_values: DataFrame | None = None) -> DataFrame:
    """Distinct unit tuples active at each month end, every month present (0 if none).

    A tuple with a null part counts as a unit of its own. With ``keys``
    (e.g. a portfolio), counts are per key; ``key_values`` lists the keys
    to report (default: the keys present in ``contracts``).

    Contracts never active in the period are dropped before any shuffle;
    the rest are reduced to active-month masks per unit (OR of its
    contracts' masks), and the units active at each month end are counted
    as a sum over one bit of the masks.
    """
    keys = list(keys)
    masks = active_month_masks(period)
    names = [f"_mask{i}" for i in range(len(masks))]
    units = (contracts.select(*keys, *unit_key, *masks)
             .where(" or ".join(f"{name} != 0" for name in names))
             .groupBy(*keys, *unit_key).agg(*(F.bit_or(name).alias(name) for name in names)))
    counts = [F.coalesce(F.sum(F.shiftright(names[k // MASK_MONTHS], k % MASK_MONTHS)
                               .bitwiseAND(F.lit(1))), F.lit(0))
              for k in range(period.n_months)]
    grouped = units.groupBy(*keys) if keys else units.groupBy()
    zipped = F.arrays_zip(month_ends_array(period).alias("month_end"),
                          F.array(*counts).alias("active_units"))
    counted = (grouped.agg(zipped.alias("_m")).select(*keys, F.explode("_m").alias("_m"))
               .select(*keys, F.col("_m.month_end").alias("month_end"),
                       F.col("_m.active_units").alias("active_units")))
    if keys:
        base = key_values if key_values is not None else contracts.select(*keys).distinct()
        grid = base.select(*keys, F.explode(month_ends_array(period)).alias("month_end"))
    else:
        grid = spine_frame(contracts, period)
    return (grid.join(counted, [*keys, "month_end"], "left")
            .select(*keys, "month_end", F.coalesce("active_units", F.lit(0)).cast("bigint")
                    .alias("active_units")))


def spine_frame(like: DataFrame, period: ReportingPeriod) -> DataFrame:
    """The period's month ends as a one-column frame (n_months rows)."""
    spark = like.sparkSession
    return spark.createDataFrame([(d,) for d in period.month_ends()], "month_end date")


def monthly_totals(claims: DataFrame, period: ReportingPeriod, keys: Sequence[str] = (),
                   date_col: str = "paid_date", cost_col: str = "total_cost") -> DataFrame:
    """Cost and claim-row count for every key and every month of the period.

    One hash aggregate per key with one sum and one count buffer per month,
    then an explode: keys without claims in a month get a 0 row, and no
    join is needed to fill the grid. Rows with a null key part are dropped.
    """
    keys = list(keys)
    mb = months_back_of(F.col(date_col), period)
    sums, counts = [], []
    for k in range(period.n_months, 0, -1):
        hit = mb == k
        sums.append(F.coalesce(F.sum(F.when(hit, F.col(cost_col))),
                               F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)"))
        counts.append(F.count_if(F.coalesce(hit, F.lit(False))))
    src = claims
    for k in keys:
        src = src.where(F.col(k).isNotNull())
    grouped = src.groupBy(*keys) if keys else src.groupBy()
    agg = grouped.agg(F.array(*sums).alias("_sums"), F.array(*counts).alias("_counts"))
    zipped = F.arrays_zip(month_ends_array(period).alias("month_end"),
                          F.col("_sums").alias("total_cost"),
                          F.col("_counts").alias("claim_count"))
    return (agg.select(*keys, F.explode(zipped).alias("_m"))
            .select(*keys, F.col("_m.month_end").alias("month_end"),
                    F.col("_m.total_cost").alias("total_cost"),
                    F.col("_m.claim_count").cast("bigint").alias("claim_count")))


def window_totals(claims: DataFrame, keys: Sequence[str], windows: dict,
                  date_col: str = "paid_date", cost_col: str = "total_cost",
                  with_counts: bool = True, extra: Sequence[Column] = ()) -> DataFrame:
    """Cost (and claim rows) per key in each named ``(start, end)`` date window.

    One aggregate pass computes every window; a window without claims is 0.
    ``extra`` aggregates are computed in the same pass.
    """
    d = F.col(date_col)
    aggs = []
    for name, (lo, hi) in windows.items():
        hit = d.between(F.lit(lo), F.lit(hi))
        aggs.append(F.coalesce(F.sum(F.when(hit, F.col(cost_col))),
                               F.lit(0)).cast("decimal(38,2)").alias(f"{name}_cost"))
        if with_counts:
            aggs.append(F.count_if(F.coalesce(hit, F.lit(False))).cast("bigint")
                        .alias(f"{name}_count"))
    return claims.groupBy(*keys).agg(*aggs, *extra)


def overlapping_units(contracts: DataFrame, window_start, window_end,
                      mode: str = "any", keys: Sequence[str] = ()) -> DataFrame:
    """Units per customer (and ``keys``) with a contract overlapping the window.

    ``begin < window_end`` and ``end > window_start``. ``mode="any"`` counts a
    VIN with any overlapping row; ``mode="exactly_one"`` counts a VIN only
    when exactly one of its rows overlaps. Null customers are left out.
    """
    keys = list(keys)
    overlap = (contracts
               .where((F.col("begin_date") < F.lit(window_end))
                      & (F.col("end_date") > F.lit(window_start))
                      & F.col("customer").isNotNull()))
    if mode == "any":
        return (overlap.select(*keys, "customer", "vin").distinct()
                .groupBy(*keys, "customer").agg(F.count(F.lit(1)).alias("active_units")))
    if mode == "exactly_one":
        per_vin = (overlap.groupBy(*keys, "vin", "customer")
                   .agg(F.count(F.lit(1)).alias("_rows")))
        return (per_vin.where(F.col("_rows") == 1)
                .groupBy(*keys, "customer").agg(F.count(F.lit(1)).alias("active_units")))
    raise ValueError(f"unknown mode {mode!r}")
