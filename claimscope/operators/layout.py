"""Row positions and side-by-side layout of panels.

A wide extract puts several panels next to each other, row 1 of each
panel on the first line, row 2 on the second, and so on. That needs the
position of every row in key order within its group (a portfolio).

A window ``row_number() OVER (PARTITION BY portfolio ORDER BY key)``
would sort a whole portfolio in one task. Instead the rows are range
partitioned on (group, key) into slices, numbered inside each slice, and
shifted by the row counts of the earlier slices of the same group. Only
the per-slice counts (slices x groups rows) meet in one place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def row_positions(df: DataFrame, group_by: Sequence[str], order_by: Sequence[str],
                  name: str = "row", n_slices: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within ``group_by`` in ``order_by``
    order (nulls first). ``order_by`` should make the order total."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = n_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_by, order_by = list(group_by), list(order_by)
    order = [F.col(c).asc_nulls_first() for c in order_by]
    sliced = (df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in group_by], *order)
              .withColumn("_slice", F.spark_partition_id()))
    # The slice id must be the same wherever the rows are read again, so
    # the numbered rows are materialised once.
    local = Window.partitionBy("_slice", *group_by).orderBy(*order)
    numbered = sliced.withColumn("_local", F.row_number().over(local)).checkpoint()
    counts = numbered.groupBy("_slice", *group_by).agg(F.max("_local").alias("_n"))
    earlier = (Window.partitionBy(*group_by).orderBy("_slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(F.col("_slice").alias("_o_slice"),
                            *[F.col(c).alias(f"_o_{c}") for c in group_by],
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    # A null group is a group of its own, so its keys match null-safely.
    cond = [F.col("_slice") == F.col("_o_slice")] + [
        F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in group_by]
    return (numbered.join(offsets, cond)
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_slice", "_local", "_offset", "_o_slice", *[f"_o_{c}" for c in group_by]))


def side_by_side(panels: Mapping[str, tuple[DataFrame, Sequence[str]]],
                 group_by: Sequence[str] = ("portfolio",)) -> DataFrame:
    """Panels laid next to each other per group, aligned on row position.

    ``panels`` maps a suffix to (panel, order columns). Every panel column
    except the group columns gets ``_<suffix>`` appended, so names stay
    distinct; shorter panels are padded with nulls.
    """
    group_by = list(group_by)
    wide = None
    for suffix, (panel, order_by) in panels.items():
        placed = row_positions(panel, group_by, order_by)
        placed = placed.select(*group_by, "row", *[
            F.col(c).alias(f"{c}_{suffix}") for c in panel.columns if c not in group_by])
        wide = placed if wide is None else wide.join(placed, [*group_by, "row"], "full_outer")
    return wide
