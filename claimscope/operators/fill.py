"""Fill nulls within ordered groups.

``group_fill`` replaces a null by the nearest earlier non-null value of its
group, or, when there is none, by the nearest later one (a forward fill
followed by a backward fill). Groups are window partitions, so each group
is sorted within one task; callers use it on aggregated rows (plan tables,
cohort grids) whose groups are bounded by the number of cohorts, not by
the number of raw lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_fill(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str],
               columns: Sequence[str]) -> DataFrame:
    """Forward- then back-fill ``columns`` within ``partition_by`` ordered by ``order_by``.

    A group whose values are all null stays null.
    """
    order = [F.col(c).asc_nulls_first() for c in order_by]
    before = (Window.partitionBy(*partition_by).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    after = (Window.partitionBy(*partition_by).orderBy(*order)
             .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return df.withColumns({
        c: F.coalesce(F.last(c, ignorenulls=True).over(before),
                      F.first(c, ignorenulls=True).over(after))
        for c in columns})
