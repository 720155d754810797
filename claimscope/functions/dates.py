"""Date arithmetic used by the reports.

The reporting calendar is derived from one ``as_of`` date that the caller
passes in: nothing here reads the clock. Month bounds are computed on the
driver from that parameter, so they reach the Parquet scan as literal
predicates and can prune files.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def shift_month(day: dt.date, months: int) -> dt.date:
    """First day of the month ``months`` away from ``day``'s month."""
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)


def month_last_day(day: dt.date) -> dt.date:
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


@dataclass(frozen=True)
class ReportingPeriod:
    """The whole months before the run month of ``as_of``.

    ``months_back`` 1 is the month before ``as_of``'s month; ``n_months``
    months are covered, newest first.
    """

    as_of: dt.date
    n_months: int = 13

    @classmethod
    def of(cls, as_of, n_months: int = 13) -> "ReportingPeriod":
        return cls(_as_date(as_of), int(n_months))

    def month_start(self, months_back: int) -> dt.date:
        return shift_month(self.as_of, -months_back)

    def month_end(self, months_back: int) -> dt.date:
        return month_last_day(self.month_start(months_back))

    @property
    def start(self) -> dt.date:
        return self.month_start(self.n_months)

    @property
    def end(self) -> dt.date:
        return self.month_end(1)

    def window(self, first_back: int, last_back: int) -> tuple[dt.date, dt.date]:
        """Bounds of months_back ``first_back``..``last_back`` (first <= last)."""
        return self.month_start(last_back), self.month_end(first_back)

    def month_ends(self) -> list[dt.date]:
        """Month ends, oldest first."""
        return [self.month_end(k) for k in range(self.n_months, 0, -1)]


MONTH_SPINE_SCHEMA = T.StructType([
    T.StructField("months_back", T.IntegerType(), False),
    T.StructField("month_start", T.DateType(), False),
    T.StructField("month_end", T.DateType(), False),
])


def month_spine(spark: SparkSession, as_of, n_months: int = 13) -> DataFrame:
    """One row per whole month before ``as_of``'s month: months_back, month_start, month_end.

    The spine has ``n_months`` rows whatever the data size.
    """
    period = ReportingPeriod.of(as_of, n_months)
    return (spark.range(1, period.n_months + 1)
            .select(F.col("id").cast("int").alias("months_back"))
            .withColumn("month_start",
                        F.add_months(F.lit(period.as_of).cast("date"), -F.col("months_back")))
            .withColumn("month_start", F.trunc("month_start", "month"))
            .withColumn("month_end", F.last_day("month_start")))


def months_back_of(day: Column, period: ReportingPeriod) -> Column:
    """The months_back index of ``day`` relative to the period's as_of month (null-safe)."""
    run_month = period.as_of.year * 12 + period.as_of.month
    return F.lit(run_month) - (F.year(day) * 12 + F.month(day))


def calendar_month_diff(start: Column, end: Column) -> Column:
    """12 x year difference + month difference; days are ignored, may be negative."""
    return (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))


def completed_months(start: Column, report_date: Column) -> Column:
    """Whole months from ``start`` to ``report_date``, truncated toward zero."""
    return F.months_between(report_date, start).cast("int")


def reporting_cutoffs(cutoff) -> tuple[dt.date, dt.date, dt.date]:
    """(repair cutoff, paid cutoff, report date) for a rate cutoff.

    The paid cutoff is the last day of the month after the cutoff (December
    rolls into January); the report date is the first day of that month.
    """
    cutoff = _as_date(cutoff)
    next_month = shift_month(cutoff, 1)
    return cutoff, month_last_day(next_month), next_month


def month_year_label(day: Column) -> Column:
    """Unpadded month followed by the year: March 2020 is ``32020``."""
    return F.concat(F.month(day).cast("string"), F.year(day).cast("string"))


def null_sentinel(day: Column, sentinel: str = "1900-01-01") -> Column:
    """Read the warehouse's "unknown" date as null."""
    return F.nullif(day, F.lit(sentinel).cast("date"))
