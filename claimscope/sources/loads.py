"""Cleaned loads of the two tables every report starts from, with a quarantine.

A load deduplicates the raw extract, tags each row ``clean`` or
``quarantine`` and writes both in one job, partitioned by that tag
(``load_status=clean/`` and ``load_status=quarantine/``). Tagging before the
write means the source is read and deduplicated once, not once per output.
The returned frame is the clean table read back from storage, so later
reports start from the written files rather than recomputing the load.

Deduplication:

* contracts have no key, so identical rows collapse with ``distinct``; the
  hash aggregate runs a partial pass in every task before the shuffle, and
  because the whole row is the key, a customer holding many contracts is
  spread over many reducers;
* claim lines are keyed by ``line_id`` (rows equal in ``line_id`` are
  copies), so only the 8-byte key is hashed and compared.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import null_sentinel
from ..session import run_folder
from .tables import Tables

STATUS_COL = "load_status"
CLEAN = "clean"
QUARANTINE = "quarantine"
# The warehouse writes this date for an unknown contract bound.
UNKNOWN_DATE = "1900-01-01"


def _tagged(df: DataFrame, usable: Column) -> DataFrame:
    """``df`` plus the load status: clean where ``usable`` is true, else quarantine."""
    return df.withColumn(STATUS_COL, F.when(F.coalesce(usable, F.lit(False)), F.lit(CLEAN))
                         .otherwise(F.lit(QUARANTINE)))


def clean_contracts(contracts: DataFrame, sentinel: str = UNKNOWN_DATE) -> DataFrame:
    """Distinct contracts with the unknown-date sentinel read as null, tagged clean
    when both ``begin_date`` and ``end_date`` are known."""
    cleared = contracts.withColumns({c: null_sentinel(F.col(c), sentinel)
                                     for c in ("begin_date", "end_date")})
    return _tagged(cleared.distinct(),
                   F.col("begin_date").isNotNull() & F.col("end_date").isNotNull())


def clean_claim_lines(claim_lines: DataFrame) -> DataFrame:
    """One row per ``line_id``, tagged clean when it has a cost and an in-service date.

    Credits (negative cost), late loads, junk odometers and raw customer text
    are kept as they are: cleaning here only decides whether a line can be
    placed in time and cost.
    """
    return _tagged(claim_lines.distinct(),
                   F.col("cost").isNotNull() & F.col("in_service_date").isNotNull())


def write_load(tagged: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a tagged load as Parquet, one folder per load status (an existing ``path`` is
    refused unless ``mode`` says otherwise)."""
    tagged.write.mode(mode).partitionBy(STATUS_COL).parquet(path)
    return path


def read_load(spark: SparkSession, path: str, status: str = CLEAN,
              schema=None) -> DataFrame:
    """The rows of one status of a written load, with the source columns only.

    An empty status folder is not written at all, so ``schema`` (the source
    schema) lets a caller read an empty quarantine as an empty frame.
    """
    folder = f"{path.rstrip('/')}/{STATUS_COL}={status}"
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(folder)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)


def load_contracts(spark: SparkSession, contracts: DataFrame, path: str | None = None
                   ) -> DataFrame:
    """Write the clean and quarantined contracts under ``path`` and return the clean ones."""
    path = path or run_folder(spark, "contracts_clean")
    write_load(clean_contracts(contracts), path)
    return read_load(spark, path, CLEAN, contracts.schema)


def load_claim_lines(spark: SparkSession, claim_lines: DataFrame, path: str | None = None
                     ) -> DataFrame:
    """Write the clean and quarantined claim lines under ``path`` and return the clean ones."""
    path = path or run_folder(spark, "claim_lines_clean")
    write_load(clean_claim_lines(claim_lines), path)
    return read_load(spark, path, CLEAN, claim_lines.schema)


# ---------------------------------------------------- reports over tables

def contracts_clean_load_report(spark: SparkSession, base_dir: str,
                                output_dir: str | None = None) -> DataFrame:
    """Clean contracts: sentinel dates cleared, repeats removed, rows without a
    usable interval quarantined."""
    return load_contracts(spark, Tables(spark, base_dir).contracts, output_dir)


def claim_lines_clean_load_report(spark: SparkSession, base_dir: str,
                                  output_dir: str | None = None) -> DataFrame:
    """Clean claim lines: one row per line, lines without cost or in-service date
    quarantined."""
    return load_claim_lines(spark, Tables(spark, base_dir).claim_lines, output_dir)
