"""Writers for report extracts.

Extracts are headed CSV files, one folder per extract (optionally one
sub-folder per portfolio). Every task writes its own part file, so nothing
passes through one task or the driver. Writers return the path so a caller
can read the extract back with the same schema.

Writers refuse a path that already exists (Spark's ``errorifexists``) unless
the caller asks for another save mode: an extract never silently replaces a
folder it did not create.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_folder

# Text comes back exactly: outer spaces and line breaks stay, quotes are doubled, and null
# has a mark of its own, so that empty text stays empty. Text that starts with the mark's
# backslash gets a second one.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "nullValue": "\\N",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# A file with line breaks inside values is read by one task, so files stay small.
ROWS_PER_FILE = 1_000_000


def _escaped(df: DataFrame, but: Sequence[str] = ()) -> DataFrame:
    text = [c for c, kind in df.dtypes if kind == "string" and c not in but]
    return df.withColumns({c: F.when(F.startswith(c, F.lit("\\")), F.concat(F.lit("\\"), c)).otherwise(F.col(c)) for c in text})


def write_table(df: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """``df`` written as Parquet, by default into a fresh folder named after ``label``, and read back.

    Cuts the lineage and, unlike a checkpoint, lets readers skip columns and know the table's size.
    """
    path = path or run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_extract(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  mode: str = "errorifexists") -> str:
    """Write ``df`` as a headed CSV extract (one folder per ``partition_by`` value)."""
    writer = _escaped(df, partition_by).write.mode(mode).options(**CSV_FORMAT, maxRecordsPerFile=ROWS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def read_extract(spark, path: str, schema) -> DataFrame:
    """Read an extract written by :func:`write_extract` with its original schema."""
    back = spark.read.schema(schema).options(**CSV_FORMAT, multiLine=True).csv(path)
    text = [c for c, kind in back.dtypes if kind == "string"]
    return back.withColumns({c: F.when(F.startswith(c, F.lit("\\\\")), F.substring(c, 2, 2**31 - 1)).otherwise(F.col(c))
                             for c in text})


def write_dated_parts(df: DataFrame, path: str, order_by: Sequence[str], n_parts: int | None,
                      run_date, mode: str = "errorifexists",
                      expand: Callable[[DataFrame], DataFrame] | None = None) -> str:
    """Write rows as ``n_parts`` ordered, date-stamped parts (None: as many as Spark chooses).

    Rows are range-partitioned on ``order_by`` into ``n_parts`` contiguous
    slices (sizes are approximately equal; the boundaries come from a
    sample, not from a global row count), each sorted within itself and
    written under ``run_date=<date>/``. Reading the files in part order
    gives the rows in ``order_by`` order. The files are compressed with gzip.

    ``expand`` may make several rows of each, one after another, once they are in order, so that
    only the fewer rows before it are moved and sorted.
    """
    run_date = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))
    slices = [] if n_parts is None else [n_parts]
    ordered = df.repartitionByRange(*slices, *order_by).sortWithinPartitions(*order_by)
    rows = _escaped(expand(ordered) if expand else ordered).withColumn("run_date", F.lit(run_date.isoformat()))
    rows.write.mode(mode).options(**CSV_FORMAT, compression="gzip").partitionBy("run_date").csv(path)
    return path
