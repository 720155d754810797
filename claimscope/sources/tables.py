"""Readers for the warehouse tables.

Each table is a Parquet dataset named ``<name>.parquet`` under a base folder.
Readers only declare the scan; Catalyst pushes later filters and column
selections into it, so a report that needs four columns reads four columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of the warranty business, largest first.
GROWING_TABLES = ("claim_lines", "contracts", "vehicles", "unit_forecasts")
FIXED_TABLES = (
    "service_prices", "coverage_components", "rate_plans", "component_groups",
    "failure_rates", "planned_cpc", "component_costs", "rating_factors",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazy scan of one table."""
    return spark.read.parquet(table_path(base_dir, name))


# Columns of a service price list once its key is named like the claim lines'.
PRICE_LIST_COLUMNS = (("component_code", "string"), ("item_model", "string"),
                      ("service_type", "string"), ("list_price", "decimal(18,2)"))


def read_price_list(spark: SparkSession, path: str, key_column: str = "component_code",
                    fmt: str = "csv") -> DataFrame:
    """A maintenance price list kept as a file (headed CSV or Parquet).

    The file may name its service-code column differently (``key_column``);
    it is renamed to ``component_code`` so the list joins to claim lines.
    CSV is read with an explicit schema, never by inference, so codes keep
    their leading zeros and prices stay decimals.
    """
    ddl = ", ".join(f"`{key_column if name == 'component_code' else name}` {kind}"
                    for name, kind in PRICE_LIST_COLUMNS)
    reader = spark.read.schema(ddl)
    raw = reader.option("header", True).csv(path) if fmt == "csv" else reader.parquet(path)
    return raw.withColumnRenamed(key_column, "component_code")


class Tables:
    """Lazy access to every table under one folder: ``Tables(spark, d).claim_lines``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)
