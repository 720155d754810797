"""Table readers: a price list kept as a file reads back as the price table."""

import os

import pytest

from claimscope.sources.tables import read_price_list

from .helpers import data_dir


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_price_list_file_round_trip(spark, tmp_path, fmt):
    prices = spark.read.parquet(os.path.join(data_dir("odd"), "service_prices.parquet"))
    renamed = prices.withColumnRenamed("component_code", "Vmrs 33")
    out = str(tmp_path / f"prices_{fmt}")
    if fmt == "csv":
        renamed.write.option("header", True).csv(out)
    else:
        renamed.write.parquet(out)
    back = read_price_list(spark, out, key_column="Vmrs 33", fmt=fmt)
    assert back.columns == ["component_code", "item_model", "service_type", "list_price"]
    assert dict(back.dtypes)["list_price"] == "decimal(18,2)"
    cols = back.columns
    assert back.exceptAll(prices.select(*cols)).count() == 0
    assert prices.select(*cols).exceptAll(back).count() == 0


def test_extracts_keep_text_exactly(spark, tmp_path):
    from claimscope.sources import sinks
    rows = [(1, "  Acme "), (2, ""), (3, None), (4, 'say "hi", then\nleave\\'), (5, "a,b"), (6, '"'),
            (7, "\\N"), (8, "\\"), (9, "\\\\N x")]
    df = spark.createDataFrame(rows, "id int, name string")
    path = sinks.write_extract(df, str(tmp_path / "plain"))
    assert sorted(map(tuple, sinks.read_extract(spark, path, df.schema).collect())) == rows
    path = sinks.write_dated_parts(df, str(tmp_path / "dated"), ["id"], 2, "2024-01-31")
    back = sinks.read_extract(spark, path, df.schema.add("run_date", "string")).drop("run_date")
    assert sorted(map(tuple, back.collect())) == rows


def test_dated_parts_are_compressed_and_expanded_in_order(spark, tmp_path):
    from pyspark.sql import functions as F

    from claimscope.sources import sinks
    df = spark.range(50, 0, -1).select("id", F.array(F.lit("a"), F.lit("\\b")).alias("names"))
    path = sinks.write_dated_parts(df, str(tmp_path / "dated"), ["id"], 3, "2024-01-31",
                                   expand=lambda rows: rows.select("id", F.explode("names").alias("name")))
    parts = sorted((tmp_path / "dated" / "run_date=2024-01-31").glob("part-*"))
    assert len(parts) == 3 and all(p.name.endswith(".csv.gz") for p in parts)
    schema = "id long, name string, run_date string"
    rows = [(r.id, r.name) for p in parts for r in sinks.read_extract(spark, str(p), schema).collect()]
    assert rows == [(i, name) for i in range(1, 51) for name in ("a", "\\b")]
