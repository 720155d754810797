"""Clean loads against reference SQL: returned rows and quarantined rows."""

import os

import pytest

from claimscope.sources import loads
from claimscope.sources import loads_sql as q

from .helpers import assert_same_rows, duck

CASES = [
    ("contracts", loads.contracts_clean_load_report, q.CONTRACTS_CLEAN_LOAD_SQL,
     q.CONTRACTS_QUARANTINE_SQL),
    ("claim_lines", loads.claim_lines_clean_load_report, q.CLAIM_LINES_CLEAN_LOAD_SQL,
     q.CLAIM_LINES_QUARANTINE_SQL),
]


@pytest.mark.parametrize("table,report,clean_sql,quarantine_sql", CASES,
                         ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_and_quarantine_match_reference_sql(spark, tmp_path, scale, table, report,
                                                  clean_sql, quarantine_sql):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    out = str(tmp_path / table)
    clean = report(spark, base, output_dir=out)
    source = spark.read.parquet(os.path.join(base, f"{table}.parquet"))
    assert clean.schema == source.schema
    con = duck(base)
    assert_same_rows(clean, con.sql(clean_sql))
    quarantined = loads.read_load(spark, out, loads.QUARANTINE, source.schema)
    assert_same_rows(quarantined, con.sql(quarantine_sql))


def test_claim_lines_keep_credits_and_one_row_per_line(spark, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    clean = loads.claim_lines_clean_load_report(spark, base, output_dir=str(tmp_path / "c"))
    stats = clean.selectExpr("count(*) AS n", "count(DISTINCT line_id) AS ids",
                             "count_if(cost < 0) AS credits",
                             "count_if(cost IS NULL OR in_service_date IS NULL) AS unusable"
                             ).first()
    assert stats.n == stats.ids
    assert stats.credits > 0
    assert stats.unusable == 0


def test_sentinel_dates_cleared_and_text_untouched(spark, tmp_path):
    rows = [
        # vin, status, customer, begin, end
        ("V1", "REGISTERED ", " Acme Freight  ", "2020-01-01", "2023-01-01"),
        ("V1", "REGISTERED ", " Acme Freight  ", "2020-01-01", "2023-01-01"),
        ("V2", "REGISTERED", "Bolt", "1900-01-01", "2023-01-01"),
        ("V3", None, "bolt", "2021-05-01", None),
        ("V4", "PENDING", None, "2021-05-01", "1900-01-01"),
    ]
    df = spark.createDataFrame(rows, "vin string, status string, customer string, "
                                     "begin_date string, end_date string") \
        .selectExpr("vin", "status", "customer", "to_date(begin_date) AS begin_date",
                    "to_date(end_date) AS end_date")
    clean = loads.load_contracts(spark, df, str(tmp_path / "c"))
    assert [tuple(r) for r in clean.collect()] == [
        ("V1", "REGISTERED ", " Acme Freight  ",
         *df.where("vin = 'V1'").select("begin_date", "end_date").first())]
    held = loads.read_load(spark, str(tmp_path / "c"), loads.QUARANTINE, df.schema)
    got = {r.vin: (r.begin_date, r.end_date) for r in held.collect()}
    assert set(got) == {"V2", "V3", "V4"}
    assert got["V2"][0] is None and got["V4"][1] is None


def test_empty_quarantine_reads_as_empty_frame(spark, tmp_path):
    df = spark.createDataFrame([(1, "2020-01-01", 5)], "line_id bigint, d string, cost int") \
        .selectExpr("line_id", "to_date(d) AS in_service_date",
                    "CAST(cost AS DECIMAL(18,2)) AS cost")
    loads.load_claim_lines(spark, df, str(tmp_path / "l"))
    held = loads.read_load(spark, str(tmp_path / "l"), loads.QUARANTINE, df.schema)
    assert held.count() == 0 and held.schema == df.schema
