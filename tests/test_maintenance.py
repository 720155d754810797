"""Maintenance reports against their reference SQL, plus hand-built rule cases."""

import os

import pytest
from pyspark.sql import functions as F

from claimscope.functions import rules
from claimscope.plans import maintenance as m
from claimscope.plans import maintenance_sql as q

from .helpers import assert_same_rows, duck

CASES = [
    ("maintenance_claims", m.maintenance_claims_report, q.MAINTENANCE_CLAIMS_SQL),
    ("vehicle_specs", m.vehicle_specs_report, q.VEHICLE_SPECS_SQL),
    ("engine_family", m.engine_family_report, q.ENGINE_FAMILY_SQL),
    ("service_item_model", m.service_item_model_report, q.SERVICE_ITEM_MODEL_SQL),
    ("maintenance_costs", m.maintenance_costs_report, q.MAINTENANCE_COSTS_SQL),
    ("maintenance_price_variance", m.maintenance_price_variance_report,
     q.MAINTENANCE_PRICE_VARIANCE_SQL),
]


@pytest.mark.parametrize("name,report,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale, name, report, sql):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(report(spark, base), duck(base).sql(sql))


def test_item_model_rules(spark):
    rows = [
        ("SPM-058-000", "DD15", "ALLISON 3000", None, None, None, "ALLISON 3000 FILTER"),
        ("SPM-058-000", "DD15", "ALLISON 3000 RDS", None, None, None, "ALL"),
        ("SPM-999-000", "DD15", "ALLISON 4500", None, None, None, "ALLISON 4000 FILTER"),
        ("SPM-080-000", None, None, None, None, "014-1CP", "High Capacity"),
        ("SPM-092-000", None, None, None, None, "014-108", "1-stage safety"),
        ("SPM-080-000", None, None, None, None, None, "1-stage"),
        ("SPM-076-000", None, None, None, "BW AD-IS", None, "Bendix"),
        ("SPM-076-000", None, None, None, None, None, "No Air Dryer"),
        ("SPM-033-000", None, None, "SINGLE REAR", None, None, "Single"),
        ("SPM-033-000", None, None, None, None, None, "NA"),
        ("SPM-081-003", "DD13", None, None, None, None, "DD13"),
        ("STA-B00-000", "DD15", None, None, None, None, "DD15"),
        ("STA-B00-000", None, None, None, None, None, None),
        ("SPM-055-000", None, None, None, None, None, "Wrong Allison Model"),
        ("SPM-057-000", None, "ALLISON 2100 RDS", None, None, None, "ALLISON 2000 FILTER"),
        ("SPM-057-000", None, None, None, None, None, "ALLISON 1000 FILTER"),
    ]
    df = spark.createDataFrame(rows, "svc string, e string, t string, d string, a string, "
                                     "f string, want string")
    got = df.select("want", rules.service_item_model(
        F.col("svc"), F.col("e"), F.col("t"), F.col("d"), F.col("a"), F.col("f")).alias("got"))
    for r in got.collect():
        assert r.want == r.got, r


def test_price_variance_hand_cases(spark):
    # Made-up priced claims: S1/A is priced twice (100 and 120), so its claim appears under
    # both prices; S2/B is unpriced; a claim repeated by a second vehicle row counts once.
    rows = [
        ("V1", "C1", "S1", "110.00", "A", "100.00"),
        ("V1", "C1", "S1", "110.00", "A", "120.00"),
        ("V2", "C2", "S1", "90.00", "A", "100.00"),
        ("V2", "C2", "S1", "90.00", "A", "100.00"),
        ("V2", "C2", "S1", "90.00", "A", "120.00"),
        ("V3", "C3", "S2", "50.00", "B", None),
    ]
    costs = spark.createDataFrame(rows, "vin string, claim_id string, component_code string, "
                                        "paid string, item_model string, price string") \
        .selectExpr("vin", "claim_id", "DATE'2020-01-01' AS paid_date",
                    "DATE'2019-01-01' AS in_service_date", "component_code",
                    "CAST(paid AS DECIMAL(28,2)) AS paid_amount", "item_model",
                    "CAST(price AS DECIMAL(18,2)) AS list_price")
    got = {(r.component_code, r.item_model, None if r.list_price is None else float(r.list_price)):
           (r.claims, float(r.paid_total), r.mean_difference, r.claims_over_list)
           for r in m.price_variance(costs).collect()}
    assert got == {("S1", "A", 100.0): (2, 200.0, 0.0, 1),
                   ("S1", "A", 120.0): (2, 200.0, -20.0, 0),
                   ("S2", "B", None): (1, 50.0, None, 0)}
