"""Reviews of rate plans against reference SQL, and against figures worked out by hand."""

import datetime as dt
import os

import pytest

from claimscope.plans import rate_review as r
from claimscope.plans import rate_review_sql as q

from .helpers import assert_same_rows, duck

CASES = [
    ("rate_plan_gaps", r.rate_plan_gaps_report, q.RATE_PLAN_GAPS_SQL),
    ("plan_rate_backtest", r.plan_rate_backtest_report, q.PLAN_RATE_BACKTEST_SQL),
    ("cohort_accuracy", r.cohort_accuracy_report, q.COHORT_ACCURACY_SQL),
]


@pytest.mark.parametrize("name,report,sql", CASES, ids=[x[0] for x in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale, name, report, sql):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = report(spark, base)
    want = duck(base).sql(sql)
    assert got.columns == want.columns and (got.count() > 0 or scale == "odd")
    assert_same_rows(got, want)


def day(text):
    return dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def plan(spark):
    """Tables of a made-up plan P for the DD13 engine: two planning groups, two emission-years."""
    def table(schema, *rows):
        return spark.createDataFrame(rows, schema)
    return {
        "products": table("plan_id string, product string", ("P", "DD13")),
        "groups": table("plan_id string, planning_group string, component_code string", ("P", "A", "x"), ("P", "B", "x"), ("P", "B", "y")),
        "failure_rates": table(
            "plan_id string, planning_group string, emission_year string, months int, real_rate double, strategic_rate double",
            ("P", "A", "GHG17-2018", 48, 0.1, 0.2), ("P", "A", "GHG17-2018", 48, 0.3, 0.2), ("P", "B", "GHG17-2018", 48, 1.0, 1.0)),
        "cpc": table("plan_id string, planning_group string, emission_year string, real_cpc double, strategic_cpc double",
                     ("P", "A", "GHG17-2018", 1000.0, 2000.0)),
        "time_factors": table(
            "plan_id string, coverage_code string, emission_year string, months int, real_cost double, strategic_cost double, "
            "month_factor double, net_factor double",
            ("P", "EW4", "GHG17-2018", 48, 10.0, 10.0, 1.0, 0.5), ("P", "EW4", "GHG17-2018", 42, 8.0, 4.0, 1.0, 0.5),
            ("P", "EW1", "GHG17-2018", 54, 9.0, 9.0, 1.0, 0.5)),
        "mileage_factors": table("plan_id string, coverage_code string, emission_year string, miles int, months int, mileage_factor double",
                                 ("P", "EW4", "GHG17-2018", 400_000, 48, 1.0), ("P", "EW4", "GHG17-2018", 300_000, 48, 0.5)),
    }


def test_gaps_name_what_a_term_lacks(spark, plan):
    sold = [("a", "DD13GHG17", "2018", 42, 300_000), ("b", "DD13GHG17", "2018", 54, 300_000), ("b", "DD13GHG17", "2018", 54, 300_000),
            ("c", "DD13GHG17", "2018", 54, 300_000), ("d", "DD13GHG17", "2019", 48, 1), ("e", "DD15GHG17AT", "2018", 54, 1),
            ("f", "DD13GHG17", "2018", None, 1)]
    forecast = spark.createDataFrame([(v, e, "GHG17", *rest) for v, e, *rest in sold],
                                     "vin string, engine_model string, emission_group string, in_service_year string, months int, miles long")
    assert sorted(tuple(row)[2:] for row in r.rate_plan_gaps(forecast, **plan).collect()) == [
        ("GHG17-2018", 42, 300_000, 1, False, False, 1, 0), ("GHG17-2018", 54, 300_000, 2, True, True, 1, 2),
        ("GHG17-2019", 48, 1, 1, True, True, 2, 2)]


def test_backtest_counts_claims_up_to_a_vehicles_latest_end(spark, plan):
    covers = [("a", "2020-01-01", "EXPIRED"), ("a", "2020-06-30", "EXPIRED"), ("b", "2020-01-01", "EXPIRED"), ("c", "1900-01-01", "EXPIRED"),
              ("d", "2030-01-01", "ACTIVE")]
    maturity = spark.createDataFrame(
        [(v, "DD13GHG17", "GHG17", day("2018-05-01"), day(end), status, 48) for v, end, status in covers],
        "vin string, engine_model string, emission_group string, in_service_date date, end_date date, status string, reference_term int")
    claims = [(1, "a", "1", "x", "2020-06-30", 100), (1, "a", "1", "x", "2020-06-30", 100), (2, "a", "1", "y", "2020-03-01", 50),
              (3, "a", "2", "x", "2020-07-01", 999), (4, "b", "3", "y", "2020-01-01", None), (5, "d", "4", "x", "2020-01-01", 999)]
    lines = spark.createDataFrame([(i, v, c, p, day(d), x) for i, v, c, p, d, x in claims],
                                  "line_id long, vin string, claim_id string, component_code string, repair_date date, cost int")
    tables = {k: plan[k] for k in ("products", "groups", "failure_rates", "cpc")}
    rows = {row.planning_group: tuple(row)[5:] for row in r.plan_rate_backtest(maturity, lines, **tables).collect()}
    assert rows["A"] == (2, 1, 100, 0.5, 100.0, pytest.approx(0.2), pytest.approx(0.2), 1000.0, 2000.0)
    assert rows["B"] == (2, 2, 150, 1.0, 75.0, 1.0, 1.0, None, None)


def test_accuracy_scales_the_reference_rate_to_the_sold_term(spark, plan):
    shares = spark.createDataFrame([("P", "GHG17-2018", "x", "A", "DD13GHG17", 0.5), ("P", "GHG17-2018", "x", "B", "DD13GHG17", 0.5),
                                    ("P", "GHG17-2018", "y", "B", "DD13GHG17", 1.0)],
                                   "plan_id string, emission_year string, component_code string, planning_group string, engine_model string, share double")
    cohorts = [("GHG17-2018", "2018", 42, 300_000, 0.5, 10), ("GHG17-2018", "2018", 54, 300_000, 1.0, 10),
               ("GHG17-2018", "2018", 42, 300_000, None, 10), ("GHG17-2019", "2019", 48, 400_000, 1.0, 2)]
    summary = spark.createDataFrame([("DD13GHG17", year, "GHG17", in_year, "EW", *rest) for year, in_year, *rest in cohorts],
                                    "engine_model string, emission_year string, emission_group string, in_service_year string, package string, "
                                    "months int, miles long, paid_share double, units long")
    actuals = spark.createDataFrame([("DD13GHG17", "GHG17", "2018", "EW", "x", 50), ("DD13GHG17", "GHG17", "2018", "EW", "z", 999)],
                                    "engine_model string, emission_group string, in_service_year string, package string, component_code string, actual_cost int")
    components = spark.createDataFrame([("EW", "x"), ("EW", "y"), ("EW", None)], "package string, component_code string")
    engines = spark.createDataFrame([("P", "DD13GHG17")], "plan_id string, engine_model string")
    tables = {k: plan[k] for k in ("failure_rates", "cpc", "time_factors", "mileage_factors")}
    got = r.cohort_accuracy(summary, components, actuals, engines, shares, **tables)
    rows = {(row.emission_year, row.component_code): (float(row.actual_cost), row.planned_real, row.planned_strategic, row.accuracy_real)
            for row in got.collect()}
    # x at 48 months: group A 0.2 x 1000 x 0.5 = 100 (strategic 200), group B has no cost per claim: mean 50 (100).
    # 42 months and 300,000 miles cost 8 x 0.5 of 10 x 1 (strategic 4 x 0.5), net factor 0.5; 54 months have no factor.
    assert rows == {("GHG17-2018", "x"): (50, pytest.approx(50 * 0.4 * 0.5 * 5), pytest.approx(100 * 0.2 * 0.5 * 5), pytest.approx(1)),
                    ("GHG17-2018", "y"): (0, 0, 0, None), ("GHG17-2019", "y"): (0, 0, 0, None),
                    ("GHG17-2019", "x"): (0, pytest.approx(50 * 0.5 * 2), pytest.approx(100 * 0.5 * 2), 0)}
