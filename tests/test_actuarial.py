"""Actuarial reports against figures worked out by hand, and against reference SQL."""

import datetime as dt
import os

import pytest

from claimscope.plans import actuarial as a
from claimscope.plans import actuarial_sql as q
from claimscope.sources.tables import Tables

from .helpers import assert_same_rows, duck

CASES = [
    ("warranty_reserve", a.warranty_reserve_report, q.WARRANTY_RESERVE_SQL),
    ("component_survival", a.component_survival_report, q.COMPONENT_SURVIVAL_SQL),
    ("build_batch_alerts", a.build_batch_alerts_report, q.BUILD_BATCH_ALERTS_SQL),
    ("package_loss_experience", a.package_loss_experience_report, q.PACKAGE_LOSS_EXPERIENCE_SQL),
    ("dealer_cost_index", a.dealer_cost_index_report, q.DEALER_COST_INDEX_SQL),
]


@pytest.mark.parametrize("name,report,sql", CASES, ids=[x[0] for x in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale, name, report, sql):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = report(spark, base)
    want = duck(base).sql(sql)
    assert got.columns == want.columns and got.count() > 0
    assert_same_rows(got, want)


def lines(spark, rows):
    """Extended claim lines with the given fields; each row is a line of its own."""
    fields = {"line_id": "long", "claim_id": "string", "vin": "string", "claim_type": "string", "product_type": "string",
              "dealer_code": "string", "component_code": "string", "failure_date": "date", "paid_date": "date", "cost": "decimal(18,2)"}
    common = {"claim_type": "EXTENDED", "product_type": "CHASSIS", "claim_id": "c", "vin": "v"}
    made = [{"line_id": i, **common, **row} for i, row in enumerate(rows)]
    table = spark.createDataFrame([tuple(str(r[f]) if f in r and r[f] is not None else None for f in fields) for r in made],
                                  ", ".join(f"{f} string" for f in fields))
    return table.selectExpr(*(f"cast({f} as {kind}) as {f}" for f, kind in fields.items()))


def vehicles(spark, rows):
    return spark.createDataFrame(rows, "vin string, in_service_date date, build_date date")


def day(text):
    return dt.date.fromisoformat(text)


def test_reserve_grows_young_months_like_older_ones(spark):
    paid = [("2023-04-10", "2023-04-20", 100), ("2023-04-10", "2023-05-02", 50), ("2023-04-30", "2023-06-01", 30),
            ("2023-05-05", "2023-05-01", 200), ("2023-05-05", "2023-06-30", 100), ("2023-06-01", "2023-06-02", 40),
            ("2023-06-01", "2023-07-02", 999), ("2023-06-01", "2023-06-03", None)]
    triangle = a.payment_triangle(lines(spark, [{"failure_date": f, "paid_date": p, "cost": c} for f, p, c in paid]))
    factors = a.development_factors(triangle)
    assert {r.lag: r.factor for r in factors.collect()} == pytest.approx({0: 450 / 300, 1: 180 / 150})
    got = {r.failure_month.month: tuple(r)[2:] for r in a.warranty_reserve(triangle, factors).collect()}
    assert {m: tuple(map(float, r)) for m, r in got.items()} == {
        4: (180, 1, 180, 0), 5: pytest.approx((300, 1.2, 360, 60)), 6: pytest.approx((40, 1.8, 72, 32))}


def test_the_factors_are_written_as_a_table(spark, odd, tmp_path):
    path = str(tmp_path / "factors")
    a.warranty_reserve_report(spark, odd, factors_path=path)
    assert spark.read.parquet(path).columns == ["product_type", "lag", "factor"]


def test_vehicles_leave_the_estimate_when_they_fail_or_are_no_longer_seen(spark):
    fleet = vehicles(spark, [("a", day("2023-01-15"), None), ("b", day("2023-01-15"), None), ("b", day("2023-01-15"), None),
                             ("c", day("2023-10-01"), None), ("d", day("2023-01-31"), None), ("e", None, None)])
    failures = [("a", "X", "2023-03-01"), ("a", "X", "2023-04-01"), ("b", "X", "2023-06-30"), ("d", "Y", "2022-12-01"),
                ("d", "Y", None), ("e", "Y", "2023-05-01"), ("unknown", "Y", "2023-05-01"), ("c", None, "2023-11-01")]
    got = a.component_survival(fleet, lines(spark, [{"vin": v, "component_code": c, "failure_date": f} for v, c, f in failures]))
    assert sorted(map(tuple, got.collect())) == [("X", 2, 4, 1, 0.75), ("X", 5, 2, 1, 0.375), ("Y", 0, 4, 1, 0.75)]


def test_an_alert_needs_failures_far_above_the_fleets_share(spark):
    built = [(f"j{i}", day("2020-02-01"), day("2020-01-10")) for i in range(10)]
    built += [(f"f{i}", day("2020-03-01"), day("2020-02-10")) for i in range(90)] + [("new", day("2023-01-01"), day("2020-01-11"))]
    failures = [(f"j{i}", "X", "2020-02-01") for i in range(5)] + [("j0", "X", "2020-02-02"), ("new", "X", "2023-02-01")]
    failures += [("f0", "Y", "2021-02-28"), ("f1", "Y", "2021-03-01"), ("f2", "Y", "2020-02-29")]
    got = a.build_batch_alerts(vehicles(spark, built), lines(
        spark, [{"vin": v, "component_code": c, "failure_date": f} for v, c, f in failures]))
    assert sorted(map(tuple, got.collect())) == [
        ("X", day("2020-01-01"), 10, 5, 0.5, True), ("Y", day("2020-02-01"), 90, 1, pytest.approx(0.9), False)]


def test_a_claim_counts_in_every_contract_that_covers_it(spark):
    contracts = spark.createDataFrame([
        ("v", "CHASSIS", "TC1", "REGISTERED", day("2022-01-01"), day("2022-12-31")),
        ("v", "CHASSIS", "TC1", "REGISTERED", day("2022-01-01"), day("2022-12-31")),
        ("v", "CHASSIS", "TC2", "REGISTERED", day("2022-06-30"), day("2025-01-01")),
        ("v", "CHASSIS", "TC3", "REGISTERED ", day("2022-06-30"), day("2025-01-01")),
        ("v", "CHASSIS", "TC3", "REGISTERED", day("1900-01-01"), day("2025-01-01"))],
        "vin string, product_type string, package string, status string, begin_date date, end_date date")
    claims = [("c1", "2022-07-01", 10), ("c1", "2022-07-01", 5), ("c2", "2023-06-30", 100), ("c3", "2023-07-01", 999)]
    got = a.package_loss_experience(contracts, lines(spark, [{"claim_id": c, "failure_date": f, "cost": x} for c, f, x in claims]))
    assert sorted(tuple(r)[1:5] + (float(r.cost), r.cost_per_year) for r in got.collect()) == [
        ("TC1", 1, 1.0, 1, 15.0, 15.0), ("TC2", 1, 1.0, 1, 15.0, 15.0), ("TC2", 2, 1 / 365, 1, 100.0, pytest.approx(36500))]


def test_dealers_are_compared_on_the_same_repairs(spark):
    repairs = [("d1", "1", "X", 100), ("d1", "1", "X", 50), ("d2", "2", "X", 50), ("d2", "2", "Y", 30), ("d3", "3", "Z", -5),
               ("d3", "3", None, 70)]
    got = a.dealer_cost_index(lines(spark, [{"dealer_code": d, "claim_id": c, "component_code": p, "cost": x} for d, c, p, x in repairs]))
    rows = {r.dealer_code: (r.repairs, float(r.actual_cost), r.expected_cost, r.cost_index) for r in got.collect()}
    assert rows == {"d1": (1, 150, 100, 1.5), "d2": (2, 80, 130, pytest.approx(80 / 130)), "d3": (1, -5, -5, None)}


def test_expected_and_actual_cost_agree_over_all_dealers(spark, sf001):
    rows = a.dealer_cost_index(Tables(spark, sf001).claim_lines).collect()
    assert sum(r.expected_cost for r in rows) == pytest.approx(float(sum(r.actual_cost for r in rows)))
