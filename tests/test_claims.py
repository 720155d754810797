"""Claim-line analyses against reference SQL; approximate ones against exact values."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from claimscope.plans import claims as c
from claimscope.plans import claims_sql as q

from .helpers import assert_same_rows, duck

CASES = [
    ("late_claim_lines", c.late_claim_lines_report, q.LATE_CLAIM_LINES_SQL),
    ("claim_frequency_by_mis", c.claim_frequency_by_mis_report, q.CLAIM_FREQUENCY_BY_MIS_SQL),
    ("repeat_repairs", c.repeat_repairs_report, q.REPEAT_REPAIRS_SQL),
    ("dealer_repeat_rate", c.dealer_repeat_rate_report, q.DEALER_REPEAT_RATE_SQL),
    ("claims_outside_coverage", c.claims_outside_coverage_report, q.CLAIMS_OUTSIDE_COVERAGE_SQL),
    ("customer_name_variants", c.customer_name_variants_report, q.CUSTOMER_NAME_VARIANTS_SQL),
    ("dealer_component_cost", c.dealer_component_cost_report, q.DEALER_COMPONENT_COST_SQL),
    ("customer_cost_trend", c.customer_cost_trend_report, q.CUSTOMER_COST_TREND_SQL),
]


@pytest.mark.parametrize("name,report,sql", CASES, ids=[x[0] for x in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale, name, report, sql):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(report(spark, base), duck(base).sql(sql))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_dealer_claims_close_to_exact(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    exact = dict(duck(base).sql(
        "SELECT dealer_code, count(DISTINCT claim_id) FROM claim_lines GROUP BY 1").fetchall())
    got = {r.dealer_code: r.claims for r in c.approx_dealer_claims_report(spark, base).collect()}
    assert set(got) == set(exact)
    close = sum(1 for k, n in exact.items() if abs(got[k] - n) <= 0.05 * n)
    assert close >= 0.95 * len(exact)
    assert min(got.values()) >= 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_component_cost_quantiles_rank_error(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    costs = {}
    for code, cost in duck(base).sql(
            "SELECT component_code, cost FROM (SELECT DISTINCT * FROM claim_lines) "
            "WHERE claim_type = 'EXTENDED' AND product_type = 'CHASSIS' "
            "AND cost IS NOT NULL AND component_code IS NOT NULL").fetchall():
        costs.setdefault(code, []).append(cost)
    got = c.component_cost_quantiles_report(spark, base).collect()
    assert {r.component_code for r in got} == set(costs)
    for r in got:
        values = sorted(costs[r.component_code])
        n = len(values)
        assert r.lines == n
        for p, v in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r, p)


def test_repeat_repairs_hand_cases(spark):
    # Made-up claims on two vehicles: a repeat on day 90 qualifies, day 91 does not,
    # a failure on the repair day does not, and claims across buckets still pair.
    d = dt.date
    rows = [
        (1, "A", "V1", "EXTENDED", "P1", d(2020, 1, 1), d(2020, 1, 10)),
        (2, "B", "V1", "EXTENDED", "P1", d(2020, 4, 9), d(2020, 4, 12)),    # 90 days after A
        (3, "C", "V1", "BASE", "P1", d(2020, 7, 12), d(2020, 7, 13)),       # 91 days after B
        (4, "D", "V1", "EXTENDED", "P2", d(2020, 1, 10), d(2020, 1, 11)),
        (5, "E", "V1", "EXTENDED", "P2", d(2020, 1, 12), d(2020, 1, 12)),   # 1 day after D
        (8, "H", "V1", "EXTENDED", "P3", d(2020, 1, 1), d(2020, 1, 5)),
        (9, "J", "V1", "EXTENDED", "P3", d(2020, 1, 5), d(2020, 1, 6)),     # same day as H's repair
        (6, "F", "V2", "POLICY", "P1", d(2020, 1, 2), d(2020, 1, 3)),
        (7, "G", "V2", "EXTENDED", "P1", d(2020, 1, 3), d(2020, 1, 3)),     # POLICY prior ignored
        (7, "G", "V2", "EXTENDED", "P1", d(2020, 1, 3), d(2020, 1, 3)),     # repeated delivery
    ]
    lines = spark.createDataFrame(rows, "line_id long, claim_id string, vin string, "
                                        "claim_type string, component_code string, "
                                        "failure_date date, repair_date date")
    got = sorted(tuple(r) for r in c.repeat_repairs(lines).collect())
    assert got == [("V1", "P1", "A", "B", 90), ("V1", "P2", "D", "E", 1)]


def test_dealer_repeat_rate_hand_cases(spark):
    # Made-up claims: D1's repair A is followed by two repeats (B at D2, C at D1) but
    # counts once; B is repeated by C; D1's repairs C, E and F are not repeated (F comes a
    # year after E); claim A's first line names its dealer, not the second.
    d = dt.date
    rows = [
        (1, "A", "V1", "EXTENDED", "P1", d(2020, 1, 1), d(2020, 1, 10), "D1"),
        (2, "A", "V1", "EXTENDED", "P1", d(2020, 1, 2), d(2020, 1, 10), "D9"),
        (3, "B", "V1", "EXTENDED", "P1", d(2020, 2, 1), d(2020, 2, 2), "D2"),
        (4, "C", "V1", "BASE", "P1", d(2020, 3, 1), d(2020, 3, 2), "D1"),
        (5, "E", "V2", "EXTENDED", "P2", d(2020, 1, 1), d(2020, 1, 2), "D1"),
        (6, "F", "V2", "EXTENDED", "P2", d(2021, 1, 1), d(2021, 1, 2), "D1"),
    ]
    lines = spark.createDataFrame(rows, "line_id long, claim_id string, vin string, "
                                        "claim_type string, component_code string, "
                                        "failure_date date, repair_date date, "
                                        "dealer_code string")
    got = {r.dealer_code: (r.repairs, r.repeated, r.repeat_rate)
           for r in c.dealer_repeat_rate(lines).collect()}
    assert got == {"D1": (4, 1, 0.25), "D2": (1, 1, 1.0)}


def test_customer_cost_trend_gap_year(spark):
    # Made-up lines: a customer with no lines in 2021 has prior cost 0 in 2022.
    rows = [
        (1, "EXTENDED", "ACME", dt.date(2020, 5, 1), Decimal("10.00")),
        (2, "EXTENDED", "ACME", dt.date(2022, 5, 1), Decimal("4.00")),
        (3, "EXTENDED", "ACME", dt.date(2023, 5, 1), None),
        (4, "BASE", "ACME", dt.date(2021, 5, 1), Decimal("7.00")),
    ]
    lines = spark.createDataFrame(rows, "line_id long, claim_type string, customer string, "
                                        "paid_date date, cost decimal(18,2)")
    got = {r.paid_year: (r.cost, r.prior_cost, r.change)
           for r in c.customer_cost_trend(lines).collect()}
    assert got == {2020: (Decimal("10.00"), Decimal("0.00"), Decimal("10.00")),
                   2022: (Decimal("4.00"), Decimal("0.00"), Decimal("4.00")),
                   2023: (Decimal("0.00"), Decimal("4.00"), Decimal("-4.00"))}
