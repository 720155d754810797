"""Active units by month against a brute-force count over random contracts."""

import datetime as dt
import random

import pytest

from claimscope.functions.dates import ReportingPeriod
from claimscope.operators.exposure import active_units_by_month

PERIOD = ReportingPeriod.of(dt.date(2023, 7, 15), 13)


def _random_contracts(seed, n=400):
    rnd = random.Random(seed)
    ends = PERIOD.month_ends()
    days = [ends[0] - dt.timedelta(days=60) + dt.timedelta(days=i) for i in range(480)]

    def bound():
        r = rnd.random()
        if r < 0.08:
            return None
        if r < 0.3:
            return rnd.choice(ends)          # exactly on a month end: strict bounds matter
        return rnd.choice(days)

    rows = []
    for _ in range(n):
        vin = f"V{rnd.randint(0, 60)}"
        customer = rnd.choice(["A", "B", None])
        b, e = bound(), bound()
        rows.append((rnd.choice(["P", "Q"]), vin, customer, b, e))
    return rows


def _brute(rows, keyed):
    out = {}
    groups = {r[0] for r in rows} if keyed else {None}
    for g in groups:
        for me in PERIOD.month_ends():
            units = {(r[1], r[2]) for r in rows
                     if (not keyed or r[0] == g) and r[3] is not None and r[4] is not None
                     and r[3] < me < r[4]}
            out[(g, me)] = len(units)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("keyed", [False, True])
def test_active_units_match_brute_force(spark, seed, keyed):
    rows = _random_contracts(seed)
    df = spark.createDataFrame(rows, "portfolio string, vin string, customer string, "
                                     "begin_date date, end_date date")
    keys = ["portfolio"] if keyed else []
    got = {(r.portfolio if keyed else None, r.month_end): r.active_units
           for r in active_units_by_month(df, PERIOD, ["vin", "customer"], keys).collect()}
    assert got == _brute(rows, keyed)


def test_key_without_active_units_reports_zero_rows(spark):
    rows = [("P", "V1", "A", dt.date(2000, 1, 1), dt.date(2001, 1, 1))]
    df = spark.createDataFrame(rows, "portfolio string, vin string, customer string, "
                                     "begin_date date, end_date date")
    got = active_units_by_month(df, PERIOD, ["vin", "customer"], ["portfolio"]).collect()
    assert len(got) == PERIOD.n_months and all(r.active_units == 0 for r in got)


def test_active_units_over_more_months_than_one_mask_holds(spark):
    import datetime as dt

    from claimscope.functions.dates import ReportingPeriod
    from claimscope.operators import exposure
    rows = [("a", dt.date(2010, 1, 1), dt.date(2030, 1, 1)), ("b", dt.date(2022, 12, 15), dt.date(2023, 2, 15)),
            ("b", dt.date(2018, 1, 15), dt.date(2018, 3, 15))]
    contracts = spark.createDataFrame(rows, "vin string, begin_date date, end_date date")
    period = ReportingPeriod.of(dt.date(2023, 7, 15), 72)
    got = {r.month_end: r.active_units for r in exposure.active_units_by_month(contracts, period, ["vin"]).collect()}
    assert got == {m: len({v for v, b, e in rows if b < m < e}) for m in period.month_ends()}
    assert len(got) == 72
