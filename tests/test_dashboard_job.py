"""The whole dashboard job: positions, layout, and panels equal to the single reports."""

import os
import random

import pytest
from pyspark.sql import functions as F

from claimscope.functions.dates import ReportingPeriod
from claimscope.operators.layout import row_positions, side_by_side
from claimscope.plans import dashboard as d
from claimscope.plans import dashboard_job as j
from claimscope.sources.tables import Tables

from .helpers import rows_of


def test_row_positions_match_sorted_order(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["A", "B", "C", None]), rnd.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, k int, i int")
    got = {(r.g, r.i): r.row for r in row_positions(df, ["g"], ["k", "i"], n_slices=7).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        for pos, r in enumerate(members, start=1):
            want[(g, r[2])] = pos
    assert got == want


def test_side_by_side_pads_shorter_panel(spark):
    a = spark.createDataFrame([("P", 2), ("P", 1), ("Q", 5)], "portfolio string, x int")
    b = spark.createDataFrame([("P", "z")], "portfolio string, y string")
    wide = side_by_side({"a": (a, ["x"]), "b": (b, ["y"])})
    got = sorted((r.portfolio, r.row, r.x_a, r.y_b) for r in wide.collect())
    assert got == [("P", 1, 1, "z"), ("P", 2, 2, None), ("Q", 1, 5, None)]


@pytest.fixture(scope="module")
def chassis_panels(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    t = Tables(spark, base)
    period = ReportingPeriod.of(d.DEFAULT_AS_OF, d.DEFAULT_MONTHS)
    return base, j.dashboard_panels(d.CHASSIS.load_contracts(t, period),
                                    d.CHASSIS.load_claims(t, period), period, d.CHASSIS)


def _same(panel, single, columns):
    left = sorted(rows_of([r.asDict() for r in panel.collect()], columns), key=str)
    right = sorted(rows_of([r.asDict() for r in single.collect()], columns), key=str)
    assert left == right


def test_all_portfolio_panels_equal_single_reports(spark, chassis_panels):
    base, panels = chassis_panels
    whole = F.col("portfolio") == "ALL"
    _same(panels["cpc_cpu"][0].where(whole), d.monthly_cpc_cpu_report(spark, base),
          ["month_end", "active_units", "total_cost", "claim_count", "cpc", "cpu"])
    _same(panels["cust"][0].where(whole), d.customer_scorecard_report(spark, base),
          ["customer", "total_cost", "active_units", "claim_count"])
    _same(panels["dlr"][0].where(whole), d.dealer_scorecard_report(spark, base),
          ["dealer", "dealer_type_code", "total_cost", "claim_count"])
    _same(panels["chg"][0].where(whole), d.component_change_report(spark, base),
          ["component_desc", "latest_cost", "prior_cost"])
    _same(panels["13mnth"][0].where(whole), d.monthly_cost_by_model_report(spark, base),
          ["month_end", "vehicle_class", "total_cost", "claim_count"])


def test_component_portfolios_share_parent_exposure(spark, chassis_panels):
    _, panels = chassis_panels
    units = {(r.portfolio, r.month_end): r.active_units
             for r in panels["cpc_cpu"][0].collect()}
    for code in d.P4_COMPONENTS:
        for (p, m), n in units.items():
            if p == code:
                assert n == units[("P4", m)]


def test_dashboard_extract_round_trip(spark, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = str(tmp_path / "engine")
    wide = j.engine_dashboard_report(spark, base, output_dir=out)
    names = {p.name for p in d.ENGINE_PORTFOLIOS}
    assert {r.portfolio for r in wide.select("portfolio").distinct().collect()} == names
    folders = {f for f in os.listdir(out) if f.startswith("portfolio=")}
    assert folders == {f"portfolio={n}" for n in names}
    per = wide.groupBy("portfolio").agg(F.min("row").alias("lo"), F.max("row").alias("hi"),
                                        F.count(F.lit(1)).alias("n"))
    for r in per.collect():
        assert (r.lo, r.hi) == (1, r.n)


def test_portfolio_slices_match_portfolio_predicates(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    t = Tables(spark, base)
    period = ReportingPeriod.of(d.DEFAULT_AS_OF, d.DEFAULT_MONTHS)
    claims = d.CHASSIS.load_claims(t, period).collect()
    contracts = d.CHASSIS.load_contracts(t, period).collect()
    want_claims, want_contracts = [], []
    for c in claims:
        p4 = (c.vehicle_class == "P4" and c.in_service_date is not None
              and c.failure_date is not None)
        names = ["ALL"] + (["P4"] if p4 else []) + \
            [code for code in d.P4_COMPONENTS if p4 and c.component_code == code]
        want_claims += [(n, c.claim_id, c.vin) for n in names]
    for c in contracts:
        p4 = c.base_model in d.P4_CONTRACT_MODELS
        names = ["ALL"] + (["P4", *d.P4_COMPONENTS] if p4 else [])
        want_contracts += [(n, c.vin) for n in names]
    got = j.portfolio_slices_report(spark, base).collect()
    assert sorted((r.portfolio, r.claim_id, r.vin) for r in got if r.source == "claim") \
        == sorted(want_claims)
    assert sorted((r.portfolio, r.vin) for r in got if r.source == "contract") \
        == sorted(want_contracts)


def test_chassis_dashboard_extract_round_trip(spark, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = str(tmp_path / "chassis")
    wide = j.chassis_dashboard_report(spark, base, output_dir=out)
    names = {p.name for p in d.CHASSIS_PORTFOLIOS}
    assert {r.portfolio for r in wide.select("portfolio").distinct().collect()} == names
    layout = j.panel_layout_report(spark, base)
    cols = [c for c in layout.columns]
    assert sorted(wide.columns) == sorted(cols)
    assert wide.select(*cols).exceptAll(layout.select(*cols)).count() == 0
    assert layout.select(*cols).exceptAll(wide.select(*cols)).count() == 0
