"""The rate chain without reference SQL, against brute-force Python over the plan tables.

The plan-level inputs (time and mileage factors, failure rates, CPC, base-year
shares) are checked against SQL elsewhere; here each derived step is
recomputed row by row with plain dictionaries and compared as a multiset.
"""

import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from claimscope.plans import rates as r
from claimscope.sources import sinks

REFERENCE_TERMS = ((36, 300000), (48, 400000), (60, 500000), (72, 600000))


def _base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def inputs(spark):
    return r.RatePlanInputs(spark, _base())


def _rows(df, cols):
    return [tuple(row[c] for c in cols) for row in df.select(*cols).collect()]


def _same(got, want):
    """Multisets of tuples equal, floats within a relative 1e-9 (None only equals None)."""
    assert len(got) == len(want), (len(got), len(want))

    def key(t):
        return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float)
                     else (2, str(v)) for v in t)
    for a, b in zip(sorted(got, key=key), sorted(want, key=key)):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (a, b)
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12), (a, b)
            else:
                assert x == y, (a, b)


def _mul(*xs):
    if any(x is None for x in xs):
        return None
    out = 1.0
    for x in xs:
        out *= float(x)
    return out


def _div(a, b):
    return None if a is None or b is None or b == 0 else a / b


def _reference_term(months):
    if months is None:
        return None
    for t in (36, 48, 60):
        if months <= t:
            return t
    return 72


FKEY = ("plan_id", "emission_year", "engine_model", "torque", "vocation", "deductible")


def _factor_tables(inputs):
    tf = [row.asDict() for row in inputs.time_factors.where("coverage_code = 'EW4'").collect()]
    mf = [row.asDict() for row in inputs.mileage_factors.where("coverage_code = 'EW4'").collect()]
    time = defaultdict(set)
    for x in tf:
        time[tuple(x[k] for k in FKEY) + (x["months"],)].add(
            (x["month_factor"], x["strategic_cost"], x["real_cost"]))
    mileage = defaultdict(set)
    for x in mf:
        mileage[tuple(x[k] for k in FKEY) + (x["months"], x["miles"])].add(x["mileage_factor"])
    net = defaultdict(set)
    for x in tf:
        net[tuple(x[k] for k in FKEY) + (x["months"],)].add(x["net_factor"])
    keys = {tuple(x[k] for k in FKEY) for x in tf}
    return time, mileage, net, keys


def _complete(key):
    return all(v is not None for v in key)


def brute_reference_rates(inputs):
    time, mileage, _, keys = _factor_tables(inputs)
    out = []
    for k in keys:
        for rm, rmi in REFERENCE_TERMS:
            ts = time.get(k + (rm,)) if _complete(k) else None
            ms = mileage.get(k + (rm, rmi)) if _complete(k) else None
            for mf_, sc, rc in (ts or [(None, None, None)]):
                for mil in (ms or [None]):
                    out.append(k + (rm, rmi, _mul(sc, mf_, mil), _mul(rc, mf_, mil)))
    return out


def test_reference_term_rate_brute_force(inputs):
    got = _rows(r.reference_term_rate(inputs.time_factors, inputs.mileage_factors),
                ["plan_id", "emission_year", "engine_model", "torque_class",
                 "vocation_category", "deductible", "reference_months", "reference_miles",
                 "ref_rate_strategic", "ref_rate_real"])
    _same(got, brute_reference_rates(inputs))


def test_sold_term_scaling_brute_force(spark, inputs):
    terms = spark.createDataFrame([(36, 250000), (48, 400000), (54, 450000), (60, 500000),
                                   (84, 700000), (12, 100000)], "months int, miles bigint")
    got = _rows(r.sold_term_scaling(inputs.time_factors, inputs.mileage_factors, terms),
                ["plan_id", "emission_year", "engine_model", "torque_class",
                 "vocation_category", "deductible", "months", "miles", "reference_months",
                 "sold_rate_strategic", "scaling_strategic", "scaling_real"])
    time, mileage, _, _ = _factor_tables(inputs)
    want = []
    for row in brute_reference_rates(inputs):
        k, rm, ref_s, ref_r = row[:6], row[6], row[8], row[9]
        for months, miles in terms.collect():
            if _reference_term(months) != rm:
                continue
            ts = time.get(k + (months,)) if _complete(k) else None
            ms = mileage.get(k + (rm, miles)) if _complete(k) else None
            for mf_, sc, rc in (ts or [(None, None, None)]):
                for mil in (ms or [None]):
                    sold_s, sold_r = _mul(sc, mf_, mil), _mul(rc, mf_, mil)
                    want.append(k + (months, miles, rm, sold_s, _div(sold_s, ref_s),
                                     _div(sold_r, ref_r)))
    _same(got, want)


def _engine_code(product, emission_year):
    """Coverage engine code of a planning engine name in an emission-year label."""
    if product is None or emission_year is None:
        return None
    if "GHG17" in emission_year:
        return {"DD15 AT": "DD15GHG17AT", "DD13": "DD13GHG17"}.get(product, "")
    if "GHG14" in emission_year:
        return {"DD13": "DD13GHG14"}.get(product, "")
    return product


def brute_gross(inputs):
    shares = [x.asDict() for x in inputs.shares().collect()]
    fr = defaultdict(set)
    for x in inputs.failure_rates.collect():
        e = _engine_code(x["product"], x["emission_year"])
        fr[(x["plan_id"], x["planning_group"], x["months"], x["emission_year"], e)].add(
            (x["torque"], x["vocation"], x["strategic_rate"], x["real_rate"]))
    cpc = defaultdict(set)
    for x in inputs.cpc.collect():
        cpc[(x["plan_id"], x["planning_group"], x["emission_year"], x["engine_model"])].add(
            (x["strategic_cpc"], x["real_cpc"]))
    out = []
    for s in shares:
        for rm, rmi in REFERENCE_TERMS:
            k1 = (s["plan_id"], s["planning_group"], rm, s["emission_year"], s["engine_model"])
            k2 = (s["plan_id"], s["planning_group"], s["emission_year"], s["engine_model"])
            for tq, voc, sr, rr in (fr.get(k1) if _complete(k1) else None) or \
                    [(None, None, None, None)]:
                for sc, rc in (cpc.get(k2) if _complete(k2) else None) or [(None, None)]:
                    out.append((s["plan_id"], s["emission_year"], s["engine_model"],
                                s["component_code"], s["planning_group"], s["share"], rm, rmi,
                                tq, voc, sr, rr, sc, rc, _mul(sr, sc)))
    return out


GROSS_COLS = ["plan_id", "emission_year", "engine_model", "component_code", "planning_group",
              "share", "reference_months", "reference_miles", "torque_class",
              "vocation_category", "strategic_rate", "real_rate", "strategic_cpc", "real_cpc",
              "gross_strategic_rate"]


def test_gross_component_rate_brute_force(inputs):
    _same(_rows(inputs.gross(), GROSS_COLS), brute_gross(inputs))


def test_component_rates_brute_force(spark, inputs):
    terms = spark.createDataFrame([(36, 300000), (48, 350000), (60, 500000), (72, 650000)],
                                  "months int, miles bigint")
    scaling = r.sold_term_scaling(inputs.time_factors, inputs.mileage_factors, terms)
    got = _rows(r.component_rates(inputs.gross(), scaling, inputs.time_factors,
                                  inputs.mileage_factors),
                ["plan_id", "emission_year", "engine_model", "torque_class", "vocation_category",
                 "deductible", "component_code", "planning_group", "months", "miles",
                 "real_rate", "strategic_rate"])
    _, _, net, _ = _factor_tables(inputs)
    sc = defaultdict(list)
    for x in scaling.collect():
        sc[(x["plan_id"], x["emission_year"], x["engine_model"], x["reference_months"],
            x["torque_class"], x["vocation_category"])].append(x)
    want = []
    for g in brute_gross(inputs):
        (plan, ey, eng, comp, grp, share, rm, _, tq, voc, sr, rr, scpc, rcpc, _) = g
        k = (plan, ey, eng, rm, tq, voc)
        if not _complete(k):
            continue
        for s in sc.get(k, []):
            nk = (plan, ey, eng, tq, voc, s["deductible"], s["months"])
            for nf in (net.get(nk) if _complete(nk) else None) or [None]:
                want.append((plan, ey, eng, tq, voc, s["deductible"], comp, grp, s["months"],
                             s["miles"], _mul(rr, rcpc, share, s["scaling_real"], nf),
                             _mul(sr, scpc, share, s["scaling_strategic"], nf)))
    _same(got, want)


def test_planned_vs_actual_splits_rate_by_share_and_units(inputs):
    report = inputs.report().cache()
    grid = inputs.grid(segmented=True)
    engines = inputs.planned_engines().select("plan_id", "engine_model").distinct()
    assert report.count() >= grid.join(engines, "engine_model").count()
    bad = report.where(
        F.col("remaining_share").isNotNull() & F.col("strategic_rate").isNotNull()
        & (F.abs(F.col("paid_strategic") + F.col("remaining_strategic")
                 - F.col("strategic_rate") * F.col("units")) > 1e-6 * F.abs(
                     F.col("strategic_rate") * F.col("units")) + 1e-9))
    assert bad.count() == 0
    assert report.where(F.col("actual_cost").isNull()).count() == 0
    assert report.where(F.col("strategic_rate").isNotNull()).count() > 0
    report.unpersist()


def test_plan_metadata_fails_on_conflicting_plan(spark):
    with pytest.raises(Exception, match="RP-2020-007"):
        r.plan_metadata_report(spark, _base()).collect()


def test_plan_metadata_fails_on_missing_plan(spark):
    with pytest.raises(Exception, match="NO-SUCH-PLAN"):
        r.plan_metadata_report(spark, _base(), ["RP-2021-115", "NO-SUCH-PLAN"]).collect()


def test_plan_metadata_of_consistent_plans(spark):
    got = {x.plan_id: (x.cutoff_date, x.product, x.base_emission_year) for x in
           r.plan_metadata_report(spark, _base(), ["RP-2021-115", "RP-2022-020"]).collect()}
    assert got == {"RP-2021-115": (dt.date(2021, 3, 31), "DD15 AT", "GHG17-2019"),
                   "RP-2022-020": (dt.date(2021, 12, 31), "DD13", "GHG14-2016")}


def test_rate_report_export_round_trip(spark, tmp_path):
    out = str(tmp_path / "export")
    back = r.rate_report_export_report(spark, _base(), output_dir=out, run_date="2021-04-01",
                                       n_parts=3)
    report = r.RatePlanInputs(spark, _base()).report()
    assert back.select(F.countDistinct("run_date")).first()[0] == 1
    cols = [c for c in report.columns]
    left = back.select(*cols)
    assert left.count() == report.count()
    numeric = [c for c, t in report.dtypes if t in ("double",)]
    rounded = [F.round(c, 6).alias(c) if c in numeric else F.col(c) for c in cols]
    assert left.select(*rounded).exceptAll(report.select(*rounded)).count() == 0
    parts = sorted(p for p in os.listdir(os.path.join(out, "run_date=2021-04-01"))
                   if p.startswith("part-"))
    assert 1 <= len(parts) <= 3


def test_rate_job_equals_report_of_its_inputs(spark, tmp_path):
    out = str(tmp_path / "job")
    job = r.rate_plan_accuracy_report(spark, _base(), output_dir=out, run_date="2021-04-01")
    plain = r.RatePlanInputs(spark, _base(), segment_filter=True).report()
    cols = plain.columns
    numeric = [c for c, t in plain.dtypes if t == "double"]
    rounded = [F.round(c, 6).alias(c) if c in numeric else F.col(c) for c in cols]
    assert job.count() == plain.count()
    assert job.select(*rounded).exceptAll(plain.select(*rounded)).count() == 0
    exported = sinks.read_extract(spark, out, plain.schema.add("run_date", "string"))
    assert exported.count() == plain.count()


def test_rate_job_writes_a_row_for_each_cohort_only(spark, tmp_path):
    job = r.rate_plan_accuracy_report(spark, _base(), output_dir=str(tmp_path / "job"))
    written = spark.read.parquet(*job.inputFiles())
    assert written.count() == job.select("plan_id", *r.COHORT_KEY, *r.SEGMENT_KEY).distinct().count()
    assert written.count() < job.count() / 50
