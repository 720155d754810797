"""Physical plans of the reports: no cartesian products, no Python evaluation, and no
window that sorts a whole table in one task (unless it numbers a bounded top-k)."""

import inspect

import pytest

from claimscope.plans import actuarial, claims, dashboard, dashboard_job, maintenance, rate_review, rates

from .helpers import data_dir

# Reports that write files when called; their plans are covered by the readers they call.
WRITERS = {"maintenance_costs_report", "rate_report_export_report", "rate_plan_accuracy_report",
           "chassis_dashboard_report", "engine_dashboard_report", "panel_layout_report",
           "build_batch_alerts_report"}
# Reports that fail by design on the standard tables (a plan with conflicting lines).
FAILING = {"plan_metadata_report"}

REPORTS = [(name, f) for mod in (actuarial, claims, dashboard, dashboard_job, maintenance, rate_review, rates)
           for name, f in inspect.getmembers(mod, inspect.isfunction)
           if name.endswith("_report") and f.__module__ == mod.__name__
           and name not in WRITERS | FAILING]


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _nodes(node):
    if node.nodeName() == "AdaptiveSparkPlan":
        node = node.initialPlan()
    out = [node]
    for child in _children(node):
        out.extend(_nodes(child))
    return out


def _bounded(node):
    """True when the node's input is a top-k (at most ``limit`` rows)."""
    while True:
        if node.nodeName() in ("TakeOrderedAndProject", "GlobalLimit", "CollectLimit"):
            return True
        kids = _children(node)
        if len(kids) != 1:
            return False
        node = kids[0]


@pytest.mark.parametrize("name,report", REPORTS, ids=[n for n, _ in REPORTS])
def test_plan_shape(spark, name, report):
    plan = report(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan()
    nodes = _nodes(plan)
    names = {n.nodeName() for n in nodes}
    assert "CartesianProduct" not in names
    assert not {n for n in names if "EvalPython" in n or "Python" in n}
    for n in nodes:
        if n.nodeName() == "Window" and n.partitionSpec().isEmpty():
            assert _bounded(n), f"{name}: unpartitioned window over unbounded input"


def _scans(df, table):
    """How often a plan reads the files of ``table``."""
    nodes = _nodes(df._jdf.queryExecution().executedPlan())
    files = [n.relation().location().inputFiles() for n in nodes if n.nodeName().startswith("Scan parquet")]
    return sum(f"/{table}.parquet" in paths[0] for paths in files if len(paths))


@pytest.mark.parametrize("report", [
    claims.customer_cost_trend_report, claims.customer_name_variants_report, claims.dealer_repeat_rate_report,
    actuarial.dealer_cost_index_report, rates.cohort_component_grid_report, rate_review.cohort_accuracy_report])
def test_growing_tables_are_read_once(spark, report):
    df = report(spark, data_dir("sf0.001"))
    assert {t: n for t in ("claim_lines", "contracts", "vehicles") if (n := _scans(df, t)) > 1} == {}


@pytest.mark.parametrize("report", [rates.planned_vs_actual_report, rates.cohort_component_grid_report])
def test_cohorts_are_moved_before_they_get_a_row_for_each_component(spark, report):
    plan = report(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan()
    moved = [{n.output().apply(i).name() for i in range(n.output().size())}
             for n in _nodes(plan) if n.nodeName() in ("Exchange", "Sort")]
    assert any("units" in columns for columns in moved)
    assert not [columns for columns in moved if {"units", "component_code"} <= columns]


def test_reports_are_enumerated():
    assert len(REPORTS) > 50


def test_checker_flags_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(100).withColumn("r", F.row_number().over(Window.orderBy("id")))
    nodes = _nodes(df._jdf.queryExecution().executedPlan())
    windows = [n for n in nodes if n.nodeName() == "Window"]
    assert windows and windows[0].partitionSpec().isEmpty() and not _bounded(windows[0])
    top = spark.range(100).orderBy(F.col("id").desc()).limit(5) \
        .withColumn("r", F.row_number().over(Window.orderBy(F.col("id").desc())))
    top_windows = [n for n in _nodes(top._jdf.queryExecution().executedPlan())
                   if n.nodeName() == "Window"]
    assert top_windows and _bounded(top_windows[0])
