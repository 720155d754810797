"""Small cases of the rate report, worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimscope.operators.fill import group_fill
from claimscope.plans import rates as r

SEGMENT = ("HIGH", "ON HIGHWAY", "0")
SEGMENT_SCHEMA = "torque string, vocation string, deductible string"


def _component_rates(spark):
    """Reference rate 200, sold rate 180, net factor 0.8: a rate of 3.6 for a quarter of the group."""
    time = spark.createDataFrame(
        [("P", "EW4", "Y-2019", "E", *SEGMENT, 48, 1.0, 200.0, 200.0, 1.0),
         ("P", "EW4", "Y-2019", "E", *SEGMENT, 40, 0.8, 200.0, 200.0, 0.8)],
        f"plan_id string, coverage_code string, emission_year string, engine_model string, {SEGMENT_SCHEMA}, "
        "months int, month_factor double, strategic_cost double, real_cost double, net_factor double")
    mileage = spark.createDataFrame(
        [("P", "EW4", "Y-2019", "E", *SEGMENT, 48, 400000, 1.0), ("P", "EW4", "Y-2019", "E", *SEGMENT, 48, 450000, 1.125)],
        f"plan_id string, coverage_code string, emission_year string, engine_model string, {SEGMENT_SCHEMA}, "
        "months int, miles long, mileage_factor double")
    gross = spark.createDataFrame(
        [("P", "Y-2019", "E", "c", "G", 0.25, 48, 400000, *SEGMENT[:2], 0.02, 0.02, 1000.0, 1000.0)],
        "plan_id string, emission_year string, engine_model string, component_code string, planning_group string, "
        "share double, reference_months int, reference_miles int, torque_class string, vocation_category string, "
        "strategic_rate double, real_rate double, strategic_cpc double, real_cpc double")
    terms = spark.createDataFrame([(40, 450000)], "months int, miles long")
    return r.component_rates(gross, r.sold_term_scaling(time, mileage, terms), time, mileage)


def _grid(spark, rows):
    """Cohorts of ten units with a remaining share of 0.4."""
    return spark.createDataFrame(
        [("E", year, component, 40, 450000, *SEGMENT, 10, 0.6, 0.4, Decimal("5.00")) for year, component in rows],
        "engine_model string, emission_year string, component_code string, months int, miles long, torque_class string, "
        "vocation_category string, deductible string, units long, paid_share double, remaining_share double, "
        "actual_cost decimal(38,2)")


def test_rate_of_a_sold_term_splits_into_paid_and_remaining(spark):
    engines = spark.createDataFrame([("P", "E")], "plan_id string, engine_model string")
    row = r.planned_vs_actual(_grid(spark, [("Y-2019", "c")]), _component_rates(spark), engines).first()
    assert row.strategic_rate == pytest.approx(3.6) and row.real_rate == pytest.approx(3.6)
    assert (row.paid_strategic, row.remaining_strategic) == (pytest.approx(21.6), pytest.approx(14.4))


def test_rates_add_over_groups_and_come_from_the_nearest_year(spark):
    rates = spark.createDataFrame(
        [("P", year, "E", *SEGMENT, component, group, 40, 450000, rate, rate) for year, component, group, rate in
         [("Y-2016", "c", "G", 1.0), ("Y-2016", "c", "H", 2.0), ("Y-2017", "c", "G", None), ("Y-2019", "c", "G", 7.0),
          ("Y-2019", "unrated", "G", None)]],
        "plan_id string, emission_year string, engine_model string, torque_class string, vocation_category string, "
        "deductible string, component_code string, planning_group string, months int, miles long, "
        "strategic_rate double, real_rate double")
    cohorts = [(f"Y-{year}", "c") for year in range(2015, 2021)] + [("Y-2019", "unrated"), ("Y-2019", "unplanned")]
    engines = spark.createDataFrame([("P", "E"), ("P", "E")], "plan_id string, engine_model string")
    got = r.planned_vs_actual(_grid(spark, cohorts), rates, engines).collect()
    assert {(x.emission_year[2:], x.component_code): x.real_rate for x in got} == {
        ("2015", "c"): 3, ("2016", "c"): 3, ("2017", "c"): 3, ("2018", "c"): 3, ("2019", "c"): 7, ("2020", "c"): 7,
        ("2019", "unrated"): 0, ("2019", "unplanned"): None}
    assert len(got) == len(cohorts)


def test_rates_by_year_are_the_same_from_rates_and_from_their_factors(spark, sf001):
    i = r.RatePlanInputs(spark, sf001).written()
    gross, scaling = i.gross(), i.scaling()
    want = r.rates_by_year(r.component_rates(gross, scaling, i.time_factors, i.mileage_factors))
    got = r.rates_by_year_of_factors(gross, scaling, i.time_factors, i.mileage_factors)
    rounded = [F.expr("transform(years, y -> struct(y.emission_year, round(y.strategic_rate, 6), round(y.real_rate, 6)))")]
    key = [c for c in want.columns if c != "years"]
    want, got = (df.select(*key, *rounded) for df in (want, got))
    assert got.count() == want.count() > 1000 and got.exceptAll(want).isEmpty()


def test_each_planning_group_keeps_its_own_share(spark):
    shares = spark.createDataFrame(
        [("P", "Y-2019", "c", "G", "E", 0.2), ("P", "Y-2019", "c", "G", "E", 0.1), ("P", "Y-2019", "c", "H", "E", 0.5),
         ("P", "Y-2020", "c", "G", "F", 0.9), ("P", "Y-2020", "c", "H", "F", 0.9), ("P", "Y-2020", "new", "G", "F", 0.1)],
        "plan_id string, emission_year string, component_code string, planning_group string, engine_model string, share double")
    plans = spark.createDataFrame([("P", "Y-2019")], "plan_id string, base_emission_year string")
    got = {(x.emission_year, x.component_code, x.planning_group): x.share and round(x.share, 9)
           for x in r.component_shares(shares, plans).collect()}
    assert got == {("Y-2019", "c", "G"): 0.3, ("Y-2019", "c", "H"): 0.5, ("Y-2020", "c", "G"): 0.3,
                   ("Y-2020", "c", "H"): 0.5, ("Y-2020", "new", "G"): None}


@pytest.mark.parametrize("weighting,share", [("claim_rows", 0.65), ("unit", 0.5)])
def test_units_weigh_by_claimed_components_or_once(spark, weighting, share):
    start = dt.date(2019, 1, 1)
    forecast = spark.createDataFrame(
        [(vin, "E", "Y", start, "2019", "01-2019", 40, 450000, "EW4", "ACTIVE", 20, 0, Decimal(100), Decimal(left))
         for vin, left in (("X", 80), ("Y", 20))],
        "vin string, engine_model string, emission_group string, in_service_date date, in_service_year string, "
        "in_service_month string, months int, miles long, package string, status string, mis int, mature int, "
        "current_rate decimal(18,2), remaining_cost decimal(28,2)")
    actuals = spark.createDataFrame([("X", c) for c in "abc"], "vin string, component_code string")
    row = r.cohort_summary(forecast, actuals, weighting).first()
    assert (row.units, row.remaining_share) == (2, pytest.approx(share))


def test_fill_takes_the_earlier_value_first(spark):
    rows = [("a", i, v) for i, v in enumerate([None, 2, None, 0, None])] + [("b", 0, None), ("b", 1, None)]
    got = group_fill(spark.createDataFrame(rows, "g string, i int, v int"), ["g"], ["i"], ["v"]).orderBy("g", "i")
    assert [x.v for x in got.collect()] == [2, 2, 2, 0, 0, None, None]


def test_segments_match_as_a_whole(spark):
    names = ["engine_model", "torque", "vocation", "emission_group", "deductible"]
    factors = spark.createDataFrame([("E", "HIGH", "ON HIGHWAY", "Y", "0"), ("E", "LOW", "VOCATIONAL", "Y", "0")], names)
    rows = [("E", "HIGH", "ON HIGHWAY", "Y", "0"), ("E", "HIGH", "VOCATIONAL", "Y", "0"), ("E", "HIGH", None, "Y", "0")]
    coverages = spark.createDataFrame(rows, "engine_model string, torque_class string, vocation_category string, "
                                            "emission_group string, deductible string")
    assert [tuple(x) for x in r.segment_semi_join(coverages, factors).collect()] == rows[:1]


def test_report_counts_actual_cost_once_per_plan(spark, sf001):
    inputs = r.RatePlanInputs(spark, sf001)
    report = inputs.report().select("plan_id", *r.COHORT_KEY, *r.SEGMENT_KEY, "component_code", "actual_cost")
    priced = inputs.grid(segmented=True).join(inputs.planned_engines(), "engine_model")
    total = lambda df: df.agg(F.count("*"), F.sum("actual_cost")).first()
    assert tuple(total(report)) == tuple(total(priced))
    assert report.select("plan_id").distinct().count() > 1
