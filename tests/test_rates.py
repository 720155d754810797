"""Rate-accuracy reports against their reference SQL, on the regular and the odd tables."""

import os

import pytest

from claimscope.plans import rates as r
from claimscope.plans import rates_sql as q

from .helpers import assert_same_rows, duck

CASES = [
    ("plan_component_groups", r.plan_component_groups_report, q.PLAN_COMPONENT_GROUPS_SQL),
    ("plan_failure_rates", r.plan_failure_rates_report, q.PLAN_FAILURE_RATES_SQL),
    ("plan_cpc", r.plan_cpc_report, q.PLAN_CPC_SQL),
    ("plan_component_costs", r.plan_component_costs_report, q.PLAN_COMPONENT_COSTS_SQL),
    ("plan_time_factors", r.plan_time_factors_report, q.PLAN_TIME_FACTORS_SQL),
    ("plan_mileage_factors", r.plan_mileage_factors_report, q.PLAN_MILEAGE_FACTORS_SQL),
    ("share_of_group", r.share_of_group_report, q.SHARE_OF_GROUP_SQL),
    ("base_year_share", r.base_year_share_report, q.BASE_YEAR_SHARE_SQL),
    ("engine_model_code", r.engine_model_code_report, q.ENGINE_MODEL_CODE_SQL),
    ("emission_group_of", r.emission_group_of_report, q.EMISSION_GROUP_OF_SQL),
    ("engine_coverages", r.engine_coverages_report, q.ENGINE_COVERAGES_SQL),
    ("forecast_inputs", r.forecast_inputs_report, q.FORECAST_INPUTS_SQL),
    ("actuals_to_cutoff", r.actuals_to_cutoff_report, q.ACTUALS_TO_CUTOFF_SQL),
    ("coverage_maturity", r.coverage_maturity_report, q.COVERAGE_MATURITY_SQL),
    ("coverage_forecast", r.coverage_forecast_report, q.COVERAGE_FORECAST_SQL),
    ("unforecast_units", r.unforecast_units_report, q.UNFORECAST_UNITS_SQL),
    ("cohort_summary", r.cohort_summary_report, q.COHORT_SUMMARY_SQL),
    ("cohort_actuals", r.cohort_actuals_report, q.COHORT_ACTUALS_SQL),
    ("term_combinations", r.term_combinations_report, q.TERM_COMBINATIONS_SQL),
    ("package_components", r.package_components_report, q.PACKAGE_COMPONENTS_SQL),
    ("cohort_component_grid", r.cohort_component_grid_report, q.COHORT_COMPONENT_GRID_SQL),
]


@pytest.mark.parametrize("name,report,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale, name, report, sql):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(report(spark, base), duck(base).sql(sql))
