"""Dashboard reports against their reference SQL, on the regular and the odd tables."""

import pytest

from claimscope.plans import dashboard as d
from claimscope.plans import dashboard_sql as q

from .helpers import assert_same_rows, duck

CASES = [
    ("chassis_contracts", d.chassis_contracts_report, q.CHASSIS_CONTRACTS_SQL),
    ("engine_contracts", d.engine_contracts_report, q.ENGINE_CONTRACTS_SQL),
    ("chassis_claims", d.chassis_claims_report, q.CHASSIS_CLAIMS_SQL),
    ("engine_claims", d.engine_claims_report, q.ENGINE_CLAIMS_SQL),
    ("vehicle_class", d.vehicle_class_report, q.VEHICLE_CLASS_SQL),
    ("monthly_cpc_cpu", d.monthly_cpc_cpu_report, q.MONTHLY_CPC_CPU_SQL),
    ("engine_active_units", d.engine_active_units_report, q.ENGINE_ACTIVE_UNITS_SQL),
    ("engine_monthly_cpc_cpu", d.engine_monthly_cpc_cpu_report, q.ENGINE_MONTHLY_CPC_CPU_SQL),
    ("monthly_cost_by_model", d.monthly_cost_by_model_report, q.MONTHLY_COST_BY_MODEL_SQL),
    ("engine_monthly_cost_by_model", d.engine_monthly_cost_by_model_report,
     q.ENGINE_MONTHLY_COST_BY_MODEL_SQL),
    ("customer_scorecard", d.customer_scorecard_report, q.CUSTOMER_SCORECARD_SQL),
    ("top_customers", d.top_customers_report, q.TOP_CUSTOMERS_SQL),
    ("engine_customer_units", d.engine_customer_units_report, q.ENGINE_CUSTOMER_UNITS_SQL),
    ("dealer_scorecard", d.dealer_scorecard_report, q.DEALER_SCORECARD_SQL),
    ("engine_customer_scorecard", d.engine_customer_scorecard_report, q.ENGINE_CUSTOMER_SCORECARD_SQL),
    ("engine_dealer_scorecard", d.engine_dealer_scorecard_report, q.ENGINE_DEALER_SCORECARD_SQL),
    ("component_change", d.component_change_report, q.COMPONENT_CHANGE_SQL),
    ("engine_part_change", d.engine_part_change_report, q.ENGINE_PART_CHANGE_SQL),
    ("failure_profiles", d.failure_profiles_report, q.FAILURE_PROFILES_SQL),
    ("dealer_types", d.dealer_types_report, q.DEALER_TYPES_SQL),
    ("portfolio_monthly_cost", d.portfolio_monthly_cost_report, q.PORTFOLIO_MONTHLY_COST_SQL),
    ("portfolio_component_share", d.portfolio_component_share_report,
     q.PORTFOLIO_COMPONENT_SHARE_SQL),
]


def test_component_shares_sum_to_one_per_portfolio_month(spark):
    import os
    from pyspark.sql import functions as F
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    shares = d.portfolio_component_share_report(spark, base)
    sums = (shares.where(F.col("cost_share").isNotNull())
            .groupBy("portfolio", "month_end").agg(F.sum("cost_share").alias("s")))
    assert sums.count() > 0
    assert sums.where(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0
    monthly = {(r.portfolio, r.month_end): (r.total_cost, r.claim_count)
               for r in d.portfolio_monthly_cost_report(spark, base).collect()}
    rolled = (shares.groupBy("portfolio", "month_end")
              .agg(F.sum("total_cost").alias("c"), F.sum("claim_count").alias("n")).collect())
    for r in rolled:
        assert monthly[(r.portfolio, r.month_end)] == (r.c, r.n)


@pytest.mark.parametrize("name,report,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale, name, report, sql):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(report(spark, base), duck(base).sql(sql))
