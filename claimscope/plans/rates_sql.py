"""Reference SQL (DuckDB dialect) for the rate-accuracy reports at the standard settings.

Cutoff 2021-03-31: repairs up to the cutoff, payments up to 2021-04-30, and
months in service counted to the report date 2021-04-01. Every plan in the
tables is used. The test suite runs both sides and compares.
"""

ENGINE_MODEL_CODE_EXPR = """
CASE WHEN {p} IS NULL OR {y} IS NULL THEN NULL
     WHEN contains({y}, 'GHG17') THEN
       CASE WHEN {p} = 'DD15 AT' THEN 'DD15GHG17AT' WHEN {p} = 'DD13' THEN 'DD13GHG17' ELSE '' END
     WHEN contains({y}, 'GHG14') THEN CASE WHEN {p} = 'DD13' THEN 'DD13GHG14' ELSE '' END
     ELSE {p} END
"""


def engine_code(product: str = "product", year: str = "emission_year") -> str:
    return ENGINE_MODEL_CODE_EXPR.format(p=product, y=year)


def emission_group(text: str) -> str:
    return (f"CASE WHEN contains({text}, 'GHG17') THEN 'GHG17' "
            f"WHEN contains({text}, 'GHG14') THEN 'GHG14' "
            f"WHEN contains({text}, 'EPA10') THEN 'EPA10' "
            f"WHEN contains({text}, 'OTHER_EPA') THEN 'OTHER_EPA' "
            f"WHEN contains({text}, 'EPA98') THEN 'EPA98' "
            f"WHEN contains({text}, 'EPA07') THEN 'EPA07' END")


PLAN_PRODUCTS_SQL = """
SELECT plan_id, min(product) AS product FROM rate_plans GROUP BY plan_id
HAVING count(DISTINCT product) = 1
"""

PLAN_COMPONENT_GROUPS_SQL = """
SELECT DISTINCT plan_id, component_code, planning_group,
       CASE WHEN contains(planning_group, 'EW') THEN 0 ELSE 1 END AS manually_planned
FROM component_groups
"""

PLAN_FAILURE_RATES_SQL = """
SELECT plan_id, planning_group, months, emission_year, product, country, torque, vocation,
       deductible, sum(real_rate) AS real_rate, sum(strategic_rate) AS strategic_rate,
       sum(tech_adj_1) AS tech_adj_1, sum(tech_adj_2) AS tech_adj_2
FROM failure_rates GROUP BY ALL
"""

PLAN_CPC_SQL = f"""
SELECT c.plan_id, c.planning_group, c.emission_year, p.product,
       {engine_code('p.product', 'c.emission_year')} AS engine_model,
       sum(c.real_cpc) AS real_cpc, sum(c.strategic_cpc) AS strategic_cpc
FROM planned_cpc c JOIN ({PLAN_PRODUCTS_SQL}) p USING (plan_id)
GROUP BY ALL
"""

PLAN_COMPONENT_COSTS_SQL = f"""
SELECT c.plan_id, c.emission_year, c.component_code, c.component_desc, c.rank, c.selection_flag,
       p.product, {engine_code('p.product', 'c.emission_year')} AS engine_model,
       sum(c.cost) AS cost, sum(c.claim_count) AS claim_count
FROM component_costs c JOIN ({PLAN_PRODUCTS_SQL}) p USING (plan_id)
GROUP BY ALL
"""

PLAN_TIME_FACTORS_SQL = f"""
SELECT plan_id, coverage_code, months, emission_year, product,
       {engine_code()} AS engine_model, {emission_group('emission_year')} AS emission_group,
       torque, vocation, deductible, real_cost, strategic_cost, month_factor, net_factor
FROM rating_factors WHERE factor_set = 'TIME'
"""

PLAN_MILEAGE_FACTORS_SQL = f"""
SELECT f.plan_id, f.coverage_code, f.miles, f.months, f.emission_year, f.torque, f.vocation,
       f.deductible, p.product, {engine_code('p.product', 'f.emission_year')} AS engine_model,
       sum(f.mileage_factor) AS mileage_factor, sum(f.final_auf_factor) AS final_auf_factor
FROM rating_factors f JOIN ({PLAN_PRODUCTS_SQL}) p USING (plan_id)
WHERE f.factor_set = 'MILEAGE'
GROUP BY ALL
"""

SHARE_OF_GROUP_SQL = f"""
WITH j AS (SELECT DISTINCT c.*, g.planning_group, g.manually_planned
           FROM ({PLAN_COMPONENT_COSTS_SQL}) c
           JOIN ({PLAN_COMPONENT_GROUPS_SQL}) g USING (plan_id, component_code))
SELECT plan_id, emission_year, component_code, planning_group, engine_model, cost,
       sum(cost) OVER (PARTITION BY plan_id, emission_year, planning_group) AS group_cost,
       CASE WHEN sum(cost) OVER (PARTITION BY plan_id, emission_year, planning_group) <> 0
            THEN CAST(cost AS DOUBLE)
                 / CAST(sum(cost) OVER (PARTITION BY plan_id, emission_year, planning_group)
                        AS DOUBLE) END AS share
FROM j
"""

BASE_YEAR_SHARE_SQL = f"""
WITH bases AS (SELECT plan_id, min(base_emission_year) AS base FROM rate_plans GROUP BY plan_id
               HAVING count(DISTINCT base_emission_year) = 1),
s AS (SELECT s.plan_id, s.emission_year, s.component_code, s.planning_group, s.engine_model,
             s.cost, CASE WHEN s.emission_year = b.base THEN s.share END AS share
      FROM ({SHARE_OF_GROUP_SQL}) s JOIN bases b USING (plan_id))
SELECT plan_id, emission_year, component_code, planning_group, engine_model, cost,
       coalesce(
         last_value(share IGNORE NULLS) OVER (
           PARTITION BY plan_id, component_code
           ORDER BY emission_year NULLS FIRST, planning_group NULLS FIRST, cost NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         first_value(share IGNORE NULLS) OVER (
           PARTITION BY plan_id, component_code
           ORDER BY emission_year NULLS FIRST, planning_group NULLS FIRST, cost NULLS FIRST
           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS share
FROM s
"""

ENGINE_MODEL_CODE_SQL = f"""
SELECT product, emission_year, {engine_code()} AS engine_model
FROM (SELECT DISTINCT p.product, c.emission_year
      FROM component_costs c JOIN rate_plans p USING (plan_id))
"""

EMISSION_GROUP_OF_SQL = f"""
SELECT text, {emission_group('text')} AS emission_group
FROM (SELECT emission_year AS text FROM rating_factors
      UNION SELECT engine_model FROM unit_forecasts)
WHERE text IS NOT NULL
"""

ENGINE_COVERAGES_SQL = """
SELECT DISTINCT vin, engine_model, emission_group, in_service_date, months, miles, package,
       begin_date, end_date, torque, CASE WHEN torque = 'H' THEN 'HIGH' ELSE 'LOW' END AS torque_class,
       vocation, CASE WHEN vocation = 'STANDARD' THEN 'ON HIGHWAY' ELSE 'VOCATIONAL' END
       AS vocation_category, deductible, package_type
FROM contracts
WHERE product_type = 'ENGINE' AND status = 'REGISTERED' AND in_service_date >= DATE '2014-01-01'
"""

FORECAST_INPUTS_SQL = """
SELECT vin, engine_model, package, coverage_code, months, miles, torque,
       CASE WHEN torque = 'H' THEN 'HIGH' ELSE 'LOW' END AS torque_class, vocation, deductible,
       current_rate, sum(remaining_cost) AS remaining_cost
FROM unit_forecasts
WHERE status = 'REGISTERED' AND engine_model IS NOT NULL
GROUP BY vin, engine_model, package, coverage_code, months, miles, torque, vocation, deductible,
         current_rate
"""

ACTUALS_TO_CUTOFF_SQL = """
SELECT vin, component_code, in_service_date, sum(cost) AS actual_cost
FROM claim_lines
WHERE claim_type = 'EXTENDED' AND product_type = 'ENGINE' AND replacement_flag = 'N'
  AND year(paid_date) >= 2014 AND repair_date <= DATE '2021-03-31'
  AND paid_date <= DATE '2021-04-30'
GROUP BY ALL
"""

COVERAGE_MATURITY_SQL = f"""
WITH c AS (
  SELECT *, CASE WHEN end_date <= DATE '2021-03-31' THEN 'EXPIRED' ELSE 'ACTIVE' END AS status
  FROM ({ENGINE_COVERAGES_SQL})),
m AS (SELECT *, CAST(CASE WHEN status = 'EXPIRED' THEN months
                          ELSE date_sub('month', in_service_date, DATE '2021-04-01') END
                     AS INTEGER) AS mis FROM c)
SELECT DISTINCT vin, engine_model, emission_group, in_service_date, months, miles, package,
       end_date, status, mis,
       CASE WHEN (months < 48 AND mis >= 30) OR (months >= 48 AND mis >= 36) THEN 1 ELSE 0 END
       AS mature,
       CASE WHEN months <= 36 THEN 36 WHEN months <= 48 THEN 48 WHEN months <= 60 THEN 60
            ELSE 72 END AS reference_term
FROM m
"""

COVERAGE_FORECAST_SQL = f"""
WITH j AS (
  SELECT m.*, f.current_rate AS fr, f.remaining_cost AS fc
  FROM ({COVERAGE_MATURITY_SQL}) m LEFT JOIN ({FORECAST_INPUTS_SQL}) f USING (vin))
SELECT vin, engine_model, emission_group, in_service_date,
       CAST(year(in_service_date) AS VARCHAR) AS in_service_year,
       CAST(month(in_service_date) AS VARCHAR) || CAST(year(in_service_date) AS VARCHAR)
       AS in_service_month,
       months, miles, package, status, mis, mature,
       CASE WHEN status = 'EXPIRED' THEN 1 ELSE fr END AS current_rate,
       CASE WHEN status = 'EXPIRED' THEN 0 ELSE fc END AS remaining_cost
FROM j
WHERE status = 'EXPIRED' OR fr IS NOT NULL
"""

UNFORECAST_UNITS_SQL = f"""
SELECT DISTINCT * FROM ({COVERAGE_MATURITY_SQL}) m
WHERE status = 'ACTIVE'
  AND vin NOT IN (SELECT vin FROM ({FORECAST_INPUTS_SQL}) WHERE current_rate IS NOT NULL)
"""

_COHORT = ("engine_model, emission_group, in_service_year, in_service_month, months, miles, "
           "package, status")
_COHORT_NOT_NULL = " AND ".join(f"{c.strip()} IS NOT NULL" for c in _COHORT.split(","))

COHORT_SUMMARY_SQL = f"""
WITH r AS (SELECT f.*, a.component_code FROM ({COVERAGE_FORECAST_SQL}) f
           LEFT JOIN ({ACTUALS_TO_CUTOFF_SQL}) a USING (vin)),
g AS (SELECT {_COHORT}, sum(current_rate) AS current_rate, sum(remaining_cost) AS remaining_cost,
             count(DISTINCT vin) AS units, avg(mis) AS avg_mis, avg(mature) AS mature_share
      FROM r WHERE {_COHORT_NOT_NULL} GROUP BY ALL)
SELECT {_COHORT}, emission_group || '-' || in_service_year AS emission_year, current_rate,
       remaining_cost, units, avg_mis, mature_share,
       CASE WHEN current_rate <> 0 THEN CAST(remaining_cost AS DOUBLE) / CAST(current_rate AS DOUBLE)
            END AS remaining_share,
       1 - CASE WHEN current_rate <> 0
                THEN CAST(remaining_cost AS DOUBLE) / CAST(current_rate AS DOUBLE) END AS paid_share
FROM g
"""

COHORT_ACTUALS_SQL = f"""
SELECT {_COHORT}, a.component_code, sum(a.actual_cost) AS actual_cost
FROM ({COVERAGE_FORECAST_SQL}) f JOIN ({ACTUALS_TO_CUTOFF_SQL}) a USING (vin)
WHERE {_COHORT_NOT_NULL} AND a.component_code IS NOT NULL
GROUP BY ALL
"""

PACKAGE_COMPONENTS_SQL = f"""
SELECT DISTINCT p.package, c.component_code, c.component_name
FROM coverage_components c
LEFT JOIN (SELECT DISTINCT coverage_code, package FROM ({FORECAST_INPUTS_SQL})) p
  USING (coverage_code)
WHERE c.is_covered = 'INCLUDE'
"""

COHORT_COMPONENT_GRID_SQL = f"""
SELECT s.*, pc.component_code, pc.component_name, a.actual_cost
FROM ({COHORT_SUMMARY_SQL}) s
LEFT JOIN ({PACKAGE_COMPONENTS_SQL}) pc ON pc.package = s.package
LEFT JOIN ({COHORT_ACTUALS_SQL}) a
  ON a.engine_model = s.engine_model AND a.emission_group = s.emission_group
 AND a.in_service_year = s.in_service_year AND a.in_service_month = s.in_service_month
 AND a.months = s.months AND a.miles = s.miles AND a.package = s.package
 AND a.status = s.status AND a.component_code = pc.component_code
"""

TERM_COMBINATIONS_SQL = f"""
SELECT months, miles, count(*) AS "rows" FROM ({COVERAGE_FORECAST_SQL})
WHERE engine_model IN (SELECT engine_model FROM ({PLAN_COMPONENT_COSTS_SQL})) GROUP BY ALL
"""
