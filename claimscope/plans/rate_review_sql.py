"""Reference SQL (DuckDB dialect) for the reviews of rate plans at the standard settings.

Every figure is looked up for each row by a subquery, as the rules state it, instead of being
joined from prepared tables.
"""

from .rates_sql import (BASE_YEAR_SHARE_SQL, COHORT_COMPONENT_GRID_SQL, COVERAGE_FORECAST_SQL,
                        COVERAGE_MATURITY_SQL, PLAN_COMPONENT_COSTS_SQL, PLAN_CPC_SQL, PLAN_FAILURE_RATES_SQL,
                        PLAN_MILEAGE_FACTORS_SQL, PLAN_PRODUCTS_SQL, PLAN_TIME_FACTORS_SQL, engine_code)

REFERENCE_TERM = "CASE WHEN {m} <= 36 THEN 36 WHEN {m} <= 48 THEN 48 WHEN {m} <= 60 THEN 60 ELSE 72 END"

RATE_PLAN_GAPS_SQL = f"""
WITH c AS (SELECT *, emission_group || '-' || in_service_year AS emission_year, {REFERENCE_TERM.format(m='months')} AS r
           FROM ({COVERAGE_FORECAST_SQL})),
t AS (SELECT p.plan_id, c.engine_model, c.emission_year, c.months, c.miles, c.r, count(DISTINCT c.vin) AS units
      FROM c JOIN ({PLAN_PRODUCTS_SQL}) p ON c.engine_model = {engine_code('p.product', 'c.emission_year')}
      WHERE c.months IS NOT NULL AND c.miles IS NOT NULL GROUP BY ALL),
g AS (SELECT DISTINCT plan_id, planning_group FROM component_groups),
o AS (SELECT t.plan_id, engine_model, emission_year, months, miles, units,
             NOT EXISTS (FROM ({PLAN_TIME_FACTORS_SQL}) f WHERE f.coverage_code = 'EW4' AND f.plan_id = t.plan_id
                         AND f.emission_year = t.emission_year AND f.months = t.months) AS no_time_factor,
             NOT EXISTS (FROM ({PLAN_MILEAGE_FACTORS_SQL}) f WHERE f.coverage_code = 'EW4' AND f.plan_id = t.plan_id
                         AND f.emission_year = t.emission_year AND f.miles = t.miles AND f.months = t.r) AS no_mileage_factor,
             (SELECT count(*) FROM g WHERE g.plan_id = t.plan_id)
             - (SELECT count(DISTINCT planning_group) FROM g JOIN ({PLAN_CPC_SQL}) f USING (plan_id, planning_group)
                WHERE f.plan_id = t.plan_id AND f.emission_year = t.emission_year) AS groups_without_cpc,
             (SELECT count(*) FROM g WHERE g.plan_id = t.plan_id)
             - (SELECT count(DISTINCT planning_group) FROM g JOIN ({PLAN_FAILURE_RATES_SQL}) f USING (plan_id, planning_group)
                WHERE f.plan_id = t.plan_id AND f.emission_year = t.emission_year AND f.months = t.r) AS groups_without_rate
      FROM t)
SELECT * FROM o WHERE no_time_factor OR no_mileage_factor OR groups_without_cpc > 0 OR groups_without_rate > 0
"""

PLAN_RATE_BACKTEST_SQL = f"""
WITH c AS (SELECT vin, engine_model, emission_group || '-' || year(in_service_date) AS emission_year, reference_term AS term, end_date
           FROM ({COVERAGE_MATURITY_SQL}) WHERE status = 'EXPIRED' AND end_date <> DATE '1900-01-01'),
v AS (SELECT p.plan_id, c.engine_model, c.emission_year, c.term, c.vin, max(c.end_date) AS last_end
      FROM c JOIN ({PLAN_PRODUCTS_SQL}) p ON c.engine_model = {engine_code('p.product', 'c.emission_year')} GROUP BY ALL),
u AS (SELECT plan_id, engine_model, emission_year, term, count(DISTINCT vin) AS units FROM v GROUP BY ALL),
g AS (SELECT DISTINCT plan_id, planning_group, component_code FROM component_groups),
l AS (SELECT DISTINCT * FROM claim_lines
      WHERE claim_type = 'EXTENDED' AND product_type = 'ENGINE' AND replacement_flag = 'N'
        AND year(paid_date) >= 2014 AND repair_date <= DATE '2021-03-31' AND paid_date <= DATE '2021-04-30'),
o AS (SELECT v.plan_id, v.engine_model, v.emission_year, v.term, g.planning_group, count(DISTINCT l.claim_id) AS claims,
             sum(l.cost) AS cost
      FROM l JOIN v ON l.vin = v.vin AND l.repair_date <= v.last_end
      JOIN g ON g.plan_id = v.plan_id AND g.component_code = l.component_code GROUP BY ALL),
r AS (SELECT plan_id, planning_group, emission_year, months AS term, avg(real_rate) AS planned_real_rate,
             avg(strategic_rate) AS planned_strategic_rate FROM ({PLAN_FAILURE_RATES_SQL}) GROUP BY ALL)
SELECT u.plan_id, u.engine_model, u.emission_year, u.term, g.planning_group, u.units, coalesce(o.claims, 0) AS claims,
       coalesce(o.cost, 0) AS cost, coalesce(o.claims, 0) / u.units AS observed_rate,
       CASE WHEN o.claims > 0 THEN coalesce(o.cost, 0)::DOUBLE / o.claims END AS observed_cpc,
       r.planned_real_rate, r.planned_strategic_rate, p.real_cpc AS planned_real_cpc, p.strategic_cpc AS planned_strategic_cpc
FROM u JOIN (SELECT DISTINCT plan_id, planning_group FROM g) g USING (plan_id)
LEFT JOIN o USING (plan_id, engine_model, emission_year, term, planning_group)
LEFT JOIN r USING (plan_id, planning_group, emission_year, term)
LEFT JOIN ({PLAN_CPC_SQL}) p ON p.plan_id = u.plan_id AND p.planning_group = g.planning_group AND p.emission_year = u.emission_year
"""


def _planned(scenario: str) -> str:
    """Rate of the row ``w`` (plan, year y, component, months, miles, r, ref_miles) in one scenario."""
    def time(months: str, miles: str) -> str:
        return (f"(SELECT avg({scenario}_cost * month_factor) FROM tf WHERE tf.plan_id = w.plan_id AND tf.emission_year = w.y "
                f"AND tf.months = {months}) * (SELECT avg(mileage_factor) FROM mf WHERE mf.plan_id = w.plan_id "
                f"AND mf.emission_year = w.y AND mf.miles = {miles} AND mf.months = w.r)")
    base = (f"(SELECT avg(coalesce(s.share * (SELECT avg({scenario}_rate) FROM fr WHERE fr.plan_id = s.plan_id "
            f"AND fr.emission_year = s.emission_year AND fr.planning_group = s.planning_group AND fr.months = w.r) "
            f"* (SELECT avg({scenario}_cpc) FROM cp WHERE cp.plan_id = s.plan_id AND cp.emission_year = s.emission_year "
            f"AND cp.planning_group = s.planning_group), 0)) FROM sh s WHERE s.plan_id = w.plan_id AND s.emission_year = w.y "
            f"AND s.component_code = w.component_code)")
    net = "(SELECT avg(net_factor) FROM tf WHERE tf.plan_id = w.plan_id AND tf.emission_year = w.y)"
    return f"coalesce({base} * {time('w.months', 'w.miles')} / nullif({time('w.r', 'w.ref_miles')}, 0) * {net}, 0)"


COHORT_ACCURACY_SQL = f"""
WITH sh AS MATERIALIZED ({BASE_YEAR_SHARE_SQL}), fr AS MATERIALIZED ({PLAN_FAILURE_RATES_SQL}), cp AS MATERIALIZED ({PLAN_CPC_SQL}),
tf AS MATERIALIZED (SELECT * FROM ({PLAN_TIME_FACTORS_SQL}) WHERE coverage_code = 'EW4'),
mf AS MATERIALIZED (SELECT * FROM ({PLAN_MILEAGE_FACTORS_SQL}) WHERE coverage_code = 'EW4'),
g AS MATERIALIZED (SELECT DISTINCT * EXCLUDE (component_name) FROM ({COHORT_COMPONENT_GRID_SQL}) WHERE component_code IS NOT NULL),
e AS (SELECT DISTINCT plan_id, engine_model FROM ({PLAN_COMPONENT_COSTS_SQL})),
k AS (SELECT DISTINCT e.plan_id, g.engine_model, g.emission_year, g.component_code, g.months, g.miles
      FROM g JOIN e USING (engine_model)),
w AS MATERIALIZED (
  SELECT k.*, {REFERENCE_TERM.format(m='months')} AS r,
         CASE WHEN months <= 36 THEN 300000 WHEN months <= 48 THEN 400000 WHEN months <= 60 THEN 500000 ELSE 600000 END AS ref_miles,
         coalesce((SELECT max(emission_year) FROM sh WHERE sh.plan_id = k.plan_id AND sh.engine_model = k.engine_model
                   AND sh.component_code = k.component_code AND sh.emission_year <= k.emission_year),
                  (SELECT min(emission_year) FROM sh WHERE sh.plan_id = k.plan_id AND sh.engine_model = k.engine_model
                   AND sh.component_code = k.component_code)) AS y
  FROM k),
p AS (SELECT w.*, {_planned('real')} AS real_rate, {_planned('strategic')} AS strategic_rate FROM w),
s AS (SELECT p.plan_id, p.engine_model, p.emission_year, p.component_code, coalesce(sum(g.actual_cost), 0) AS actual_cost,
             sum(coalesce(p.real_rate * g.paid_share * g.units, 0)) AS planned_real,
             sum(coalesce(p.strategic_rate * g.paid_share * g.units, 0)) AS planned_strategic
      FROM p JOIN g USING (engine_model, emission_year, component_code, months, miles) GROUP BY ALL)
SELECT *, actual_cost::DOUBLE / nullif(planned_real, 0) AS accuracy_real,
       actual_cost::DOUBLE / nullif(planned_strategic, 0) AS accuracy_strategic
FROM s
"""
