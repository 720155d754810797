"""Reference SQL (DuckDB dialect) for the actuarial reports at their standard settings.

Written for clarity over small tables: one row per vehicle, month and component where the
reports use histograms.
"""

WARRANTY_RESERVE_SQL = """
WITH l AS (
  SELECT product_type, date_trunc('month', failure_date)::DATE AS failure_month, coalesce(cost, 0) AS cost,
         greatest(0, datediff('month', failure_date, paid_date)) AS lag
  FROM (SELECT DISTINCT * FROM claim_lines)
  WHERE claim_type = 'EXTENDED' AND failure_date <= DATE '2023-06-30' AND paid_date <= DATE '2023-06-30'),
m AS (SELECT product_type, failure_month, datediff('month', failure_month, DATE '2023-06-30') AS age, sum(cost) AS paid_cost
      FROM l GROUP BY ALL),
c AS (SELECT m.product_type, m.age, k.range AS k,
             coalesce((SELECT sum(cost) FROM l WHERE l.product_type = m.product_type
                       AND l.failure_month = m.failure_month AND l.lag <= k.range), 0) AS paid,
             coalesce((SELECT sum(cost) FROM l WHERE l.product_type = m.product_type
                       AND l.failure_month = m.failure_month AND l.lag <= k.range + 1), 0) AS next_paid
      FROM m JOIN range(0, 400) k ON k.range < m.age),
f AS (SELECT product_type, k, CASE WHEN sum(paid) > 0 THEN sum(next_paid)::DOUBLE / sum(paid)::DOUBLE ELSE 1 END AS factor
      FROM c GROUP BY ALL),
d AS (SELECT m.*, coalesce((SELECT product(factor) FROM f WHERE f.product_type = m.product_type AND f.k >= m.age), 1)
             AS development_factor FROM m)
SELECT product_type, failure_month, paid_cost, development_factor,
       paid_cost::DOUBLE * development_factor AS ultimate_cost,
       paid_cost::DOUBLE * development_factor - paid_cost::DOUBLE AS reserve
FROM d
"""

COMPONENT_SURVIVAL_SQL = """
WITH v AS (SELECT DISTINCT vin, in_service_date, datediff('month', in_service_date, DATE '2023-12-31') AS observed
           FROM vehicles WHERE in_service_date <= DATE '2023-12-31'),
f AS (SELECT c.component_code, v.vin, v.observed, greatest(0, datediff('month', v.in_service_date, min(c.failure_date))) AS month
      FROM claim_lines c JOIN v USING (vin)
      WHERE c.claim_type IN ('EXTENDED', 'BASE') AND c.failure_date <= DATE '2023-12-31' AND c.component_code IS NOT NULL
      GROUP BY c.component_code, v.vin, v.observed, v.in_service_date),
t AS (SELECT component_code, month, count(*) AS failures FROM f GROUP BY ALL),
r AS (SELECT t.*, (SELECT count(*) FROM v WHERE v.observed >= t.month)
                  - (SELECT count(*) FROM f WHERE f.component_code = t.component_code AND f.month < t.month
                     AND f.observed >= t.month) AS at_risk
      FROM t)
SELECT component_code, month::INTEGER AS months, at_risk, failures,
       product(1 - failures / at_risk) OVER (PARTITION BY component_code ORDER BY month) AS survival
FROM r
"""

BUILD_BATCH_ALERTS_SQL = """
WITH v AS (SELECT DISTINCT vin, in_service_date, date_trunc('month', build_date)::DATE AS build_month
           FROM vehicles WHERE in_service_date + 365 <= DATE '2023-06-30'),
f AS (SELECT DISTINCT c.component_code, v.vin, v.build_month FROM claim_lines c JOIN v USING (vin)
      WHERE c.claim_type IN ('EXTENDED', 'BASE') AND c.component_code IS NOT NULL
        AND c.failure_date - v.in_service_date BETWEEN 0 AND 364),
g AS (SELECT component_code, build_month, count(*) AS failures FROM f GROUP BY ALL),
e AS (SELECT g.component_code, g.build_month, (SELECT count(*) FROM v WHERE v.build_month = g.build_month) AS vehicles,
             g.failures, (SELECT count(*) FROM f WHERE f.component_code = g.component_code) / (SELECT count(*) FROM v) AS share
      FROM g)
SELECT component_code, build_month, vehicles, failures, vehicles * share AS expected,
       failures >= 3 AND failures > vehicles * share + 3 * sqrt(vehicles * share) AS alert
FROM e
"""

PACKAGE_LOSS_EXPERIENCE_SQL = """
WITH c AS (SELECT DISTINCT vin, product_type, package, begin_date, end_date FROM contracts
           WHERE status = 'REGISTERED' AND begin_date <> DATE '1900-01-01' AND end_date <> DATE '1900-01-01'
             AND begin_date <= end_date AND begin_date <= DATE '2023-06-30'),
d AS (SELECT product_type, package, (1 + day.range // 365)::INTEGER AS coverage_year, count(*) / 365 AS exposure_years
      FROM c, range(0, 20000) day
      WHERE day.range <= least(end_date, DATE '2023-06-30') - begin_date GROUP BY ALL),
l AS (SELECT c.product_type, c.package, (1 + (l.failure_date - c.begin_date) // 365)::INTEGER AS coverage_year,
             count(DISTINCT l.claim_id) AS claims, sum(l.cost) AS cost
      FROM (SELECT DISTINCT * FROM claim_lines) l JOIN c USING (vin, product_type)
      WHERE l.claim_type = 'EXTENDED' AND l.failure_date <= DATE '2023-06-30'
        AND l.failure_date BETWEEN c.begin_date AND c.end_date GROUP BY ALL)
SELECT d.product_type, d.package, d.coverage_year, d.exposure_years, coalesce(l.claims, 0) AS claims,
       coalesce(l.cost, 0) AS cost, coalesce(l.cost, 0)::DOUBLE / d.exposure_years AS cost_per_year
FROM d LEFT JOIN l USING (product_type, package, coverage_year)
"""

DEALER_COST_INDEX_SQL = """
WITH r AS (SELECT dealer_code, claim_id, component_code, sum(cost) AS cost
           FROM (SELECT DISTINCT * FROM claim_lines)
           WHERE claim_type = 'EXTENDED' AND component_code IS NOT NULL AND cost IS NOT NULL GROUP BY ALL),
a AS (SELECT *, avg(cost::DOUBLE) OVER (PARTITION BY component_code) AS average FROM r),
s AS (SELECT dealer_code, count(*) AS repairs, sum(cost) AS actual_cost, sum(average) AS expected_cost FROM a GROUP BY 1)
SELECT *, CASE WHEN expected_cost > 0 THEN actual_cost::DOUBLE / expected_cost END AS cost_index FROM s
"""
