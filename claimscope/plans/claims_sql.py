"""Reference SQL (DuckDB dialect) for the claim-line analyses at their standard settings.

The test suite runs each statement over the same Parquet tables, registered
as views under their table names, and compares the rows with the Spark
report. Approximate reports (distinct-claim estimates, quantiles) have no
statement; their tests compare with exact values within the stated error.
"""

DISTINCT_LINES = "(SELECT DISTINCT * FROM claim_lines)"

LATE_CLAIM_LINES_SQL = f"""
SELECT date_trunc('month', paid_date)::DATE AS paid_month,
       count(*) AS lines,
       count(*) FILTER (WHERE loaded_at > (paid_date + INTERVAL 30 DAY)) AS late_lines,
       coalesce(sum(cost) FILTER (WHERE loaded_at > (paid_date + INTERVAL 30 DAY)), 0)
         AS late_cost,
       count(*) FILTER (WHERE loaded_at > (paid_date + INTERVAL 30 DAY)) / count(*) AS late_share
FROM {DISTINCT_LINES}
GROUP BY 1
"""

CLAIM_FREQUENCY_BY_MIS_SQL = """
WITH first_line AS (
  SELECT claim_id, arg_min(in_service_date, line_id) AS isd, arg_min(failure_date, line_id) AS fd
  FROM claim_lines
  WHERE claim_type = 'EXTENDED' AND failure_date IS NOT NULL AND in_service_date IS NOT NULL
  GROUP BY claim_id),
c AS (SELECT 12 * (year(fd) - year(isd)) + month(fd) - month(isd) AS mis, count(*) AS claims
      FROM first_line GROUP BY 1),
spine AS (SELECT range::INTEGER AS mis FROM range(0, 121)),
v AS (SELECT DISTINCT vin, in_service_date FROM vehicles WHERE in_service_date IS NOT NULL),
e AS (SELECT s.mis, count(DISTINCT v.vin) AS exposed
      FROM spine s LEFT JOIN v
        ON date_trunc('month', v.in_service_date) + to_months(s.mis) <= DATE '2023-12-01'
      GROUP BY s.mis)
SELECT s.mis, coalesce(c.claims, 0) AS claims, e.exposed,
       CASE WHEN e.exposed > 0 THEN coalesce(c.claims, 0) / e.exposed END AS rate
FROM spine s LEFT JOIN c USING (mis) LEFT JOIN e USING (mis)
"""

REPEAT_REPAIRS_SQL = f"""
WITH s AS (
  SELECT vin, component_code, claim_id, min(failure_date) AS failure_date,
         max(repair_date) AS repair_date
  FROM {DISTINCT_LINES}
  WHERE claim_type IN ('EXTENDED', 'BASE') AND vin IS NOT NULL AND component_code IS NOT NULL
    AND failure_date IS NOT NULL AND repair_date IS NOT NULL
  GROUP BY ALL)
SELECT p.vin, p.component_code, p.claim_id AS prior_claim_id, r.claim_id AS repeat_claim_id,
       (r.failure_date - p.repair_date)::INTEGER AS days
FROM s p JOIN s r ON p.vin = r.vin AND p.component_code = r.component_code
WHERE p.claim_id <> r.claim_id AND r.failure_date > p.repair_date
  AND r.failure_date - p.repair_date <= 90
"""

DEALER_REPEAT_RATE_SQL = """
WITH s AS (
  SELECT vin, component_code, claim_id, min(failure_date) AS fd, max(repair_date) AS rd,
         arg_min(dealer_code, line_id) AS dealer_code
  FROM claim_lines
  WHERE claim_type IN ('EXTENDED', 'BASE') AND vin IS NOT NULL AND component_code IS NOT NULL
    AND failure_date IS NOT NULL AND repair_date IS NOT NULL
  GROUP BY 1, 2, 3),
p AS (
  SELECT DISTINCT a.vin, a.component_code, a.claim_id
  FROM s a JOIN s b ON a.vin = b.vin AND a.component_code = b.component_code
  WHERE a.claim_id <> b.claim_id AND b.fd > a.rd AND b.fd - a.rd <= 90)
SELECT s.dealer_code, count(*) AS repairs, count(p.claim_id) AS repeated,
       count(p.claim_id) / count(*) AS repeat_rate
FROM s LEFT JOIN p USING (vin, component_code, claim_id)
GROUP BY 1
"""

CLAIMS_OUTSIDE_COVERAGE_SQL = f"""
WITH c AS (
  SELECT claim_id, vin, product_type, failure_date, sum(cost) AS cost
  FROM {DISTINCT_LINES} WHERE claim_type = 'EXTENDED'
  GROUP BY ALL)
SELECT * FROM c
WHERE NOT EXISTS (
  SELECT 1 FROM contracts k
  WHERE k.vin = c.vin AND k.product_type = c.product_type AND k.status = 'REGISTERED'
    AND nullif(k.begin_date, DATE '1900-01-01') <= c.failure_date
    AND c.failure_date <= nullif(k.end_date, DATE '1900-01-01'))
"""

CUSTOMER_NAME_VARIANTS_SQL = """
WITH raw AS (
  SELECT customer FROM claim_lines WHERE customer IS NOT NULL
  UNION ALL SELECT customer FROM contracts WHERE customer IS NOT NULL
  UNION ALL SELECT customer FROM vehicles WHERE customer IS NOT NULL),
s AS (SELECT customer, upper(trim(regexp_replace(customer, '\\s+', ' ', 'g'))) AS normalized_name,
             count(*) AS rows
      FROM raw GROUP BY customer)
SELECT normalized_name, customer, rows FROM s
WHERE normalized_name IN (SELECT normalized_name FROM s GROUP BY 1 HAVING count(*) >= 2)
"""

DEALER_COMPONENT_COST_SQL = f"""
WITH d AS (
  SELECT dealer_code, component_code, coalesce(sum(cost), 0) AS cost, count(*) AS lines
  FROM {DISTINCT_LINES}
  WHERE claim_type = 'EXTENDED' AND product_type = 'CHASSIS' AND year(paid_date) = 2022
    AND component_code IS NOT NULL
  GROUP BY ALL)
SELECT dealer_code, component_code, cost, lines,
       CASE WHEN sum(cost) OVER (PARTITION BY component_code) <> 0
            THEN cost::DOUBLE / (sum(cost) OVER (PARTITION BY component_code))::DOUBLE END AS share
FROM d
"""

CUSTOMER_COST_TREND_SQL = f"""
WITH y AS (
  SELECT customer, year(paid_date) AS paid_year, coalesce(sum(cost), 0) AS cost
  FROM {DISTINCT_LINES}
  WHERE claim_type = 'EXTENDED' AND customer IS NOT NULL
  GROUP BY ALL)
SELECT a.customer, a.paid_year, a.cost, coalesce(b.cost, 0) AS prior_cost,
       a.cost - coalesce(b.cost, 0) AS change
FROM y a LEFT JOIN y b ON a.customer = b.customer AND b.paid_year = a.paid_year - 1
"""
