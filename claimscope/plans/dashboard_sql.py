"""Reference SQL (DuckDB dialect) for the dashboard reports at the standard run settings.

Each constant states in plain SQL what the matching report returns for
``as_of`` 2023-07-15 over 13 months (period 2022-06-01 to 2023-06-30,
latest window 2023-04-01 to 2023-06-30, prior window 2023-01-01 to
2023-03-31). Tables are views named after the warehouse tables. The test
suite runs both and compares.
"""

CHASSIS_CONTRACTS_SQL = """
SELECT DISTINCT vin, begin_date, end_date, in_service_date, package, customer, base_model,
       warranty_level
FROM contracts
WHERE status = 'REGISTERED' AND product_type = 'CHASSIS'
  AND package IN ('STANDALONE', 'TC1', 'TC2', 'TC3', 'TC4')
  AND package_name IN ('STANDALONE', 'TC1 - TRUCK CVRG PKG 1', 'TC2 - TRUCK CVRG PKG 2',
                       'TC3 - TRUCK CVRG PKG 3', 'TC4 - TRUCK CVRG PKG 4')
  AND coverage_code NOT IN ('00086 E', '00272 E', '00226 E', '00475 E', '00115 E', '00141 E',
                            '00136 E', '00154 E', '00273 E', '00068 E', '00224 E', '00326 E',
                            '00339 E')
  AND NOT (upper(coverage_name) LIKE '%FILE DIRECT%' OR upper(coverage_name) LIKE '%EXT MB%'
        OR upper(coverage_name) LIKE '%EXT ENGINE%' OR upper(coverage_name) LIKE '%EXT TRANSMISSION%'
        OR upper(coverage_name) LIKE '%DVCM%' OR upper(coverage_name) LIKE '%TBB%'
        OR upper(coverage_name) LIKE '%CPP%' OR upper(coverage_name) LIKE '%EXT ROADWAY%')
  AND end_date >= DATE '2022-06-01' AND begin_date <= DATE '2023-06-30'
"""

ENGINE_CONTRACTS_SQL = """
SELECT DISTINCT vin, customer, begin_date, end_date, in_service_date, package, package_name,
       engine_model, emission_group
FROM contracts
WHERE status = 'REGISTERED' AND product_type = 'ENGINE' AND product_subtype = 'ENGINE'
  AND package NOT IN ('EN', 'PM') AND price_book IN ('PB-NA-STD', 'PB-NA-FLEET')
  AND coverage_option NOT IN ('TRN-A12', 'CLU-330', 'TRN-DT12')
"""

CHASSIS_CLAIMS_SQL = """
SELECT vin, claim_id, paid_date, in_service_date, customer, base_model, component_code,
       warranty_level, dealer_name, dealer_code, dealer_type_code, component_desc, build_date,
       odometer, failure_date, sum(cost) AS total_cost
FROM claim_lines
WHERE claim_type = 'EXTENDED' AND product_type = 'CHASSIS'
  AND paid_date BETWEEN DATE '2022-06-01' AND DATE '2023-06-30'
  AND upper(component_code) NOT LIKE '%F9%' AND upper(failed_part_text) NOT LIKE '%TOWING%'
GROUP BY ALL
"""

ENGINE_CLAIMS_SQL = """
SELECT vin, claim_id, paid_date, in_service_date, customer, engine_model, emission_group,
       failed_part_code, failed_part_desc, dealer_name, dealer_type_code, build_date, odometer,
       failure_date, sum(cost) AS total_cost
FROM claim_lines
WHERE claim_type = 'EXTENDED' AND product_type = 'ENGINE'
  AND claim_status IN ('PAID_IN_FULL', 'MODIFIED') AND replacement_flag = 'N'
  AND paid_date BETWEEN DATE '2022-06-01' AND DATE '2023-06-30'
GROUP BY ALL
"""

SPINE_SQL = """
SELECT k AS months_back,
       CAST(DATE '2023-07-01' - to_months(CAST(k AS INTEGER)) AS DATE) AS month_start,
       last_day(CAST(DATE '2023-07-01' - to_months(CAST(k AS INTEGER)) AS DATE)) AS month_end
FROM range(1, 14) t(k)
"""

VEHICLE_CLASS_EXPR = """
CASE WHEN contains(warranty_level, '995-006') OR contains(warranty_level, '995-091')
          OR contains(warranty_level, '995-1AT') THEN 'MD'
     WHEN contains(warranty_level, '995-011') OR contains(warranty_level, '995-037') THEN 'FCC'
     WHEN contains(base_model, 'PT126') OR contains(base_model, 'PE116') THEN 'P4'
     WHEN contains(base_model, 'CA125') OR contains(base_model, 'CA113') THEN 'P3'
     ELSE 'HD' END
"""

VEHICLE_CLASS_SQL = f"""
SELECT warranty_level, base_model, {VEHICLE_CLASS_EXPR} AS vehicle_class
FROM (SELECT DISTINCT warranty_level, base_model FROM claim_lines)
"""

MONTHLY_CPC_CPU_SQL = f"""
WITH spine AS ({SPINE_SQL}),
ct AS (SELECT vin, customer, in_service_date, base_model, warranty_level,
              nullif(begin_date, DATE '1900-01-01') AS b, nullif(end_date, DATE '1900-01-01') AS e
       FROM ({CHASSIS_CONTRACTS_SQL})),
units AS (SELECT s.month_end,
                 count(DISTINCT (vin, customer, in_service_date, base_model, warranty_level)) AS n
          FROM spine s JOIN ct ON ct.b < s.month_end AND s.month_end < ct.e
          GROUP BY s.month_end),
cl AS ({CHASSIS_CLAIMS_SQL}),
cost AS (SELECT last_day(paid_date) AS month_end, sum(total_cost) AS total_cost,
                count(*) AS claim_count FROM cl GROUP BY 1)
SELECT s.month_end, coalesce(u.n, 0) AS active_units,
       coalesce(c.total_cost, 0) AS total_cost, coalesce(c.claim_count, 0) AS claim_count,
       CASE WHEN coalesce(c.claim_count, 0) > 0 THEN CAST(c.total_cost AS DOUBLE) / c.claim_count
            ELSE 0 END AS cpc,
       CASE WHEN coalesce(u.n, 0) > 0 THEN CAST(coalesce(c.total_cost, 0) AS DOUBLE) / u.n
            ELSE 0 END AS cpu
FROM spine s LEFT JOIN units u USING (month_end) LEFT JOIN cost c USING (month_end)
"""

ENGINE_ACTIVE_UNITS_SQL = f"""
WITH spine AS ({SPINE_SQL}),
ct AS (SELECT vin, customer, in_service_date, engine_model, emission_group, package_name,
              nullif(begin_date, DATE '1900-01-01') AS b, nullif(end_date, DATE '1900-01-01') AS e
       FROM ({ENGINE_CONTRACTS_SQL})),
units AS (SELECT s.month_end,
                 count(DISTINCT (vin, customer, in_service_date, engine_model, emission_group,
                                 package_name)) AS n
          FROM spine s JOIN ct ON ct.b < s.month_end AND s.month_end < ct.e
          GROUP BY s.month_end)
SELECT s.month_end, coalesce(u.n, 0) AS active_units
FROM spine s LEFT JOIN units u USING (month_end)
"""

ENGINE_MONTHLY_CPC_CPU_SQL = f"""
WITH units AS ({ENGINE_ACTIVE_UNITS_SQL}),
cl AS ({ENGINE_CLAIMS_SQL}),
cost AS (SELECT last_day(paid_date) AS month_end, sum(total_cost) AS total_cost,
                count(*) AS claim_count FROM cl GROUP BY 1)
SELECT u.month_end, u.active_units,
       coalesce(c.total_cost, 0) AS total_cost, coalesce(c.claim_count, 0) AS claim_count,
       CASE WHEN coalesce(c.claim_count, 0) > 0 THEN CAST(c.total_cost AS DOUBLE) / c.claim_count
            ELSE 0 END AS cpc,
       CASE WHEN u.active_units > 0 THEN CAST(coalesce(c.total_cost, 0) AS DOUBLE) / u.active_units
            ELSE 0 END AS cpu
FROM units u LEFT JOIN cost c USING (month_end)
"""

MONTHLY_COST_BY_MODEL_SQL = f"""
WITH spine AS ({SPINE_SQL}),
cl AS (SELECT *, {VEHICLE_CLASS_EXPR} AS vehicle_class FROM ({CHASSIS_CLAIMS_SQL})),
classes AS (SELECT DISTINCT vehicle_class FROM cl),
cost AS (SELECT last_day(paid_date) AS month_end, vehicle_class, sum(total_cost) AS total_cost,
                count(*) AS claim_count FROM cl GROUP BY 1, 2)
SELECT s.month_end, k.vehicle_class, coalesce(c.total_cost, 0) AS total_cost,
       coalesce(c.claim_count, 0) AS claim_count
FROM spine s CROSS JOIN classes k
LEFT JOIN cost c ON c.month_end = s.month_end AND c.vehicle_class = k.vehicle_class
"""

ENGINE_MONTHLY_COST_BY_MODEL_SQL = f"""
WITH spine AS ({SPINE_SQL}),
cl AS ({ENGINE_CLAIMS_SQL}),
models AS (SELECT DISTINCT engine_model FROM cl WHERE engine_model IS NOT NULL),
cost AS (SELECT last_day(paid_date) AS month_end, engine_model, sum(total_cost) AS total_cost,
                count(*) AS claim_count FROM cl GROUP BY 1, 2)
SELECT s.month_end, k.engine_model, coalesce(c.total_cost, 0) AS total_cost,
       coalesce(c.claim_count, 0) AS claim_count
FROM spine s CROSS JOIN models k
LEFT JOIN cost c ON c.month_end = s.month_end AND c.engine_model = k.engine_model
"""

CUSTOMER_SCORECARD_SQL = f"""
WITH ct AS (SELECT vin, customer, nullif(begin_date, DATE '1900-01-01') AS b,
                   nullif(end_date, DATE '1900-01-01') AS e FROM ({CHASSIS_CONTRACTS_SQL})),
units AS (SELECT customer, count(DISTINCT vin) AS active_units FROM ct
          WHERE b < DATE '2023-06-30' AND e > DATE '2023-04-01' AND customer IS NOT NULL
          GROUP BY customer),
cl AS ({CHASSIS_CLAIMS_SQL}),
cost AS (SELECT customer,
                coalesce(sum(total_cost) FILTER (WHERE paid_date BETWEEN DATE '2023-04-01'
                                                  AND DATE '2023-06-30'), 0) AS total_cost,
                count(*) FILTER (WHERE paid_date BETWEEN DATE '2023-04-01'
                                 AND DATE '2023-06-30') AS claim_count
         FROM cl WHERE customer IS NOT NULL GROUP BY customer)
SELECT c.customer, c.total_cost, u.active_units, c.claim_count,
       CAST(c.total_cost AS DOUBLE) / u.active_units AS cpu,
       CASE WHEN c.claim_count > 0 THEN CAST(c.total_cost AS DOUBLE) / c.claim_count
            ELSE 0 END AS cpc
FROM cost c JOIN units u USING (customer)
WHERE u.active_units > 0
"""

TOP_CUSTOMERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_cost DESC, customer) AS INTEGER) AS rank, *
FROM ({CUSTOMER_SCORECARD_SQL}) WHERE active_units >= 500
ORDER BY total_cost DESC, customer LIMIT 20
"""

ENGINE_CUSTOMER_UNITS_SQL = f"""
WITH ct AS (SELECT vin, customer, nullif(begin_date, DATE '1900-01-01') AS b,
                   nullif(end_date, DATE '1900-01-01') AS e FROM ({ENGINE_CONTRACTS_SQL})),
per_vin AS (SELECT vin, customer, count(*) AS n FROM ct
            WHERE b < DATE '2023-06-30' AND e > DATE '2023-04-01' AND customer IS NOT NULL
            GROUP BY vin, customer)
SELECT customer, count(*) AS active_units FROM per_vin WHERE n = 1 GROUP BY customer
"""

DEALER_SCORECARD_SQL = f"""
WITH cl AS (SELECT *, dealer_code || '_' || dealer_name AS dealer FROM ({CHASSIS_CLAIMS_SQL})
            WHERE dealer_code IS NOT NULL AND dealer_name IS NOT NULL),
types AS (SELECT DISTINCT dealer, dealer_type_code FROM cl),
cost AS (SELECT dealer,
                coalesce(sum(total_cost) FILTER (WHERE paid_date BETWEEN DATE '2023-04-01'
                                                  AND DATE '2023-06-30'), 0) AS total_cost,
                count(*) FILTER (WHERE paid_date BETWEEN DATE '2023-04-01'
                                 AND DATE '2023-06-30') AS claim_count
         FROM cl GROUP BY dealer)
SELECT t.dealer, t.dealer_type_code, c.total_cost, c.claim_count,
       CASE WHEN c.claim_count > 0 THEN CAST(c.total_cost AS DOUBLE) / c.claim_count
            ELSE 0 END AS cpc
FROM types t JOIN cost c USING (dealer)
"""


def _change_sql(claims_sql: str, desc: str) -> str:
    return f"""
WITH cl AS ({claims_sql}),
w AS (SELECT {desc},
             coalesce(sum(total_cost) FILTER (WHERE paid_date BETWEEN DATE '2023-04-01'
                                               AND DATE '2023-06-30'), 0) AS latest_cost,
             coalesce(sum(total_cost) FILTER (WHERE paid_date BETWEEN DATE '2023-01-01'
                                               AND DATE '2023-03-31'), 0) AS prior_cost
      FROM cl WHERE {desc} IS NOT NULL GROUP BY {desc})
SELECT {desc}, latest_cost, prior_cost,
       CASE WHEN prior_cost > 0 THEN CAST(latest_cost - prior_cost AS DOUBLE) / prior_cost
            ELSE 0 END AS change_ratio
FROM w
"""


COMPONENT_CHANGE_SQL = _change_sql(CHASSIS_CLAIMS_SQL, "component_desc")
ENGINE_PART_CHANGE_SQL = _change_sql(ENGINE_CLAIMS_SQL, "failed_part_desc")

FAILURE_PROFILES_SQL = f"""
WITH cl AS ({CHASSIS_CLAIMS_SQL})
SELECT 'build_year' AS profile, CAST(year(build_date) AS BIGINT) AS bucket,
       CAST(NULL AS INTEGER) AS in_service_year, sum(total_cost) AS value
FROM cl WHERE build_date IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'odometer', odometer, CAST(year(in_service_date) AS INTEGER), count(DISTINCT claim_id)
FROM cl WHERE odometer IS NOT NULL AND in_service_date IS NOT NULL GROUP BY 2, 3
UNION ALL
SELECT 'mis', CAST(12 * (year(failure_date) - year(in_service_date))
                   + month(failure_date) - month(in_service_date) AS BIGINT),
       CAST(NULL AS INTEGER), sum(total_cost)
FROM cl WHERE failure_date IS NOT NULL AND in_service_date IS NOT NULL GROUP BY 2
"""

DEALER_TYPES_SQL = f"""
SELECT DISTINCT dealer_name,
       CASE WHEN dealer_type_code IN ('DWC', 'DSDWC') THEN 'DWC' ELSE 'Dealer' END AS dealer_type
FROM ({ENGINE_CLAIMS_SQL})
"""

# Chassis claims of the period tagged with every portfolio they belong to.
TAGGED_CHASSIS_CLAIMS_CTES = f"""
cl AS (SELECT *, {VEHICLE_CLASS_EXPR} AS vehicle_class FROM ({CHASSIS_CLAIMS_SQL})),
tagged AS (
  SELECT 'ALL' AS portfolio, * FROM cl
  UNION ALL
  SELECT 'P4', * FROM cl
  WHERE vehicle_class = 'P4' AND in_service_date IS NOT NULL AND failure_date IS NOT NULL
  UNION ALL
  SELECT component_code, * FROM cl
  WHERE vehicle_class = 'P4' AND in_service_date IS NOT NULL AND failure_date IS NOT NULL
    AND component_code IN ('018-002-011', '002-010-037', '042-002-001', '034-004-217',
                           '001-003-034', '001-001-002'))"""

PORTFOLIO_COMPONENT_SHARE_SQL = f"""
WITH {TAGGED_CHASSIS_CLAIMS_CTES},
c AS (SELECT portfolio, last_day(paid_date) AS month_end, component_desc,
             coalesce(sum(total_cost), 0) AS total_cost, count(*) AS claim_count
      FROM tagged GROUP BY 1, 2, 3)
SELECT portfolio, month_end, component_desc, total_cost, claim_count,
       CASE WHEN sum(total_cost) OVER (PARTITION BY portfolio, month_end) <> 0
            THEN total_cost / sum(total_cost) OVER (PARTITION BY portfolio, month_end) END
         AS cost_share
FROM c
"""

PORTFOLIO_MONTHLY_COST_SQL = f"""
WITH spine AS ({SPINE_SQL}),
{TAGGED_CHASSIS_CLAIMS_CTES},
names AS (SELECT unnest(['ALL', 'P4', '018-002-011', '002-010-037', '042-002-001',
                         '034-004-217', '001-003-034', '001-001-002']) AS portfolio),
cost AS (SELECT portfolio, last_day(paid_date) AS month_end, sum(total_cost) AS total_cost,
                count(*) AS claim_count FROM tagged GROUP BY 1, 2)
SELECT n.portfolio, s.month_end, coalesce(c.total_cost, 0) AS total_cost,
       coalesce(c.claim_count, 0) AS claim_count
FROM names n CROSS JOIN spine s
LEFT JOIN cost c ON c.portfolio = n.portfolio AND c.month_end = s.month_end
"""

# Engine claims with the dealer's type in place of its code; rows then equal count once.
_TYPED_ENGINE_CLAIMS = f"""
SELECT DISTINCT * EXCLUDE (dealer_type_code),
       CASE WHEN dealer_type_code IN ('DWC', 'DSDWC') THEN 'DWC' ELSE 'Dealer' END AS dealer_type
FROM ({ENGINE_CLAIMS_SQL})
"""

ENGINE_CUSTOMER_SCORECARD_SQL = f"""
WITH c AS (SELECT customer,
                  coalesce(sum(total_cost) FILTER (WHERE paid_date BETWEEN DATE '2023-04-01' AND DATE '2023-06-30'), 0) AS total_cost,
                  count(*) FILTER (WHERE paid_date BETWEEN DATE '2023-04-01' AND DATE '2023-06-30') AS claim_count
           FROM ({_TYPED_ENGINE_CLAIMS}) WHERE customer IS NOT NULL GROUP BY customer)
SELECT customer, total_cost, active_units, claim_count, coalesce(total_cost::DOUBLE / nullif(active_units, 0), 0) AS cpu,
       coalesce(total_cost::DOUBLE / nullif(claim_count, 0), 0) AS cpc
FROM c JOIN ({ENGINE_CUSTOMER_UNITS_SQL}) u USING (customer)
"""

ENGINE_DEALER_SCORECARD_SQL = f"""
WITH t AS (SELECT * FROM ({_TYPED_ENGINE_CLAIMS}) WHERE dealer_name IS NOT NULL),
c AS (SELECT dealer_name,
             coalesce(sum(total_cost) FILTER (WHERE paid_date BETWEEN DATE '2023-04-01' AND DATE '2023-06-30'), 0) AS total_cost,
             count(*) FILTER (WHERE paid_date BETWEEN DATE '2023-04-01' AND DATE '2023-06-30') AS claim_count
      FROM t GROUP BY dealer_name)
SELECT dealer_name, dealer_type, total_cost, claim_count, coalesce(total_cost::DOUBLE / nullif(claim_count, 0), 0) AS cpc
FROM c JOIN (SELECT DISTINCT dealer_name, dealer_type FROM t) USING (dealer_name)
"""
