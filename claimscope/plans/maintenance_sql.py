"""Reference SQL (DuckDB dialect) for the maintenance reports, compared by the tests."""

MAINTENANCE_CLAIMS_SQL = """
SELECT vin, claim_id, paid_date, in_service_date, component_code, sum(cost) AS paid_amount,
       sum(labor_amount) AS labor_amount, sum(parts_amount) AS parts_amount
FROM claim_lines
WHERE claim_type = 'MAINTENANCE_CONTRACT'
  AND component_code IN (SELECT component_code FROM service_prices)
  AND year(paid_date) BETWEEN 2018 AND 2022
GROUP BY ALL
"""

VEHICLE_SPECS_SQL = f"""
SELECT DISTINCT * FROM vehicles
WHERE vin IN (SELECT vin FROM ({MAINTENANCE_CLAIMS_SQL}))
"""

ENGINE_FAMILY_EXPR = """
CASE WHEN engine_model IN ('DD15GHG17AT', 'D15E10', 'DD15GHG14TC') THEN 'DD15'
     WHEN engine_model IN ('D13E10', 'DD13GHG17', 'DD13GHG14') THEN 'DD13'
     WHEN engine_model = 'DD8GHG17' THEN 'DD8'
     WHEN engine_model = 'DD16GHG17' THEN 'DD16'
     ELSE engine_model END
"""

ENGINE_FAMILY_SQL = f"""
SELECT engine_model, {ENGINE_FAMILY_EXPR} AS engine_family
FROM (SELECT DISTINCT engine_model FROM vehicles)
"""

# e is the engine family, or the alternate engine model when there is none;
# t is the transmission.
ITEM_MODEL_EXPR = """
CASE
  WHEN svc IN ('SPM-080-000', 'SPM-092-000') THEN
    CASE WHEN air_filter_code IN ('014-1B5', '014-1CP', '014-1CR') THEN 'High Capacity'
         WHEN air_filter_code IN ('014-107', '014-108', '014-109') THEN '1-stage safety'
         ELSE '1-stage' END
  WHEN svc = 'SPM-076-000' THEN
    CASE WHEN contains(air_dryer, 'WABCO') THEN 'Wabco' WHEN contains(air_dryer, 'BW') THEN 'Bendix'
         ELSE 'No Air Dryer' END
  WHEN svc = 'SPM-033-000' THEN
    CASE WHEN contains(differential, 'TANDEM') THEN 'Tandem'
         WHEN contains(differential, 'SINGLE') THEN 'Single' ELSE 'NA' END
  WHEN svc IN ('SPM-B00-000', 'SPM-038-000', 'SPM-081-000', 'SPM-081-001', 'SPM-081-002',
               'SPM-081-003', 'SPM-081-004') THEN e
  WHEN svc = 'STA-B00-000' THEN
    CASE WHEN contains(e, 'DD5') THEN 'DD5' WHEN contains(e, 'DD15') THEN 'DD15' ELSE e END
  WHEN svc = 'SPM-069-000' THEN 'DT12'
  WHEN svc = 'SPM-088-000' THEN 'EATON'
  WHEN svc = 'SPM-083-000' THEN e
  WHEN svc IN ('SPM-055-000', 'SPM-056-000') THEN
    CASE WHEN contains(t, 'ALLISON 3000') THEN 'ALLISON 3000 FULL'
         WHEN contains(t, 'ALLISON 4500') THEN 'ALLISON 4000 FULL'
         ELSE 'Wrong Allison Model' END
  WHEN svc = 'SPM-057-000' THEN
    CASE WHEN contains(t, 'ALLISON 2500') OR contains(t, 'ALLISON 2100') THEN 'ALLISON 2000 FILTER'
         ELSE 'ALLISON 1000 FILTER' END
  WHEN svc = 'SPM-058-000' AND t = 'ALLISON 3000' THEN 'ALLISON 3000 FILTER'
  WHEN t = 'ALLISON 4500' THEN 'ALLISON 4000 FILTER'
  ELSE 'ALL'
END
"""

SERVICE_ITEM_MODEL_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM vehicles),
p AS (SELECT DISTINCT component_code, vin FROM claim_lines
      WHERE claim_type = 'MAINTENANCE_CONTRACT'),
j AS (SELECT p.component_code AS svc, p.vin, v.transmission AS t, v.differential, v.air_dryer,
             v.air_filter_code,
             coalesce({ENGINE_FAMILY_EXPR.replace('engine_model', 'v.engine_model')},
                      v.alt_engine_model) AS e
      FROM p JOIN v ON p.vin = v.vin)
SELECT svc AS component_code, vin, {ITEM_MODEL_EXPR} AS item_model FROM j
"""

MAINTENANCE_COSTS_SQL = f"""
WITH c AS ({MAINTENANCE_CLAIMS_SQL}),
v AS (SELECT DISTINCT * FROM vehicles),
j AS (SELECT c.*, v.in_service_date AS vehicle_in_service_date, v.spec_id, v.make, v.base_model,
             {ENGINE_FAMILY_EXPR.replace('engine_model', 'v.engine_model')} AS engine_family,
             v.alt_engine_model, v.vocation_code, v.vocation_desc, v.differential,
             v.transmission, v.air_dryer, v.air_filter_code
      FROM c LEFT JOIN v ON c.vin = v.vin),
k AS (SELECT *, c.component_code AS svc, transmission AS t,
             coalesce(engine_family, alt_engine_model) AS e FROM j c)
SELECT DISTINCT k.vin, k.claim_id, k.paid_date, k.in_service_date, k.component_code,
       k.paid_amount, k.labor_amount, k.parts_amount, k.vehicle_in_service_date, k.spec_id,
       k.make, k.base_model, k.engine_family, k.alt_engine_model, k.vocation_code,
       k.vocation_desc, k.differential, k.transmission,
       coalesce(k.air_dryer, 'No Air Dryer') AS air_dryer, k.air_filter_code,
       k.item_model, sp.service_type, sp.list_price
FROM (SELECT *, {ITEM_MODEL_EXPR} AS item_model FROM k) k
LEFT JOIN service_prices sp
  ON sp.component_code = k.component_code AND sp.item_model IS NOT DISTINCT FROM k.item_model
"""

MAINTENANCE_PRICE_VARIANCE_SQL = f"""
WITH m AS (
  SELECT DISTINCT vin, claim_id, paid_date, in_service_date, component_code, paid_amount,
                  item_model, list_price
  FROM ({MAINTENANCE_COSTS_SQL}))
SELECT component_code, item_model, list_price, count(*) AS claims,
       coalesce(sum(paid_amount), 0)::DECIMAL(38, 2) AS paid_total,
       avg(paid_amount - list_price)::DOUBLE AS mean_difference,
       min(paid_amount - list_price) AS min_difference,
       max(paid_amount - list_price) AS max_difference,
       count(*) FILTER (WHERE paid_amount > list_price) AS claims_over_list
FROM m
GROUP BY 1, 2, 3
"""
