"""Reference SQL (DuckDB dialect) for the clean loads: what each returns and quarantines.

The test suite runs each statement over the same Parquet tables, registered
as views under their table names, and compares the rows with the Spark load.
"""

CONTRACTS_CLEARED = """(
  SELECT DISTINCT * REPLACE (nullif(begin_date, DATE '1900-01-01') AS begin_date,
                             nullif(end_date, DATE '1900-01-01') AS end_date)
  FROM contracts)"""

CONTRACTS_CLEAN_LOAD_SQL = f"""
SELECT * FROM {CONTRACTS_CLEARED}
WHERE begin_date IS NOT NULL AND end_date IS NOT NULL
"""

CONTRACTS_QUARANTINE_SQL = f"""
SELECT * FROM {CONTRACTS_CLEARED}
WHERE begin_date IS NULL OR end_date IS NULL
"""

CLAIM_LINES_CLEAN_LOAD_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM claim_lines)
WHERE cost IS NOT NULL AND in_service_date IS NOT NULL
"""

CLAIM_LINES_QUARANTINE_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM claim_lines)
WHERE cost IS NULL OR in_service_date IS NULL
"""
