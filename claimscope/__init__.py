"""Warranty analytics on Spark.

Monthly cost per claim and per covered unit, customer and dealer scorecards,
component trends and failure profiles, priced maintenance claims, and planned
against actual cost per engine cohort, built as DataFrame transformations over
warehouse extracts of claim lines, contracts, vehicles and rate plans.

Subpackages:

* ``sources``   - table readers, cleaned loads, filtered extracts and sinks
* ``functions`` - column expressions: classifiers, date arithmetic, guarded ratios
* ``operators`` - reusable relational building blocks (exposure, fills, layouts)
* ``plans``     - the dashboard, maintenance, rate-accuracy and claim-quality reports
* ``streaming`` - incremental ingestion of claim lines and running monthly cost
"""

__version__ = "0.1.0"
