"""luftgeld: Swiss air-quality and health-insurance premium analytics on Spark.

The package turns landed open-data tables (premium releases, municipality
registers, monitoring-station registers, daily readings, geocoder and
air-quality API answers) into curated tables and reports.  Everything is a
DataFrame transformation, so Catalyst plans the joins, shuffles and scans.

Sub-packages:

* ``sources``   - readers for landed tables, CSV/Excel/JSON/history files, sinks
* ``functions`` - column expressions (strict dates, decimals, name keys, LV95)
* ``operators`` - DataFrame -> DataFrame building blocks per domain
* ``plans``     - end-to-end jobs over a folder of landed tables
* ``streaming`` - incremental ingestion with Structured Streaming
"""

__version__ = "0.1.0"
