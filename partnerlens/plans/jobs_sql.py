"""DuckDB reference queries for the jobs: what each returns after writing."""

from __future__ import annotations

from partnerlens.operators.cleaning_sql import FACT_PERFORMANCE_SQL
from partnerlens.operators.forecast_sql import REVENUE_FORECAST_SQL
from partnerlens.operators.health_sql import PARTNER_HEALTH_SQL
from partnerlens.schemas import PERFORMANCE_FACT_SCHEMA

# A stored copy of the fact read back holds exactly the fact's rows.
FACT_ROUND_TRIP_SQL = "SELECT " + ", ".join(PERFORMANCE_FACT_SCHEMA.names) + " FROM performance_fact"

PARTITIONED_CLUSTERED_WRITE_SQL = FACT_ROUND_TRIP_SQL
CSV_EXPORT_SQL = FACT_ROUND_TRIP_SQL
WAREHOUSE_PUBLISH_SQL = FACT_ROUND_TRIP_SQL

# The batch load returns the fact it wrote, with the default load time.
FEED_LOAD_SQL = FACT_PERFORMANCE_SQL

PARTNER_SUMMARY_JOB_SQL = PARTNER_HEALTH_SQL
REVENUE_FORECAST_JOB_SQL = REVENUE_FORECAST_SQL
