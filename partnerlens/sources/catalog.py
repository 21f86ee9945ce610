"""Warehouse namespaces and typed tables in the session catalog.

Two databases hold the program's data: one for the landed feed as text and
one for the modelled star and its quarantine. Tables are Parquet with fixed,
declared columns. Spark's Parquet tables accept NOT NULL but not primary
keys, foreign keys or CHECK rules; those are enforced by the integrity
checks in ``operators.quality`` before a load replaces any table.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from partnerlens.schemas import FEED_COLUMNS


def _ddl_columns() -> dict[str, str]:
    text = ", ".join(f"{c} STRING" for c in FEED_COLUMNS)
    return {
        "landing": f"{text}",
        "dim_partner": "partner_id STRING NOT NULL, partner_name STRING NOT NULL, partner_type STRING",
        "dim_campaign": "campaign_id INT NOT NULL, campaign_name STRING NOT NULL",
        "fact_performance": (
            "fact_id BIGINT NOT NULL, source_row_id BIGINT, partner_id STRING NOT NULL, campaign_id INT NOT NULL, "
            "click_date DATE NOT NULL, clicks BIGINT, conversions BIGINT, revenue DECIMAL(12,2), "
            "commission_paid DECIMAL(12,2), device_type STRING, region STRING, loaded_at TIMESTAMP_NTZ, "
            "click_month DATE"
        ),
        "quarantine": (
            "source_row_id BIGINT, quarantine_reason STRING NOT NULL, raw_data STRING, quarantined_at TIMESTAMP_NTZ"
        ),
    }


def warehouse_tables(
    spark: SparkSession,
    root: str,
    landing_db: str = "raw",
    model_db: str = "analytics",
    replace: bool = False,
) -> dict[str, str]:
    """Create (or with ``replace``, drop and recreate) the two databases and five tables.

    Databases live under ``root``; the fact is partitioned by click month.
    Returns the qualified name of each table.
    """
    if replace:
        for db in (landing_db, model_db):
            spark.sql(f"DROP DATABASE IF EXISTS {db} CASCADE")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {landing_db} LOCATION '{root}/{landing_db}'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {model_db} LOCATION '{root}/{model_db}'")
    cols = _ddl_columns()
    names = {
        "landing": f"{landing_db}.feed_landing",
        "dim_partner": f"{model_db}.dim_partner",
        "dim_campaign": f"{model_db}.dim_campaign",
        "fact_performance": f"{model_db}.fact_performance",
        "quarantine": f"{model_db}.performance_quarantine",
    }
    for key, name in names.items():
        partitioning = " PARTITIONED BY (click_month)" if key == "fact_performance" else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols[key]}) USING parquet{partitioning}")
    return names
