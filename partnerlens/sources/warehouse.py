"""Parquet tables of the warehouse: full refresh, append-only quarantine,
and a fact partitioned by click date and clustered by partner.

Tables are folders under a warehouse root given by the caller, which on a
cluster is shared storage. Writes go through Spark's file committers, so a
failed task is retried without leaving partial files behind.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from partnerlens.schemas import (
    CAMPAIGN_DIM_SCHEMA,
    PARTNER_DIM_SCHEMA,
    PERFORMANCE_FACT_SCHEMA,
    QUARANTINE_SCHEMA,
)
from partnerlens.sources.storage import new_location

MONTH_GRAIN = "month"
DAY_GRAIN = "day"
PARTITION_COLUMNS = {MONTH_GRAIN: "click_month", DAY_GRAIN: "click_date"}


def table_full_refresh(df: DataFrame, path: str) -> None:
    """Replace the table's whole content with ``df``; nothing of before remains.

    The result is first computed into a folder of its own beside the shared
    checkpoints, so a failure in ``df`` leaves the old content as it was.
    """
    ready = new_location(df.sparkSession, "refresh")
    df.write.parquet(ready)
    df.sparkSession.read.schema(df.schema).parquet(ready).write.mode("overwrite").parquet(path)


def read_parquet_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def quarantine_append(rejects: DataFrame, path: str, load_time: dt.datetime) -> None:
    """Append a load's rejects stamped with the load time; earlier rows are untouched.

    Nothing is de-duplicated: appending the same load again adds its rows
    again with the new time.
    """
    stamped = rejects.select(
        "source_row_id",
        "quarantine_reason",
        "raw_data",
        F.lit(load_time).cast("timestamp_ntz").alias("quarantined_at"),
    )
    stamped.write.mode("append").parquet(path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet_table(spark, path, QUARANTINE_SCHEMA)


def _partition_value(grain: str) -> F.Column:
    if grain == MONTH_GRAIN:
        return F.trunc("click_date", "month")
    if grain == DAY_GRAIN:
        return F.col("click_date")
    raise ValueError(f"unknown grain: {grain!r}")


def partitioned_clustered_write(fact: DataFrame, path: str, grain: str = MONTH_GRAIN) -> None:
    """Store the fact with one folder per click month (or day), sorted by partner inside.

    Rows are range-partitioned on (date, partner, row id) before writing, so a
    busy date or partner is spread over several tasks, each file holds a
    contiguous partner range, and Parquet min/max statistics on partner_id
    let readers skip files. The number of ranges follows the session's
    shuffle partitions, and adaptive execution merges small ones.
    """
    part = PARTITION_COLUMNS[grain]
    staged = fact.withColumn(part, _partition_value(grain)) if grain == MONTH_GRAIN else fact
    (
        staged.repartitionByRange(part, "partner_id", "source_row_id")
        .sortWithinPartitions(part, "partner_id")
        .write.mode("overwrite")
        .partitionBy(part)
        .parquet(path)
    )


def read_partitioned_fact(
    spark: SparkSession,
    path: str,
    grain: str = MONTH_GRAIN,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Read the stored fact back, optionally only click dates in [start, end].

    The range is also stated on the partition column, so only the matching
    folders are listed and read.
    """
    part = PARTITION_COLUMNS[grain]
    if grain == MONTH_GRAIN:
        schema = StructType(list(PERFORMANCE_FACT_SCHEMA.fields) + [StructField(part, DateType(), True)])
    else:
        schema = PERFORMANCE_FACT_SCHEMA
    df = spark.read.schema(schema).parquet(path)
    if start is not None:
        df = df.filter(F.col("click_date") >= F.lit(start))
        if grain == MONTH_GRAIN:
            df = df.filter(F.col(part) >= F.trunc(F.lit(start), "month"))
    if end is not None:
        df = df.filter(F.col("click_date") <= F.lit(end))
        if grain == MONTH_GRAIN:
            df = df.filter(F.col(part) <= F.trunc(F.lit(end), "month"))
    return df.select(*PERFORMANCE_FACT_SCHEMA.names)


def warehouse_publish(
    fact: DataFrame,
    partner_dim: DataFrame,
    campaign_dim: DataFrame,
    root: str,
    grain: str = DAY_GRAIN,
) -> dict[str, str]:
    """Publish the star as typed tables under ``root``, replacing what was there.

    Rows are not cleaned or checked here; the fact is partitioned by click
    date and clustered by partner. Returns the path of each table.
    """
    paths = {
        "dim_partner": f"{root}/dim_partner",
        "dim_campaign": f"{root}/dim_campaign",
        "fact_performance": f"{root}/fact_performance",
    }
    table_full_refresh(partner_dim.select(*PARTNER_DIM_SCHEMA.names), paths["dim_partner"])
    table_full_refresh(campaign_dim.select(*CAMPAIGN_DIM_SCHEMA.names), paths["dim_campaign"])
    partitioned_clustered_write(fact.select(*PERFORMANCE_FACT_SCHEMA.names), paths["fact_performance"], grain)
    return paths
