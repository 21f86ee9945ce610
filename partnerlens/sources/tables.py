"""Reading the program's tables from a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partnerlens.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, partitions: int | None = None) -> DataFrame:
    """One table of the program, read from Parquet with its declared schema.

    A declared schema keeps text as text and money as decimals; Parquet still
    prunes columns and pushes filters down to the scan. ``partitions`` deals the
    rows out anew, for a table whose files are too few for the cluster.
    """
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
    return df if partitions is None else df.repartition(partitions)


def read_star(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The exported star: (performance_fact, partner_dim, campaign_dim)."""
    return (
        read_table(spark, data_dir, "performance_fact"),
        read_table(spark, data_dir, "partner_dim"),
        read_table(spark, data_dir, "campaign_dim"),
    )
