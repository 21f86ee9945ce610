"""Bulk transfer of a star table to and from a relational database over JDBC.

The target keeps its definition: rows are removed with TRUNCATE (Spark's
``truncate`` option on an overwrite) and inserted in batches by every task
in parallel. The database's JDBC driver must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_replace_rows(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
    writers: int | None = None,
) -> None:
    """Remove the target table's rows, keeping its definition, and insert ``df``.

    ``writers`` caps the number of parallel connections, so a large
    DataFrame does not open one connection per task against the database.
    """
    out = df.coalesce(writers) if writers else df
    (
        out.write.mode("overwrite")
        .option("truncate", True)
        .option("batchsize", batch_size)
        .jdbc(url, table, properties=properties or {})
    )


def jdbc_read(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table back."""
    return spark.read.jdbc(url, table, properties=properties or {})


def jdbc_roundtrip(
    df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 1000
) -> DataFrame:
    """Replace the rows of a database table with ``df`` and read the table back."""
    jdbc_replace_rows(df, url, table, properties, batch_size)
    return jdbc_read(df.sparkSession, url, table, properties)
