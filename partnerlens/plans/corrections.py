"""Jobs that correct the stored fact: re-sent feed rows, and rejected rows that pass by now."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerlens.operators import cleaning as C
from partnerlens.schemas import FEED_COLUMNS, LANDING_SCHEMA, REASON_SEPARATOR
from partnerlens.sources import fact_store
from partnerlens.sources.storage import new_location
from partnerlens.sources.tables import read_table


def merge_corrections(clean: DataFrame, root: str, every: str = "quarter", part_rows: int = fact_store.PART_ROWS) -> DataFrame:
    """Merges clean feed rows into the fact at ``root`` in batches of their arrival time, and returns the fact.

    Batches that the fact already holds are passed over, so a job that was
    stopped goes on where it was when it is started again.
    """
    spark = clean.sparkSession
    staged = new_location(spark, "corrections")
    clean.withColumn("batch", F.date_format(F.date_trunc(every, "received_at"), "yyyy-MM-dd")).write.partitionBy("batch").parquet(staged)
    rows = spark.read.schema(f"{', '.join(f'{x.name} {x.dataType.simpleString()}' for x in clean.schema)}, batch string").parquet(staged)
    for batch in sorted(row.batch for row in rows.select("batch").distinct().collect()):
        fact_store.merge_batch(rows.where(F.col("batch") == batch).drop("batch"), root, batch, part_rows)
    columns = [c for c in clean.columns if c != "received_at"]
    return fact_store.read_fact(spark, root, clean.schema).select(*columns, "received_at", "n_versions")


def fact_correction_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact after all feed rows, merged in order of arrival: one row per row id, its latest version."""
    clean = C.clean_rows(C.validate_rows(read_table(spark, data_dir, "feed_raw")))
    return merge_corrections(clean, new_location(spark, "corrected-fact"))


def rejected_rows(log: DataFrame) -> DataFrame:
    """Each rejected feed row once: its feed columns as logged, how often it was logged, and when first and last."""
    fields = F.from_json("raw_data", LANDING_SCHEMA)
    # A text that is no JSON object has no values.
    parsed = log.select(F.when(F.ltrim("raw_data").startswith("{"), fields).alias("raw"), "quarantined_at").select("raw.*", "quarantined_at")
    return parsed.groupBy(*FEED_COLUMNS).agg(F.count("*").alias("times_logged"), F.min("quarantined_at").alias("first_logged_at"), F.max("quarantined_at").alias("last_logged_at"))


def reprocess_quarantine(log: DataFrame, fact_path: str) -> DataFrame:
    """Judges every rejected row by today's rules and appends those that pass to the fact at ``fact_path``.

    They are typed like clean feed rows, with their last logging as time of
    arrival. ``reject_key`` names the rejected row that a fact row came from;
    one that the fact holds is not appended again. The log is only read.
    Returns all rejected rows with what is still wrong with them, NULL if nothing.
    """
    spark = log.sparkSession
    judged = C.validate_rows(rejected_rows(log)).withColumn("raw_data", C.raw_payload())
    path = new_location(spark, "rejudged")
    judged.write.parquet(path)
    judged = spark.read.schema(judged.schema).parquet(path)
    passed = judged.withColumn("received_at", F.col("last_logged_at")).withColumn("reject_key", F.sha2("raw_data", 256))
    rows = C.clean_rows(passed, "reject_key")
    try:
        held = spark.read.parquet(fact_path).select("reject_key")
        rows = rows.join(held, "reject_key", "left_anti").select(rows.columns)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    rows.write.mode("append").parquet(fact_path)
    reason = F.when(F.size("reasons") > 0, F.array_join("reasons", REASON_SEPARATOR))
    return judged.select(F.col("std_source_row_id").alias("source_row_id"), "raw_data", "times_logged", "first_logged_at", "last_logged_at", reason.alias("current_reason"))


def quarantine_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rejected rows of the log judged anew; those that pass are appended to a fresh fact table."""
    return reprocess_quarantine(read_table(spark, data_dir, "quarantine_log"), new_location(spark, "reprocessed-fact"))
