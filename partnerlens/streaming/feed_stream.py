"""Loading the feed continuously as daily files arrive.

The landing folder is read with Structured Streaming's file source and the
declared all-text feed schema. Rows are validated like in a batch load, by the
stream itself, so that the rules are set up once and not for every micro-batch;
``foreachBatch`` writes a batch's results under a folder named after the
batch id, replacing that folder if the batch is run again. Together with the
stream's checkpoint (which records which files each batch took) this makes
every sink exactly-once: a restart after a stop or a lost executor re-runs
at most the unfinished batch, over the same files, into the same folder.

The three sinks:

* the clean-row fact and the quarantine, appended batch by batch;
* the partner dimension, merged batch by batch (latest arrival wins);
* daily revenue per partner, from rows that arrived within the lateness
  window, kept as per-batch partial sums that add up to the daily totals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from partnerlens.operators import cleaning as C
from partnerlens.operators import star as S
from partnerlens.schemas import CLEAN_ROWS_SCHEMA, FEED_RAW_SCHEMA, MONEY_SUM, QUARANTINE_SCHEMA

# A row counts for its click day only if it arrives before this many days
# after the click day began (more than seven days after the day ended is late).
LATE_AFTER_DAYS = 8

DIM_STATE_SCHEMA = StructType(
    [
        StructField("partner_id", StringType(), True),
        StructField("partner_name", StringType(), True),
        StructField("partner_type", StringType(), True),
        StructField("updated_at", TimestampNTZType(), True),
        StructField("source_row_id", LongType(), True),
    ]
)


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one streaming load: its sinks and its checkpoint."""

    root: str

    @property
    def fact(self) -> str:
        return f"{self.root}/fact_rows"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def partner_versions(self) -> str:
        return f"{self.root}/dim_partner"

    @property
    def daily_partials(self) -> str:
        return f"{self.root}/daily_partner_revenue"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def read_feed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream of feed rows with the declared all-text schema."""
    reader = spark.readStream.schema(FEED_RAW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _clean_feed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None) -> DataFrame:
    return C.clean_rows(C.validate_rows(read_feed_stream(spark, landing_dir, files_per_batch)))


def _batch_folder(base: str, batch_id: int) -> str:
    return f"{base}/batch_id={batch_id}"


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool, mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_feed_stream_load(
    spark: SparkSession,
    landing_dir: str,
    paths: StreamPaths,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each batch's clean rows to the fact and its rejects to the quarantine.

    A batch is kept between its two writes, with only the columns they need.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            C.clean_rows(batch).write.mode("overwrite").parquet(_batch_folder(paths.fact, batch_id))
            C.quarantine_rows(batch).write.mode("overwrite").parquet(_batch_folder(paths.quarantine, batch_id))
        finally:
            batch.unpersist()

    validated = C.compact_validated(C.validate_rows(read_feed_stream(spark, landing_dir, files_per_batch)))
    needed = validated.drop("source_file", "std_partner_id", "std_partner_name")
    return _run(needed, handle, paths.checkpoint("feed"), available_now)


def streamed_fact_rows(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Every clean row the stream has appended so far."""
    return spark.read.schema(CLEAN_ROWS_SCHEMA).parquet(paths.fact).select(*CLEAN_ROWS_SCHEMA.names)


def streamed_quarantine(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Every reject the stream has appended so far."""
    schema = StructType([f for f in QUARANTINE_SCHEMA.fields if f.name != "quarantined_at"])
    return spark.read.schema(schema).parquet(paths.quarantine).select(*schema.names)


DIM_VERSION_SCHEMA = StructType([*DIM_STATE_SCHEMA.fields, StructField("version", LongType(), True)])


def _version_folder(paths: StreamPaths, batch_id: int) -> str:
    return f"{paths.partner_versions}/turn={batch_id % 2}"


def start_partner_upsert(
    spark: SparkSession,
    landing_dir: str,
    paths: StreamPaths,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge each batch's clean rows into the stored partner dimension.

    Batch N reads the dimension written by batch N-1, merges, and writes
    version N; a re-run of batch N rewrites version N from the same inputs.
    Versions take turns in two folders, so only the last two are kept.
    The dimension has one row per partner, so a merge rewrites a table the
    size of the partner list, never the fact.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if batch_id == 0:
            current = session.createDataFrame([], DIM_STATE_SCHEMA)
        else:
            versions = session.read.schema(DIM_VERSION_SCHEMA).parquet(_version_folder(paths, batch_id - 1))
            current = versions.filter(F.col("version") == batch_id - 1).drop("version")
        merged = S.merge_partner_dimension(current, batch)
        merged.withColumn("version", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(_version_folder(paths, batch_id))

    return _run(
        _clean_feed_stream(spark, landing_dir, files_per_batch), handle, paths.checkpoint("partners"), available_now
    )


def latest_partner_dimension(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The partner dimension as merged by the last finished batch."""
    versions = spark.read.schema(DIM_VERSION_SCHEMA).parquet(paths.partner_versions)
    last = versions.agg(F.max("version").alias("version"))
    return versions.join(F.broadcast(last), "version", "left_semi").select(
        "partner_id", "partner_name", "partner_type", "updated_at"
    )


def on_time(clean: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Clean rows that arrived before their click day's lateness window closed."""
    closes = F.date_add("click_date", late_after_days).cast("timestamp_ntz")
    return clean.filter(F.col("received_at") < closes)


def daily_partner_totals(clean: DataFrame) -> DataFrame:
    """Rows and sums per partner and click day."""
    return clean.groupBy("partner_id", "click_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("conversions"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.sum("commission_paid").cast(MONEY_SUM).alias("commission_paid"),
    )


def start_daily_partner_revenue(
    spark: SparkSession,
    landing_dir: str,
    paths: StreamPaths,
    files_per_batch: int | None = None,
    available_now: bool = True,
    late_after_days: int = LATE_AFTER_DAYS,
) -> StreamingQuery:
    """Update daily revenue per partner from each batch's on-time clean rows.

    Each batch writes the partial sums of the days it touched: an update for
    every day whose lateness window is still open. Late rows are left out by
    the arrival rule itself, so the totals do not depend on batch sizes.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        daily_partner_totals(on_time(batch, late_after_days)).write.mode("overwrite").parquet(_batch_folder(paths.daily_partials, batch_id))

    return _run(
        _clean_feed_stream(spark, landing_dir, files_per_batch), handle, paths.checkpoint("daily"), available_now
    )


def daily_partner_revenue(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Daily totals per partner: the per-batch partial sums added up."""
    partial = StructType(
        [
            StructField("partner_id", StringType(), True),
            StructField("click_date", DateType(), True),
            StructField("n_rows", LongType(), True),
            StructField("clicks", LongType(), True),
            StructField("conversions", LongType(), True),
            StructField("revenue", MONEY_SUM, True),
            StructField("commission_paid", MONEY_SUM, True),
        ]
    )
    parts = spark.read.schema(partial).parquet(paths.daily_partials)
    return parts.groupBy("partner_id", "click_date").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("conversions"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.sum("commission_paid").cast(MONEY_SUM).alias("commission_paid"),
    )


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now stream to finish, raising its error if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
