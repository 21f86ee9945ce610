"""End-to-end jobs that read the program's tables and write their results.

Jobs write under a target folder given by the caller; the ``*_query``
wrappers that take only (spark, data_dir) pick a fresh folder under the
session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from partnerlens.operators import cleaning as C
from partnerlens.operators import forecast as FC
from partnerlens.operators import health as H
from partnerlens.operators import profiling as P
from partnerlens.operators import quality as Q
from partnerlens.operators import reports as R
from partnerlens.operators import star as S
from partnerlens.schemas import FEED_COLUMNS, LANDING_SCHEMA, PERFORMANCE_FACT_SCHEMA, STAR_FACT_SCHEMA
from partnerlens.sources import files, warehouse
from partnerlens.sources.storage import new_location, shared_root
from partnerlens.sources.tables import read_table

log = logging.getLogger(__name__)

# Load time used when the caller gives none: a fixed instant, so that a rerun
# over the same input writes the same rows.
DEFAULT_LOAD_TIME = dt.datetime(2026, 7, 1, 0, 0, 0)

# Rules that stop a load before any table is replaced: the star's keys. The
# column rules are reported but do not block, as negative amounts are kept.
KEY_RULES = (
    ("partner_dim", "partner_id", "unique"),
    ("campaign_dim", "campaign_id", "unique"),
    ("campaign_dim", "campaign_name", "unique"),
    ("performance_fact", "partner_id", "foreign_key"),
    ("performance_fact", "campaign_id", "foreign_key"),
)


@dataclass
class LoadResult:
    """Where a load wrote its tables and what it counted."""

    paths: dict[str, str]
    summary: dict[str, object] = field(default_factory=dict)
    integrity: list[tuple] = field(default_factory=list)


def land_feed(raw: DataFrame, landing_path: str) -> int:
    """Replace the landing table with the twelve feed columns as text; returns the row count."""
    landed = raw.select(*[F.col(c).cast("string").alias(c) for c in FEED_COLUMNS])
    warehouse.table_full_refresh(landed, landing_path)
    count = raw.sparkSession.read.schema(LANDING_SCHEMA).parquet(landing_path).count()
    log.info("landed %d raw rows", count)
    return count


def feed_load(
    raw: DataFrame,
    target: str,
    loaded_at: dt.datetime = DEFAULT_LOAD_TIME,
    blocking_rules=KEY_RULES,
) -> LoadResult:
    """The whole batch load of a landed feed into the star.

    1. Land the twelve feed columns as text, replacing the landing table.
    2. Validate every row once and store the compact result under
       ``target`` (this cuts the lineage; every later step reads it).
    3. Build the dimensions from clean rows (small; checkpointed), check
       keys, foreign keys and column rules on the dimensions and the keyed
       fact rows, and stop before replacing any table when a blocking rule
       is broken.
    4. Replace dim_partner, dim_campaign and fact_performance, writing the
       numbered fact once; append the rejects to the quarantine with the
       load time.
    """
    spark = raw.sparkSession
    shared_root(spark)
    paths = {
        name: f"{target}/{name}"
        for name in ("landing", "validated", "dim_partner", "dim_campaign", "fact_performance", "quarantine")
    }
    raw_rows = land_feed(raw, paths["landing"])

    counted = Observation("feed_validation")
    C.compact_validated(C.validate_rows(raw, observation=counted)).write.mode("overwrite").parquet(
        paths["validated"]
    )
    validated = spark.read.parquet(paths["validated"])
    metrics = counted.get
    validated_rows, clean_count = int(metrics["validated_rows"]), int(metrics["clean_rows"])
    if validated_rows != raw_rows:
        raise RuntimeError(f"landed {raw_rows} rows but validated {validated_rows}")

    clean = C.clean_rows(validated)
    partners = S.dim_partner(clean).checkpoint()
    campaigns = S.dim_campaign(clean).checkpoint()
    keyed = S.keyed_fact_rows(clean, campaigns)
    report = Q.star_integrity_report(
        {"partner_dim": partners, "campaign_dim": campaigns, "performance_fact": keyed}
    )
    # A few rows, computed once and then looked at twice.
    report = spark.createDataFrame(report.collect(), report.schema)
    integrity = [tuple(r) for r in report.collect()]
    Q.assert_no_blocking_violations(report, blocking_rules)

    warehouse.table_full_refresh(partners, paths["dim_partner"])
    warehouse.table_full_refresh(campaigns, paths["dim_campaign"])
    warehouse.table_full_refresh(S.fact_performance(clean, campaigns, loaded_at), paths["fact_performance"])
    warehouse.quarantine_append(C.quarantine_rows(validated), paths["quarantine"], loaded_at)

    quarantined = validated_rows - clean_count
    summary = {
        "raw_rows": validated_rows,
        "clean_rows": clean_count,
        "quarantined_rows": quarantined,
        "unique_partners": partners.count(),
        "unique_campaigns": campaigns.count(),
        "quarantine_rate_pct": P.rate_half_up(quarantined, validated_rows, 1),
    }
    log.info("load summary: %s", summary)
    return LoadResult(paths=paths, summary=summary, integrity=integrity)


def read_loaded_fact(spark: SparkSession, result: LoadResult) -> DataFrame:
    return spark.read.schema(STAR_FACT_SCHEMA).parquet(result.paths["fact_performance"])


def feed_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed of ``data_dir`` into a fresh star; returns the fact as written."""
    result = feed_load(read_table(spark, data_dir, "feed_raw"), new_location(spark, "feed-load"))
    return read_loaded_fact(spark, result)


def partitioned_clustered_write_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact by click month, clustered by partner, and read it back."""
    path = new_location(spark, "fact-by-month")
    warehouse.partitioned_clustered_write(read_table(spark, data_dir, "performance_fact"), path)
    return warehouse.read_partitioned_fact(spark, path)


def csv_export_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact as CSV and read the files back with the declared schema."""
    path = new_location(spark, "fact-csv")
    files.csv_export(read_table(spark, data_dir, "performance_fact"), path)
    return files.csv_typed_scan(spark, path, PERFORMANCE_FACT_SCHEMA)


def warehouse_publish_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the exported star as warehouse tables; returns the published fact."""
    root = new_location(spark, "warehouse")
    paths = warehouse.warehouse_publish(
        read_table(spark, data_dir, "performance_fact"),
        read_table(spark, data_dir, "partner_dim"),
        read_table(spark, data_dir, "campaign_dim"),
        root,
    )
    return warehouse.read_partitioned_fact(spark, paths["fact_performance"], warehouse.DAY_GRAIN)


def partner_summary_job(fact: DataFrame, partners: DataFrame, csv_path: str) -> tuple[DataFrame, dict]:
    """Segment partners, report counts and save the result as CSV with a header.

    Returns the health result and a small report of row and segment counts.
    """
    health = H.partner_health(fact, partners)
    report = {
        "fact_rows": fact.count(),
        "partner_rows": partners.count(),
        "segments": {r.health_segment: r["count"] for r in H.health_segment_counts(health).collect()},
    }
    log.info("partner summary: %s", report)
    files.csv_export(health, csv_path)
    return health, report


def partner_summary_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the partner summary job; returns the health result in its order."""
    fact = read_table(spark, data_dir, "performance_fact")
    partners = read_table(spark, data_dir, "partner_dim")
    health, _ = partner_summary_job(fact, partners, new_location(spark, "partner-summary"))
    return health


BUSINESS_REPORTS = (
    "partner_health",
    "revenue_concentration",
    "campaign_effectiveness",
    "partner_type_roi",
    "quarantine_report",
    "monthly_trend",
)


def business_reports_job(tables: dict[str, DataFrame], target: str) -> dict[str, str]:
    """Run the six business questions and save each result as a table under ``target``."""
    fact, partners = tables["performance_fact"], tables["partner_dim"]
    results = {
        "partner_health": H.partner_health(fact, partners),
        "revenue_concentration": R.revenue_concentration(fact, partners),
        "campaign_effectiveness": R.campaign_effectiveness(fact, tables["campaign_dim"]),
        "partner_type_roi": R.partner_type_roi(fact, partners),
        "quarantine_report": Q.quarantine_report(tables["quarantine_log"]),
        "monthly_trend": R.monthly_trend(fact),
    }
    paths = {}
    for name in BUSINESS_REPORTS:
        paths[name] = f"{target}/{name}"
        warehouse.table_full_refresh(results[name], paths[name])
    return paths


def business_reports_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six reports; returns one row per saved report with its row count."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("performance_fact", "partner_dim", "campaign_dim", "quarantine_log")
    }
    paths = business_reports_job(tables, new_location(spark, "business-reports"))
    counts = [(name, paths[name], spark.read.parquet(paths[name]).count()) for name in BUSINESS_REPORTS]
    return spark.createDataFrame(counts, "report string, path string, n_rows bigint")


def revenue_forecast_job(fact: DataFrame, partners: DataFrame, target: str) -> dict[str, str]:
    """Forecast, backtest and chart tables per partner type, written under ``target``."""
    series = FC.type_revenue_series(fact, partners).checkpoint()
    outputs = {
        "forecast_by_partner_type": FC.revenue_forecast(series, ["partner_type"]),
        "forecast_backtest_accuracy": FC.backtest_report(series, ["partner_type"]),
        "forecast_chart_data": FC.forecast_chart_data(series, "partner_type"),
    }
    paths = {}
    for name, df in outputs.items():
        paths[name] = f"{target}/{name}"
        warehouse.table_full_refresh(df, paths[name])
    return paths


def revenue_forecast_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecasting job; returns the forecast table as written."""
    shared_root(spark)
    paths = revenue_forecast_job(
        read_table(spark, data_dir, "performance_fact"),
        read_table(spark, data_dir, "partner_dim"),
        new_location(spark, "revenue-forecast"),
    )
    return spark.read.parquet(paths["forecast_by_partner_type"])
