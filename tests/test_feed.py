"""Feed standardization, validation and modelling against DuckDB reference queries."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from partnerlens.operators import cleaning_sql as sql
from partnerlens.operators import quality_sql
from partnerlens.plans import feed, quality
from tests.oracle import assert_same_rows, duck_rows, normalized

FEED_CASES = [
    (feed.normalize_null_tokens, sql.NORMALIZE_NULL_TOKENS_SQL),
    (feed.standardize_dates, sql.STANDARDIZE_DATES_SQL),
    (feed.standardize_currency, sql.STANDARDIZE_CURRENCY_SQL),
    (feed.standardize_counts, sql.STANDARDIZE_COUNTS_SQL),
    (feed.fill_unknown, sql.FILL_UNKNOWN_SQL),
    (feed.validate_rows, sql.VALIDATE_ROWS_SQL),
    (feed.clean_rows, sql.CLEAN_ROWS_SQL),
    (feed.load_summary, sql.LOAD_SUMMARY_SQL),
    (feed.quarantine_rate_by_file, sql.QUARANTINE_RATE_BY_FILE_SQL),
    (feed.date_format_mix, sql.DATE_FORMAT_MIX_SQL),
    (feed.late_row_report, sql.LATE_ROW_REPORT_SQL),
    (feed.raw_column_profile, sql.RAW_COLUMN_PROFILE_SQL),
    (feed.dim_partner, sql.DIM_PARTNER_SQL),
    (feed.dim_campaign, sql.DIM_CAMPAIGN_SQL),
    (feed.fact_performance, sql.FACT_PERFORMANCE_SQL),
    (feed.partner_name_changes, sql.PARTNER_NAME_CHANGES_SQL),
    (quality.check_column_rules, quality_sql.CHECK_COLUMN_RULES_SQL),
    (quality.check_unique_keys, quality_sql.CHECK_UNIQUE_KEYS_SQL),
    (quality.check_foreign_keys, quality_sql.CHECK_FOREIGN_KEYS_SQL),
    (quality.star_integrity_report, quality_sql.STAR_INTEGRITY_REPORT_SQL),
    (quality.quarantine_report, quality_sql.QUARANTINE_REPORT_SQL),
    (quality.quarantine_rule_counts, quality_sql.QUARANTINE_RULE_COUNTS_SQL),
    (quality.quarantine_trend, quality_sql.QUARANTINE_TREND_SQL),
    (quality.duplicate_fact_rows, quality_sql.DUPLICATE_FACT_ROWS_SQL),
    (quality.duplicate_fact_members, quality_sql.DUPLICATE_FACT_MEMBERS_SQL),
    (quality.commission_over_revenue, quality_sql.COMMISSION_OVER_REVENUE_SQL),
]


@pytest.mark.parametrize("query,ref", FEED_CASES, ids=[c[0].__name__ for c in FEED_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, query, ref):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(query(spark, data_dir), data_dir, ref)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_rows_payload_is_json_of_raw_values(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = feed.quarantine_rows(spark, data_dir).collect()
    names, expected = duck_rows(data_dir, sql.QUARANTINE_ROWS_SQL)
    assert names == ["source_row_id", "quarantine_reason", "raw_data"]

    def parsed(rows):
        return normalized([(r[0], r[1], json.dumps(json.loads(r[2]), sort_keys=True)) for r in rows])

    assert parsed(got) == parsed(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_plus_quarantined_equals_landed(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    landed = spark.read.parquet(f"{data_dir}/feed_raw.parquet").count()
    assert feed.clean_rows(spark, data_dir).count() + feed.quarantine_rows(spark, data_dir).count() == landed


def test_fact_ids_are_gapless_and_follow_row_ids(spark, data_root):
    fact = feed.fact_performance(spark, f"{data_root}/sf0.01")
    stats = fact.agg(F.min("fact_id"), F.max("fact_id"), F.countDistinct("fact_id"), F.count("*")).first()
    assert stats[0] == 1 and stats[1] == stats[2] == stats[3]
    rows = fact.select("fact_id", "source_row_id").orderBy("fact_id").collect()
    assert [r.source_row_id for r in rows] == sorted(r.source_row_id for r in rows)
