"""Integrity and quarantine reports over the exported star, as runnable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partnerlens.operators import quality as Q
from partnerlens.sources.tables import read_table


def star_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in ("performance_fact", "partner_dim", "campaign_dim")}


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate and missing keys of the star."""
    return Q.check_unique_keys(star_tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose partner or campaign has no dimension row."""
    return Q.check_foreign_keys(star_tables(spark, data_dir))


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the star's not-null, non-negative and length rules."""
    return Q.check_column_rules(star_tables(spark, data_dir))


def star_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star's integrity scorecard, 21 rules."""
    return Q.star_integrity_report(star_tables(spark, data_dir))


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows per whole reason."""
    return Q.quarantine_report(read_table(spark, data_dir, "quarantine_log"))


def quarantine_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows per single rule."""
    return Q.quarantine_rule_counts(read_table(spark, data_dir, "quarantine_log"))


def duplicate_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of fact rows that repeat each other."""
    return Q.duplicate_fact_rows(read_table(spark, data_dir, "performance_fact"))


def commission_over_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows paying more commission than revenue."""
    return Q.commission_over_revenue(read_table(spark, data_dir, "performance_fact"))


def quarantine_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows per load month and single rule."""
    return Q.quarantine_trend(read_table(spark, data_dir, "quarantine_log"))


def duplicate_fact_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact row that repeats another, with its group's first id and size."""
    return Q.duplicate_fact_members(read_table(spark, data_dir, "performance_fact"))
