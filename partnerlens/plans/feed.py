"""Jobs over the landed feed: standardize, validate, split, model and profile it.

Each function reads ``feed_raw.parquet`` from ``data_dir`` with its declared
all-text schema and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from partnerlens.operators import changes
from partnerlens.operators import cleaning as C
from partnerlens.operators import profiling as P
from partnerlens.operators import star as S
from partnerlens.schemas import FEED_COLUMNS
from partnerlens.sources.storage import shared_root
from partnerlens.sources.tables import read_table

# Load time stamped on rows when the caller gives none: a fixed instant, so
# that a rerun over the same input gives the same rows.
DEFAULT_LOAD_TIME = dt.datetime(2026, 7, 1, 0, 0, 0)


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_raw")


def _validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.validate_rows(_feed(spark, data_dir))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_rows(_validated(spark, data_dir))


def normalize_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with missing-value tokens turned into NULL."""
    return C.normalize_null_tokens(_feed(spark, data_dir)).select(*FEED_COLUMNS, "received_at")


def standardize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click dates as read and as dates."""
    return C.standardize_dates(_feed(spark, data_dir))


def standardize_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and commission as read and as exact money."""
    return C.standardize_currency(_feed(spark, data_dir))


def standardize_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and conversions as read and as whole numbers."""
    return C.standardize_counts(_feed(spark, data_dir))


def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label columns with missing values filled with 'Unknown'."""
    return C.fill_unknown(_feed(spark, data_dir))


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row with the list of rules it fails."""
    return _validated(spark, data_dir).select("row_id", "received_at", "reasons")


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that pass validation, typed and filled."""
    return _clean(spark, data_dir)


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that fail validation, with reasons and original values."""
    return C.quarantine_rows(_validated(spark, data_dir))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, partner and campaign counts of one load, with the quarantine rate."""
    return P.load_summary(_validated(spark, data_dir))


def quarantine_rate_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rate per arriving feed file."""
    return P.quarantine_rate_by_file(_validated(spark, data_dir))


def date_format_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per click-date layout."""
    return P.date_format_mix(_feed(spark, data_dir))


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late arrivals per feed file."""
    return P.late_row_report(_feed(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, token, blank, padded and distinct values per feed column."""
    return P.raw_column_profile(_feed(spark, data_dir))


def dim_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """The partner dimension built from clean rows."""
    return S.dim_partner(_clean(spark, data_dir))


def dim_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """The campaign dimension built from clean rows."""
    return S.dim_campaign(_clean(spark, data_dir))


def fact_performance(spark: SparkSession, data_dir: str, loaded_at: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """The performance fact built from clean rows.

    The clean rows feed the campaign list and three passes of the row
    numbering, so they are checkpointed once to the shared folder.
    """
    shared_root(spark)
    clean = _clean(spark, data_dir).checkpoint()
    return S.fact_performance(clean, S.dim_campaign(clean), loaded_at)


def partner_name_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partners whose name or type changes across clean rows."""
    return S.partner_name_changes(_clean(spark, data_dir))


def dim_partner_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of a partner's name and type, and when it was valid."""
    return changes.dim_partner_history(_clean(spark, data_dir))
