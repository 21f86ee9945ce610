"""Standardizing, validating and splitting the landed feed.

The landed feed is all text. These operators standardize its columns, apply
the six validation rules (plus a row-id rule) to every row, and split the rows
into clean, typed rows and quarantined rows that keep their original values.
No row is ever dropped: clean plus quarantined equals landed.

All of it is one narrow projection per row, so it runs inside the scan's
stage with no shuffle, however large the feed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from partnerlens.functions.cleaning import (
    count_from_text,
    count_text,
    date_from_stripped,
    fill_label,
    money_from_text,
    money_text,
    null_if_token,
    parse_click_date,
    parse_count,
    parse_money,
    parse_row_id,
    strip_blanks,
)
from partnerlens.schemas import (
    FEED_COLUMNS,
    NULL_TOKENS,
    REASON_BAD_CLICKS,
    REASON_BAD_COMMISSION,
    REASON_BAD_CONVERSIONS,
    REASON_BAD_DATE,
    REASON_BAD_REVENUE,
    REASON_BAD_ROW_ID,
    REASON_MISSING_PARTNER,
    REASON_SEPARATOR,
)

LABEL_COLUMNS = ("partner_type", "campaign", "device_type", "region")


def normalize_null_tokens(raw: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Turn missing-value tokens in the twelve feed columns into NULL.

    Everything else, blank-only text and padded values included, is kept
    byte for byte; other columns pass through.
    """
    return raw.withColumns({c: null_if_token(c, tokens) for c in FEED_COLUMNS})


def standardize_dates(raw: DataFrame, column: str = "click_date") -> DataFrame:
    """row_id, the date text as read and the parsed date (NULL when unreadable)."""
    return raw.select(
        "row_id",
        F.col(column).alias(f"{column}_text"),
        parse_click_date(column).alias(column),
    )


def standardize_currency(raw: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """row_id with revenue and commission as read and as exact DECIMAL(12,2)."""
    return raw.select(
        "row_id",
        F.col("revenue").alias("revenue_text"),
        parse_money("revenue", tokens).alias("revenue"),
        F.col("commission_paid").alias("commission_text"),
        parse_money("commission_paid", tokens).alias("commission_paid"),
    )


def standardize_counts(raw: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """row_id with clicks and conversions as read and as BIGINT, truncated toward zero."""
    return raw.select(
        "row_id",
        F.col("clicks").alias("clicks_text"),
        parse_count("clicks", tokens).alias("clicks"),
        F.col("conversions").alias("conversions_text"),
        parse_count("conversions", tokens).alias("conversions"),
    )


def fill_unknown(
    raw: DataFrame, columns: Sequence[str] = LABEL_COLUMNS, tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """row_id and the label columns with missing values replaced by 'Unknown'."""
    return raw.select("row_id", *[fill_label(c, tokens).alias(c) for c in columns])


def validate_rows(
    raw: DataFrame, tokens: Sequence[str] = NULL_TOKENS, observation: Observation | None = None
) -> DataFrame:
    """The landed rows with their standardized values and the list of failed rules.

    Adds ``reasons`` (ARRAY<STRING>, in rule order, empty for a clean row) and
    one ``std_*`` column per standardized value. The raw columns are untouched,
    so the same DataFrame feeds both :func:`clean_rows` and
    :func:`quarantine_rows`. Pass an ``Observation`` to read the numbers of
    validated and clean rows after the first action, without another pass.
    """
    # Texts are prepared in one projection and parsed in the next, so each
    # regular-expression clean-up runs once per value, not once per use.
    prepared = raw.withColumns(
        {
            "txt_click_date": strip_blanks("click_date"),
            "txt_clicks": count_text("clicks", tokens),
            "txt_conversions": count_text("conversions", tokens),
            "txt_revenue": money_text("revenue", tokens),
            "txt_commission_paid": money_text("commission_paid", tokens),
        }
    )
    typed = prepared.withColumns(
        {
            "std_source_row_id": parse_row_id("row_id"),
            "std_partner_id": null_if_token("partner_id", tokens),
            "std_partner_name": null_if_token("partner_name", tokens),
            "std_click_date": date_from_stripped("txt_click_date"),
            "std_clicks": count_from_text("txt_clicks"),
            "std_conversions": count_from_text("txt_conversions"),
            "std_revenue": money_from_text("txt_revenue"),
            "std_commission_paid": money_from_text("txt_commission_paid"),
            **{f"std_{c}": fill_label(c, tokens) for c in LABEL_COLUMNS},
        }
    ).drop("txt_click_date", "txt_clicks", "txt_conversions", "txt_revenue", "txt_commission_paid")
    checks = [
        (F.col("std_partner_id").isNull() | F.col("std_partner_name").isNull(), REASON_MISSING_PARTNER),
        (F.col("std_click_date").isNull(), REASON_BAD_DATE),
        (F.col("std_clicks").isNull(), REASON_BAD_CLICKS),
        (F.col("std_conversions").isNull(), REASON_BAD_CONVERSIONS),
        (F.col("std_revenue").isNull(), REASON_BAD_REVENUE),
        (F.col("std_commission_paid").isNull(), REASON_BAD_COMMISSION),
        (F.col("std_source_row_id").isNull(), REASON_BAD_ROW_ID),
    ]
    reasons = F.array_compact(F.array(*[F.when(failed, F.lit(reason)) for failed, reason in checks]))
    # The observed metric counts validated and clean rows as the rows go by.
    # It also stops the optimizer from pushing a later filter on ``reasons``
    # below this projection, which would parse every value twice.
    return typed.withColumn("reasons", reasons).observe(
        observation or f"feed_validation_{uuid.uuid4().hex[:8]}",
        F.count(F.lit(1)).alias("validated_rows"),
        F.count_if(F.size("reasons") == 0).alias("clean_rows"),
    )


def clean_rows(validated: DataFrame, *keep: str) -> DataFrame:
    """Rows that passed every rule, typed, standardized and with labels filled; ``keep`` names further columns.

    Repeats and rows sharing a row_id are all kept, as are negative amounts
    and commission above revenue; those are reported by the quality checks.
    """
    return validated.filter(F.size("reasons") == 0).select(
        F.col("std_source_row_id").alias("source_row_id"),
        "partner_id",
        "partner_name",
        F.col("std_partner_type").alias("partner_type"),
        F.col("std_campaign").alias("campaign"),
        F.col("std_click_date").alias("click_date"),
        F.col("std_clicks").alias("clicks"),
        F.col("std_conversions").alias("conversions"),
        F.col("std_revenue").alias("revenue"),
        F.col("std_commission_paid").alias("commission_paid"),
        F.col("std_device_type").alias("device_type"),
        F.col("std_region").alias("region"),
        "received_at",
        *keep,
    )


def raw_payload(columns: Sequence[str] = FEED_COLUMNS) -> F.Column:
    """JSON object of the feed columns as read, with explicit nulls."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def compact_validated(validated: DataFrame) -> DataFrame:
    """The validated rows with only what the load needs downstream.

    Clean rows keep their standardized values; the raw text survives only as
    the JSON payload of rejected rows, so the stored table is about the size
    of the clean feed rather than twice the landed feed.
    """
    return validated.select(
        "partner_id",
        "partner_name",
        "received_at",
        "source_file",
        *[c for c in validated.columns if c.startswith("std_")],
        "reasons",
        F.when(F.size("reasons") > 0, raw_payload()).alias("raw_data"),
    )


def quarantine_rows(validated: DataFrame) -> DataFrame:
    """Rows that failed a rule: id, the joined reasons and the original values as JSON.

    Works on :func:`validate_rows` output and on :func:`compact_validated`.
    """
    payload = F.col("raw_data") if "raw_data" in validated.columns else raw_payload()
    return validated.filter(F.size("reasons") > 0).select(
        F.col("std_source_row_id").alias("source_row_id"),
        F.array_join("reasons", REASON_SEPARATOR).alias("quarantine_reason"),
        payload.alias("raw_data"),
    )
