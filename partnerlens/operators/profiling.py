"""Profiles of the landed feed: how dirty is it, and where does the dirt come from?

Every profile is a grouped aggregate with map-side partial aggregation, so a
hot value or a huge daily file only ever sends one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partnerlens.functions.cleaning import click_date_layout, is_blank, is_padded, parse_click_date
from partnerlens.functions.numeric import exact, ratio_half_up
from partnerlens.schemas import FEED_COLUMNS, NULL_TOKENS

# A click is late when it arrives on or after this many days past its click day.
LATE_AFTER_DAYS = 8


def rate_half_up(part: int, whole: int, places: int) -> float | None:
    """100 * part / whole rounded half away from zero, for counts already on Spark's driver."""
    if not whole:
        return None
    scaled = abs(part) * 100 * 10**places * 2 + abs(whole)
    q = scaled // (2 * abs(whole))
    return (-q if (part < 0) != (whole < 0) else q) / 10**places


def load_summary(validated: DataFrame) -> DataFrame:
    """One row: raw, clean and quarantined rows, distinct partners and campaigns, quarantine rate.

    Partners and campaigns are counted among clean rows only; campaigns after
    the Unknown fill.
    """
    clean = F.size("reasons") == 0
    counts = validated.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(clean).alias("clean_rows"),
        F.count_if(~clean).alias("quarantined_rows"),
        F.countDistinct(F.when(clean, F.col("partner_id"))).alias("unique_partners"),
        F.countDistinct(F.when(clean, F.col("std_campaign"))).alias("unique_campaigns"),
    )
    return counts.select(
        "raw_rows",
        "clean_rows",
        "quarantined_rows",
        "unique_partners",
        "unique_campaigns",
        ratio_half_up(f"{exact('quarantined_rows')} * 100", exact("raw_rows"), 1).alias("quarantine_rate_pct"),
    )


def quarantine_rate_by_file(validated: DataFrame) -> DataFrame:
    """Rows, quarantined rows and quarantine rate per arriving feed file."""
    per_file = validated.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.size("reasons") > 0).alias("n_quarantined"),
    )
    return per_file.select(
        "source_file",
        "n_rows",
        "n_quarantined",
        ratio_half_up(f"{exact('n_quarantined')} * 100", exact("n_rows"), 2).alias("quarantine_rate_pct"),
    ).orderBy("source_file")


def date_format_mix(raw: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Rows per click-date layout, plus 'missing' and 'unparseable', with their share."""
    counts = raw.groupBy(click_date_layout("click_date", tokens).alias("format")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    # At most five rows remain, so the total is a window over all of them.
    total = F.sum("n_rows").over(Window.partitionBy(F.lit(1)))
    return (
        counts.withColumn("all_rows", total)
        .select(
            "format",
            "n_rows",
            ratio_half_up(f"{exact('n_rows')} * 100", exact("all_rows"), 2).alias("pct_rows"),
        )
        .orderBy(F.col("n_rows").desc(), "format")
    )


def late_row_report(raw: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per arriving file: rows, rows with a readable click date, late rows and the largest lag.

    The lag is whole days from the click date to the arrival date; a row is
    late when that lag reaches ``late_after_days``. Negative lags stay as they are.
    """
    lag = F.datediff(F.to_date("received_at"), parse_click_date("click_date"))
    return (
        raw.withColumn("lag_days", lag)
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("lag_days").alias("n_dated"),
            F.count_if(F.col("lag_days") >= late_after_days).alias("n_late"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
        )
        .orderBy("source_file")
    )


def raw_column_profile(
    raw: DataFrame, columns: Sequence[str] = FEED_COLUMNS, tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """One row per feed column: rows, NULLs, tokens, blank and padded values, distinct values.

    The columns are unpivoted into (column, value) pairs and grouped by pair
    first, which de-duplicates values on the map side; the second grouping sees
    one row per distinct value.
    """
    pairs = raw.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        ).alias("p")
    ).select("p.column_name", "p.value")
    values = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    n = F.col("n")
    profile = values.groupBy("column_name").agg(
        F.sum(n).alias("n_rows"),
        F.coalesce(F.sum(F.when(v.isNull(), n)), F.lit(0)).alias("n_null"),
        F.coalesce(F.sum(F.when(v.isin(list(tokens)), n)), F.lit(0)).alias("n_token"),
        F.coalesce(F.sum(F.when(is_blank(v), n)), F.lit(0)).alias("n_blank"),
        F.coalesce(F.sum(F.when(is_padded(v), n)), F.lit(0)).alias("n_padded"),
        F.count(v).alias("n_distinct"),
    )
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    # An empty feed has all its columns too.
    names = raw.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(profile, "column_name", "left").select(
        "column_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "n_null", "n_token", "n_blank", "n_padded", "n_distinct")],
    ).orderBy(order)
