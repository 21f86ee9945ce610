"""Declared schemas and fixed vocabularies of the partner program's tables.

Files are always read with these schemas instead of inferring types, so an
all-text column never turns into numbers and money never becomes a float.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Money is exact: one unnamed currency with cents.
MONEY = DecimalType(12, 2)
# Sums of money keep two decimals and ten more integer digits.
MONEY_SUM = DecimalType(22, 2)

# The twelve columns of the landed feed, in file order.
FEED_COLUMNS = (
    "row_id",
    "partner_id",
    "partner_name",
    "partner_type",
    "click_date",
    "clicks",
    "conversions",
    "revenue",
    "commission_paid",
    "campaign",
    "device_type",
    "region",
)

# Landing table: every feed column as text, nothing coerced.
LANDING_SCHEMA = StructType([StructField(c, StringType(), True) for c in FEED_COLUMNS])

# The landed feed as delivered, with the file it came in and its arrival time.
FEED_RAW_SCHEMA = StructType(
    list(LANDING_SCHEMA.fields)
    + [
        StructField("source_file", StringType(), True),
        StructField("received_at", TimestampNTZType(), True),
    ]
)

# Exported clean fact: one row per clean feed row.
PERFORMANCE_FACT_SCHEMA = StructType(
    [
        StructField("source_row_id", LongType(), True),
        StructField("partner_id", StringType(), True),
        StructField("campaign_id", IntegerType(), True),
        StructField("click_date", DateType(), True),
        StructField("clicks", LongType(), True),
        StructField("conversions", LongType(), True),
        StructField("revenue", MONEY, True),
        StructField("commission_paid", MONEY, True),
        StructField("device_type", StringType(), True),
        StructField("region", StringType(), True),
    ]
)

PARTNER_DIM_SCHEMA = StructType(
    [
        StructField("partner_id", StringType(), True),
        StructField("partner_name", StringType(), True),
        StructField("partner_type", StringType(), True),
    ]
)

CAMPAIGN_DIM_SCHEMA = StructType(
    [
        StructField("campaign_id", IntegerType(), True),
        StructField("campaign_name", StringType(), True),
    ]
)

QUARANTINE_SCHEMA = StructType(
    [
        StructField("source_row_id", LongType(), True),
        StructField("quarantine_reason", StringType(), True),
        StructField("raw_data", StringType(), True),
        StructField("quarantined_at", TimestampNTZType(), True),
    ]
)

# Stored fact: the exported columns plus a row key and the load time.
STAR_FACT_SCHEMA = StructType(
    [StructField("fact_id", LongType(), True)]
    + list(PERFORMANCE_FACT_SCHEMA.fields)
    + [StructField("loaded_at", TimestampNTZType(), True)]
)

# Clean feed rows, typed and filled, before the campaign key is resolved.
CLEAN_ROWS_SCHEMA = StructType(
    [
        StructField("source_row_id", LongType(), True),
        StructField("partner_id", StringType(), True),
        StructField("partner_name", StringType(), True),
        StructField("partner_type", StringType(), True),
        StructField("campaign", StringType(), True),
        StructField("click_date", DateType(), True),
        StructField("clicks", LongType(), True),
        StructField("conversions", LongType(), True),
        StructField("revenue", MONEY, True),
        StructField("commission_paid", MONEY, True),
        StructField("device_type", StringType(), True),
        StructField("region", StringType(), True),
        StructField("received_at", TimestampNTZType(), True),
    ]
)

# Tables of the program, by name, as stored in a data folder.
TABLE_SCHEMAS = {
    "feed_raw": FEED_RAW_SCHEMA,
    "performance_fact": PERFORMANCE_FACT_SCHEMA,
    "partner_dim": PARTNER_DIM_SCHEMA,
    "campaign_dim": CAMPAIGN_DIM_SCHEMA,
    "quarantine_log": QUARANTINE_SCHEMA,
}

# Text that the feed uses for a missing value (exact, case-sensitive).
NULL_TOKENS = ("", "N/A", "NA", "NULL", "null", "NaN", "nan", "n/a", "None", "#N/A", "<NA>")

# The label given to a missing device, region, partner type or campaign.
UNKNOWN = "Unknown"

# Validation reasons, in the order they are checked and reported.
REASON_MISSING_PARTNER = "missing partner_id/partner_name"
REASON_BAD_DATE = "unparseable click_date"
REASON_BAD_CLICKS = "invalid clicks"
REASON_BAD_CONVERSIONS = "invalid conversions"
REASON_BAD_REVENUE = "invalid/missing revenue"
REASON_BAD_COMMISSION = "invalid/missing commission_paid"
REASON_BAD_ROW_ID = "invalid row_id"
REASON_SEPARATOR = "; "

# Health segments and their thresholds on the change of average monthly revenue.
AT_RISK = "At Risk"
GROWING = "Growing"
STAGNANT = "Stagnant"

# Forecast method names and the label for a series too short to backtest.
MOVING_AVERAGE = "moving_average"
LINEAR_REGRESSION = "linear_regression"
INSUFFICIENT_HISTORY = "insufficient history to backtest"
