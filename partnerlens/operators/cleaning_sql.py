"""DuckDB reference queries for standardizing, validating and modelling the feed.

They restate the feed's cleaning rules over the table ``feed_raw`` in plain
SQL: the same tokens, layouts, number shapes and rule order.
"""

from __future__ import annotations

from partnerlens.functions.cleaning import DATE_LAYOUTS, NUMBER_PATTERN, PLAIN_NUMBER_PATTERN
from partnerlens.operators.sql_text import ratio_half_up
from partnerlens.schemas import FEED_COLUMNS, NULL_TOKENS

TOKENS = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS) + ")"


def _nt(c: str) -> str:
    return f"(CASE WHEN {c} IN {TOKENS} THEN NULL ELSE {c} END)"


def _strip(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


# (year, month, day) group numbers of each layout's capturing pattern.
_GROUPS = {"M/D/YYYY": (3, 1, 2), "YYYY-M-D": (1, 2, 3), "D-M-YYYY": (3, 2, 1)}


def _layout(t: str, name: str, shape: str) -> str:
    pattern = shape.replace("[0-9]{1,2}", "([0-9]{1,2})").replace("[0-9]{4}", "([0-9]{4})")
    y, m, d = _GROUPS[name]

    def part(g: int) -> str:
        return f"regexp_extract({t}, '{pattern}', {g})"

    return (
        f"(CASE WHEN regexp_matches({t}, '{pattern}') AND {part(y)} <> '0000' "
        f"THEN TRY_CAST({part(y)} || '-' || {part(m)} || '-' || {part(d)} AS DATE) END)"
    )


def _date(t: str) -> str:
    return "coalesce(" + ", ".join(_layout(t, name, shape) for name, shape, _ in DATE_LAYOUTS) + ")"


def _layout_name(t: str, raw: str) -> str:
    arms = " ".join(f"WHEN {_layout(t, name, shape)} IS NOT NULL THEN '{name}'" for name, shape, _ in DATE_LAYOUTS)
    return f"(CASE WHEN {raw} IS NULL OR {raw} IN {TOKENS} THEN 'missing' {arms} ELSE 'unparseable' END)"


def _money(t: str) -> str:
    return f"(CASE WHEN regexp_matches({t}, '{NUMBER_PATTERN}') THEN TRY_CAST({t} AS DECIMAL(12,2)) END)"


def _count(t: str) -> str:
    whole = f"regexp_extract({t}, '^([+-]?[0-9]*)', 1)"
    return (
        f"(CASE WHEN regexp_matches({t}, '{PLAIN_NUMBER_PATTERN}') THEN "
        f"(CASE WHEN regexp_matches({whole}, '[0-9]') THEN TRY_CAST({whole} AS BIGINT) ELSE 0 END) "
        f"WHEN regexp_matches({t}, '{NUMBER_PATTERN}') THEN TRY_CAST(trunc(TRY_CAST({t} AS DECIMAL(38,18))) AS BIGINT) END)"
    )


def _fill(c: str) -> str:
    return f"coalesce({_nt(c)}, 'Unknown')"


VALIDATED_CTE = f"""
WITH texts AS (
    SELECT *,
        {_strip('click_date')} AS t_date,
        {_strip(_nt('clicks'))} AS t_clicks,
        {_strip(_nt('conversions'))} AS t_conversions,
        {_strip(f"regexp_replace({_nt('revenue')}, '[$,]', '', 'g')")} AS t_revenue,
        {_strip(f"regexp_replace({_nt('commission_paid')}, '[$,]', '', 'g')")} AS t_commission
    FROM feed_raw
), typed AS (
    SELECT *,
        (CASE WHEN regexp_matches(row_id, '^[+-]?[0-9]+$') THEN TRY_CAST(row_id AS BIGINT) END) AS v_row_id,
        {_nt('partner_id')} AS v_partner_id,
        {_nt('partner_name')} AS v_partner_name,
        {_date('t_date')} AS v_click_date,
        {_count('t_clicks')} AS v_clicks,
        {_count('t_conversions')} AS v_conversions,
        {_money('t_revenue')} AS v_revenue,
        {_money('t_commission')} AS v_commission,
        {_fill('partner_type')} AS v_partner_type,
        {_fill('campaign')} AS v_campaign,
        {_fill('device_type')} AS v_device_type,
        {_fill('region')} AS v_region
    FROM texts
), validated AS (
    SELECT *, list_filter([
        CASE WHEN v_partner_id IS NULL OR v_partner_name IS NULL THEN 'missing partner_id/partner_name' END,
        CASE WHEN v_click_date IS NULL THEN 'unparseable click_date' END,
        CASE WHEN v_clicks IS NULL THEN 'invalid clicks' END,
        CASE WHEN v_conversions IS NULL THEN 'invalid conversions' END,
        CASE WHEN v_revenue IS NULL THEN 'invalid/missing revenue' END,
        CASE WHEN v_commission IS NULL THEN 'invalid/missing commission_paid' END,
        CASE WHEN v_row_id IS NULL THEN 'invalid row_id' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM typed
), clean AS (
    SELECT v_row_id AS source_row_id, partner_id, partner_name, v_partner_type AS partner_type,
        v_campaign AS campaign, v_click_date AS click_date, v_clicks AS clicks, v_conversions AS conversions,
        v_revenue AS revenue, v_commission AS commission_paid, v_device_type AS device_type,
        v_region AS region, received_at
    FROM validated WHERE len(reasons) = 0
)"""

NORMALIZE_NULL_TOKENS_SQL = (
    "SELECT " + ", ".join(f"{_nt(c)} AS {c}" for c in FEED_COLUMNS) + ", received_at FROM feed_raw"
)

STANDARDIZE_DATES_SQL = f"""
SELECT row_id, click_date AS click_date_text, {_date(_strip('click_date'))} AS click_date FROM feed_raw"""

STANDARDIZE_CURRENCY_SQL = f"""
SELECT row_id,
    revenue AS revenue_text, {_money(_strip(f"regexp_replace({_nt('revenue')}, '[$,]', '', 'g')"))} AS revenue,
    commission_paid AS commission_text,
    {_money(_strip(f"regexp_replace({_nt('commission_paid')}, '[$,]', '', 'g')"))} AS commission_paid
FROM feed_raw"""

STANDARDIZE_COUNTS_SQL = f"""
SELECT row_id, clicks AS clicks_text, {_count(_strip(_nt('clicks')))} AS clicks,
    conversions AS conversions_text, {_count(_strip(_nt('conversions')))} AS conversions
FROM feed_raw"""

FILL_UNKNOWN_SQL = f"""
SELECT row_id, {_fill('partner_type')} AS partner_type, {_fill('campaign')} AS campaign,
    {_fill('device_type')} AS device_type, {_fill('region')} AS region
FROM feed_raw"""

VALIDATE_ROWS_SQL = VALIDATED_CTE + "\nSELECT row_id, received_at, reasons FROM validated"

CLEAN_ROWS_SQL = VALIDATED_CTE + "\nSELECT * FROM clean"

QUARANTINE_ROWS_SQL = (
    VALIDATED_CTE
    + "\nSELECT v_row_id AS source_row_id, array_to_string(reasons, '; ') AS quarantine_reason, "
    + "CAST(json_object("
    + ", ".join(f"'{c}', {c}" for c in FEED_COLUMNS)
    + ") AS VARCHAR) AS raw_data FROM validated WHERE len(reasons) > 0"
)

LOAD_SUMMARY_SQL = (
    VALIDATED_CTE
    + f""", counts AS (
    SELECT COUNT(*) AS raw_rows,
        COUNT(*) FILTER (WHERE len(reasons) = 0) AS clean_rows,
        COUNT(*) FILTER (WHERE len(reasons) > 0) AS quarantined_rows,
        COUNT(DISTINCT partner_id) FILTER (WHERE len(reasons) = 0) AS unique_partners,
        COUNT(DISTINCT v_campaign) FILTER (WHERE len(reasons) = 0) AS unique_campaigns
    FROM validated
)
SELECT raw_rows, clean_rows, quarantined_rows, unique_partners, unique_campaigns,
    {ratio_half_up('CAST(quarantined_rows AS HUGEINT) * 100', 'raw_rows', 1)} AS quarantine_rate_pct
FROM counts"""
)

QUARANTINE_RATE_BY_FILE_SQL = (
    VALIDATED_CTE
    + f""", per_file AS (
    SELECT source_file, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE len(reasons) > 0) AS n_quarantined
    FROM validated GROUP BY 1
)
SELECT source_file, n_rows, n_quarantined,
    {ratio_half_up('CAST(n_quarantined AS HUGEINT) * 100', 'n_rows', 2)} AS quarantine_rate_pct
FROM per_file ORDER BY source_file"""
)

DATE_FORMAT_MIX_SQL = f"""
WITH labelled AS (
    SELECT {_layout_name(_strip('click_date'), 'click_date')} AS format FROM feed_raw
), counts AS (
    SELECT format, COUNT(*) AS n_rows FROM labelled GROUP BY 1
)
SELECT format, n_rows,
    {ratio_half_up('CAST(n_rows AS HUGEINT) * 100', '(SELECT SUM(n_rows) FROM counts)', 2)} AS pct_rows
FROM counts ORDER BY n_rows DESC, format"""

LATE_ROW_REPORT_SQL = f"""
WITH lags AS (
    SELECT source_file,
        date_diff('day', {_date(_strip('click_date'))}, CAST(received_at AS DATE)) AS lag_days
    FROM feed_raw
)
SELECT source_file, COUNT(*) AS n_rows, COUNT(lag_days) AS n_dated,
    COUNT(*) FILTER (WHERE lag_days >= 8) AS n_late, CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM lags GROUP BY 1 ORDER BY 1"""

RAW_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    rf"""SELECT '{c}' AS column_name, COUNT(*) AS n_rows,
    COUNT(*) FILTER (WHERE {c} IS NULL) AS n_null,
    COUNT(*) FILTER (WHERE {c} IN {TOKENS}) AS n_token,
    COUNT(*) FILTER (WHERE regexp_matches({c}, '^\s+$')) AS n_blank,
    COUNT(*) FILTER (WHERE regexp_matches({c}, '^\s|\s$') AND NOT regexp_matches({c}, '^\s+$')) AS n_padded,
    COUNT(DISTINCT {c}) AS n_distinct
FROM feed_raw"""
    for c in FEED_COLUMNS
)

DIM_PARTNER_SQL = (
    VALIDATED_CTE
    + """
SELECT partner_id,
    first(partner_name ORDER BY source_row_id DESC, received_at DESC, partner_name DESC, partner_type DESC) AS partner_name,
    first(partner_type ORDER BY source_row_id DESC, received_at DESC, partner_name DESC, partner_type DESC) AS partner_type
FROM clean GROUP BY partner_id"""
)

DIM_CAMPAIGN_SQL = (
    VALIDATED_CTE
    + """
SELECT CAST(row_number() OVER (ORDER BY campaign COLLATE "binary") AS INTEGER) AS campaign_id, campaign AS campaign_name
FROM (SELECT DISTINCT campaign FROM clean)"""
)

FACT_PERFORMANCE_SQL = (
    VALIDATED_CTE
    + """, campaigns AS (
    SELECT CAST(row_number() OVER (ORDER BY campaign COLLATE "binary") AS INTEGER) AS campaign_id, campaign
    FROM (SELECT DISTINCT campaign FROM clean)
)
SELECT row_number() OVER (ORDER BY c.source_row_id, c.received_at, c.partner_id, k.campaign_id, c.click_date, c.clicks, c.conversions, c.revenue, c.commission_paid, c.device_type, c.region) AS fact_id,
    c.source_row_id, c.partner_id, k.campaign_id, c.click_date, c.clicks, c.conversions,
    c.revenue, c.commission_paid, c.device_type, c.region,
    TIMESTAMP '2026-07-01 00:00:00' AS loaded_at
FROM clean c JOIN campaigns k ON k.campaign = c.campaign"""
)

PARTNER_NAME_CHANGES_SQL = (
    VALIDATED_CTE
    + """
SELECT partner_id, COUNT(DISTINCT partner_name) AS n_names, COUNT(DISTINCT partner_type) AS n_types,
    first(partner_name ORDER BY source_row_id DESC, received_at DESC, partner_name DESC, partner_type DESC) AS latest_name,
    first(partner_type ORDER BY source_row_id DESC, received_at DESC, partner_name DESC, partner_type DESC) AS latest_type
FROM clean GROUP BY partner_id
HAVING COUNT(DISTINCT partner_name) > 1 OR COUNT(DISTINCT partner_type) > 1"""
)
