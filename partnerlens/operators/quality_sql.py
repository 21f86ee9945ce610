"""DuckDB reference queries for the star's integrity checks and quarantine reports."""

from __future__ import annotations

from partnerlens.operators.quality import COLUMN_RULES, UNIQUE_RULES


def _violation(column: str, rule: str) -> str:
    if rule == "not_null":
        return f"{column} IS NULL"
    if rule == "non_negative":
        return f"{column} < 0"
    return f"length({column}) > {int(rule[len('max_length_'):])}"


CHECK_COLUMN_RULES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{r}' AS rule, "
    f"COUNT(*) FILTER (WHERE {_violation(c, r)}) AS n_violations FROM {t}"
    for t, c, r in COLUMN_RULES
)

CHECK_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS key_value, COUNT(*) AS n_rows "
    f"FROM {t} GROUP BY {c} HAVING (COUNT(*) > 1 AND {c} IS NOT NULL)"
    + (f" OR {c} IS NULL" if not_null else "")
    for t, c, not_null in UNIQUE_RULES
)

CHECK_FOREIGN_KEYS_SQL = """
SELECT f.source_row_id, 'partner_id' AS fk_column, f.partner_id AS fk_value FROM performance_fact f
WHERE f.partner_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM partner_dim p WHERE p.partner_id = f.partner_id)
UNION ALL
SELECT f.source_row_id, 'campaign_id', CAST(f.campaign_id AS VARCHAR) FROM performance_fact f
WHERE f.campaign_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM campaign_dim c WHERE c.campaign_id = f.campaign_id)"""

STAR_INTEGRITY_REPORT_SQL = (
    CHECK_COLUMN_RULES_SQL
    + "\nUNION ALL\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{t}', '{c}', 'unique', CAST(coalesce(SUM(n) FILTER (WHERE (n > 1 AND k IS NOT NULL)"
        + (" OR k IS NULL" if not_null else "")
        + f"), 0) AS BIGINT) FROM (SELECT {c} AS k, COUNT(*) AS n FROM {t} GROUP BY 1)"
        for t, c, not_null in UNIQUE_RULES
    )
    + "\nUNION ALL\nSELECT 'performance_fact', fk_column, 'foreign_key', COUNT(fk_value) FROM ("
    + "SELECT * FROM (VALUES ('partner_id'), ('campaign_id')) r(fk_column) LEFT JOIN ("
    + CHECK_FOREIGN_KEYS_SQL
    + ") USING (fk_column)) GROUP BY fk_column"
)

QUARANTINE_REPORT_SQL = """
SELECT quarantine_reason, COUNT(*) AS num_rows FROM quarantine_log
GROUP BY 1 ORDER BY num_rows DESC, quarantine_reason"""

QUARANTINE_RULE_COUNTS_SQL = """
SELECT reason, COUNT(*) AS n_rows
FROM (SELECT unnest(list_distinct(string_split(quarantine_reason, '; '))) AS reason FROM quarantine_log)
GROUP BY 1 ORDER BY n_rows DESC, reason"""

DUPLICATE_FACT_ROWS_SQL = """
SELECT min(source_row_id) AS first_source_row_id, partner_id, campaign_id, click_date, clicks, conversions,
    revenue, commission_paid, device_type, region, COUNT(*) AS n_rows, list_sort(list(source_row_id)) AS source_row_ids
FROM performance_fact
GROUP BY partner_id, campaign_id, click_date, clicks, conversions, revenue, commission_paid, device_type, region
HAVING COUNT(*) >= 2"""

COMMISSION_OVER_REVENUE_SQL = """
SELECT source_row_id, partner_id, click_date, revenue, commission_paid,
    CAST(commission_paid - revenue AS DECIMAL(13,2)) AS excess
FROM performance_fact WHERE commission_paid > revenue"""

QUARANTINE_TREND_SQL = """
SELECT load_month, reason, COUNT(*) AS n_rows
FROM (SELECT CAST(date_trunc('month', quarantined_at) AS DATE) AS load_month,
             unnest(list_distinct(string_split(quarantine_reason, '; '))) AS reason
      FROM quarantine_log)
GROUP BY 1, 2 ORDER BY load_month, n_rows DESC, reason"""

DUPLICATE_FACT_MEMBERS_SQL = """
WITH groups AS (
    SELECT partner_id, campaign_id, click_date, clicks, conversions, revenue, commission_paid, device_type, region,
        COUNT(*) AS n_rows, min(source_row_id) AS first_source_row_id
    FROM performance_fact
    GROUP BY partner_id, campaign_id, click_date, clicks, conversions, revenue, commission_paid, device_type, region
    HAVING COUNT(*) >= 2
)
SELECT g.first_source_row_id, f.source_row_id, g.n_rows
FROM performance_fact f JOIN groups g
  ON f.partner_id IS NOT DISTINCT FROM g.partner_id AND f.campaign_id IS NOT DISTINCT FROM g.campaign_id
 AND f.click_date IS NOT DISTINCT FROM g.click_date AND f.clicks IS NOT DISTINCT FROM g.clicks
 AND f.conversions IS NOT DISTINCT FROM g.conversions AND f.revenue IS NOT DISTINCT FROM g.revenue
 AND f.commission_paid IS NOT DISTINCT FROM g.commission_paid AND f.device_type IS NOT DISTINCT FROM g.device_type
 AND f.region IS NOT DISTINCT FROM g.region"""
