"""DuckDB reference queries for the partner health operators.

Each constant restates one report in SQL over the tables ``performance_fact``
and ``partner_dim``; the tests compare the Spark operator with it.
"""

from __future__ import annotations

from partnerlens.operators.sql_text import cents, mean_cents_half_up, month_of, ratio_half_up


def _halves_cte(first_half: str) -> str:
    return f"""
WITH monthly AS (
    SELECT partner_id, {month_of('click_date')} AS month, SUM(revenue) AS y
    FROM performance_fact GROUP BY 1, 2
), bounds AS (
    SELECT min(month) AS lo, max(month) AS hi FROM monthly
), flagged AS (
    SELECT m.*, ({first_half}) AS is_first FROM monthly m CROSS JOIN bounds
), halves AS (
    SELECT partner_id,
        {cents('SUM(y) FILTER (WHERE is_first)')} AS s1,
        COUNT(*) FILTER (WHERE is_first) AS n1,
        {cents('SUM(y) FILTER (WHERE NOT is_first)')} AS s2,
        COUNT(*) FILTER (WHERE NOT is_first) AS n2
    FROM flagged GROUP BY partner_id
)"""


DAY_FIRST_HALF = "2 * date_diff('day', lo, month) < date_diff('day', lo, hi)"
MONTH_FIRST_HALF = "month < lo + to_months(CAST(date_diff('month', lo, hi) // 2 AS INTEGER))"


def _health_select() -> str:
    return f"""
SELECT h.partner_id, p.partner_name, p.partner_type,
    {mean_cents_half_up('h.s1', 'h.n1')} AS first_half_avg_monthly_revenue,
    {mean_cents_half_up('h.s2', 'h.n2')} AS second_half_avg_monthly_revenue,
    {ratio_half_up('100 * (h.s2 * h.n1 - h.s1 * h.n2)', 'h.s1 * h.n2', 1)} AS pct_change,
    CASE WHEN 10 * h.s2 * h.n1 < 9 * h.s1 * h.n2 THEN 'At Risk'
         WHEN 10 * h.s2 * h.n1 > 11 * h.s1 * h.n2 THEN 'Growing'
         ELSE 'Stagnant' END AS health_segment
FROM halves h JOIN partner_dim p ON p.partner_id = h.partner_id"""


HALF_PERIOD_AVERAGES_SQL = (
    _halves_cte(DAY_FIRST_HALF)
    + f"""
SELECT partner_id,
    {mean_cents_half_up('s1', 'n1')} AS first_half_avg,
    {mean_cents_half_up('s2', 'n2')} AS second_half_avg
FROM halves"""
)

PARTNER_HEALTH_SQL = (
    _halves_cte(DAY_FIRST_HALF) + _health_select() + "\nORDER BY pct_change ASC NULLS LAST, partner_id"
)

PARTNER_HEALTH_MONTH_SPLIT_SQL = (
    _halves_cte(MONTH_FIRST_HALF) + _health_select() + "\nORDER BY pct_change ASC NULLS LAST, partner_id"
)

_HEALTH_CTE = _halves_cte(DAY_FIRST_HALF) + ", health AS (" + _health_select() + ")"

MONTHLY_REVENUE_BY_PARTNER_SQL = f"""
SELECT f.partner_id, p.partner_name, p.partner_type, {month_of('f.click_date')} AS month,
    CAST(SUM(f.revenue) AS DECIMAL(22,2)) AS monthly_revenue
FROM performance_fact f JOIN partner_dim p ON p.partner_id = f.partner_id
GROUP BY 1, 2, 3, 4"""

HEALTH_SEGMENT_COUNTS_SQL = (
    _HEALTH_CTE
    + """
SELECT health_segment, COUNT(*) AS count FROM health
GROUP BY health_segment ORDER BY count DESC, health_segment"""
)

HEALTH_SCORECARDS_SQL = (
    _HEALTH_CTE
    + """
SELECT COUNT(*) AS total_partners,
    COUNT(*) FILTER (WHERE health_segment = 'At Risk') AS at_risk,
    COUNT(*) FILTER (WHERE health_segment = 'Growing') AS growing,
    COUNT(*) FILTER (WHERE health_segment = 'Stagnant') AS stagnant
FROM health"""
)

HEALTH_BY_TYPE_SQL = (
    _HEALTH_CTE
    + """
SELECT partner_type, health_segment, COUNT(*) AS n_partners FROM health GROUP BY 1, 2"""
)

DECLINING_REVENUE_SHARE_SQL = (
    _HEALTH_CTE
    + f""", totals AS (
    SELECT partner_id, SUM(revenue) AS total FROM performance_fact GROUP BY 1
), program AS (
    SELECT {cents('SUM(revenue)')} AS program_cents FROM performance_fact
), seg AS (
    SELECT h.health_segment, SUM(t.total) AS total_revenue
    FROM totals t JOIN health h ON h.partner_id = t.partner_id GROUP BY 1
)
SELECT health_segment, CAST(total_revenue AS DECIMAL(22,2)) AS total_revenue,
    {ratio_half_up(cents('total_revenue') + ' * 100', 'program_cents', 1)} AS pct_of_program_revenue
FROM seg CROSS JOIN program ORDER BY total_revenue DESC"""
)

RETENTION_PRIORITY_SQL = (
    _HEALTH_CTE
    + """, totals AS (
    SELECT partner_id, CAST(SUM(revenue) AS DECIMAL(22,2)) AS total_revenue FROM performance_fact GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY t.total_revenue DESC, h.partner_id) AS INTEGER) AS rank,
    h.partner_id, h.partner_name, h.partner_type, t.total_revenue, h.pct_change
FROM health h JOIN totals t ON t.partner_id = h.partner_id
WHERE h.health_segment = 'At Risk'
ORDER BY t.total_revenue DESC, h.partner_id LIMIT 5"""
)
