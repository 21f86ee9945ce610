"""DuckDB reference queries for corrections, outliers, the cube and month-to-month changes."""

from __future__ import annotations

from partnerlens.operators.cleaning_sql import VALIDATED_CTE
from partnerlens.operators.sql_text import cents, month_of, ratio_half_up

_VALUES = "partner_id, partner_name, partner_type, campaign, click_date, clicks, conversions, revenue, commission_paid, device_type, region"

FACT_CORRECTION_MERGE_SQL = (
    VALIDATED_CTE
    + f"""
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source_row_id ORDER BY received_at DESC, {", ".join(x + " DESC" for x in _VALUES.split(", "))}) AS place
    FROM clean
), versions AS (
    SELECT source_row_id, count(DISTINCT received_at) AS n_versions FROM clean GROUP BY 1
)
SELECT source_row_id, {_VALUES}, received_at, n_versions
FROM ranked JOIN versions USING (source_row_id) WHERE place = 1"""
)

DIM_PARTNER_HISTORY_SQL = (
    VALIDATED_CTE
    + """
, states AS (
    SELECT partner_id, received_at, partner_name, partner_type
    FROM (SELECT *, row_number() OVER (PARTITION BY partner_id, received_at ORDER BY source_row_id DESC, partner_name DESC, partner_type DESC) AS place FROM clean)
    WHERE place = 1
), marked AS (
    SELECT *, lag(partner_name) OVER w IS DISTINCT FROM partner_name OR lag(partner_type) OVER w IS DISTINCT FROM partner_type AS starts
    FROM states WINDOW w AS (PARTITION BY partner_id ORDER BY received_at)
), versions AS (
    SELECT *, lead(received_at) OVER w AS next_from, row_number() OVER w AS version
    FROM marked WHERE starts WINDOW w AS (PARTITION BY partner_id ORDER BY received_at)
)
SELECT partner_id, version, partner_name, partner_type, received_at AS valid_from, next_from AS valid_to, next_from IS NULL AS is_current
FROM versions"""
)

IMPLAUSIBLE_REVENUE_ROWS_SQL = f"""
WITH placed AS (
    SELECT partner_id, revenue, row_number() OVER (PARTITION BY partner_id ORDER BY revenue) AS place, count(*) OVER (PARTITION BY partner_id) AS n
    FROM performance_fact WHERE revenue > 0
), typical AS (
    SELECT partner_id, sum({cents('revenue')} * 10) // count(*) AS mills
    FROM placed WHERE place IN ((n + 1) // 2, n // 2 + 1) GROUP BY 1
), months AS (
    SELECT {month_of('click_date')} AS month, {cents('sum(revenue)')} AS total FROM performance_fact GROUP BY 1
)
SELECT source_row_id, f.partner_id, click_date, revenue, CAST(mills * CAST(0.001 AS DECIMAL(4,3)) AS DECIMAL(14,3)) AS typical_revenue,
    {ratio_half_up(cents('revenue') + ' * 10', 'mills', 1)} AS times_typical,
    {ratio_half_up(cents('revenue') + ' * 100', 'total', 1)} AS pct_of_month_revenue
FROM performance_fact f JOIN typical t ON t.partner_id = f.partner_id JOIN months ON month = {month_of('click_date')}
WHERE {cents('revenue')} * 10 > 50 * mills"""

PERFORMANCE_CUBE_SQL = f"""
WITH named AS (
    SELECT {month_of('click_date')} AS month, coalesce(partner_type, 'Unknown') AS partner_type, coalesce(campaign_name, 'Unknown') AS campaign_name,
        device_type, region, f.partner_id, clicks, conversions, revenue, commission_paid
    FROM performance_fact f LEFT JOIN partner_dim p ON p.partner_id = f.partner_id LEFT JOIN campaign_dim c ON c.campaign_id = f.campaign_id
), totals AS (
    SELECT month, partner_type, campaign_name, device_type, region, count(DISTINCT partner_id) AS num_partners, sum(clicks) AS total_clicks,
        sum(conversions) AS total_conversions, sum(revenue) AS total_revenue, sum(commission_paid) AS total_commission
    FROM named GROUP BY CUBE (month, partner_type, campaign_name, device_type, region)
)
SELECT month, partner_type, campaign_name, device_type, region, num_partners, total_clicks, total_conversions,
    {ratio_half_up('100 * total_conversions', 'total_clicks', 2)} AS conversion_rate_pct, total_revenue, total_commission,
    {ratio_half_up(cents('total_revenue'), cents('total_commission'), 2)} AS revenue_per_commission_rand
FROM totals WHERE num_partners > 0"""

HEALTH_SEGMENT_CHANGES_SQL = f"""
WITH monthly AS (
    SELECT partner_id, {month_of('click_date')} AS month, {cents('SUM(revenue)')} AS y FROM performance_fact GROUP BY 1, 2
), bounds AS (
    SELECT DISTINCT month AS hi, min(month) OVER () AS lo FROM monthly
), halves AS (
    SELECT partner_id, hi,
        sum(y) FILTER (WHERE 2 * date_diff('day', lo, month) < date_diff('day', lo, hi)) AS s1,
        count(*) FILTER (WHERE 2 * date_diff('day', lo, month) < date_diff('day', lo, hi)) AS n1,
        sum(y) FILTER (WHERE 2 * date_diff('day', lo, month) >= date_diff('day', lo, hi)) AS s2,
        count(*) FILTER (WHERE 2 * date_diff('day', lo, month) >= date_diff('day', lo, hi)) AS n2
    FROM monthly JOIN bounds ON month <= hi WHERE partner_id IN (SELECT partner_id FROM partner_dim) GROUP BY 1, 2
), segments AS (
    SELECT partner_id, hi AS month, {ratio_half_up('100 * (s2 * n1 - s1 * n2)', 's1 * n2', 1)} AS pct_change,
        CASE WHEN 10 * s2 * n1 < 9 * s1 * n2 THEN 'At Risk' WHEN 10 * s2 * n1 > 11 * s1 * n2 THEN 'Growing' ELSE 'Stagnant' END AS health_segment
    FROM halves
)
SELECT partner_id, month, previous_segment, health_segment, pct_change
FROM (SELECT *, lag(health_segment) OVER (PARTITION BY partner_id ORDER BY month) AS previous_segment FROM segments)
WHERE previous_segment <> health_segment"""

MONTHLY_REVENUE_BRIDGE_SQL = f"""
WITH monthly AS (
    SELECT partner_id, {month_of('click_date')} AS month, sum(revenue) AS y FROM performance_fact GROUP BY 1, 2
), months AS (
    SELECT month, lag(month) OVER (ORDER BY month) AS previous FROM (SELECT DISTINCT month FROM monthly)
), pairs AS (
    SELECT m.month, p.partner_id, now.y AS now_y, before.y AS before_y,
        p.partner_id IN (SELECT partner_id FROM partner_dim) AS listed,
        p.first_month = m.month AS joined
    FROM months m CROSS JOIN (SELECT partner_id, min(month) AS first_month FROM monthly GROUP BY 1) p
    LEFT JOIN monthly now ON now.partner_id = p.partner_id AND now.month = m.month
    LEFT JOIN monthly before ON before.partner_id = p.partner_id AND before.month = m.previous
), sums AS (
    SELECT month, coalesce(sum(before_y), 0) AS opening_revenue,
        coalesce(sum(now_y) FILTER (WHERE listed AND joined), 0) AS new_revenue,
        coalesce(sum(now_y) FILTER (WHERE listed AND NOT joined AND before_y IS NULL), 0) AS returned_revenue,
        coalesce(sum(now_y - before_y) FILTER (WHERE listed AND now_y > before_y), 0) AS growth_revenue,
        coalesce(sum(now_y - before_y) FILTER (WHERE listed AND now_y < before_y), 0) AS shrink_revenue,
        coalesce(-sum(before_y) FILTER (WHERE listed AND now_y IS NULL), 0) AS lost_revenue,
        coalesce(sum(coalesce(now_y, 0) - coalesce(before_y, 0)) FILTER (WHERE NOT listed), 0) AS unlisted_change,
        coalesce(sum(now_y), 0) AS closing_revenue,
        count(*) FILTER (WHERE listed AND joined) AS new_partners,
        count(*) FILTER (WHERE listed AND now_y IS NULL AND before_y IS NOT NULL) AS lost_partners
    FROM pairs GROUP BY month
)
SELECT * FROM sums"""
