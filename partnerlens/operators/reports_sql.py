"""DuckDB reference queries for the business reports."""

from __future__ import annotations

from partnerlens.operators.sql_text import cents, month_of, ratio_half_up

REVENUE_CONCENTRATION_SQL = f"""
WITH totals AS (
    SELECT partner_id, SUM(revenue) AS total FROM performance_fact GROUP BY 1
), program AS (
    SELECT {cents('SUM(revenue)')} AS program_cents FROM performance_fact
)
SELECT t.partner_id, p.partner_name, p.partner_type,
    CAST(t.total AS DECIMAL(22,2)) AS total_revenue,
    {ratio_half_up(cents('t.total') + ' * 100', 'program_cents', 1)} AS pct_of_program_revenue
FROM totals t JOIN partner_dim p ON p.partner_id = t.partner_id CROSS JOIN program
ORDER BY total_revenue DESC, t.partner_id"""

CAMPAIGN_EFFECTIVENESS_SQL = f"""
WITH cells AS (
    SELECT c.campaign_name, f.device_type, f.region,
        CAST(SUM(f.clicks) AS HUGEINT) AS clicks, CAST(SUM(f.conversions) AS HUGEINT) AS conversions,
        SUM(f.revenue) AS revenue, SUM(f.commission_paid) AS commission
    FROM performance_fact f JOIN campaign_dim c ON c.campaign_id = f.campaign_id
    GROUP BY 1, 2, 3
)
SELECT campaign_name, device_type, region,
    CAST(clicks AS BIGINT) AS total_clicks, CAST(conversions AS BIGINT) AS total_conversions,
    {ratio_half_up('conversions * 100', 'clicks', 2)} AS conversion_rate_pct,
    CAST(revenue AS DECIMAL(22,2)) AS total_revenue, CAST(commission AS DECIMAL(22,2)) AS total_commission
FROM cells
ORDER BY revenue DESC, campaign_name, device_type, region
LIMIT 20"""

PARTNER_TYPE_ROI_SQL = f"""
WITH by_type AS (
    SELECT p.partner_type, COUNT(DISTINCT f.partner_id) AS num_partners,
        SUM(f.revenue) AS revenue, SUM(f.commission_paid) AS commission
    FROM performance_fact f JOIN partner_dim p ON p.partner_id = f.partner_id
    GROUP BY 1
)
SELECT partner_type, num_partners,
    CAST(revenue AS DECIMAL(22,2)) AS total_revenue, CAST(commission AS DECIMAL(22,2)) AS total_commission_paid,
    {ratio_half_up(cents('revenue'), cents('commission'), 2)} AS revenue_per_commission_rand
FROM by_type ORDER BY revenue DESC, partner_type NULLS LAST"""

MONTHLY_TREND_SQL = f"""
WITH months AS (
    SELECT {month_of('click_date')} AS month, SUM(revenue) AS revenue,
        CAST(SUM(clicks) AS HUGEINT) AS clicks, CAST(SUM(conversions) AS HUGEINT) AS conversions
    FROM performance_fact GROUP BY 1
)
SELECT month, CAST(revenue AS DECIMAL(22,2)) AS total_revenue,
    CAST(clicks AS BIGINT) AS total_clicks, CAST(conversions AS BIGINT) AS total_conversions,
    {ratio_half_up('conversions * 100', 'clicks', 2)} AS conversion_rate_pct
FROM months ORDER BY month"""

EFFECTIVE_COMMISSION_RATE_SQL = f"""
WITH totals AS (
    SELECT partner_id, SUM(revenue) AS revenue, SUM(commission_paid) AS commission
    FROM performance_fact GROUP BY 1
)
SELECT partner_id, CAST(revenue AS DECIMAL(22,2)) AS total_revenue,
    CAST(commission AS DECIMAL(22,2)) AS total_commission,
    {ratio_half_up(cents('commission') + ' * 100', cents('revenue'), 2)} AS commission_rate_pct
FROM totals ORDER BY partner_id"""

PARTNER_ACTIVITY_GAPS_SQL = f"""
WITH months AS (
    SELECT DISTINCT partner_id, {month_of('click_date')} AS month FROM performance_fact
), spans AS (
    SELECT partner_id, min(month) AS first_month, max(month) AS last_month, COUNT(*) AS active_months
    FROM months GROUP BY 1
)
SELECT partner_id, first_month, last_month,
    CAST(date_diff('month', first_month, last_month) + 1 AS BIGINT) AS span_months, active_months,
    CAST(date_diff('month', first_month, last_month) + 1 - active_months AS BIGINT) AS missing_months
FROM spans ORDER BY missing_months DESC, partner_id"""

CAMPAIGN_MONTHLY_TREND_SQL = f"""
WITH cells AS (
    SELECT c.campaign_name, {month_of('f.click_date')} AS month, SUM(f.revenue) AS revenue,
        CAST(SUM(f.clicks) AS HUGEINT) AS clicks, CAST(SUM(f.conversions) AS HUGEINT) AS conversions
    FROM performance_fact f JOIN campaign_dim c ON c.campaign_id = f.campaign_id
    GROUP BY 1, 2
)
SELECT campaign_name, month, CAST(revenue AS DECIMAL(22,2)) AS total_revenue,
    CAST(clicks AS BIGINT) AS total_clicks, CAST(conversions AS BIGINT) AS total_conversions,
    {ratio_half_up('conversions * 100', 'clicks', 2)} AS conversion_rate_pct
FROM cells ORDER BY campaign_name, month"""

COMMISSION_RATE_DRIFT_SQL = f"""
WITH months AS (
    SELECT partner_id, {month_of('click_date')} AS month,
        SUM(revenue) AS revenue, SUM(commission_paid) AS commission
    FROM performance_fact GROUP BY 1, 2
), with_trailing AS (
    SELECT *,
        SUM(revenue) OVER (PARTITION BY partner_id ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS t_revenue,
        SUM(commission) OVER (PARTITION BY partner_id ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
            AS t_commission
    FROM months
), rates AS (
    SELECT partner_id, month, CAST(revenue AS DECIMAL(22,2)) AS total_revenue,
        CAST(commission AS DECIMAL(22,2)) AS total_commission,
        {ratio_half_up(cents('commission') + ' * 100', cents('revenue'), 2)} AS commission_rate_pct,
        {ratio_half_up(cents('t_commission') + ' * 100', cents('t_revenue'), 2)} AS trailing_rate_pct
    FROM with_trailing
)
SELECT *, round_even(commission_rate_pct - trailing_rate_pct, 2) AS drift_pct_points
FROM rates ORDER BY partner_id, month"""
