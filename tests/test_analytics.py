"""Business reports against their DuckDB reference queries."""

from __future__ import annotations

import pytest

from partnerlens.operators import health_sql, reports_sql
from partnerlens.plans import analytics
from tests.oracle import assert_same_rows

CASES = [
    (analytics.monthly_revenue_by_partner, health_sql.MONTHLY_REVENUE_BY_PARTNER_SQL, False),
    (analytics.half_period_averages, health_sql.HALF_PERIOD_AVERAGES_SQL, False),
    (analytics.partner_health, health_sql.PARTNER_HEALTH_SQL, True),
    (analytics.partner_health_month_split, health_sql.PARTNER_HEALTH_MONTH_SPLIT_SQL, True),
    (analytics.health_segment_counts, health_sql.HEALTH_SEGMENT_COUNTS_SQL, True),
    (analytics.health_scorecards, health_sql.HEALTH_SCORECARDS_SQL, False),
    (analytics.health_by_type, health_sql.HEALTH_BY_TYPE_SQL, False),
    (analytics.declining_revenue_share, health_sql.DECLINING_REVENUE_SHARE_SQL, True),
    (analytics.retention_priority, health_sql.RETENTION_PRIORITY_SQL, True),
    (analytics.revenue_concentration, reports_sql.REVENUE_CONCENTRATION_SQL, True),
    (analytics.campaign_effectiveness, reports_sql.CAMPAIGN_EFFECTIVENESS_SQL, True),
    (analytics.partner_type_roi, reports_sql.PARTNER_TYPE_ROI_SQL, True),
    (analytics.monthly_trend, reports_sql.MONTHLY_TREND_SQL, True),
    (analytics.effective_commission_rate, reports_sql.EFFECTIVE_COMMISSION_RATE_SQL, True),
    (analytics.partner_activity_gaps, reports_sql.PARTNER_ACTIVITY_GAPS_SQL, True),
    (analytics.campaign_monthly_trend, reports_sql.CAMPAIGN_MONTHLY_TREND_SQL, True),
    (analytics.commission_rate_drift, reports_sql.COMMISSION_RATE_DRIFT_SQL, True),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, query, sql, ordered):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(query(spark, data_dir), data_dir, sql, ordered)
