"""Physical plans stay JVM-side, prune columns and never window over all fact rows."""

from __future__ import annotations

import re

import pytest

from partnerlens.plans import analytics, feed, forecasting, quality

QUERIES = [
    analytics.partner_health,
    analytics.partner_health_month_split,
    analytics.revenue_concentration,
    analytics.campaign_effectiveness,
    analytics.partner_type_roi,
    analytics.monthly_trend,
    analytics.declining_revenue_share,
    analytics.retention_priority,
    analytics.revenue_quantiles_by_type,
    analytics.approx_distinct_partners_by_month,
    analytics.commission_rate_drift,
    analytics.partner_activity_gaps,
    feed.validate_rows,
    feed.clean_rows,
    feed.quarantine_rows,
    feed.dim_partner,
    feed.dim_campaign,
    feed.load_summary,
    feed.raw_column_profile,
    quality.star_integrity_report,
    quality.duplicate_fact_rows,
    forecasting.revenue_forecast,
    forecasting.backtest_report,
    forecasting.rolling_origin_backtest,
    forecasting.partner_backtest_report,
]

# Windows with no partition key are allowed only over a handful of rows:
# the campaign list, the five date layouts and the top-n partners.
SMALL_GLOBAL_WINDOWS = {"dim_campaign", "date_format_mix", "retention_priority"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def is_global_window(line: str) -> bool:
    """A window spec without partition keys starts with its ordering or its frame."""
    first = re.search(r"windowspecdefinition\(([^,]*),", line).group(1)
    return first.startswith("specifiedwindowframe") or " ASC " in first or " DESC " in first


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_shape(spark, data_root, query):
    plan = _plan(query(spark, f"{data_root}/sf0.01"))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line) and query.__name__ not in SMALL_GLOBAL_WINDOWS:
            assert not is_global_window(line), line


def test_reports_read_only_the_columns_they_use(spark, data_root):
    plan = _plan(analytics.monthly_trend(spark, f"{data_root}/sf0.01"))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<click_date:date,clicks:bigint,conversions:bigint,revenue:decimal(12,2)>"]


def test_campaign_dimension_is_broadcast(spark, data_root):
    plan = _plan(analytics.campaign_effectiveness(spark, f"{data_root}/sf0.01"))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "TakeOrderedAndProject" in plan


def test_global_window_is_detected(spark, data_root):
    plan = _plan(feed.dim_campaign(spark, f"{data_root}/sf0.01"))
    windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
    assert windows and all(is_global_window(line) for line in windows)
