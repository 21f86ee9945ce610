"""Business analytics over the exported star, as runnable jobs.

Each function reads the tables it needs from ``data_dir`` (a folder holding
``performance_fact.parquet``, ``partner_dim.parquet`` and so on) and returns
the report as a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partnerlens.operators import changes
from partnerlens.operators import health as H
from partnerlens.operators import reports as R
from partnerlens.operators.cube import performance_cube as cube
from partnerlens.operators.outliers import implausible_revenue_rows as implausible_rows
from partnerlens.sources.tables import read_star, read_table

HEALTH_COLUMNS = (
    "partner_name",
    "partner_type",
    "first_half_avg_monthly_revenue",
    "second_half_avg_monthly_revenue",
    "pct_change",
    "health_segment",
)


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "performance_fact")


def _partners(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "partner_dim")


def monthly_revenue_by_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per partner and observed month, with the partner's name and type."""
    return H.monthly_revenue_by_partner(_fact(spark, data_dir), _partners(spark, data_dir))


def half_period_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each partner's average monthly revenue before and after the day midpoint."""
    return H.half_period_averages(_fact(spark, data_dir), H.DAY_MIDPOINT)


def partner_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner health segments at the day midpoint (the default)."""
    return H.partner_health(_fact(spark, data_dir), _partners(spark, data_dir), H.DAY_MIDPOINT)


def partner_health_month_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner health segments at the whole-month midpoint."""
    return H.partner_health(_fact(spark, data_dir), _partners(spark, data_dir), H.MONTH_MIDPOINT)


def health_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partners per health segment, largest first."""
    return H.health_segment_counts(partner_health(spark, data_dir))


def health_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard tiles over all partner types."""
    return H.health_scorecards(partner_health(spark, data_dir))


def health_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partners per partner type and health segment."""
    return H.health_by_type(partner_health(spark, data_dir))


def declining_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of program revenue held by each health segment."""
    return H.declining_revenue_share(partner_health(spark, data_dir), _fact(spark, data_dir))


def retention_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five At Risk partners with the most revenue."""
    return H.retention_priority(partner_health(spark, data_dir), _fact(spark, data_dir), 5)


def reconcile_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the day-midpoint and month-midpoint health results disagree."""
    return H.reconcile_results(
        partner_health(spark, data_dir),
        partner_health_month_split(spark, data_dir),
        ["partner_id"],
        HEALTH_COLUMNS,
        0.01,
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each partner's revenue and share of the program, largest first."""
    return R.revenue_concentration(_fact(spark, data_dir), _partners(spark, data_dir))


def campaign_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top 20 campaign, device and region cells by revenue."""
    return R.campaign_effectiveness(_fact(spark, data_dir), read_table(spark, data_dir, "campaign_dim"), 20)


def partner_type_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per unit of commission, by partner type."""
    return R.partner_type_roi(_fact(spark, data_dir), _partners(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Program totals and conversion rate per month."""
    return R.monthly_trend(_fact(spark, data_dir))


def effective_commission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commission as a percentage of revenue, per partner."""
    return R.effective_commission_rate(_fact(spark, data_dir))


def approx_distinct_partners_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate active partners per month."""
    return R.approx_distinct_partners_by_month(_fact(spark, data_dir))


def revenue_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate revenue percentiles per partner type."""
    return R.revenue_quantiles_by_type(_fact(spark, data_dir), _partners(spark, data_dir))


def partner_activity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months without revenue inside each partner's active span."""
    return R.partner_activity_gaps(_fact(spark, data_dir))


def campaign_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and conversion rate per campaign and month."""
    return R.campaign_monthly_trend(_fact(spark, data_dir), read_table(spark, data_dir, "campaign_dim"))


def commission_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly commission rate per partner against its trailing three months."""
    return R.commission_rate_drift(_fact(spark, data_dir))


def implausible_revenue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with more than 50 times their partner's typical revenue."""
    return implausible_rows(_fact(spark, data_dir))


def performance_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The program's figures by month, partner type, campaign, device and region, with all subtotals."""
    return cube(*read_star(spark, data_dir))


def health_segment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partners that moved to another health segment as each month's data came in."""
    return changes.health_segment_changes(_fact(spark, data_dir), _partners(spark, data_dir))


def monthly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """What made up each month's change in program revenue."""
    return changes.monthly_revenue_bridge(_fact(spark, data_dir), _partners(spark, data_dir))
