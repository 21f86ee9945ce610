"""Business reports over the star: concentration, campaigns, ROI and trends.

Each report aggregates the fact before it meets a dimension, so joins see one
row per partner or group rather than one per fact row, and a hot partner is
collapsed by map-side partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partnerlens.functions.numeric import exact, ratio_half_up
from partnerlens.operators.health import partner_revenue_totals
from partnerlens.schemas import MONEY_SUM


def revenue_concentration(fact: DataFrame, partner_dim: DataFrame) -> DataFrame:
    """Each partner's revenue and share of the program total, largest first.

    The total covers every fact row, partners missing from the dimension
    included; only partners in the dimension are listed.
    """
    totals = partner_revenue_totals(fact)
    program = totals.agg(F.sum("total_revenue").cast(MONEY_SUM).alias("program_revenue"))
    return (
        totals.join(partner_dim, "partner_id", "inner")
        .crossJoin(F.broadcast(program))
        .select(
            "partner_id",
            "partner_name",
            "partner_type",
            "total_revenue",
            ratio_half_up("total_revenue * 100", "program_revenue", 1).alias("pct_of_program_revenue"),
        )
        .orderBy(F.col("total_revenue").desc(), F.col("partner_id").asc())
    )


def _campaign_totals(fact: DataFrame, campaign_dim: DataFrame, *groups: Column) -> DataFrame:
    """The fact's sums by campaign name and ``groups``.

    Rows are summed by campaign id before the join, so it sees few rows however
    large the fact or the campaign list is.
    """

    def summed(rows: DataFrame, *keys: str | Column) -> DataFrame:
        return rows.groupBy(*keys).agg(
            F.sum("clicks").alias("clicks"),
            F.sum("conversions").alias("conversions"),
            F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
            F.sum("commission_paid").cast(MONEY_SUM).alias("commission_paid"),
        )

    by_id = summed(fact, "campaign_id", *groups)
    names = by_id.columns[1:-4]
    return summed(by_id.join(campaign_dim, "campaign_id", "inner"), "campaign_name", *names).withColumnsRenamed(
        {"clicks": "total_clicks", "conversions": "total_conversions", "revenue": "total_revenue", "commission_paid": "total_commission"}
    )


def campaign_effectiveness(fact: DataFrame, campaign_dim: DataFrame, n: int = 20) -> DataFrame:
    """The n campaign, device and region cells with the most revenue.

    Fact rows whose campaign is missing or unknown are left out.
    Groups are by campaign name, so two ids sharing a name form one group.
    """
    cells = _campaign_totals(fact, campaign_dim, F.col("device_type"), F.col("region"))
    return (
        cells.select(
            "campaign_name",
            "device_type",
            "region",
            "total_clicks",
            "total_conversions",
            ratio_half_up(f"{exact('total_conversions')} * 100", exact("total_clicks"), 2).alias(
                "conversion_rate_pct"
            ),
            "total_revenue",
            "total_commission",
        )
        .orderBy(
            F.col("total_revenue").desc(),
            F.col("campaign_name").asc(),
            F.col("device_type").asc(),
            F.col("region").asc(),
        )
        .limit(n)
    )


def partner_money_totals(fact: DataFrame) -> DataFrame:
    """partner_id with exact revenue and commission sums."""
    return fact.groupBy("partner_id").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.sum("commission_paid").cast(MONEY_SUM).alias("total_commission"),
    )


def partner_type_roi(fact: DataFrame, partner_dim: DataFrame) -> DataFrame:
    """Revenue per unit of commission paid, by partner type.

    A NULL type is a group of its own; fact rows of partners missing from
    the dimension are left out.
    """
    by_type = (
        partner_money_totals(fact)
        .join(partner_dim, "partner_id", "inner")
        .groupBy("partner_type")
        .agg(
            F.countDistinct("partner_id").alias("num_partners"),
            F.sum("total_revenue").cast(MONEY_SUM).alias("total_revenue"),
            F.sum("total_commission").cast(MONEY_SUM).alias("total_commission_paid"),
        )
    )
    return by_type.select(
        "partner_type",
        "num_partners",
        "total_revenue",
        "total_commission_paid",
        ratio_half_up("total_revenue", "total_commission_paid", 2).alias("revenue_per_commission_rand"),
    ).orderBy(F.col("total_revenue").desc(), F.col("partner_type").asc_nulls_last())


def monthly_trend(fact: DataFrame) -> DataFrame:
    """Program revenue, clicks, conversions and conversion rate per month."""
    months = fact.groupBy(F.trunc("click_date", "month").alias("month")).agg(
        F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.sum("clicks").alias("total_clicks"),
        F.sum("conversions").alias("total_conversions"),
    )
    return months.select(
        "month",
        "total_revenue",
        "total_clicks",
        "total_conversions",
        ratio_half_up(f"{exact('total_conversions')} * 100", exact("total_clicks"), 2).alias(
            "conversion_rate_pct"
        ),
    ).orderBy("month")


def effective_commission_rate(fact: DataFrame) -> DataFrame:
    """Commission as a percentage of revenue, per partner; rates above 100 kept."""
    return (
        partner_money_totals(fact)
        .select(
            "partner_id",
            "total_revenue",
            "total_commission",
            ratio_half_up("total_commission * 100", "total_revenue", 2).alias("commission_rate_pct"),
        )
        .orderBy("partner_id")
    )


def approx_distinct_partners_by_month(fact: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct partners per month.

    HyperLogLog++ sketches merge the same way whatever the row order or
    partitioning, so each task keeps a few kilobytes per month however many
    rows it reads.
    """
    return (
        fact.groupBy(F.trunc("click_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.approx_count_distinct("partner_id", relative_sd).cast("double").alias("approx_partners"),
        )
        .orderBy("month")
    )


def revenue_quantiles_by_type(
    fact: DataFrame, partner_dim: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Row counts and approximate 50th, 90th and 99th revenue percentiles per partner type.

    ``percentile_approx`` keeps a bounded sketch per group and returns one
    of the group's own values, with rank error about 1/accuracy.
    """
    rows = fact.select("partner_id", "revenue").join(
        partner_dim.select("partner_id", "partner_type"), "partner_id", "inner"
    )
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy("partner_type")
        .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
        .select(
            "partner_type",
            "n_rows",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
            F.col("q")[2].cast("double").alias("p99"),
        )
        .orderBy(F.col("partner_type").asc_nulls_last())
    )


def partner_activity_gaps(fact: DataFrame) -> DataFrame:
    """Each partner's active span and the months inside it with no fact rows.

    Health averages skip empty months, so a partner who started late, paused
    or stopped early can look stable or declining for the wrong reason; this
    report shows where the gaps are. Counted over calendar months of
    click_date, orphan partners included.
    """
    months = fact.select("partner_id", F.trunc("click_date", "month").alias("month")).distinct()
    spans = months.groupBy("partner_id").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count(F.lit(1)).alias("active_months"),
    )
    span = (F.months_between("last_month", "first_month").cast("bigint") + 1).alias("span_months")
    return (
        spans.select("partner_id", "first_month", "last_month", span, "active_months")
        .withColumn("missing_months", F.col("span_months") - F.col("active_months"))
        .orderBy(F.col("missing_months").desc(), F.col("partner_id").asc())
    )


def campaign_monthly_trend(fact: DataFrame, campaign_dim: DataFrame) -> DataFrame:
    """Revenue, clicks, conversions and conversion rate per campaign name and month.

    Fact rows whose campaign is missing or unknown are left out; two ids
    sharing a name are one campaign, as in campaign_effectiveness.
    """
    cells = _campaign_totals(fact, campaign_dim, F.trunc("click_date", "month").alias("month"))
    return cells.select(
        "campaign_name",
        "month",
        "total_revenue",
        "total_clicks",
        "total_conversions",
        ratio_half_up(f"{exact('total_conversions')} * 100", exact("total_clicks"), 2).alias(
            "conversion_rate_pct"
        ),
    ).orderBy("campaign_name", "month")


def commission_rate_drift(fact: DataFrame, trailing_months: int = 3) -> DataFrame:
    """Each partner's monthly commission rate against its trailing months' rate.

    Per partner and observed month: revenue, commission, the month's rate
    (commission as a percentage of revenue) and the rate over the partner's
    previous ``trailing_months`` observed months, both rounded half up to 2
    places; drift_pct_points is their difference. A jump flags changed
    commission terms or overpayment. The window holds one partner's months,
    never fact rows.
    """
    months = fact.groupBy("partner_id", F.trunc("click_date", "month").alias("month")).agg(
        F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.sum("commission_paid").cast(MONEY_SUM).alias("total_commission"),
    )
    before = Window.partitionBy("partner_id").orderBy("month").rowsBetween(-trailing_months, -1)
    with_trailing = months.withColumns(
        {
            "trailing_revenue": F.sum("total_revenue").over(before),
            "trailing_commission": F.sum("total_commission").over(before),
        }
    )
    rate = ratio_half_up("total_commission * 100", "total_revenue", 2)
    trailing = ratio_half_up("trailing_commission * 100", "trailing_revenue", 2)
    return (
        with_trailing.select(
            "partner_id",
            "month",
            "total_revenue",
            "total_commission",
            rate.alias("commission_rate_pct"),
            trailing.alias("trailing_rate_pct"),
        )
        .withColumn("drift_pct_points", F.bround(F.col("commission_rate_pct") - F.col("trailing_rate_pct"), 2))
        .orderBy("partner_id", "month")
    )
