"""What changed from month to month: partner versions, health segments and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partnerlens.operators.health import classified, monthly_partner_revenue
from partnerlens.schemas import MONEY_SUM


def _starts(states: DataFrame, *within: str) -> DataFrame:
    """The rows whose name or type differs from the row before them."""
    before = F.lag(F.struct("partner_name", "partner_type")).over(Window.partitionBy(*within).orderBy("received_at"))
    return states.withColumn("before", before).where(~F.col("before").eqNullSafe(F.struct("partner_name", "partner_type"))).drop("before")


def dim_partner_history(clean: DataFrame) -> DataFrame:
    """Every version of a partner's name and type with the period in which it was valid.

    A partner's state at a time is its row received then, the greatest
    source_row_id deciding among several. Runs of equal states are first
    shortened day by day, so that a busy partner's rows are not all compared in
    one task.
    """
    state = F.max_by(F.struct("partner_name", "partner_type"), F.struct("source_row_id", "partner_name", "partner_type"))
    states = clean.groupBy("partner_id", "received_at").agg(state.alias("s")).select("partner_id", "received_at", "s.*")
    states = _starts(states.withColumn("day", F.to_date("received_at")), "partner_id", "day")
    versions = Window.partitionBy("partner_id").orderBy("received_at")
    return _starts(states, "partner_id").select(
        "partner_id",
        F.row_number().over(versions).cast("bigint").alias("version"),
        "partner_name",
        "partner_type",
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(versions).alias("valid_to"),
        F.lead("received_at").over(versions).isNull().alias("is_current"),
    )


def _program_months(monthly: DataFrame) -> DataFrame:
    """The months with fact rows, numbered from 1, each with the one before."""
    # One row per calendar month.
    order = Window.orderBy("month")
    return monthly.select("month").distinct().select("month", F.row_number().over(order).alias("number"), F.lag("month").over(order).alias("previous"))


def health_segment_changes(fact: DataFrame, partner_dim: DataFrame) -> DataFrame:
    """Partners whose health segment, seen from the end of a month, differs from that of the month before.

    The midpoint moves as months are added. Revenue is summed up once along each
    partner's months; what lies before a midpoint is then the sum as of the
    last month before it, so no month is computed anew.
    """
    monthly = monthly_partner_revenue(fact)
    months = _program_months(monthly)
    first = F.min("month").over(Window.orderBy("month"))
    # How many program months lie before the midpoint as of each month.
    known = months.withColumn("first", first)
    before = known.alias("a").join(known.alias("b"), F.expr("2 * datediff(b.month, b.first) < datediff(a.month, a.first)"))
    before = before.groupBy(F.col("a.number").alias("number")).agg(F.max("b.number").alias("split"))
    months = months.join(before, "number", "left")

    ends = months.agg(F.max("month").alias("last"))
    spans = monthly.join(partner_dim.select("partner_id"), "partner_id", "left_semi").groupBy("partner_id").agg(F.min("month").alias("start"))
    spans = spans.join(F.broadcast(ends)).select("partner_id", F.explode(F.expr("sequence(start, last, interval 1 month)")).alias("month"))
    along = Window.partitionBy("partner_id").orderBy("month")
    sums = spans.join(months, "month").join(monthly, ["partner_id", "month"], "left").select(
        "partner_id",
        "month",
        "number",
        "split",
        F.sum("monthly_revenue").over(along).alias("total"),
        F.count("monthly_revenue").over(along).alias("months"),
    )
    halves = sums.join(sums.select("partner_id", F.col("number").alias("split"), F.col("total").alias("first_sum"), F.col("months").alias("first_months")), ["partner_id", "split"], "left")
    second_months = F.col("months") - F.coalesce("first_months", F.lit(0))
    halves = halves.select(
        "partner_id",
        "month",
        "first_sum",
        F.coalesce("first_months", F.lit(0)).alias("first_months"),
        F.when(second_months > 0, F.col("total") - F.coalesce("first_sum", F.lit(0))).alias("second_sum"),
        second_months.alias("second_months"),
    )
    segments = classified(halves, 0.9, 1.1, "month").withColumn("previous_segment", F.lag("health_segment").over(along))
    return segments.where("previous_segment != health_segment").select("partner_id", "month", "previous_segment", "health_segment", "pct_change")


def monthly_revenue_bridge(fact: DataFrame, partner_dim: DataFrame) -> DataFrame:
    """Each month's change in program revenue, split by partners that joined, returned, grew, shrank or fell silent.

    The opening revenue and the six changes add up to the closing revenue. A
    partner that the dimension lacks goes into ``unlisted_change``.
    """
    monthly = monthly_partner_revenue(fact)
    months = _program_months(monthly)
    following = months.select(F.col("previous").alias("month"), F.col("month").alias("next"))
    # One row per partner and month from here on.
    own = Window.partitionBy("partner_id").orderBy("month")
    active = monthly.join(months, "month").join(following, "month", "left").select(
        "*", F.lag("month").over(own).alias("seen"), F.lag("monthly_revenue").over(own).alias("seen_revenue"), F.lead("month").over(own).alias("seen_next")
    )
    stays = F.col("seen").eqNullSafe(F.col("previous")) & F.col("seen").isNotNull()
    change = F.col("monthly_revenue") - F.when(stays, F.col("seen_revenue")).otherwise(0)
    kind = F.when(F.col("seen").isNull(), "new").when(~stays, "returned").when(change > 0, "growth").otherwise("shrink")
    here = F.struct(F.col("month").alias("month"), kind.alias("kind"), change.cast(MONEY_SUM).alias("change"), F.col("monthly_revenue").alias("closing"))
    silent = F.col("next").isNotNull() & ~F.col("seen_next").eqNullSafe(F.col("next"))
    gone = F.when(silent, F.struct(F.col("next").alias("month"), F.lit("lost").alias("kind"), (-F.col("monthly_revenue")).cast(MONEY_SUM).alias("change"), F.lit(0).cast(MONEY_SUM).alias("closing")))
    changes = active.select("partner_id", F.explode(F.array_compact(F.array(here, gone))).alias("c")).select("partner_id", "c.*")
    changes = changes.join(partner_dim.select("partner_id", F.lit(True).alias("listed")), "partner_id", "left").withColumn("kind", F.when(F.col("listed"), F.col("kind")).otherwise("unlisted"))

    def part(name: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == name, F.col("change"))), F.lit(0)).cast(MONEY_SUM)

    kinds = {"new_revenue": "new", "returned_revenue": "returned", "growth_revenue": "growth", "shrink_revenue": "shrink", "lost_revenue": "lost", "unlisted_change": "unlisted"}
    totals = changes.groupBy("month").agg(
        *(part(kind).alias(column) for column, kind in kinds.items()),
        F.sum("closing").cast(MONEY_SUM).alias("closing_revenue"),
        F.count_if(F.col("kind") == "new").alias("new_partners"),
        F.count_if(F.col("kind") == "lost").alias("lost_partners"),
    )
    opening = F.coalesce(F.lag("closing_revenue").over(Window.orderBy("month")), F.lit(0)).cast(MONEY_SUM)
    return totals.select("month", opening.alias("opening_revenue"), *kinds, "closing_revenue", "new_partners", "lost_partners")
