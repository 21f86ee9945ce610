"""Fact rows whose revenue is far beyond what their partner usually brings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partnerlens.functions.numeric import exact, ratio_half_up
from partnerlens.schemas import MONEY_SUM
from partnerlens.sources.storage import shared_root

#: Amounts in cents are narrowed down to ranges of these sizes, one after the other.
RANGES = (10**8, 10**4, 1)


def typical_revenue(fact: DataFrame) -> DataFrame:
    """partner_id and the exact median of its revenues above 0.

    Sorting a partner's rows would gather a busy partner in one task. Instead,
    equal amounts are counted once, and the middle amounts are looked for in
    ever smaller ranges, each with at most ten thousand parts a partner.
    """
    shared_root(fact.sparkSession)
    cents = (F.col("revenue") * 100).cast("bigint").alias("cents")
    amounts = fact.where("revenue > 0").groupBy("partner_id", cents).agg(F.count("*").alias("n")).checkpoint()
    # The two middle places, counted from 1; they are the same if the number of rows is odd.
    middle = F.explode(F.array(F.expr("struct(1 as side, (n + 1) div 2 as place)"), F.expr("struct(2 as side, n div 2 + 1 as place)")))
    found = amounts.groupBy("partner_id").agg(F.sum("n").alias("n")).select("partner_id", middle.alias("m")).select("partner_id", "m.*", F.lit(0).cast("bigint").alias("start"))
    size = 10**12
    for width in RANGES:
        inside = (F.col("cents") >= F.col("start")) & (F.col("cents") < F.col("start") + size)
        low = (F.floor(F.col("cents") / width) * width).alias("low")
        parts = amounts.join(found, "partner_id").where(inside).groupBy("partner_id", "side", "place", low).agg(F.sum("n").alias("n"))
        up_to = F.sum("n").over(Window.partitionBy("partner_id", "side").orderBy("low"))
        reached = parts.withColumn("up_to", up_to).where("up_to >= place and up_to - n < place")
        found = reached.select("partner_id", "side", (F.col("place") - F.col("up_to") + F.col("n")).alias("place"), F.col("low").alias("start"))
        size = width
    half = F.expr("cast(cast(sum(start) as decimal(20,0)) * 0.005 as decimal(14,3))")
    return found.groupBy("partner_id").agg(half.alias("typical_revenue"))


def implausible_revenue_rows(fact: DataFrame, factor: int = 50) -> DataFrame:
    """Fact rows with more than ``factor`` times their partner's typical revenue.

    ``times_typical`` says how many times, ``pct_of_month_revenue`` how much of
    the program's revenue of that month the row makes up.
    """
    typical = typical_revenue(fact).checkpoint()
    months = fact.groupBy(F.trunc("click_date", "month").alias("month")).agg(F.sum("revenue").cast(MONEY_SUM).alias("month_revenue"))
    # No row below the least of all limits can be reported, so most rows never reach the join.
    least = typical.agg(F.min("typical_revenue")).first()[0]
    large = fact.where(F.col("revenue") > factor * F.lit(least)) if least is not None else fact.where("false")
    found = large.join(typical, "partner_id").where(F.col("revenue") > factor * F.col("typical_revenue"))
    return found.join(months, F.trunc("click_date", "month") == F.col("month")).select(
        "source_row_id",
        "partner_id",
        "click_date",
        "revenue",
        "typical_revenue",
        ratio_half_up(exact("revenue * 1000"), exact("typical_revenue * 1000"), 1).alias("times_typical"),
        ratio_half_up(exact("revenue * 10000"), exact("month_revenue * 100"), 1).alias("pct_of_month_revenue"),
    )
