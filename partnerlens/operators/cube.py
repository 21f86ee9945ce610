"""The program's figures for every combination of its dimensions, with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partnerlens.functions.numeric import exact, ratio_half_up
from partnerlens.schemas import MONEY_SUM, UNKNOWN

DIMENSIONS = ("month", "partner_type", "campaign_name", "device_type", "region")
#: Dimensions in which a partner can have several values, and the bit that marks a missing partner type.
OF_ROWS, NO_TYPE = ("month", "campaign_name", "device_type", "region"), 16
SUMS = ("clicks", "conversions", "revenue", "commission_paid")


def _subsets(rows: DataFrame, dimensions: tuple[str, ...]) -> DataFrame:
    """Each row once for every subset of ``dimensions``; ``left_out`` has a bit for each one outside, which is NULL."""
    rows = rows.withColumn("left_out", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(dimensions) - 1))))
    return rows.withColumns({name: F.when(F.col("left_out").bitwiseAND(1 << place) == 0, F.col(name)) for place, name in enumerate(dimensions)})


def _partner_counts(rows: DataFrame, partner_dim: DataFrame) -> DataFrame:
    """Distinct partners by ``left_out`` and all dimensions, from (partner_id, *OF_ROWS).

    All rows of a partner go to one task, which can tell its repeats for every
    subset by itself. Only the tasks' counts are then shuffled and added up.
    A partner listed with several types counts for each, and once for all types.
    """
    types = partner_dim.select("partner_id", F.coalesce("partner_type", F.lit(UNKNOWN)).alias("partner_type")).distinct()
    types = types.withColumn("again", F.col("partner_type") != F.min("partner_type").over(Window.partitionBy("partner_id")))
    # A fixed number of tasks: the subsets are several times the size of what is dealt out here.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    typed = rows.repartition(tasks, "partner_id").join(types, "partner_id", "left").fillna(UNKNOWN, ["partner_type"])
    found = _subsets(typed, OF_ROWS).distinct().groupBy("left_out", *OF_ROWS, "partner_type")
    counts = found.agg(F.count("partner_id").alias("of_type"), F.count(F.when(F.col("again"), None).otherwise(F.col("partner_id"))).alias("of_all"))
    one = F.struct(F.lit(0).alias("bit"), F.col("partner_type"), F.col("of_type").alias("num_partners"))
    every = F.struct(F.lit(NO_TYPE).alias("bit"), F.lit(None).cast("string").alias("partner_type"), F.col("of_all").alias("num_partners"))
    counts = counts.select("left_out", *OF_ROWS, F.explode(F.array(one, every)).alias("x"))
    return counts.select((F.col("left_out") + F.col("x.bit")).alias("left_out"), *OF_ROWS, "x.partner_type", "x.num_partners")


def performance_cube(fact: DataFrame, partner_dim: DataFrame, campaign_dim: DataFrame) -> DataFrame:
    """One row per subset of the dimensions and combination of values in it; other dimensions are NULL.

    The fact is added up by partner and all dimensions before it is joined with
    the names, and then without the partner, which leaves few rows to multiply
    for the subtotals. Partners are counted apart, as their numbers do not add up.
    Fact rows without a partner, type or campaign name count as 'Unknown'.
    """
    keys = ["partner_id", "campaign_id", F.trunc("click_date", "month").alias("month"), "device_type", "region"]
    small = fact.groupBy(*keys).agg(*[F.sum(x).alias(x) for x in SUMS])
    named = small.join(campaign_dim, "campaign_id", "left").fillna(UNKNOWN, ["campaign_name"])
    partners = _partner_counts(named.select("partner_id", *OF_ROWS), partner_dim)
    typed = named.join(partner_dim.select("partner_id", "partner_type"), "partner_id", "left").fillna(UNKNOWN, ["partner_type"])
    sums = _subsets(typed.groupBy(*DIMENSIONS).agg(*[F.sum(x).alias(x) for x in SUMS]), (*OF_ROWS, "partner_type"))
    totals = sums.unionByName(partners, allowMissingColumns=True).groupBy("left_out", *DIMENSIONS).agg(
        F.sum("num_partners").alias("num_partners"),
        F.sum("clicks").alias("total_clicks"),
        F.sum("conversions").alias("total_conversions"),
        F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.sum("commission_paid").cast(MONEY_SUM).alias("total_commission"),
    )
    return totals.where("num_partners > 0").select(
        *DIMENSIONS,
        "num_partners",
        "total_clicks",
        "total_conversions",
        ratio_half_up(exact("total_conversions") + " * 100", exact("total_clicks"), 2).alias("conversion_rate_pct"),
        "total_revenue",
        "total_commission",
        ratio_half_up("total_revenue", "total_commission", 2).alias("revenue_per_commission_rand"),
    )
