"""Modelling clean feed rows as a star: partner and campaign dimensions and the fact.

Keys are deterministic: the same input always gives the same dimensions and
fact ids, so a reload can be compared with the previous one row for row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partnerlens.sources.storage import shared_root

# Which clean row of a partner is the latest: greatest row id, then latest
# arrival; a re-sent row that still ties is decided by its values, so the
# result never depends on the order rows were read in.
LATEST_VERSION = ("latest", "partner_name", "partner_type")

# Order of fact ids: row id, arrival, then every remaining value.
FACT_ORDER_TIEBREAK = (
    "received_at",
    "partner_id",
    "campaign_id",
    "click_date",
    "clicks",
    "conversions",
    "revenue",
    "commission_paid",
    "device_type",
    "region",
)

# A campaign list longer than this is not broadcast, but joined by shuffle.
MAX_CAMPAIGNS = 100_000
# Each campaign's rows are then dealt to so many parts.
CAMPAIGN_PARTS = 32


def _latest(columns: Sequence[str], order: Sequence[str]) -> F.Column:
    """The columns of the row with the greatest ``order`` (compared left to right)."""
    return F.max_by(F.struct(*columns), F.struct(*order))


def _partner_versions(clean: DataFrame) -> DataFrame:
    """Each name and type of a partner once, with ``latest``: the place of its latest row.

    That is the source_row_id and the microseconds of received_at in one number.
    Spark adds up numbers in a hash table of one entry per version, while for
    the greatest of structs it would sort all clean rows.
    """
    seconds = F.expr("CAST(CAST(received_at - TIMESTAMP_NTZ'1970-01-01 00:00:00' AS INTERVAL SECOND) AS DECIMAL(18,6))")
    # Times lie between -10^11 and 3 * 10^11 seconds; a missing one comes first.
    place = F.expr("CAST(source_row_id AS DECIMAL(19,0)) * 1000000000000") + F.coalesce(seconds, F.lit(-(10**11)).cast("decimal(12,0)"))
    return clean.groupBy("partner_id", "partner_name", "partner_type").agg(F.max(place).alias("latest"))


def dim_partner(clean: DataFrame) -> DataFrame:
    """One row per partner id; its latest clean row supplies name and type.

    Latest means the greatest source_row_id, then the latest received_at.
    Rows are aggregated partially on the map side, so a partner with a
    third of all rows still sends few rows per task to the shuffle.
    """
    return (
        _partner_versions(clean)
        .groupBy("partner_id")
        .agg(_latest(["partner_name", "partner_type"], LATEST_VERSION).alias("w"))
        .select("partner_id", "w.partner_name", "w.partner_type")
    )


def dim_campaign(clean: DataFrame) -> DataFrame:
    """Distinct campaign names of the clean rows numbered from 1 in binary order.

    The window runs after ``distinct``, over the campaign list only, which is
    the program's marketing calendar: a few dozen names, not fact rows.
    """
    names = clean.select(F.col("campaign").alias("campaign_name")).distinct()
    number = F.row_number().over(Window.orderBy("campaign_name"))
    return names.select(number.cast("int").alias("campaign_id"), "campaign_name")


def with_sequence(df: DataFrame, key: str, tiebreak: Sequence[str], id_column: str) -> DataFrame:
    """Number the rows 1..N with no gaps in ascending order of (key, *tiebreak).

    One range shuffle puts the rows in order over the partitions. The ordered
    rows are checkpointed, so that their places stay as they are, and every
    partition adds the row count of all earlier ones.
    """
    shared_root(df.sparkSession)
    order = [F.col(key), *[F.col(c) for c in tiebreak]]
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    placed = placed.withColumn("_part", F.shiftright("_place", 33)).checkpoint()
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    local = F.col("_place") - F.shiftleft("_part", 33) + 1
    return placed.join(offsets, "_part").withColumn(id_column, (F.col("_offset") + local).cast("bigint")).drop("_part", "_place", "_offset")


def keyed_fact_rows(clean: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Clean rows with campaign names swapped for dimension keys, not yet numbered.

    A few campaign names cover all rows, so joining by shuffle would gather the
    fact in as many tasks; the campaign list is broadcast. A list too long for
    that is joined by shuffle, with the rows of each name dealt to several tasks.
    """
    names = campaigns.select("campaign_id", F.col("campaign_name").alias("campaign"))
    if campaigns.limit(MAX_CAMPAIGNS + 1).count() <= MAX_CAMPAIGNS:
        return clean.join(F.broadcast(names), "campaign", "inner")
    dealt = clean.withColumn("_part", F.pmod(F.xxhash64(*clean.columns), F.lit(CAMPAIGN_PARTS)).cast("int"))
    names = names.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(CAMPAIGN_PARTS - 1))))
    return dealt.join(names, ["campaign", "_part"], "inner").drop("_part")


def fact_performance(clean: DataFrame, campaigns: DataFrame, loaded_at) -> DataFrame:
    """The fact: campaign names swapped for keys, fact_id 1..N and the load time.

    fact_id follows (source_row_id, received_at); rows tied on both are
    ordered by their remaining values, so a reload gives the same ids.
    """
    numbered = with_sequence(keyed_fact_rows(clean, campaigns), "source_row_id", FACT_ORDER_TIEBREAK, "fact_id")
    return numbered.select(
        "fact_id",
        "source_row_id",
        "partner_id",
        "campaign_id",
        "click_date",
        "clicks",
        "conversions",
        "revenue",
        "commission_paid",
        "device_type",
        "region",
        F.lit(loaded_at).cast("timestamp_ntz").alias("loaded_at"),
    )


def partner_name_changes(clean: DataFrame) -> DataFrame:
    """Partners whose clean rows carry more than one name or type.

    The last-row-wins dimension hides these changes; the audit shows how
    many names and types each partner had and which ones won.
    """
    return (
        _partner_versions(clean)
        .groupBy("partner_id")
        .agg(
            F.countDistinct("partner_name").alias("n_names"),
            F.countDistinct("partner_type").alias("n_types"),
            _latest(["partner_name", "partner_type"], LATEST_VERSION).alias("w"),
        )
        .filter((F.col("n_names") > 1) | (F.col("n_types") > 1))
        .select(
            "partner_id",
            "n_names",
            "n_types",
            F.col("w.partner_name").alias("latest_name"),
            F.col("w.partner_type").alias("latest_type"),
        )
    )


def partner_batch_winners(clean: DataFrame) -> DataFrame:
    """Per partner in a batch of clean rows, the row that arrived last.

    Returns partner_id, partner_name, partner_type, updated_at (its
    received_at) and source_row_id, the tie-breaker between equal arrivals.
    """
    return (
        clean.groupBy("partner_id")
        .agg(
            _latest(
                ["partner_name", "partner_type", "received_at", "source_row_id"],
                ["received_at", "source_row_id", "partner_name", "partner_type"],
            ).alias("w")
        )
        .select(
            "partner_id",
            "w.partner_name",
            "w.partner_type",
            F.col("w.received_at").alias("updated_at"),
            "w.source_row_id",
        )
    )


def merge_partner_dimension(current: DataFrame, batch_clean: DataFrame) -> DataFrame:
    """The partner dimension after merging one batch of clean rows.

    Known partners are updated when the batch holds a later arrival, new ones
    are inserted, none are deleted. The merge is associative and commutative,
    so the result does not depend on how the feed was cut into batches.
    """
    candidates = current.select(
        "partner_id", "partner_name", "partner_type", "updated_at", "source_row_id"
    ).unionByName(partner_batch_winners(batch_clean))
    return (
        candidates.groupBy("partner_id")
        .agg(
            _latest(
                ["partner_name", "partner_type", "updated_at", "source_row_id"],
                ["updated_at", "source_row_id", "partner_name", "partner_type"],
            ).alias("w")
        )
        .select("partner_id", "w.partner_name", "w.partner_type", "w.updated_at", "w.source_row_id")
    )
