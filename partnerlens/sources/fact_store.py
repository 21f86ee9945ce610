"""A stored fact that takes corrections: batches of feed rows are merged into it by row id.

The fact is kept in parts of neighbouring row ids. A merge reads and writes
only the parts that its batch touches, into a folder of its own, and then
commits: one small file says for every part which folder holds it now. Readers
follow the last commit, so a merge that fails or runs twice harms nothing.

Beside the rows, each part keeps when every row's earlier versions arrived, as
rows without values. That tells a version delivered again from a new one,
however many there are.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Row ids of one part.
PART_ROWS = 1_000_000
_COMMITS = "number long, batch string, part long, folder string"
#: A part is merged in so many pieces, each in one task.
_PIECES = 8


def _commits(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(_COMMITS).parquet(f"{root}/commits")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _COMMITS)


def merged_batches(spark: SparkSession, root: str) -> set[str]:
    """The names of the batches that the fact holds."""
    return {row.batch for row in _commits(spark, root).select("batch").distinct().collect()}


def _stored(spark: SparkSession, places: dict[int, str], schema) -> DataFrame:
    """The parts in ``places``: the columns of ``schema``, n_versions, and whether the row is the newest version."""
    fields = ", ".join([*(f"{field.name} {field.dataType.simpleString()}" for field in schema.fields), "n_versions long, newest boolean"])
    paths = [f"{folder}/part={part}" for part, folder in places.items()]
    return spark.read.schema(fields).parquet(*paths) if paths else spark.createDataFrame([], fields)


def merge_batch(batch: DataFrame, root: str, name: str, part_rows: int = PART_ROWS) -> None:
    """Merges clean feed rows into the fact at ``root``; a batch of the same name counts once.

    A row takes all its values from the version that arrived last; of versions
    that arrived together the greatest counts, column by column.
    """
    spark = batch.sparkSession
    commits = _commits(spark, root)
    last = commits.agg(F.max("number")).first()[0] or 0
    if name in merged_batches(spark, root):
        return
    # One row for each part of the fact.
    places = {row.part: row.folder for row in commits.where(F.col("number") == last).collect()}
    part = F.floor(F.col("source_row_id") / part_rows).cast("long")
    touched = [row.part for row in batch.select(part.alias("part")).distinct().collect()]
    old = {part: folder for part, folder in places.items() if part in set(touched)}
    values = [c for c in batch.columns if c not in ("source_row_id", "received_at")]

    rows = _stored(spark, old, batch.schema).select(*batch.columns).unionByName(batch)
    rows = rows.withColumns({"part": part, "piece": F.pmod("source_row_id", F.lit(_PIECES))}).repartition("part", "piece")
    # Rows are dealt out and sorted once; everything else follows from their order.
    row = Window.partitionBy("part", "piece", "source_row_id")
    latest = row.orderBy(*[F.desc(c) for c in ("received_at", *values)])
    rows = rows.withColumns({"place": F.row_number().over(latest), "later": F.lag("received_at").over(latest)})
    arrivals = rows.where((F.col("place") == 1) | ~F.col("received_at").eqNullSafe(F.col("later")))
    newest = F.col("place") == 1
    merged = arrivals.withColumn("n_versions", F.count("*").over(row)).select(
        "source_row_id", "received_at", *[F.when(newest, F.col(c)).alias(c) for c in (*values, "n_versions")], newest.alias("newest"), "part"
    )

    folder = f"{root}/merge-{uuid.uuid4().hex[:12]}"
    merged.write.partitionBy("part").parquet(folder)
    places |= dict.fromkeys(touched, folder)
    commit = [(last + 1, name, part, folder) for part, folder in places.items()] or [(last + 1, name, None, None)]
    spark.createDataFrame(commit, _COMMITS).coalesce(1).write.mode("append").parquet(f"{root}/commits")


def read_fact(spark: SparkSession, root: str, schema) -> DataFrame:
    """The fact after its last merge: the columns of ``schema`` and n_versions, the row's distinct arrivals."""
    commits = _commits(spark, root)
    last = commits.agg(F.max("number")).first()[0]
    places = {row.part: row.folder for row in commits.where((F.col("number") == last) & F.col("part").isNotNull()).collect()}
    return _stored(spark, places, schema).where("newest").drop("newest")
