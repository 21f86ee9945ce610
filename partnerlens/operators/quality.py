"""Integrity checks of the star and reports on rejected rows.

Spark's Parquet tables accept no primary-key, foreign-key or CHECK
constraints, so the star's rules are enforced here, as queries, before any
published table is replaced.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerlens.schemas import PERFORMANCE_FACT_SCHEMA, REASON_SEPARATOR

# Key rules of the star: (table, column, NULL keys count as violations).
UNIQUE_RULES = (
    ("partner_dim", "partner_id", True),
    ("campaign_dim", "campaign_id", True),
    ("campaign_dim", "campaign_name", True),
    ("performance_fact", "source_row_id", False),
)

# Column rules of the star's declared schema: (table, column, rule).
COLUMN_RULES = (
    ("partner_dim", "partner_id", "not_null"),
    ("partner_dim", "partner_id", "max_length_10"),
    ("partner_dim", "partner_name", "not_null"),
    ("partner_dim", "partner_name", "max_length_100"),
    ("partner_dim", "partner_type", "max_length_50"),
    ("campaign_dim", "campaign_name", "not_null"),
    ("campaign_dim", "campaign_name", "max_length_100"),
    ("performance_fact", "click_date", "not_null"),
    ("performance_fact", "clicks", "non_negative"),
    ("performance_fact", "conversions", "non_negative"),
    ("performance_fact", "revenue", "non_negative"),
    ("performance_fact", "commission_paid", "non_negative"),
    ("performance_fact", "device_type", "max_length_20"),
    ("performance_fact", "region", "max_length_10"),
    ("performance_fact", "partner_id", "max_length_10"),
)

FOREIGN_KEYS = (
    ("partner_id", "partner_dim"),
    ("campaign_id", "campaign_dim"),
)


def _violates(column: str, rule: str) -> F.Column:
    c = F.col(column)
    if rule == "not_null":
        return c.isNull()
    if rule == "non_negative":
        return c < 0
    if rule.startswith("max_length_"):
        return F.char_length(c) > int(rule[len("max_length_") :])
    raise ValueError(f"unknown rule: {rule}")


def check_column_rules(tables: dict[str, DataFrame], rules: Sequence[tuple[str, str, str]] = COLUMN_RULES) -> DataFrame:
    """Rows breaking each column rule, one row per rule, zero counts included.

    Each table is scanned once: all of its rules are counted in one
    aggregate and then unpivoted. NULL passes non-negative and length rules.
    """
    parts = []
    for table in dict.fromkeys(t for t, _, _ in rules):
        mine = [(c, r) for t, c, r in rules if t == table]
        counts = tables[table].agg(
            *[F.count_if(_violates(c, r)).alias(f"{c}|{r}") for c, r in mine]
        )
        stacked = counts.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("column_name"),
                            F.lit(r).alias("rule"),
                            F.col(f"`{c}|{r}`").alias("n_violations"),
                        )
                        for c, r in mine
                    ]
                )
            ).alias("v")
        )
        parts.append(stacked.select(F.lit(table).alias("table_name"), "v.column_name", "v.rule", "v.n_violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _key_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))


def check_unique_keys(tables: dict[str, DataFrame], rules=UNIQUE_RULES) -> DataFrame:
    """Key values held by more than one row, and NULL keys where keys are required."""
    parts = []
    for table, column, not_null in rules:
        counts = _key_counts(tables[table], column)
        broken = (F.col("n_rows") > 1) & F.col(column).isNotNull()
        if not_null:
            broken = broken | F.col(column).isNull()
        parts.append(
            counts.filter(broken).select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col(column).cast("string").alias("key_value"),
                "n_rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_keys(tables: dict[str, DataFrame], keys=FOREIGN_KEYS) -> DataFrame:
    """Fact rows whose partner or campaign key has no dimension row; NULL keys pass.

    The orphan keys are found first, from the fact's distinct keys (a hot
    partner collapses to one row per task before the shuffle); only then
    are the fact rows holding them picked out with a semi join against that
    short key list, so the fact is never shuffled by a skewed key. Semi and
    anti joins never multiply rows, so duplicate dimension rows do not
    repeat an orphan.
    """
    fact = tables["performance_fact"]
    parts = []
    for column, dim_name in keys:
        dim_keys = tables[dim_name].select(column).filter(F.col(column).isNotNull())
        fact_keys = fact.select(column).filter(F.col(column).isNotNull()).distinct()
        orphan_keys = fact_keys.join(dim_keys, column, "left_anti")
        orphans = fact.join(orphan_keys, column, "left_semi")
        parts.append(
            orphans.select(
                "source_row_id",
                F.lit(column).alias("fk_column"),
                F.col(column).cast("string").alias("fk_value"),
            )
        )
    return parts[0].unionByName(parts[1])


def star_integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One scorecard: every column, unique and foreign-key rule with its violation count.

    Always 21 rows: the 15 column rules, 4 unique rules and 2 foreign keys.
    """
    columns = check_column_rules(tables)
    unique_parts = []
    for table, column, not_null in UNIQUE_RULES:
        counts = _key_counts(tables[table], column)
        broken = (F.col("n_rows") > 1) & F.col(column).isNotNull()
        if not_null:
            broken = broken | F.col(column).isNull()
        unique_parts.append(
            counts.agg(F.coalesce(F.sum(F.when(broken, F.col("n_rows"))), F.lit(0)).alias("n_violations")).select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit("unique").alias("rule"),
                F.col("n_violations").cast("bigint").alias("n_violations"),
            )
        )
    fk = (
        check_foreign_keys(tables)
        .groupBy("fk_column")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    fk_rules = (
        tables["performance_fact"]
        .sparkSession.createDataFrame([(c,) for c, _ in FOREIGN_KEYS], "fk_column string")
        .join(fk, "fk_column", "left")
        .select(
            F.lit("performance_fact").alias("table_name"),
            F.col("fk_column").alias("column_name"),
            F.lit("foreign_key").alias("rule"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_violations"),
        )
    )
    out = columns
    for p in unique_parts:
        out = out.unionByName(p)
    return out.unionByName(fk_rules)


class IntegrityError(RuntimeError):
    """Raised when a blocking rule of the star has violations."""


def assert_no_blocking_violations(report: DataFrame, blocking: Sequence[tuple[str, str, str]]) -> None:
    """Refuse to go on when any of the ``blocking`` (table, column, rule) has violations.

    Only the scorecard's few rows reach Spark's driver.
    """
    if not blocking:
        return
    chosen = {tuple(b) for b in blocking}
    broken = report.filter(F.col("n_violations") > 0).collect()
    failures = [r for r in broken if (r.table_name, r.column_name, r.rule) in chosen]
    if failures:
        detail = ", ".join(f"{r.table_name}.{r.column_name} {r.rule}: {r.n_violations}" for r in failures)
        raise IntegrityError(f"blocking rules violated: {detail}")


def quarantine_report(quarantine: DataFrame) -> DataFrame:
    """Rejected rows per whole reason string, largest first."""
    return (
        quarantine.groupBy("quarantine_reason")
        .agg(F.count(F.lit(1)).alias("num_rows"))
        .orderBy(F.col("num_rows").desc(), F.col("quarantine_reason").asc())
    )


def quarantine_rule_counts(quarantine: DataFrame) -> DataFrame:
    """Rejected rows per single rule; a row with several reasons counts for each."""
    single = quarantine.select(
        F.explode(F.array_distinct(F.split("quarantine_reason", REASON_SEPARATOR, -1))).alias("reason")
    )
    return (
        single.groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .orderBy(F.col("n_rows").desc(), F.col("reason").asc())
    )


def quarantine_trend(quarantine: DataFrame) -> DataFrame:
    """Rejected rows per load month and single rule, to see whether a failure grows or was fixed.

    A row with several reasons counts once for each; reruns count each time.
    """
    single = quarantine.select(
        F.trunc("quarantined_at", "month").alias("load_month"),
        F.explode(F.array_distinct(F.split("quarantine_reason", REASON_SEPARATOR, -1))).alias("reason"),
    )
    return (
        single.groupBy("load_month", "reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .orderBy("load_month", F.col("n_rows").desc(), "reason")
    )


def _repeated_rows(fact: DataFrame) -> DataFrame:
    """Fact rows that repeat another in every column but their id (NULL equals NULL), with the group's size and first id."""
    values = [f.name for f in PERFORMANCE_FACT_SCHEMA.fields if f.name != "source_row_id"]
    groups = (
        fact.groupBy(*values)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("source_row_id").alias("first_source_row_id"))
        .filter(F.col("n_rows") >= 2)
    )
    f, g = fact.alias("f"), groups.alias("g")
    same = reduce(and_, [F.col(f"f.{c}").eqNullSafe(F.col(f"g.{c}")) for c in values])
    return f.join(g, same, "inner").select("f.*", "g.n_rows", "g.first_source_row_id")


def duplicate_fact_rows(fact: DataFrame) -> DataFrame:
    """Groups of fact rows equal in every column but source_row_id (NULL equals NULL).

    Ids are collected only for rows that do repeat; a group's list holds one
    id per member.
    """
    values = [f.name for f in PERFORMANCE_FACT_SCHEMA.fields if f.name != "source_row_id"]
    ids = F.sort_array(F.collect_list("source_row_id")).alias("source_row_ids")
    groups = _repeated_rows(fact).groupBy("first_source_row_id", *values, "n_rows").agg(ids)
    return groups.select("first_source_row_id", *values, "n_rows", "source_row_ids")


def duplicate_fact_members(fact: DataFrame) -> DataFrame:
    """One row per fact row that repeats another in every column but its id.

    The bounded form of :func:`duplicate_fact_rows`: no group's ids are ever
    collected into one row, however many copies a group holds.
    """
    return _repeated_rows(fact).select("first_source_row_id", "source_row_id", "n_rows")


def commission_over_revenue(fact: DataFrame) -> DataFrame:
    """Fact rows that paid more commission than their revenue, with the excess."""
    return fact.filter(F.col("commission_paid") > F.col("revenue")).select(
        "source_row_id",
        "partner_id",
        "click_date",
        "revenue",
        "commission_paid",
        (F.col("commission_paid") - F.col("revenue")).cast("decimal(13,2)").alias("excess"),
    )
