"""Partner health: is each partner's average monthly revenue falling or growing?

The program's observed month range is split at one global midpoint. Each
partner's average monthly revenue before and after it is compared, and the
partner is labelled At Risk (down more than 10%), Growing (up more than 10%)
or Stagnant.

Plan shape: the fact is aggregated to one row per partner and month first
(partial aggregation on the map side keeps a hot partner cheap), the global
bounds are a one-row aggregate broadcast to every task, and only the
per-partner result meets the partner dimension.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partnerlens.functions.numeric import mean_half_up, ratio_half_up
from partnerlens.schemas import AT_RISK, GROWING, MONEY_SUM, STAGNANT

DAY_MIDPOINT = "day"
MONTH_MIDPOINT = "month"


def monthly_partner_revenue(fact: DataFrame) -> DataFrame:
    """partner_id, month (first day) and the exact revenue sum, for observed months only."""
    return fact.groupBy("partner_id", F.trunc("click_date", "month").alias("month")).agg(
        F.sum("revenue").cast(MONEY_SUM).alias("monthly_revenue")
    )


def monthly_revenue_by_partner(fact: DataFrame, partner_dim: DataFrame) -> DataFrame:
    """Monthly revenue per partner labelled with the partner's name and type.

    Partners missing from the dimension are dropped by the inner join.
    """
    return monthly_partner_revenue(fact).join(partner_dim, "partner_id", "inner").select(
        "partner_id", "partner_name", "partner_type", "month", "monthly_revenue"
    )


def _first_half_flag(mode: str) -> F.Column:
    if mode == DAY_MIDPOINT:
        # A month on the midpoint belongs to the second half.
        return 2 * F.datediff("month", "lo") < F.datediff("hi", "lo")
    if mode == MONTH_MIDPOINT:
        span = F.months_between("hi", "lo").cast("int")
        return F.col("month") < F.add_months("lo", F.floor(span / 2).cast("int"))
    raise ValueError(f"unknown midpoint mode: {mode!r}")


def half_period_sums(monthly: DataFrame, mode: str = DAY_MIDPOINT) -> DataFrame:
    """Per partner: revenue sum and month count on either side of the midpoint.

    Returns partner_id, first_sum, first_months, second_sum, second_months.
    The exact sums and counts let thresholds be tested without rounding.
    """
    bounds = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    flagged = monthly.crossJoin(F.broadcast(bounds)).withColumn("is_first", _first_half_flag(mode))
    first = F.col("is_first")
    return flagged.groupBy("partner_id").agg(
        F.sum(F.when(first, F.col("monthly_revenue"))).alias("first_sum"),
        F.count(F.when(first, F.lit(1))).alias("first_months"),
        F.sum(F.when(~first, F.col("monthly_revenue"))).alias("second_sum"),
        F.count(F.when(~first, F.lit(1))).alias("second_months"),
    )


def half_period_averages(fact: DataFrame, mode: str = DAY_MIDPOINT) -> DataFrame:
    """partner_id with the average monthly revenue in each half, rounded half up.

    Every partner of the fact is listed, orphans included; a half without
    months is NULL.
    """
    sums = half_period_sums(monthly_partner_revenue(fact), mode)
    return sums.select(
        "partner_id",
        mean_half_up("first_sum", "first_months").alias("first_half_avg"),
        mean_half_up("second_sum", "second_months").alias("second_half_avg"),
    )


def classified(sums: DataFrame, at_risk_below: float, growing_above: float, *keep: str) -> DataFrame:
    """Averages, change and health segment of partners from their halves' sums; ``keep`` names further columns to keep."""
    # Unrounded comparison: second/n2 < r * first/n1  <=>  second*n1 < r*first*n2,
    # with r as an exact ratio of integers so that nothing is rounded.
    n1 = "CAST(first_months AS DECIMAL(20,0))"
    n2 = "CAST(second_months AS DECIMAL(20,0))"
    lhs = F.expr(f"second_sum * {n1}")
    rhs = F.expr(f"first_sum * {n2}")
    low = F.lit(at_risk_below).cast("decimal(10,4)")
    high = F.lit(growing_above).cast("decimal(10,4)")
    segment = (
        F.when(lhs < low * rhs, F.lit(AT_RISK))
        .when(lhs > high * rhs, F.lit(GROWING))
        .otherwise(F.lit(STAGNANT))
    )
    pct = ratio_half_up(f"(second_sum * {n1} - first_sum * {n2}) * 100", f"first_sum * {n2}", 1)
    return sums.select(
        "partner_id",
        *keep,
        mean_half_up("first_sum", "first_months").alias("first_half_avg_monthly_revenue"),
        mean_half_up("second_sum", "second_months").alias("second_half_avg_monthly_revenue"),
        pct.alias("pct_change"),
        segment.alias("health_segment"),
    )


def partner_health(
    fact: DataFrame,
    partner_dim: DataFrame,
    mode: str = DAY_MIDPOINT,
    at_risk_below: float = 0.9,
    growing_above: float = 1.1,
) -> DataFrame:
    """Health segment of every partner present in both the fact and the dimension.

    ``mode`` picks the midpoint: 'day' halves the day span between the first
    and last month; 'month' halves the whole-month span, which can move a
    partner between segments. Sorted by pct_change (NULLs last), then id.
    """
    sums = half_period_sums(monthly_partner_revenue(fact), mode)
    segments = classified(sums, at_risk_below, growing_above)
    return (
        segments.join(partner_dim, "partner_id", "inner")
        .select(
            "partner_id",
            "partner_name",
            "partner_type",
            "first_half_avg_monthly_revenue",
            "second_half_avg_monthly_revenue",
            "pct_change",
            "health_segment",
        )
        .orderBy(F.col("pct_change").asc_nulls_last(), F.col("partner_id").asc())
    )


def health_segment_counts(health: DataFrame) -> DataFrame:
    """Partners per segment, largest first."""
    return (
        health.groupBy("health_segment")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("health_segment").asc())
    )


def health_scorecards(health: DataFrame, types: Sequence[str] | None = None) -> DataFrame:
    """One row of dashboard tiles: total partners and the count in each segment.

    ``types`` restricts the partners to those partner types (exact match); an empty list leaves none.
    """
    kept = health if types is None else health.filter(F.col("partner_type").isin(list(types)))
    seg = F.col("health_segment")
    return kept.agg(
        F.count(F.lit(1)).alias("total_partners"),
        F.count_if(seg == AT_RISK).alias("at_risk"),
        F.count_if(seg == GROWING).alias("growing"),
        F.count_if(seg == STAGNANT).alias("stagnant"),
    )


def health_by_type(health: DataFrame) -> DataFrame:
    """Partners per partner type and segment."""
    return (
        health.groupBy("partner_type", "health_segment")
        .agg(F.count(F.lit(1)).alias("n_partners"))
        .orderBy(F.col("partner_type").asc_nulls_last(), "health_segment")
    )


def partner_revenue_totals(fact: DataFrame) -> DataFrame:
    """partner_id and the exact revenue sum over all of the partner's fact rows."""
    return fact.groupBy("partner_id").agg(F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"))


def program_revenue(fact: DataFrame) -> DataFrame:
    """One row: the revenue of the whole program, orphan partners included."""
    return fact.agg(F.sum("revenue").cast(MONEY_SUM).alias("program_revenue"))


def declining_revenue_share(health: DataFrame, fact: DataFrame) -> DataFrame:
    """Revenue and share of program revenue held by each health segment."""
    totals = partner_revenue_totals(fact)
    by_segment = (
        totals.join(health.select("partner_id", "health_segment"), "partner_id", "inner")
        .groupBy("health_segment")
        .agg(F.sum("total_revenue").cast(MONEY_SUM).alias("total_revenue"))
    )
    return (
        by_segment.crossJoin(F.broadcast(program_revenue(fact)))
        .select(
            "health_segment",
            "total_revenue",
            ratio_half_up("total_revenue * 100", "program_revenue", 1).alias("pct_of_program_revenue"),
        )
        .orderBy(F.col("total_revenue").desc(), "health_segment")
    )


def retention_priority(health: DataFrame, fact: DataFrame, n: int = 5) -> DataFrame:
    """The n At Risk partners with the most revenue, ranked from 1."""
    at_risk = health.filter(F.col("health_segment") == AT_RISK).select(
        "partner_id", "partner_name", "partner_type", "pct_change"
    )
    top = (
        at_risk.join(partner_revenue_totals(fact), "partner_id", "inner")
        .orderBy(F.col("total_revenue").desc(), F.col("partner_id").asc())
        .limit(n)
    )
    # The window runs over at most n rows, after the top-n has been taken.
    rank = F.row_number().over(Window.orderBy(F.col("total_revenue").desc(), F.col("partner_id").asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        "partner_id",
        "partner_name",
        "partner_type",
        "total_revenue",
        "pct_change",
    ).orderBy("rank")


def reconcile_results(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    tolerance: float = 0.01,
) -> DataFrame:
    """Where two versions of a result disagree, one row per key and column.

    Two NULLs agree; NULL against a value differs; numbers differ when apart
    by more than ``tolerance``; text compares exactly. A key on one side only
    gives one row with column_name '_row' and the missing side NULL.
    """
    key_list = list(keys)
    numeric = {
        f.name
        for f in left.schema.fields
        if f.name in columns and f.dataType.typeName() in ("decimal", "double", "float", "integer", "long", "short")
    }
    whole = ("decimal", "integer", "long", "short")
    exact = {c for c in numeric if all(df.schema[c].dataType.typeName() in whole for df in (left, right))}
    lhs = left.select(*key_list, *[F.col(c).alias(f"l_{c}") for c in columns], F.lit(True).alias("l_present"))
    rhs = right.select(*key_list, *[F.col(c).alias(f"r_{c}") for c in columns], F.lit(True).alias("r_present"))
    joined = lhs.join(rhs, key_list, "full_outer")
    both = F.col("l_present").isNotNull() & F.col("r_present").isNotNull()

    def differs(c: str) -> F.Column:
        lv, rv = F.col(f"l_{c}"), F.col(f"r_{c}")
        one_null = lv.isNull() != rv.isNull()
        if c in exact:
            apart = F.abs(lv - rv) > F.lit(Decimal(str(tolerance)))
        elif c in numeric:
            apart = F.abs(lv.cast("double") - rv.cast("double")) > F.lit(tolerance)
        else:
            apart = lv != rv
        return one_null | (lv.isNotNull() & rv.isNotNull() & apart)

    cells = [
        F.when(
            both & differs(c),
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"l_{c}").cast("string").alias("left_value"),
                F.col(f"r_{c}").cast("string").alias("right_value"),
            ),
        )
        for c in columns
    ]
    left_row = F.to_json(F.struct(*[F.col(f"l_{c}").alias(c) for c in columns]))
    right_row = F.to_json(F.struct(*[F.col(f"r_{c}").alias(c) for c in columns]))
    presence = F.when(
        ~both,
        F.struct(
            F.lit("_row").alias("column_name"),
            F.when(F.col("l_present").isNotNull(), left_row).alias("left_value"),
            F.when(F.col("r_present").isNotNull(), right_row).alias("right_value"),
        ),
    )
    diffs = F.array_compact(F.array(*cells, presence))
    return (
        joined.select(*key_list, F.explode(diffs).alias("d"))
        .select(*key_list, "d.column_name", "d.left_value", "d.right_value")
    )
