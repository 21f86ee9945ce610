"""Forecasts of each partner's revenue from one model that all partners' histories train.

A single partner has too few months to learn from, so the model learns what
usually becomes of a partner with a given recent past: by how much revenue one
to three months later differs from the partner's usual level, and how that
depends on the month of the year. Revenue is compared on a scale that is
logarithmic for large amounts and passes through zero, so that small and large
partners count alike and refunds need no special case. Single months far out of
line count little: levels leave out the highest and lowest months, and changes
have a limit.

Each observed month is an example for every step ahead, described only by
months at least that many steps earlier. The fact is read once, into one row
per partner and month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partnerlens.schemas import MONEY_SUM

STEPS = 3
#: The usual level is that of so many last observed months; the model compares it with that of these other spans.
LEVEL_MONTHS, OTHER_SPANS = 5, (1, 3, 8, 12)
#: Differences between levels, and changes to learn from, count up to these limits.
MOST_DIFFERENCE, MOST_CHANGE = 0.4, 1.0
#: Pulls the forecast towards the usual level where the histories say little.
SHRINKAGE = 0.001
FEATURES = [*(f"span_{months}" for months in OTHER_SPANS), *(f"month_{month}" for month in range(1, 13))]


def _limited(value: Column, most: float) -> Column:
    return F.greatest(F.least(value, F.lit(most)), F.lit(-most))


def _level(months: int) -> Column:
    """The mean of the partner's last observed months without the highest and lowest quarter of them."""
    ordered = Window.partitionBy("partner_id").orderBy("month")
    values = F.sort_array(F.collect_list(F.col("monthly_revenue").cast("double")).over(ordered.rowsBetween(1 - months, 0)))
    cut = F.floor(F.size(values) / 4).cast("int")
    middle = F.slice(values, cut + 1, F.size(values) - 2 * cut)
    return F.asinh(F.aggregate(middle, F.lit(0.0), lambda total, value: total + value) / F.size(middle))


def _with_past(monthly: DataFrame) -> DataFrame:
    """Adds ``known``: what is known of the partner once the row's month is over."""
    level = _level(LEVEL_MONTHS)
    spans = [_limited(_level(months) - level, MOST_DIFFERENCE).alias(f"span_{months}") for months in OTHER_SPANS]
    return monthly.select("partner_id", "month", "monthly_revenue", F.struct(level.alias("level"), *spans).alias("known"))


def _months(month: Column) -> list[Column]:
    """One feature for each month of the year, 1 in that month."""
    return [(F.month(month) == number).cast("double").alias(f"month_{number}") for number in range(1, 13)]


def _examples(past: DataFrame) -> DataFrame:
    """One row per observed month and step with an earlier past: the change of revenue and the features."""
    numbered = past.withColumn("number", F.year("month") * 12 + F.month("month"))
    ordered = Window.partitionBy("partner_id").orderBy("number")
    pasts = F.array(*(F.last("known").over(ordered.rangeBetween(Window.unboundedPreceding, -step)) for step in range(1, STEPS + 1)))
    rows = numbered.select("month", "monthly_revenue", pasts.alias("pasts")).select("month", "monthly_revenue", F.explode("pasts").alias("known"))
    change = _limited(F.asinh(F.col("monthly_revenue").cast("double")) - F.col("known.level"), MOST_CHANGE)
    return rows.where("known IS NOT NULL").select("month", "known.*", *_months(F.col("month")), change.alias("change"))


def _learned_change(examples: DataFrame) -> Column:
    """The expected change as an expression over FEATURES; none if there is nothing to learn from."""
    if examples.isEmpty():
        return F.lit(0.0)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(examples)
    model = LinearRegression(labelCol="change", regParam=SHRINKAGE, standardization=False, solver="normal").fit(vectors)
    change = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients, strict=True):
        change += F.col(name) * float(weight)
    return change


def partner_revenue_model(monthly: DataFrame, last_month: dt.date) -> DataFrame:
    """Forecasts for the three months that end with ``last_month`` and for the three after it.

    ``monthly`` has one row per partner and observed month and is read several
    times. Returns partner_id, month, period ('backtest' or 'future'),
    actual_revenue (NULL where the partner has none) and forecast, for each
    partner with revenue before the period. A period's model and forecasts use
    only months before it.
    """
    past = _with_past(monthly.where("month IS NOT NULL AND monthly_revenue IS NOT NULL"))
    examples = _examples(past)
    found = []
    for period, first in (("backtest", 1 - STEPS), ("future", 1)):
        start = F.add_months(F.lit(last_month), first)
        change = _learned_change(examples.where(F.col("month") < start))
        known = past.where(F.col("month") < start).groupBy("partner_id").agg(F.max_by("known", "month").alias("known"))
        months = F.explode(F.array(*(F.add_months(start, step) for step in range(STEPS)))).alias("month")
        rows = known.select("partner_id", "known.*", months).select("*", *_months(F.col("month")))
        found.append(rows.select("partner_id", "month", F.lit(period).alias("period"), F.sinh(F.col("level") + change).alias("forecast")))
    actual = monthly.select("partner_id", "month", F.col("monthly_revenue").cast(MONEY_SUM).alias("actual_revenue"))
    return found[0].unionByName(found[1]).join(actual, ["partner_id", "month"], "left").select("partner_id", "month", "period", "actual_revenue", "forecast")
