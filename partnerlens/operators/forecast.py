"""Revenue forecasting for many monthly series at once.

A series is one key (a partner type, or a partner) with its observed months in
order. Time is the position in the series, 0..n-1, so missing months close up
rather than being filled. Two methods are fitted:

* moving average: the mean of the last 3 observations, carried flat;
* linear trend: the least-squares line of revenue on position, extended.

Every series is fitted at every cut-off in one pass: running sums over a
window partitioned by the series key give the least-squares line for the
first c observations, ``lag`` gives the last three and ``lead`` the next three.
The forecast uses the cut-off at the end of the series, the backtest the
cut-off three from the end, and the rolling-origin backtest all of them. The
running sums of money are exact decimals and the line is solved from them
with one division, so results do not depend on partitioning or row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partnerlens.functions.numeric import round_half_even
from partnerlens.operators.health import monthly_partner_revenue
from partnerlens.schemas import (
    INSUFFICIENT_HISTORY,
    LINEAR_REGRESSION,
    MONEY_SUM,
    MOVING_AVERAGE,
)

WINDOW = 3
HORIZON = 3
HOLDOUT = 3
MIN_FORECAST_MONTHS = 4


def type_revenue_series(fact: DataFrame, partner_dim: DataFrame) -> DataFrame:
    """partner_type, month, monthly_revenue for partners in the dimension.

    Partner months are summed before the dimension join, so the join sees
    one row per partner and month; NULL types are left out.
    """
    return (
        monthly_partner_revenue(fact)
        .join(partner_dim.select("partner_id", "partner_type"), "partner_id", "inner")
        .filter(F.col("partner_type").isNotNull())
        .groupBy("partner_type", "month")
        .agg(F.sum("monthly_revenue").cast(MONEY_SUM).alias("monthly_revenue"))
    )


def partner_revenue_series(fact: DataFrame) -> DataFrame:
    """partner_id, month, monthly_revenue for every partner of the fact."""
    return monthly_partner_revenue(fact)


def number_series(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds position (0-based, by month) and n_months to each series row."""
    by_key = Window.partitionBy(*keys)
    ordered = by_key.orderBy("month")
    return series.withColumns(
        {
            "position": (F.row_number().over(ordered) - 1).cast("int"),
            "n_months": F.count(F.lit(1)).over(by_key).cast("int"),
        }
    )


def _line_at(c: F.Column, step: int) -> F.Column:
    """Trend forecast ``step`` months after a cut-off of c observations."""
    return F.col("intercept") + F.col("slope") * (c - 1 + step)


def series_fits(numbered: DataFrame, keys: Sequence[str], window: int = WINDOW, ahead: int = HOLDOUT) -> DataFrame:
    """Both methods fitted at every cut-off of every series.

    One row per series row: cut-off c = position + 1 observations, the fitted
    slope and intercept, the moving-average sum and count over the last
    ``window`` observations, the next ``ahead`` observed values (NULL past
    the end) and both methods' mean absolute errors over them.
    """
    w = Window.partitionBy(*keys).orderBy("position")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    tail = w.rowsBetween(-(window - 1), 0)
    y = F.col("monthly_revenue")
    c = F.col("position") + 1
    fitted = numbered.withColumns(
        {
            "cutoff": c.cast("int"),
            "sum_y": F.sum(y).over(upto),
            "sum_xy": F.sum(y * F.col("position")).over(upto),
            "ma_sum": F.sum(y).over(tail),
            "ma_n": F.count(y).over(tail),
            **{f"next_{h}": F.lead(y, h).over(w) for h in range(1, ahead + 1)},
        }
    )
    # Positions 0..c-1: sum of x and of x squared in closed form.
    sx = F.expr("CAST(cutoff AS DECIMAL(20,0)) * (cutoff - 1) / 2")
    sxx = F.expr("CAST(cutoff AS DECIMAL(30,0)) * (cutoff - 1) * (2 * cutoff - 1) / 6")
    cd = F.col("cutoff").cast("decimal(20,0)")
    numerator = cd * F.col("sum_xy") - sx * F.col("sum_y")
    denominator = cd * sxx - sx * sx
    slope = F.when(F.col("cutoff") >= 2, numerator.cast("double") / denominator.cast("double")).otherwise(
        F.lit(0.0)
    )
    fitted = fitted.withColumn("slope", slope)
    fitted = fitted.withColumn(
        "intercept", (F.col("sum_y").cast("double") - F.col("slope") * sx.cast("double")) / F.col("cutoff")
    )
    ma = F.col("ma_sum").cast("double") / F.col("ma_n")
    ma_errors = [F.abs(F.col(f"next_{h}").cast("double") - ma) for h in range(1, ahead + 1)]
    lr_errors = [F.abs(F.col(f"next_{h}").cast("double") - _line_at(F.col("cutoff"), h)) for h in range(1, ahead + 1)]
    return fitted.withColumns(
        {
            "moving_avg_error": _mean_of(ma_errors),
            "linear_regression_error": _mean_of(lr_errors),
        }
    )


def _mean_of(terms: list[F.Column]) -> F.Column:
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total / len(terms)


def _forecast_rows(fits: DataFrame, keys: Sequence[str], horizon: int) -> DataFrame:
    """The fit at the end of each series, one row per step ahead."""
    last = fits.filter(F.col("position") == F.col("n_months") - 1)
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    exact_ma = round_half_even(F.col("ma_sum") / F.col("ma_n"), 2).cast("double")
    return last.select(*keys, "month", "n_months", "slope", "intercept", exact_ma.alias("ma"), steps).select(
        *keys,
        "n_months",
        F.col("step").cast("int").alias("step"),
        F.add_months("month", F.col("step")).alias("forecast_month"),
        F.col("ma").alias("moving_avg_forecast"),
        round_half_even(F.col("intercept") + F.col("slope") * (F.col("n_months") - 1 + F.col("step")), 2).alias(
            "linear_regression_forecast"
        ),
        round_half_even(F.col("slope"), 2).alias("monthly_trend_slope"),
    )


# Errors this close are equal: money has two decimals, and the rest comes from floating-point sums.
ROUNDING_NOISE = 1e-6


def moving_average_forecast(
    series: DataFrame, keys: Sequence[str], horizon: int = HORIZON, window: int = WINDOW
) -> DataFrame:
    """Flat mean of the last ``window`` observations (all, if fewer), for every series."""
    fits = series_fits(number_series(series, keys), keys, window=window)
    return _forecast_rows(fits, keys, horizon).select(
        *keys, "step", "forecast_month", F.col("moving_avg_forecast").alias("forecast")
    )


def linear_trend_forecast(series: DataFrame, keys: Sequence[str], horizon: int = HORIZON) -> DataFrame:
    """Least-squares line on position, extended; a one-month series is flat."""
    fits = series_fits(number_series(series, keys), keys)
    return _forecast_rows(fits, keys, horizon).select(
        *keys,
        "step",
        "forecast_month",
        F.col("linear_regression_forecast").alias("forecast"),
        F.col("monthly_trend_slope").alias("slope"),
    )


def revenue_forecast(
    series: DataFrame, keys: Sequence[str], horizon: int = HORIZON, min_months: int = MIN_FORECAST_MONTHS
) -> DataFrame:
    """Both forecasts for series with at least ``min_months`` observations."""
    fits = series_fits(number_series(series, keys), keys)
    return (
        _forecast_rows(fits, keys, horizon)
        .filter(F.col("n_months") >= min_months)
        .select(*keys, "forecast_month", "moving_avg_forecast", "linear_regression_forecast", "monthly_trend_slope")
    )


def _holdout_fits(series: DataFrame, keys: Sequence[str], window: int, holdout: int) -> DataFrame:
    fits = series_fits(number_series(series, keys), keys, window=window, ahead=holdout)
    return fits.filter(F.col("cutoff") == F.col("n_months") - holdout)


def backtest_mae(
    series: DataFrame, keys: Sequence[str], window: int = WINDOW, holdout: int = HOLDOUT
) -> DataFrame:
    """Mean absolute error of each method on the last ``holdout`` months, per series.

    Only series with holdout + window + 1 observations are backtested.
    """
    fits = _holdout_fits(series, keys, window, holdout).filter(F.col("n_months") >= holdout + window + 1)
    methods = F.explode(
        F.array(
            F.struct(F.lit(MOVING_AVERAGE).alias("method"), F.col("moving_avg_error").alias("mae")),
            F.struct(F.lit(LINEAR_REGRESSION).alias("method"), F.col("linear_regression_error").alias("mae")),
        )
    ).alias("m")
    return fits.select(*keys, methods).select(*keys, "m.method", round_half_even(F.col("m.mae"), 2).alias("mae"))


def backtest_report(
    series: DataFrame,
    keys: Sequence[str],
    window: int = WINDOW,
    holdout: int = HOLDOUT,
    min_months: int = MIN_FORECAST_MONTHS,
) -> DataFrame:
    """Both backtest errors per series and the better method.

    The moving average wins only with a strictly smaller error; a tie goes to
    the trend. Series too short to backtest get NULL errors and a label.
    """
    numbered = number_series(series, keys)
    lengths = numbered.filter(F.col("position") == 0).select(*keys, "n_months").filter(
        F.col("n_months") >= min_months
    )
    enough = holdout + window + 1
    fits = (
        series_fits(numbered, keys, window=window, ahead=holdout)
        .filter((F.col("cutoff") == F.col("n_months") - holdout) & (F.col("n_months") >= enough))
        .select(*keys, "moving_avg_error", "linear_regression_error")
    )
    ma, lr = F.col("moving_avg_error"), F.col("linear_regression_error")
    better = (
        F.when(F.col("n_months") < enough, F.lit(INSUFFICIENT_HISTORY))
        .when(lr - ma > ROUNDING_NOISE, F.lit(MOVING_AVERAGE))
        .otherwise(F.lit(LINEAR_REGRESSION))
    )
    return lengths.join(fits, list(keys), "left").select(
        *keys,
        F.col("n_months").cast("bigint").alias("n_months_history"),
        round_half_even(ma, 2).alias("moving_avg_mae"),
        round_half_even(lr, 2).alias("linear_regression_mae"),
        better.alias("better_method"),
    )


def rolling_origin_backtest(
    series: DataFrame,
    keys: Sequence[str],
    window: int = WINDOW,
    holdout: int = HOLDOUT,
    min_train: int = MIN_FORECAST_MONTHS,
) -> DataFrame:
    """Backtest errors at every cut-off with at least ``min_train`` months behind it
    and ``holdout`` months after it."""
    fits = series_fits(number_series(series, keys), keys, window=window, ahead=holdout)
    return fits.filter(
        (F.col("cutoff") >= min_train) & (F.col("cutoff") <= F.col("n_months") - holdout)
    ).select(
        *keys,
        F.col("cutoff").alias("train_months"),
        F.col("month").alias("cutoff_month"),
        round_half_even(F.col("moving_avg_error"), 2).alias("moving_avg_mae"),
        round_half_even(F.col("linear_regression_error"), 2).alias("linear_regression_mae"),
    )


def top_series(series: DataFrame, key: str) -> DataFrame:
    """The history of the series with the most total revenue (ties: smallest key)."""
    totals = series.groupBy(key).agg(F.sum("monthly_revenue").alias("total"))
    top = totals.orderBy(F.col("total").desc(), F.col(key).asc()).limit(1).select(key)
    return series.join(top, key, "left_semi").select(key, "month", "monthly_revenue").orderBy("month")


def forecast_chart_data(series: DataFrame, key: str, horizon: int = HORIZON) -> DataFrame:
    """The top series' actual months and both forecasts, in long form."""
    top = top_series(series, key)
    actual = top.select(
        key,
        F.lit("actual").alias("series"),
        "month",
        round_half_even(F.col("monthly_revenue"), 2).cast("double").alias("value"),
    )
    forecasts = _forecast_rows(series_fits(number_series(top, [key]), [key]), [key], horizon)
    ahead = forecasts.select(
        key,
        F.explode(
            F.array(
                F.struct(F.lit(MOVING_AVERAGE).alias("series"), F.col("moving_avg_forecast").alias("value")),
                F.struct(F.lit(LINEAR_REGRESSION).alias("series"), F.col("linear_regression_forecast").alias("value")),
            )
        ).alias("f"),
        F.col("forecast_month").alias("month"),
    ).select(key, "f.series", "month", "f.value")
    return actual.unionByName(ahead)


def recommended_forecast(forecast: DataFrame, report: DataFrame, key: str) -> DataFrame:
    """Each forecast month with the value of the method that won the series' backtest."""
    use_trend = F.col("better_method") == LINEAR_REGRESSION
    return forecast.join(report.select(key, "better_method"), key, "left").select(
        key,
        "forecast_month",
        F.when(use_trend, F.lit(LINEAR_REGRESSION)).otherwise(F.lit(MOVING_AVERAGE)).alias("method"),
        F.when(use_trend, F.col("linear_regression_forecast")).otherwise(F.col("moving_avg_forecast")).alias(
            "forecast"
        ),
    )
