"""Forecasting jobs: monthly series per partner type (or per partner), both
forecasts, backtests and the chart's data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerlens.operators import forecast as FC
from partnerlens.operators import revenue_model
from partnerlens.sources.storage import shared_root
from partnerlens.sources.tables import read_table

TYPE_KEY = ["partner_type"]
PARTNER_KEY = ["partner_id"]


def type_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.type_revenue_series(
        read_table(spark, data_dir, "performance_fact"), read_table(spark, data_dir, "partner_dim")
    )


def shared_type_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type series, checkpointed once for jobs that read it several times.

    It holds one row per partner type and month, so the checkpoint is tiny,
    while each re-read of the fact would scan it again.
    """
    shared_root(spark)
    return type_series(spark, data_dir).checkpoint()


def partner_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.partner_revenue_series(read_table(spark, data_dir, "performance_fact"))


def type_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One monthly revenue series per partner type, positions numbered from 0."""
    return FC.number_series(type_series(spark, data_dir), TYPE_KEY).select(
        "partner_type", "month", "monthly_revenue", "position", "n_months"
    )


def moving_average_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month moving-average forecast per partner type."""
    return FC.moving_average_forecast(type_series(spark, data_dir), TYPE_KEY)


def linear_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month linear-trend forecast per partner type."""
    return FC.linear_trend_forecast(type_series(spark, data_dir), TYPE_KEY)


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both forecasts per partner type with at least four months of history."""
    return FC.revenue_forecast(type_series(spark, data_dir), TYPE_KEY)


def backtest_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout error of each method per partner type."""
    return FC.backtest_mae(type_series(spark, data_dir), TYPE_KEY)


def backtest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both holdout errors per partner type and the better method."""
    return FC.backtest_report(type_series(spark, data_dir), TYPE_KEY)


def top_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly history of the partner type with the most revenue."""
    return FC.top_series(shared_type_series(spark, data_dir), "partner_type")


def forecast_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actuals and both forecasts of the top partner type, in long form."""
    return FC.forecast_chart_data(shared_type_series(spark, data_dir), "partner_type")


def recommended_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partner type and month, the forecast of the backtest's winner."""
    series = shared_type_series(spark, data_dir)
    return FC.recommended_forecast(
        FC.revenue_forecast(series, TYPE_KEY), FC.backtest_report(series, TYPE_KEY), "partner_type"
    )


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout errors at every cut-off of each partner type's series."""
    return FC.rolling_origin_backtest(type_series(spark, data_dir), TYPE_KEY)


def partner_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both forecasts for every partner's own series."""
    return FC.revenue_forecast(partner_series(spark, data_dir), PARTNER_KEY)


def partner_backtest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest of both methods on every partner's own series."""
    return FC.backtest_report(partner_series(spark, data_dir), PARTNER_KEY).orderBy(F.col("partner_id"))


def partner_revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each partner's next three months, and the last three as a backtest, by one model over all partners.

    The monthly sums are checkpointed, as learning reads them several times.
    """
    shared_root(spark)
    monthly = partner_series(spark, data_dir).checkpoint()
    last_month = monthly.agg(F.max("month")).first()[0]
    listed = monthly.join(read_table(spark, data_dir, "partner_dim").select("partner_id"), "partner_id", "left_semi")
    return revenue_model.partner_revenue_model(listed, last_month)
