"""Forecasts and backtests against reference SQL and hand-worked series."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from partnerlens.operators import forecast as FC
from partnerlens.operators import forecast_sql as sql
from partnerlens.plans import forecasting
from tests.oracle import assert_same_rows

CASES = [
    (forecasting.type_monthly_series, sql.TYPE_MONTHLY_SERIES_SQL),
    (forecasting.moving_average_forecast, sql.MOVING_AVERAGE_FORECAST_SQL),
    (forecasting.linear_trend_forecast, sql.LINEAR_TREND_FORECAST_SQL),
    (forecasting.revenue_forecast, sql.REVENUE_FORECAST_SQL),
    (forecasting.backtest_mae, sql.BACKTEST_MAE_SQL),
    (forecasting.backtest_report, sql.BACKTEST_REPORT_SQL),
    (forecasting.rolling_origin_backtest, sql.ROLLING_ORIGIN_BACKTEST_SQL),
    (forecasting.top_series, sql.TOP_SERIES_SQL),
    (forecasting.forecast_chart_data, sql.FORECAST_CHART_DATA_SQL),
    (forecasting.recommended_forecast, sql.RECOMMENDED_FORECAST_SQL),
    (forecasting.partner_revenue_forecast, sql.PARTNER_REVENUE_FORECAST_SQL),
    (forecasting.partner_backtest_report, sql.PARTNER_BACKTEST_REPORT_SQL),
]


@pytest.mark.parametrize("query,ref", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, query, ref):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(query(spark, data_dir), data_dir, ref)


def _series(spark, named):
    rows = []
    for key, points in named.items():
        for month, value in points:
            rows.append((key, month, Decimal(value).quantize(Decimal("0.01"))))
    return spark.createDataFrame(rows, "k string, month date, monthly_revenue decimal(22,2)")


def _months(values, start=dt.date(2025, 1, 1)):
    out = []
    for i, v in enumerate(values):
        y, m = divmod(start.month - 1 + i, 12)
        out.append((dt.date(start.year + y, m + 1, 1), v))
    return out


@pytest.fixture
def worked(spark):
    return _series(
        spark,
        {
            "rising": _months([10, 20, 30, 40, 50, 60, 70]),
            "step": _months([0, 10, 10, 10, 10, 10, 10]),
            "flat": _months([5] * 7),
            "short": _months([40, 30, 20, 10]),
            "gappy": [
                (dt.date(2025, 1, 1), 10),
                (dt.date(2025, 2, 1), 20),
                (dt.date(2025, 5, 1), 30),
                (dt.date(2025, 6, 1), 40),
            ],
            "tiny": _months([1, 2, 3]),
        },
    )


def test_forecasts_of_worked_series(worked):
    rows = {(r.k, r.forecast_month): r for r in FC.revenue_forecast(worked, ["k"]).collect()}
    assert {k for k, _ in rows} == {"rising", "step", "flat", "short", "gappy"}
    rising = [rows[("rising", dt.date(2025, m, 1))] for m in (8, 9, 10)]
    assert [r.moving_avg_forecast for r in rising] == [60.0, 60.0, 60.0]
    assert [r.linear_regression_forecast for r in rising] == [80.0, 90.0, 100.0]
    assert rising[0].monthly_trend_slope == 10.0
    step = [rows[("step", dt.date(2025, m, 1))] for m in (8, 9, 10)]
    assert [r.linear_regression_forecast for r in step] == [12.86, 13.93, 15.0]
    assert step[0].monthly_trend_slope == 1.07
    short = [rows[("short", dt.date(2025, m, 1))] for m in (5, 6, 7)]
    assert [r.linear_regression_forecast for r in short] == [0.0, -10.0, -20.0]
    assert short[0].moving_avg_forecast == 20.0
    gappy = [rows[("gappy", dt.date(2025, m, 1))] for m in (7, 8, 9)]
    assert [r.linear_regression_forecast for r in gappy] == [50.0, 60.0, 70.0]
    assert gappy[0].moving_avg_forecast == 30.0


def test_backtest_of_worked_series(worked):
    report = {r.k: r for r in FC.backtest_report(worked, ["k"]).collect()}
    assert set(report) == {"rising", "step", "flat", "short", "gappy"}
    assert (report["rising"].moving_avg_mae, report["rising"].linear_regression_mae) == (30.0, 0.0)
    assert report["rising"].better_method == "linear_regression"
    assert (report["step"].moving_avg_mae, report["step"].linear_regression_mae) == (0.0, 8.0)
    assert report["step"].better_method == "moving_average"
    assert report["flat"].better_method == "linear_regression"
    for k in ("short", "gappy"):
        assert report[k].moving_avg_mae is None and report[k].linear_regression_mae is None
        assert report[k].better_method == "insufficient history to backtest"


def test_one_month_series_is_flat(spark):
    one = _series(spark, {"solo": [(dt.date(2025, 3, 1), 42)]})
    rows = FC.linear_trend_forecast(one, ["k"]).collect()
    assert [(r.step, r.forecast, r.slope) for r in sorted(rows, key=lambda r: r.step)] == [
        (1, 42.0, 0.0),
        (2, 42.0, 0.0),
        (3, 42.0, 0.0),
    ]


def test_rolling_origin_matches_single_backtest_at_last_cutoff(worked):
    rolling = {(r.k, r.train_months): r for r in FC.rolling_origin_backtest(worked, ["k"]).collect()}
    single = {r.k: r for r in FC.backtest_report(worked, ["k"]).collect()}
    assert set(rolling) == {("rising", 4), ("step", 4), ("flat", 4)}
    for k in ("rising", "step", "flat"):
        assert rolling[(k, 4)].moving_avg_mae == single[k].moving_avg_mae
        assert rolling[(k, 4)].linear_regression_mae == single[k].linear_regression_mae


def _one_type(spark, amounts):
    rows = [("a", dt.date(2025 + i // 12, i % 12 + 1, 1), Decimal(x)) for i, x in enumerate(amounts)]
    return spark.createDataFrame(rows, "partner_type string, month date, monthly_revenue decimal(38,2)")


def test_equal_errors_go_to_the_trend(spark):
    report = FC.backtest_report(_one_type(spark, ["0.11"] * 8), ["partner_type"]).first()
    assert report.better_method == "linear_regression"


def test_window_sets_the_months_averaged(spark):
    series = _one_type(spark, ["10.00", "20.00", "30.00", "40.00", "50.00", "60.00", "70.00", "80.00"])
    flat = FC.moving_average_forecast(series, ["partner_type"], window=2).first()
    assert flat.forecast == Decimal("75.00")
    errors = {r.method: r.mae for r in FC.backtest_mae(series, ["partner_type"], window=2).collect()}
    assert errors["moving_average"] == Decimal("25.00")
