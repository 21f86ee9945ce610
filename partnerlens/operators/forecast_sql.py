"""DuckDB reference queries for the forecasting operators.

They fit the same two methods with the same arithmetic: exact decimal
running sums, one division for the slope, doubles from there on.
"""

from __future__ import annotations

from partnerlens.operators.sql_text import month_of

_TYPE_SERIES = f"""
series AS (
    SELECT p.partner_type AS k, m.month, CAST(SUM(m.y) AS DECIMAL(22,2)) AS y
    FROM (SELECT partner_id, {month_of('click_date')} AS month, SUM(revenue) AS y
          FROM performance_fact GROUP BY 1, 2) m
    JOIN partner_dim p ON p.partner_id = m.partner_id
    WHERE p.partner_type IS NOT NULL
    GROUP BY 1, 2
)"""

_PARTNER_SERIES = f"""
series AS (
    SELECT partner_id AS k, {month_of('click_date')} AS month, CAST(SUM(revenue) AS DECIMAL(22,2)) AS y
    FROM performance_fact GROUP BY 1, 2
)"""

_W = "PARTITION BY k ORDER BY position"


def _fits(series_cte: str) -> str:
    return f"""
WITH {series_cte}, numbered AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY k ORDER BY month) - 1 AS INTEGER) AS position,
        CAST(COUNT(*) OVER (PARTITION BY k) AS INTEGER) AS n_months
    FROM series
), running AS (
    SELECT *, position + 1 AS cutoff,
        SUM(y) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sum_y,
        SUM(y * position) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sum_xy,
        SUM(y) OVER ({_W} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ma_sum,
        COUNT(y) OVER ({_W} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ma_n,
        lead(y, 1) OVER ({_W}) AS next_1, lead(y, 2) OVER ({_W}) AS next_2, lead(y, 3) OVER ({_W}) AS next_3
    FROM numbered
), sums AS (
    SELECT *, CAST(cutoff AS HUGEINT) * (cutoff - 1) // 2 AS sx,
        CAST(cutoff AS HUGEINT) * (cutoff - 1) * (2 * cutoff - 1) // 6 AS sxx
    FROM running
), sloped AS (
    SELECT *, CASE WHEN cutoff >= 2
        THEN CAST(cutoff * sum_xy - sx * sum_y AS DOUBLE) / CAST(cutoff * sxx - sx * sx AS DOUBLE)
        ELSE 0.0 END AS slope
    FROM sums
), fits AS (
    SELECT *, (CAST(sum_y AS DOUBLE) - slope * CAST(sx AS DOUBLE)) / cutoff AS intercept,
        CAST(ma_sum AS DOUBLE) / ma_n AS ma
    FROM sloped
), errors AS (
    SELECT *,
        (abs(CAST(next_1 AS DOUBLE) - ma) + abs(CAST(next_2 AS DOUBLE) - ma) + abs(CAST(next_3 AS DOUBLE) - ma)) / 3
            AS ma_err,
        (abs(CAST(next_1 AS DOUBLE) - (intercept + slope * (cutoff - 1 + 1)))
         + abs(CAST(next_2 AS DOUBLE) - (intercept + slope * (cutoff - 1 + 2)))
         + abs(CAST(next_3 AS DOUBLE) - (intercept + slope * (cutoff - 1 + 3)))) / 3 AS lr_err,
        CAST(ma_sum * 100 AS HUGEINT) AS ma_cents
    FROM fits
), forecasts AS (
    SELECT k, n_months, step, CAST(month + to_months(step) AS DATE) AS forecast_month,
        -- exact half-even mean of the last observations, in cents
        (CASE WHEN ma_cents < 0 THEN -1 ELSE 1 END)
          * (abs(ma_cents) // ma_n + CASE WHEN 2 * (abs(ma_cents) % ma_n) > ma_n
                 OR (2 * (abs(ma_cents) % ma_n) = ma_n AND (abs(ma_cents) // ma_n) % 2 = 1) THEN 1 ELSE 0 END)
          / 100.0 AS moving_avg_forecast,
        round_even(intercept + slope * (n_months - 1 + step), 2) AS linear_regression_forecast,
        round_even(slope, 2) AS monthly_trend_slope
    FROM errors, range(1, 4) t(step)
    WHERE position = n_months - 1
)"""


def _report(series_cte: str, key: str) -> str:
    return (
        _fits(series_cte)
        + f"""
SELECT k AS {key}, CAST(n_months AS BIGINT) AS n_months_history,
    CASE WHEN n_months >= 7 THEN round_even(ma_err, 2) END AS moving_avg_mae,
    CASE WHEN n_months >= 7 THEN round_even(lr_err, 2) END AS linear_regression_mae,
    CASE WHEN n_months < 7 THEN 'insufficient history to backtest'
         WHEN ma_err < lr_err THEN 'moving_average' ELSE 'linear_regression' END AS better_method
FROM errors
WHERE n_months >= 4 AND position = (CASE WHEN n_months >= 7 THEN n_months - 4 ELSE 0 END)"""
    )


def _forecast(series_cte: str, key: str) -> str:
    return (
        _fits(series_cte)
        + f"""
SELECT k AS {key}, forecast_month, moving_avg_forecast, linear_regression_forecast, monthly_trend_slope
FROM forecasts WHERE n_months >= 4"""
    )


TYPE_MONTHLY_SERIES_SQL = (
    "WITH "
    + _TYPE_SERIES
    + """
SELECT k AS partner_type, month, y AS monthly_revenue,
    CAST(row_number() OVER (PARTITION BY k ORDER BY month) - 1 AS INTEGER) AS position,
    CAST(COUNT(*) OVER (PARTITION BY k) AS INTEGER) AS n_months
FROM series"""
)

MOVING_AVERAGE_FORECAST_SQL = (
    _fits(_TYPE_SERIES)
    + """
SELECT k AS partner_type, CAST(step AS INTEGER) AS step, forecast_month, moving_avg_forecast AS forecast
FROM forecasts"""
)

LINEAR_TREND_FORECAST_SQL = (
    _fits(_TYPE_SERIES)
    + """
SELECT k AS partner_type, CAST(step AS INTEGER) AS step, forecast_month,
    linear_regression_forecast AS forecast, monthly_trend_slope AS slope
FROM forecasts"""
)

REVENUE_FORECAST_SQL = _forecast(_TYPE_SERIES, "partner_type")

BACKTEST_MAE_SQL = (
    _fits(_TYPE_SERIES)
    + """
SELECT k AS partner_type, 'moving_average' AS method, round_even(ma_err, 2) AS mae
FROM errors WHERE n_months >= 7 AND position = n_months - 4
UNION ALL
SELECT k, 'linear_regression', round_even(lr_err, 2)
FROM errors WHERE n_months >= 7 AND position = n_months - 4"""
)

BACKTEST_REPORT_SQL = _report(_TYPE_SERIES, "partner_type")

ROLLING_ORIGIN_BACKTEST_SQL = (
    _fits(_TYPE_SERIES)
    + """
SELECT k AS partner_type, CAST(cutoff AS INTEGER) AS train_months, month AS cutoff_month,
    round_even(ma_err, 2) AS moving_avg_mae, round_even(lr_err, 2) AS linear_regression_mae
FROM errors WHERE cutoff >= 4 AND cutoff <= n_months - 3"""
)

_TOP = """, top AS (
    SELECT k FROM series GROUP BY k ORDER BY SUM(y) DESC, k LIMIT 1
)"""

TOP_SERIES_SQL = (
    "WITH "
    + _TYPE_SERIES
    + _TOP
    + """
SELECT k AS partner_type, month, y AS monthly_revenue FROM series WHERE k IN (SELECT k FROM top) ORDER BY month"""
)

FORECAST_CHART_DATA_SQL = (
    _fits(_TYPE_SERIES)
    + _TOP
    + """
SELECT k AS partner_type, 'actual' AS series, month, CAST(y AS DOUBLE) AS value
FROM series WHERE k IN (SELECT k FROM top)
UNION ALL
SELECT k, 'moving_average', forecast_month, moving_avg_forecast FROM forecasts WHERE k IN (SELECT k FROM top)
UNION ALL
SELECT k, 'linear_regression', forecast_month, linear_regression_forecast FROM forecasts WHERE k IN (SELECT k FROM top)"""
)

RECOMMENDED_FORECAST_SQL = (
    "WITH f AS ("
    + REVENUE_FORECAST_SQL
    + "), r AS ("
    + BACKTEST_REPORT_SQL
    + """)
SELECT f.partner_type, f.forecast_month,
    CASE WHEN r.better_method = 'linear_regression' THEN 'linear_regression' ELSE 'moving_average' END AS method,
    CASE WHEN r.better_method = 'linear_regression' THEN f.linear_regression_forecast ELSE f.moving_avg_forecast END
        AS forecast
FROM f LEFT JOIN r ON r.partner_type = f.partner_type"""
)

PARTNER_REVENUE_FORECAST_SQL = _forecast(_PARTNER_SERIES, "partner_id")

PARTNER_BACKTEST_REPORT_SQL = _report(_PARTNER_SERIES, "partner_id")
