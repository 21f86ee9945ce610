"""The revenue model over all partners: which months it may see, which rows it gives and how well it forecasts."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal
from statistics import mean, median

import pytest

from partnerlens.operators.revenue_model import partner_revenue_model
from partnerlens.plans import forecasting

SCHEMA = "partner_id string, month date, monthly_revenue decimal(22,2)"
LAST = dt.date(2025, 12, 1)


def _month(number: int) -> dt.date:
    return dt.date(2024 + number // 12, number % 12 + 1, 1)


def _invented_series() -> list[tuple]:
    """Two years of made-up monthly revenue for 40 partners, with gaps, a late start and an early end."""
    rows = []
    for partner in range(40):
        for number in range(24):
            if (partner * 7 + number * 5) % 11 and not (partner == 0 and number < 22) and not (partner == 1 and number > 5):
                rows.append((f"P{partner:02}", _month(number), Decimal((partner + 1) * 1000 + (partner * 31 + number * 17) % 400)))
    return rows


def _forecasts(spark, rows, period):
    found = partner_revenue_model(spark.createDataFrame(rows, SCHEMA), LAST).where(f"period = '{period}'").collect()
    return {(row.partner_id, row.month): row for row in found}


def test_rows_and_actual_values_follow_the_history(spark):
    rows = _invented_series()
    revenue = {(partner, month): value for partner, month, value in rows}
    for period, months in (("backtest", [_month(n) for n in (21, 22, 23)]), ("future", [dt.date(2026, n, 1) for n in (1, 2, 3)])):
        found = _forecasts(spark, rows, period)
        seen = {partner for partner, month, _ in rows if month < months[0]}
        assert set(found) == {(partner, month) for partner in seen for month in months}
        assert all(row.actual_revenue == revenue.get(key) and row.forecast is not None for key, row in found.items())


def test_backtest_does_not_see_the_months_it_forecasts(spark):
    rows = _invented_series()
    start = _month(21)
    changed = [(partner, month, value * 50 if month >= start else value) for partner, month, value in rows if month < start or partner != "P05"]
    changed.append(("new", LAST, Decimal(7)))
    before, after = _forecasts(spark, rows, "backtest"), _forecasts(spark, changed, "backtest")
    assert before.keys() == after.keys()
    assert all(after[key].forecast == pytest.approx(row.forecast, rel=1e-9) for key, row in before.items())
    assert _forecasts(spark, rows, "future") != _forecasts(spark, changed, "future")


def test_short_and_empty_histories(spark):
    rows = [("one", LAST, Decimal(250)), ("unknown", LAST, None), ("undated", None, Decimal(3))]
    found = partner_revenue_model(spark.createDataFrame(rows, SCHEMA), LAST).collect()
    assert [(row.partner_id, row.period, round(row.forecast, 6)) for row in found] == [("one", "future", 250.0)] * 3
    assert partner_revenue_model(spark.createDataFrame([], SCHEMA), None).count() == 0


def test_forecasts_are_about_as_good_as_a_flat_one_or_better(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    rows = forecasting.partner_revenue_model(spark, data_dir).where("period = 'backtest' AND actual_revenue IS NOT NULL").collect()
    start = min(row.month for row in rows)
    history = defaultdict(list)
    for row in forecasting.partner_series(spark, data_dir).where("monthly_revenue IS NOT NULL").orderBy("month").collect():
        if row.month < start:
            history[row.partner_id].append(float(row.monthly_revenue))
    assert len(rows) >= 300
    flat = median(abs(mean(history[row.partner_id][-3:]) - float(row.actual_revenue)) for row in rows)
    assert median(abs(row.forecast - float(row.actual_revenue)) for row in rows) <= 1.05 * flat
