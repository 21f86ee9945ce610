"""Hand-worked partner health cases: thresholds, missing halves and both midpoints."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from partnerlens.operators import health as H
from partnerlens.schemas import PARTNER_DIM_SCHEMA, PERFORMANCE_FACT_SCHEMA

JAN, FEB, APR = dt.date(2025, 1, 10), dt.date(2025, 2, 10), dt.date(2025, 4, 10)

CASES = {
    "falling": [(JAN, "100"), (APR, "89")],
    "lower_bound": [(JAN, "100"), (APR, "90")],
    "upper_bound": [(JAN, "100"), (APR, "110")],
    "just_above": [(JAN, "100"), (APR, "110.01")],
    "new": [(APR, "50")],
    "vanished": [(JAN, "50")],
    "zero_base": [(JAN, "0"), (APR, "50")],
    "split": [(JAN, "100"), (FEB, "200"), (APR, "100")],
}


@pytest.fixture
def star(spark):
    fact_rows, n = [], 0
    for partner, points in CASES.items():
        for day, revenue in points:
            n += 1
            fact_rows.append((n, partner, 1, day, 10, 1, Decimal(revenue), Decimal("1.00"), "Mobile", "US"))
    fact = spark.createDataFrame(fact_rows, PERFORMANCE_FACT_SCHEMA)
    partners = spark.createDataFrame([(p, p.title(), "Type") for p in CASES], PARTNER_DIM_SCHEMA)
    return fact, partners


def _health(star, mode):
    fact, partners = star
    return {r.partner_id: (r.pct_change, r.health_segment) for r in H.partner_health(fact, partners, mode).collect()}


def test_day_midpoint(star):
    got = _health(star, H.DAY_MIDPOINT)
    assert got == {
        "falling": (-11.0, "At Risk"),
        "lower_bound": (-10.0, "Stagnant"),
        "upper_bound": (10.0, "Stagnant"),
        "just_above": (10.0, "Growing"),
        "new": (None, "Stagnant"),
        "vanished": (None, "Stagnant"),
        "zero_base": (None, "Growing"),
        "split": (-33.3, "At Risk"),
    }


def test_month_midpoint_moves_the_split_partner(star):
    got = _health(star, H.MONTH_MIDPOINT)
    assert got["split"] == (50.0, "Growing")
    assert got["falling"] == (-11.0, "At Risk")


def test_order_puts_nulls_last(star):
    fact, partners = star
    order = [r.partner_id for r in H.partner_health(fact, partners).collect()]
    assert order[:5] == ["split", "falling", "lower_bound", "just_above", "upper_bound"]
    assert set(order[5:]) == {"new", "vanished", "zero_base"}


def test_averages_round_half_up(star):
    fact, _ = star
    averages = {r.partner_id: r for r in H.half_period_averages(fact).collect()}
    assert averages["split"].first_half_avg == Decimal("150.00")
    assert averages["new"].first_half_avg is None
    assert averages["just_above"].second_half_avg == Decimal("110.01")


def test_reconcile_lists_only_differences(star):
    fact, partners = star
    day = H.partner_health(fact, partners, H.DAY_MIDPOINT)
    month = H.partner_health(fact, partners, H.MONTH_MIDPOINT)
    diffs = H.reconcile_results(day, month, ["partner_id"], ["first_half_avg_monthly_revenue", "pct_change", "health_segment"])
    cells = {(r.partner_id, r.column_name): (r.left_value, r.right_value) for r in diffs.collect()}
    assert cells[("split", "health_segment")] == ("At Risk", "Growing")
    assert cells[("split", "pct_change")] == ("-33.3", "50.0")
    assert all(p == "split" for p, _ in cells)
    one_side = H.reconcile_results(day, day.filter("partner_id <> 'new'"), ["partner_id"], ["pct_change"])
    assert [(r.partner_id, r.column_name, r.right_value) for r in one_side.collect()] == [("new", "_row", None)]
