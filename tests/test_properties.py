"""Column functions against plain-Python versions on generated values."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from partnerlens.functions.cleaning import parse_click_date, parse_count, parse_money
from partnerlens.functions.numeric import mean_half_up, ratio_half_up
from partnerlens.schemas import NULL_TOKENS

NUMBER = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")
BIGINT = 2**63

texts = st.one_of(
    st.sampled_from(["", " ", "N/A", "nan", "1,204", "12d", "(5.00)", "$", "-", ".", "1e400", "1e-400", "+.5"]),
    st.builds(
        lambda sign, whole, frac, exp, pad, money: (
            " " * pad + ("$" if money else "") + sign + whole + frac + exp + " " * pad
        ),
        st.sampled_from(["", "-", "+"]),
        st.text("0123456789,", min_size=0, max_size=14),
        st.sampled_from(["", ".", ".5", ".05", ".005", ".125", ".995", ".9999"]),
        st.sampled_from(["", "e3", "E-2", "e+1", "e25"]),
        st.integers(0, 2),
        st.booleans(),
    ),
)


def _money(text):
    if text is None or text in NULL_TOKENS:
        return None
    t = text.replace("$", "").replace(",", "").strip()
    if not NUMBER.fullmatch(t):
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 10 else None


def _count(text):
    if text is None or text in NULL_TOKENS:
        return None
    t = text.strip()
    if not NUMBER.fullmatch(t):
        return None
    v = int(Decimal(t))
    return v if -BIGINT <= v < BIGINT else None


@settings(max_examples=4, deadline=None)
@given(st.lists(texts, min_size=50, max_size=300))
def test_money_and_counts_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select("t", parse_money("t").alias("m"), parse_count("t").alias("c")).collect()
    for r in got:
        assert r.m == _money(r.t), r.t
        assert r.c == _count(r.t), r.t


dates = st.builds(
    lambda y, m, d, layout, pad: " " * pad
    + {
        0: f"{m}/{d}/{y}",
        1: f"{m:02d}/{d:02d}/{y}",
        2: f"{y}-{m}-{d}",
        3: f"{d:02d}-{m:02d}-{y}",
        4: f"{m}/{d}/{y % 100:02d}",
        5: f"{y}/{m}/{d}",
    }[layout],
    st.integers(1, 9999).map(lambda y: y if y >= 1000 else y + 1000),
    st.integers(0, 14),
    st.integers(0, 33),
    st.integers(0, 5),
    st.integers(0, 1),
)


def _date(text):
    t = text.strip()
    for shape, order in (
        (r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", "mdy"),
        (r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", "ymd"),
        (r"([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})", "dmy"),
    ):
        m = re.fullmatch(shape, t)
        if m:
            parts = dict(zip(order, (int(g) for g in m.groups())))
            try:
                return dt.date(parts["y"], parts["m"], parts["d"])
            except ValueError:
                return None
    return None


@settings(max_examples=4, deadline=None)
@given(st.lists(dates, min_size=50, max_size=300))
def test_click_dates_match_python(spark, values):
    got = spark.createDataFrame([(v,) for v in values], "t string").select("t", parse_click_date("t").alias("d"))
    for r in got.collect():
        assert r.d == _date(r.t), r.t


@settings(max_examples=4, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**12), 10**12), st.integers(-(10**6), 10**6)),
        min_size=50,
        max_size=300,
    )
)
def test_exact_half_up_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "cents long, n long").select(
        (F.col("cents").cast("decimal(22,0)") / 100).cast("decimal(22,2)").alias("total"),
        F.col("n").cast("decimal(30,0)").alias("n"),
        "cents",
        F.col("n").alias("n_raw"),
    )
    got = df.select(
        "cents",
        "n_raw",
        ratio_half_up("total * 100", "n", 1).alias("ratio"),
        mean_half_up("total", "n").alias("mean"),
    ).collect()
    for r in got:
        if r.n_raw == 0:
            assert r.ratio is None and r.mean is None
            continue
        exact = Decimal(r.cents) / Decimal(r.n_raw)
        assert r.ratio == float(exact.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))
        assert r.mean == (exact / 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
