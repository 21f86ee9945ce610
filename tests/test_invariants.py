"""Totals agree across reports, and results do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from partnerlens.operators import forecast as FC
from partnerlens.operators import health as H
from partnerlens.operators import reports as R
from partnerlens.sources.tables import read_table


def _total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_monthly_partner_and_type_totals_agree(spark, data_root):
    data_dir = f"{data_root}/odd"
    fact, partners = read_table(spark, data_dir, "performance_fact"), read_table(spark, data_dir, "partner_dim")
    program = _total(fact, "revenue")
    assert _total(R.monthly_trend(fact), "total_revenue") == program
    assert _total(H.partner_revenue_totals(fact), "total_revenue") == program
    matched = fact.join(partners, "partner_id")
    assert _total(H.monthly_revenue_by_partner(fact, partners), "monthly_revenue") == _total(matched, "revenue")
    typed = matched.filter(F.col("partner_type").isNotNull())
    assert _total(FC.type_revenue_series(fact, partners), "monthly_revenue") == _total(typed, "revenue")
    shares = H.declining_revenue_share(H.partner_health(fact, partners), fact)
    assert _total(shares, "total_revenue") == _total(matched, "revenue")


def test_results_do_not_depend_on_partitioning(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    fact, partners = read_table(spark, data_dir, "performance_fact"), read_table(spark, data_dir, "partner_dim")
    shuffled = fact.repartition(13, "click_date").sortWithinPartitions(F.rand(7))

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    assert rows(H.partner_health(fact, partners)) == rows(H.partner_health(shuffled, partners))
    series = FC.type_revenue_series(fact, partners)
    series_shuffled = FC.type_revenue_series(shuffled, partners)
    assert rows(FC.backtest_report(series, ["partner_type"])) == rows(FC.backtest_report(series_shuffled, ["partner_type"]))
    assert rows(R.partner_type_roi(fact, partners)) == rows(R.partner_type_roi(shuffled, partners))
