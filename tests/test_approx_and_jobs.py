"""Approximate reports against brute force, and jobs against their operators."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from partnerlens.operators import forecast as FC
from partnerlens.operators import health as H
from partnerlens.operators import quality as Q
from partnerlens.operators import reports as R
from partnerlens.plans import analytics, jobs
from partnerlens.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_approx_distinct_partners_within_five_percent(spark, data_root):
    for folder in ("sf0.01", "odd"):
        fact = read_table(spark, f"{data_root}/{folder}", "performance_fact")
        exact = {
            r.month: (r.n, r.k)
            for r in fact.groupBy(F.trunc("click_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("partner_id").alias("k"))
            .collect()
        }
        approx = R.approx_distinct_partners_by_month(fact).collect()
        assert {r.month for r in approx} == set(exact)
        for r in approx:
            n, k = exact[r.month]
            assert r.n_rows == n
            assert abs(r.approx_partners - k) <= 0.05 * k


def test_revenue_quantiles_within_rank_error(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    fact, partners = read_table(spark, data_dir, "performance_fact"), read_table(spark, data_dir, "partner_dim")
    rows = fact.join(partners, "partner_id").select("partner_type", F.col("revenue").cast("double").alias("v"))
    values = {}
    for r in rows.collect():
        values.setdefault(r.partner_type, []).append(r.v)
    result = analytics.revenue_quantiles_by_type(spark, data_dir).collect()
    assert {r.partner_type for r in result} == set(values)
    for r in result:
        group = values[r.partner_type]
        assert r.n_rows == len(group)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in group
            below = sum(x < v for x in group) / len(group)
            at_most = sum(x <= v for x in group) / len(group)
            assert below <= q + 0.01 and at_most >= q - 0.01


def test_report_jobs_write_what_the_operators_return(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    tables = {n: read_table(spark, data_dir, n) for n in ("performance_fact", "partner_dim", "campaign_dim", "quarantine_log")}
    target = tempfile.mkdtemp(prefix="partnerlens-jobs-")
    paths = jobs.business_reports_job(tables, os.path.join(target, "reports"))
    fact, partners = tables["performance_fact"], tables["partner_dim"]
    direct = {
        "partner_health": H.partner_health(fact, partners),
        "revenue_concentration": R.revenue_concentration(fact, partners),
        "campaign_effectiveness": R.campaign_effectiveness(fact, tables["campaign_dim"]),
        "partner_type_roi": R.partner_type_roi(fact, partners),
        "quarantine_report": Q.quarantine_report(tables["quarantine_log"]),
        "monthly_trend": R.monthly_trend(fact),
    }
    for name, df in direct.items():
        assert _rows(spark.read.parquet(paths[name])) == _rows(df), name

    forecast_paths = jobs.revenue_forecast_job(fact, partners, os.path.join(target, "forecast"))
    series = FC.type_revenue_series(fact, partners)
    assert _rows(spark.read.parquet(forecast_paths["forecast_backtest_accuracy"])) == _rows(
        FC.backtest_report(series, ["partner_type"])
    )
    assert _rows(spark.read.parquet(forecast_paths["forecast_chart_data"])) == _rows(
        FC.forecast_chart_data(series, "partner_type")
    )

    health, report = jobs.partner_summary_job(fact, partners, os.path.join(target, "summary_csv"))
    counts = {r.health_segment: r["count"] for r in H.health_segment_counts(health).collect()}
    assert report["segments"] == counts and sum(counts.values()) == health.count()
    csv_files = [f for f in os.listdir(os.path.join(target, "summary_csv")) if f.endswith(".csv")]
    lines = "".join(open(os.path.join(target, "summary_csv", f), encoding="utf-8").read() for f in csv_files).splitlines()
    assert lines[0].startswith("partner_id,partner_name,partner_type")
    assert len([ln for ln in lines if not ln.startswith("partner_id,")]) == health.count()
