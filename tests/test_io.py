"""Sources, sinks and the batch load, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from partnerlens.operators import quality as Q
from partnerlens.plans import jobs
from partnerlens.schemas import PERFORMANCE_FACT_SCHEMA
from partnerlens.sources import warehouse
from partnerlens.sources.tables import read_table
from tests.feed_rows import feed_frame, feed_row


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="partnerlens-io-")


def _fact(spark):
    # Made-up fact rows, with the odd values the exports must keep.
    rows = [
        (1, "PTR0000001", 1, dt.date(2025, 1, 3), 10, 1, Decimal("100.50"), Decimal("10.05"), "Mobile", "US"),
        (2, "PTR0000002", None, dt.date(2025, 1, 31), 0, 0, Decimal("0.00"), Decimal("0.00"), "Tablet", "UK"),
        (3, "PTR0000002", 2, dt.date(2025, 2, 1), 5, 9, Decimal("-5.00"), Decimal("7.25"), 'Desk"top', "CA, DE"),
        (4, "Señal ", 2, dt.date(2025, 3, 15), 7, 2, Decimal("9999999999.99"), Decimal("1.00"), "Unknown", "A" * 12),
    ]
    return spark.createDataFrame(rows, PERFORMANCE_FACT_SCHEMA)


def test_full_refresh_replaces_content(spark, folder):
    path = os.path.join(folder, "table")
    fact = _fact(spark)
    warehouse.table_full_refresh(fact.filter("source_row_id = 1").withColumn("region", fact.region.substr(1, 1)), path)
    warehouse.table_full_refresh(fact, path)
    warehouse.table_full_refresh(fact, path)
    back = warehouse.read_parquet_table(spark, path, PERFORMANCE_FACT_SCHEMA)
    assert sorted(back.collect()) == sorted(fact.collect())


@pytest.mark.parametrize("grain", ["month", "day"])
def test_partitioned_write_and_pruned_range_read(spark, folder, grain):
    fact = _fact(spark)
    path = os.path.join(folder, f"by_{grain}")
    warehouse.partitioned_clustered_write(fact, path, grain)
    assert sorted(warehouse.read_partitioned_fact(spark, path, grain).collect()) == sorted(fact.collect())
    folders = sorted(d for d in os.listdir(path) if "=" in d)
    assert len(folders) == (3 if grain == "month" else 4)
    ranged = warehouse.read_partitioned_fact(spark, path, grain, dt.date(2025, 1, 15), dt.date(2025, 2, 28))
    assert sorted(r.source_row_id for r in ranged.collect()) == [2, 3]
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan


def test_quarantine_append_keeps_earlier_rows(spark, folder):
    path = os.path.join(folder, "quarantine")
    rejects = spark.createDataFrame([(7, "invalid clicks", '{"row_id":"7"}')], "source_row_id bigint, quarantine_reason string, raw_data string")
    warehouse.quarantine_append(rejects, path, dt.datetime(2026, 1, 1))
    warehouse.quarantine_append(rejects, path, dt.datetime(2026, 1, 2))
    rows = sorted(warehouse.read_quarantine(spark, path).collect(), key=lambda r: r.quarantined_at)
    assert [(r.source_row_id, r.quarantined_at.day) for r in rows] == [(7, 1), (7, 2)]


def test_feed_load_twice_gives_the_same_star(spark, folder):
    raw = feed_frame(
        spark,
        [
            feed_row(row_id="1"),
            feed_row(row_id="2", partner_id="PTR0000002", campaign=None, region="NA"),
            feed_row(row_id="3", clicks="many"),
            feed_row(row_id="4", revenue="-5"),
        ],
    )
    target = os.path.join(folder, "load")
    first = jobs.feed_load(raw, target)
    fact_1 = sorted(jobs.read_loaded_fact(spark, first).collect())
    dims_1 = [sorted(spark.read.parquet(first.paths[n]).collect()) for n in ("dim_partner", "dim_campaign")]
    second = jobs.feed_load(raw, target)
    assert sorted(jobs.read_loaded_fact(spark, second).collect()) == fact_1
    assert [sorted(spark.read.parquet(second.paths[n]).collect()) for n in ("dim_partner", "dim_campaign")] == dims_1
    assert [r.fact_id for r in sorted(fact_1, key=lambda r: r.fact_id)] == [1, 2, 3]
    assert first.summary["raw_rows"] == 4 and first.summary["quarantined_rows"] == 1
    assert spark.read.parquet(second.paths["quarantine"]).count() == 2
    assert spark.read.parquet(second.paths["landing"]).count() == 4
    integrity = {(t, c, r): n for t, c, r, n in first.integrity}
    assert integrity[("performance_fact", "revenue", "non_negative")] == 1
    assert len(integrity) == 21


def test_blocking_rule_stops_before_publishing(spark):
    fact = _fact(spark)
    partners = spark.createDataFrame([("PTR0000001", "A", None), ("PTR0000001", "B", "T")], "partner_id string, partner_name string, partner_type string")
    campaigns = spark.createDataFrame([(1, "Spring"), (5, "Spring")], "campaign_id int, campaign_name string")
    tables = {"performance_fact": fact, "partner_dim": partners, "campaign_dim": campaigns}
    report = Q.star_integrity_report(tables)
    counts = {(r.table_name, r.column_name, r.rule): r.n_violations for r in report.collect()}
    assert counts[("partner_dim", "partner_id", "unique")] == 2
    assert counts[("campaign_dim", "campaign_name", "unique")] == 2
    assert counts[("performance_fact", "partner_id", "foreign_key")] == 3
    assert counts[("performance_fact", "campaign_id", "foreign_key")] == 2
    assert counts[("performance_fact", "region", "max_length_10")] == 1
    with pytest.raises(Q.IntegrityError):
        Q.assert_no_blocking_violations(report, jobs.KEY_RULES)
    Q.assert_no_blocking_violations(report, [("performance_fact", "clicks", "non_negative")])


def test_warehouse_tables_create_and_reset(spark, folder):
    from partnerlens.sources.catalog import warehouse_tables

    names = warehouse_tables(spark, folder, landing_db="pl_raw", model_db="pl_model", replace=True)
    fact_cols = [f.name for f in spark.table(names["fact_performance"]).schema.fields]
    assert fact_cols[0] == "fact_id" and fact_cols[-1] == "click_month"
    assert len(spark.table(names["landing"]).columns) == 12
    spark.sql(f"INSERT INTO {names['dim_campaign']} VALUES (1, 'Spring')")
    assert spark.table(names["dim_campaign"]).count() == 1
    warehouse_tables(spark, folder, landing_db="pl_raw", model_db="pl_model")
    assert spark.table(names["dim_campaign"]).count() == 1
    warehouse_tables(spark, folder, landing_db="pl_raw", model_db="pl_model", replace=True)
    assert spark.table(names["dim_campaign"]).count() == 0


def test_command_line_runs_a_job(spark, data_root, folder, capsys):
    from partnerlens.__main__ import main

    assert main(["summary", f"{data_root}/sf0.001", os.path.join(folder, "summary")]) == 0
    out = capsys.readouterr().out
    assert '"segments"' in out
    assert any(f.endswith(".csv") for f in os.listdir(os.path.join(folder, "summary")))


def test_clustered_files_are_sorted_by_partner(spark, data_root, folder):
    import glob

    import pyarrow.parquet as pq

    fact = read_table(spark, f"{data_root}/sf0.01", "performance_fact")
    path = os.path.join(folder, "clustered")
    warehouse.partitioned_clustered_write(fact, path, "month")
    files_written = glob.glob(os.path.join(path, "click_month=*", "*.parquet"))
    assert len(files_written) >= 24
    for name in files_written:
        partners = pq.read_table(name, columns=["partner_id"]).column("partner_id").to_pylist()
        assert partners == sorted(partners, key=lambda p: (p is not None, p))
