"""Corrections, outliers, the cube and month-to-month changes: against reference SQL and worked cases."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from partnerlens.operators import changes_sql as sql
from partnerlens.operators import cleaning as C
from partnerlens.operators import star
from partnerlens.operators.cube import performance_cube
from partnerlens.plans import analytics, corrections, feed
from partnerlens.schemas import FEED_COLUMNS
from partnerlens.sources import fact_store
from partnerlens.sources.storage import new_location
from partnerlens.sources.tables import read_table
from tests.feed_rows import BASE, feed_frame, feed_row
from tests.oracle import assert_same_rows

CASES = [
    (corrections.fact_correction_merge, sql.FACT_CORRECTION_MERGE_SQL),
    (feed.dim_partner_history, sql.DIM_PARTNER_HISTORY_SQL),
    (analytics.implausible_revenue_rows, sql.IMPLAUSIBLE_REVENUE_ROWS_SQL),
    (analytics.performance_cube, sql.PERFORMANCE_CUBE_SQL),
    (analytics.health_segment_changes, sql.HEALTH_SEGMENT_CHANGES_SQL),
    (analytics.monthly_revenue_bridge, sql.MONTHLY_REVENUE_BRIDGE_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, query, reference):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(query(spark, data_dir), data_dir, reference)


def _clean(spark, *rows):
    return C.clean_rows(C.validate_rows(feed_frame(spark, [feed_row(**row) for row in rows])))


def _at(day: int) -> dt.datetime:
    return dt.datetime(2025, 3, day)


def test_merge_rewrites_only_touched_parts_and_ignores_repeats(spark):
    root = new_location(spark, "fact")
    first = _clean(spark, {"row_id": "5", "received_at": _at(1)}, {"row_id": "2000", "received_at": _at(1)})
    fact_store.merge_batch(first, root, "one", part_rows=1000)
    before = {row.part: row.folder for row in fact_store._commits(spark, root).collect()}
    second = _clean(spark, {"row_id": "5", "revenue": "9.00", "received_at": _at(3)}, {"row_id": "5", "revenue": "7.00", "received_at": _at(2)}, {"row_id": "6", "received_at": _at(3)})
    fact_store.merge_batch(second, root, "two", part_rows=1000)
    after = {row.part: row.folder for row in fact_store._commits(spark, root).where("number = 2").collect()}
    assert after[2] == before[2] and after[0] != before[0]

    def rows():
        fact = fact_store.read_fact(spark, root, first.schema)
        return sorted((row.source_row_id, row.revenue, row.received_at, row.n_versions) for row in fact.collect())

    wanted = [(5, Decimal("9.00"), _at(3), 3), (6, Decimal("250.00"), _at(3), 1), (2000, Decimal("250.00"), _at(1), 1)]
    assert rows() == wanted
    # The same batch again, under its own name and under another, and an older one.
    for batch, name in ((second, "two"), (second, "three"), (first, "four")):
        fact_store.merge_batch(batch, root, name, part_rows=1000)
        assert rows() == wanted
    assert fact_store.merged_batches(spark, root) == {"one", "two", "three", "four"}


def test_failed_merge_leaves_the_fact_as_it_was(spark):
    root = new_location(spark, "fact")
    good = _clean(spark, {"row_id": "5"})
    fact_store.merge_batch(good, root, "one")
    broken = good.withColumn("region", F.raise_error(F.lit("made up for the test")).cast("string"))
    with pytest.raises(Exception, match="made up for the test"):
        fact_store.merge_batch(broken, root, "two")
    assert fact_store.merged_batches(spark, root) == {"one"}
    assert fact_store.read_fact(spark, root, good.schema).count() == 1


def test_rejected_rows_are_judged_and_appended_once(spark, data_root):
    values = {column: BASE[column] for column in FEED_COLUMNS}
    texts = [
        json.dumps(values),
        json.dumps(dict(reversed(values.items()))),
        json.dumps(values | {"clicks": "many"}),
        json.dumps(values | {"row_id": None}),
        "no object",
        "[1]",
    ]
    log = spark.createDataFrame([(None, "old reason", text, _at(n + 1)) for n, text in enumerate(texts)], "source_row_id long, quarantine_reason string, raw_data string, quarantined_at timestamp_ntz")
    path = new_location(spark, "fact")
    for _ in range(2):
        found = {(row.times_logged, row.first_logged_at.day, row.last_logged_at.day, row.current_reason and row.current_reason.split("; ")[0]) for row in corrections.reprocess_quarantine(log, path).collect()}
        assert found == {(2, 1, 2, None), (1, 3, 3, "invalid clicks"), (1, 4, 4, "invalid row_id"), (2, 5, 6, "missing partner_id/partner_name")}
        assert [(row.source_row_id, row.received_at) for row in spark.read.parquet(path).collect()] == [(1, _at(2))]
    for folder in ("sf0.01", "odd"):
        log = read_table(spark, f"{data_root}/{folder}", "quarantine_log")
        assert corrections.quarantine_reprocess(spark, f"{data_root}/{folder}").agg(F.sum("times_logged")).first()[0] == log.count()


def test_bridge_parts_add_up_and_cube_keeps_every_total(spark, medium_dir):
    parts = "opening_revenue + new_revenue + returned_revenue + growth_revenue + shrink_revenue + lost_revenue + unlisted_change"
    assert analytics.monthly_revenue_bridge(spark, medium_dir).where(f"{parts} != closing_revenue").count() == 0
    cube = analytics.performance_cube(spark, medium_dir)
    subsets = cube.groupBy(*(F.col(c).isNull().alias(c) for c in ("month", "partner_type", "campaign_name", "device_type", "region"))).agg(F.sum("total_revenue").alias("all"))
    assert subsets.count() == 32 and subsets.select("all").distinct().count() == 1


def test_cube_counts_partners_without_multiplying_the_fact(spark):
    columns = "source_row_id long, partner_id string, campaign_id int, click_date date, clicks long, conversions long, revenue decimal(12,2), commission_paid decimal(12,2), device_type string, region string"
    day = dt.date(2025, 3, 4)
    rows = [(n, partner, campaign, day, 10, 1, Decimal(5), Decimal(1), device, "US") for n, (partner, campaign, device) in enumerate([("a", 1, "Mobile"), ("a", 2, "Tablet"), ("b", 1, "Mobile"), ("c", 3, None)])]
    partners = spark.createDataFrame([("a", "One"), ("b", "Two"), ("a", "Two")], "partner_id string, partner_type string")
    campaigns = spark.createDataFrame([(1, "x"), (2, "y")], "campaign_id int, campaign_name string")
    cube = performance_cube(spark.createDataFrame(rows, columns), partners, campaigns)
    assert "Expand" not in cube._jdf.queryExecution().executedPlan().toString()
    found = {tuple(row)[1:4]: row.num_partners for row in cube.where("month is null and region is null").collect() if row.device_type or row.total_clicks}
    assert found[(None, "x", None)] == 2 and found[("Two", None, None)] == 2 and found[("One", None, None)] == 1 and found[("Unknown", "Unknown", None)] == 1
    total = cube.where("total_clicks = 60 and month is null and device_type is null and region is null and partner_type is null and campaign_name is null").first()
    assert total.num_partners == 3


def test_merge_stores_each_row_once(spark):
    root = new_location(spark, "fact")
    fact_store.merge_batch(_clean(spark, {"row_id": "5"}, {"row_id": "6"}, {"row_id": "6"}), root, "one")
    folder = fact_store._commits(spark, root).first().folder
    assert spark.read.option("recursiveFileLookup", True).parquet(folder).count() == 2


def test_partner_versions_are_found_without_sorting_all_rows(spark):
    clean = _clean(spark, {"row_id": "7", "partner_name": "Old", "received_at": _at(1)}, {"row_id": "7", "partner_name": "New", "received_at": _at(2)}, {"row_id": "6", "partner_name": "Zed", "received_at": _at(3)})
    for query in (star.partner_name_changes, star.dim_partner):
        plan = query(clean)._jdf.queryExecution().executedPlan().toString()
        assert re.findall(r"(\w+)Aggregate\(", plan)[-1] == "Hash"
    row = star.partner_name_changes(clean).first()
    assert (row.n_names, row.latest_name) == (3, "New") and star.dim_partner(clean).first().partner_name == "New"
