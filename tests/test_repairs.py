"""Cases at the edges of reports and writes: tolerances, empty inputs and failed refreshes."""

from __future__ import annotations

from decimal import Decimal

import pytest

from partnerlens.operators import health, profiling
from partnerlens.schemas import FEED_RAW_SCHEMA
from partnerlens.sources import warehouse


def test_decimals_at_the_tolerance_agree(spark):
    left = spark.createDataFrame([("a", Decimal("100.00"))], "k string, v decimal(12,2)")
    near = spark.createDataFrame([("a", Decimal("100.01"))], "k string, v decimal(12,2)")
    far = spark.createDataFrame([("a", Decimal("100.02"))], "k string, v decimal(12,2)")
    assert health.reconcile_results(left, near, ["k"], ["v"]).count() == 0
    assert health.reconcile_results(left, far, ["k"], ["v"]).count() == 1


def test_empty_feed_has_a_profile_of_every_column(spark):
    rows = profiling.raw_column_profile(spark.createDataFrame([], FEED_RAW_SCHEMA)).collect()
    assert len(rows) == 12 and all(row.n_rows == 0 for row in rows)


def test_no_types_means_no_partners(spark):
    partners = spark.createDataFrame([("a", "At Risk")], "partner_type string, health_segment string")
    assert health.health_scorecards(partners, []).first().total_partners == 0
    assert health.health_scorecards(partners).first().total_partners == 1


def test_failed_refresh_keeps_the_old_table(spark, tmp_path):
    path = str(tmp_path / "table")
    warehouse.table_full_refresh(spark.range(3), path)
    broken = spark.range(5).selectExpr("if(id = 4, cast(raise_error('made up for the test') as bigint), id) as id")
    with pytest.raises(Exception, match="made up for the test"):
        warehouse.table_full_refresh(broken, path)
    assert spark.read.parquet(path).count() == 3
