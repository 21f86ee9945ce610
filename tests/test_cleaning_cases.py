"""Hand-worked cleaning and validation cases on made-up feed rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from partnerlens.operators import cleaning as C
from partnerlens.operators import quality as Q
from partnerlens.operators import star as S
from tests.feed_rows import feed_frame, feed_row


def _by_id(rows):
    return {r.row_id if hasattr(r, "row_id") else r.source_row_id: r for r in rows}


def test_date_layouts(spark):
    good = ["03/04/2025", "3/4/2025", "2025-03-04", "04-03-2025", " 04-03-2025  "]
    bad = ["13/01/2025", "02/30/2025", "03/04/25", "2025-03-04 10:00", "soon", "", "N/A", None, "0000-01-01"]
    rows = [feed_row(row_id=str(i), click_date=v) for i, v in enumerate(good + bad)]
    out = {int(r.row_id): r.click_date for r in C.standardize_dates(feed_frame(spark, rows)).collect()}
    assert [out[i] for i in range(len(good))] == [dt.date(2025, 3, 4)] * len(good)
    assert [out[i] for i in range(len(good), len(good) + len(bad))] == [None] * len(bad)


def test_money_values(spark):
    cases = {
        "$1,234.50": Decimal("1234.50"),
        " 1234.5 ": Decimal("1234.50"),
        "1,2,34.5": Decimal("1234.50"),
        "-12.50": Decimal("-12.50"),
        "1.005": Decimal("1.01"),
        "R100": None,
        "(5.00)": None,
        "N/A": None,
        "TBC": None,
        "nan": None,
        "9999999999.995": None,
    }
    rows = [feed_row(row_id=str(i), revenue=k) for i, k in enumerate(cases)]
    out = {int(r.row_id): r.revenue for r in C.standardize_currency(feed_frame(spark, rows)).collect()}
    assert [out[i] for i in range(len(cases))] == list(cases.values())


def test_count_values(spark):
    cases = {"12.9": 12, "12.0": 12, "1e3": 1000, "5e3": 5000, "-3.7": -3, " 7 ": 7, "1,000": None, "12d": None,
             "many": None, "-": None, "9223372036854775808": None, "": None}
    rows = [feed_row(row_id=str(i), clicks=k) for i, k in enumerate(cases)]
    out = {int(r.row_id): r.clicks for r in C.standardize_counts(feed_frame(spark, rows)).collect()}
    assert [out[i] for i in range(len(cases))] == list(cases.values())


def test_validation_and_split(spark):
    rows = [
        feed_row(row_id="1"),
        feed_row(row_id="2", region=None, device_type="NA"),
        feed_row(row_id="3", partner_name=None, commission_paid=None),
        feed_row(row_id="4", revenue="-5"),
        feed_row(row_id="5", clicks="1,000", click_date="soon"),
        feed_row(row_id="6"),
        feed_row(row_id=None),
        feed_row(row_id="x7"),
    ]
    validated = C.validate_rows(feed_frame(spark, rows))
    reasons = {r.row_id: r.reasons for r in validated.select("row_id", "reasons").collect()}
    assert reasons["1"] == [] and reasons["2"] == [] and reasons["4"] == [] and reasons["6"] == []
    assert reasons["3"] == ["missing partner_id/partner_name", "invalid/missing commission_paid"]
    assert reasons["5"] == ["unparseable click_date", "invalid clicks"]
    assert reasons[None] == ["invalid row_id"] and reasons["x7"] == ["invalid row_id"]

    clean = {r.source_row_id: r for r in C.clean_rows(validated).collect()}
    assert set(clean) == {1, 2, 4, 6}
    assert (clean[2].region, clean[2].device_type) == ("Unknown", "Unknown")
    assert clean[4].revenue == Decimal("-5.00")

    rejects = C.quarantine_rows(validated).collect()
    quarantined = {r.source_row_id: r for r in rejects}
    assert quarantined[3].quarantine_reason == "missing partner_id/partner_name; invalid/missing commission_paid"
    assert '"commission_paid":null' in quarantined[3].raw_data
    assert sum(r.source_row_id is None for r in rejects) == 2
    assert len(clean) + len(rejects) == len(rows)


def test_negative_revenue_is_reported_by_column_rules(spark):
    clean = C.clean_rows(C.validate_rows(feed_frame(spark, [feed_row(row_id="1", revenue="-5")])))
    fact = S.fact_performance(clean, S.dim_campaign(clean), dt.datetime(2026, 1, 1))
    tables = {"performance_fact": fact, "partner_dim": S.dim_partner(clean), "campaign_dim": S.dim_campaign(clean)}
    counts = {(r.table_name, r.column_name, r.rule): r.n_violations for r in Q.check_column_rules(tables).collect()}
    assert counts[("performance_fact", "revenue", "non_negative")] == 1
    assert len(counts) == 15


def test_dimension_takes_latest_clean_row(spark):
    rows = [
        feed_row(row_id="1", partner_name="Old Name", partner_type="Coupon Site"),
        feed_row(row_id="2", partner_name="New Name", partner_type=None),
        feed_row(row_id="3", partner_name="Rejected Name", clicks="many"),
        feed_row(row_id="4", partner_id="ptr0000001", partner_name="Lower Case"),
    ]
    clean = C.clean_rows(C.validate_rows(feed_frame(spark, rows)))
    dim = {r.partner_id: (r.partner_name, r.partner_type) for r in S.dim_partner(clean).collect()}
    assert dim == {"PTR0000001": ("New Name", "Unknown"), "ptr0000001": ("Lower Case", "Coupon Site")}


def test_repeats_are_kept_and_campaigns_numbered_in_binary_order(spark):
    rows = [
        feed_row(row_id="1", campaign="spring sale"),
        feed_row(row_id="2", campaign="Spring Sale"),
        feed_row(row_id="3", campaign="Spring Sale"),
        feed_row(row_id="3", campaign="Spring Sale"),
        feed_row(row_id="5", campaign=None),
    ]
    clean = C.clean_rows(C.validate_rows(feed_frame(spark, rows)))
    campaigns = [(r.campaign_id, r.campaign_name) for r in S.dim_campaign(clean).orderBy("campaign_id").collect()]
    assert campaigns == [(1, "Spring Sale"), (2, "Unknown"), (3, "spring sale")]
    fact = S.fact_performance(clean, S.dim_campaign(clean), dt.datetime(2026, 1, 1)).orderBy("fact_id").collect()
    assert [r.fact_id for r in fact] == [1, 2, 3, 4, 5]
    assert [r.source_row_id for r in fact] == [1, 2, 3, 3, 5]


def test_sequence_ids_across_many_buckets(spark):
    df = spark.range(0, 5000).selectExpr("id * 7 % 4999 AS k", "id AS v")
    numbered = S.with_sequence(df, "k", ["v"], "n").collect()
    by_n = sorted(numbered, key=lambda r: r.n)
    assert [r.n for r in by_n] == list(range(1, 5001))
    assert [(r.k, r.v) for r in by_n] == sorted((r.k, r.v) for r in numbered)


def test_sequence_ids_with_clustered_keys(spark):
    # Most keys are small; a few sit far away, as when two id ranges are mixed.
    small = spark.range(0, 3000).selectExpr("id AS k", "id AS v")
    far = spark.range(0, 5).selectExpr("5000000000 + id * 1000000 AS k", "id AS v")
    ties = spark.range(0, 50).selectExpr("CAST(1500 AS BIGINT) AS k", "id + 100000 AS v")
    df = small.unionByName(far).unionByName(ties)
    numbered = S.with_sequence(df, "k", ["v"], "n").collect()
    by_n = sorted(numbered, key=lambda r: r.n)
    assert [r.n for r in by_n] == list(range(1, len(numbered) + 1))
    assert [(r.k, r.v) for r in by_n] == sorted((r.k, r.v) for r in numbered)
