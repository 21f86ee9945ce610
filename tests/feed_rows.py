"""Builders for small made-up feed tables used by the tests."""

from __future__ import annotations

import datetime as dt

from partnerlens.schemas import FEED_RAW_SCHEMA

BASE = {
    "row_id": "1",
    "partner_id": "PTR0000001",
    "partner_name": "Example Partner",
    "partner_type": "Coupon Site",
    "click_date": "3/4/2025",
    "clicks": "100",
    "conversions": "5",
    "revenue": "250.00",
    "commission_paid": "25.00",
    "campaign": "Spring Sale",
    "device_type": "Mobile",
    "region": "US",
    "source_file": "partner_feed_20250305.csv",
    "received_at": dt.datetime(2025, 3, 5, 1, 0, 0),
}


def feed_row(**changes) -> tuple:
    row = {**BASE, **changes}
    return tuple(row[f.name] for f in FEED_RAW_SCHEMA.fields)


def feed_frame(spark, rows):
    return spark.createDataFrame(rows, FEED_RAW_SCHEMA)
