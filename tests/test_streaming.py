"""Streaming loads end where the batch computation ends, across stops and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from partnerlens.operators import cleaning as C
from partnerlens.operators import star as S
from partnerlens.streaming import feed_stream as FS
from tests.feed_rows import feed_frame, feed_row

T0 = dt.datetime(2025, 3, 5, 1, 0, 0)


def _deliveries(spark):
    # Made-up deliveries: repeats, a re-sent row id, a reject, a late row and a renamed partner.
    day = [
        [
            feed_row(row_id="1", received_at=T0),
            feed_row(row_id="2", partner_id="PTR0000002", partner_name="Second", received_at=T0),
            feed_row(row_id="2", partner_id="PTR0000002", partner_name="Second", received_at=T0),
        ],
        [
            feed_row(row_id="3", clicks="many", received_at=T0 + dt.timedelta(days=1)),
            feed_row(row_id="1", revenue="300.00", partner_name="Renamed", received_at=T0 + dt.timedelta(days=1)),
        ],
        [
            feed_row(row_id="4", click_date="2025-02-01", received_at=T0 + dt.timedelta(days=2)),
            feed_row(row_id="5", click_date="2025-03-01", received_at=dt.datetime(2025, 3, 8, 23, 59)),
            feed_row(row_id="6", click_date="2025-03-01", received_at=dt.datetime(2025, 3, 9, 0, 0)),
        ],
    ]
    return [feed_frame(spark, rows) for rows in day]


@pytest.fixture
def landing():
    root = tempfile.mkdtemp(prefix="partnerlens-stream-")
    return os.path.join(root, "arrivals"), FS.StreamPaths(os.path.join(root, "sinks"))


def _deliver(frame, arrivals, n):
    frame.coalesce(1).write.mode("overwrite").parquet(os.path.join(arrivals, f"day={n}"))


def _all(spark, frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def test_feed_stream_resumes_without_loss_or_repeats(spark, landing):
    arrivals, paths = landing
    frames = _deliveries(spark)
    _deliver(frames[0], arrivals, 0)
    _deliver(frames[1], arrivals, 1)
    FS.run_to_end(FS.start_feed_stream_load(spark, arrivals, paths, files_per_batch=1))
    _deliver(frames[2], arrivals, 2)
    FS.run_to_end(FS.start_feed_stream_load(spark, arrivals, paths, files_per_batch=1))
    FS.run_to_end(FS.start_feed_stream_load(spark, arrivals, paths, files_per_batch=1))

    validated = C.validate_rows(_all(spark, frames))
    assert sorted(FS.streamed_fact_rows(spark, paths).collect()) == sorted(C.clean_rows(validated).collect())
    assert sorted(FS.streamed_quarantine(spark, paths).collect()) == sorted(C.quarantine_rows(validated).collect())


def test_partner_upsert_matches_latest_arrival(spark, landing):
    arrivals, paths = landing
    frames = _deliveries(spark)
    for n, frame in enumerate(frames):
        _deliver(frame, arrivals, n)
        FS.run_to_end(FS.start_partner_upsert(spark, arrivals, paths, files_per_batch=1))
    dim = {r.partner_id: r for r in FS.latest_partner_dimension(spark, paths).collect()}
    assert set(dim) == {"PTR0000001", "PTR0000002"}
    assert dim["PTR0000001"].partner_name == "Example Partner"
    assert dim["PTR0000001"].updated_at == dt.datetime(2025, 3, 9, 0, 0)
    batch = S.partner_batch_winners(C.clean_rows(C.validate_rows(_all(spark, frames))))
    expected = {r.partner_id: (r.partner_name, r.partner_type, r.updated_at) for r in batch.collect()}
    assert {k: (v.partner_name, v.partner_type, v.updated_at) for k, v in dim.items()} == expected


def test_daily_revenue_drops_late_rows(spark, landing):
    arrivals, paths = landing
    for n, frame in enumerate(_deliveries(spark)):
        _deliver(frame, arrivals, n)
    FS.run_to_end(FS.start_daily_partner_revenue(spark, arrivals, paths, files_per_batch=2))
    days = {(r.partner_id, r.click_date): r for r in FS.daily_partner_revenue(spark, paths).collect()}
    assert (("PTR0000001", dt.date(2025, 2, 1))) not in days
    march_1 = days[("PTR0000001", dt.date(2025, 3, 1))]
    assert march_1.n_rows == 1
    march_4 = days[("PTR0000001", dt.date(2025, 3, 4))]
    assert march_4.n_rows == 2 and str(march_4.revenue) == "550.00"
    assert days[("PTR0000002", dt.date(2025, 3, 4))].n_rows == 2


def test_on_time_row_in_a_file_that_lands_late_is_counted_once(spark, landing):
    arrivals, paths = landing
    frames = _deliveries(spark)
    for n, frame in enumerate(reversed(frames)):
        _deliver(frame, arrivals, n)
        FS.run_to_end(FS.start_daily_partner_revenue(spark, arrivals, paths, files_per_batch=1))
    got = sorted(tuple(r) for r in FS.daily_partner_revenue(spark, paths).collect())
    clean = FS.on_time(C.clean_rows(C.validate_rows(_all(spark, frames))))
    assert got == sorted(tuple(r) for r in FS.daily_partner_totals(clean).collect())


def test_rules_are_set_up_once_for_all_batches(spark, landing, monkeypatch):
    arrivals, paths = landing
    for n, frame in enumerate(_deliveries(spark)):
        _deliver(frame, arrivals, n)
    setups = []
    validate_rows = C.validate_rows

    def counted(*args, **kwargs):
        setups.append(1)
        return validate_rows(*args, **kwargs)

    monkeypatch.setattr(C, "validate_rows", counted)
    for start in (FS.start_feed_stream_load, FS.start_partner_upsert, FS.start_daily_partner_revenue):
        setups.clear()
        query = start(spark, arrivals, paths, files_per_batch=1)
        FS.run_to_end(query)
        assert len(query.recentProgress) == 3
        assert len(setups) == 1
