"""Duplicate events, clearance times, report updates, reconciliation and the event state against plain versions.

All events, polls and messages are made up for the tests.
"""

import datetime
import json
import math
import os
import random
import statistics

import pytest

from roadpulse import jobs, schemas
from roadpulse.operators import clearance
from roadpulse.plans import reconcile

START = datetime.datetime(2024, 5, 1)


def at(minutes: float) -> datetime.datetime:
    return START + datetime.timedelta(minutes=minutes)


def test_clearance_times(spark):
    def listed(*events):
        return json.dumps([{"ID": i, "EventType": kind, "County": county} for i, kind, county in events])

    a, b, c, d, e = (1, "roadwork", "Erie"), (2, "roadwork", "Erie"), (3, None, None), (4, "roadwork", "Kings"), (5, "roadwork", "Erie")
    polls = [  # event 1 began at an unknown time, 5 has a gap, 4 changes its county, 3 and 6 end together, 7 goes on
        ("p0", at(0), listed(a)), ("p1", at(10), listed(a, b, e)), ("p2", at(20), listed(b, c, d)), ("x", at(25), "[]"),
        ("p3", at(1500), listed((4, "roadwork", "Erie"), e)), ("p4", at(1510), '[{"ID": 6}, {"ID": 7}]'), ("p5", at(1540.5), '[{"ID": "7"}]'),
        ("p1", at(10), listed(a, b, e)), ("y", at(1600), "<html>")]
    rows = clearance.clearance_report(clearance.event_listings(spark.createDataFrame(polls, schemas.FEED_POLL_SCHEMA))).collect()
    lasted = [1490, 1490, 1500]  # events 2 (10 to 1500), 4 (20 to 1510) and 5 (10 to 1510)
    assert {(r.EventType, r.County): (r.ended_events, pytest.approx(r.mean_minutes), r.median_minutes) for r in rows} == {
        ("roadwork", "Erie"): (3, statistics.mean(lasted), 1490.0), (None, "Not Specified"): (1, 1480.0, 1480.0),
        ("Unknown", "Unknown"): (1, 30.5, 30.5)}


def raw_rows(spark, rows):
    return spark.createDataFrame([tuple(row.get(c) for c in schemas.RAW_COLUMNS) for row in rows], schemas.RAW_SCHEMA)


def random_raw(count: int) -> list[dict]:
    chosen = random.Random(5)
    return [{"ID": chosen.randint(1, 12), "RoadwayName": chosen.choice(["I-90", "I-87", "Unknown", None]),
             "LastUpdated": chosen.choice([None, *map(at, range(4))]), "EventType": chosen.choice(["roadwork", "closures", None]),
             "County": chosen.choice(["Erie", None]), "Latitude": chosen.choice([None, 42.0, 43.0]), "Longitude": -75.0,
             "ingestion_time": chosen.choice([None, *map(at, range(0, 90, 10))])} for _ in range(count)]


def test_reconciliation_counts_rows_of_one_side(spark):
    rows = [{"ID": i, "LastUpdated": at(i * 700) if i else None, "County": "Erie"} for i in range(6)]
    lake = raw_rows(spark, rows[:5] + rows[:2])
    raw = raw_rows(spark, rows[1:] + [rows[5], {**rows[4], "County": "erie"}])
    found = {r.updated_day: tuple(r)[1:] for r in reconcile.reconcile_raw(lake, raw).collect()}
    day = [START.date() + datetime.timedelta(days=i) for i in range(3)]
    assert found == {None: (1, 0, 1, 0), day[0]: (2, 2, 0, 0), day[1]: (2, 3, 0, 1), day[2]: (0, 1, 0, 1)}


def test_a_rebuilt_raw_table_reconciles(spark, odd):
    loaded = jobs.raw_typed_load(spark, odd)
    rows = reconcile.reconcile_raw(loaded, jobs.raw_rebuild_from_lake(spark, odd)).collect()
    assert rows and all(r.missing_rows == r.extra_rows == 0 for r in rows)


def message(offset: int, event, updated, minute: int, **fields):
    body = {f: None for f in schemas.MESSAGE_FIELDS} | {"ID": event, "LastUpdated": updated} | fields
    return (None, bytearray(json.dumps(body).encode()), "road-events", offset % 3, offset, at(minute), 0)
