"""One hand-made poll whose records exercise the edge rules of normalising, typing and profiling."""

import datetime
import json
import os

import pytest

from roadpulse import schemas
from roadpulse.operators import profiling, snapshots
from roadpulse.sources import tables

POLLED_AT = datetime.datetime(2024, 11, 3, 12, 0, tzinfo=datetime.timezone.utc)
# Made-up feed response for the test.
RECORDS = [
    {"ID": 1, "RoadwayName": "I-87", "RegionName": "Capital"},
    {"ID": 2, "LastUpdated": 1730613600, "RoadwayName": None, "County": None, "Latitude": 42.5, "RegionName": None},
    {"ID": 3, "LastUpdated": None, "Restrictions": {"Width": 10}},
    {"LastUpdated": 1730617200, "RoadwayName": "I-90"},
    {"ID": 5, "Latitude": "north"},
]


@pytest.fixture()
def polls(spark):
    rows = [("poll-1", POLLED_AT, json.dumps(RECORDS)), ("poll-1", POLLED_AT, json.dumps(RECORDS)),
            ("poll-2", POLLED_AT, "[]"), ("poll-3", POLLED_AT, '{"error": "x"}'), ("poll-4", POLLED_AT, "[{")]
    return spark.createDataFrame(rows, schemas.FEED_POLL_SCHEMA)


def test_normalised_values(spark, polls):
    rows = {r.pos: r for r in snapshots.normalize_defaults(polls).collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4]
    assert [rows[p].LastUpdated for p in range(5)] == [
        "2024-11-03T12:00:00", "2024-11-03T06:00:00", "2024-11-03T06:00:00", "2024-11-03T07:00:00",
        "2024-11-03T07:00:00"]
    assert all(rows[p].ingestion_time == rows[p].LastUpdated for p in range(5))
    assert (rows[0].RoadwayName, rows[0].County, rows[0].Latitude) == ("I-87", "Unknown", "Unknown")
    assert (rows[1].RoadwayName, rows[1].County, rows[1].Latitude) == (None, None, "42.5")
    assert (rows[2].RoadwayName, rows[2].County) == ("Unknown", "Unknown")
    assert rows[3].ID != "Unknown" and len(rows[3].ID) == 36
    assert rows[4].Latitude == "north" and rows[0].processing_time is None


def test_bad_payloads_and_profile(spark, polls):
    assert {r.poll_id for r in snapshots.rejected_polls(polls).collect()} == {"poll-3", "poll-4"}
    counts = {r.poll_id: (r.records, r.regions, r.counties) for r in profiling.profile_counts(polls).collect()}
    assert counts == {"poll-1": (5, 3, 1), "poll-2": (0, 0, 0)}


def test_nested_values_keep_key_order_in_lake_lines(spark):
    # Made-up records for the test: an allow-listed key holding an object, and a plain record.
    records = [{"ID": 8, "Description": {"b": 1, "a": [2, {"d": 3, "c": 4}]}, "LastUpdated": 1730613600},
               {"ID": 9, "Description": "text é \"quoted\"", "Latitude": 0.0001, "Comment": None}]
    polls = spark.createDataFrame([("p", POLLED_AT, json.dumps(records))], schemas.FEED_POLL_SCHEMA)
    lines = {r.pos: r.line for r in snapshots.normalize(snapshots.snapshot_records(polls)).collect()}
    first = json.loads(lines[0], object_pairs_hook=list)
    assert [k for k, _ in first] == schemas.LAKE_KEYS
    assert dict(first)["Description"] == [("b", 1), ("a", [2, [("d", 3), ("c", 4)]])]
    second = json.loads(lines[1])
    assert second["Description"] == "text é \"quoted\"" and second["Latitude"] == 0.0001
    assert second["Comment"] is None and second["County"] == "Unknown" and second["processing_time"] is None
