"""Events that leave the feed and return, and what changes from one version of an event to the next."""

import datetime
import json

from roadpulse import jobs, schemas
from roadpulse.plans import insights


def at(minute: int) -> datetime.datetime:
    return datetime.datetime(2024, 5, 1, 12, minute)


def presence_of(spark, folder, polls):
    spark.createDataFrame(polls, schemas.FEED_POLL_SCHEMA).write.parquet(f"{folder}/feed_polls.parquet")
    rows = jobs.event_current_presence(spark, folder).collect()
    return {r.ID: (r.is_current, r.last_seen_at) for r in rows}, len(rows)


def test_events_leave_and_return_with_the_feed(spark, scratch_dir):
    # Made-up feed responses; the last three are failed polls, which end no event.
    polls = [
        ("a", at(0), json.dumps([{"ID": 1}, {"ID": "2"}, {"ID": 3}, {"ID": 3}])),
        ("b", at(10), json.dumps([{"ID": 2}, {"ID": 2.5}, {"ID": "x"}, {"ID": None}, {"ID": 10**20}])),
        ("c", at(20), json.dumps([{"ID": "1"}, {"County": "Kings"}])),
        ("c", at(20), json.dumps([{"ID": "1"}, {"County": "Kings"}])),
        ("d", at(30), "[]"), ("e", at(40), '{"error": 1}'), ("f", at(50), '[{"ID": 2}'),
    ]
    found, rows = presence_of(spark, scratch_dir, polls)
    assert found == {1: (True, at(20)), 2: (False, at(10)), 3: (False, at(0))} and rows == 3


def test_a_newest_response_without_ids_ends_every_event(spark, scratch_dir):
    found, _ = presence_of(spark, scratch_dir, [("a", at(0), '[{"ID": 7}]'), ("b", at(1), "[{}]")])
    assert found == {7: (False, at(0))}


def test_no_responses_give_no_events(spark, scratch_dir):
    assert presence_of(spark, scratch_dir, []) == ({}, 0)


def raw_rows(spark, *rows):
    return spark.createDataFrame([tuple(row.get(c) for c in schemas.RAW_COLUMNS) for row in rows], schemas.RAW_SCHEMA)


def test_change_history_lists_each_changed_column(spark):
    first = {"ID": 1, "RoadwayName": "I-90", "LastUpdated": at(0), "ingestion_time": at(1), "EventType": "roadwork",
             "Latitude": 0.0001, "County": None}
    second = {**first, "LastUpdated": at(5), "Latitude": 42.5, "County": "Erie", "IsFullClosure": True}
    third = {**second, "LastUpdated": at(9), "EventType": "closures", "County": "erie"}
    unnamed = {**first, "LastUpdated": at(7), "RoadwayName": None, "Severity": "Major"}
    raw = raw_rows(spark, third, first, second, second, unnamed, {**first, "ID": 2})
    rows = {(r.LastUpdated, r.EventType, r.previous_updated, r.column_name, r.old_value, r.new_value)
            for r in insights.event_change_history(raw).collect()}
    assert rows == {
        (at(5), "roadwork", at(0), "Latitude", "0.0001", "42.5"),
        (at(5), "roadwork", at(0), "County", None, "Erie"),
        (at(5), "roadwork", at(0), "IsFullClosure", None, "true"),
        (at(9), "closures", at(5), "EventType", "roadwork", "closures"),
        (at(9), "closures", at(5), "County", "Erie", "erie"),
    }
