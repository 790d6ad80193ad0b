"""The lake, the typed load and raw-table maintenance, checked against plain-Python versions and their laws."""

import datetime
import os
import re

import pytest

from roadpulse import jobs, schemas
from roadpulse.sources import tables
from tests import brute
from tests.helpers import UUID_RE, assert_multiset_equal, naive_utc, table_rows


@pytest.fixture(params=["sf001", "odd"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def _raw_tuple(row: dict):
    out = []
    for name in schemas.RAW_COLUMNS + ["updated_day"]:
        v = row[name]
        if isinstance(v, datetime.datetime):
            v = naive_utc(v)
        out.append(v)
    return tuple(out)


def _typed_lines(lines):
    rows, rejects = [], []
    for line in lines:
        row, reason = brute.type_line(line["line"])
        if reason:
            rejects.append((line["file_name"], line["line_no"], reason))
        else:
            rows.append(_raw_tuple(row))
    return rows, rejects


def test_lake_scan_day_reads_only_that_day(spark, sf001):
    source = table_rows(sf001, "lake_lines")
    day = max(r["poll_day"] for r in source)
    got = [(r.file_name, r.line_no, r.line) for r in jobs.lake_scan_day(spark, sf001).collect()]
    assert_multiset_equal(got, [(r["file_name"], r["line_no"], r["line"]) for r in source if r["poll_day"] == day])
    assert jobs.lake_scan_day(spark, sf001, day="19990101").count() == 0


def _expected_lake(tables_dir):
    out = []
    for p in brute.distinct_polls(table_rows(tables_dir, "feed_polls")):
        day = brute.as_utc(p["polled_at"]).strftime("%Y%m%d")
        for row in brute.normalize(p):
            out.append((day, row["pos"], row["poll_id"], brute.ordered(row["_line"])))
    return out


def test_lake_write_round_trip(spark, tables_dir):
    got = jobs.lake_write(spark, tables_dir).collect()
    want = _expected_lake(tables_dir)
    assert len(got) == len(want)

    def comparable(day, line):
        parsed = list(brute.parse_ordered(line))
        assert [k for k, _ in parsed] == brute.LAKE_KEYS
        return day, tuple((k, "<id>" if k == "ID" and isinstance(v, str) and UUID_RE.match(v) else v)
                          for k, v in parsed)

    want_cmp = [(d, tuple((k, "<id>" if k == "ID" and v is None else v) for k, v in line)) for d, _, _, line in want]
    assert_multiset_equal([comparable(r.poll_day, r.line) for r in got], want_cmp)


def _distinct(rows):
    return list(set(rows))


def test_ingest_snapshots_matches_python(spark, tables_dir):
    got = [_raw_tuple(r.asDict()) for r in jobs.ingest_snapshots(spark, tables_dir).collect()]
    typed = []
    for p in brute.distinct_polls(table_rows(tables_dir, "feed_polls")):
        for row in brute.normalize(p):
            line = dict(row["_line"])
            if line["ID"] is None:
                continue  # a generated id never types as an integer
            row_typed, reason = brute.type_line(brute.json.dumps(line))
            if reason is None:
                typed.append(_raw_tuple(row_typed))
    assert_multiset_equal(got, _distinct(typed))
    assert all(r[7] == r[24] for r in got)  # LastUpdated equals ingestion_time


def _raw_table_rows(tables_dir):
    return [_raw_tuple(r) for r in table_rows(tables_dir, "raw_events")]


def test_raw_compact_is_distinct_rows(spark, tables_dir):
    got = [_raw_tuple(r.asDict()) for r in jobs.raw_compact(spark, tables_dir).collect()]
    assert_multiset_equal(got, _distinct(_raw_table_rows(tables_dir)))


def test_raw_compact_days_touches_only_listed_days(spark, tables_dir):
    source = _raw_table_rows(tables_dir)
    days = sorted({r[-1] for r in source if r[-1] is not None})
    listed = days[-3:]
    got = [_raw_tuple(r.asDict()) for r in jobs.raw_compact_days(spark, tables_dir, days=listed).collect()]
    want = [r for r in source if r[-1] not in listed] + _distinct([r for r in source if r[-1] in listed])
    assert_multiset_equal(got, want)
    unchanged = [_raw_tuple(r.asDict()) for r in jobs.raw_compact_days(spark, tables_dir, days=[]).collect()]
    assert_multiset_equal(unchanged, source)


def test_raw_append_keeps_duplicates(spark, sf001):
    got = jobs.raw_append_partitioned(spark, sf001)
    typed, _ = _typed_lines(table_rows(sf001, "lake_lines"))
    assert_multiset_equal([_raw_tuple(r.asDict()) for r in got.collect()], _raw_table_rows(sf001) + typed)


def test_lake_load_day_then_compact(spark, tables_dir):
    source = table_rows(tables_dir, "lake_lines")
    day = max(r["poll_day"] for r in source)
    typed, _ = _typed_lines([r for r in source if r["poll_day"] == day])
    got = [_raw_tuple(r.asDict()) for r in jobs.lake_load_day(spark, tables_dir).collect()]
    assert_multiset_equal(got, _distinct(_raw_table_rows(tables_dir) + typed))


def test_raw_rebuild_from_lake(spark, tables_dir):
    typed, _ = _typed_lines(table_rows(tables_dir, "lake_lines"))
    got = [_raw_tuple(r.asDict()) for r in jobs.raw_rebuild_from_lake(spark, tables_dir).collect()]
    assert_multiset_equal(got, _distinct(typed))


def test_rewritten_text_partitions_replace_only_their_own(spark, scratch_dir):
    root = os.path.join(scratch_dir, "texts")
    for rows in ([("a", "1"), ("b", "2")], [("b", "3"), ("c", "4")]):
        tables.write_text_partitions(spark.createDataFrame(rows, "name string, value string"), root, "name")
        assert all(entry.startswith("name=") for entry in os.listdir(root))
    assert {tuple(r) for r in spark.read.text(root).select("name", "value").collect()} == {("a", "1"), ("b", "3"), ("c", "4")}
