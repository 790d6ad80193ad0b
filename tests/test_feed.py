"""Feed responses: splitting, normalising, carrying update times, stamping and profiling, checked against
plain-Python versions over whole test tables."""

import json

import pytest

from roadpulse import jobs
from roadpulse.operators import profiling, snapshots
from tests import brute
from tests.helpers import UUID_RE, assert_multiset_equal, naive_utc, same_text, table_rows

TABLE_SETS = ["sf001", "odd"]


@pytest.fixture(params=TABLE_SETS)
def tables_dir(request):
    return request.getfixturevalue(request.param)


def _polls(tables_dir):
    return brute.distinct_polls(table_rows(tables_dir, "feed_polls"))


def test_snapshot_explode_matches_python(spark, tables_dir):
    got = [(r.poll_id, r.pos, brute.parse_ordered(r.record)) for r in jobs.snapshot_explode(spark, tables_dir).collect()]
    want = []
    for p in _polls(tables_dir):
        for pos, rec in enumerate(brute.poll_records(p["payload"]) or []):
            want.append((p["poll_id"], pos, brute.ordered(rec)))
    assert_multiset_equal(got, want)


def test_bad_payloads_are_rejected_by_poll(spark, tables_dir):
    polls = spark.read.parquet(f"{tables_dir}/feed_polls.parquet")
    got = {r.poll_id for r in snapshots.rejected_polls(polls).collect()}
    want = {p["poll_id"] for p in _polls(tables_dir) if brute.poll_records(p["payload"]) is None}
    assert got == want and want


def test_normalize_defaults_matches_python(spark, tables_dir):
    got = {(r["poll_id"], r["pos"]): r.asDict() for r in jobs.normalize_defaults(spark, tables_dir).collect()}
    want = {(r["poll_id"], r["pos"]): r for p in _polls(tables_dir) for r in brute.normalize(p)}
    assert got.keys() == want.keys()
    for key, w in want.items():
        g = got[key]
        for k in brute.LAKE_KEYS:
            if k == "ID" and w[k] is None:
                assert UUID_RE.match(g[k]), (key, g[k])
            else:
                assert same_text(g[k], w[k]), (key, k, g[k], w[k])


def test_carry_forward_matches_python(spark, tables_dir):
    got = [(r.poll_id, r.pos, r.LastUpdated, r.ingestion_time) for r in
           jobs.carry_forward_updated(spark, tables_dir).collect()]
    want = []
    for p in _polls(tables_dir):
        records = brute.poll_records(p["payload"]) or []
        for pos, eff in enumerate(brute.effective_updates(records, p["polled_at"])):
            want.append((p["poll_id"], pos, naive_utc(eff), naive_utc(eff)))
    assert_multiset_equal(got, want)


def test_stamp_ingestion_keeps_order_and_types(spark, tables_dir):
    got = [(r.poll_id, r.pos, brute.parse_ordered(r.record)) for r in jobs.stamp_ingestion(spark, tables_dir).collect()]
    want = []
    for p in _polls(tables_dir):
        for pos, rec in enumerate(brute.poll_records(p["payload"]) or []):
            want.append((p["poll_id"], pos, brute.ordered(brute.stamp(rec, p["polled_at"]))))
    assert_multiset_equal(got, want)


def test_profiles_match_python(spark, tables_dir):
    rows = {r.poll_id: r for r in jobs.feed_profile(spark, tables_dir).collect()}
    valid = [p for p in _polls(tables_dir) if brute.poll_records(p["payload"]) is not None]
    assert set(rows) == {p["poll_id"] for p in valid}
    for p in valid:
        records = brute.poll_records(p["payload"])
        row = rows[p["poll_id"]]
        regions = set(brute.region_values(records, "RegionName"))
        assert row.records == len(records)
        assert row.regions == len(regions)
        assert row.counties == len(set(brute.region_values(records, "CountyName")))
        if not records:
            assert row.region_list is None and row.fields is None and row.first_record is None
            continue
        expected_list = sorted(r for r in regions if r is not None) + ([None] if None in regions else [])
        assert row.region_list == (expected_list if len(regions) <= 12 else None)
        first = brute.stamp(records[0], p["polled_at"])
        assert row.fields == list(first.keys())
        assert brute.parse_ordered(row.first_record) == brute.ordered(first)


def test_profile_pieces_agree_with_whole_profile(spark, sf001):
    whole = {r.poll_id: r for r in jobs.feed_profile(spark, sf001).collect()}
    for r in jobs.profile_counts(spark, sf001).collect():
        assert (r.records, r.regions, r.counties) == (whole[r.poll_id].records, whole[r.poll_id].regions,
                                                      whole[r.poll_id].counties)
    for r in jobs.profile_region_list(spark, sf001).collect():
        assert r.regions == whole[r.poll_id].region_list
    for r in jobs.profile_fields(spark, sf001).collect():
        assert r.fields == whole[r.poll_id].fields
    for r in jobs.profile_first_record(spark, sf001).collect():
        assert r.record == whole[r.poll_id].first_record


def test_region_list_limit(spark):
    # Made-up poll for the test: thirteen distinct region names.
    payload = json.dumps([{"RegionName": f"R{i:02d}"} for i in range(13)])
    polls = spark.createDataFrame([("p1", None, payload)], "poll_id string, polled_at timestamp, payload string")
    assert profiling.profile_region_list(polls).first().regions is None
    assert profiling.profile_region_list(polls, limit=13).first().regions == [f"R{i:02d}" for i in range(13)]


def test_id_fallback_and_batch_labels(spark, tables_dir):
    got = {(r.poll_id, r.pos): (r.ID, r.generated) for r in jobs.id_fallback(spark, tables_dir).collect()}
    for p in _polls(tables_dir):
        for pos, rec in enumerate(brute.poll_records(p["payload"]) or []):
            value, generated = got[(p["poll_id"], pos)]
            if "ID" in rec:
                assert not generated and same_text(value, brute.text_of(rec["ID"]))
            else:
                assert generated and UUID_RE.match(value)
    labels = {r.poll_id: r for r in jobs.batch_labels(spark, tables_dir).collect()}
    for p in _polls(tables_dir):
        t = brute.as_utc(p["polled_at"])
        row = labels[p["poll_id"]]
        assert row.poll_day == t.strftime("%Y%m%d") and row.archive_time == t.strftime("%Y%m%d_%H%M%S")
        assert row.lake_file.startswith(f"events-{t.strftime('%Y%m%d-%H%M%S')}-") and row.lake_file.endswith(".json")
