"""Physical plans: filters reach the scan, top-1 per group is limited before the shuffle, aggregations stay
hash-based, staging is computed once per report, and no job evaluates Python per row."""

import datetime
import json
import os

import pytest

from roadpulse import jobs, schemas
from roadpulse.operators import snapshots
from roadpulse.plans import models
from roadpulse.sources import archive, tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _raw(spark, tables_dir):
    return spark.read.parquet(f"{tables_dir}/raw_events.parquet").select(*schemas.RAW_COLUMNS)


def test_staging_filters_at_scan_and_limits_before_shuffle(spark, sf001):
    text = plan(models.staging_events(_raw(spark, sf001)))
    assert "PushedFilters: [IsNotNull(RoadwayName)]" in text
    assert "WindowGroupLimit" in text and "Partial" in text and "Final" in text


def test_report_live_reads_staging_once_with_hash_aggregation(spark, sf001):
    text = plan(models.report_live(models.staging_events(_raw(spark, sf001))))
    assert text.count("FileScan parquet") == 1
    assert "SortAggregate" not in text and "HashAggregate" in text
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_reports_use_partial_aggregation(spark, sf001):
    staged = models.staging_events(_raw(spark, sf001))
    for report in (models.report_county(staged, ordered=False), models.report_type(staged)):
        text = plan(report)
        assert "partial_count" in text and "SortAggregate" not in text


def test_lake_scan_pushes_the_day_filter(spark, sf001):
    assert "PushedFilters: [IsNotNull(poll_day), EqualTo(poll_day," in plan(jobs.lake_scan_day(spark, sf001))


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

LAZY_JOBS = [
    "staging_events", "dedup_versions", "distinct_rows", "dash_rows_by_type", "dash_county_type_pivot",
    "dash_map_points", "approx_distinct_events_by_county", "check_unique", "check_accepted_values",
    "quality_report", "normalize_defaults", "carry_forward_updated", "stamp_ingestion", "raw_typed_load",
    "load_transform_hook", "message_project", "messages_encode", "messages_decode", "ride_messages_encode",
    "feed_profile",
]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_evaluation(spark, sf0001, name):
    text = plan(getattr(jobs, name)(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)


def test_carry_forward_adds_no_shuffle_after_poll_dedup(spark, sf0001):
    text = plan(jobs.carry_forward_updated(spark, sf0001))
    assert text.count("Exchange hashpartitioning") == 1


def test_inferred_table_is_read_from_few_files(spark, scratch_dir):
    # Made-up feed responses: an empty record, a record with a stamp of its own, a nested key named like the stamp.
    records = ['{}', '{"a": 1, "ingestion_time": 5}', '{"b": {"ingestion_time": 7}}']
    rows = [(f"p{i}", datetime.datetime(2026, 1, 1, 0, i), f"[{records[i % 3]}]") for i in range(18)]
    polls = spark.createDataFrame(rows, "poll_id string, polled_at timestamp, payload string")
    archive.write_archive(archive.archive_arrays(snapshots.valid_polls(polls)), scratch_dir)
    stamped = {r.poll_id: json.loads(r.record) for r in archive.read_archive(spark, scratch_dir).collect()}
    assert stamped["p0"] == {"ingestion_time": "2026-01-01T00:00:00"}
    assert stamped["p1"] == {"a": 1, "ingestion_time": "2026-01-01T00:01:00"}
    assert stamped["p2"] == {"b": {"ingestion_time": 7}, "ingestion_time": "2026-01-01T00:02:00"}
    table = archive.infer_table(spark, scratch_dir)
    assert table.columns == ["a", "b", "ingestion_time"] and table.count() == 18
    assert len(table.inputFiles()) < 18
