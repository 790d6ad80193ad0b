"""Streams that meet old files, replayed batches and odd rows; JSON that only looks like JSON."""

import os

import pytest
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.functions import jsontext
from roadpulse.operators import snapshots
from roadpulse.plans import publish
from roadpulse.streaming import archive_publish
from roadpulse.sources import tables


def test_replayed_publishing_sends_nothing_again(spark, sf0001, scratch_dir):
    polls = spark.read.parquet(f"{sf0001}/feed_polls.parquet")
    root, topic, ledgers = (os.path.join(scratch_dir, n) for n in ("archive", "topic", "ledgers"))
    sink = publish.TopicSink(format="parquet", path=topic)
    files = lambda: (spark.read.schema("value string, archive_time string, poll_id string")
                     .option("wholetext", True).text(root))
    archive_publish.archive_batch(spark, polls, root, f"{ledgers}/archived", 0)
    archive_publish.publish_batch(files(), sink, f"{ledgers}/published", 0)
    sent = spark.read.parquet(topic).count()
    assert sent > 0
    archive_publish.archive_batch(spark, polls, root, f"{ledgers}/again", 0)  # as if its ledger had not been written
    archive_publish.publish_batch(files(), sink, f"{ledgers}/published", 1)
    assert spark.read.parquet(topic).count() == sent


# Made-up payloads; the last one holds a value of 21 million characters.
@pytest.mark.parametrize("payload, valid", [
    ('[{"a":1}]', True), ("[]", True), ('[{"a":1}] junk', False), ('[{"a":1}][{"b":2}]', False), ("[{'a':1}]", False),
    ('[{"a":NaN}]', False), ('{"a":1}', False), ("", False), ('[{"a":"' + "z" * 21_000_000 + '"}]', True),
], ids=range(9))
def test_polls_are_one_json_array(spark, payload, valid):
    polls = spark.createDataFrame([("p", payload)], "poll_id string, payload string").withColumn(
        "polled_at", F.timestamp_seconds(F.lit(0)))
    assert snapshots.rejected_polls(polls).count() == (not valid)


def test_one_value_check_handles_null(spark):
    row = spark.range(1).select(jsontext.is_one_value(F.lit(None).cast("string")), jsontext.is_one_value(F.lit("1],[2")))
    assert tuple(row.head()) == (False, False)


def test_very_long_values_are_archived_and_published(spark, scratch_dir):
    # A made-up record whose description is longer than JSON parsers accept by default.
    fields = ", ".join(f'"{name}": null' for name in schemas.MESSAGE_FIELDS if name != "Description")
    row = spark.range(1).select(
        F.lit("long").alias("poll_id"), F.lit("2024-05-01 12:00:00").cast("timestamp").alias("polled_at"),
        F.concat(F.lit(f'[{{{fields}, "Description": "'), F.repeat(F.lit("x"), 21_000_000), F.lit('"}]')).alias("payload"))
    sink = publish.TopicSink(format="parquet", path=f"{scratch_dir}/topic", rejects=f"{scratch_dir}/rejects")
    outcome = publish.archive_and_publish(spark, row, f"{scratch_dir}/archive", sink).collect()
    assert [(r.archived, r.published, r.rejected) for r in outcome] == [(True, 1, 0)]
    assert spark.read.parquet(f"{scratch_dir}/topic").select(F.length("value")).first()[0] > 21_000_000
