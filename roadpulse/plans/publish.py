"""Archive feed responses and publish their records as event messages.

The archive is written first and publishing reads the archived records back, so nothing is published
that is not archived, and a failed publish leaves the archive in place.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.operators import messages, snapshots
from roadpulse.sources import archive, tables, topic


@dataclass
class TopicSink:
    """Where messages go: a topic name and a Spark sink (Kafka by default, or a file format and path)."""
    topic: str = topic.DEFAULT_TOPIC
    format: str = "kafka"
    options: dict = field(default_factory=dict)
    path: str | None = None
    rejects: str | None = None


def publish_records(records: DataFrame, sink: TopicSink, now=None) -> tuple[int, DataFrame]:
    """Encode and send records ``(poll_id, pos, record)``; returns the number sent and the rejects
    ``(poll_id, pos, missing)``, which are also written to ``sink.rejects`` when set."""
    values, rejects = messages.encode_records(records, now)
    sent = topic.publish(values.select("value"), sink.topic, sink.format, sink.options, sink.path)
    if sink.rejects:
        tables.write_rejects(rejects, sink.rejects)
    return sent, rejects


def topic_publish(spark: SparkSession, polls: DataFrame, sink: TopicSink, now=None) -> DataFrame:
    """Publish every record of the valid polls; one row ``(published, rejected)``."""
    records = snapshots.snapshot_records(polls).select("poll_id", "pos", "record")
    sent, rejects = publish_records(records, sink, now)
    rejected = rejects.count()
    return spark.createDataFrame([(sent, rejected)], "published bigint, rejected bigint")


def archive_and_publish(spark: SparkSession, polls: DataFrame, archive_root: str, sink: TopicSink,
                        now=None) -> DataFrame:
    """Archive each non-empty valid poll, then publish the archived records.

    Returns one row per poll id: ``archived`` (a file was written), ``published`` and ``rejected`` (records
    lacking a mandatory key).  Empty or invalid polls archive and publish nothing.
    """
    distinct = snapshots.distinct_polls(polls)
    parsed = snapshots.parse_polls(distinct).where("valid")
    archive.write_archive(archive.archive_arrays(parsed), archive_root)
    # Stored, as sending, rejecting and counting each use the records: the archive's many files are read once.
    archived = tables.stored(archive.read_archive(spark, archive_root).join(
        distinct.select("poll_id"), "poll_id", "left_semi"), "archived-records")
    publish_records(archived.select("poll_id", "pos", "record"), sink, now)
    return poll_outcomes(distinct, archived)


def poll_counts(records: DataFrame) -> DataFrame:
    """``(poll_id, published, rejected)`` from records ``(poll_id, pos, record)``: a record is published
    when it holds every mandatory message key."""
    complete = F.size(messages.missing_keys(F.json_object_keys("record"), schemas.MESSAGE_FIELDS)) == 0
    return records.groupBy("poll_id").agg(
        F.count(F.when(complete, F.lit(1))).cast("bigint").alias("published"),
        F.count(F.when(~complete, F.lit(1))).cast("bigint").alias("rejected"),
    )


def poll_outcomes(distinct_polls: DataFrame, archived: DataFrame) -> DataFrame:
    """``(poll_id, archived, published, rejected)`` for every poll from its archived records."""
    return distinct_polls.select("poll_id").join(poll_counts(archived), "poll_id", "left").select(
        "poll_id",
        F.col("published").isNotNull().alias("archived"),
        F.coalesce("published", F.lit(0)).cast("bigint").alias("published"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
    )
