"""Continuous archive and publish, as two queries with separate checkpoints.

The archive query handles each arriving poll once (an append-only ledger of handled poll ids is checked
first): it writes
the stamped array of every non-empty valid poll and records the outcome of empty or invalid ones.  The
publish query streams the archive folder itself, so a poll is published only after its archive file exists,
and a failed publish never touches the archive.  A poll in the publish ledger is never sent again, however
often its batch or its archive file is replayed; only a crash between sending and recording a batch can repeat
that batch's messages.  Published counts go to a second ledger; the two ledgers
together give one outcome row per poll.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions import jsontext
from roadpulse.operators import snapshots
from roadpulse.plans import publish
from roadpulse.sources import archive
from roadpulse.streaming import common

# The publisher polled the feed every seven minutes; both queries default to that interval.
DEFAULT_TRIGGER = {"processingTime": "7 minutes"}
ARCHIVE_LEDGER_SCHEMA = "poll_id string, archived boolean"
PUBLISH_LEDGER_SCHEMA = "poll_id string, published bigint, rejected bigint"


def _write_ledger(rows: DataFrame, ledger: str, batch_id: int) -> None:
    # Append-only: a replayed batch writes the same rows again, and readers take distinct rows.
    rows.write.mode("append").parquet(ledger)


def archive_batch(spark: SparkSession, polls: DataFrame, archive_root: str, ledger: str, batch_id: int) -> None:
    handled = common.read_optional(spark, ledger, ARCHIVE_LEDGER_SCHEMA).select("poll_id")
    fresh = snapshots.distinct_polls(polls).join(handled, "poll_id", "left_anti")
    parsed = snapshots.parse_polls(fresh).persist()
    try:
        archive.write_archive(archive.archive_arrays(parsed.where("valid")), archive_root)
        outcome = parsed.select("poll_id", (F.col("valid") & (F.size("records") > 0)).alias("archived"))
        _write_ledger(outcome, ledger, batch_id)
    finally:
        parsed.unpersist()


def publish_batch(files: DataFrame, sink: publish.TopicSink, ledger: str, batch_id: int, now=None) -> None:
    spark = files.sparkSession
    sent = common.read_optional(spark, ledger, PUBLISH_LEDGER_SCHEMA).select("poll_id")
    records = files.dropDuplicates(["poll_id"]).join(sent, "poll_id", "left_anti").select(
        "poll_id", F.posexplode(jsontext.element_texts(F.col("value"))).alias("pos", "record"),
    ).persist()
    try:
        publish.publish_records(records, sink, now)
        _write_ledger(publish.poll_counts(records), ledger, batch_id)
    finally:
        records.unpersist()


def start_archiver(polls: DataFrame, archive_root: str, ledgers: str, checkpoint: str, trigger: dict | None = None):
    """The archive query over a streaming frame of ``(poll_id, polled_at, payload)`` rows."""
    def on_polls(df: DataFrame, batch_id: int) -> None:
        polls = df.persist()
        try:
            archive_batch(df.sparkSession, polls, archive_root, f"{ledgers}/archived", batch_id)
        finally:
            polls.unpersist()
    return common.start(polls, on_polls, checkpoint, trigger or DEFAULT_TRIGGER)


def start_publisher(spark: SparkSession, archive_root: str, sink: publish.TopicSink, ledgers: str,
                    checkpoint: str, now=None, trigger: dict | None = None):
    """The publish query over archive files as they appear."""
    files = (spark.readStream.schema(archive.READ_SCHEMA).option("wholetext", True).options(**common.ANY_AGE)
             .option("basePath", archive_root).text(archive_root))

    def on_files(df: DataFrame, batch_id: int) -> None:
        publish_batch(df, sink, f"{ledgers}/published", batch_id, now)
    return common.start(files, on_files, checkpoint, trigger or DEFAULT_TRIGGER)


def stream_archive_publish(spark: SparkSession, polls: DataFrame, archive_root: str, sink: publish.TopicSink,
                           ledgers: str, checkpoints: str, now=None, trigger: dict | None = None):
    """Start both queries with their own checkpoints; returns ``(archive_query, publish_query)``."""
    archiver = start_archiver(polls, archive_root, ledgers, f"{checkpoints}/archive", trigger)
    publisher = start_publisher(spark, archive_root, sink, ledgers, f"{checkpoints}/publish", now, trigger)
    return archiver, publisher


def outcomes(spark: SparkSession, ledgers: str) -> DataFrame:
    """One row per handled poll: ``(poll_id, archived, published, rejected)``."""
    archived = common.read_optional(spark, f"{ledgers}/archived", ARCHIVE_LEDGER_SCHEMA).distinct()
    published = common.read_optional(spark, f"{ledgers}/published", PUBLISH_LEDGER_SCHEMA).distinct()
    return archived.join(published, "poll_id", "left").select(
        "poll_id", "archived",
        F.coalesce("published", F.lit(0)).cast("bigint").alias("published"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
    )
