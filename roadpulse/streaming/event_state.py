"""One row per event with its newest state, kept up to date from the event topic.

Newest is decided by the message's own update time, then by where it stands in the topic, never by when it
arrives.  The newest of several rows is the same in whatever order and however often they are merged, so each
micro-batch only writes the newest message it saw of each event, into a folder named by the batch; a replayed
batch writes its folder again.  The state is the newest row per event over all folders.

After every ``MERGE_EVERY`` batches the state is written out as one merged folder and recorded as such; readers
start from the last one recorded and add the batches since.  Folders are never changed once readers use them.  The
state and the stream's checkpoint belong together: a new checkpoint needs a new state folder.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.functions import times
from roadpulse.operators import dedup, messages
from roadpulse.streaming import common

DEFAULT_TRIGGER = {"processingTime": "1 minute"}
MERGE_EVERY = 60
PLACE = ["topic", "partition", "offset"]
STATE_COLUMNS = [*schemas.MESSAGE_FIELDS, *PLACE]
STATE_SCHEMA = (", ".join(f"{c} string" for c in schemas.MESSAGE_FIELDS)
                + ", topic string, partition int, offset bigint, updated_at timestamp, sent_at timestamp, batch bigint")
NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def update_time(seconds: Column) -> Column:
    """A message's ``LastUpdated`` text as a time; null unless it is a number of Unix seconds within years 1 to 9999."""
    return times.seconds_to_timestamp_checked(F.when(seconds.rlike(NUMBER), seconds.try_cast("decimal(38,6)")))


def newest_states(rows: DataFrame) -> DataFrame:
    """The newest row of each event: latest update, then latest broker time, then last place in the topic."""
    return dedup.keep_first(rows, ["ID"], [F.col(c).desc_nulls_last() for c in ("updated_at", "sent_at", *PLACE)])


def _merged_up_to(spark: SparkSession, root: str) -> int:
    """The last batch whose merged state is complete; -1 if there is none."""
    newest = common.read_optional(spark, f"{root}/merges", "merged bigint").agg(F.max("merged")).first()[0]
    return -1 if newest is None else newest


def _all_states(spark: SparkSession, root: str) -> DataFrame:
    merged = _merged_up_to(spark, root)
    since = common.read_optional(spark, f"{root}/changes", STATE_SCHEMA).where(F.col("batch") > merged)
    if merged < 0:
        return since
    return since.unionByName(spark.read.schema(STATE_SCHEMA).parquet(f"{root}/merged/batch={merged}").withColumn(
        "batch", F.lit(merged).cast("long")))


def read_event_state(spark: SparkSession, root: str) -> DataFrame:
    """The state as it is now: one row per event with its 22 fields and its message's place in the topic."""
    return newest_states(_all_states(spark, root)).select(*STATE_COLUMNS)


def _merge(spark: SparkSession, root: str, batch_id: int) -> None:
    if _merged_up_to(spark, root) >= batch_id:
        return  # a replayed batch: the merge it made is in use
    states = newest_states(_all_states(spark, root)).drop("batch")
    states.write.mode("overwrite").parquet(f"{root}/merged/batch={batch_id}")
    spark.range(1).select(F.lit(batch_id).cast("long").alias("merged")).write.mode("append").parquet(f"{root}/merges")


def stream_event_state(records: DataFrame, root: str, rejects_path: str, checkpoint: str, trigger: dict | None = None,
                       merge_every: int = MERGE_EVERY):
    """Start following a stream of topic records; invalid messages go to ``rejects_path`` with their place and reason."""
    def batch(df: DataFrame, batch_id: int) -> None:
        spark, received = df.sparkSession, df.persist()
        try:
            events, rejects = messages.decode(received, keep=("timestamp",))
            events = events.where(F.col("ID").isNotNull()).select(
                *STATE_COLUMNS, update_time(F.col("LastUpdated")).alias("updated_at"), F.col("timestamp").alias("sent_at"))
            newest_states(events).write.mode("overwrite").parquet(f"{root}/changes/batch={batch_id}")
            rejects.write.mode("overwrite").parquet(f"{rejects_path}/batch={batch_id}")
        finally:
            received.unpersist()
        if batch_id % merge_every == merge_every - 1:
            _merge(spark, root, batch_id)

    return common.start(records, batch, checkpoint, trigger or DEFAULT_TRIGGER)
