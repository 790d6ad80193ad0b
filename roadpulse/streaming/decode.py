"""Consuming the event topic and decoding each message, exactly once per offset.

Each micro-batch covers a fixed offset range (recorded in the checkpoint before it runs), and its decoded
rows and rejects are written to folders named by the batch id with overwrite, so a batch replayed after a
restart replaces its own output instead of adding to it.
"""

from pyspark.sql import DataFrame

from roadpulse.operators import messages
from roadpulse.streaming import common

DEFAULT_TRIGGER = {"processingTime": "1 minute"}


def kafka_stream(spark, bootstrap_servers: str, topic: str, options: dict | None = None) -> DataFrame:
    """The event topic as a stream (requires Spark's Kafka connector on the classpath)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def stream_decode_messages(records: DataFrame, events_path: str, rejects_path: str, checkpoint: str,
                           now=None, trigger: dict | None = None):
    """Start decoding a stream of topic records ``(key, value, topic, partition, offset, ...)``."""
    def batch(df: DataFrame, batch_id: int) -> None:
        records = df.persist()  # decoded rows and rejects are two writes over one read of the source
        try:
            events, rejects = messages.decode(records, now)
            events.write.mode("overwrite").parquet(f"{events_path}/batch={batch_id}")
            rejects.write.mode("overwrite").parquet(f"{rejects_path}/batch={batch_id}")
        finally:
            records.unpersist()
    return common.start(records, batch, checkpoint, trigger or DEFAULT_TRIGGER)
