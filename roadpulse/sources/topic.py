"""Publishing message values to a topic.

Messages are unkeyed: the ``key`` column is null.  The sink is Spark's Kafka connector by default
(``format='kafka'`` with ``kafka.bootstrap.servers`` in ``options``).  Any other file format writes the same
``(key, value, topic)`` rows to ``path``, which is how topic output is kept when no broker is attached.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

DEFAULT_TOPIC = "ny-traffic-events"


def topic_records(values: DataFrame, topic: str) -> DataFrame:
    return values.select(F.lit(None).cast("binary").alias("key"), "value", F.lit(topic).alias("topic"))


def publish(values: DataFrame, topic: str = DEFAULT_TOPIC, format: str = "kafka", options: dict | None = None,
            path: str | None = None) -> int:
    """Send one message per row of ``values`` (a binary ``value`` column); returns the number sent.

    The count is observed while the rows are written, so the messages are produced only once.
    """
    observed = Observation("published")
    records = topic_records(values, topic).observe(observed, F.count(F.lit(1)).alias("published"))
    writer = records.write.format(format).options(**(options or {}))
    if format == "kafka":
        writer.save()
    else:
        writer.mode("append").save(path)
    return int(observed.get["published"])
