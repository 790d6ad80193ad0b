"""The snapshot archive: one JSON array file per non-empty poll, every record stamped with the poll time.

Layout under the archive root::

    archive_time=<yyyyMMdd_HHmmss>/poll_id=<poll id>/part-....txt

The folder names carry the poll time label and keep two polls of the same second apart.  Each file holds the
poll's stamped array as one JSON text.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse import session
from roadpulse.functions import jsontext, times
from roadpulse.operators import snapshots
from roadpulse.sources import tables

READ_SCHEMA = "value string, archive_time string, poll_id string"


def archive_arrays(parsed: DataFrame) -> DataFrame:
    """``(archive_time, poll_id, array)`` for valid, non-empty parsed polls; records are stamped in place
    on the array, without splitting the poll."""
    stamp = snapshots.stamp_text(F.col("polled_at"))
    stamped = F.transform("records", lambda record: jsontext.with_new_member(record, "ingestion_time", stamp))
    by_key = F.exists("records", lambda record: F.contains(record, F.lit('"ingestion_time"')))
    stamped = F.when(by_key, jsontext.with_member_each(F.col("records"), "ingestion_time", stamp)).otherwise(stamped)
    return parsed.where(F.size("records") > 0).select(
        times.archive_label(F.col("polled_at")).alias("archive_time"),
        "poll_id",
        F.concat(F.lit("["), F.array_join(stamped, ", "), F.lit("]")).alias("array"),
    )


def write_archive(arrays: DataFrame, root: str) -> None:
    """One file per poll; rewriting a poll replaces only its own file."""
    tables.write_text_partitions(arrays.repartition("archive_time", "poll_id"), root, "archive_time", "poll_id")


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """``(archive_time, poll_id, pos, record)`` for every archived record."""
    files = spark.read.schema(READ_SCHEMA).option("wholetext", True).text(root)
    return files.select(
        "archive_time", "poll_id",
        F.posexplode(jsontext.element_texts(F.col("value"))).alias("pos", "record"),
    )


def infer_table(spark: SparkSession, root: str) -> DataFrame:
    """The archived records as a table: columns are the union of keys, missing values null, types
    inferred by Spark's JSON reader (nested objects become structs).  The records are first written as lines of few
    files, since the reader goes through its files twice."""
    lines = session.fresh_dir(spark, "archived-records")
    try:
        read_archive(spark, root).select("record").write.text(lines)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "ingestion_time string")  # nothing is archived
    table = spark.read.option("maxStringLen", jsontext.STRICT["maxStringLen"]).json(lines)
    return table.drop("archive_time", "poll_id") if table.columns else spark.createDataFrame([], "ingestion_time string")
