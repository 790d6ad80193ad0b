"""Reading the input tables and the library's own tables."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse import schemas, session


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables, e.g. ``raw_events`` or ``feed_polls``."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder under the checkpoint root and read back: computed once, however often it is
    used, and safe from the loss of executors."""
    path = session.fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """The raw table (26 data columns plus ``updated_day``) from a Parquet file or partitioned folder."""
    return read_written(spark, path, schemas.RAW_TABLE_SCHEMA)


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table written by a job; a table that nothing was written to yet is empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def raw_columns(df: DataFrame) -> DataFrame:
    """The 26 data columns of raw rows, in table order."""
    return df.select(*schemas.RAW_COLUMNS)


def write_raw(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write raw rows partitioned by ``updated_day``, the UTC day of ``LastUpdated``.

    ``updated_day`` is added when missing.  Rows are rebalanced by day first, so each day is written by as
    few tasks as its size needs (adaptive execution splits a large day and merges small ones) instead of
    every task writing a small file into every day.  With ``mode='overwrite'`` only the partitions present
    in ``df`` are replaced (dynamic partition overwrite); every other day stays as it was.
    """
    if schemas.PARTITION_COLUMN not in df.columns:
        df = df.withColumn(schemas.PARTITION_COLUMN, F.to_date("LastUpdated"))
    rows = df.select(*schemas.RAW_COLUMNS, schemas.PARTITION_COLUMN).hint("rebalance", schemas.PARTITION_COLUMN)
    writer = rows.write.mode(mode)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(schemas.PARTITION_COLUMN).parquet(path)


def write_text_partitions(df: DataFrame, root: str, *by: str) -> None:
    """Write text rows into a folder for each value of the columns ``by``; folders that ``root`` holds already are
    replaced, all others stay.

    Replacing moves the folders one by one on the driver, so a first write, which has none to replace, is a plain one.
    """
    writer = df.write.partitionBy(*by)
    try:
        writer.mode("error").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").text(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").text(root)


def write_table(df: DataFrame, path: str) -> None:
    """Replace a model or report table in full."""
    df.write.mode("overwrite").parquet(path)


def write_rejects(df: DataFrame, path: str) -> None:
    """Record rejected input, each row once: rows that ``path`` holds already are not written again, so a
    rerun of the same input leaves the rejects unchanged."""
    df.subtract(read_written(df.sparkSession, path, df.schema)).write.mode("append").parquet(path)


def read_rejects(spark: SparkSession, path: str, schema) -> DataFrame:
    """Distinct rejected rows written to ``path`` (empty when none were written)."""
    try:
        return spark.read.schema(schema).parquet(path).distinct()
    except AnalysisException:
        return spark.createDataFrame([], schema)
