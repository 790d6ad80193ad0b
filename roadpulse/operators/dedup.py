"""Removing repeated raw rows and picking one version per key.

Every "keep one row per group" here is ``row_number() == 1`` over a window.  Spark plans that filter as a
``WindowGroupLimit`` on both sides of the shuffle, so each map task sends at most one row per group: a hot
group (one version repeated in every poll) is cut down before it is shuffled instead of landing whole in
one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse import schemas


def distinct_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with exact duplicates removed (all 26 columns, nulls equal, text compared exactly).

    The aggregation is partial before the shuffle, so repeated rows collapse on the map side.
    """
    return raw.select(*schemas.RAW_COLUMNS).distinct()


def version_order(columns: list[str]) -> list[Column]:
    """Latest ``ingestion_time`` first (null earliest); then the remaining columns in table order,
    smallest first with nulls last, so the surviving row does not depend on input order."""
    rest = [c for c in columns if c not in schemas.VERSION_KEY and c != "ingestion_time"]
    return [F.col("ingestion_time").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in rest]


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys`` (nulls equal): the first under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dedup_versions(raw: DataFrame) -> DataFrame:
    """One raw row per version ``(ID, LastUpdated, EventType)``: the last-ingested one, ties settled by
    the other columns.  All 26 raw columns, no roadway filter."""
    rows = raw.select(*schemas.RAW_COLUMNS)
    return keep_first(rows, schemas.VERSION_KEY, version_order(schemas.RAW_COLUMNS))


def latest_per_event(versions: DataFrame) -> DataFrame:
    """One version per event ``(ID, EventType)``: latest ``ingestion_time``, then latest ``LastUpdated``,
    nulls earliest.  An ID that changed type keeps one row per type."""
    order = [F.col("ingestion_time").desc_nulls_last(), F.col("LastUpdated").desc_nulls_last()]
    return keep_first(versions, schemas.EVENT_KEY, order)
