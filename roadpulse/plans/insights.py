"""Further views over the models: daily county counts, event lifecycles, change histories and events left on
the live map.

The live report keeps every event for ever, and the county report groups by full timestamps; these views
answer the questions those two leave open.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse import schemas
from roadpulse.functions import labels, times
from roadpulse.operators import dedup

DEFAULT_STALE_SECONDS = 7 * 24 * 3600


def report_county_daily(staging: DataFrame, zone: str = times.DEFAULT_LOCAL_ZONE) -> DataFrame:
    """Versions and distinct events per local calendar day (of ``ingestion_time`` in ``zone``), event type
    and county label."""
    day = F.to_date(times.to_local_time(F.col("ingestion_time"), zone)).alias("local_day")
    return staging.groupBy(day, "EventType", labels.label_missing(F.col("County")).alias("County")).agg(
        F.count(F.lit(1)).alias("data_points"),
        F.countDistinct("ID").alias("events"),
    )


def event_lifecycle(staging: DataFrame) -> DataFrame:
    """Per event ``(ID, EventType)``: its first and last update, first and last ingestion, number of
    versions and of distinct positions (an event that moved has several)."""
    position = F.struct("RoadwayName", "Latitude", "Longitude")
    return staging.groupBy("ID", "EventType").agg(
        F.min("LastUpdated").alias("first_updated"),
        F.max("LastUpdated").alias("last_updated"),
        F.min("ingestion_time").alias("first_ingested"),
        F.max("ingestion_time").alias("last_ingested"),
        F.count(F.lit(1)).alias("versions"),
        F.countDistinct(position).alias("positions"),
    )


def newest_update(raw: DataFrame):
    """The newest ``max_date`` of the live report, which is the newest update of any raw row with a roadway: one
    aggregated value from a scan of two columns."""
    return raw.where(F.col("RoadwayName").isNotNull()).agg(F.max("LastUpdated")).first()[0]


def stale_live_events(live_report: DataFrame, as_of, max_age_seconds: int = DEFAULT_STALE_SECONDS) -> DataFrame:
    """Live-report rows whose current version is older than ``max_age_seconds`` at ``as_of``.

    Rows without a current version (a null type) are not judged.
    """
    as_of_col = F.lit(as_of).cast("timestamp")
    age = F.unix_seconds(as_of_col) - F.unix_seconds(F.col("current_date"))
    return live_report.select(
        "ID", "RoadwayName", "Latitude", "Longitude", "EventType", "current_date", age.alias("age_seconds"),
    ).where(F.col("age_seconds") > F.lit(max_age_seconds))


# Columns that differ from version to version by their nature, or name the event itself.
NOT_COMPARED = ["ID", "LastUpdated", "ingestion_time", "processing_time"]


def _value_text(value: Column, kind: T.DataType) -> Column:
    return labels.plain_decimal(value) if isinstance(kind, T.DoubleType) else value.cast("string")


def event_change_history(raw: DataFrame) -> DataFrame:
    """What changed from one version of an event (an ``ID``) to the next: a row per version and differing column,
    with the old and new value as text.

    Versions are those staging keeps, in order of update, ingestion and type.  Two nulls are equal, text is
    compared exactly, and an event's first version has no rows.
    """
    compared = [c for c in schemas.RAW_COLUMNS if c not in NOT_COMPARED]
    versions = dedup.dedup_versions(raw.where(F.col("RoadwayName").isNotNull()))
    in_order = Window.partitionBy("ID").orderBy(
        *[F.col(c).asc_nulls_first() for c in ("LastUpdated", "ingestion_time", "EventType")])
    before = F.lag(F.struct("LastUpdated", *compared)).over(in_order)
    pairs = versions.withColumn("_before", before).where(F.col("_before").isNotNull())
    changes = [
        F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.struct(
            F.lit(c).alias("column_name"),
            _value_text(F.col("_before")[c], schemas.RAW_TYPES[c]).alias("old_value"),
            _value_text(F.col(c), schemas.RAW_TYPES[c]).alias("new_value"),
        ))
        for c in compared
    ]
    return pairs.select(
        "ID", "LastUpdated", "EventType", F.col("_before")["LastUpdated"].alias("previous_updated"),
        F.explode(F.array_compact(F.array(*changes))).alias("_change"),
    ).select("ID", "LastUpdated", "EventType", "previous_updated", "_change.*")
