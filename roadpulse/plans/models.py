"""The event models: staging, fact, dimension and the county, type and live reports.

Staging is one row per event version; the other models are functions of it.  ``build_*`` functions take raw
rows (or staging) and return lazy DataFrames; the model build in ``roadpulse.plans.materialize`` writes them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.functions import keys, labels, ordering, times
from roadpulse.operators import dedup

TEST_RUN_ROWS = 100


def staging_events(raw: DataFrame, is_test_run: bool = False) -> DataFrame:
    """One row per event version.

    Raw rows with a null ``RoadwayName`` are dropped *before* ranking, so a newer row without a roadway never
    displaces an older one; empty, blank and ``'Unknown'`` names stay.  Per ``(ID, LastUpdated, EventType)``
    the last-ingested row is kept.  ``event_id`` keys the version; ``Reported``, ``StartDate`` and
    ``PlannedEndDate`` become timestamps from Unix seconds.  With ``is_test_run`` at most 100 rows are kept.
    """
    versions = dedup.dedup_versions(raw.where(F.col("RoadwayName").isNotNull()))
    staged = versions.select(
        keys.event_id().alias("event_id"),
        "ID", "SourceId", "Organization", "Latitude", "Longitude", "LatitudeSecondary", "LongitudeSecondary",
        "RoadwayName", "DirectionOfTravel", "County", "State",
        F.col("LanesAffected").alias("lanesAffected"),
        "IsFullClosure", "LastUpdated", "EventType", "EventSubType", "Severity",
        times.epoch_to_timestamp(F.col("Reported")).alias("Reported"),
        times.epoch_to_timestamp(F.col("StartDate")).alias("StartDate"),
        times.epoch_to_timestamp(F.col("PlannedEndDate")).alias("PlannedEndDate"),
        "ingestion_time", "processing_time",
    )
    if is_test_run:
        # A bounded sample for test runs; sorted so repeated test runs see the same rows.
        staged = staged.orderBy("event_id").limit(TEST_RUN_ROWS)
    return staged


def fact_events(staging: DataFrame) -> DataFrame:
    """Every event version, with ``LastUpdated`` placed after ``Reported``."""
    return staging.select(*schemas.FACT_COLUMNS)


def dim_events(staging: DataFrame) -> DataFrame:
    """Latest state per event ``(ID, EventType)``, keyed by ``traffic_event_key`` (no validity ranges)."""
    latest = dedup.latest_per_event(staging)
    return latest.withColumn("traffic_event_key", keys.traffic_event_key()).select(*schemas.DIM_COLUMNS)


def report_county(staging: DataFrame, zone: str = times.DEFAULT_LOCAL_ZONE, ordered: bool = True) -> DataFrame:
    """Versions per (local refresh time, event type, county label).

    ``DataRefreshedDate`` is ``ingestion_time`` as wall-clock time in ``zone``, converted before grouping,
    so two instants of the repeated autumn hour share a row.  A null county is labelled ``'Not Specified'``.
    Ordered by time (nulls first), then by ``data_points`` descending.
    """
    report = (
        staging.groupBy(
            times.to_local_time(F.col("ingestion_time"), zone).alias("DataRefreshedDate"),
            F.col("EventType"),
            labels.label_missing(F.col("County")).alias("County"),
        )
        .agg(F.count(F.lit(1)).alias("data_points"))
    )
    if ordered:
        report = report.orderBy(F.col("DataRefreshedDate").asc_nulls_first(), F.col("data_points").desc())
    return report


def report_type(staging: DataFrame) -> DataFrame:
    """Versions per (event type, roadway label)."""
    return (
        staging.groupBy(F.col("EventType"), labels.label_missing(F.col("RoadwayName")).alias("RoadwayName"))
        .agg(F.count(F.lit(1)).alias("data_points"))
    )


def count_by_location(staging: DataFrame) -> DataFrame:
    """Versions and newest update per event position ``(ID, roadway label, Latitude, Longitude, EventType)``."""
    return staging.groupBy(
        "ID", labels.label_missing(F.col("RoadwayName")).alias("RoadwayName"), "Latitude", "Longitude", "EventType",
    ).agg(F.count(F.lit(1)).alias("data_points"), F.max("LastUpdated").alias("max_date"))


def join_latest_update(staging: DataFrame) -> DataFrame:
    """The live report written as its definition: positions left-joined to each event's current version on
    plain equality of ``(ID, EventType)``, so a null type matches nothing.  ``report_live`` computes the same
    rows with one pass over staging; this form joins two aggregates of it."""
    latest = dedup.latest_per_event(staging).select(
        F.col("ID").alias("_id"), F.col("EventType").alias("_type"), F.col("LastUpdated").alias("current_date"))
    positions = count_by_location(staging)
    joined = positions.join(
        latest, (positions["ID"] == latest["_id"]) & (positions["EventType"] == latest["_type"]), "left")
    return joined.select(
        "ID", "RoadwayName", "Latitude", "Longitude", "EventType", "data_points", "max_date", "current_date",
    )


def report_live(staging: DataFrame) -> DataFrame:
    """Per event position: its versions, newest update there, and the update time of the event's current
    version.

    Positions ``(ID, roadway label, Latitude, Longitude, EventType)`` are hash-aggregated first (partial
    aggregation, so a hot event shrinks before the shuffle).  Each position also keeps its latest
    ``(ingestion_time, LastUpdated)`` pair, nulls earliest; the event's current version is the greatest pair
    over its positions, taken by a window over the aggregated positions, whose groups are the few places an
    event has been rather than its versions.  A null ``EventType`` never matches a current version, so its
    ``current_date`` stays null.  The column is named ``current_date`` although it holds a timestamp.
    """
    positions = (
        staging.groupBy(
            "ID", labels.label_missing(F.col("RoadwayName")).alias("RoadwayName"), "Latitude", "Longitude",
            "EventType",
        )
        .agg(
            F.count(F.lit(1)).alias("data_points"),
            F.max("LastUpdated").alias("max_date"),
            F.max(ordering.pair_rank(F.col("ingestion_time"), F.col("LastUpdated"))).alias("_latest"),
        )
    )
    current = F.max("_latest").over(Window.partitionBy("ID", "EventType"))
    return positions.select(
        "ID", "RoadwayName", "Latitude", "Longitude", "EventType", "data_points", "max_date",
        F.when(F.col("EventType").isNotNull(), ordering.second_of(current)).alias("current_date"),
    )
