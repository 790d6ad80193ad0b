"""Bringing stored reports up to date from new raw rows, without building them again from all rows.

Only what new rows touch is worked out.  A new row can replace the kept row of its version, so for the touched
versions the kept row is determined before and after: the county and type reports change by one less in the group
it left and one more in the group it joined.  The live report shows each event's current version at every position
of the event, so its rows are worked out again for the touched events alone.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse import schemas, session
from roadpulse.functions import times
from roadpulse.plans import models
from roadpulse.plans.materialize import ModelTables, read_model
from roadpulse.sources import tables

GROUPS = {
    "county": ["DataRefreshedDate", "EventType", "County"],
    "type": ["EventType", "RoadwayName"],
    "live": ["ID", "RoadwayName", "Latitude", "Longitude", "EventType"],
}
VALUES = {"county": ["data_points"], "type": ["data_points"], "live": ["data_points", "max_date", "current_date"]}
CHANGE_COLUMNS = {
    "report": "string", "change": "string", "DataRefreshedDate": "timestamp_ntz", "EventType": "string", "County": "string",
    "RoadwayName": "string", "ID": "bigint", "Latitude": "double", "Longitude": "double", "data_points": "bigint",
    "max_date": "timestamp", "current_date": "timestamp",
}


def matching(rows: DataFrame, keys: DataFrame, columns: list[str], how: str = "left_semi") -> DataFrame:
    """``rows`` that agree with a row of ``keys`` in ``columns``, nulls being equal (with ``left_anti``: the others)."""
    renamed = keys.select(*[F.col(c).alias(f"_key_{c}") for c in columns])
    same = reduce(Column.__and__, [rows[c].eqNullSafe(renamed[f"_key_{c}"]) for c in columns])
    return rows.join(renamed, same, how)


def _differences(report: str, stored: DataFrame, current: DataFrame) -> DataFrame:
    """The rows of ``current`` and ``stored`` that differ, as changes; both hold each group once at most."""
    groups, values = GROUPS[report], F.struct(*VALUES[report])
    nothing = F.lit(None).cast(current.select(values.alias("values")).schema["values"].dataType)
    sides = stored.select(*groups, values.alias("old"), nothing.alias("new")).unionByName(
        current.select(*groups, nothing.alias("old"), values.alias("new")))
    found = sides.groupBy(*groups).agg(F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new"))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    shown = found.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        change.alias("change"), *groups, F.coalesce("new", "old").alias("_values")).select("change", *groups, "_values.*")
    given = {"report": F.lit(report)} | {c: F.col(c) for c in shown.columns}
    return shown.select(*[given.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in CHANGE_COLUMNS.items()])


def report_changes(raw: DataFrame, is_new: Column, stored: dict[str, DataFrame],
                   zone: str = times.DEFAULT_LOCAL_ZONE) -> DataFrame:
    """What the rows of ``raw`` for which ``is_new`` holds change in the ``stored`` reports (by their names in
    ``GROUPS``), which were built from all others: one row per inserted, deleted or updated report row."""
    rows = raw.select(*schemas.RAW_COLUMNS).where(F.col("RoadwayName").isNotNull())
    is_new = F.coalesce(is_new, F.lit(False))
    touched = tables.stored(rows.where(is_new).select(*schemas.VERSION_KEY).distinct(), "touched-versions")
    versions = tables.stored(matching(rows, touched, schemas.VERSION_KEY), "touched-rows")
    before, after = models.staging_events(versions.where(~is_new)), models.staging_events(versions)

    changes = []
    counted = {"county": lambda staged: models.report_county(staged, zone, ordered=False), "type": models.report_type}
    for report, count in counted.items():
        groups = GROUPS[report]
        moved = count(after).unionByName(count(before).withColumn("data_points", -F.col("data_points")))
        moved = moved.groupBy(*groups).agg(F.sum("data_points").alias("data_points")).where("data_points <> 0")
        old = matching(stored[report], moved, groups)
        new = old.unionByName(moved).groupBy(*groups).agg(F.sum("data_points").alias("data_points")).where("data_points > 0")
        changes.append(_differences(report, old, new))
    events = touched.select(*schemas.EVENT_KEY).distinct()
    live = models.report_live(models.staging_events(matching(rows, events, schemas.EVENT_KEY)))
    changes.append(_differences("live", matching(stored["live"], events, schemas.EVENT_KEY), live))
    return reduce(DataFrame.unionByName, changes)


def applied(stored: DataFrame, changes: DataFrame, report: str) -> DataFrame:
    """A stored report with its changes made."""
    own = changes.where(F.col("report") == report)
    return matching(stored, own, GROUPS[report], "left_anti").unionByName(
        own.where(F.col("change") != "delete").select(*stored.columns))


def update_reports(spark: SparkSession, raw: DataFrame, is_new: Column, target: ModelTables,
                   zone: str = times.DEFAULT_LOCAL_ZONE) -> DataFrame:
    """Make the three stored reports equal to a rebuild from all of ``raw`` and return the changes made.

    The reports are small beside the raw table.  Each is written anew beside the old one first, so that a failure
    while working it out leaves the stored report as it was.
    """
    stored = {report: read_model(spark, target, f"report_{report}") for report in GROUPS}
    scratch = session.fresh_dir(spark, "report-updates")
    tables.write_table(report_changes(raw, is_new, stored, zone), f"{scratch}/changes")
    changes = spark.read.parquet(f"{scratch}/changes")
    for report, rows in stored.items():
        tables.write_table(applied(rows, changes, report), f"{scratch}/{report}")
        tables.write_table(spark.read.schema(rows.schema).parquet(f"{scratch}/{report}"), target.path(f"report_{report}"))
    return changes
