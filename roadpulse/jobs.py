"""Ready-to-run jobs: one function per job, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the input tables as Parquet (``raw_events``, ``feed_polls``, ``lake_lines``,
``event_messages``, ``taxi_trips``).  Jobs that write (the lake, the raw table, models, archives, topics,
rejects) write below a fresh folder under the session's checkpoint root and return what they wrote, read
back.  Parameters that a scheduler would pass (a day, a clock, a type selection) take the defaults named
in each docstring.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse import schemas, session
from roadpulse.operators import (
    clearance, county_gaps, dedup, drift, messages, nearby, outlook, presence, profiling, quality, rides, shapes, snapshots, typed_load,
)
from roadpulse.plans import dashboards, ingest, insights, materialize, models, publish, reconcile, report_updates, timelines
from roadpulse.sources import archive, lake, tables

LIVE_SELECTION = None  # the live map's drop-down starts with no selection: every type counts
FRESHNESS_COLUMN = "ingestion_time"
FRESHNESS_MAX_AGE_SECONDS = 3600  # the model refresh interval
COMPACT_RECENT_DAYS = 7
UPDATE_RECENT_DAYS = 7


def _start(spark: SparkSession) -> SparkSession:
    return session.configure(spark)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.raw_columns(tables.read_table(spark, tables_dir, "raw_events"))


def _staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.staging_events(_raw(spark, tables_dir))


def _county_report(spark, tables_dir, ordered=False):
    return models.report_county(_staging(spark, tables_dir), ordered=ordered)


def _live_report(spark, tables_dir):
    return models.report_live(_staging(spark, tables_dir))


def _latest_poll_day(lines: DataFrame) -> str | None:
    """The newest poll day in the lake: the folder a scheduled load handles by default."""
    return lines.agg(F.max("poll_day")).first()[0]


# --- models -----------------------------------------------------------------------------------------------

def staging_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event version, published as the temporary view ``staging_events``."""
    _start(spark)
    _staging(spark, tables_dir).createOrReplaceTempView("staging_events")
    return spark.table("staging_events")


def staging_test_sample(spark: SparkSession, tables_dir: str, is_test_run: bool = False) -> DataFrame:
    """Staging, or at most 100 of its rows with ``is_test_run``."""
    _start(spark)
    return models.staging_events(_raw(spark, tables_dir), is_test_run=is_test_run)


def dedup_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows reduced to the last-ingested row per version, without the roadway filter."""
    _start(spark)
    return dedup.dedup_versions(_raw(spark, tables_dir))


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with exact duplicates removed (the table itself is not rewritten)."""
    _start(spark)
    return dedup.distinct_rows(_raw(spark, tables_dir))


def _built_model(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Rebuild one model table and read it back."""
    target = materialize.ModelTables(session.fresh_dir(spark, "models"))
    materialize.build_models(spark, _raw(spark, tables_dir), target, names=[name])
    return materialize.read_model(spark, target, name)


def fact_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact table of every event version, rebuilt in full and read back."""
    _start(spark)
    return _built_model(spark, tables_dir, "fact_events")


def dim_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-state dimension, rebuilt in full and read back."""
    _start(spark)
    return _built_model(spark, tables_dir, "dim_events")


def report_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County report, rebuilt in full and read back in report order."""
    _start(spark)
    return _built_model(spark, tables_dir, "report_county")


def report_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type report, rebuilt in full and read back."""
    _start(spark)
    return _built_model(spark, tables_dir, "report_type")


def report_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live map report, rebuilt in full and read back."""
    _start(spark)
    return _built_model(spark, tables_dir, "report_live")


def raw_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table's 26 data columns (the ``updated_day`` partition column is left out)."""
    _start(spark)
    return _raw(spark, tables_dir)


def filter_roadway(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with a roadway: the rows staging ranks (empty, blank and 'Unknown' names stay)."""
    _start(spark)
    return _raw(spark, tables_dir).where(F.col("RoadwayName").isNotNull())


def surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both keys of every staging row: ``event_id`` of the version and ``traffic_event_key`` of the event."""
    from roadpulse.functions import keys
    _start(spark)
    return _staging(spark, tables_dir).select(
        "ID", "LastUpdated", "EventType", "event_id", keys.traffic_event_key().alias("traffic_event_key"))


def latest_per_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging reduced to each event's last-ingested version (latest ``LastUpdated`` among equal times)."""
    _start(spark)
    return dedup.latest_per_event(_staging(spark, tables_dir))


def count_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions per local refresh time, event type and county label, unordered."""
    _start(spark)
    return _county_report(spark, tables_dir)


def sort_county_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The county counts in report order: time ascending (nulls first), then versions descending."""
    _start(spark)
    return _county_report(spark, tables_dir, ordered=True)


def count_by_roadway(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions per event type and roadway label."""
    _start(spark)
    return models.report_type(_staging(spark, tables_dir))


def count_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions and newest update per event position."""
    _start(spark)
    return models.count_by_location(_staging(spark, tables_dir))


def join_latest_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event positions joined to their event's current version (the live report by its definition)."""
    _start(spark)
    return models.join_latest_update(_staging(spark, tables_dir))


def materialize_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model build over the raw table: ``(model, rows)`` per model."""
    _start(spark)
    target = materialize.ModelTables(session.fresh_dir(spark, "models"))
    return materialize.materialize_models(spark, _raw(spark, tables_dir), target)


# --- dashboards -------------------------------------------------------------------------------------------

def dash_rows_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar chart data: county-report rows per event type (rows, not versions or events)."""
    _start(spark)
    return dashboards.rows_by_type(_county_report(spark, tables_dir))


def dash_rows_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pie chart data: county-report rows per county label."""
    _start(spark)
    return dashboards.rows_by_county(_county_report(spark, tables_dir))


def dash_total_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'Total Events' scorecard: the number of county-report rows."""
    _start(spark)
    return dashboards.total_events(_county_report(spark, tables_dir))


def dash_refreshed_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh scorecard: the earliest local refresh time in the county report."""
    _start(spark)
    return dashboards.refreshed_date(_county_report(spark, tables_dir))


def dash_county_type_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County by type matrix of summed versions for roadwork, accidentsAndIncidents and closures."""
    _start(spark)
    return dashboards.county_type_pivot(_county_report(spark, tables_dir))


def dash_type_treemap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Treemap data: summed versions per event type of the county report."""
    _start(spark)
    return dashboards.type_treemap(_county_report(spark, tables_dir))


def dash_type_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live map drop-down choices: event types with summed versions of the live report."""
    _start(spark)
    return dashboards.type_options(_live_report(spark, tables_dir))


def dash_live_total(spark: SparkSession, tables_dir: str, selection=LIVE_SELECTION) -> DataFrame:
    """'Total Events' on the live map: live-report rows under the type selection (none: all rows)."""
    _start(spark)
    return dashboards.live_total(_live_report(spark, tables_dir), selection)


def dash_map_points(spark: SparkSession, tables_dir: str, selection=LIVE_SELECTION) -> DataFrame:
    """Live map points: distinct location text, roadway and type under the type selection."""
    _start(spark)
    return dashboards.map_points(_live_report(spark, tables_dir), selection)


def _write_tiles(spark: SparkSession, tiles: dict, root: str) -> DataFrame:
    result = None
    for name, tile in tiles.items():
        path = f"{root}/{name}"
        tables.write_table(tile, path)
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("tile"), "rows")
        result = part if result is None else result.unionByName(part)
    return result


def dashboard_county_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh every county-dashboard tile from one county report: the report is built and stored once,
    each tile is then a small aggregation over the stored report.  Returns ``(tile, rows)``."""
    _start(spark)
    root = session.fresh_dir(spark, "dashboard-county")
    tables.write_table(_county_report(spark, tables_dir), f"{root}/report_county")
    report = spark.read.parquet(f"{root}/report_county")
    return _write_tiles(spark, dashboards.county_tiles(report), f"{root}/tiles")


def dashboard_live_refresh(spark: SparkSession, tables_dir: str, selection=LIVE_SELECTION) -> DataFrame:
    """Refresh the live map for a type selection: options, total, points and the refresh time.  Both
    reports come from one stored staging table.  Returns ``(tile, rows)``."""
    _start(spark)
    root = session.fresh_dir(spark, "dashboard-live")
    tables.write_table(_staging(spark, tables_dir), f"{root}/staging")
    staged = spark.read.parquet(f"{root}/staging")
    tables.write_table(models.report_live(staged), f"{root}/report_live")
    tables.write_table(models.report_county(staged, ordered=False), f"{root}/report_county")
    tiles = dashboards.live_tiles(spark.read.parquet(f"{root}/report_live"),
                                  spark.read.parquet(f"{root}/report_county"), selection)
    return _write_tiles(spark, tiles, f"{root}/tiles")


def approx_distinct_events_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct events per county label (HyperLogLog++, 1% relative standard deviation)."""
    _start(spark)
    return dashboards.approx_distinct_events_by_county(_staging(spark, tables_dir))


def report_county_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions and distinct events per local day, event type and county label."""
    _start(spark)
    return insights.report_county_daily(_staging(spark, tables_dir))


def event_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event: first and last update and ingestion, versions and distinct positions."""
    _start(spark)
    return insights.event_lifecycle(_staging(spark, tables_dir))


def stale_live_events(spark: SparkSession, tables_dir: str, as_of=None,
                      max_age_seconds: int = insights.DEFAULT_STALE_SECONDS) -> DataFrame:
    """Live-map rows whose current version is older than a week at ``as_of`` (default: the newest update in
    the report)."""
    _start(spark)
    live = _live_report(spark, tables_dir)
    return insights.stale_live_events(live, as_of or insights.newest_update(_raw(spark, tables_dir)), max_age_seconds)


def event_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event version, the columns that changed since the version before, with old and new values."""
    _start(spark)
    return insights.event_change_history(_raw(spark, tables_dir))


def duplicate_events(spark: SparkSession, tables_dir: str, metres: float = nearby.DEFAULT_METRES) -> DataFrame:
    """Per event, the group of events of the same type, place and time that the feed lists under other IDs."""
    _start(spark)
    return nearby.duplicate_events(models.dim_events(_staging(spark, tables_dir)), metres)


def fill_missing_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each event without a county, that of the nearest event with one, and the distance to it."""
    _start(spark)
    return county_gaps.fill_missing_county(models.dim_events(_staging(spark, tables_dir)))


def active_events_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each moment at which the number of events under way changes, per event type."""
    _start(spark)
    return timelines.active_events_over_time(models.dim_events(_staging(spark, tables_dir)))


def distinct_events_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct events per day, week and four weeks, from stored daily summaries."""
    _start(spark)
    return timelines.distinct_events_by_period(tables.stored(timelines.daily_event_sketches(_raw(spark, tables_dir)), "event-sketches"))


def road_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points and length of each event's road shape; shapes that cannot be decoded are written to rejects."""
    _start(spark)
    versions = dedup.dedup_versions(_raw(spark, tables_dir).where(F.col("RoadwayName").isNotNull()))
    found, rejects = shapes.road_shapes(dedup.latest_per_event(versions))
    tables.write_rejects(rejects, session.fresh_dir(spark, "rejects"))
    return found


def update_reports(spark: SparkSession, tables_dir: str, since: datetime.datetime | None = None) -> DataFrame:
    """Reports stored before ``since`` (default: a week before the newest ingestion) brought up to date from the raw rows
    ingested after it; returns the report rows that changed."""
    _start(spark)
    raw = _raw(spark, tables_dir)
    if since is None:
        week = UPDATE_RECENT_DAYS * 24 * 3600 * 1_000_000
        since_micros = F.lit(raw.agg(F.max(F.unix_micros("ingestion_time")) - week).first()[0]).cast("long")
    else:
        since_micros = F.unix_micros(F.lit(since).cast("timestamp"))
    is_new = F.coalesce(F.unix_micros("ingestion_time") >= since_micros, F.lit(False))
    target = materialize.ModelTables(session.fresh_dir(spark, "models"))
    materialize.build_models(spark, raw.where(~is_new), target)
    return report_updates.update_reports(spark, raw, is_new, target)


# --- data quality -----------------------------------------------------------------------------------------

def _fact_and_dim(spark, tables_dir):
    """Fact and dimension built once from raw and read back, as the key checks run on stored models."""
    target = materialize.ModelTables(session.fresh_dir(spark, "models"))
    materialize.build_models(spark, _raw(spark, tables_dir), target, names=["fact_events", "dim_events"])
    return materialize.read_fact(spark, target), materialize.read_model(spark, target, "dim_events")


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated event_id in the fact table or traffic_event_key in the dimension (empty passes)."""
    _start(spark)
    return quality.check_unique(*_fact_and_dim(spark, tables_dir))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact or dimension rows whose key is null (empty passes)."""
    _start(spark)
    return quality.check_not_null(*_fact_and_dim(spark, tables_dir))


def check_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows lacking ID, LastUpdated or ingestion_time, with the missing names."""
    _start(spark)
    return quality.check_required(_raw(spark, tables_dir))


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event types and directions outside the documented lists, with row counts."""
    _start(spark)
    return quality.check_accepted_values(_raw(spark, tables_dir))


def check_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with a latitude or longitude outside the valid degree ranges."""
    _start(spark)
    return quality.check_coordinates(_raw(spark, tables_dir))


def source_freshness(spark: SparkSession, tables_dir: str, as_of=None,
                     max_age_seconds: int = FRESHNESS_MAX_AGE_SECONDS,
                     column: str = FRESHNESS_COLUMN) -> DataFrame:
    """Age of the newest raw row at ``as_of`` (default: now) against ``max_age_seconds``."""
    _start(spark)
    as_of = F.current_timestamp() if as_of is None else as_of
    return quality.source_freshness(_raw(spark, tables_dir), as_of, max_age_seconds, column)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per data-quality check over raw and the models, eight rows."""
    _start(spark)
    return quality.quality_report(_raw(spark, tables_dir), *_fact_and_dim(spark, tables_dir))


# --- feed snapshots ---------------------------------------------------------------------------------------

def _polls(spark, tables_dir):
    return tables.read_table(spark, tables_dir, "feed_polls")


def snapshot_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record of every valid poll; bad payloads are quarantined by poll id."""
    _start(spark)
    polls = _polls(spark, tables_dir)
    rejects = snapshots.rejected_polls(polls)
    tables.write_rejects(rejects, session.fresh_dir(spark, "snapshot-rejects"))
    return snapshots.snapshot_records(polls)


def normalize_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records normalised to the 26 allow-listed fields as text."""
    _start(spark)
    return snapshots.normalize_defaults(_polls(spark, tables_dir))


def carry_forward_updated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed record, its effective update time (own, carried within the poll, or poll time)."""
    _start(spark)
    return snapshots.carry_forward_updated(_polls(spark, tables_dir))


def event_current_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event, whether the newest good feed response still lists it, and when it was last listed."""
    _start(spark)
    path = session.fresh_dir(spark, "last-listings")
    listings = presence.last_listings(_polls(spark, tables_dir))
    tables.write_table(listings, path)
    return presence.current_presence(tables.read_written(spark, path, listings.schema))


def clearance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long ended events stayed in the feed, per event type and county."""
    _start(spark)
    return clearance.clearance_report(tables.stored(clearance.event_listings(_polls(spark, tables_dir)), "listings"))


def clearance_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every event now in the feed, its age and how much longer it will probably last."""
    _start(spark)
    return outlook.clearance_outlook(tables.stored(clearance.event_listings(_polls(spark, tables_dir)), "listings"))


def feed_key_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and key, how many event records carry the key and with what kind of value."""
    _start(spark)
    return drift.feed_key_drift(_polls(spark, tables_dir))


def feed_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each span in which every poll failed, with the time without data."""
    _start(spark)
    return timelines.feed_outages(_polls(spark, tables_dir))


def id_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed record, its ``ID`` text, or a generated UUID text when the key is absent."""
    _start(spark)
    return snapshots.id_fallback(snapshots.snapshot_records(_polls(spark, tables_dir)))


def batch_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll: its lake day folder, lake file name and archive label, all from the poll time (UTC)."""
    from roadpulse.functions import times
    _start(spark)
    polls = _polls(spark, tables_dir).select("poll_id", "polled_at").distinct()
    return polls.select(
        "poll_id",
        times.day_folder(F.col("polled_at")).alias("poll_day"),
        times.lake_file_name(F.col("polled_at"), F.col("poll_id")).alias("lake_file"),
        times.archive_label(F.col("polled_at")).alias("archive_time"),
    )


def stamp_ingestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records with ingestion_time set to their poll time as ISO text."""
    _start(spark)
    return snapshots.stamp_ingestion(_polls(spark, tables_dir))


def lake_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every valid poll's normalised records in a new lake and read the lines back."""
    _start(spark)
    root = session.fresh_dir(spark, "lake")
    records = snapshots.snapshot_records(_polls(spark, tables_dir))
    lake.write_lake(lake.lake_lines(snapshots.normalize(records)), root)
    return lake.read_lake(spark, root).select("poll_day", "line")


def snapshot_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every non-empty valid poll and read the archive back."""
    _start(spark)
    root = session.fresh_dir(spark, "archive")
    parsed = snapshots.valid_polls(_polls(spark, tables_dir))
    archive.write_archive(archive.archive_arrays(parsed), root)
    return archive.read_archive(spark, root).select("archive_time", "pos", "record")


def snapshot_infer_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the polls, then read the archived records as a table with inferred columns."""
    _start(spark)
    root = session.fresh_dir(spark, "archive")
    parsed = snapshots.valid_polls(_polls(spark, tables_dir))
    archive.write_archive(archive.archive_arrays(parsed), root)
    return archive.infer_table(spark, root)


# --- lake and raw table -----------------------------------------------------------------------------------

def _lake_lines(spark, tables_dir):
    return tables.read_table(spark, tables_dir, "lake_lines")


def lake_scan_day(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Lines of one poll day (default: the newest day present)."""
    _start(spark)
    lines = _lake_lines(spark, tables_dir)
    day = day or _latest_poll_day(lines)
    return lake.scan_day(lines, day)


def load_transform_hook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default load-time transform over every lake line; unparseable lines are quarantined."""
    _start(spark)
    passed, rejects = typed_load.load_transform_hook(_lake_lines(spark, tables_dir).drop("poll_day"))
    tables.write_rejects(rejects, session.fresh_dir(spark, "hook-rejects"))
    return passed


def raw_typed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lake line typed into raw rows; lines that do not type are written to rejects."""
    _start(spark)
    rows, rejects = typed_load.raw_typed_load(_lake_lines(spark, tables_dir))
    tables.write_rejects(rejects, session.fresh_dir(spark, "typed-rejects"))
    return rows


def reconcile_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the rows that loading or compaction lost and those that the lake does not explain."""
    _start(spark)
    loaded, _ = typed_load.raw_typed_load(_lake_lines(spark, tables_dir))
    return reconcile.reconcile_raw(loaded, _raw(spark, tables_dir))


def _raw_copy(spark, tables_dir) -> str:
    path = session.fresh_dir(spark, "raw")
    ingest.copy_raw(tables.read_table(spark, tables_dir, "raw_events"), path)
    return path


def raw_append_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the typed lake lines to a raw table holding ``raw_events``; duplicates stay."""
    _start(spark)
    path = _raw_copy(spark, tables_dir)
    rows, rejects = typed_load.raw_typed_load(_lake_lines(spark, tables_dir))
    ingest.append_raw(rows, path)
    return tables.read_raw(spark, path)


def raw_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact a raw table holding ``raw_events`` to distinct rows, partition by partition."""
    _start(spark)
    path = _raw_copy(spark, tables_dir)
    ingest.compact(spark, path)
    return tables.read_raw(spark, path)


def raw_compact_days(spark: SparkSession, tables_dir: str, days=None) -> DataFrame:
    """Compact only some day partitions (default: the seven newest days present)."""
    _start(spark)
    path = _raw_copy(spark, tables_dir)
    if days is None:
        newest = tables.read_raw(spark, path).agg(F.max(schemas.PARTITION_COLUMN)).first()[0]
        days = [] if newest is None else [newest - datetime.timedelta(days=i) for i in range(COMPACT_RECENT_DAYS)]
    ingest.compact(spark, path, days)
    return tables.read_raw(spark, path)


def lake_load_day(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Load one poll day of lake lines (default: the newest) into a raw table holding ``raw_events``,
    then compact it."""
    _start(spark)
    lines = _lake_lines(spark, tables_dir)
    day = day or _latest_poll_day(lines)
    path = _raw_copy(spark, tables_dir)
    ingest.lake_load_day(spark, lines, day, path, session.fresh_dir(spark, "load-rejects"))
    return tables.read_raw(spark, path)


def raw_rebuild_from_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild a raw table from every lake line."""
    _start(spark)
    path = session.fresh_dir(spark, "raw")
    ingest.raw_rebuild_from_lake(spark, _lake_lines(spark, tables_dir), path,
                                 session.fresh_dir(spark, "rebuild-rejects"))
    return tables.read_raw(spark, path)


def _ingest_paths(spark) -> ingest.IngestPaths:
    root = session.fresh_dir(spark, "ingest")
    return ingest.IngestPaths(lake=f"{root}/lake", raw=f"{root}/raw", rejects=f"{root}/rejects")


def ingest_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every feed response into an empty lake and raw table; returns the raw table."""
    _start(spark)
    paths = _ingest_paths(spark)
    ingest.ingest_snapshots(spark, _polls(spark, tables_dir), paths)
    return tables.read_raw(spark, paths.raw)


def report_live_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed responses to a live map table that leaves out the events that have ended; replaced in full and read back."""
    _start(spark)
    paths = _ingest_paths(spark)
    polls = _polls(spark, tables_dir)
    ingest.ingest_snapshots(spark, polls, paths)
    current = presence.current_presence(tables.stored(presence.last_listings(polls), "last-listings"))
    live = models.report_live(models.staging_events(tables.raw_columns(tables.read_raw(spark, paths.raw))))
    path = session.fresh_dir(spark, "live-map")
    tables.write_table(presence.still_listed(live, current), path)
    return spark.read.schema(live.schema).parquet(path)


def snapshots_to_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed responses through lake, raw and compaction to all six models: ``(stage, rows)``."""
    _start(spark)
    paths = _ingest_paths(spark)
    ingest.ingest_snapshots(spark, _polls(spark, tables_dir), paths)
    target = materialize.ModelTables(session.fresh_dir(spark, "models"))
    built = materialize.materialize_models(spark, tables.read_raw(spark, paths.raw), target)
    raw_rows = tables.read_raw(spark, paths.raw).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("raw").alias("stage"), "rows")
    rejects = _count_rejects(spark, paths.rejects).select(F.lit("rejects").alias("stage"), "rows")
    return raw_rows.unionByName(rejects).unionByName(built.withColumnRenamed("model", "stage"))


def _count_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined payloads (each poll once) plus rejected lines."""
    payloads = tables.read_rejects(spark, f"{root}/payloads", "poll_id string, polled_at timestamp, reason string")
    lines = tables.read_rejects(spark, f"{root}/lines", "file_name string, line_no int, line string, reason string")
    payload_count = payloads.agg(F.countDistinct("poll_id").alias("n"))
    line_count = lines.agg(F.count(F.lit(1)).alias("n"))
    return payload_count.unionByName(line_count).agg(F.sum("n").cast("bigint").alias("rows"))


# --- messages and publishing ------------------------------------------------------------------------------

def _file_topic(spark, name: str) -> publish.TopicSink:
    root = session.fresh_dir(spark, name)
    return publish.TopicSink(format="parquet", path=f"{root}/topic", rejects=f"{root}/rejects")


def topic_publish(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Publish every feed record to the event topic (kept as files here): ``(published, rejected)``."""
    _start(spark)
    return publish.topic_publish(spark, _polls(spark, tables_dir), _file_topic(spark, "topic"), now)


def archive_and_publish(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Archive every non-empty poll, then publish its records: one outcome row per poll."""
    _start(spark)
    root = session.fresh_dir(spark, "archive")
    return publish.archive_and_publish(spark, _polls(spark, tables_dir), root, _file_topic(spark, "topic"), now)


def message_project(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Feed records projected to the 24-field message; rejects are written with their missing keys."""
    _start(spark)
    projected, rejects = messages.project(snapshots.snapshot_records(_polls(spark, tables_dir)), now)
    tables.write_rejects(rejects, session.fresh_dir(spark, "message-rejects"))
    return projected


def messages_encode(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Feed records encoded as UTF-8 JSON event messages in declared field order."""
    _start(spark)
    values, _ = messages.encode_records(snapshots.snapshot_records(_polls(spark, tables_dir)), now)
    return values


def _topic_records(spark, tables_dir):
    return tables.read_table(spark, tables_dir, "event_messages")


def messages_decode(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Topic values decoded into event rows; bad messages are written to rejects."""
    _start(spark)
    events, rejects = messages.decode(_topic_records(spark, tables_dir), now)
    tables.write_rejects(rejects, session.fresh_dir(spark, "decode-rejects"))
    return events


def message_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each topic message, the stored event version valid when it was sent, and whether the message is older."""
    _start(spark)
    return timelines.message_versions(_topic_records(spark, tables_dir), _staging(spark, tables_dir))


def message_time_defaults(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Message times with null or absent values filled from the clock."""
    _start(spark)
    return messages.time_defaults(_topic_records(spark, tables_dir), now)


def ride_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips cast to ride rows; trips with a null ride field are written to rejects."""
    _start(spark)
    projected, rejects = rides.project(tables.read_table(spark, tables_dir, "taxi_trips"))
    rejects.write.mode("overwrite").parquet(session.fresh_dir(spark, "ride-rejects"))
    return projected


def ride_messages_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip records encoded as five-field UTF-8 JSON ride messages."""
    _start(spark)
    projected, _ = rides.project(tables.read_table(spark, tables_dir, "taxi_trips"))
    return rides.encode(projected)


# --- feed profile -----------------------------------------------------------------------------------------

def profile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed response: record count and distinct region and county names."""
    _start(spark)
    return profiling.profile_counts(_polls(spark, tables_dir))


def profile_region_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed response: sorted distinct region names, when there are at most twelve."""
    _start(spark)
    return profiling.profile_region_list(_polls(spark, tables_dir))


def profile_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed response: key names of its first record, plus the fetch stamp's key."""
    _start(spark)
    return profiling.profile_fields(_polls(spark, tables_dir))


def profile_first_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed response: its first record, stamped with the poll time."""
    _start(spark)
    return profiling.profile_first_record(_polls(spark, tables_dir))


def feed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed response: counts, region list, key names and first record in one row."""
    _start(spark)
    return profiling.feed_profile(_polls(spark, tables_dir))


# --- streams (each runs until it has caught up with its source, then returns the final table) -------------

def _stream_of(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    from roadpulse.streaming import common
    return common.file_stream(spark, common.one_file_glob(tables.table_path(tables_dir, name)), schema)


CAUGHT_UP = {"availableNow": True}


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed responses streamed into lake and raw until caught up; returns the raw table."""
    from roadpulse.streaming import common, ingest as stream_ingest_mod
    _start(spark)
    paths = _ingest_paths(spark)
    polls = _stream_of(spark, tables_dir, "feed_polls", schemas.FEED_POLL_SCHEMA)
    query = stream_ingest_mod.stream_ingest(polls, paths, session.fresh_dir(spark, "checkpoint"), CAUGHT_UP)
    common.run_until_caught_up(query)
    return common.read_optional(spark, paths.raw, schemas.RAW_TABLE_SCHEMA)


def stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows streamed into an initially empty table that never holds a duplicate."""
    from roadpulse.streaming import common, dedup as stream_dedup_mod
    _start(spark)
    path = session.fresh_dir(spark, "raw")
    rows = _stream_of(spark, tables_dir, "raw_events", schemas.RAW_TABLE_SCHEMA)
    query = stream_dedup_mod.stream_dedup(spark, rows, path, session.fresh_dir(spark, "checkpoint"), CAUGHT_UP)
    common.run_until_caught_up(query)
    return common.read_optional(spark, path, schemas.RAW_TABLE_SCHEMA)


def stream_refresh_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows streamed in, models refreshed per batch; returns ``(model, rows)`` once caught up."""
    from roadpulse.streaming import common, refresh
    _start(spark)
    root = session.fresh_dir(spark, "refresh")
    target = materialize.ModelTables(f"{root}/models")
    rows = _stream_of(spark, tables_dir, "raw_events", schemas.RAW_TABLE_SCHEMA)
    query = refresh.stream_refresh_models(rows, f"{root}/raw", target, f"{root}/checkpoint", CAUGHT_UP)
    common.run_until_caught_up(query)
    return materialize.summary(spark, target)


def stream_decode_messages(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Topic records streamed through the decoder; returns the decoded events table."""
    from roadpulse.streaming import common, decode
    _start(spark)
    root = session.fresh_dir(spark, "decode")
    records = _stream_of(spark, tables_dir, "event_messages", schemas.TOPIC_RECORD_SCHEMA)
    query = decode.stream_decode_messages(records, f"{root}/events", f"{root}/rejects", f"{root}/checkpoint", now,
                                          CAUGHT_UP)
    common.run_until_caught_up(query)
    return spark.read.parquet(f"{root}/events").drop("batch")


def stream_event_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records streamed into one row per event with its newest state; returns the state once caught up."""
    from roadpulse.streaming import common, event_state
    _start(spark)
    root = session.fresh_dir(spark, "event-state")
    records = _stream_of(spark, tables_dir, "event_messages", schemas.TOPIC_RECORD_SCHEMA)
    query = event_state.stream_event_state(records, f"{root}/state", f"{root}/rejects", f"{root}/checkpoint", CAUGHT_UP)
    common.run_until_caught_up(query)
    return event_state.read_event_state(spark, f"{root}/state")


def stream_archive_publish(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Feed responses streamed through archive and then publish; one outcome row per poll."""
    from roadpulse.streaming import archive_publish, common
    _start(spark)
    root = session.fresh_dir(spark, "archive-publish")
    sink = publish.TopicSink(format="parquet", path=f"{root}/topic", rejects=f"{root}/publish-rejects")
    polls = _stream_of(spark, tables_dir, "feed_polls", schemas.FEED_POLL_SCHEMA)
    archiver = archive_publish.start_archiver(polls, f"{root}/archive", f"{root}/ledgers",
                                              f"{root}/checkpoints/archive", CAUGHT_UP)
    common.run_until_caught_up(archiver)
    publisher = archive_publish.start_publisher(spark, f"{root}/archive", sink, f"{root}/ledgers",
                                                f"{root}/checkpoints/publish", now, CAUGHT_UP)
    common.run_until_caught_up(publisher)
    return archive_publish.outcomes(spark, f"{root}/ledgers")
