"""The models and reports written as plain SQL over a ``raw_events`` view.

These statements state what each model returns in a second, independent form; the tests run them in DuckDB
over the same tables and compare the results with the Spark jobs.  Times are read as UTC.
"""

# Columns after the version key and ingestion_time, in raw table order: the tie-break of a version.
_TIE_BREAK = ", ".join(
    f"{c} ASC NULLS LAST"
    for c in [
        "SourceId", "Organization", "RoadwayName", "DirectionOfTravel", "Description", "Reported", "StartDate",
        "PlannedEndDate", "LanesAffected", "Latitude", "Longitude", "LatitudeSecondary", "LongitudeSecondary",
        "EventSubType", "IsFullClosure", "Severity", "Comment", "EncodedPolyline", "Recurrence", "County", "State",
        "processing_time",
    ]
)

_RAW_COLUMNS = (
    "ID, SourceId, Organization, RoadwayName, DirectionOfTravel, Description, Reported, LastUpdated, StartDate, "
    "PlannedEndDate, LanesAffected, Latitude, Longitude, LatitudeSecondary, LongitudeSecondary, EventType, "
    "EventSubType, IsFullClosure, Severity, Comment, EncodedPolyline, Recurrence, County, State, ingestion_time, "
    "processing_time"
)

_NULL = "'_dbt_utils_surrogate_key_null_'"
_TS_TEXT = (
    "strftime(LastUpdated AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || "
    "CASE WHEN epoch_us(LastUpdated) % 1000000 <> 0 THEN strftime(LastUpdated AT TIME ZONE 'UTC', '.%f') "
    "ELSE '' END || '+00'"
)

DEDUP_VERSIONS_SQL = f"""
SELECT {_RAW_COLUMNS} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ID, LastUpdated, EventType
    ORDER BY ingestion_time DESC NULLS LAST, {_TIE_BREAK}) AS rn
  FROM raw_events)
WHERE rn = 1
"""

STAGING_EVENTS_SQL = f"""
SELECT
  md5(coalesce(CAST(ID AS VARCHAR), {_NULL}) || '-' || coalesce({_TS_TEXT}, {_NULL}) || '-'
      || coalesce(EventType, {_NULL})) AS event_id,
  ID, SourceId, Organization, Latitude, Longitude, LatitudeSecondary, LongitudeSecondary, RoadwayName,
  DirectionOfTravel, County, State, LanesAffected AS lanesAffected, IsFullClosure, LastUpdated, EventType,
  EventSubType, Severity, to_timestamp(Reported) AS Reported, to_timestamp(StartDate) AS StartDate,
  to_timestamp(PlannedEndDate) AS PlannedEndDate, ingestion_time, processing_time
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ID, LastUpdated, EventType
    ORDER BY ingestion_time DESC NULLS LAST, {_TIE_BREAK}) AS rn
  FROM raw_events WHERE RoadwayName IS NOT NULL)
WHERE rn = 1
"""

_FACT_COLUMNS = (
    "ID, SourceId, Organization, Latitude, Longitude, LatitudeSecondary, LongitudeSecondary, RoadwayName, "
    "DirectionOfTravel, County, State, lanesAffected, IsFullClosure, EventType, EventSubType, Severity, Reported, "
    "LastUpdated, StartDate, PlannedEndDate, ingestion_time, processing_time"
)

FACT_EVENTS_SQL = f"""
WITH staging AS ({STAGING_EVENTS_SQL})
SELECT event_id, {_FACT_COLUMNS} FROM staging
"""

DIM_EVENTS_SQL = f"""
WITH staging AS ({STAGING_EVENTS_SQL})
SELECT md5(coalesce(CAST(ID AS VARCHAR), {_NULL}) || '-' || coalesce(EventType, {_NULL})) AS traffic_event_key,
       {_FACT_COLUMNS}
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ID, EventType ORDER BY ingestion_time DESC NULLS LAST, LastUpdated DESC NULLS LAST) AS rn
  FROM staging)
WHERE rn = 1
"""

_COUNTY_REPORT = f"""
WITH staging AS ({STAGING_EVENTS_SQL})
SELECT timezone('America/Chicago', ingestion_time) AS DataRefreshedDate, EventType,
       coalesce(County, 'Not Specified') AS County, count(*) AS data_points
FROM staging
GROUP BY 1, 2, 3
"""

REPORT_COUNTY_SQL = _COUNTY_REPORT + "ORDER BY DataRefreshedDate ASC NULLS FIRST, data_points DESC\n"

REPORT_TYPE_SQL = f"""
WITH staging AS ({STAGING_EVENTS_SQL})
SELECT EventType, coalesce(RoadwayName, 'Not Specified') AS RoadwayName, count(*) AS data_points
FROM staging
GROUP BY 1, 2
"""

REPORT_LIVE_SQL = f"""
WITH staging AS ({STAGING_EVENTS_SQL}),
positions AS (
  SELECT ID, coalesce(RoadwayName, 'Not Specified') AS RoadwayName, Latitude, Longitude, EventType,
         count(*) AS data_points, max(LastUpdated) AS max_date
  FROM staging GROUP BY 1, 2, 3, 4, 5),
latest AS (
  SELECT ID, EventType, LastUpdated FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ID, EventType ORDER BY ingestion_time DESC NULLS LAST, LastUpdated DESC NULLS LAST) AS rn
    FROM staging)
  WHERE rn = 1)
SELECT p.ID, p.RoadwayName, p.Latitude, p.Longitude, p.EventType, p.data_points, p.max_date,
       l.LastUpdated AS "current_date"
FROM positions p LEFT JOIN latest l ON p.ID = l.ID AND p.EventType = l.EventType
"""

DISTINCT_ROWS_SQL = f"SELECT DISTINCT {_RAW_COLUMNS} FROM raw_events\n"

DASH_ROWS_BY_TYPE_SQL = f"""
WITH report AS ({_COUNTY_REPORT})
SELECT EventType, count(*) AS record_count FROM report GROUP BY 1
"""

DASH_ROWS_BY_COUNTY_SQL = f"""
WITH report AS ({_COUNTY_REPORT})
SELECT County, count(*) AS record_count FROM report GROUP BY 1
"""

DASH_TOTAL_EVENTS_SQL = f"""
WITH report AS ({_COUNTY_REPORT})
SELECT count(*) AS total_events FROM report
"""

DASH_REFRESHED_DATE_SQL = f"""
WITH report AS ({_COUNTY_REPORT})
SELECT min(DataRefreshedDate) AS DataRefreshedDate FROM report
"""

DASH_COUNTY_TYPE_PIVOT_SQL = f"""
WITH report AS ({_COUNTY_REPORT})
SELECT County,
       CAST(sum(CASE WHEN EventType = 'roadwork' THEN data_points END) AS BIGINT) AS roadwork,
       CAST(sum(CASE WHEN EventType = 'accidentsAndIncidents' THEN data_points END) AS BIGINT)
         AS accidentsAndIncidents,
       CAST(sum(CASE WHEN EventType = 'closures' THEN data_points END) AS BIGINT) AS closures
FROM report GROUP BY 1
"""

DASH_TYPE_TREEMAP_SQL = f"""
WITH report AS ({_COUNTY_REPORT})
SELECT EventType, CAST(sum(data_points) AS BIGINT) AS data_points FROM report GROUP BY 1
"""

DASH_TYPE_OPTIONS_SQL = f"""
WITH report AS ({REPORT_LIVE_SQL})
SELECT EventType, CAST(sum(data_points) AS BIGINT) AS data_points FROM report GROUP BY 1
"""

DASH_LIVE_TOTAL_SQL = f"""
WITH report AS ({REPORT_LIVE_SQL})
SELECT count(*) AS total_events FROM report
"""

CHECK_REQUIRED_SQL = """
SELECT ID, SourceId, LastUpdated, ingestion_time,
       list_filter([CASE WHEN ID IS NULL THEN 'ID' END,
                    CASE WHEN LastUpdated IS NULL THEN 'LastUpdated' END,
                    CASE WHEN ingestion_time IS NULL THEN 'ingestion_time' END], lambda x: x IS NOT NULL) AS missing
FROM raw_events
WHERE ID IS NULL OR LastUpdated IS NULL OR ingestion_time IS NULL
"""

CHECK_ACCEPTED_VALUES_SQL = """
SELECT 'EventType' AS column_name, EventType AS value, count(*) AS n_records
FROM raw_events
WHERE EventType IS NOT NULL AND EventType NOT IN ('roadwork', 'closures', 'accidentsAndIncidents')
GROUP BY 1, 2
UNION ALL
SELECT 'DirectionOfTravel', DirectionOfTravel, count(*)
FROM raw_events
WHERE DirectionOfTravel IS NOT NULL AND DirectionOfTravel NOT IN ('None', 'All Directions', 'Northbound',
  'Eastbound', 'Southbound', 'Westbound', 'Inbound', 'Outbound', 'Both Directions')
GROUP BY 1, 2
"""

CHECK_COORDINATES_SQL = """
SELECT ID, LastUpdated, EventType, Latitude, Longitude
FROM raw_events
WHERE Latitude NOT BETWEEN -90 AND 90 OR Longitude NOT BETWEEN -180 AND 180
"""

CHECK_UNIQUE_SQL = f"""
WITH fact AS ({FACT_EVENTS_SQL}), dim AS ({DIM_EVENTS_SQL})
SELECT 'fact' AS model, event_id AS key_value, count(*) AS n_records
FROM fact WHERE event_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'dim', traffic_event_key, count(*)
FROM dim WHERE traffic_event_key IS NOT NULL GROUP BY 2 HAVING count(*) > 1
"""

CHECK_NOT_NULL_SQL = f"""
WITH fact AS ({FACT_EVENTS_SQL}), dim AS ({DIM_EVENTS_SQL})
SELECT 'fact' AS model, ID, LastUpdated, EventType FROM fact WHERE event_id IS NULL
UNION ALL
SELECT 'dim', ID, LastUpdated, EventType FROM dim WHERE traffic_event_key IS NULL
"""

QUALITY_REPORT_SQL = f"""
WITH uniq AS ({CHECK_UNIQUE_SQL}), nn AS ({CHECK_NOT_NULL_SQL}), req AS ({CHECK_REQUIRED_SQL}),
acc AS ({CHECK_ACCEPTED_VALUES_SQL}), coords AS ({CHECK_COORDINATES_SQL}),
counts AS (
  SELECT 'unique_fact' AS check_name, (SELECT count(*) FROM uniq WHERE model = 'fact') AS violations
  UNION ALL SELECT 'unique_dim', (SELECT count(*) FROM uniq WHERE model = 'dim')
  UNION ALL SELECT 'not_null_fact', (SELECT count(*) FROM nn WHERE model = 'fact')
  UNION ALL SELECT 'not_null_dim', (SELECT count(*) FROM nn WHERE model = 'dim')
  UNION ALL SELECT 'required', (SELECT count(*) FROM req)
  UNION ALL SELECT 'accepted_event_type',
    (SELECT coalesce(sum(n_records), 0) FROM acc WHERE column_name = 'EventType')
  UNION ALL SELECT 'accepted_direction',
    (SELECT coalesce(sum(n_records), 0) FROM acc WHERE column_name = 'DirectionOfTravel')
  UNION ALL SELECT 'coordinates', (SELECT count(*) FROM coords))
SELECT check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM counts
"""

REPORT_COUNTY_DAILY_SQL = f"""
WITH staging AS ({STAGING_EVENTS_SQL})
SELECT CAST(timezone('America/Chicago', ingestion_time) AS DATE) AS local_day, EventType,
       coalesce(County, 'Not Specified') AS County, count(*) AS data_points, count(DISTINCT ID) AS events
FROM staging
GROUP BY 1, 2, 3
"""

EVENT_LIFECYCLE_SQL = f"""
WITH staging AS ({STAGING_EVENTS_SQL})
SELECT ID, EventType, min(LastUpdated) AS first_updated, max(LastUpdated) AS last_updated,
       min(ingestion_time) AS first_ingested, max(ingestion_time) AS last_ingested, count(*) AS versions,
       count(DISTINCT (RoadwayName, Latitude, Longitude)) AS positions
FROM staging
GROUP BY 1, 2
"""

STALE_LIVE_EVENTS_SQL = f"""
WITH live AS ({REPORT_LIVE_SQL}), newest AS (SELECT max(max_date) AS as_of FROM live)
SELECT ID, RoadwayName, Latitude, Longitude, EventType, "current_date",
       epoch(as_of)::BIGINT - epoch("current_date")::BIGINT AS age_seconds
FROM live, newest
WHERE epoch(as_of)::BIGINT - epoch("current_date")::BIGINT > 604800
"""

RAW_SCAN_SQL = f"SELECT {_RAW_COLUMNS} FROM raw_events\n"

FILTER_ROADWAY_SQL = f"SELECT {_RAW_COLUMNS} FROM raw_events WHERE RoadwayName IS NOT NULL\n"

SURROGATE_KEYS_SQL = f"""
WITH staging AS ({STAGING_EVENTS_SQL})
SELECT ID, LastUpdated, EventType, event_id,
       md5(coalesce(CAST(ID AS VARCHAR), {_NULL}) || '-' || coalesce(EventType, {_NULL})) AS traffic_event_key
FROM staging
"""

LATEST_PER_EVENT_SQL = f"""
WITH staging AS ({STAGING_EVENTS_SQL})
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ID, EventType ORDER BY ingestion_time DESC NULLS LAST, LastUpdated DESC NULLS LAST) AS rn
  FROM staging)
WHERE rn = 1
"""

COUNT_BY_COUNTY_SQL = _COUNTY_REPORT

COUNT_BY_LOCATION_SQL = f"""
WITH staging AS ({STAGING_EVENTS_SQL})
SELECT ID, coalesce(RoadwayName, 'Not Specified') AS RoadwayName, Latitude, Longitude, EventType,
       count(*) AS data_points, max(LastUpdated) AS max_date
FROM staging GROUP BY 1, 2, 3, 4, 5
"""
