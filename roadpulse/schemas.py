"""Column lists and schemas shared by every job.

The raw table has a fixed 26-column layout plus its ``updated_day`` partition column; staging and the marts
rename and reorder a subset.  Messages have their own 24-field layout.
"""

from pyspark.sql import types as T

# The raw table's 26 data columns, in table order, with their Spark types.
RAW_FIELDS = [
    ("ID", T.LongType()),
    ("SourceId", T.StringType()),
    ("Organization", T.StringType()),
    ("RoadwayName", T.StringType()),
    ("DirectionOfTravel", T.StringType()),
    ("Description", T.StringType()),
    ("Reported", T.LongType()),
    ("LastUpdated", T.TimestampType()),
    ("StartDate", T.LongType()),
    ("PlannedEndDate", T.LongType()),
    ("LanesAffected", T.StringType()),
    ("Latitude", T.DoubleType()),
    ("Longitude", T.DoubleType()),
    ("LatitudeSecondary", T.DoubleType()),
    ("LongitudeSecondary", T.DoubleType()),
    ("EventType", T.StringType()),
    ("EventSubType", T.StringType()),
    ("IsFullClosure", T.BooleanType()),
    ("Severity", T.StringType()),
    ("Comment", T.StringType()),
    ("EncodedPolyline", T.StringType()),
    ("Recurrence", T.StringType()),
    ("County", T.StringType()),
    ("State", T.StringType()),
    ("ingestion_time", T.TimestampType()),
    ("processing_time", T.TimestampType()),
]
RAW_COLUMNS = [name for name, _ in RAW_FIELDS]
RAW_TYPES = dict(RAW_FIELDS)
PARTITION_COLUMN = "updated_day"
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])
RAW_TABLE_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField(PARTITION_COLUMN, T.DateType(), True)])

# Columns that must be present in every raw row.
REQUIRED_COLUMNS = ["ID", "LastUpdated", "ingestion_time"]

# One event version is identified by this triple; one event by the pair.
VERSION_KEY = ["ID", "LastUpdated", "EventType"]
EVENT_KEY = ["ID", "EventType"]

# The 26 feed keys kept by normalisation, in the order they are written to lake lines.
LAKE_KEYS = [
    "ID", "SourceId", "Organization", "RoadwayName", "DirectionOfTravel", "Description", "Reported",
    "LastUpdated", "StartDate", "PlannedEndDate", "LanesAffected", "Latitude", "Longitude",
    "LatitudeSecondary", "LongitudeSecondary", "EventType", "EventSubType", "IsFullClosure", "Severity",
    "Comment", "EncodedPolyline", "Recurrence", "County", "State", "processing_time", "ingestion_time",
]

# Staging column order; fact and dimension move LastUpdated after Reported.
STAGING_COLUMNS = [
    "event_id", "ID", "SourceId", "Organization", "Latitude", "Longitude", "LatitudeSecondary",
    "LongitudeSecondary", "RoadwayName", "DirectionOfTravel", "County", "State", "lanesAffected",
    "IsFullClosure", "LastUpdated", "EventType", "EventSubType", "Severity", "Reported", "StartDate",
    "PlannedEndDate", "ingestion_time", "processing_time",
]
FACT_COLUMNS = [
    "event_id", "ID", "SourceId", "Organization", "Latitude", "Longitude", "LatitudeSecondary",
    "LongitudeSecondary", "RoadwayName", "DirectionOfTravel", "County", "State", "lanesAffected",
    "IsFullClosure", "EventType", "EventSubType", "Severity", "Reported", "LastUpdated", "StartDate",
    "PlannedEndDate", "ingestion_time", "processing_time",
]
DIM_COLUMNS = ["traffic_event_key"] + FACT_COLUMNS[1:]

# Documented value lists for the accepted-values check.
EVENT_TYPES = ["roadwork", "closures", "accidentsAndIncidents"]
DIRECTIONS = [
    "None", "All Directions", "Northbound", "Eastbound", "Southbound", "Westbound", "Inbound", "Outbound",
    "Both Directions",
]

# The 22 mandatory fields of an event message, in declared order, then its two optional times.
MESSAGE_FIELDS = [
    "ID", "RegionName", "Severity", "RoadwayName", "DirectionOfTravel", "Description", "Location",
    "LanesAffected", "LanesStatus", "PrimaryLocation", "SecondaryLocation", "FirstArticleCity", "SecondCity",
    "EventType", "EventSubType", "MapEncodedPolyline", "LastUpdated", "Latitude", "Longitude", "PlannedEndDate",
    "Reported", "StartDate",
]
MESSAGE_TIMES = ["ingestion_time", "processing_time"]

# The five fields of a ride message, in declared order.
RIDE_FIELDS = [
    ("PULocationID", T.LongType()),
    ("DOLocationID", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("tpep_pickup_datetime", T.LongType()),
]

# Envelope of one landed feed response, and of one record read from a message topic.
FEED_POLL_SCHEMA = T.StructType([
    T.StructField("poll_id", T.StringType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
LAKE_LINE_SCHEMA = T.StructType([
    T.StructField("poll_day", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])
