"""Plain-Python versions of the feed, lake and message jobs, row by row, to compare the Spark jobs against.

They are deliberately naive: one JSON parse per value, loops over records, no shared code with the library.
"""

import datetime
import json
import re

UTC = datetime.timezone.utc
EPOCH = datetime.datetime(1970, 1, 1, tzinfo=UTC)
MIN_SECONDS = -62135596800
MAX_SECONDS = 253402300799

LAKE_KEYS = [
    "ID", "SourceId", "Organization", "RoadwayName", "DirectionOfTravel", "Description", "Reported",
    "LastUpdated", "StartDate", "PlannedEndDate", "LanesAffected", "Latitude", "Longitude",
    "LatitudeSecondary", "LongitudeSecondary", "EventType", "EventSubType", "IsFullClosure", "Severity",
    "Comment", "EncodedPolyline", "Recurrence", "County", "State", "processing_time", "ingestion_time",
]
RAW_TYPES = [
    ("ID", "long"), ("SourceId", "str"), ("Organization", "str"), ("RoadwayName", "str"),
    ("DirectionOfTravel", "str"), ("Description", "str"), ("Reported", "long"), ("LastUpdated", "ts"),
    ("StartDate", "long"), ("PlannedEndDate", "long"), ("LanesAffected", "str"), ("Latitude", "double"),
    ("Longitude", "double"), ("LatitudeSecondary", "double"), ("LongitudeSecondary", "double"),
    ("EventType", "str"), ("EventSubType", "str"), ("IsFullClosure", "bool"), ("Severity", "str"),
    ("Comment", "str"), ("EncodedPolyline", "str"), ("Recurrence", "str"), ("County", "str"), ("State", "str"),
    ("ingestion_time", "ts"), ("processing_time", "ts"),
]
REQUIRED = {"ID", "LastUpdated", "ingestion_time"}
MESSAGE_FIELDS = [
    "ID", "RegionName", "Severity", "RoadwayName", "DirectionOfTravel", "Description", "Location",
    "LanesAffected", "LanesStatus", "PrimaryLocation", "SecondaryLocation", "FirstArticleCity", "SecondCity",
    "EventType", "EventSubType", "MapEncodedPolyline", "LastUpdated", "Latitude", "Longitude", "PlannedEndDate",
    "Reported", "StartDate",
]


def loads_ordered(text):
    return json.loads(text, object_pairs_hook=lambda pairs: [("__obj__", pairs)])


def ordered(value):
    """A JSON value with objects as lists of (key, value) pairs, so key order takes part in comparisons."""
    if isinstance(value, dict):
        return tuple((k, ordered(v)) for k, v in value.items())
    if isinstance(value, list):
        return tuple(ordered(v) for v in value)
    if isinstance(value, float) and value.is_integer():
        return int(value)
    return value


def parse_ordered(text):
    return ordered(json.loads(text))


def as_utc(ts):
    if ts is None:
        return None
    if ts.tzinfo is None:
        return ts.replace(tzinfo=UTC)
    return ts.astimezone(UTC)


def iso(ts):
    ts = as_utc(ts)
    base = f"{ts.year:04d}-{ts.month:02d}-{ts.day:02d}T{ts.hour:02d}:{ts.minute:02d}:{ts.second:02d}"
    return base + (f".{ts.microsecond:06d}" if ts.microsecond else "")


def distinct_polls(polls):
    seen = {}
    for p in polls:
        seen.setdefault(p["poll_id"], p)
    return list(seen.values())


def poll_records(payload):
    """The records of a payload, or None when it is not a JSON array of objects."""
    try:
        value = json.loads(payload)
    except ValueError:
        return None
    if not isinstance(value, list) or not all(isinstance(e, dict) for e in value):
        return None
    return value


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def own_update(record):
    v = record.get("LastUpdated")
    if is_number(v) and MIN_SECONDS <= v < MAX_SECONDS + 1:
        return EPOCH + datetime.timedelta(microseconds=round(v * 1_000_000))
    return None


def effective_updates(records, polled_at):
    last, out = None, []
    for r in records:
        own = own_update(r)
        if own is not None:
            last = own
        out.append(last if last is not None else as_utc(polled_at))
    return out


def text_of(v):
    """A JSON value as the text the jobs use: strings as they are, other values as JSON."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return repr(v)
    return json.dumps(v)


def normalize(poll):
    records = poll_records(poll["payload"]) or []
    out = []
    for pos, (r, eff) in enumerate(zip(records, effective_updates(records, poll["polled_at"]))):
        row = {"poll_id": poll["poll_id"], "pos": pos}
        line = {}
        for k in LAKE_KEYS:
            if k in ("LastUpdated", "ingestion_time"):
                row[k] = line[k] = iso(eff)
            elif k in r:
                row[k] = text_of(r[k])
                line[k] = r[k]
            elif k == "ID":
                row[k] = line[k] = None  # a generated id; its value is open
            elif k == "processing_time":
                row[k] = line[k] = None
            else:
                row[k] = line[k] = "Unknown"
        row["_line"] = line
        row["_polled_at"] = poll["polled_at"]
        out.append(row)
    return out


def stamp(record, polled_at):
    stamped = dict(record)
    stamped["ingestion_time"] = iso(polled_at)
    return stamped


def _int_text(t):
    t = t.strip()
    return int(t) if re.fullmatch(r"[+-]?\d+", t) else None


def _float_text(t):
    try:
        return float(t.strip())
    except ValueError:
        return None


ISO_DATE_TIME = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?")


def _ts_text(t):
    if not ISO_DATE_TIME.fullmatch(t):
        return None
    try:
        return as_utc(datetime.datetime.fromisoformat(t.strip()))
    except ValueError:
        return None


def type_line(line):
    """(row, reason) of a lake line: reason is None for a loadable line."""
    try:
        obj = json.loads(line)
    except ValueError:
        return None, "json"
    if not isinstance(obj, dict):
        return None, "json"
    row = {}
    for name, kind in RAW_TYPES:
        t = text_of(obj.get(name))
        if kind == "str":
            row[name] = t
            continue
        if name not in REQUIRED and (t is None or t == "Unknown"):
            row[name] = None
            continue
        if t is None:
            return None, name
        if kind == "long":
            v = _int_text(t)
        elif kind == "double":
            v = _float_text(t)
        elif kind == "bool":
            v = {"true": True, "false": False}.get(t)
        else:
            v = _ts_text(t)
        if v is None:
            return None, name
        row[name] = v
    row["updated_day"] = row["LastUpdated"].date()
    return row, None


def message_project(poll):
    records = poll_records(poll["payload"]) or []
    good, bad = [], []
    for pos, r in enumerate(records):
        missing = [k for k in MESSAGE_FIELDS if k not in r]
        if missing:
            bad.append((poll["poll_id"], pos, missing))
        else:
            good.append((poll["poll_id"], pos, [text_of(r[k]) for k in MESSAGE_FIELDS], r))
    return good, bad


def decode(value):
    """(fields, reason) of a message value."""
    try:
        text = bytes(value).decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return None, "not JSON"
    if not isinstance(obj, dict):
        return None, "not JSON"
    if set(obj) - set(MESSAGE_FIELDS) - {"ingestion_time", "processing_time"}:
        return None, "unknown key"
    if set(MESSAGE_FIELDS) - set(obj):
        return None, "missing key"
    return obj, None


def region_values(records, key):
    values = []
    for r in records:
        v = r[key] if key in r else "Unknown"
        values.append(text_of(v))
    return values
