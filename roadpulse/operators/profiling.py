"""Feed smoke profile per response: counts, region list, key names and a sample record.

Everything is computed on the poll's record array in place (higher-order functions), so a poll is
profiled by the task that holds it, with no shuffle beyond the poll dedup.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import jsontext
from roadpulse.operators import snapshots

DEFAULT_REGION_LIMIT = 12


def _value_or_unknown(texts: Column, key: str) -> Column:
    return F.when(F.map_contains_key(texts, key), texts[key]).otherwise(F.lit("Unknown"))


def _distinct_values(key: str) -> Column:
    texts = F.transform("_records", jsontext.text_map)  # each record parsed once
    return F.array_distinct(F.transform(texts, lambda m: _value_or_unknown(m, key)))


def _counts() -> list[Column]:
    return [
        F.size("_records").cast("bigint").alias("records"),
        F.size(_distinct_values("RegionName")).cast("bigint").alias("regions"),
        F.size(_distinct_values("CountyName")).cast("bigint").alias("counties"),
    ]


def _region_list(limit: int) -> Column:
    regions = _distinct_values("RegionName")
    return F.when((F.size("_records") > 0) & (F.size(regions) <= limit), F.array_sort(regions))


def _fields() -> Column:
    keys = F.json_object_keys(F.col("_records")[0])
    with_stamp = F.when(F.array_contains(keys, "ingestion_time"), keys).otherwise(
        F.concat(keys, F.array(F.lit("ingestion_time"))))
    return F.when(F.size("_records") > 0, with_stamp)


def _first_record() -> Column:
    stamped = jsontext.with_member(F.col("_records")[0], "ingestion_time", snapshots.stamp_text(F.col("polled_at")))
    return F.when(F.size("_records") > 0, stamped)


def _polls(polls: DataFrame) -> DataFrame:
    return snapshots.valid_polls(polls).withColumnRenamed("records", "_records")


def profile_counts(polls: DataFrame) -> DataFrame:
    """Per valid poll: record count and distinct ``RegionName`` / ``CountyName`` values (absent counts as
    ``'Unknown'``, an explicit null as one more value)."""
    return _polls(polls).select("poll_id", *_counts())


def profile_region_list(polls: DataFrame, limit: int = DEFAULT_REGION_LIMIT) -> DataFrame:
    """Per non-empty valid poll: its distinct region names sorted by code point (null last), or null when
    there are more than ``limit``."""
    rows = _polls(polls).where(F.size("_records") > 0)
    return rows.select("poll_id", _region_list(limit).alias("regions"))


def profile_fields(polls: DataFrame) -> DataFrame:
    """Per non-empty valid poll: the first record's keys in order, plus the fetch stamp's key."""
    rows = _polls(polls).where(F.size("_records") > 0)
    return rows.select("poll_id", _fields().alias("fields"))


def profile_first_record(polls: DataFrame) -> DataFrame:
    """Per non-empty valid poll: its first record, stamped with the poll time."""
    rows = _polls(polls).where(F.size("_records") > 0)
    return rows.select("poll_id", _first_record().alias("record"))


def feed_profile(polls: DataFrame, limit: int = DEFAULT_REGION_LIMIT) -> DataFrame:
    """All of the profile in one row per valid poll; an empty poll has zero counts and nulls elsewhere."""
    return _polls(polls).select(
        "poll_id", *_counts(),
        _region_list(limit).alias("region_list"), _fields().alias("fields"), _first_record().alias("first_record"),
    )
