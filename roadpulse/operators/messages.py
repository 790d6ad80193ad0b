"""Event messages: projecting feed records to the 24-field message, encoding to and decoding from UTF-8
JSON values.

The 22 mandatory fields must be present as keys (a null value is fine); a record lacking one is rejected on
its own, with the missing keys.  Both times are epoch milliseconds.  ``now`` is a clock value (a column or a
``datetime``), fixed per call so all rows of one run agree.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.functions import jsontext, times
from roadpulse.operators.columns import computed_once

NOT_JSON = "not JSON"
UNKNOWN_KEY = "unknown key"
MISSING_KEY = "missing key"


def clock(now=None) -> Column:
    """A clock value as a timestamp column; ``None`` means the time the query starts."""
    if now is None:
        return F.current_timestamp()
    if isinstance(now, Column):
        return now
    if isinstance(now, datetime.datetime) and now.tzinfo is None:
        now = now.replace(tzinfo=datetime.timezone.utc)
    return F.lit(now).cast("timestamp")


def missing_keys(keys: Column, required: list[str]) -> Column:
    """The ``required`` keys that ``keys`` lacks.  ``keys`` is evaluated once, not for each required key as it would be
    inside a lambda function."""
    return F.array_except(F.array(*[F.lit(k) for k in required]), keys)


def _with_message_parts(records: DataFrame) -> DataFrame:
    return computed_once(records.withColumns({
        "_keys": jsontext.object_keys(F.col("record")),
        "_texts": jsontext.text_map(F.col("record")),
    }).withColumn("_missing", missing_keys(F.col("_keys"), schemas.MESSAGE_FIELDS)))


def project(records: DataFrame, now=None) -> tuple[DataFrame, DataFrame]:
    """``(messages, rejects)`` from feed records ``(poll_id, pos, record)``.

    Message fields are text (strings unchanged, numbers as written, objects as JSON); both times are
    ``now`` in epoch milliseconds, whatever stamp the record carries.  Rejects list the missing keys.
    """
    parts = _with_message_parts(records)
    now_ms = times.now_millis(clock(now))
    messages = parts.where(F.size("_missing") == 0).select(
        "poll_id", "pos",
        *[F.col("_texts")[k].alias(k) for k in schemas.MESSAGE_FIELDS],
        now_ms.alias("ingestion_time"), now_ms.alias("processing_time"),
    )
    rejects = parts.where(F.size("_missing") > 0).select("poll_id", "pos", F.col("_missing").alias("missing"))
    return messages, rejects


def encode_records(records: DataFrame, now=None) -> tuple[DataFrame, DataFrame]:
    """``(values, rejects)``: one UTF-8 JSON value per projectable record, fields in declared order.

    The 22 fields keep the record's own JSON values and types; nulls are written, never omitted.  A value is
    written by one ``to_json`` over the fields as variants, unless a number may lose its form or a field may hold an
    object or array (its text starts with ``{`` or ``[``): then it is written field by field from the original text.
    """
    parts = _with_message_parts(records).withColumn("_variants", jsontext.variant_map(F.col("record")))
    now_ms = times.now_millis(clock(now))
    fast = F.to_json(
        F.struct(*[F.col("_variants")[k].alias(k) for k in schemas.MESSAGE_FIELDS],
                 *[now_ms.alias(k) for k in schemas.MESSAGE_TIMES]),
        {"ignoreNullFields": "false"},
    )
    members = [
        jsontext.json_member(k, F.coalesce(jsontext.json_literal(F.col("_texts"), F.col("_variants"), k),
                                           F.lit("null")))
        for k in schemas.MESSAGE_FIELDS
    ] + [jsontext.json_member(k, now_ms.cast("string")) for k in schemas.MESSAGE_TIMES]
    texts = F.col("_texts")
    by_field = jsontext.may_rewrite_numbers(F.col("record"))
    for k in schemas.MESSAGE_FIELDS:
        by_field = by_field | F.coalesce(texts[k].startswith("{") | texts[k].startswith("["), F.lit(False))
    value = F.when(by_field, jsontext.json_object(members)).otherwise(fast)
    values = parts.where(F.size("_missing") == 0).select("poll_id", "pos", F.encode(value, "UTF-8").alias("value"))
    # Finding the rejects takes a record's keys only, not its values.
    missing = missing_keys(jsontext.object_keys(F.col("record")), schemas.MESSAGE_FIELDS)
    rejects = computed_once(records.select("poll_id", "pos", missing.alias("missing"))).where(F.size("missing") > 0)
    return values, rejects


def _message_time(texts: Column, key: str, now_ms: Column) -> Column:
    text = texts[key]
    number = F.coalesce(text.try_cast("bigint"), text.try_cast("double").try_cast("bigint"))
    return F.coalesce(number, now_ms)


def _decoded(topic_records: DataFrame) -> DataFrame:
    text = F.col("value").cast("string")
    allowed = F.array(*[F.lit(k) for k in schemas.MESSAGE_FIELDS + schemas.MESSAGE_TIMES])
    parts = topic_records.withColumn("_text", F.when(F.is_valid_utf8(text), text))
    parts = parts.withColumns({
        "_keys": F.when(jsontext.is_one_value(F.col("_text")), jsontext.object_keys(F.col("_text"))),
        "_texts": jsontext.text_map(F.col("_text")),
    })
    reason = (
        F.when(F.col("_keys").isNull(), F.lit(NOT_JSON))
        .when(F.size(F.array_except(F.col("_keys"), allowed)) > 0, F.lit(UNKNOWN_KEY))
        .when(F.size(missing_keys(F.col("_keys"), schemas.MESSAGE_FIELDS)) > 0, F.lit(MISSING_KEY))
    )
    return computed_once(parts.withColumn("reason", reason))


def decode(topic_records: DataFrame, now=None, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """``(events, rejects)`` from topic records ``(topic, partition, offset, value, ...)``.

    A value is valid when it is UTF-8 text of one JSON object holding all 22 mandatory fields and no keys
    beyond them and the two times.  Fields come back as text; a null or absent time becomes ``now`` in
    epoch milliseconds, 0 is kept.  Events also carry the columns ``keep`` of their topic record.  Rejects carry
    topic, partition, offset and the reason.
    """
    parts = _decoded(topic_records)
    now_ms = times.now_millis(clock(now))
    events = parts.where(F.col("reason").isNull()).select(
        "topic", "partition", "offset", *keep,
        *[F.col("_texts")[k].alias(k) for k in schemas.MESSAGE_FIELDS],
        *[_message_time(F.col("_texts"), k, now_ms).alias(k) for k in schemas.MESSAGE_TIMES],
    )
    rejects = parts.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason")
    return events, rejects


def time_defaults(topic_records: DataFrame, now=None) -> DataFrame:
    """Message times of every valid message, a null or absent time filled with ``now``."""
    events, _ = decode(topic_records, now)
    return events.select("partition", "offset", *schemas.MESSAGE_TIMES)
