"""Feed responses ("snapshots") to records, normalised records and stamped records.

A landed response is one row ``(poll_id, polled_at, payload)`` whose payload should be a JSON array of
objects.  Each response is kept in one row until it is split, so a poll is never spread across tasks:
per-poll work (the update-time carry, archive arrays, profiles) either runs on the array in place or on
exploded rows that are still partitioned by ``poll_id``, with no further shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.functions import jsontext, times

BAD_PAYLOAD = "payload is not a JSON array of objects"
# A value that is an object or array, or a string that starts like one.
BRACKETED_VALUE = r':\s*"?[{\[]'
# Keys whose values are written as the feed has them; both times follow from the effective update time.
WRITTEN_KEYS = [k for k in schemas.LAKE_KEYS if k not in ("LastUpdated", "ingestion_time")]


def distinct_polls(polls: DataFrame) -> DataFrame:
    """Each ``poll_id`` once: a response delivered twice is the same row twice."""
    return polls.dropDuplicates(["poll_id"])


def _valid(payload: Column) -> Column:
    """True when the payload is a JSON array whose elements are all objects (``[]`` included).

    Parsed as an array of objects, a payload that is not an array, or holds a non-object element, gives null;
    a JSON ``null`` element gives a null object.  The payload is parsed as the first of two such arrays: nothing
    follows it when the second is found intact.
    """
    pair = F.from_json(F.concat(F.lit("["), payload, F.lit(',[{"end":"end"}]]')), "array<array<struct<end:string>>>",
                       jsontext.STRICT)
    # Inside a one-element array the parse is taken once, however often it is referred to.
    intact = F.transform(F.array(pair), lambda p: (F.size(p) == 2) & (F.get(F.get(p, F.lit(1)), F.lit(0))["end"] == "end")
                         & F.forall(F.get(p, F.lit(0)), lambda element: element.isNotNull()))
    return F.coalesce(intact[0], F.lit(False))


def parse_polls(polls: DataFrame) -> DataFrame:
    """``(poll_id, polled_at, records, valid)``: ``records`` holds each element's JSON text in array order;
    ``valid`` is true when the payload is a JSON array whose elements are all objects (``[]`` included)."""
    payload = F.col("payload")
    return polls.select(
        "poll_id", "polled_at",
        jsontext.element_texts(payload).alias("records"),
        _valid(payload).alias("valid"),
    )


def valid_polls(polls: DataFrame) -> DataFrame:
    """Distinct, parsed polls whose payload is a JSON array of objects."""
    return parse_polls(distinct_polls(polls)).where("valid").drop("valid")


def rejected_polls(polls: DataFrame) -> DataFrame:
    """Distinct polls whose payload is not a JSON array of objects, with the reason."""
    parsed = distinct_polls(polls).select("poll_id", "polled_at", "payload", _valid(F.col("payload")).alias("valid"))
    return parsed.where(~F.col("valid")).select("poll_id", "polled_at", "payload", F.lit(BAD_PAYLOAD).alias("reason"))


def explode_records(parsed: DataFrame) -> DataFrame:
    """One row per record ``(poll_id, polled_at, pos, record)``; ``[]`` gives no rows."""
    return parsed.select("poll_id", "polled_at", F.posexplode("records").alias("pos", "record"))


def snapshot_records(polls: DataFrame) -> DataFrame:
    """Records of every valid poll, each poll once."""
    return explode_records(valid_polls(polls))


def _parsed(records: DataFrame) -> DataFrame:
    checked = records.withColumn("_rewrites", jsontext.may_rewrite_numbers(F.col("record")))
    return checked.withColumns({
        "_keys": jsontext.object_keys(F.col("record")),
        "_texts": jsontext.text_map(F.col("record")),
        "_values": jsontext.marked_variant_map(F.col("record"), F.col("_rewrites")),
        # Only a record in which a value starts with a bracket needs its values as texts to be written.
        "_bracketed": F.when(F.col("record").rlike(BRACKETED_VALUE), jsontext.text_map(F.col("record"))),
    })


def own_update_time() -> Column:
    """A record's own ``LastUpdated``: a JSON number of Unix seconds within years 1 to 9999, else null."""
    value = jsontext.as_written(F.to_json(F.col("_values")["LastUpdated"]))
    seconds = F.when(value.rlike(r"^-?[0-9]"), value.try_cast("decimal(38,6)"))
    return times.seconds_to_timestamp_checked(seconds)


def with_update_time(records: DataFrame, carry_forward: bool = True) -> DataFrame:
    """Adds ``effective_updated``: the record's own update time, else (with ``carry_forward``) the nearest
    earlier record's in the same poll, else the poll time.

    The carry is a running ``last(..., ignorenulls)`` over the poll ordered by position; rows of a poll are
    already co-located by the poll dedup, so the window adds no shuffle.
    """
    parsed = _parsed(records).withColumn("_own", own_update_time())
    if carry_forward:
        w = Window.partitionBy("poll_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        carried = F.last("_own", ignorenulls=True).over(w)
    else:
        carried = F.col("_own")
    return parsed.withColumn("effective_updated", F.coalesce(carried, F.col("polled_at")))


def carry_forward_updated(polls: DataFrame, carry_forward: bool = True) -> DataFrame:
    """Per record, the effective update time; ``ingestion_time`` always equals it."""
    rows = with_update_time(snapshot_records(polls), carry_forward)
    return rows.select(
        "poll_id", "pos", F.col("effective_updated").alias("LastUpdated"),
        F.col("effective_updated").alias("ingestion_time"),
    )


def _present(key: str) -> Column:
    return F.array_contains(F.col("_keys"), key)


def _fallback_id() -> Column:
    return jsontext.uuid_text(F.col("poll_id"), F.col("pos"))


def id_fallback(records: DataFrame) -> DataFrame:
    """``(poll_id, pos, ID, generated)``: the record's ``ID`` as text, or a UUID text derived from poll and
    position when the key is absent (an explicit null stays null)."""
    parsed = records.withColumns({
        "_keys": jsontext.object_keys(F.col("record")),
        "_texts": jsontext.text_map(F.col("record")),
    })
    return parsed.select(
        "poll_id", "pos", normalized_text("ID").alias("ID"), (~_present("ID")).alias("generated"),
    )


def normalized_text(key: str) -> Column:
    """Text value of one allow-listed key after normalisation.

    Present keys keep their value as text (an explicit null stays null); absent keys become ``'Unknown'``,
    except ``ID`` (a UUID text derived from poll and position) and ``processing_time`` (null).
    ``LastUpdated`` and ``ingestion_time`` are the effective update time as ISO text.
    """
    value = F.col("_texts")[key]
    if key in ("LastUpdated", "ingestion_time"):
        return times.iso_text(F.col("effective_updated"))
    if key == "ID":
        return F.when(_present(key), value).otherwise(_fallback_id())
    if key == "processing_time":
        return F.when(_present(key), value)
    return F.when(_present(key), value).otherwise(F.lit("Unknown"))


def normalized_literal(key: str) -> Column:
    """JSON literal of one allow-listed key in a lake line: present values keep their JSON type, objects and arrays
    the order of their keys.  Numbers may be marked (see ``jsontext.as_written``)."""
    if key in ("LastUpdated", "ingestion_time"):
        return jsontext.json_quote(times.iso_text(F.col("effective_updated")))
    value = F.to_json(F.col("_values")[key])
    nested = F.col("_bracketed").isNotNull() & value.rlike(r"^[{\[]")
    present = F.when(nested, F.col("_bracketed")[key]).otherwise(value)
    if key == "ID":
        absent = jsontext.json_quote(_fallback_id())
    elif key == "processing_time":
        absent = F.lit("null")
    else:
        absent = F.lit('"Unknown"')
    return F.coalesce(present, absent)


def _normalized_variant(key: str) -> Column:
    """One allow-listed key's normalised value as a variant (null only for an absent processing_time)."""
    if key in ("LastUpdated", "ingestion_time"):
        return times.iso_text(F.col("effective_updated")).cast("variant")
    if key == "ID":
        absent = _fallback_id().cast("variant")
    elif key == "processing_time":
        absent = F.lit(None).cast("variant")
    else:
        absent = F.lit("Unknown").cast("variant")
    return F.coalesce(F.col("_values")[key], absent)


def _values_json() -> Column:
    """The allow-listed keys' normalised values as one JSON object in lake order."""
    return F.to_json(F.struct(*[_normalized_variant(k).alias(k) for k in schemas.LAKE_KEYS]),
                     {"ignoreNullFields": "false"})


def _spaced(line: Column) -> Column:
    """A lake line without nested objects, with a space after each colon and comma between its members.  Quotes inside
    strings are escaped, so only a key matches."""
    first, *others = schemas.LAKE_KEYS
    spaced = F.regexp_replace(line, f',"({"|".join(others)})":', ', "$1": ')
    return F.concat(F.lit(f'{{"{first}": '), F.substr(spaced, F.lit(len(first) + 5)))


def normalized_line(values_json: Column) -> Column:
    """The lake line: one JSON object with the 26 allow-listed keys in lake order.

    Written by one ``to_json`` over the values as variants (``values_json``), with marked numbers put back as they were
    written.  Variants store object keys sorted, so a record of which an allow-listed value may be an object or array
    (its text starts with ``{`` or ``[``) is written key by key from the original text instead.
    """
    exact = jsontext.json_object([jsontext.json_member(k, normalized_literal(k)) for k in schemas.LAKE_KEYS])
    bracketed = F.map_filter("_bracketed", lambda key, text: key.isin(WRITTEN_KEYS) & text.rlike(r"^[{\[]"))
    by_key = F.col("_bracketed").isNotNull() & (F.size(bracketed) > 0)
    return (F.when(by_key, jsontext.as_written(exact))
            .when(F.col("_rewrites"), _spaced(jsontext.as_written(values_json)))
            .otherwise(values_json))


def normalize(records: DataFrame, carry_forward: bool = True) -> DataFrame:
    """Normalised records: ``poll_id, polled_at, pos``, the 26 allow-listed keys as text, and ``line``, the
    record as one JSON object with those keys in lake order.  Other keys are dropped; nothing is trimmed."""
    rows = with_update_time(records, carry_forward).withColumn("_json", _values_json())
    return rows.select(
        "poll_id", "polled_at", "pos",
        *[normalized_text(k).alias(k) for k in schemas.LAKE_KEYS],
        normalized_line(F.col("_json")).alias("line"),
    )


def normalize_defaults(polls: DataFrame, carry_forward: bool = True) -> DataFrame:
    """Normalised text columns per record of every valid poll."""
    return normalize(snapshot_records(polls), carry_forward).select("poll_id", "pos", *schemas.LAKE_KEYS)


def stamp_text(polled_at: Column) -> Column:
    return jsontext.json_quote(times.iso_text(polled_at))


def stamp_ingestion(polls: DataFrame) -> DataFrame:
    """Every record with ``ingestion_time`` set to its poll time as ISO text (in place, or added last)."""
    rows = snapshot_records(polls)
    return rows.select(
        "poll_id", "pos",
        jsontext.with_member(F.col("record"), "ingestion_time", stamp_text(F.col("polled_at"))).alias("record"),
    )
