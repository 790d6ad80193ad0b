"""Feed drift: which keys the event records carry day by day, and with what kind of value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.functions import jsontext
from roadpulse.operators import snapshots
from roadpulse.sources.tables import stored

KINDS = ["null", "text", "number", "boolean", "nested"]
# Keys reported even when no record carries them: those of the event message and of the raw table.
EXPECTED_KEYS = list(dict.fromkeys(
    [*schemas.MESSAGE_FIELDS, *[c for c in schemas.RAW_COLUMNS if c not in schemas.MESSAGE_TIMES]]))


def _kind(value: Column) -> Column:
    """The kind of a variant, told by how its JSON begins."""
    begins = F.substring(F.to_json(value), 1, 1)
    return (F.when(begins == '"', "text").when(begins.isin("{", "["), "nested").when(begins.isin("t", "f"), "boolean")
            .when(begins.rlike("[-0-9]"), "number").otherwise("null"))


def feed_key_drift(polls: DataFrame) -> DataFrame:
    """Per UTC day with records and per key, the day's records and how many lack the key or carry it with each kind of
    value.  Every key seen on any day, and every expected one, has a row on every day."""
    records = snapshots.snapshot_records(polls).select(
        F.to_date("polled_at").alias("day"), jsontext.object_keys(F.col("record")).alias("keys"),
        jsontext.variant_map(F.col("record")).alias("variants"))
    # A key that a record repeats counts once.  The entry without a key counts the record itself.
    carried = F.transform(F.array_distinct("keys"), lambda k: F.struct(k.alias("key"), _kind(F.col("variants")[k]).alias("kind")))
    itself = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit("record").alias("kind")))
    entries = records.select("day", F.inline(F.concat(itself, carried)))
    counts = stored(entries.groupBy("day", "key").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in KINDS]), "feed-keys")

    days = counts.where(F.col("key").isNull()).select("day", F.col("n").alias("n_records"))
    keys = counts.where(F.col("key").isNotNull()).select("key").union(
        days.select(F.explode(F.array(*map(F.lit, EXPECTED_KEYS))))).distinct()
    first, last = days.agg(F.min(F.unix_date("day")), F.max(F.unix_date("day"))).first()
    span = F.sequence(*[F.date_from_unix_date(F.lit(d).cast("int")) for d in (first, last)])
    rows = keys.select("key", F.explode(span).alias("day")).join(days, "day").join(counts, ["day", "key"], "left")
    number = {name: F.coalesce(name, F.lit(0).cast("long")) for name in ("n", *[f"n_{kind}" for kind in KINDS])}
    return rows.select("day", "key", "n_records", (F.col("n_records") - number["n"]).alias("n_absent"),
                       *[number[f"n_{kind}"].alias(f"n_{kind}") for kind in KINDS])
