"""How long events stay in the feed.

An event begins with the first good response that lists it and ends with the first good one after the last that
does; gaps in between count as part of it.  Events of the very first response began at an unknown time.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions import jsontext, labels
from roadpulse.operators import presence, snapshots


def _next_responses(records: DataFrame) -> DataFrame:
    """``(polled_at, next_at)`` for the time of every good response; ``next_at`` is null for the newest.

    The next time is looked up inside a day; only the first time of each day is compared across days.
    """
    times = records.select("polled_at", F.to_date("polled_at").alias("day")).distinct()
    firsts = times.groupBy("day").agg(F.min("polled_at").alias("first_at"))
    firsts = firsts.select("day", F.lead("first_at").over(Window.orderBy("day")).alias("next_day_at"))
    within = F.lead("polled_at").over(Window.partitionBy("day").orderBy("polled_at"))
    return times.withColumn("within", within).join(firsts, "day").select(
        "polled_at", F.coalesce("within", "next_day_at").alias("next_at"))


def event_listings(polls: DataFrame) -> DataFrame:
    """Every record's event and time, ``(ID, polled_at, poll_id, pos, EventType, County)``, worth storing as it is read
    more than once.  Records without an event number have a null ``ID``; they show that their response was good."""
    records = snapshots.snapshot_records(polls).withColumns({
        "_texts": jsontext.text_map(F.col("record")), "_keys": jsontext.object_keys(F.col("record"))})

    def given(key: str):
        return F.when(F.array_contains("_keys", key), F.col("_texts")[key]).otherwise("Unknown")

    return records.select(presence.event_number(F.col("record")).alias("ID"), "polled_at", "poll_id", "pos",
                          given("EventType").alias("EventType"), labels.label_missing(given("County")).alias("County"))


def event_durations(listings: DataFrame) -> DataFrame:
    """``(ID, EventType, County, first_at, last_at, ended_at)`` per event, described by its last record; ``ended_at`` is
    null while the newest good response lists it."""
    last = F.max(F.struct("polled_at", "poll_id", "pos", "EventType", "County"))
    events = listings.where(F.col("ID").isNotNull()).groupBy("ID").agg(F.min("polled_at").alias("first_at"), last.alias("last"))
    responses = _next_responses(listings)
    return events.join(responses, F.col("last.polled_at") == responses["polled_at"]).select(
        "ID", "last.EventType", "last.County", "first_at", F.col("last.polled_at").alias("last_at"), F.col("next_at").alias("ended_at"))


def clearance_report(listings: DataFrame) -> DataFrame:
    """Ended events of known start and their mean and median minutes, per event type and county."""
    start = listings.agg(F.min(F.unix_micros("polled_at"))).first()[0]
    known = F.unix_micros("first_at") > F.lit(start).cast("long")
    ended = event_durations(listings).where(F.col("ended_at").isNotNull() & known)
    minutes = (F.unix_micros("ended_at") - F.unix_micros("first_at")) / 60_000_000
    return ended.withColumn("minutes", minutes).groupBy("EventType", "County").agg(
        F.count(F.lit(1)).alias("ended_events"), F.avg("minutes").alias("mean_minutes"), F.median("minutes").alias("median_minutes"))
