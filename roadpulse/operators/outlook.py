"""How much longer the events now in the feed will probably last.

Events still in the feed say something too: they have lasted at least so long.  The share of events that outlast a
duration is therefore estimated per type by the product-limit method, which counts an open event among those at risk up
to its present age.  An event's outlook is the time after which half of the events that reached its age have ended.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.operators import clearance
from roadpulse.sources.tables import stored

HALF = math.log(0.5) + 1e-9  # a share within a billionth of the half counts as reaching it
MINUTE = 60_000_000


def _half_lives(events: DataFrame) -> DataFrame:
    """``(EventType, lasted, half_gone)`` per type and distinct duration: ``half_gone`` is the duration at which the share
    of lasting events has fallen to half of what it is at ``lasted``; null when it never does.

    Shares are held as logarithms.  The windows run over one row per type and distinct duration, not over events.
    """
    counts = events.groupBy("EventType", "lasted").agg(F.count(F.lit(1)).alias("n"), F.count_if("has_ended").alias("ended"))
    longest_first = Window.partitionBy("EventType").orderBy(F.desc("lasted")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shortest_first = Window.partitionBy("EventType").orderBy("lasted").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = counts.withColumn("at_risk", F.sum("n").over(longest_first))
    lasting = F.when(F.col("ended") < F.col("at_risk"), F.log1p(-F.col("ended") / F.col("at_risk"))).otherwise(float("-inf"))
    curve = at_risk.withColumn("share", F.sum(lasting).over(shortest_first))
    # Each duration stands in the list twice: at its own share, and, looking for an answer, at half of it.
    places = curve.select("EventType", "lasted", F.explode(F.array(
        F.struct(F.col("share").alias("share"), F.lit(False).alias("asks")),
        F.struct((F.col("share") + HALF).alias("share"), F.lit(True).alias("asks")))).alias("at"))
    lower = Window.partitionBy("EventType").orderBy("at.share", "at.asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = places.withColumn("half_gone", F.min(F.when(~F.col("at.asks"), F.col("lasted"))).over(lower))
    return found.where("at.asks").select("EventType", "lasted", "half_gone")


def clearance_outlook(listings: DataFrame) -> DataFrame:
    """``(ID, EventType, age_minutes, remaining_minutes)`` for every event in the newest good response, from
    ``clearance.event_listings``.  Events of the very first response have an unknown age: both values are null."""
    first, newest = listings.agg(F.min(F.unix_micros("polled_at")), F.max(F.unix_micros("polled_at"))).first()
    begun = F.unix_micros("first_at")
    until = F.coalesce(F.unix_micros("ended_at"), F.lit(newest).cast("long"))
    events = stored(clearance.event_durations(listings).select(
        "ID", "EventType", F.col("ended_at").isNotNull().alias("has_ended"),
        F.when(begun > F.lit(first).cast("long"), until - begun).alias("lasted")), "event-durations")
    outlook = _half_lives(events.where(F.col("lasted").isNotNull())).alias("o")
    now = events.where(~F.col("has_ended")).alias("e")
    same = F.col("e.EventType").eqNullSafe(F.col("o.EventType")) & (F.col("e.lasted") == F.col("o.lasted"))
    return now.join(outlook, same, "left").select(
        "e.ID", "e.EventType", (F.col("e.lasted") / MINUTE).alias("age_minutes"),
        ((F.col("half_gone") - F.col("e.lasted")) / MINUTE).alias("remaining_minutes"))
