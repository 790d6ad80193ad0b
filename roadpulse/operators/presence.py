"""Which events the feed still lists.

A failed poll (an error, a cut-off text, an empty array) says nothing about any event; a response with records
ends every event that it leaves out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import jsontext
from roadpulse.operators import snapshots


def event_number(record: Column) -> Column:
    """A record's ``ID`` as a 64-bit integer, whether given as a number or as text of its digits; else null."""
    text = F.from_json(record, "ID string", jsontext.STRICT)["ID"]
    return F.when(text.rlike(r"\A-?(0|[1-9][0-9]*)\z"), text.try_cast("bigint"))


def last_listings(polls: DataFrame) -> DataFrame:
    """``(ID, last_seen_at)``: the newest response that lists each event.  The row without an ID stands for
    records that have none; they still show that their response was a good one."""
    records = snapshots.snapshot_records(polls)
    return records.groupBy(event_number(F.col("record")).alias("ID")).agg(F.max("polled_at").alias("last_seen_at"))


def current_presence(listings: DataFrame) -> DataFrame:
    """``(ID, is_current, last_seen_at)`` from ``last_listings``, which should be stored, as it is read twice."""
    newest = listings.agg(F.max("last_seen_at")).first()[0]
    return listings.where(F.col("ID").isNotNull()).select(
        "ID", (F.col("last_seen_at") == F.lit(newest).cast("timestamp")).alias("is_current"), "last_seen_at")


def still_listed(report: DataFrame, presence: DataFrame) -> DataFrame:
    """The rows of a report whose ``ID`` is current in ``current_presence``, unchanged."""
    return report.join(presence.where("is_current").select("ID"), "ID", "left_semi").select(*report.columns)
