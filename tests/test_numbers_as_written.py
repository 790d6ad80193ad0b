"""Numbers keep the text they were written in, from the feed to records, lake lines and messages."""

import datetime
import json

from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.functions import jsontext
from roadpulse.operators import messages, snapshots

NUMBERS = ["42.50", "1E3", "-0", "-0.0", "0.0001", "12345678.25", "43.123456789012345678", "7", "1.5e-7", "100000000000000000000000"]


def polls(spark, records: list[str]):
    payload = "[" + " ,\n".join(records) + "]"
    return spark.createDataFrame(
        [("p1", datetime.datetime(2024, 5, 1), payload)], "poll_id string, polled_at timestamp, payload string")


def test_records_keep_numbers_but_not_inside_strings(spark):
    made_up = [f'{{"ID":"say \\"1.50\\", 2.50","Latitude":{n},"Comment":{{"b":[{n},"{n}"],"a":{n}}}}}' for n in NUMBERS]
    feed = polls(spark, made_up)
    assert [r.record for r in snapshots.snapshot_records(feed).orderBy("pos").collect()] == made_up
    rows = snapshots.normalize(snapshots.snapshot_records(feed)).orderBy("pos").collect()
    for row, number in zip(rows, NUMBERS, strict=True):
        assert (row.ID, row.Latitude) == ('say "1.50", 2.50', number)
        assert row.Comment == f'{{"b":[{number},"{number}"],"a":{number}}}'
        assert json.loads(row.line, parse_float=str, parse_int=str)["Latitude"] == number
    stamped = snapshots.stamp_ingestion(feed).orderBy("pos").collect()
    assert all(f'"Latitude": {n},' in r.record for r, n in zip(stamped, NUMBERS, strict=True))


def test_messages_keep_numbers(spark):
    made_up = ["{" + ",".join(f'"{k}":{n}' for k in schemas.MESSAGE_FIELDS) + "}" for n in NUMBERS]
    records = snapshots.snapshot_records(polls(spark, made_up))
    projected, _ = messages.project(records)
    values, _ = messages.encode_records(records)
    topic = values.select(F.lit("events").alias("topic"), F.lit(0).alias("partition"), F.col("pos").alias("offset"), "value")
    decoded, rejects = messages.decode(topic)
    for found in (projected.orderBy("pos"), decoded.orderBy("offset")):
        assert [set(r) for r in found.select(*schemas.MESSAGE_FIELDS).collect()] == [{n} for n in NUMBERS]
    assert rejects.count() == 0


def test_malformed_numbers_are_still_refused(spark):
    assert snapshots.snapshot_records(polls(spark, ['{"Latitude":01.50}'])).count() == 0
    long = spark.range(1).select(F.concat(F.lit('["'), F.repeat(F.lit('a\\"1.50 '), 200_000), F.lit('",1.50]')).alias("text"))
    assert long.select(jsontext.element_texts(F.col("text"))[1]).head()[0] == "1.50"


def test_lake_line_keeps_numbers_beyond_a_double(spark):
    """Made-up record: such a number was written as the text "Infinity"."""
    polls = spark.createDataFrame([("p", datetime.datetime(2026, 1, 1), '[{"ID": 7, "Reported": 1E400, "Latitude": 42.50}]')],
                                  schemas.FEED_POLL_SCHEMA)
    line = snapshots.normalize(snapshots.snapshot_records(polls)).head()["line"]
    assert '"ID": 7, ' in line and '"Reported": 1E400, ' in line and '"Latitude": 42.50, ' in line
