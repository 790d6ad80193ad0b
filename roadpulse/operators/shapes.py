"""Decoding road shapes written as text.

Each character stands for six bits: five of a number, lowest group first, and one that says whether the number goes
on.  The lowest bit of a finished number is its sign.  Numbers are steps of latitude and longitude in turn, in
hundred-thousandths of a degree.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.arrays import running_sums
from roadpulse.operators.columns import computed_once

EARTH_RADIUS_KM = 6371.0088
UNITS = 100_000.0
# The characters that end a number and those after which it goes on.
LAST, MORE = "?-^", "_-~"
BAD_CHARACTER, UNFINISHED, ODD_COUNT, OFF_GLOBE = "other character", "unfinished number", "odd count of numbers", "off the globe"


def _step(token: Column) -> Column:
    """The signed number that a token of characters stands for; as a double, so that no length overflows."""
    def add(total: Column, char: Column) -> Column:
        bits = ((F.ascii(char) - 63) % 32).cast("double")
        return F.struct((total["value"] + bits * total["scale"]).alias("value"), (total["scale"] * 32).alias("scale"))

    number = F.aggregate(F.split(token, "(?!^)(?!$)"), F.struct(F.lit(0.0).alias("value"), F.lit(1.0).alias("scale")), add, lambda t: t["value"])
    # Half the number if it is even, the negative of half the next one if it is odd.
    return F.aggregate(F.array(number), F.lit(0.0), lambda _, n: F.when(n % 2 == 0, n / 2).otherwise(-(n + 1) / 2))


def _distance_km(a: Column, b: Column) -> Column:
    lat, lat2 = F.radians(a["latitude"]), F.radians(b["latitude"])
    height, width = F.sin((lat2 - lat) / 2), F.sin(F.radians(b["longitude"] - a["longitude"]) / 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(height * height + F.cos(lat) * F.cos(lat2) * width * width)))


def road_shapes(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(shapes, rejects)`` of ``(ID, EventType, EncodedPolyline)`` rows: the points and length of every shape, and the
    shapes that cannot be decoded with their reason.  A missing, empty or 'Unknown' shape gives neither."""
    text = F.col("EncodedPolyline")
    given = events.where(text.isNotNull() & ~text.isin("", "Unknown")).select("ID", "EventType", "EncodedPolyline")
    sound = text.rlike(rf"\A[{LAST}{MORE}]*[{LAST}]\z")
    tokens = F.when(sound, F.regexp_extract_all(text, F.lit(f"[{MORE}]*[{LAST}]"), F.lit(0)))
    steps = given.withColumn("_steps", F.transform(tokens, _step))
    steps = steps.withColumns({f"_{name}": F.filter("_steps", keep) for name, keep in
                               (("lat", lambda _, i: i % 2 == 0), ("lon", lambda _, i: i % 2 == 1))})
    places = steps.withColumns({"_lats": running_sums(F.col("_lat")), "_lons": running_sums(F.col("_lon"))})
    points = F.zip_with("_lats", "_lons", lambda lat, lon: F.struct((lat / UNITS).alias("latitude"), (lon / UNITS).alias("longitude")))
    off = F.exists("points", lambda p: (F.abs(p["latitude"]) > 90) | (F.abs(p["longitude"]) > 180))
    reason = (F.when(~text.rlike(rf"\A[{LAST}{MORE}]*\z"), BAD_CHARACTER).when(~sound, UNFINISHED)
              .when(F.size("_steps") % 2 == 1, ODD_COUNT).when(off, OFF_GLOBE))
    decoded = computed_once(places.withColumn("points", points).select("ID", "EventType", "EncodedPolyline", "points", reason.alias("reason")))
    legs = F.zip_with(F.slice("points", 1, F.size("points") - 1), F.slice("points", 2, F.size("points")), _distance_km)
    length = F.aggregate(legs, F.lit(0.0), lambda total, leg: total + leg)
    shapes = decoded.where(F.col("reason").isNull()).select("ID", "EventType", "points", length.alias("length_km"))
    return shapes, decoded.where(F.col("reason").isNotNull()).select("ID", "EventType", "EncodedPolyline", "reason")
