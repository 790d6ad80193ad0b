"""Ride messages from taxi trip records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.functions import times

RIDE_SOURCE_COLUMNS = [name for name, _ in schemas.RIDE_FIELDS]


def _null_field():
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in RIDE_SOURCE_COLUMNS])


def project(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rides, rejects)``: zones as integers, distance and amount as doubles, pickup time as whole epoch
    milliseconds.  A trip with a null among those five fields is rejected alone, naming the field."""
    checked = trips.withColumn("_null_field", _null_field())
    rides = checked.where(F.col("_null_field").isNull()).select(
        F.col("PULocationID").cast("bigint").alias("PULocationID"),
        F.col("DOLocationID").cast("bigint").alias("DOLocationID"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("total_amount").cast("double").alias("total_amount"),
        times.epoch_millis(F.col("tpep_pickup_datetime")).alias("tpep_pickup_datetime"),
    )
    rejects = checked.where(F.col("_null_field").isNotNull()).select(
        *trips.columns, F.col("_null_field").alias("null_field"),
    )
    return rides, rejects


def encode(rides: DataFrame) -> DataFrame:
    """One UTF-8 JSON value per ride, the five fields in declared order."""
    return rides.select(
        F.encode(F.to_json(F.struct(*RIDE_SOURCE_COLUMNS)), "UTF-8").alias("value"),
    )
