"""Whether the raw table still holds what the lake holds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse import schemas


def reconcile_raw(loaded: DataFrame, raw: DataFrame) -> DataFrame:
    """Per UTC day of ``LastUpdated``: the distinct rows of each side, those that ``raw`` lacks and those that only it has.

    ``loaded`` holds the lake's lines as typed raw rows.  Rows are equal if all 26 data columns are, nulls too.  Both
    sides meet in one aggregation over all columns, which drops repeats before the shuffle.
    """
    sides = loaded.select(*schemas.RAW_COLUMNS, F.lit(True).alias("_lake"), F.lit(False).alias("_raw")).unionByName(
        raw.select(*schemas.RAW_COLUMNS, F.lit(False).alias("_lake"), F.lit(True).alias("_raw")))
    rows = sides.groupBy(*schemas.RAW_COLUMNS).agg(F.max("_lake").alias("_lake"), F.max("_raw").alias("_raw"))
    return rows.groupBy(F.to_date("LastUpdated").alias(schemas.PARTITION_COLUMN)).agg(
        F.count_if("_lake").alias("lake_rows"), F.count_if("_raw").alias("raw_rows"),
        F.count_if(~F.col("_raw")).alias("missing_rows"), F.count_if(~F.col("_lake")).alias("extra_rows"))
