"""Places in a sorted table, worked out without gathering the table or any of its groups in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.common import stored


def placed(rows: DataFrame, group: str, order: list[Column], name: str) -> DataFrame:
    """``rows`` sorted by the column ``group`` (null first) and then ``order``, with three columns more:
    ``place`` counts a group's rows from 0, ``members`` is their number, and ``group_start`` is a number that
    names the group and rises from group to group.

    The table is cut into ranges and stored.  What one task sees whole is only how many rows of a group each
    range holds, so a group that fills most of the table is still ranked in parallel.  Rows equal in group and
    order take their places in any order.
    """
    # Sorting looks at its input twice, first to find the ranges, so what makes the rows is done beforehand.
    given = stored(rows, f"{name}-rows")
    laid = given.orderBy(F.col(group).asc_nulls_first(), *order).withColumn("_at", F.monotonically_increasing_id())
    laid = stored(laid, name).withColumn("_range", F.shiftright("_at", 33))
    pieces = laid.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_piece")).agg(
        F.min("_at").alias("_start"), F.count(F.lit(1)).alias("_rows"))
    in_group = Window.partitionBy("_group")
    so_far = in_group.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(
        "_group", "_piece", (F.coalesce(F.sum("_rows").over(so_far), F.lit(0)) - F.col("_start")).alias("_shift"),
        F.sum("_rows").over(in_group).alias("members"), F.min("_start").over(in_group).alias("group_start"))
    found = laid.join(pieces, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_piece")))
    return found.select(*[laid[f"`{c}`"] for c in rows.columns], (F.col("_at") + F.col("_shift")).alias("place"),
                        "members", "group_start")
