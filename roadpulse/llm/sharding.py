"""Sharding by proportional stratified interleaving.

The rows of each source are shuffled and ranked; a row's fractional rank, ``(rank - 1/2) / rows of its
source``, says how far through its source it stands.  Sorting all rows by that fraction interleaves the
sources in proportion, and cutting the sequence into equal runs gives shards that all match the mixture.

Both ranks are worked out in two levels (bins of a bounded number of rows, and rows inside a bin), so neither
a source that holds most rows nor the global order lands in one task.

Defined results: a null source is a source of its own; repeated rows get a slot each; an empty table gives an
empty result; with fewer rows than shards some shards stay empty.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.common import shuffled, stored

ROWS_PER_BIN = 20_000


def _ranked(rows: DataFrame, group: str | None, bin_column: Column, order: list[str], name: str) -> DataFrame:
    """Adds ``name``, the 0-based rank of each row in its group (or among all rows), and ``<name>_of``, the
    rows counted; ``bin_column`` must rise with ``order``."""
    keys = [group] if group else []
    binned = rows.withColumn("_bin", bin_column)
    counts = binned.groupBy(*keys, "_bin").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = counts.select(*keys, "_bin", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
                            F.sum("_n").over(whole).alias(f"{name}_of"))
    in_bin = F.row_number().over(Window.partitionBy(*keys, "_bin").orderBy(*order))
    return binned.withColumn("_rank", in_bin).join(offsets, [*keys, "_bin"]).withColumn(
        name, F.col("_before") + F.col("_rank") - 1).drop("_bin", "_rank", "_before")


def interleave_shards(docs: DataFrame, shards: int, seed: int = 7, id_column: str = "doc_id",
                      source_column: str = "source") -> DataFrame:
    """Every row with its ``shard`` (from 0) and its ``slot`` in the shard (from 0, without gaps).

    Shards differ by at most one row.  The same rows and seed give the same shards however the table is split
    into files.
    """
    bins = max(1, -(-docs.count() // ROWS_PER_BIN))
    rows = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), F.col(id_column).alias("id"),
        F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit("")).alias("source"),
        shuffled(seed, F.col(id_column)).alias("place"),
    )
    within = _ranked(rows, "source", F.floor(F.col("place") * bins), ["place", "id"], "rank")
    within = stored(within.select("row", "source", "rank", ((F.col("rank") + 0.5) / F.col("rank_of")).alias("part")),
                    "shard-ranks")
    placed = _ranked(within, None, F.floor(F.col("part") * bins), ["part", "source", "rank"], "position")
    shard = F.floor(F.col("position") * shards / F.col("position_of"))
    # The first position of a shard is the smallest that the division above maps to it.
    first = F.ceil(shard * F.col("position_of") / shards)
    return placed.select("row.*", shard.cast("int").alias("shard"), (F.col("position") - first).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the shards as folders ``shard=N``, each in slot order."""
    rows = sharded.repartition("shard").sortWithinPartitions("shard", "slot")
    rows.write.partitionBy("shard").parquet(path)
