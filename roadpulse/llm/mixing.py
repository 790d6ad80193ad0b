"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected in the mix ``rate`` times (the source's target divided by its size).
The expected copies are summed along the source, one random offset is added, and a document is emitted once
for every whole number the running sum crosses, so it gets the rate rounded down or up and the source as a
whole gets its target.  Documents stand in order of size class and then shuffled, so that the copies rounded
up are spread over short and long texts alike.

The running sum is worked out in two levels: bins of a bounded number of rows inside a source, and rows
inside a bin.  A source that holds most rows is therefore spread over many tasks.

Defined results: a null source is a source of its own, the last in order; a null or empty text has size 0
and is sampled at its source's rate; a source whose texts are all empty has target 0 and takes nothing;
repeated rows are sampled each for itself; an empty table gives an empty mix.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.common import shuffled, stored

ROWS_PER_BIN = 20_000

# Copies are counted in millionths, so running sums stay exact whole numbers.
UNIT = 1_000_000


def source_targets(sizes: DataFrame, weights: Sequence[float], total: float, most_copies: float) -> DataFrame:
    """Adds ``target`` to ``(source, source_size)`` rows, one per source.

    Sources in code-point order, null last, weigh ``weights`` in turn and share ``total`` times the size of
    all sources; no target exceeds ``most_copies`` times its source's size, and what that cuts off is shared
    by weight among the others until none is above.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("_weight", cycle[(F.row_number().over(in_order) - 1) % len(weights)])
    ranked = ranked.withColumn("_cap", F.col("source_size") * F.lit(float(most_copies)))
    # Sources reach their cap in order of cap / weight.  Sharing what is left after the capped ones by weight
    # gives a level; the first source whose own cap lies at or above that level stops the capping.
    by_ratio = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    everything = by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * F.lit(float(total))
    left = budget - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    level = left / F.sum("_weight").over(onward)
    leveled = ranked.withColumn("_level", F.when(level * F.col("_weight") <= F.col("_cap"), level))
    first_level = F.min(F.when(F.col("_level").isNotNull(), F.struct(F.col("_cap") / F.col("_weight"), "_level")))
    chosen = first_level.over(everything)["_level"]
    target = F.least(F.col("_cap"), F.coalesce(chosen * F.col("_weight"), F.col("_cap")))
    return leveled.withColumn("target", target).drop("_weight", "_cap", "_level")


def mix_sources(docs: DataFrame, size: Column, weights: Sequence[float] = (3, 1, 2), total: float = 1.5,
                most_copies: float = 2.0, seed: int = 20, id_column: str = "doc_id",
                source_column: str = "source") -> DataFrame:
    """Every document with four columns more: its ``size``, its source's ``source_size`` and ``target``, and
    the number of ``copies`` the mix takes of it (0: left out).

    The same rows and seed give the same mix, however the table is split into files.
    """
    bins = max(1, -(-docs.count() // ROWS_PER_BIN))
    place = shuffled(seed, F.col(id_column), size)
    rows = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
        F.col(source_column).cast("string").alias("source"), size.cast("long").alias("size"), place.alias("place"),
    )
    # Eight size classes to a doubling; a class is dealt over the bins by the shuffled place.
    rows = rows.withColumn("bin", F.floor(F.log2(F.col("size") + 1) * 8) * bins + F.floor(F.col("place") * bins))
    rows = rows.withColumn("key", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")))

    found = rows.groupBy("key", "source", "bin").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("bin_size"))
    found = stored(found, "mix-bins")
    targets = source_targets(found.groupBy("key", "source").agg(F.sum("bin_size").alias("source_size")),
                             weights, total, most_copies)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    earlier = Window.partitionBy("key").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        found.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .join(targets.select("key", "source_size", "target", F.round(rate * UNIT).cast("long").alias("rate")), "key")
        .select("key", "bin", "before", "source_size", "target", "rate")
    )

    in_bin = Window.partitionBy("key", "bin").orderBy("place", "size")
    ranked = rows.withColumn("rank", F.row_number().over(in_bin)).join(plan, ["key", "bin"])
    offset = F.floor(shuffled(seed + 1, F.col("key")) * UNIT)
    ranked = ranked.withColumn("end", (F.col("before") + F.col("rank")) * F.col("rate") + offset)
    copies = F.expr(f"int(end div {UNIT} - (end - rate) div {UNIT})")
    return ranked.select("row.*", "size", "source_size", "target", copies.alias("copies"))


def emit_copies(mixed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The mix itself: each document repeated ``copies`` times, with only ``columns``."""
    return mixed.where("copies > 0").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*[F.col(f"`{c}`") for c in columns])
