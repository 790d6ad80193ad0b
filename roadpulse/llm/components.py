"""Connected components of a graph too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import stored

EDGES_A_TASK = 500_000


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; a component is named by its smallest id.

    Each round joins every node's larger neighbours to its smallest one, then its smaller neighbours and
    itself, until nothing changes; the number of rounds grows with the logarithm of the longest path.  What a
    round makes is written to the shared checkpoint folder, and no node's neighbours are ever gathered in
    one place.  An edge is only two numbers, so tasks are sized by the number of edges.
    """
    edges = _kept(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    state = _fingerprint(edges)
    while state[0]:
        tasks = state[0] // EDGES_A_TASK + 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = stored(both.groupBy("a").agg(F.min("b").alias("low")).coalesce(tasks), "component-lows")
        larger = both.join(nearest, "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "low").alias("b"))
        larger = _kept(larger, tasks)
        lowest = stored(larger.groupBy("a").agg(F.min("b").alias("low")).coalesce(tasks), "component-lows")
        smaller = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = _kept(smaller.unionByName(lowest.select("a", F.col("low").alias("b"))), tasks)
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def joined_components(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups(id, component)`` after ``links(a, b)`` between their ids have joined some of the components."""
    between = links.join(groups.toDF("a", "from"), "a").join(groups.toDF("b", "to"), "b").where("from <> to")
    renamed = connected_components(between.select(F.col("from").alias("a"), F.col("to").alias("b")))
    return stored(groups.join(renamed.toDF("component", "joined"), "component", "left").select(
        "id", F.coalesce("joined", "component").alias("component")), "component-names")


def _kept(edges: DataFrame, tasks: int | None = None) -> DataFrame:
    edges = edges.distinct()
    return stored(edges.coalesce(tasks) if tasks else edges, "component-edges")


def _fingerprint(edges: DataFrame) -> tuple:
    mark = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(mark)).head())
