"""A Merkle manifest of a table: one digest for the whole table, and for every row the proof that it is in it.

A row's leaf is the digest of its values.  The leaves of a source stand in order of their ids; every sixteen
neighbours are digested together, and so on, until one digest is left for the source.  The sources' digests,
in order, are digested in the same way to the root.

Every node is labelled with the interval of leaf places it covers.  A node's parent is the node one level up
whose interval contains it, found by a join on the one bucket of that level where it can lie; its siblings
are what is left of the parent's interval without its own.  Going from the root down, each node takes over its
parent's path, so a proof costs one join for each level, made for sixteen leaves together, and no join meets
more than sixteen nodes to a parent.

Defined results: a null value is told apart from an empty one; a null source is a source of its own, the first in
order, and null ids come first in their source; repeated rows are leaves of their own; a source of one row has
that row's leaf as its digest; an empty table has no rows and no root.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import stored
from roadpulse.llm.ranking import placed

RUN = 16


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each written as its length in bytes, a colon and its text; null is a hyphen."""
    texts = [value.cast("string") for value in values]
    parts = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return F.sha2(F.concat(*[F.coalesce(part, F.lit("-")) for part in parts]), 256)


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def proof_digest(path: Column) -> Column:
    """One digest of all siblings on a path, from the leaf's to those below the root."""
    return F.sha2(_joined(F.transform(path, lambda step: F.concat(step["before"], step["after"]))), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def _grown(leaves: DataFrame, name: str) -> list[DataFrame]:
    """The runs of every level, lowest first: ``(tree, run, first, last, members, width, digest)``.

    ``leaves`` holds ``(tree, place, width, digest, row)``, ``width`` being the number of nodes a tree has at that
    level and ``row`` whatever is to be found again at the leaf.
    """
    nodes = leaves.withColumn("first", F.col("place")).withColumn("last", F.col("place"))
    widest = leaves.agg(F.max("width")).head()[0] or 0
    levels = []
    while widest > 1 or not levels:
        columns = [c for c in ("first", "last", "digest", "row") if c in nodes.columns]
        runs = nodes.groupBy("tree", F.expr(f"place div {RUN}").alias("run")).agg(
            F.sort_array(F.collect_list(F.struct(*columns))).alias("members"), F.first("width").alias("width"))
        together = F.sha2(_joined(F.col("members.digest")), 256)
        runs = runs.select(
            "tree", "run", F.col("members")[0]["first"].alias("first"), F.element_at("members", -1)["last"].alias("last"),
            "members", "width", F.when(F.col("width") == 1, F.col("members")[0]["digest"]).otherwise(together).alias("digest"))
        levels.append(stored(runs, name))
        nodes = levels[-1].where(F.col("width") > RUN).select(
            "tree", F.col("run").alias("place"), F.ceil(F.col("width") / RUN).alias("width"), "first", "last", "digest")
        widest = -(-widest // RUN)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The digest that is left of every tree: ``(tree, digest)``."""
    tops = levels[0].where(F.col("width") <= RUN).select("tree", "digest")
    for runs in levels[1:]:
        tops = tops.unionByName(runs.where(F.col("width") <= RUN).select("tree", "digest"))
    return tops


def _step(members: Column, first: Column, last: Column) -> Column:
    """The siblings of the node that covers ``first`` to ``last``: what its parent covers before and after it."""
    before = F.filter(members, lambda node: node["last"] < first)
    after = F.filter(members, lambda node: node["first"] > last)
    return F.struct(_joined(before["digest"]).alias("before"), _joined(after["digest"]).alias("after"))


def _paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """One row per leaf, ``(row, subroot, path)``, where ``above(tree, subroot, path)`` says how each tree's top
    is reached from the root."""
    lower = None
    for level in range(len(levels) - 1, -1, -1):
        runs = levels[level]
        found = runs.where(F.col("width") <= RUN).join(above, "tree")
        if lower is not None:
            covered = RUN ** (level + 2)
            parents = lower.select(F.col("tree").alias("_tree"), F.col("run").alias("_bucket"), F.col("first").alias("_first"),
                                   F.col("last").alias("_last"), F.col("members").alias("_members"), "subroot", "path")
            inside = ((F.col("tree") == F.col("_tree")) & (F.expr(f"first div {covered}") == F.col("_bucket"))
                      & (F.col("first") >= F.col("_first")) & (F.col("last") <= F.col("_last")))
            step = _step(F.col("_members"), F.col("first"), F.col("last"))
            attached = runs.where(F.col("width") > RUN).join(parents, inside).select(
                *runs.columns, "subroot", F.concat(F.array(step), "path").alias("path"))
            found = found.unionByName(attached)
        lower = found
    leaves = lower.select("members", "width", "subroot", "path", F.explode("members").alias("leaf"))
    step = _step(F.col("members"), F.col("leaf.first"), F.col("leaf.last"))
    path = F.when(F.col("width") == 1, F.col("path")).otherwise(F.concat(F.array(step), "path"))
    return leaves.select("leaf.row", "subroot", path.alias("path"))


def build_manifest(rows: DataFrame, leaf: Column, seen: Column | None = None, id_column: str = "doc_id",
                   source_column: str = "source") -> DataFrame:
    """One row per row of the table: ``(<id>, <source>, leaf, seen, subroot, root, path)``.

    ``leaf`` is the row's digest.  ``seen`` is a digest to be checked against the manifest later, for example that
    of the row as another copy of the table holds it; by default the leaf itself.  ``path`` holds the digests
    ``before`` and ``after`` the node at each level, from the leaf up: ``folded_root(seen, path)`` equals ``root`` if
    and only if nothing has changed.
    """
    leaves = rows.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), leaf.alias("leaf"),
                         (leaf if seen is None else seen).alias("seen"))
    leaves = placed(leaves, "source", [F.col("id").asc_nulls_first(), F.col("leaf")], "manifest-leaves")
    levels = _grown(leaves.select(F.col("group_start").alias("tree"), "place", F.col("members").alias("width"),
                                  F.col("leaf").alias("digest"), F.struct("id", "source", "leaf", "seen").alias("row")),
                    "manifest-runs")
    sources = placed(_tops(levels).withColumn("all", F.lit(0)), "all", [F.col("tree")], "manifest-sources")
    upper = _grown(sources.select(F.lit(0).alias("tree"), "place", F.col("members").alias("width"), "digest",
                                  F.struct("tree", "digest").alias("row")), "manifest-roots")
    nowhere = F.array().cast("array<struct<before: string, after: string>>")
    root = _tops(upper).select("tree", F.col("digest").alias("subroot"), nowhere.alias("path"))
    above = _paths(upper, root).select("row.tree", F.struct(F.col("row.digest").alias("own"), F.col("subroot").alias("root"))
                                       .alias("subroot"), "path")
    return _paths(levels, above).select(
        F.col("row.id").alias(id_column), F.col("row.source").alias(source_column), "row.leaf", "row.seen",
        F.col("subroot.own").alias("subroot"), F.col("subroot.root").alias("root"), "path")
