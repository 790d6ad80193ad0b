"""Exact deduplication: group texts by a 128-bit content hash, compare the texts inside each group, and keep
the row with the smallest (or largest) id.

Everything is built-in functions.  Grouping combines on the map side, so a text that makes up a third of the
corpus leaves each task once; the join that tells every row its group is one adaptive execution can split.

Defined results: a null text equals the empty text; rows without an id lose to rows with one, and a group
without any id has a null ``keep_id``; an empty table gives an empty result; other columns, whatever their
names, are passed through by ``drop_exact_duplicates`` and ignored by ``exact_duplicate_groups``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import whole_text


def exact_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           keep: str = "smallest", normalize: Callable[[Column], Column] = lambda text: text,
                           content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per document: ``(<id>, keep_id, group_size, kept, text_sha256)``.

    Texts are equal when ``normalize`` makes them identical.  ``content_hash`` narrows the comparison; texts
    that share a hash but differ stay apart.  Rows that repeat both id and text are listed each and marked
    alike.
    """
    text = normalize(whole_text(F.col(text_column)))
    rows = docs.select(F.col(id_column).alias("_id"), text.alias("_text"))
    best = {"smallest": F.min, "largest": F.max}[keep]
    # The text is a grouping key beside its hash: that is the byte comparison.  SHA-256 then names the group,
    # so only hashes travel in the join below.
    groups = (
        rows.groupBy(content_hash(F.col("_text")).alias("_hash"), "_text")
        .agg(best("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("_hash", F.sha2("_text", 256).alias("_sha"), "keep_id", "group_size")
    )
    members = rows.select("_id", content_hash(F.col("_text")).alias("_hash"), F.sha2("_text", 256).alias("_sha"))
    return members.join(groups, ["_hash", "_sha"]).select(
        F.col("_id").alias(id_column), "keep_id", "group_size",
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("_sha").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          keep: str = "smallest", normalize: Callable[[Column], Column] = lambda text: text,
                          ) -> DataFrame:
    """The documents with exactly one row of every group of equal texts, all columns as they were.

    The surviving row travels with its group, so no join back to the texts is needed.  Among rows that share
    id and text any one stays.
    """
    text = normalize(whole_text(F.col(text_column)))
    best = {"smallest": F.min_by, "largest": F.max_by}[keep]
    # Rows without an id come last in either order.
    missing = F.col(id_column).isNull() if keep == "smallest" else F.col(id_column).isNotNull()
    rows = docs.select(F.md5(text).alias("_hash"), text.alias("_text"),
                       F.struct(missing.alias("m"), F.col(id_column).alias("i")).alias("_order"),
                       F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("_row"))
    return rows.groupBy("_hash", "_text").agg(best("_row", "_order").alias("_row")).select("_row.*")
