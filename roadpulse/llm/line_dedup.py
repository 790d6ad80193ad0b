"""Reversible line deduplication: drop the lines that many documents share.

The state has two parts.  An exact table counts, for every line, the documents that hold it; adding documents
raises the counts and removing them lowers the counts again, so the state after both is the state before.
Beside it, sharded cuckoo filters hold the repeated lines (those at or over the limit) in about two bytes
each.  Cuckoo filters support deletion, so a line whose count falls below the limit leaves its filter.

To clean documents, tasks first ask the filters, which settles almost all lines without moving them; only
lines the filters may hold are looked up in the exact table, so no line is dropped by a filter's mistake.

A line's key is the line without blanks at its ends and with A-Z in lower case; the 128-bit hash of the key
stands for it.

Defined results: a null or empty text is one empty line; an empty key counts like any other if
``least_chars`` is 0 and is never dropped otherwise; a line that stands several times in one document counts
once for it; repeated rows are documents of their own; empty tables give an empty index or result.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import ascii_lower, stored, whole_text, with_arrow_column

KEYS_PER_SHARD = 250_000
# Filters up to this size in all are sent to every task; beyond it the exact table is asked directly.
FILTER_BYTES = 64 << 20
SLOTS = 4
MOST_MOVES = 500


class CuckooFilter:
    """A set of 128-bit keys kept as 16-bit fingerprints in buckets of four, with deletion."""

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def for_keys(cls, count: int) -> "CuckooFilter":
        buckets = 1 << max(4, int(np.ceil(np.log2(max(1, count) / SLOTS / 0.8))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> "CuckooFilter":
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint (never 0) and both buckets of each key; ``keys`` has two 64-bit halves to a row."""
        marks = (keys[:, 0] % np.uint64(65535)).astype(np.int64) + 1
        first = (keys[:, 1] & np.uint64(len(self.table) - 1)).astype(np.int64)
        return marks, first, self.other(first, marks)

    def other(self, bucket, mark):
        """The second bucket of a fingerprint, from either of the two."""
        return bucket ^ (mark * 0x5BD1E995 & len(self.table) - 1)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, first, second = self.places(keys)
        return ((self.table[first] == marks[:, None]) | (self.table[second] == marks[:, None])).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Add keys; False when the filter is too full, which leaves it unusable."""
        return all(self._insert(*place) for place in zip(*map(np.ndarray.tolist, self.places(keys)), strict=True))

    def _insert(self, mark: int, first: int, second: int) -> bool:
        for bucket in (first, second):
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        bucket = second
        for move in range(MOST_MOVES):  # push a resident to its other bucket
            slot = (mark + move) % SLOTS
            mark, self.table[bucket, slot] = int(self.table[bucket, slot]), mark
            bucket = self.other(bucket, mark)
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        return False

    def delete(self, keys: np.ndarray) -> None:
        for mark, first, second in zip(*map(np.ndarray.tolist, self.places(keys)), strict=True):
            bucket = first if (self.table[first] == mark).any() else second
            self.table[bucket, np.flatnonzero(self.table[bucket] == mark)[0]] = 0


def key_halves(keys: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)


@dataclass(frozen=True)
class LineIndex:
    """Exact counts ``(key, docs)`` of every line, and the filters ``(shard, cuckoo)`` of the repeated ones."""
    counts: DataFrame
    filters: DataFrame
    shards: int
    least_docs: int
    least_chars: int


def line_key(line: Column) -> Column:
    return ascii_lower(F.btrim(line, F.lit(" \t\n\x0b\x0c\r")))


def split_lines(text: Column) -> Column:
    return F.split(whole_text(text), "\n", -1)


def line_hashes(text: Column, least_chars: int) -> Column:
    """The distinct 128-bit keys of a text's lines."""
    keys = F.transform(split_lines(text), line_key)
    return F.array_distinct(F.transform(
        F.filter(keys, lambda key: F.char_length(key) >= least_chars), lambda key: F.unhex(F.md5(key))))


def _shard(key: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")


def _count(docs: DataFrame, text_column: str, least_chars: int) -> DataFrame:
    keys = docs.select(F.explode(line_hashes(F.col(text_column), least_chars)).alias("key"))
    return keys.groupBy("key").agg(F.count(F.lit(1)).alias("docs"))


def _build_filters(counts: DataFrame, least_docs: int) -> tuple[DataFrame, int]:
    repeated = counts.where(F.col("docs") >= least_docs)
    shards = 1 + repeated.count() // KEYS_PER_SHARD

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        keys, size = key_halves(rows["key"]), len(rows)
        while not (cuckoo := CuckooFilter.for_keys(size)).insert(keys):
            size *= 2
        return pd.DataFrame({"shard": rows["shard"][:1], "cuckoo": [cuckoo.table.tobytes()]})

    filled = repeated.withColumn("shard", _shard(F.col("key"), shards)).groupBy("shard").applyInPandas(
        fill, "shard int, cuckoo binary")
    return stored(filled, "line-filters"), shards


def build_index(docs: DataFrame, least_docs: int = 10, least_chars: int = 1, text_column: str = "text") -> LineIndex:
    """The index of a first set of documents; lines in ``least_docs`` documents or more count as repeated."""
    counts = stored(_count(docs, text_column, least_chars), "line-counts")
    filters, shards = _build_filters(counts, least_docs)
    return LineIndex(counts, filters, shards, least_docs, least_chars)


def add_documents(index: LineIndex, docs: DataFrame, text_column: str = "text") -> LineIndex:
    """The index after more documents came in."""
    return _update(index, _count(docs, text_column, index.least_chars))


def remove_documents(index: LineIndex, docs: DataFrame, text_column: str = "text") -> LineIndex:
    """The index as if these documents, added before, had never been."""
    counts = _count(docs, text_column, index.least_chars)
    return _update(index, counts.withColumn("docs", -F.col("docs")))


def _update(index: LineIndex, change: DataFrame) -> LineIndex:
    merged = index.counts.select("key", "docs", F.col("docs").alias("before")).unionByName(
        change.withColumn("before", F.lit(0).cast("long")))
    merged = stored(merged.groupBy("key").agg(F.sum("docs").alias("docs"), F.sum("before").alias("before")),
                    "line-counts")
    is_repeated, was_repeated = F.col("docs") >= index.least_docs, F.col("before") >= index.least_docs
    turned = merged.where(is_repeated != was_repeated).select(
        _shard(F.col("key"), index.shards).alias("shard"), "key", is_repeated.alias("enters"))

    def turn(filters: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        shard = (filters if len(filters) else rows)["shard"].iloc[0]
        cuckoo = (CuckooFilter.from_bytes(filters["cuckoo"].iloc[0]) if len(filters)
                  else CuckooFilter.for_keys(len(rows)))
        leaving, entering = rows.loc[~rows["enters"], "key"], rows.loc[rows["enters"], "key"]
        cuckoo.delete(key_halves(leaving))
        fits = cuckoo.insert(key_halves(entering))
        return pd.DataFrame({"shard": [shard], "cuckoo": [cuckoo.table.tobytes() if fits else None]})

    filters = stored(index.filters.groupBy("shard").cogroup(turned.groupBy("shard")).applyInPandas(
        turn, "shard int, cuckoo binary"), "line-filters")
    counts, shards = merged.where("docs > 0").select("key", "docs"), index.shards
    if filters.where(F.col("cuckoo").isNull()).head(1):  # a filter is full: the exact counts make larger ones
        filters, shards = _build_filters(counts, index.least_docs)
    return replace(index, counts=counts, filters=filters, shards=shards)


def _possible(docs: DataFrame, keys: Column, index: LineIndex) -> DataFrame:
    """``(text_hash, key)`` of lines that the filters may hold."""
    hashed = docs.withColumn("keys", keys)
    size = index.filters.agg(F.sum(F.octet_length("cuckoo"))).head()[0] or 0
    if size <= FILTER_BYTES:
        rows = index.filters.select("shard", "cuckoo").collect()
        shared = docs.sparkSession.sparkContext.broadcast({row["shard"]: bytes(row["cuckoo"]) for row in rows})

        def make(given: pa.Array) -> pa.Array:
            cuckoos = {shard: CuckooFilter.from_bytes(data) for shard, data in shared.value.items()}
            fields = given.flatten()
            halves, shards = key_halves(fields.field(0).to_pylist()), fields.field(1).to_numpy(zero_copy_only=False)
            held = np.zeros(len(halves), bool)
            for shard, cuckoo in cuckoos.items():
                at = np.flatnonzero(shards == shard)
                held[at] = cuckoo.contains(halves[at])
            kept = np.concatenate([[0], np.cumsum(held)])[given.offsets.to_numpy() - given.offsets[0].as_py()]
            return pa.ListArray.from_arrays(pa.array(kept, pa.int32()), fields.field(0).filter(pa.array(held)))

        with_shard = F.transform("keys", lambda key: F.struct(key.alias("key"), _shard(key, index.shards).alias("s")))
        hashed = with_arrow_column(hashed.withColumn("keys", with_shard).select("text_hash", "keys"),
                                   F.col("keys"), "held", "array<binary>", make).select("text_hash", F.col("held").alias("keys"))
    return hashed.select("text_hash", F.explode("keys").alias("key"))


def drop_repeated_lines(docs: DataFrame, index: LineIndex, text_column: str = "text") -> DataFrame:
    """``docs`` with ``kept_text`` (the text without its repeated lines), ``n_lines`` (before) and ``n_dropped``.

    What is dropped from a text depends on the text alone, so texts and their repeated lines meet by the
    text's hash.
    """
    text_hash = F.unhex(F.md5(whole_text(F.col(text_column))))
    keys = line_hashes(F.col(text_column), index.least_chars)
    possible = _possible(docs.select(text_hash.alias("text_hash"), text_column), keys, index)
    repeated = index.counts.where(F.col("docs") >= index.least_docs).select("key")
    drops = possible.join(repeated, "key").groupBy("text_hash").agg(F.collect_set("key").alias("_drop"))
    joined = docs.withColumn("_hash", text_hash).join(
        drops.withColumnRenamed("text_hash", "_hash"), "_hash", "left")
    lines = split_lines(F.col(text_column))
    kept = F.filter(lines, lambda line: ~F.array_contains(F.col("_drop"), F.unhex(F.md5(line_key(line)))))
    kept = F.when(F.col("_drop").isNull(), lines).otherwise(kept)
    return joined.withColumn("_kept", kept).select(
        *[docs[f"`{c}`"] for c in docs.columns], F.array_join("_kept", "\n").alias("kept_text"),
        F.size(lines).cast("long").alias("n_lines"), (F.size(lines) - F.size("_kept")).cast("long").alias("n_dropped"))
