"""Near-duplicate documents by order MinHash.

A document is its sequence of five-word shingles; a shingle that occurs again is told apart by the number of
its occurrence.  Each sketch takes the two smallest shingles under its own hash function and keeps them in
the order of the text, so that it agrees for texts that share most shingles in the same order.  Three
sketches make a key, and documents that share any of 24 keys are candidates: at similarity 0.8 a pair shares
one with probability above 0.999.

Candidates are verified by a banded alignment of their shingles.  Similarity is the number of aligned
shingles over all shingles of both texts less the aligned ones, which is the Jaccard index restricted to
shared order.

Texts with the same words are compared once.  The documents under a key are first compared with the most
central of them, the one with the most company under all its keys, which for copies of one text is as a rule
the text itself.  While some key holds more than ``crowd`` documents that are in no class with another, these are
compared with the most central among themselves, as long as their number falls by a tenth each time.  Where a key still holds
several classes after that, the documents outside the largest are compared with all others block by block, by
signatures that estimate the share of common shingles, and pairs within ``ESTIMATE_ERROR`` of the limit are verified
too.  A crowd of near copies thus costs a few alignments each instead of one for every pair.

Defined results: letter case and punctuation are ignored; texts of fewer than five words are one shingle of
all their words; null, empty and wordless texts have the same (no) words and so are copies; rows without an
id are told apart by their text and never give a class its name if a member has an id; an empty table gives
an empty result.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.blocks import BLOCK, paired_blocks
from roadpulse.llm.common import small_batches, stored, whole_text
from roadpulse.llm.components import connected_components, joined_components

SHINGLE_WORDS = 5
KEYS = 24
SKETCHES_PER_KEY = 3
SIGNATURE_BINS = 512
ESTIMATE_ERROR = 0.05
MATRIX_CELLS = 2_000_000
PAIRS_AT_A_TIME = 20_000
PAIRS_A_TASK = 2_000

_random = np.random.default_rng(5)
_SEEDS = _random.integers(0, 1 << 63, (KEYS * SKETCHES_PER_KEY, 1), np.uint64)
_FACTORS = _random.integers(0, 1 << 63, (KEYS * SKETCHES_PER_KEY, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: Column) -> Column:
    """The words of a text, in lower case and without punctuation, as 64-bit hashes."""
    words = F.split(F.lower(whole_text(text)), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def node_id(id_column: str, text_column: str) -> Column:
    """The document's id, or a number above all ids made from its text."""
    stand_in = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64(text_column), 2)
    return F.coalesce(F.col(id_column).cast("long"), stand_in)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _STEP
    return values ^ (values >> np.uint64(29))


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of every run of five words; a shorter text is one shingle, one without words has none."""
    words = words.view(np.uint64)
    width = min(SHINGLE_WORDS, len(words))
    out = np.zeros(len(words) - width + 1 if width else 0, np.uint64)
    for i in range(width):
        out = _mixed(out + words[i:i + len(out)])
    return out


def _numbered(found: np.ndarray) -> np.ndarray:
    """Shingles told apart by occurrence: the n-th occurrence of a shingle gets a hash of its own."""
    order = np.argsort(found, kind="stable")
    ranked = found[order]
    starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    if len(starts) == len(found):
        return found
    occurrence = np.empty(len(found), np.uint64)
    occurrence[order] = np.arange(len(found)) - np.repeat(starts, np.diff(np.append(starts, len(found))))
    return _mixed(found + occurrence * _STEP)


def order_sketches(found: np.ndarray) -> np.ndarray:
    """The sketches of a text's shingles, one for each hash function."""
    labelled = _numbered(found)
    sketches, step = [], max(1, MATRIX_CELLS // len(labelled))
    for begin in range(0, len(_SEEDS), step):
        hashed = (labelled ^ _SEEDS[begin:begin + step]) * _FACTORS[begin:begin + step]
        rows = np.arange(len(hashed))
        first = hashed.argmin(axis=1)
        hashed[rows, first] = np.iinfo(np.uint64).max
        second = hashed.argmin(axis=1)
        earlier, later = np.minimum(first, second), np.maximum(first, second)
        sketches.append(_mixed(_mixed(labelled[earlier]) + labelled[later]))
    return np.concatenate(sketches)


def search_keys(sketches: np.ndarray) -> np.ndarray:
    """The keys under which a document is found, each made of three sketches."""
    groups = sketches.reshape(KEYS, SKETCHES_PER_KEY)
    key = np.arange(KEYS, dtype=np.uint64)
    for i in range(SKETCHES_PER_KEY):
        key = _mixed(key + groups[:, i])
    return key.view(np.int64)


def signature(found: np.ndarray) -> bytes:
    """One byte for each of 512 bins: a mark of the bin's smallest shingle, or 0 for an empty bin."""
    ranked = np.sort(_mixed(_numbered(found) ^ _SEEDS[0]))
    bins = (ranked >> np.uint64(55)).astype(np.int64)
    firsts = np.flatnonzero(np.diff(bins, prepend=-1))
    marks = np.zeros(SIGNATURE_BINS, np.uint8)
    marks[bins[firsts]] = ranked[firsts] % np.uint64(255) + np.uint64(1)
    return marks.tobytes()


def similar_signatures(a: np.ndarray, b: np.ndarray, apart: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(i, j)`` of rows of ``a`` and ``b``, of those that are ``apart``, whose signatures estimate a Jaccard index of
    ``least`` or more: the equal marks among the bins that are not empty on both sides.

    Equal marks have equal last bits, and bits of all pairs are compared by one matrix product, so whole marks are
    only compared for the pairs that are left.
    """
    both_empty = (a == 0).astype(np.float32) @ (b == 0).astype(np.float32).T
    signs = [(marks & 1).astype(np.float32) * 2 - 1 for marks in (a, b)]
    equal_bits = (SIGNATURE_BINS + signs[0] @ signs[1].T) / 2
    i, j = np.nonzero(apart & (equal_bits >= SIGNATURE_BINS * least + both_empty * (1 - least) - 0.01))
    found = [np.zeros(0, bool)]
    for begin in range(0, len(i), PAIRS_AT_A_TIME):
        p, q = i[begin:begin + PAIRS_AT_A_TIME], j[begin:begin + PAIRS_AT_A_TIME]
        empty = both_empty[p, q]
        equal = np.count_nonzero(a[p] == b[q], axis=1)
        found.append((equal - empty) / np.maximum(SIGNATURE_BINS - empty, 1) >= least)
    near = np.concatenate(found)
    return i[near], j[near]


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column("words")
        values, ends = words.flatten().to_numpy(), words.offsets.to_numpy() - words.offsets[0].as_py()
        contents, sizes, keys, signatures = [], [], [], []
        for begin, end in zip(ends[:-1], ends[1:], strict=True):
            contents.append(hashlib.blake2b(values[begin:end].tobytes(), digest_size=16).digest())
            found = shingles(values[begin:end])
            sizes.append(len(found))
            keys.append(search_keys(order_sketches(found)) if len(found) else np.empty(0, np.int64))
            signatures.append(signature(found))
        yield pa.RecordBatch.from_arrays([
            batch.column("node"), pa.array(contents, pa.binary()), pa.array(sizes, pa.int64()),
            _lists(keys), pa.array(signatures, pa.binary()),
        ], names=["node", "content", "size", "keys", "signature"])


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(arrays)))


def _shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [shingles(words.values.to_numpy()).view(np.int64) for words in batch.column("words")]
        yield pa.RecordBatch.from_arrays([batch.column("node"), _lists(found)], names=["node", "shingles"])


def aligned(a: np.ndarray, b: np.ndarray, least: int) -> int:
    """Length of the longest common subsequence of two sequences, exact if it is ``least`` or more.

    An alignment of that length skips at most ``len(a) - least`` and ``len(b) - least`` items, which bounds
    how far apart two aligned positions can be; only positions inside that band are looked at.
    """
    short = min(len(a), len(b))
    differs = np.flatnonzero(a[:short] != b[:short])
    head = int(differs[0]) if len(differs) else short
    a, b = a[head:], b[head:]
    short = min(len(a), len(b))
    differs = np.flatnonzero(a[len(a) - short:][::-1] != b[len(b) - short:][::-1])
    tail = int(differs[0]) if len(differs) else short
    a, b = a[:len(a) - tail], b[:len(b) - tail]
    left, right = len(a) - (least - head - tail), len(b) - (least - head - tail)
    if left < 0 or right < 0:
        return head + tail
    places = defaultdict(list)
    for i, item in enumerate(a.tolist()):
        places[item].append(i)
    # One bit for each item of a; a zero bit marks a step up in the length of the best alignment so far.
    row = (1 << len(a)) - 1
    for j, item in enumerate(b.tolist()):
        matches = 0
        for i in places.get(item, ()):
            if -right <= i - j <= left:
                matches |= 1 << i
        if matches:
            hit = row & matches
            row = (row + hit) | (row - hit)
    return head + tail + len(a) - (row & (1 << len(a)) - 1).bit_count()


def similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Aligned shingles over all shingles of both texts less the aligned; 0 where it must lie below ``least``."""
    total = len(a) + len(b)
    needed = int(np.ceil(least * total / (1 + least) - 1e-9))
    if min(len(a), len(b)) < needed or len(np.intersect1d(a, b)) < needed - (total - len(np.unique(a)) - len(np.unique(b))):
        return 0.0
    common = aligned(a, b, needed)
    return common / (total - common)


def _verified(pairs: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """Those of ``pairs(a, b)`` whose texts are similar."""
    needed = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "near-needed")
    texts = docs.join(needed, "node", "left_semi").dropDuplicates(["node"])
    texts = stored(texts.select("node", word_hashes(F.col("text")).alias("words"))
                   .mapInArrow(_shingle_batches, "node bigint, shingles array<bigint>"), "near-texts")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(batch.column("first"), batch.column("second"), strict=True)
            similar = [similarity(a.values.to_numpy(), b.values.to_numpy(), least) >= least for a, b in texts]
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    # Pairs are few bytes but much work, so their number decides the number of tasks.
    tasks = pairs.count() // PAIRS_A_TASK + 1
    both = pairs.join(texts.toDF("a", "first"), "a").repartition(tasks, "b").join(texts.toDF("b", "second"), "b")
    return stored(both.mapInArrow(verify, "a bigint, b bigint"), "near-links")


def _unsettled_pairs(blocks: DataFrame, least: float) -> DataFrame:
    """Pairs of documents of two classes that their signatures put near the limit or above."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty((2, 0), np.int64)]
            for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
                a, b = left.values, right.values if right.is_valid else left.values
                marks = [np.frombuffer(b"".join(x.field("signature").to_pylist()), np.uint8).reshape(len(x), -1)
                         for x in (a, b)]
                apart = a.field("component").to_numpy()[:, None] != b.field("component").to_numpy()
                i, j = similar_signatures(*marks, apart, least - ESTIMATE_ERROR)
                found.append(np.sort([a.field("node").to_numpy()[i], b.field("node").to_numpy()[j]], axis=0))
            pairs = np.unique(np.concatenate(found, axis=1), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    return blocks.mapInArrow(compare, "a bigint, b bigint").distinct()


def _centre_pairs(entries: DataFrame, least: float) -> DataFrame:
    """Pairs of each key's most central document with every other one under the key whose length allows a link."""
    rank = F.struct("company", (-F.col("node")).alias("order"), "size")
    centres = stored(entries.groupBy("key").agg(F.max(rank).alias("centre")).select(
        "key", (-F.col("centre.order")).alias("a"), F.col("centre.size").alias("other_size")), "near-centres")
    alike = F.least("size", "other_size") >= least * F.greatest("size", "other_size")
    pairs = entries.join(centres, "key").where((F.col("node") != F.col("a")) & alike)
    return stored(pairs.select("a", F.col("node").alias("b")).distinct(), "near-pairs")


def _unsettled(entries: DataFrame, groups: DataFrame, crowd: int) -> tuple[DataFrame, DataFrame]:
    """The entries of keys that hold several classes, with each document's ``component`` and whether that is the
    ``largest`` under the key; and the ``(key, node)`` alone in their class, of keys with more than ``crowd`` of them."""
    placed = stored(entries.join(groups.toDF("node", "component"), "node"), "near-placed")
    classes = stored(placed.groupBy("key", "component").agg(
        F.count(F.lit(1)).alias("held"), F.min("node").alias("node")), "near-classes")
    keys = stored(classes.groupBy("key").agg(
        F.max(F.struct("held", "component")).alias("top"), F.count(F.lit(1)).alias("classes"),
        F.count_if(F.col("held") == 1).alias("alone")).where("classes > 1").select(
        "key", F.col("top.component").alias("main"), "alone"), "near-unsettled")
    unsettled = placed.join(keys.drop("alone"), "key").withColumn("largest", F.col("component") == F.col("main"))
    alone = classes.where("held = 1").join(keys.where(F.col("alone") > crowd), "key", "left_semi").select("key", "node")
    return unsettled, alone


def near_duplicate_groups(docs: DataFrame, least: float = 0.8, id_column: str = "doc_id",
                          text_column: str = "text", crowd: int = BLOCK) -> DataFrame:
    """One row per document: ``(<id>, class_id, kept)``.

    A class is everything reachable over pairs of similarity ``least`` or more; it is named by its smallest id,
    and that document is kept.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), node_id(id_column, text_column).alias("node"),
                       F.col(text_column).alias("text"))
    sketched = stored(rows.select("id", "node", word_hashes(F.col("text")).alias("words")).select("node", "words")
                      .mapInArrow(_sketch_batches, "node bigint, content binary, size bigint, keys array<bigint>, signature binary"),
                      "near-sketches")
    texts = stored(sketched.groupBy("content").agg(
        F.min("node").alias("node"), F.first("size").alias("size"), F.first("keys").alias("keys"),
        F.first("signature").alias("signature")), "near-contents")
    entries = texts.select("node", "size", F.explode("keys").alias("key"))
    crowds = entries.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    entries = stored(entries.join(crowds, "key"), "near-entries")
    company = entries.groupBy("node").agg(F.sum("members").alias("company"))
    entries = stored(entries.join(company, "node"), "near-entries")

    found = _verified(_centre_pairs(entries, least), rows.select("node", "text"), least)
    groups = joined_components(entries.select(F.col("node").alias("id"), F.col("node").alias("component")).distinct(), found)
    waiting = None
    while True:
        unsettled, alone = _unsettled(entries, groups, crowd)
        before, waiting = waiting, alone.count()
        if not waiting or before and waiting > 0.9 * before:
            break
        pairs = _centre_pairs(entries.join(alone, ["key", "node"], "left_semi"), least)
        groups = joined_components(groups, _verified(pairs, rows.select("node", "text"), least))

    blocks = paired_blocks(unsettled.join(texts.select("node", "signature"), "node"), "key", F.col("members"),
                           ["node", "component", "signature"], F.col("largest"))
    rest = stored(_unsettled_pairs(blocks, least), "near-pairs")
    groups = joined_components(groups, _verified(rest, rows.select("node", "text"), least))

    classes = texts.select("content", "node").join(groups.toDF("node", "component"), "node", "left").select(
        "content", F.coalesce("component", "node").alias("class_id"))
    found = sketched.select("node", "content").join(classes, "content").select("node", "class_id").distinct()
    return rows.select("id", "node").join(found, "node").select(
        F.col("id").alias(id_column), "class_id", (F.col("node") == F.col("class_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, least: float = 0.8, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """The documents with one of every class of near copies, the one with the smallest id, all columns as they
    were.  Of rows that repeat both id and text, one stays."""
    groups = near_duplicate_groups(docs.select(node_id(id_column, text_column).alias("_node"), text_column), least,
                                   "_node", text_column)
    kept = stored(groups.where("kept").select("_node").distinct(), "near-kept")
    rows = docs.withColumn("_node", node_id(id_column, text_column)).join(kept, "_node", "left_semi")
    return rows.dropDuplicates(["_node", text_column]).select(*[rows[f"`{c}`"] for c in docs.columns])
