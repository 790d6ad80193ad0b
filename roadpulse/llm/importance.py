"""Drawing the documents of a corpus that are most like a target collection.

A text's features are its runs of one to three words, counted in a bounded number of buckets.  A bucket's gain is
the logarithm of how much more frequent it is in the target than in the corpus; the gains of a text's features,
summed, are its weight, and the texts with the highest weight plus Gumbel noise are a sample without
replacement that follows the target.

The bucket of a feature is the CRC-32 of its text.  It is put together from parts: each batch of texts gives a
dictionary of its distinct words, each bounded by a blank on both sides and carrying its own CRC and length; an
Aho-Corasick automaton over the dictionary scans the texts once and emits what the words carry; and the CRC of
two neighbours follows from theirs, so no feature is ever written out.

Defined results: letters other than A-Z keep their case; null, empty and wordless texts have no features and
weigh 0; texts of too few words are weighed but never drawn; equal scores go to the smaller id; repeated rows
are drawn each for itself; where the target or the corpus is empty, its counts are 0.
"""

import zlib
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import small_batches, stored, whole_text, with_arrow_column
from roadpulse.llm.ranking import placed

BUCKETS = 10_000
LONGEST_RUN = 3
RUN_FIELDS = [f"runs_of_{n}" for n in range(1, LONGEST_RUN + 1)]
CRC_POLYNOMIAL = 0xEDB88320

# Bytes that part words become blanks and A-Z become a-z; all other bytes, those of longer characters too, stay.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _shifted(tables: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    """CRCs after some number of zero bytes more; ``tables`` holds what each byte of a CRC then becomes."""
    low, high = tables[0][crcs & 255] ^ tables[1][crcs >> 8 & 255], tables[2][crcs >> 16 & 255] ^ tables[3][crcs >> 24]
    return low ^ high


def _shift_tables() -> list[np.ndarray]:
    """The tables of ``_shifted`` for 1, 2, 4, ... zero bytes."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, step >> 1 ^ np.uint32(CRC_POLYNOMIAL), step >> 1)
    single = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    tables = [single >> 8 ^ step[single & 255]]
    while len(tables) < 31:
        tables.append(_shifted(tables[-1], tables[-1]))
    return tables


_SHIFTS = _shift_tables()


def joined_crcs(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRCs of texts put together from a ``first`` part and a ``second`` one of ``lengths`` bytes."""
    for power in range(int(lengths.max(initial=0)).bit_length()):
        first = np.where(lengths >> power & 1, _shifted(_SHIFTS[power], first), first)
    return first ^ second


def feature_buckets(texts: pa.Array) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """How many words each text has, and for features of one, two and three words the number of the text each
    feature is in and its bucket."""
    plain = [text.as_py().encode().translate(_WORD_BYTES).decode() for text in texts]
    words = list(set().union(*(text.split(" ") for text in plain)) - {""})
    dictionary = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for number, word in enumerate(words):
        dictionary.add_word(f" {word} ", number)
    dictionary.make_automaton()
    emitted = [np.fromiter(map(itemgetter(1), dictionary.iter(f" {text} ")) if words else (), np.int64) for text in plain]
    counts = np.array([len(found) for found in emitted], np.int64)
    at = np.concatenate([np.empty(0, np.int64), *emitted])
    owner = np.repeat(np.arange(len(plain)), counts)

    data = [word.encode() for word in words]
    alone = np.array([zlib.crc32(word) for word in data], np.uint32)
    after_blank = np.array([zlib.crc32(b" " + word) for word in data], np.uint32)[at]
    lengths = np.array([len(word) + 1 for word in data], np.int64)[at]
    run = alone[at]
    features = [(owner, run.astype(np.int64) % BUCKETS)]
    for more in range(1, LONGEST_RUN):
        run = joined_crcs(run[:-1], after_blank[more:], lengths[more:])
        inside = owner[:len(run)] == owner[more:]
        features.append((owner[:len(run)][inside], run[inside].astype(np.int64) % BUCKETS))
    return counts, features


def with_features(docs: DataFrame, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` (its columns ``keep``, by default all) with ``_features``: the number of words, and the buckets of the
    runs of each length as 16-bit integers.  Stored, they serve counting and weighing without the texts."""
    def make(texts: pa.Array) -> pa.Array:
        words, features = feature_buckets(texts)
        runs = []
        for owner, buckets in features:
            ends = 2 * np.cumsum(np.bincount(owner, minlength=len(texts)))
            offsets = np.concatenate([[0], ends]).astype(np.int32)
            runs.append(pa.Array.from_buffers(pa.binary(), len(texts), [
                None, pa.py_buffer(offsets), pa.py_buffer(buckets.astype(np.uint16))]))
        return pa.StructArray.from_arrays([pa.array(words), *runs], ["n_words", *RUN_FIELDS])

    kind = ", ".join(["n_words: bigint", *(f"{name}: binary" for name in RUN_FIELDS)])
    return with_arrow_column(docs, whole_text(F.col(text_column)), "_features", f"struct<{kind}>", make, keep)


def _runs(features: pa.StructArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of runs, where each text's buckets end and the buckets of all texts."""
    for name in RUN_FIELDS:
        texts = features.field(name)
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1] // 2
        data = texts.buffers()[2]
        buckets = np.frombuffer(data, np.uint16, offsets[-1]) if offsets[-1] else np.empty(0, np.uint16)
        yield offsets[1:] - offsets[0], buckets[offsets[0]:]


def bucket_counts(featured: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket, from ``with_features``."""
    small_batches(featured.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, buckets in _runs(batch.column(0)):
                found += np.bincount(buckets, minlength=BUCKETS)
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], names=["bucket", "n"])

    rows = featured.select("_features").mapInArrow(count, "bucket bigint, n bigint")
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths, rounded down; every bucket counts as met once more than it was."""
    more = (target + 1.0) * (corpus.sum() + BUCKETS) / ((corpus + 1.0) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(more)).astype(np.int64)


def weigh(featured: DataFrame, gains: np.ndarray) -> DataFrame:
    """The rows of ``with_features`` with ``n_words``, ``n_features`` and ``weight`` instead of ``_features``."""
    shared = featured.sparkSession.sparkContext.broadcast(gains)

    def make(features: pa.Array) -> pa.Array:
        n, weight = np.zeros(len(features), np.int64), np.zeros(len(features), np.int64)
        for ends, buckets in _runs(features):
            n += np.diff(ends, prepend=0)
            summed = np.concatenate([[0], np.cumsum(shared.value[buckets])])
            weight += np.diff(summed[ends], prepend=0)
        return pa.StructArray.from_arrays([features.field("n_words"), pa.array(n), pa.array(weight)],
                                          ["n_words", "n_features", "weight"])

    weighed = with_arrow_column(featured, F.col("_features"), "_weighed",
                                "struct<n_words: bigint, n_features: bigint, weight: bigint>", make, featured.columns[:-1])
    kept = [weighed[f"`{c}`"] for c in weighed.columns[:-1]]
    return weighed.select(*kept, "_weighed.*")


def draw(weighed: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, id_column: str = "doc_id") -> DataFrame:
    """``weighed`` with ``score`` (weight plus noise that the seed and the id decide) and ``rank``: 1, 2, 3 ... for
    the best-scored ``percent`` of the texts that have ``least_words`` words, null for all others."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(1 << 32))
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))
    scored = weighed.withColumn("score", F.col("weight") + noise).withColumn("_short", F.col("n_words") < least_words)
    ranked = placed(scored, "_short", [F.col("score").desc(), F.col(id_column).asc_nulls_last()], "importance-scores")
    drawn = ~F.col("_short") & (F.col("place") < F.expr(f"{percent} * members div 100"))
    return ranked.select(*[ranked[f"`{c}`"] for c in scored.columns[:-1]], F.when(drawn, F.col("place") + 1).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
             id_column: str = "doc_id", text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Every document with ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``; those with a rank are
    the sample.  ``target`` holds the texts to resemble, in a column of the same name.

    Finding a text's features takes far longer than reading them, so those of ``docs`` are stored between counting and
    weighing; they take up to twice the room of the texts."""
    featured = stored(with_features(docs, text_column, keep), "text-features")
    gains = bucket_gains(bucket_counts(featured), bucket_counts(with_features(target, text_column, [])))
    return draw(weigh(featured, gains), percent, least_words, seed, id_column)
