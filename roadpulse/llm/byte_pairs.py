"""Byte-level byte-pair encoding and decoding of text columns with a vocabulary of ranked byte strings.

Spark deals the rows out and cuts the texts into words.  Inside a task each distinct word is encoded once, by
a recursive DuckDB query over one row per token position: neighbouring tokens join the merge table, every
word contracts its leftmost pair of lowest rank, and the recursion ends when no pair of any word can merge.
Decoding joins token positions with the vocabulary and concatenates them in order.

A word of ``LONG_WORD`` bytes or more (a run of one character, text without spaces) would need a recursion
round for each of its merges, so it is merged with a priority queue instead, to the same result.

Defined results: null and empty texts have no tokens and decode to no bytes; whole texts are encoded whatever
their length; strings that look like special tokens are ordinary text; repeated rows are encoded alike; other
columns pass through.
"""

import base64
import heapq
from array import array
from collections.abc import Iterable
from itertools import pairwise

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import whole_text, with_arrow_column

# How texts are cut into words before merging, as published with the vocabulary; (?U) makes \s all white space.
SPLIT_PATTERN = r"""(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LONG_WORD = 200
# The recursion keeps the rows of all its rounds: about half the square of a word's length for each word.
ROWS_AT_A_TIME = 1_000_000
TOKENS_AT_A_TIME = 200_000
# Beyond this many known words, a task keeps those of its latest texts, the frequent ones among them.
KNOWN_WORDS = 300_000

# A row is a token and its right neighbour, with the rank of what the two merge into (null: nothing).  Each round
# takes every word's lowest (rank, position), drops that row, gives its neighbours the merged token and closes the
# gap; words without a ranked pair leave the recursion.
CONTRACT_SQL = """
WITH RECURSIVE contracted(word, pos, token, next_token, rank, round) AS (
    SELECT p.word, p.pos, p.token, p.next_token, m.rank, 0
    FROM pairs p LEFT JOIN merges m ON m.token = p.token AND m.next_token = p.next_token
    UNION ALL
    SELECT c.word, c.pos, c.token, c.next_token, m.rank, c.round
    FROM (
        SELECT t.word,
               CASE WHEN t.pos > best.pos THEN t.pos - 1 ELSE t.pos END AS pos,
               CASE WHEN t.pos = best.pos + 1 THEN best.rank ELSE t.token END AS token,
               CASE WHEN t.pos = best.pos - 1 THEN best.rank ELSE t.next_token END AS next_token,
               t.round + 1 AS round
        FROM contracted t
        JOIN (
            SELECT word, (lowest % 256)::INTEGER AS pos, (lowest // 256)::INTEGER AS rank
            FROM (
                SELECT word, min(rank::BIGINT * 256 + pos) AS lowest
                FROM contracted
                WHERE rank IS NOT NULL
                GROUP BY word
            )
        ) best ON best.word = t.word
        WHERE t.pos <> best.pos
    ) c
    LEFT JOIN merges m ON m.token = c.token AND m.next_token = c.next_token
)
SELECT c.word, c.pos, c.token, c.next_token
FROM contracted c
JOIN (SELECT word, max(round) AS round FROM contracted GROUP BY word) ended
  ON ended.word = c.word AND ended.round = c.round
ORDER BY c.word, c.pos
"""

DECODE_SQL = """
SELECT t.part, string_agg(v.bytes, '' ORDER BY t.pos) AS bytes
FROM tokens t JOIN vocabulary v ON t.token = v.token
GROUP BY t.part
"""


def split_words(text: Column) -> Column:
    """The words of a text, in order; joined, they give the text again."""
    return F.regexp_extract_all(whole_text(text), F.lit(SPLIT_PATTERN), F.lit(0))


def read_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def read_ranks(ranks_file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}


class _Tables:
    """A task's DuckDB tables.  Memory that a query has freed goes back to the machine at once, as a Python worker outlives
    its tasks."""

    def __init__(self):
        self.db = duckdb.connect(config={
            "threads": "1", "memory_limit": "300MB", "temp_directory": "", "allocator_flush_threshold": "1MB",
            "allocator_bulk_deallocation_flush_threshold": "1MB"})

    def _table(self, name: str, **columns) -> None:
        self.db.register("incoming", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM incoming")
        self.db.unregister("incoming")


class Codec(_Tables):
    """A task's encoder: the merge table, and the tokens of the words met so far."""

    def __init__(self, ranks_file: bytes):
        super().__init__()
        self.ranks = read_ranks(ranks_file)
        self.byte_ranks = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.words: dict[str, array] = {}  # tokens as 32-bit integers
        merges = np.array([
            (self.ranks[token[:cut]], self.ranks[token[cut:]], rank)
            for token, rank in self.ranks.items() for cut in range(1, len(token))
            if token[:cut] in self.ranks and token[cut:] in self.ranks
        ], np.int32).reshape(-1, 3)
        self._table("merges", token=merges[:, 0], next_token=merges[:, 1], rank=merges[:, 2])

    def learn(self, words: Iterable[str]) -> None:
        """Encode words into ``self.words``."""
        short = []
        for word in words:
            data = word.encode("utf-8", "replace")
            if data in self.ranks:
                self.words[word] = array("i", (self.ranks[data],))
            elif len(data) >= LONG_WORD:
                self.words[word] = array("i", merge_long(data, self.ranks))
            else:
                short.append((word, data))
        rows = np.cumsum([len(data) ** 2 // 2 for _, data in short]) // ROWS_AT_A_TIME
        for begin, end in pairwise([0, *(np.flatnonzero(np.diff(rows)) + 1).tolist(), len(short)]):
            self._contract(short[begin:end])

    def _contract(self, words: list[tuple[str, bytes]]) -> None:
        """Encode words of two bytes or more that are not tokens themselves, and so end with a pair at least."""
        if not words:
            return
        lengths = np.array([len(data) for _, data in words])
        letters = self.byte_ranks[np.frombuffer(b"".join(data for _, data in words), np.uint8)]
        owner = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        within = (np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)).astype(np.int32)
        left = np.flatnonzero(owner[:-1] == owner[1:])
        self._table("pairs", word=owner[left], pos=within[left], token=letters[left], next_token=letters[left + 1])
        found = self.db.execute(CONTRACT_SQL).fetchnumpy()
        firsts = np.flatnonzero(found["pos"] == 0)
        tokens = np.insert(found["next_token"], firsts, found["token"][firsts]).astype(np.int32).tobytes()
        ends = 4 * np.cumsum(np.bincount(found["word"], minlength=len(words)) + 1)
        for (word, _), (begin, end) in zip(words, pairwise([0, *ends.tolist()]), strict=True):
            self.words[word] = array("i", tokens[begin:end])

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a run of words, and how many tokens each word has."""
        distinct = words.dictionary_encode()
        texts = distinct.dictionary.to_pylist()
        if len(self.words) > KNOWN_WORDS:
            self.words = {text: self.words[text] for text in texts if text in self.words}
        self.learn([text for text in texts if text not in self.words])
        tokens = [self.words[text] for text in texts]
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        flat = np.frombuffer(b"".join(tokens), np.int32)
        at = distinct.indices.to_numpy()
        # Word i's tokens lie at starts[at[i]] in ``flat``: gather them in text order.
        counts = lengths[at]
        shift = np.repeat((np.cumsum(lengths) - lengths)[at] - (np.cumsum(counts) - counts), counts)
        return flat[np.arange(len(shift)) + shift], counts


class Decoder(_Tables):
    """A task's decoder: the vocabulary alone."""

    def __init__(self, ranks_file: bytes):
        super().__init__()
        ranks = read_ranks(ranks_file)
        # Bytes travel as text with one character (U+0000 to U+00FF) for each.
        self._table("vocabulary", token=np.array(list(ranks.values())), bytes=[token.decode("latin-1") for token in ranks])

    def decode(self, tokens: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The bytes of each token sequence; sequence i ends before ``ends[i]`` and begins where the one before ends."""
        owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        out = [bytearray() for _ in ends]
        for begin in range(0, len(tokens), TOKENS_AT_A_TIME):
            run = tokens[begin:begin + TOKENS_AT_A_TIME]
            self._table("tokens", part=owner[begin:begin + TOKENS_AT_A_TIME], pos=np.arange(len(run)), token=run)
            for part, text in self.db.execute(DECODE_SQL).fetchall():
                out[part] += text.encode("latin-1")
        return [bytes(data) for data in out]


def merge_long(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word, merging the leftmost pair of lowest rank first, by priority queue."""
    parts: list[bytes | None] = [data[i:i + 1] for i in range(len(data))]
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    queue: list[tuple[int, int, int, int]] = []

    def offer(left: int) -> None:
        if left < 0 or after[left] == len(parts):
            return
        pair = parts[left] + parts[after[left]]
        if pair in ranks:
            heapq.heappush(queue, (ranks[pair], left, after[left], len(pair)))

    for i in range(len(parts)):
        offer(i)
    while queue:
        _, left, right, length = heapq.heappop(queue)
        if parts[left] is None or after[left] != right or len(parts[left]) + len(parts[right]) != length:
            continue  # one of the two has merged with another part since
        parts[left] += parts[right]
        parts[right] = None
        after[left] = after[right]
        if after[left] < len(parts):
            before[after[left]] = left
        offer(before[left])
        offer(left)
    return [ranks[part] for part in parts if part is not None]


_held: dict[tuple[type, int], Codec | Decoder] = {}


def held[T: (Codec, Decoder)](kind: type[T], ranks_file: bytes) -> T:
    """The encoder or decoder of this Python worker, which keeps the one it used last from task to task."""
    key = kind, hash(ranks_file)
    if key not in _held:
        _held.clear()
        _held[key] = kind(ranks_file)
    return _held[key]


def encode(df: DataFrame, ranks_path: str, text_column: str = "text", ids_column: str = "token_ids") -> DataFrame:
    """``df`` with the token ids of ``text_column`` as an array column.

    The driver reads the vocabulary, a file of about a megabyte, and sends it to the executors.  Store
    the result before decoding it, so that nothing is encoded twice.
    """
    ranks_file = df.sparkSession.sparkContext.broadcast(read_file(ranks_path))

    def make(texts: pa.Array) -> pa.Array:
        codec, ends, ids = held(Codec, ranks_file.value), texts.offsets.to_numpy() - texts.offsets[0].as_py(), []
        words, counts = texts.flatten(), []
        for begin in range(0, len(words), TOKENS_AT_A_TIME):
            run, lengths = codec.encode(words[begin:begin + TOKENS_AT_A_TIME])
            ids.append(run)
            counts.append(lengths)
        token_ends = np.cumsum(np.concatenate([[0], *counts]).astype(np.int64))[ends]
        values = np.concatenate([np.empty(0, np.int32), *ids])
        return pa.ListArray.from_arrays(pa.array(token_ends, pa.int32()), pa.array(values, pa.int32()))

    return with_arrow_column(df, split_words(F.col(text_column)), ids_column, "array<int>", make)


def decode(df: DataFrame, ranks_path: str, ids_column: str = "token_ids", bytes_column: str = "decoded") -> DataFrame:
    """``df`` with the bytes that the token ids in ``ids_column`` stand for."""
    ranks_file = df.sparkSession.sparkContext.broadcast(read_file(ranks_path))

    def make(ids: pa.Array) -> pa.Array:
        ends = ids.offsets.to_numpy()[1:] - ids.offsets[0].as_py()
        return pa.array(held(Decoder, ranks_file.value).decode(ids.flatten().to_numpy(), ends), pa.binary())

    known = F.coalesce(F.col(ids_column), F.array().cast("array<int>"))
    return with_arrow_column(df, known, bytes_column, "binary", make)
