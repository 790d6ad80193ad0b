"""Token counts of whole texts with a whole-token shortcut.

Before the job starts, every vocabulary string is encoded by itself; those that come back as their own single
token are proven whole tokens.  Spark cuts each text into the words the tokenizer would merge separately,
words that are whole tokens count one at once, and only the rest is merged, each distinct word once in a task.

Defined results: null and empty texts count no tokens; special strings inside a text count one token each, as
the tokenizer treats them by default, and no others are added; repeated rows are counted alike; other columns
pass through.
"""

import json
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadpulse.llm.byte_pairs import SPLIT_PATTERN, read_file
from roadpulse.llm.common import whole_text, with_arrow_column

KNOWN_WORDS = 1_000_000
WORDS_AT_A_TIME = 2_000_000


def load_tokenizer(content: bytes) -> Tokenizer:
    """The byte-level tokenizer of a JSON file, without truncation or padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(content.decode("utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """Vocabulary strings that encode alone as exactly one token, their own."""
    ids = range(tokenizer.get_vocab_size(with_added_tokens=False))
    texts = tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return [text for i, text, e in zip(ids, texts, encoded, strict=True) if e.ids == [i]]


def split_around(text: Column, specials: list[str]) -> Column:
    """The words of a text, with each special string as a word of its own."""
    words = lambda part: F.regexp_extract_all(part, F.lit(SPLIT_PATTERN), F.lit(0))
    if not specials:
        return words(text)
    quoted = "|".join(rf"\Q{special}\E" for special in sorted(specials, key=len, reverse=True))
    # Cut before and after every special string.
    parts = F.split(text, f"(?={quoted})|(?<={quoted})")
    apart = F.flatten(F.transform(parts, lambda p: F.when(p.isin(specials), F.array(p)).otherwise(words(p))))
    return F.when(text.rlike(quoted), apart).otherwise(words(text))


class _Counter:
    """Token counts of the words a Python worker has met."""

    def __init__(self, content: bytes, whole: list[str]):
        self.tokenizer, self.whole = load_tokenizer(content), whole
        self.counts: dict[str, int] = dict.fromkeys(whole, 1)

    def count(self, words: pa.Array) -> np.ndarray:
        distinct = words.dictionary_encode()
        texts = distinct.dictionary.to_pylist()
        if len(self.counts) > KNOWN_WORDS:
            self.counts = dict.fromkeys(self.whole, 1)
        rest = [text for text in texts if text not in self.counts]
        merged = self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)
        self.counts.update(zip(rest, map(len, merged), strict=True))
        found = np.fromiter(map(self.counts.__getitem__, texts), np.int64, len(texts))
        return found[distinct.indices.to_numpy()]


_counters: dict[int, _Counter] = {}


def _counter(content: bytes, whole: list[str]) -> _Counter:
    key = hash(content)
    if key not in _counters:
        _counters.clear()
        _counters[key] = _Counter(content, whole)
    return _counters[key]


def count_tokens(df: DataFrame, tokenizer_path: str, text_column: str = "text", name: str = "n_tokens") -> DataFrame:
    """``df`` with the number of tokens of ``text_column``.

    The driver reads the tokenizer file, of a few megabytes, proves the whole tokens and sends both on.
    """
    content = read_file(tokenizer_path)
    shared = df.sparkSession.sparkContext.broadcast((content, whole_tokens(load_tokenizer(content))))
    specials = [token["content"] for token in json.loads(content)["added_tokens"]]

    def make(texts: pa.Array) -> pa.Array:
        ends, words = texts.offsets.to_numpy() - texts.offsets[0].as_py(), texts.flatten()
        total = np.zeros(len(texts), np.int64)
        for begin in range(0, len(words), WORDS_AT_A_TIME):
            run = _counter(*shared.value).count(words[begin:begin + WORDS_AT_A_TIME])
            sums = np.concatenate([[0], np.cumsum(run)])
            total += np.diff(sums[np.clip(ends - begin, 0, len(run))])
        return pa.array(total)

    return with_arrow_column(df, split_around(whole_text(F.col(text_column)), specials), name, "bigint", make)
