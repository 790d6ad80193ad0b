"""Every corpus operator on small rows built here: nulls, empty and long texts, repeated rows, clashing names.

All texts are made up for the tests.
"""

import base64
import os
import random
import weakref
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadpulse.llm import (
    byte_pairs, exact_dedup, line_dedup, mixing, near_documents, near_embeddings, quality, sharding, stages,
    token_counts, toxicity,
)
from roadpulse.llm.common import ascii_lower
from roadpulse.llm.components import connected_components

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id bigint, text string, source string, _node int, shard string, size string"


def sentence(seed: int, words: int = 120) -> list[str]:
    chosen = random.Random(seed)
    return ["".join(chosen.choices("abcdefghilmnoprstu", k=chosen.randint(2, 9))) for _ in range(words)]


def corpus(spark, texts: list, sources: str = "ab"):
    """Documents with the given texts, and columns whose names the operators use themselves."""
    rows = [(i, text, sources[i % len(sources)], i, "x", None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [None, "", " ", "\n\n", "Aa", "aA", "É", "é", "x" * 5000, "ab " * 20_000, "don't <|endoftext|> 's", "日本語 テキスト",
             "a\x1cb\x1d \x1f x", "a\x85 b\xa0\xa0c​ d", "x²³ ½ⅷ 5٣", "😀😀 👩‍👩‍👧", "=-" * 400, "\t\t \n\n x  y", "same", "same"]


@pytest.mark.parametrize("content_hash", [F.md5, lambda text: F.lit("one hash for all")])
def test_exact_duplicates_compare_texts_inside_a_hash_group(spark, content_hash):
    docs = corpus(spark, ODD_TEXTS)
    found = exact_dedup.exact_duplicate_groups(docs, keep="largest", normalize=ascii_lower, content_hash=content_hash)
    low = [(t or "").replace("A", "a") for t in ODD_TEXTS]
    last, sizes = {t: i for i, t in enumerate(low)}, Counter(low)
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found.collect()} == {
        (i, last[t], sizes[t], last[t] == i) for i, t in enumerate(low)}


def test_exact_duplicates_keep_one_whole_row(spark):
    docs = corpus(spark, ODD_TEXTS).unionByName(corpus(spark, ODD_TEXTS))
    docs = docs.unionByName(docs.withColumn("doc_id", F.lit(None).cast("bigint")))
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert Counter(r.text or "" for r in rows) == Counter({t or "": 1 for t in ODD_TEXTS})
    assert all(r.doc_id is not None for r in rows)


def test_mix_reaches_targets_within_the_copy_limit(spark):
    rows = [(i, None if i % 10 == 9 else f"s{i % 10 if i % 3 else 0}", i % 50) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    mixed = mixing.mix_sources(docs.withColumnRenamed("size", "words"), F.col("words")).toPandas()
    sources = mixed.groupby("source", dropna=False).apply(
        lambda g: (g["size"].sum(), g["target"].iloc[0], (g["size"] * g["copies"]).sum()), include_groups=False)
    total = mixed["size"].sum()
    assert mixed["copies"].between(0, 2).all()
    assert sum(s[1] for s in sources) == pytest.approx(1.5 * total)
    for size, target, taken in sources:
        assert target <= 2 * size + 1e-6
        assert taken == pytest.approx(target, rel=0.02)
    again = mixing.mix_sources(docs.repartition(7).withColumnRenamed("size", "words"), F.col("words")).toPandas()
    assert mixed.set_index("doc_id").copies.sort_index().equals(again.set_index("doc_id").copies.sort_index())


def test_mix_of_empty_texts_and_no_rows(spark):
    docs = corpus(spark, [None, "", ""])
    assert mixing.mix_sources(docs.drop("size"), F.lit(0)).where("copies > 0").count() == 0
    assert mixing.mix_sources(docs.drop("size").limit(0), F.lit(0)).count() == 0


def test_shards_are_equal_gapless_and_proportional(spark):
    rows = [(i, None if i % 7 == 0 else "big" if i % 3 else "small") for i in range(1003)]
    placed = sharding.interleave_shards(spark.createDataFrame(rows, "doc_id bigint, source string"), 10).toPandas()
    sizes = placed.groupby("shard").slot.agg(["count", "min", "max"])
    assert len(placed) == 1003 and sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] == sizes["count"] - 1).all()
    spread = placed.fillna({"source": "none"}).groupby(["source", "shard"]).size().unstack()
    assert (spread.max(axis=1) - spread.min(axis=1) <= 2).all()


def test_token_counts_match_the_tokenizer(spark):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    counted = token_counts.count_tokens(corpus(spark, [*ODD_TEXTS, "a !<|endoftext|><|endoftext|>  b"]), TOKENIZER)
    for row in counted.collect():
        assert row.n_tokens == len(tokenizer.encode(row.text or "", add_special_tokens=False).ids), row.text


def test_byte_pairs_match_and_decode_back(spark):
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    encoding = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN.removeprefix("(?U)"), mergeable_ranks=ranks,
                                 special_tokens={})
    for row in byte_pairs.decode(byte_pairs.encode(corpus(spark, ODD_TEXTS), RANKS), RANKS).collect():
        assert row.token_ids == encoding.encode_ordinary(row.text or ""), row.text
        assert bytes(row.decoded) == (row.text or "").encode()


def test_repeated_lines_go_and_the_index_is_reversible(spark):
    texts = [f"Shared line \nown {i}\n\n shared LINE" for i in range(12)] + [None, "", "own 3", "x\nshared line"]
    docs = corpus(spark, texts)
    first, second = docs.where("doc_id < 8"), docs.where("doc_id >= 8")
    before = line_dedup.build_index(first, least_docs=10)
    assert line_dedup.drop_repeated_lines(first, before).where("n_dropped > 0").count() == 0
    after = line_dedup.add_documents(before, second)
    cleaned = {r.doc_id: (r.kept_text, r.n_lines, r.n_dropped) for r in
               line_dedup.drop_repeated_lines(docs, after).collect()}
    assert cleaned[3] == ("own 3\n", 4, 2) and cleaned[12] == ("", 1, 0) and cleaned[15] == ("x", 2, 1)
    restored = line_dedup.remove_documents(after, second)
    rows = lambda index: sorted((bytes(r.key), r.docs) for r in index.counts.collect())
    assert rows(restored) == rows(before)
    assert line_dedup.drop_repeated_lines(first, restored).where("n_dropped > 0").count() == 0


def test_cuckoo_filter_holds_and_forgets():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (3000, 2), np.uint64)
    cuckoo = line_dedup.CuckooFilter.for_keys(2000)
    assert cuckoo.insert(keys[:2000]) and cuckoo.contains(keys[:2000]).all()
    assert cuckoo.contains(keys[2000:]).mean() < 0.01
    cuckoo.delete(keys[:1000])
    assert cuckoo.contains(keys[1000:2000]).all() and cuckoo.contains(keys[:1000]).mean() < 0.01


def test_finer_cells_compare_fewer_pairs_and_lose_none():
    random_numbers = np.random.default_rng(5)
    for size in (24, 64, 300):
        a, b = near_embeddings.unit_rows(random_numbers.normal(size=(2000, size))), random_numbers.normal(size=(2000, size))
        b = near_embeddings.unit_rows(b - (a * b).sum(axis=1, keepdims=True) * a)
        b = 0.9 * a + np.sqrt(1 - 0.9**2) * b  # each at cosine 0.9 from its partner
        shares = []
        for fineness in near_embeddings.FINENESS.values():
            cells, partners = near_embeddings.cells(a, fineness), near_embeddings.cells(b, fineness)
            meet = np.zeros(len(a), bool)
            for i in range(cells.shape[1]):
                meet |= (partners == cells[:, i:i + 1]).any(axis=1)
            assert meet.mean() >= 0.99
            sizes = np.unique(cells, return_counts=True)[1]
            shares.append((sizes * (sizes - 1)).sum() / (len(a) * (len(a) - 1)))
        assert all(finer < 0.6 * coarser for coarser, finer in pairwise(shares)), shares


def test_vectors_are_written_few_times_in_tables_up_to_a_million():
    settings = [f for least_rows, f in near_embeddings.FINENESS.items() if least_rows < 1_000_000]
    assert max(f.tables * f.entered for f in settings) <= 12


@pytest.mark.parametrize("fineness", [None, *list(near_embeddings.FINENESS.values())[2::3]])
def test_near_embeddings_match_brute_force(spark, fineness):
    random_numbers = np.random.default_rng(2)
    centres = random_numbers.normal(size=(300, 32))
    vectors = np.concatenate([centres, centres[:150] + 0.3 * random_numbers.normal(size=(150, 32)), centres[:20]])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.0] * 32), (1002, [float("nan")] * 32), (1003, [1.0, None]), (1004, [])]
    found = near_embeddings.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), fineness=fineness)
    links = {r.vec_id: (r.n_links, r.component_id) for r in found.collect()}
    wanted = linked.sum(axis=1) - 1
    assert sum(links[i][0] for i in range(len(vectors))) >= 0.99 * wanted.sum()
    assert all(links[i][0] <= wanted[i] for i in range(len(vectors)))
    assert all(links[i] == (0, i) for i in range(1000, 1005))


def test_near_copies_share_a_class_and_others_do_not(spark):
    texts = []
    for group in range(6):
        words = sentence(group, 200)
        for copy in range(4):
            changed = list(words)
            for at in range(copy):
                changed[20 + 50 * at] = f"other{copy}"
            texts.append(" ".join(changed))
    apart = [" ".join(sentence(50, 60) + sentence(100 + i, 120)) for i in range(5)]  # a shared passage, not copies
    docs = corpus(spark, [*texts, *apart, None, "", "few words", "Few, words!", "x" * 100_000])
    found = {r.doc_id: r.class_id for r in near_documents.near_duplicate_groups(docs).collect()}
    assert [found[i] for i in range(24)] == [i // 4 * 4 for i in range(24)]
    assert [found[i] for i in range(24, 29)] == list(range(24, 29))
    assert found[29] == found[30] == 29 and found[31] == found[32] == 31 and found[33] == 33
    kept = near_documents.drop_near_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(found.values()))


def test_alignment_finds_the_longest_common_subsequence():
    chosen = random.Random(3)
    for _ in range(200):
        a, b = ([chosen.randint(0, 5) for _ in range(chosen.randint(0, 12))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert near_documents.aligned(np.array(a, int), np.array(b, int), table[-1][-1]) == table[-1][-1]


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.id: r.component for r in found} == {i: 0 if i <= 40 else 100 for i in [*range(41), *range(100, 140)]}


def labelled(spark, size: int = 600):
    """Clean documents, and every fifth one with invented insults; shouted symbols mark poor quality."""
    texts = [" ".join(sentence(i, 60) + (["grumbolt"] * (1 + i % 3) if i % 5 == 0 else [])) + "." for i in range(size)]
    texts = [" ".join(f"{w}$$%" for w in t.split()) if i % 4 == 0 else t for i, t in enumerate(texts)]
    docs = corpus(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 != 0), int(i % 5 == 0)) for i in range(size)] + [(size, None, None)],
                                   "doc_id bigint, quality int, toxic int")
    return docs, labels


def test_toxicity_learns_words_and_their_beginnings(spark):
    docs, labels = labelled(spark)
    model = toxicity.fit(docs, labels.where("doc_id < 400"))
    assert list(model.thresholds) == sorted(model.thresholds)
    scored = {r.doc_id: r.toxic_chance for r in toxicity.score(docs, model).collect()}
    assert [scored[i] >= 0.5 for i in range(400, 600)] == [i % 5 == 0 for i in range(400, 600)]
    assert scored[600] == scored[601] < 0.5
    none = toxicity.score(docs, toxicity.fit(docs, labels.limit(0)))
    assert none.where("severity > 0").count() == 0


def test_quality_rules_hold_for_unseen_documents(spark):
    docs, labels = labelled(spark)
    model = quality.fit(docs, labels.where("doc_id < 400"))
    scored = {r.doc_id: r.quality_score for r in quality.score(docs, model).collect()}
    assert np.mean([(scored[i] >= 0.5) == (i % 4 != 0) for i in range(400, 600)]) > 0.97
    assert 0 <= scored[600] <= 1 and scored[600] == scored[601]
    assert quality.fit(docs, labels.limit(0)).rules == ()


def test_stages_keep_the_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(60)
    docs = docs.unionByName(docs.select(*[F.lit(None).cast(t).alias(c) for c, t in docs.dtypes]))
    for stage in (stages.drop_toxic_texts, stages.drop_repeated_texts, stages.drop_near_copies, stages.mix_sources):
        docs = stage(spark, docs, sf0001)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert stages.encode_texts(spark, docs, sf0001).where("decoded <> coalesce(text, '')").count() == 0


def test_byte_pairs_of_many_long_words():
    """Words that take many rounds to merge, as in texts without blanks, fit in the encoder's memory."""
    with open(RANKS, "rb") as file:
        data = file.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, data.splitlines())}
    encoding = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN.removeprefix("(?U)"), mergeable_ranks=ranks,
                                 special_tokens={})
    chosen = random.Random(9)
    letters = [chr(c) for c in range(0x4E00, 0x5E00)]
    words = ["".join(chosen.choices(letters, k=30)) for _ in range(4000)]
    words += ["".join(chosen.choices("abcdefghij", k=150)) for _ in range(3000)]
    codec = byte_pairs.Codec(data)
    codec.learn(words)
    assert all(list(codec.words[word]) == encoding.encode_ordinary(word) for word in words)


def test_similar_signatures_equal_comparing_every_mark():
    chosen = np.random.default_rng(12)
    base = chosen.integers(0, 256, (1, near_documents.SIGNATURE_BINS), np.uint8)
    a, b = (np.where(chosen.random((60, 1)) * 0.6 > chosen.random((60, base.shape[1])), chosen.integers(0, 256, (60, base.shape[1])), base)
            .astype(np.uint8) for _ in "ab")
    a[:5, 100:], b[:5, 100:] = 0, 0
    apart = chosen.random((60, 60)) < 0.8
    expected = set()
    for i in range(60):
        for j in range(60):
            used = (a[i] != 0) | (b[j] != 0)
            if apart[i, j] and (a[i] == b[j])[used].sum() >= 0.75 * used.sum():
                expected.add((i, j))
    found = near_documents.similar_signatures(a, b, apart, 0.75)
    assert set(zip(*map(np.ndarray.tolist, found), strict=True)) == expected and expected


def test_stages_keep_columns_named_like_their_own(spark, sf0001):
    names = ["size", "_node", "toxic_chance", "severity", "source_size", "target", "copies", "row", "key", "bin", "rank", "a.b"]
    docs = corpus(spark, [" ".join(sentence(i % 9)) for i in range(12)]).select("doc_id", "text", "source", *[
        F.concat(F.lit(f"{name} "), F.col("doc_id")).alias(name) for name in names])
    for stage in (stages.drop_toxic_texts, stages.drop_repeated_texts, stages.drop_near_copies, stages.mix_sources):
        docs = stage(spark, docs, sf0001)
        assert docs.columns == ["doc_id", "text", "source", *names]
    rows = docs.collect()
    assert rows and all(row[name] == f"{name} {row.doc_id}" for row in rows for name in names)


def test_frequent_words_stay_known(monkeypatch):
    """Words of the latest texts are not encoded again when the encoder has met too many words."""
    with open(RANKS, "rb") as file:
        codec = byte_pairs.Codec(file.read())
    monkeypatch.setattr(byte_pairs, "KNOWN_WORDS", 2)
    codec.encode(pa.array(["qzxqq", "wvwvx", "kjkjq"]))
    learnt, learn = [], codec.learn
    monkeypatch.setattr(codec, "learn", lambda words: learn(learnt.append(list(words)) or learnt[-1]))
    codec.encode(pa.array(["qzxqq", "new", "qzxqq"]))
    assert learnt == [["new"]] and set(codec.words) == {"qzxqq", "new"}


def test_decoding_lets_go_of_the_encoder():
    """A Python worker that has encoded texts and now decodes some holds the vocabulary only, not the words it has met."""
    with open(RANKS, "rb") as file:
        data = file.read()
    ids, _ = byte_pairs.held(byte_pairs.Codec, data).encode(pa.array(["qzxqq", " wvwvx"]))
    encoder = weakref.ref(byte_pairs.held(byte_pairs.Codec, data))
    assert encoder() is not None
    assert byte_pairs.held(byte_pairs.Decoder, data).decode(ids, np.array([len(ids)])) == [b"qzxqq wvwvx"]
    assert encoder() is None
