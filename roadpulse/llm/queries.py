"""Each corpus operator applied to a folder of tables: functions of ``(spark, tables_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import (
    byte_pairs, exact_dedup, importance, line_dedup, manifest, mixing, near_documents, near_embeddings, quality,
    personal_data, sharding, token_counts, toxicity,
)
from roadpulse.llm.common import ascii_lower, count_words, stored, whole_text
from roadpulse.sources.tables import read_table

SHARDS = 40
CONTEXT_TOKENS = 1024


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another's text (letter case of A-Z aside); the one with the largest id stays."""
    docs = read_table(spark, tables_dir, "documents")
    return exact_dedup.exact_duplicate_groups(docs, keep="largest", normalize=ascii_lower)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources weigh 3, 1, 2 in turn and which holds
    half as many words again as the corpus."""
    docs = read_table(spark, tables_dir, "documents")
    sized = stored(docs.select("doc_id", "source", count_words(F.col("text")).alias("words")), "mix-sizes")
    mixed = mixing.mix_sources(sized, F.col("words"), weights=(3, 1, 2), total=1.5, most_copies=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        "source", "copies")


def interleaved_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus in 40 shards of equal row counts that all hold the sources in the corpus's proportions."""
    docs = read_table(spark, tables_dir, "documents")
    text = whole_text(F.col("text"))
    rows = docs.select("doc_id", "source", (F.octet_length(text).cast("long") + 16).alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.interleave_shards(rows, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, with a digest of both."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = stored(byte_pairs.encode(docs, ranks).select("doc_id", "token_ids"), "token-ids")
    decoded = byte_pairs.decode(encoded, ranks)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, tables_dir, "documents")
    rows = docs.select("doc_id", F.octet_length(whole_text(F.col("text"))).cast("long").alias("n_bytes"), "text")
    counted = token_counts.count_tokens(rows, tokenizer)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that ten or more documents share, as a digest and counts."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cleaned = line_dedup.drop_repeated_lines(docs, line_dedup.build_index(docs, least_docs=10, least_chars=1))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_embeddings_by_cosine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings that others repeat nearly (cosine 0.9 or more), with their number of links."""
    return near_embeddings.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), least=0.9)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies each document belongs to (five-word shingles, similarity 0.8 or more)."""
    return near_documents.near_duplicate_groups(read_table(spark, tables_dir, "documents"), least=0.8)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's expected severity of toxic language, learnt from the labelled documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity.fit(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", "severity", "toxic_chance", (F.col("toxic_chance") >= 0.5).alias("toxic"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learnt from two thirds of the labels; the rest are held out for tests."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = quality.fit(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = quality.score(docs, model, name="score")
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def target_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the five per cent drawn by it."""
    docs = read_table(spark, tables_dir, "documents")
    drawn = importance.resample(docs, read_table(spark, tables_dir, "benchmark"), keep=["doc_id"])
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Merkle manifest of the corpus, and whether each document still matches it after the letters A-Z of
    every fifth text were lower-cased."""
    docs = read_table(spark, tables_dir, "documents")
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    seen = F.when(changed, ascii_lower(F.col("text"))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", manifest.row_digest(*columns, F.col("text")).alias("leaf"),
                         manifest.row_digest(*columns, seen).alias("seen"))
    proofs = manifest.build_manifest(leaves, F.col("leaf"), F.col("seen"))
    proofs = proofs.withColumn("folded_root", manifest.folded_root(F.col("seen"), F.col("path")))
    return proofs.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("path")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data, and how many addresses, cards and phone numbers."""
    docs = read_table(spark, tables_dir, "documents")
    found = personal_data.find_personal_data(docs, keep=["doc_id"])

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(personal_data.of_kind(F.col("base"), kind)).cast("long").alias(f"n_{kind}")
              for kind in personal_data.BASE_FORMS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
