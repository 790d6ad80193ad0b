"""The stages of the corpus pipeline: functions of ``(spark, docs, tables_dir)``.

``docs`` has the columns of ``documents`` (doc_id, text, lang, source, n_chars and any others); every stage
but the last returns the same columns.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import byte_pairs, exact_dedup, mixing, near_documents, toxicity
from roadpulse.llm.common import ascii_lower, count_words, stored, with_other_columns_aside
from roadpulse.sources.tables import read_table


def drop_toxic_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents that are more likely toxic than not, as the labelled documents show it."""
    labelled = read_table(spark, tables_dir, "documents")
    model = toxicity.fit(labelled, read_table(spark, tables_dir, "labels"))
    return with_other_columns_aside(docs, ("text",), lambda df: toxicity.score(df, model).where("toxic_chance < 0.5"))


def drop_repeated_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of every group whose texts are equal but for the letter case of A-Z."""
    return exact_dedup.drop_exact_duplicates(docs, keep="largest", normalize=ascii_lower)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of every class of near copies."""
    return with_other_columns_aside(docs, ("doc_id", "text"), lambda df: near_documents.drop_near_duplicates(df, least=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that the sources weigh 3, 1, 2 in turn."""
    def mix(df: DataFrame) -> DataFrame:
        mixed = mixing.mix_sources(df, count_words(F.col("text")), weights=(3, 1, 2), total=1.5, most_copies=2.0)
        return mixing.emit_copies(mixed, df.columns)

    return with_other_columns_aside(docs, ("doc_id", "text", "source"), mix)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds each document's token ids and the text they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = byte_pairs.decode(stored(byte_pairs.encode(docs, ranks), "token-ids"), ranks)
    return decoded.withColumn("decoded", F.col("decoded").cast("string"))
