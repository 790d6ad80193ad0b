"""Prepares the training corpus: a chain of stages from raw documents to token ids.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps; ``run`` writes every
stage's result to the shared checkpoint folder and reads it back as the next stage's input.
"""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.llm import stages
from roadpulse.llm.common import stored
from roadpulse.sources.tables import read_table

STAGES = [
    ("drop toxic texts", stages.drop_toxic_texts),
    ("drop repeated texts", stages.drop_repeated_texts),
    ("drop near copies", stages.drop_near_copies),
    ("mix sources", stages.mix_sources),
    ("encode texts", stages.encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
