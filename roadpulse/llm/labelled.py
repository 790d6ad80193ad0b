"""Bounded samples of labelled documents for fitting models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import shuffled


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, id_column: str = "doc_id") -> DataFrame:
    """Documents with their labels: all of them, or a repeatable sample of about ``rows``.

    The documents keep their columns; label columns follow.  Rows without an id or a label do not take part.
    """
    share = rows / max(1, labels.count())
    chosen = labels.where((shuffled(3, F.col(id_column)) < share) & F.col(id_column).isNotNull())
    return docs.join(chosen.dropDuplicates([id_column]), id_column)
