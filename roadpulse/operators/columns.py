"""Keeping computed columns from being recomputed by the filters that split a result.

Catalyst pushes a filter below the projection that defines the columns it tests and substitutes their
definitions; a reject reason built from one JSON parse then repeats the parse once per reference.  A one-row
``inline`` (a ``Generate`` node) is a boundary that filters on its output do not cross, so the columns are
computed once per row and both the kept rows and the rejects read them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` with its columns evaluated once per row, before any later filter."""
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
