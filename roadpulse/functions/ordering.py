"""Order two timestamps as one number, so "the latest by (a, b)" is a plain ``max`` that Spark can keep in
a hash aggregation (a ``max`` over a struct forces a sort-based aggregation)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each timestamp becomes its epoch microseconds shifted by 10^18 (about +/- 31,000 years), so every
# non-null value is positive and null (0) sorts first; the pair is first * 10^19 + second.
_SHIFT = 10**18
_BASE = 10**19


def _part(ts: Column) -> Column:
    return F.coalesce(F.unix_micros(ts).cast("decimal(38,0)") + F.lit(str(_SHIFT)).cast("decimal(38,0)"),
                      F.lit(0).cast("decimal(38,0)"))


def pair_rank(first: Column, second: Column) -> Column:
    """A ``decimal(38,0)`` ordered like ``(first, second)`` with nulls earliest."""
    return (_part(first) * F.lit(str(_BASE)).cast("decimal(38,0)") + _part(second)).cast("decimal(38,0)")


def second_of(rank: Column) -> Column:
    """The second timestamp of a ``pair_rank`` value (null when it was null)."""
    part = F.pmod(rank, F.lit(str(_BASE)).cast("decimal(38,0)"))
    return F.when(part > 0, F.timestamp_micros((part - F.lit(_SHIFT)).cast("bigint")))
