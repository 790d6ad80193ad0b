"""Surrogate keys for event versions and events.

A key is the hex MD5 of the key columns' text joined with ``-``; a null part is replaced by a fixed sentinel,
so a key is never null and two different tuples never share a text.  Timestamps are written as UTC
``yyyy-MM-dd HH:mm:ss`` (plus six fraction digits when not zero) with a ``+00`` suffix.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that stands for a null key part, as used by the common surrogate-key macro.
NULL_SENTINEL = "_dbt_utils_surrogate_key_null_"


def _key_text(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        fraction = F.when(F.pmod(F.unix_micros(col), F.lit(1_000_000)) != 0, F.date_format(col, ".SSSSSS"))
        text = F.concat(F.date_format(col, "yyyy-MM-dd HH:mm:ss"), F.coalesce(fraction, F.lit("")), F.lit("+00"))
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(NULL_SENTINEL))


def surrogate_key(*cols: tuple[str, T.DataType]) -> Column:
    """Hex MD5 of ``-``-joined key text; ``cols`` are ``(name, type)`` pairs."""
    return F.md5(F.concat_ws("-", *[_key_text(F.col(name), dtype) for name, dtype in cols]))


def event_id() -> Column:
    """Key of one event version ``(ID, LastUpdated, EventType)``."""
    return surrogate_key(("ID", T.LongType()), ("LastUpdated", T.TimestampType()), ("EventType", T.StringType()))


def traffic_event_key() -> Column:
    """Key of one event ``(ID, EventType)``."""
    return surrogate_key(("ID", T.LongType()), ("EventType", T.StringType()))
