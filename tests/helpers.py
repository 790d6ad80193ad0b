"""Small helpers shared by the tests."""

import datetime
import math
import os
import re
from collections import Counter

import pyarrow.parquet as pq

UUID_RE = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")


def table_rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def naive_utc(ts):
    if ts is None:
        return None
    if ts.tzinfo is not None:
        ts = ts.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return ts


def same_text(a, b) -> bool:
    """Texts are equal, or both are numbers of equal value (numbers keep the text they were written in)."""
    if a == b:
        return True
    if a is None or b is None:
        return False
    try:
        fa, fb = float(a), float(b)
    except ValueError:
        return False
    return fa == fb or (math.isnan(fa) and math.isnan(fb))


def assert_multiset_equal(got, want):
    got, want = Counter(got), Counter(want)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:2]}; {sum(extra.values())} extra, e.g. {list(extra)[:2]}"
    )
