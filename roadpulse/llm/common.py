"""Text expressions and stored intermediate tables shared by the corpus operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse import session

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# White space for counting words and trimming lines: space, tab, line feed, vertical tab, form feed, return.
BLANKS = r"\x20\x09-\x0D"

BATCH_BYTES = 4 << 20


def whole_text(text: Column) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(text.cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z only.  ``lower`` does the same, faster, where every character takes one byte."""
    one_byte_each = F.octet_length(text) == F.char_length(text)
    return F.when(one_byte_each, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ``BLANKS``; null counts as no words."""
    return F.regexp_count(whole_text(text), F.lit(f"[^{BLANKS}]+")).cast("long")


def shuffled(seed: int, *columns: Column) -> Column:
    """A seeded, repeatable position in [0, 1) for a row's values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def with_other_columns_aside(docs: DataFrame, used: tuple[str, ...], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``step`` leaves of ``docs``, with the columns of ``docs``.  While it runs, all columns but those ``used`` have
    names that no operator uses itself, so a table may have columns of any name."""
    aside = {c: c if c in used else f"other column {i}" for i, c in enumerate(docs.columns)}
    left = step(docs.toDF(*aside.values()))
    return left.select(*[F.col(f"`{hidden}`").alias(c) for c, hidden in aside.items()])


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, so later steps neither recompute it nor
    depend on the executors that made it."""
    path = session.fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send few rows and few bytes at a time to Python tasks, since a row may hold a text of any length."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def with_arrow_column(df: DataFrame, source: Column, name: str, kind: str, make: Callable,
                      keep: list[str] | None = None) -> DataFrame:
    """``df`` (its columns ``keep``, by default all) and one column more: ``make(values of source) -> Arrow
    array``, batch by batch."""
    small_batches(df.sparkSession)
    kept = df.columns if keep is None else keep
    given = df.select(*[df[f"`{c}`"].alias(f"c{i}") for i, c in enumerate(kept)], source.alias("given"))
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in given.schema.fields[:-1]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = make(batch.column(batch.num_columns - 1))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], made], names=[*batch.schema.names[:-1], "made"])
            # The worker stays for later tasks, so what earlier batches took goes back to the machine.
            pa.default_memory_pool().release_unused()

    return given.mapInArrow(run, ", ".join([*fields, f"made {kind}"])).toDF(*kept, name)
