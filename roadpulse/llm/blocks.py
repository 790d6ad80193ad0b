"""Comparing the members of a group with each other when a group may be of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import stored

BLOCK = 1000


def paired_blocks(members: DataFrame, key: str, size: Column, columns: list[str],
                  settled: Column | None = None) -> DataFrame:
    """``(key, left, right)``: each group cut into blocks of about ``BLOCK`` members, and every two blocks of a
    group side by side.  A block stands with null at its right once, to be compared within itself.

    ``size`` is the number of members of a row's group; the first of ``columns`` decides a member's block.  Members
    that are ``settled`` have blocks of their own, which are compared with the others but not with each other.
    """
    blocks = F.ceil(size / BLOCK)
    # A group in one block has nothing to be set beside it, unless its settled members have a block of their own.
    single = F.lit(False) if settled is not None else blocks == 1
    settled = F.lit(False) if settled is None else settled
    block = F.pmod(F.xxhash64(columns[0]), blocks)
    packed = members.select(key, settled.alias("settled"), single.alias("single"), block.alias("block"), F.struct(*columns).alias("member")).groupBy(
        key, "settled", "single", "block").agg(F.collect_list("member").alias("members"))
    packed = stored(packed, "blocks")
    nothing = F.lit(None).cast(packed.schema["members"].dataType)
    alone = packed.where(~F.col("settled")).select(key, F.col("members").alias("left"), nothing.alias("right"))
    several = packed.where(~F.col("single"))
    p, q = several.where(~F.col("settled")).alias("p"), several.alias("q")
    once = F.col("q.settled") | (F.col("p.block") < F.col("q.block"))
    across = p.join(q, (F.col(f"p.{key}") == F.col(f"q.{key}")) & once)
    return alone.unionByName(across.select(f"p.{key}", F.col("p.members").alias("left"), F.col("q.members").alias("right")))
