"""Near-duplicate embeddings by lattice hashing.

Each of several tables projects the unit vectors onto eight random directions and rounds the result to the
nearest point of the E8 lattice.  A vector is entered in that point's cell and in the cells of the
neighbouring points its remainder leans to, and vectors that meet in a cell are compared by cosine.  Larger
tables get finer cells, named by two or three lattice points of separate projections, so that a cell's
vectors stay few and the share of pairs compared falls as the rows grow (``FINENESS``).  At every size more
than 99.5 % of the pairs at cosine 0.9 meet; closer pairs meet more often.

Equal vectors are compared once.  Crowded cells are cut into blocks of bounded size that are compared block
by block, and what leaves a task is a count and a root for each vector, not the pairs.  A pair that meets in
several cells counts in the first of them only.

Defined results: vectors that are null, empty, zero or hold a null or non-finite component link with nothing;
vectors link only with vectors of the same length; repeated ids are vectors of their own; an empty table
gives an empty result.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import combinations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from roadpulse.llm.blocks import paired_blocks
from roadpulse.llm.common import small_batches, stored
from roadpulse.llm.components import connected_components

NEIGHBOURS = 5
PAIRS_AT_A_TIME = 200_000
NAME = (1 << 31) - 1
CELLS = StructField("cells", ArrayType(IntegerType()))


class Fineness(NamedTuple):
    """How vectors are dealt into cells: lattice points to a cell name, tables, cells that a vector enters in each
    table, and the length of the projected vectors, given for 64 dimensions."""
    points: int
    tables: int
    entered: int
    scale: float


# From how many different vectors on each fineness is used.  They compare 7, 2, 0.5, 0.2, 0.07 and 0.02 % of random pairs.
# A vector is written once for each cell it enters, and comparing costs little beside that: few, large cells come first.
FINENESS = {
    0: Fineness(1, 2, 6, 4.5),
    1_000_000: Fineness(1, 5, 6, 6.5),
    3_000_000: Fineness(2, 4, 12, 4.0),
    6_000_000: Fineness(2, 5, 16, 4.5),
    10_000_000: Fineness(2, 6, 16, 5.0),
    100_000_000: Fineness(3, 8, 24, 4.0),
}


@lru_cache
def lattice_roots() -> np.ndarray:
    """The 240 shortest vectors of E8: two entries of +-1, or eight of +-1/2 with an even number of minuses."""
    roots = []
    for i, j in combinations(range(8), 2):
        for signs in product((1.0, -1.0), repeat=2):
            root = np.zeros(8)
            root[[i, j]] = signs
            roots.append(root)
    halves = [s for s in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0]
    return np.array([*roots, *halves])


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """The nearest whole-number point with an even sum."""
    rounded = np.rint(points)
    off = points - rounded
    worst = np.abs(off).argmax(axis=1)
    rows = np.flatnonzero(rounded.sum(axis=1) % 2 != 0)
    rounded[rows, worst[rows]] += np.where(off[rows, worst[rows]] > 0, 1, -1)
    return rounded


def nearest_lattice_point(points: np.ndarray) -> np.ndarray:
    """E8 is the even-sum whole-number points together with the same points moved by 1/2 in every direction."""
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    nearer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def cells(units: np.ndarray, fineness: Fineness, seed: int = 8) -> np.ndarray:
    """The cells of each unit vector, ``tables * entered`` of them, as 31-bit names.  In each table a vector enters the
    cells whose lattice points lie nearest to its projections."""
    random, found = np.random.default_rng(seed), []
    rows, size = units.shape
    for table in range(fineness.tables):
        names, away = np.full((rows, 1), table), np.zeros((rows, 1))
        for _ in range(fineness.points):
            directions = np.linalg.qr(random.normal(size=(max(size, 8), 8)))[0][:size]
            naming = random.integers(1, 1 << 62, size=8) | 1
            points = units @ directions * (fineness.scale * np.sqrt(size / 64))
            home = nearest_lattice_point(points)
            leaning = np.argsort(-(points - home) @ lattice_roots().T, axis=1, kind="stable")[:, :NEIGHBOURS]
            near = np.concatenate([home[:, None], home[:, None] + lattice_roots()[leaning]], axis=1)
            added = (np.rint(near * 2).astype(np.int64) * naming).sum(axis=-1)
            names = (names[:, :, None] * naming[0] + added[:, None]).reshape(rows, -1)
            away = (away[:, :, None] + ((points[:, None] - near) ** 2).sum(axis=-1)[:, None]).reshape(rows, -1)
            nearest = np.argsort(away, axis=1, kind="stable")[:, :fineness.entered]
            names, away = np.take_along_axis(names, nearest, 1), np.take_along_axis(away, nearest, 1)
        found.append(names)
    return (np.concatenate(found, axis=1) >> 32 & NAME).astype(np.int32)


def unit_rows(values: np.ndarray) -> np.ndarray:
    values = values.astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _hashed(batches: Iterator[pa.RecordBatch], fineness: Fineness) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column("vector")
        lengths = np.diff(vectors.offsets.to_numpy())
        for length in np.unique(lengths):
            rows = pa.array(np.flatnonzero(lengths == length))
            values = vectors.take(rows).flatten().to_numpy().reshape(len(rows), length)
            names = cells(unit_rows(values), fineness)
            offsets = pa.array(np.arange(len(rows) + 1) * names.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.take(rows).columns, pa.ListArray.from_arrays(offsets, pa.array(names.ravel()))],
                names=[*batch.schema.names, "cells"])


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index reachable from each of ``size`` nodes over the links ``a - b``."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if (after == root).all():
            return root
        root = after


def _block(members: pa.StructScalar) -> dict[str, np.ndarray]:
    """A block's columns, ordered by id."""
    values = members.values
    ids = values.field("id").to_numpy()
    order = np.argsort(ids)
    vectors = values.field("vector").flatten().to_numpy().reshape(len(ids), -1)
    return {"id": ids[order], "copies": values.field("copies").to_numpy()[order], "unit": unit_rows(vectors)[order],
            "cells": values.field("cells").flatten().to_numpy().reshape(len(ids), -1)[order]}


def _first_meeting(a: np.ndarray, b: np.ndarray, cell: int) -> np.ndarray:
    """Whether ``cell`` is the lowest-named cell that the rows of ``a`` and ``b`` share."""
    earlier = np.zeros(len(a), bool)
    for i in range(a.shape[1]):
        below = a[:, i] < cell
        earlier |= below & (b == a[:, i:i + 1]).any(axis=1)
    return ~earlier


def _compare(cell: int, left: dict, right: dict | None, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(id, links, root)`` for the vectors of one or two blocks that link here."""
    other = right or left
    similar = left["unit"] @ other["unit"].T >= least
    a, b = np.nonzero(similar if right else np.triu(similar, 1))
    new = [_first_meeting(left["cells"][a[i:i + PAIRS_AT_A_TIME]], other["cells"][b[i:i + PAIRS_AT_A_TIME]], cell & NAME)
           for i in range(0, len(a), PAIRS_AT_A_TIME)]
    keep = np.concatenate([np.zeros(0, bool), *new])
    a, b = a[keep], b[keep]
    ids, copies = left["id"], left["copies"]
    if right:
        ids, copies, b = np.concatenate([ids, right["id"]]), np.concatenate([copies, right["copies"]]), b + len(ids)
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    roots, linked = _roots(len(ids), a, b), np.flatnonzero(links)
    return ids[linked], links[linked].astype(np.int64), ids[roots[linked]]


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9, id_column: str = "vec_id",
                           vector_column: str = "embedding", fineness: Fineness | None = None) -> DataFrame:
    """One row per vector: ``(<id>, n_links, component_id, kept)``.  Without ``fineness`` the number of vectors sets it.

    ``n_links`` counts the other vectors at cosine ``least`` or more; ``component_id`` is the smallest id
    reachable over such links, and that vector is kept.
    """
    small_batches(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(sound & F.exists("vector", lambda x: x != 0))
    distinct = stored(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")),
                      "vectors")

    if fineness is None:
        rows_to_compare = distinct.count()
        fineness = FINENESS[max(least_rows for least_rows in FINENESS if least_rows <= rows_to_compare)]
    member = distinct.select("id", "copies", "vector")
    hashed = stored(member.mapInArrow(partial(_hashed, fineness=fineness), StructType([*member.schema, CELLS])), "vector-cells")
    # Vectors of different lengths never share a cell.
    cell = F.shiftleft(F.size("vector").cast("long"), 32).bitwiseOR(F.col("name"))
    entries = hashed.withColumn("name", F.explode(F.array_distinct("cells"))).withColumn("cell", cell).drop("name")
    crowds = stored(entries.groupBy("cell").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "vector-crowds")
    members = entries.join(crowds, "cell")
    pairs = paired_blocks(members, "cell", F.col("size"), ["id", "copies", "vector", "cells"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, left, right = batch.columns
            found = [_compare(cell[i].as_py(), _block(left[i]), _block(right[i]) if right[i].is_valid else None, least)
                     for i in range(len(cell))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(column).astype(np.int64)) for column in zip(*found, strict=True)],
                names=["id", "links", "root"])

    small_batches(vectors.sparkSession, 100)
    met = stored(pairs.mapInArrow(compare, "id bigint, links bigint, root bigint"), "vector-links")
    links = met.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(met.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = distinct.join(links, "id", "left").join(groups, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    classes = stored(classes, "vector-classes")
    alone_id = F.coalesce("component_id", "id")
    return rows.join(classes, "vector", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        alone_id.alias("component_id"), (F.col("id") == alone_id).alias("kept"))
