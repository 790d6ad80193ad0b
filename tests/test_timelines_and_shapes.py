"""Views along time and road shapes against plain-Python versions; all rows are made up for the tests."""

import datetime
import json
import math
import random

import pytest
from roadpulse.operators import shapes
from tests.test_event_groups_and_updates import at


def encoded(points: list[tuple[int, int]]) -> str:
    """A shape as text, from points in hundred-thousandths of a degree."""
    text, before = "", (0, 0)
    for point in points:
        for here, there in zip(point, before, strict=True):
            number = (here - there) * 2 if here >= there else (there - here) * 2 - 1
            while number >= 32:
                text += chr(63 + 32 + number % 32)
                number //= 32
            text += chr(63 + number)
        before = point
    return text


def test_shapes_decode_to_their_points(spark):
    chosen = random.Random(11)
    lines = [[(chosen.randint(-9_000_000, 9_000_000), chosen.randint(-18_000_000, 18_000_000)) for _ in range(n)] for n in (1, 2, 3, 700)]
    lines.append([(4265210, -7375620), (4265215, -7375600)])
    texts = [*map(encoded, lines), None, "", "Unknown", "a b", "__", "???", encoded([(9_000_001, 0)]), "_" * 40 + "?" + "?", "~" * 400 + "??"]
    rows = [(i, "roadwork", text) for i, text in enumerate(texts)]
    found, rejects = shapes.road_shapes(spark.createDataFrame(rows, "ID bigint, EventType string, EncodedPolyline string"))
    got = {r.ID: r for r in found.collect()}
    lines_by_id = {**dict(enumerate(lines)), 12: [(0, 0)]}
    assert {i: [tuple(p) for p in r.points] for i, r in got.items()} == {
        i: [(lat / 100_000, lon / 100_000) for lat, lon in line] for i, line in lines_by_id.items()}
    assert got[0].length_km == 0
    north, east = 0.00005, 0.0002 * math.cos(math.radians(42.65))
    assert got[4].length_km == pytest.approx(6371.0088 * math.radians(math.hypot(north, east)), rel=1e-4)
    assert {r.ID: r.reason for r in rejects.collect()} == {
        8: shapes.BAD_CHARACTER, 9: shapes.UNFINISHED, 10: shapes.ODD_COUNT, 11: shapes.OFF_GLOBE, 13: shapes.OFF_GLOBE}
