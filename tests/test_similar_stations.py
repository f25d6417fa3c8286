"""Nearest stations against all distances computed directly."""

import math
import random

from farelens.operators import segmentation as sg


def test_nearest_stations_match_all_distances(spark):
    rng = random.Random(3)
    points = {f"s{k:02}": (rng.randint(0, 4), rng.randint(0, 4)) for k in range(23)}  # small integers, so that some tie
    table = spark.createDataFrame([(s, float(x), float(y)) for s, (x, y) in points.items()], "station string, x double, y double")
    expected = {
        (s, rank, other, distance)
        for s, p in points.items()
        for rank, (distance, other) in enumerate(sorted((math.dist(p, q), o) for o, q in points.items() if o != s)[:5], 1)
    }
    for block_size in (4, 2048):
        assert {tuple(r) for r in sg.similar_stations(table, 5, ("x", "y"), block_size).collect()} == expected
    assert sg.similar_stations(table.limit(1), 5, ("x", "y")).count() == 0
    assert sg.similar_stations(table.limit(0), 5, ("x", "y")).count() == 0
