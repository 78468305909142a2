"""Shared areas of polygons against made-up shapes, fine rasters and the containment join."""

import random

import numpy as np
import pytest

from estatelens.geometry import wkb
from estatelens.geometry.trapezoids import trapezoids
from estatelens.operators import overlap
from estatelens.plans import profile


def ring(*points):
    return np.array([*points, points[0]], float)


def square(x, y, size):
    return ring((x, y), (x + size, y), (x + size, y + size), (x, y + size))


def layer(spark, key, shapes):
    rows = [(name, 27700, bytearray(wkb.write(wkb.MULTIPOLYGON, parts))) for name, parts in shapes.items()]
    return spark.createDataFrame(rows, f"{key} string, srid int, geometry binary")


def area(parts):
    x1, x2, low1, low2, high1, high2 = trapezoids(parts).T
    return ((x2 - x1) * (high1 - low1 + high2 - low2) / 2).sum()


def test_shares_of_made_up_shapes(spark):
    outer = {"west": [[square(0, 0, 10)]], "east": [[square(10, 0, 10), square(14, 4, 2)]], "apart": [[square(0, 20, 1)], [square(30, 0, 5)]]}
    inner = {"inside": [[square(1, 1, 2)]], "across": [[square(9, 1, 4)]], "hole": [[square(14.5, 4.5, 1)]], "half hole": [[square(15, 4, 2)]],
             "edge": [[square(5, 10, 2)]], "tilted": [[ring((10, 8), (12, 10), (10, 12), (8, 10))]], "flat": [[ring((1, 1), (2, 2))]]}
    found = {(r.inner, r.outer): r.share for r in overlap.shares(layer(spark, "inner", inner), layer(spark, "outer", outer)).collect()}
    assert found == pytest.approx({("inside", "west"): 1, ("across", "west"): 1 / 4, ("across", "east"): 3 / 4, ("half hole", "east"): 1 / 2,
                                   ("tilted", "west"): 1 / 4, ("tilted", "east"): 1 / 4})


def test_shares_equal_a_fine_raster(spark):
    rng = random.Random(9)
    shape = lambda: [[ring(*[(rng.random() * 8, rng.random() * 8) for _ in range(5)])]]
    inner, outer = {str(i): shape() for i in range(6)}, {str(i): shape() for i in range(6)}
    points = (np.arange(800) + 0.5) / 100

    def raster(parts):
        inside = np.zeros((800, 800), bool)
        for a, b in zip(parts[0][0], parts[0][0][1:]):
            below = (a[1] > points[:, None]) != (b[1] > points[:, None])
            inside ^= below & (points[None, :] < a[0] + (points[:, None] - a[1]) * (b[0] - a[0]) / (b[1] - a[1]))
        return inside

    found = {(r.inner, r.outer): r.share for r in overlap.shares(layer(spark, "inner", inner), layer(spark, "outer", outer)).collect()}
    images = {name: {k: raster(p) for k, p in shapes.items()} for name, shapes in (("inner", inner), ("outer", outer))}
    for i, a in images["inner"].items():
        for o, b in images["outer"].items():
            assert found.get((i, o), 0) == pytest.approx((a & b).sum() / a.sum(), abs=0.01)


def test_population_is_never_less_than_that_of_areas_within(spark, sf001):
    rows = profile.district_population_by_overlap(spark, sf001).collect()
    assert all(r.population >= r.population_within * (1 - 1e-9) for r in rows)
    assert any(r.population > r.population_within + 1 for r in rows) and sum(r.population_within for r in rows) > 0
