"""The diverse selection against a plain search for the farthest point."""

import math
import random

import numpy as np
import pytest

from chemsift import schemas
from chemsift.operators import diversity


def properties(spark, points):
    return spark.createDataFrame([{"calculation_id": i, "property_name": name, "property_value": float(value)}
                                  for i, values in points.items() for name, value in zip("ab", values)], schemas.CALC_PROPERTIES)


@pytest.mark.parametrize("brought", [1, 15, 1000])
def test_each_pick_is_the_farthest(spark, tmp_path, monkeypatch, brought):
    monkeypatch.setattr(diversity, "FARTHEST", brought)
    rng = random.Random(5)
    points = {f"c{k:03}": (rng.randrange(40), rng.randrange(40) / 4) for k in range(150)}
    found = diversity.diverse_selection(properties(spark, points | {"endless": (math.inf, 1)}), str(tmp_path), ["a", "b"], 12).collect()
    given = np.array(list(points.values()))
    scaled = dict(zip(points, (given - given.mean(axis=0)) / given.std(axis=0, ddof=1)))
    assert [r.rank for r in found] == list(range(1, 13)) and len({r.id for r in found}) == 12
    assert np.linalg.norm(scaled[found[0].id]) == pytest.approx(min(map(np.linalg.norm, scaled.values())))
    for n, row in enumerate(found[1:], 1):
        nearest = {i: min(np.linalg.norm(p - scaled[r.id]) for r in found[:n]) for i, p in scaled.items()}
        assert row.distance == pytest.approx(max(nearest.values())) == pytest.approx(nearest[row.id])
        assert (row.a, row.b) == points[row.id]


def test_few_equal_and_no_points(spark, tmp_path):
    found = diversity.diverse_selection(properties(spark, {"y": (1, 2), "x": (1, 2)}), str(tmp_path / "two"), ["a", "b"])
    assert [tuple(r) for r in found.collect()] == [(1, "x", None, 1.0, 2.0), (2, "y", 0.0, 1.0, 2.0)]
    assert diversity.diverse_selection(properties(spark, {"x": (1, 2)}).limit(0), str(tmp_path / "none"), ["a", "b"]).count() == 0
