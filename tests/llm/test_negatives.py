"""Hard negatives: against scoring every pair in plain integers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartera.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def plain_negatives(rows: list[tuple], is_anchor) -> list[tuple]:
    """``rows`` as (id, label, vector), already without those that can't be compared."""
    units = [(i, label, [math.floor(256 * x) for x in vector]) for i, label, vector in rows]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for anchor, label, own in units:
        if is_anchor(anchor):
            scored = sorted((-score(own, v), i, other) for i, other, v in units if i != anchor)
            for p, positive in [(-s, i) for s, i, other in scored if other == label][:5]:
                near = [(-s, i) for s, i, other in scored if other != label and 80 * p <= -100 * s <= 100 * p][:5]
                out += [(anchor, positive, rank, i, p, s) for rank, (s, i) in enumerate(near, 1)]
    return sorted(out)


def good(vector) -> bool:
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 35, 34), (70, 64, 129), (257, 100, 90)])
def test_product_is_exact(shape):
    m, k, n = shape
    rng = np.random.default_rng(1)
    a, b = rng.integers(-(2**26), 2**26, (m, k)), rng.integers(-(2**26), 2**26, (n, k))
    assert (negatives.product(a, b) == a @ b.T).all()


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_equals_scoring_every_pair(spark, data_root, name):
    vectors = spark.read.parquet(f"{data_root}/{name}/embeddings.parquet")
    rows = [(r.vec_id, r.label, r.embedding) for r in vectors.collect() if r.label is not None and good(r.embedding)]
    got = negatives.hard_negatives(vectors, F.col("vec_id") % 20 == 0).collect()
    assert got and sorted(map(tuple, got)) == plain_negatives(rows, lambda i: i % 20 == 0)


def test_many_tiles_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(negatives, "TILE_ANCHORS", 7)
    monkeypatch.setattr(negatives, "TILE_ROWS", 40)
    rng = np.random.default_rng(2)
    rows = [(i, int(rng.integers(3)), (rng.normal(size=5) + 1).astype("f4").tolist()) for i in range(300)]
    rows += [(1000 + i, i % 2, [1.0, 1.0, 0.5]) for i in range(60)] + [(2000, 7, [1e6, 0.0]), (2001, 0, []), (2010, 9, [1.0])]
    bad = [(3000, None, [1.0]), (3010, 1, None), (3020, 1, [1.0, None]), (3030, 1, [float("nan")]), (3040, 1, [float("-inf"), 1.0]), (None, 1, [1.0])]
    frame = spark.createDataFrame([(*r, "clash") for r in [*rows, *rows[:50], *bad]], SCHEMA)
    got = negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == plain_negatives(rows, lambda i: i % 10 == 0)


def test_no_rows_and_no_anchors(spark):
    frame = spark.createDataFrame([], SCHEMA)
    assert negatives.hard_negatives(frame, F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, 1, [1.0], ""), (2, 1, [1.0], "")], SCHEMA)
    assert negatives.hard_negatives(one, F.lit(False)).count() == 0
    assert negatives.hard_negatives(one, F.lit(True)).count() == 0
