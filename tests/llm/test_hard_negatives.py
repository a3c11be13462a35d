"""Hard negatives against a plain comparison of all rows."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from orderpulse.llm.hard_negatives import exact_products, hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, id string, score int"


def mined(spark, rows: list[tuple]) -> list[tuple]:
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, hard_negatives(vectors, F.col("vec_id") % 5 == 0).collect()))


def plainly_mined(rows: list[tuple]) -> list[tuple]:
    known = {}
    for i, label, vector in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            whole = [math.floor(256 * x) for x in vector]
            known[i] = min(known.get(i, (label, whole)), (label, whole))
    found = []
    for anchor, (label, vector) in known.items():
        if anchor % 5 == 0:
            scores = {i: sum(a * b for a, b in zip(vector, v)) for i, (_, v) in known.items()}
            ranked = sorted(known, key=lambda i: (-scores[i], i))
            for positive in [i for i in ranked if known[i][0] == label and i != anchor][:5]:
                p = scores[positive]
                lower = [i for i in ranked if known[i][0] != label and 50 * p <= 100 * scores[i] <= 95 * p]
                found += [(anchor, positive, n, i, p, scores[i]) for n, i in enumerate(lower[:3], 1)]
    return sorted(found)


def made_up_rows(size: float) -> list[tuple]:
    """Vectors with copies, ties, repeated ids, and nulls and other unusable values among them."""
    draw = random.Random(5)
    rows = [(i, draw.randrange(3), [draw.gauss(0.1, 1) * size for _ in range(6)]) for i in range(120)]
    rows += [(i, i % 3, rows[7][2]) for i in range(120, 170)]
    rows += [(170, None, rows[0][2]), (171, 1, None), (172, 1, [0.1, None]), (173, 1, [math.nan]), (174, 1, [math.inf, 0.0])]
    return [*rows, (175, 1, []), (180, 2, [0.5, 0.5]), (None, 1, rows[0][2]), rows[3], rows[5], (5, 0, rows[9][2])]


def test_equals_a_plain_comparison(spark):
    rows = made_up_rows(1.0)
    assert mined(spark, rows) == plainly_mined(rows) != []


def test_components_beyond_doubles_stay_exact(spark):
    rows = made_up_rows(1e6)
    assert mined(spark, rows) == plainly_mined(rows) != []


def test_no_vectors(spark):
    assert mined(spark, []) == []


def test_packed_products_are_exact():
    draw = np.random.default_rng(1)
    for low, high in ((0, 1), (-3, 9), (-(2**20), 2**20), (-(2**29), 2**29)):
        a, b = draw.integers(low, high, (7, 33)), draw.integers(low, high, (10, 33))
        assert (exact_products(a.astype(float), b.astype(float)) == a @ b.T).all()
