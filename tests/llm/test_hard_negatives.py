import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows):
    """All scores, ranked; for small tables."""
    whole = {i: (y, [math.floor(256 * x) for x in v]) for i, v, y in rows
             if y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a in (i for i in whole if i % 5 == 0):
        score = lambda i: sum(x * y for x, y in zip(whole[a][1], whole[i][1]))
        ranked = sorted((i for i in whole if i != a), key=lambda i: (-score(i), i))
        for p in [i for i in ranked if whole[i][0] == whole[a][0]][:5]:
            fits = [i for i in ranked if whole[i][0] != whole[a][0] and 50 * score(p) <= 100 * score(i) <= 95 * score(p)]
            out |= {(a, p, k, n, score(p), score(n)) for k, n in enumerate(fits[:3], 1)}
    return out


def made_up(n, width=16, seed=0):
    """Vectors around a few centres, with odd rows and exact copies."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, width))
    rows = []
    for i in range(n):
        v = (centres[rng.integers(4)] + 0.4 * rng.normal(size=width)) / 4
        rows.append((i, np.float32(v).tolist(), int(rng.integers(3))))
    for i in range(20, 26):
        rows[i] = (i, rows[20][1], i % 2)
    odd = [None, [None] * width, [math.nan] * width, [math.inf] * width, [0.0] * width, []]
    return rows + [(n + i, v, 1) for i, v in enumerate(odd)] + [(n + 10, rows[0][1], None)]


@pytest.mark.parametrize("rows, anchors", [(4096, 512), (30, 7)])
def test_equals_brute_force(spark, monkeypatch, rows, anchors):
    monkeypatch.setattr(hard_negatives, "ROWS", rows)
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    table = made_up(160)
    random.Random(1).shuffle(table)
    vectors = spark.createDataFrame(table, SCHEMA).withColumn("score", F.lit("clash"))
    found = [tuple(r) for r in hard_negatives.mine(vectors, F.col("vec_id") % 5 == 0).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute(table)


def test_intervals_hold_and_exclude():
    rng = np.random.default_rng(3)
    vectors = np.floor(256 * rng.normal(size=(500, 64)) / 8)
    turns = hard_negatives._rotations(64)
    codes = hard_negatives._Codes(vectors, turns)
    low, high = codes.interval(vectors[0], turns)
    scores = vectors @ vectors[0]
    assert (low <= scores).all() and (scores <= high).all()
    assert (high[1:] < 0.5 * scores[0]).mean() > 0.5


def test_empty_table(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).collect() == []
