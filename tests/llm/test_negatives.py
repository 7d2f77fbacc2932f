"""Hard negatives against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from docmart.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id long, leaf string, low long"


def brute_force(rows, every=3, most=3):
    known = {}
    for i, v, label in rows:
        if i is None or v is None or label is None or not v or any(x is None or not np.isfinite(x) for x in v):
            continue
        whole = [int(np.floor(256 * float(np.float32(x)))) for x in v]
        known[i] = min(known.get(i, (label, whole)), (label, whole))
    out = []
    for a, (label, v) in known.items():
        if a % every:
            continue
        scored = sorted(
            (-sum(x * y for x, y in zip(v, w, strict=True)), i, other)
            for i, (other, w) in known.items()
            if i != a and len(w) == len(v)
        )
        for p, positive, _ in [s for s in scored if s[2] == label][:most]:
            near = [(s, i) for s, i, other in scored if other != label and -80 * p <= -100 * s <= -100 * p][:most]
            out += [(a, positive, n + 1, i, -p, -s) for n, (s, i) in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize("leaf", [15, 10_000])
def test_equals_brute_force(spark, leaf, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK", 40)
    rng = random.Random(leaf)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(8)]
    rows = [
        (i, [x + rng.gauss(0, 0.3) for x in centres[i % 8]], (i % 8 + (i % 7 == 0)) % 8) for i in range(400)
    ]
    rows += [(1000 + i, rows[3][1], i % 2) for i in range(60)]  # ties
    rows += [(2000 + i, [rng.gauss(1, 1) for _ in range(3)], i % 2) for i in range(12)]  # another length
    rows += [(3000, None, 1), (3003, [1.0, None], 1), (3006, [float("nan")] * 6, 1), (3009, [1.0] * 6, None)]
    rows += [(3012, [], 1), (3015, [0.0] * 6, 1), (3018, [float("inf")] * 6, 2), (None, [1.0] * 6, 1), (6, rows[5][1], 0), rows[9]]
    df = spark.createDataFrame([(*r, 7, "x", 7) for r in rows], SCHEMA)
    got = negatives.hard_negatives(df, F.col("vec_id") % 3 == 0, 3, 3, sample=200, leaf=leaf)
    assert sorted(map(tuple, got.collect())) == brute_force(rows)
    assert not negatives.hard_negatives(df.limit(0), F.lit(True)).count()


def test_vectors_too_long_for_whole_scores_take_no_part(spark):
    rows = [(0, [1e30, 1.0], 1), (1, [1.0, 1.0], 1), (2, [1.0, 1.0], 1), (3, [0.9, 1.0], 2)]
    got = negatives.hard_negatives(spark.createDataFrame([(*r, 7, "x", 7) for r in rows], SCHEMA), F.lit(True))
    assert {r.anchor_id for r in got.collect()} == {1, 2}


def test_the_tree_leaves_out_only_subtrees_without_a_match():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 4)) * 40
    rows = np.round(centres[rng.integers(0, 30, 3000)] + rng.normal(size=(3000, 4)))
    tree = negatives.Tree(float(np.linalg.norm(rows, axis=1).max()))
    tree.roots[4] = tree.grow(rows, 1.0, 50, 8)
    for at, own, gaps, child in tree.place(rows):
        node = tree.nodes[at]
        for c in np.unique(child):
            node.low[:, c] = gaps[child == c].min(axis=0)
            node.high[:, c] = gaps[child == c].max(axis=0)
    leaf, scores = tree.leaf_of(rows), rows[:100] @ rows.T
    high = np.sort(scores, axis=1)[:, -5]
    low = 0.9 * high
    met = {(int(i), x) for x, own in tree.reach(rows[:100], low, high) for i in own}
    need = {(int(i), int(leaf[j])) for i, j in zip(*np.nonzero((scores >= low[:, None]) & (scores <= high[:, None])), strict=True)}
    assert need <= met and len(met) < 0.5 * 100 * tree.leaves
