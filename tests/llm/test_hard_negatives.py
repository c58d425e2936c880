"""Hard negatives against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from comment_pulse.llm import hard_negatives


def brute_force(ids, labels, x, anchors):
    rows = set()
    for a in anchors:
        score = x @ x[a]
        ranked = lambda keep: sorted((k for k in range(len(ids)) if keep(k)), key=lambda k: (-score[k], ids[k]))
        for p in ranked(lambda k: labels[k] == labels[a] and k != a)[:5]:
            hard = ranked(lambda k: labels[k] != labels[a] and 50 * score[p] <= 100 * score[k] <= 95 * score[p])[:3]
            rows |= {(ids[a], ids[p], n + 1, ids[k], score[p], score[k]) for n, k in enumerate(hard)}
    return rows


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 70))
    x = np.floor(20 * (centres[rng.integers(0, 6, 700)] + rng.normal(size=(700, 70)))).astype(int)
    x[600:650], x[650] = x[10], 0  # copies and ties
    ids, labels = [3 * k for k in range(700)], rng.choice(4, 700, p=[0.7, 0.1, 0.1, 0.1]).tolist()
    rows = [(i, n, (v / 256).tolist()) for i, n, v in zip(ids, labels, x, strict=True)]
    odd = [(None, 1, rows[0][2]), (9000, None, rows[0][2]), (9050, 1, None), (9100, 1, [None] * 70),
           (9150, 1, [float("inf")] * 70), (9200, 1, []), (9250, 1, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").withColumn("length", F.lit("extra"))
    vectors = hard_negatives.labelled_vectors(table)
    found = hard_negatives.hard_negatives_of_table(table).collect()
    expected = brute_force(ids, labels, x, [k for k in range(700) if ids[k] % 50 == 0])
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert hard_negatives.hard_negatives(vectors.limit(0), vectors).count() == 0


def test_intervals_hold_every_product():
    rng = np.random.default_rng(3)
    for size in (1, 7, 64, 130):
        x = np.concatenate([rng.integers(-200, 200, (300, size)), np.zeros((1, size), int)])
        codes = hard_negatives.Codes.of(x)
        for anchor in x[::60]:
            low, high = codes.interval(anchor)
            assert np.all(low <= x @ anchor) and np.all(x @ anchor <= high)
            assert np.mean(high - low) < 2 * np.linalg.norm(anchor) * np.linalg.norm(x, axis=1).mean() + 3
