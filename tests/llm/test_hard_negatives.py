"""Hard negatives of small made-up vectors, against all products."""

from __future__ import annotations

import numpy as np
import pytest

from starmart.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, score string, anchor int"


def _expected(rows, anchors, positives, negatives, low, high):
    usable = {r[0]: (np.floor(256 * np.array(r[1], dtype=float)).astype(int), r[2]) for r in rows if r[0] is not None and r[1] is not None and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[1])}
    out = []
    for a in anchors:
        if a not in usable:
            continue
        vector, label = usable[a]
        ranked = sorted((-int(vector @ other), key) for key, (other, _) in usable.items() if key != a)
        same = [(key, -minus) for minus, key in ranked if usable[key][1] == label][:positives]
        for positive, score in same:
            hard = [(key, -minus) for minus, key in ranked if usable[key][1] != label and low * score <= -100 * minus <= high * score]
            out += [(a, positive, rank, key, score, own) for rank, (key, own) in enumerate(hard[:negatives], start=1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(1024, 8192), (3, 20)])
def test_negatives_equal_those_of_all_products(spark, monkeypatch, blocks):
    monkeypatch.setattr(mining, "ANCHORS", blocks[0])
    monkeypatch.setattr(mining, "CANDIDATES", blocks[1])
    rng = np.random.default_rng(1)
    vectors = rng.normal(0.2, 0.4, (150, 19)).round(2)
    vectors[20:60] = vectors[20]  # many ties
    rows = [(k, [float(x) for x in v], int(rng.integers(0, 3)), "x", None) for k, v in enumerate(vectors)]
    rows += [(200, None, 1, "x", 1), (201, [1.0, None], 1, "x", 1), (202, [float("nan")] * 19, 1, None, 1), (203, [0.5] * 19, None, "x", 1), (204, [float("-inf")] * 19, 2, "x", 1)]
    frame = spark.createDataFrame(rows, SCHEMA)
    asked = [0, 10, 20, 30, 77, 149, 200, 203, 999]
    found = mining.hard_negatives(frame, spark.createDataFrame([(k,) for k in asked], "vec_id long"), positives=4, negatives=6)
    assert sorted(tuple(r) for r in found.collect()) == _expected([r[:3] for r in rows], asked, 4, 6, 30, 90)


def test_looked_up_scores_are_exact():
    rng = np.random.default_rng(2)
    for low, high in ((-1, 1), (0, 1), (-300, 200), (-(1 << 25), 1 << 25)):
        a, b = rng.integers(low, high, (5, 13)), rng.integers(low, high, (40, 13))
        assert (mining.scores(mining.subset_sums(a), mining.bit_planes(b)) == b @ a.T).all()


def test_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mining.hard_negatives(none, none).count() == 0
