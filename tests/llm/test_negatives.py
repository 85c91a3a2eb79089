"""Hard negatives against a search of all vectors, and the curve that orders them."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from caretrail.llm import negatives

TABLE = "vec_id long, label int, embedding array<float>, block int, team string"


def plain(rows, is_anchor, positives=5, count=5, percent=80):
    kept = {}
    for vec_id, label, vector, *_ in rows:
        if vec_id is None or label is None or not vector or any(x is None or not np.isfinite(x) for x in vector):
            continue
        row = (label, [int(np.floor(float(np.float32(x)) * 256)) for x in vector])
        kept[vec_id] = min(kept.get(vec_id, row), row)
    out = set()
    for anchor, (label, vector) in kept.items():
        if not is_anchor(anchor):
            continue
        scored = sorted(
            (-sum(a * b for a, b in zip(vector, v)), i, other) for i, (other, v) in kept.items() if i != anchor and len(v) == len(vector)
        )
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and percent * -score <= 100 * -s[0] <= 100 * -score]
            out |= {(anchor, positive, n, i, -score, -s) for n, (s, i, _) in enumerate(fits[:count], 1)}
    return out


@pytest.fixture
def small_parts(monkeypatch):
    for name, size in (("BLOCK", 16), ("SPAN", 3), ("ZONES", 5), ("TEAM", 7)):
        monkeypatch.setattr(negatives, name, size)


def test_negatives_equal_a_search_of_all_vectors(spark, small_parts):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = []
    for i in range(400):
        vector = centres[i % 6] + rng.normal(size=8) * 0.3
        rows.append((i, int(rng.integers(3)), [float(x) for x in vector], 1, "x"))
    same = [0.5] * 8
    rows += [(i, i % 2, same, 1, None) for i in range(400, 460)]  # a large group of copies: ties
    rows += [
        (500, None, same, 1, "x"), (510, 1, None, 1, "x"), (520, 1, [], 1, "x"), (530, 1, [None] + same[1:], 1, "x"),
        (540, 1, [float("nan")] + same[1:], 1, "x"), (550, 1, [float("inf")] + same[1:], 1, "x"), (None, 1, same, 1, "x"),
        (400, 2, same, 1, "x"), (560, 0, [1.0, 2.0], 1, "x"), (561, 0, [1.0, 2.5], 1, "x"), (562, 1, [1.0, 2.2], 1, "x"), (570, 7, same, 1, "x"),
        (580, 9, [0.0] * 8, 1, "x"), (581, 9, [-0.5] * 8, 1, "x"),
    ]
    table = spark.createDataFrame(rows, TABLE)
    got = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain(rows, lambda i: i % 10 == 0)
    assert {r.anchor_id for r in got} >= {400, 560}


def test_empty_tables_have_no_negatives(spark):
    table = spark.createDataFrame([], TABLE)
    assert negatives.hard_negatives(table, F.lit(True)).count() == 0


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_neighbours_on_the_curve_share_an_edge(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = negatives.hilbert_keys((cells + 0.5) / 2 ** (bits - 1) - 1, 1.0, bits)
    assert len(set(keys)) == len(cells)
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_boxes_bound_every_score():
    rng = np.random.default_rng(5)
    asking, inside = rng.integers(-9, 9, (20, 6)), rng.integers(-9, 9, (50, 6))
    least, most = negatives.reach(asking, inside.min(axis=0)[None], inside.max(axis=0)[None])
    scores = asking @ inside.T
    assert (least <= scores).all() and (scores <= most).all()
