"""Hard negatives against a full comparison; all vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from infosets.llm import hard_negatives as module
from infosets.llm.hard_negatives import hard_negatives
from infosets.llm.hilbert import KEY_BITS, hilbert_keys

SCHEMA = "vec_id long, embedding array<float>, label int"


def full_comparison(rows, step):
    usable = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v], lab) for i, v, lab in rows
              if i is not None and lab is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for a, va, la in usable:
        if a % step:
            continue
        scores = sorted((-sum(x * y for x, y in zip(va, v)), i, lab) for i, v, lab in usable if i != a)
        for p, positive, _ in [s for s in scores if s[2] == la][:5]:
            fits = [s for s in scores if s[2] != la and 80 * -p <= 100 * -s[0] <= 100 * -p]
            out |= {(a, positive, r + 1, i, -p, -n) for r, (n, i, _) in enumerate(fits[:5])}
    return out


def made_rows(seed, n=400, size=8):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, size))
    rows = [(i, (centres[i % 4] + rng.normal(size=size) * 0.4).tolist(), int(rng.integers(0, 3))) for i in range(n)]
    rows += [(n + i, rows[3][1], i % 3) for i in range(60)]  # equal vectors, so ties
    return rows + [(None, rows[0][1], 1), (1000, None, 1), (1010, rows[0][1], None), (1020, [float("nan")] * size, 1),
                   (1030, [float("inf")] * size, 1), (1040, [None] * size, 1), (1050, rows[0][1][:3], 1), (1060, [], 2)]


@pytest.mark.parametrize("seed,block", [(1, 1_024), (2, 16)])
def test_negatives_match_a_full_comparison(spark, monkeypatch, seed, block):
    monkeypatch.setattr(module, "BLOCK_ROWS", block)
    monkeypatch.setattr(module, "GROUP_ANCHORS", 7)
    rows = made_rows(seed)
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    found = [tuple(r) for r in found.collect()]
    expected = full_comparison(rows, 10)
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 100


@pytest.mark.parametrize("rows", [[], [(0, None, 1)], [(0, [1.0], 1)], [(0, [1.0], 1), (1, [1.0], 1)]])
def test_tables_without_an_answer(spark, rows):
    assert hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect() == []


@pytest.mark.parametrize("axes", [1, 2, 3])
def test_curve_takes_every_place_once_and_steps_to_neighbours(monkeypatch, axes):
    monkeypatch.setattr("infosets.llm.hilbert.KEY_BITS", 6)
    side = np.arange(1 << 6 // axes)
    points = np.stack(np.meshgrid(*[side] * axes), -1).reshape(-1, axes).astype(float)
    keys = hilbert_keys(points, np.zeros(axes), np.full(axes, side[-1]))
    assert sorted(keys) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(1) == 1).all()
