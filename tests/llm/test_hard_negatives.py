"""Hard negatives against a comparison of every anchor with every row."""

import math

import numpy as np

from lyceum.llm import hard_negatives as mining
from lyceum.llm.hard_negatives import hard_negatives, walk

ROWS = "vec_id long, embedding array<float>, label int, rank int, score string"


def _by_hand(rows, every):
    usable = {}
    for i, v, label, *_ in rows:
        if i is None or not v or label is None or any(x is None or not math.isfinite(x) for x in v):
            continue
        row = (label, [math.floor(256 * float(np.float32(x))) for x in v])
        usable[i] = min(row, usable.get(i, row))
    want = set()
    for a, (label, q) in usable.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(q, v)), i) for i, (_, v) in usable.items() if len(v) == len(q) and i != a)
        for p, positive in [(p, i) for p, i in scores if usable[i][0] == label][:5]:
            hard = [(n, i) for n, i in scores if usable[i][0] != label and 80 * -p <= 100 * -n <= 100 * -p][:5]
            want |= {(a, positive, r, i, -p, -n) for r, (n, i) in enumerate(hard, 1)}
    return want


def test_equals_brute_force(spark, monkeypatch):
    for name, size in {"PIECE": 40, "MEMBERS": 8, "STEP": 16, "LEADERS": 3}.items():
        monkeypatch.setattr(mining, name, size)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] + rng.normal(size=6) * rng.choice([0.1, 0.6])).round(1).tolist(), int(rng.integers(0, 3)), 1, "x") for i in range(300)]
    odd = [None, [], [0.0] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] * 6, [1.0, 2.0], [1.0, 1.0], [0.5, 1.0]]
    rows += [(300 + 3 * i, v, i % 2, None, None) for i, v in enumerate(odd)]
    rows += [rows[9], rows[12], (None, [1.0] * 6, 1, 1, ""), (401, [1.0] * 6, None, 1, ""), (9, [3.0] * 6, 2, 1, ""), (402, rows[12][1], rows[12][2], 1, "")]
    got = hard_negatives(spark.createDataFrame(rows, ROWS).repartition(4), "vec_id % 3 = 0").collect()
    want = _by_hand(rows, 3)
    assert len(want) > 200 and len(got) == len(want) and {tuple(r) for r in got} == want


def test_no_rows(spark):
    assert hard_negatives(spark.createDataFrame([], ROWS), "vec_id % 3 = 0").count() == 0


def test_members_stop_early(monkeypatch):
    """Vectors that point away are never looked at once enough near ones are known."""
    rng = np.random.default_rng(4)
    near = rng.normal(size=(50, 8)) * 0.05 + 1
    vectors = np.concatenate([near, -near])
    vectors[50:, 0] = np.nan  # made up so that any use of them would show
    monkeypatch.setattr(mining, "STEP", 10)
    monkeypatch.setattr(mining, "list_order", lambda members, rows: (np.arange(100), np.repeat([9.0, -1.0], 50)))
    ids, found = walk(near[:5], np.ones((5, 100), bool), np.full(5, -np.inf), np.full(5, np.inf), np.arange(100), vectors, 4)
    assert (ids < 50).all() and np.allclose(found, -np.sort(-(near[:5] @ near.T), axis=1)[:, :4])
