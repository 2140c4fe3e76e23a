import numpy as np
import pytest

from mallpulse.llm import hard_negatives
from mallpulse.llm.hard_negatives import mine_hard_negatives


def brute_force(rows, positives=5, negatives=10, low=30, high=90):
    out = []
    for anchor, label, x, searched in rows:
        if not searched:
            continue
        others = sorted((-sum(a * b for a, b in zip(x, y)), i, other) for i, other, y, _ in rows if i != anchor)
        for score, positive, _ in [o for o in others if o[2] == label][:positives]:
            fitting = [o for o in others if o[2] != label and -low * score <= -100 * o[0] <= -high * score]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fitting[:negatives], 1)]
    return sorted(out)


def made_up(seed, n, spread, copies=0):
    """Made-up vectors around a few centres, many with another centre's label, and copies of one vector."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((6, 8)) * 60
    rows = []
    for i in range(n):
        kind = int(rng.integers(6))
        x = centres[0] if i < copies else centres[kind] + rng.standard_normal(8) * spread
        rows.append((i, int(rng.integers(4)) if rng.random() < .3 else kind % 4, np.floor(x).astype(int).tolist(), i % 9 == 0))
    return rows


SCHEMA = "vec_id long, label int, vector array<long>, anchor boolean"


@pytest.mark.parametrize("seed,spread,copies", [(1, 5, 0), (2, 40, 0), (3, 10, 250)])
def test_finds_what_comparing_all_pairs_finds(spark, monkeypatch, seed, spread, copies):
    monkeypatch.setattr(hard_negatives, "LEAF", 16)
    rows = made_up(seed, 700, spread, copies)
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


def test_windows_leave_out_subtrees():
    x = np.array([row[2] for row in made_up(5, 3000, 3)])
    bound = float(np.square(x).sum(axis=1).max())
    tree = hard_negatives.Tree(x[:1000], bound)
    leaf, points = tree.leaves(x), tree.lift(x)
    for number, path in enumerate(tree.paths):
        for node, subtree in path if (leaf == number).any() else []:
            away = hard_negatives.distances(tree.nodes[node].splits, points[leaf == number])
            low, high = tree.nodes[node].low[:, subtree], tree.nodes[node].high[:, subtree]
            low[:], high[:] = np.minimum(low, away.min(axis=1)), np.maximum(high, away.max(axis=1))
    score = x[:50] @ x.T
    best = score.max(axis=1)
    reached = tree.reached(x[:50], best * 8 // 10, best)
    inside = (score >= (best * 8 // 10)[:, None]) & (score <= best[:, None])
    assert all(reached[i, leaf[j]] for i, j in zip(*np.nonzero(inside)))
    assert reached[:, np.unique(leaf)].mean() < .5


def test_unusable_rows_and_empty_table(spark):
    rows = [(1, 0, [3, 4], True), (2, 0, [4, 4], None), (3, 1, [2, 2], False), (4, 1, None, True), (5, None, [2, 2], True),
            (None, 1, [2, 2], True), (6, 1, [2, None], False), (7, 1, [2], False), (8, 1, [1 << 40, 0], True), (3, 1, [2, 2], False)]
    table = spark.createDataFrame([(*r, 9, "x") for r in rows], SCHEMA + ", score int, leaf string")
    assert sorted(map(tuple, mine_hard_negatives(table).collect())) == [(1, 2, 1, 3, 28, 14), (1, 2, 2, 3, 28, 14)]
    assert mine_hard_negatives(table.limit(0)).collect() == []
    assert mine_hard_negatives(table.where("vec_id = 2")).collect() == []
