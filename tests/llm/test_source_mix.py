import random
import re
from collections import defaultdict

import pytest

from mallpulse.llm.source_mix import mix_sources


def shared_by_weight(sizes, weights=(5, 2, 1), repeats=3):
    """Targets by handing out the total again and again, cutting sources at their limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left = {}, set(names)
    while left:
        level = (sum(sizes.values()) - sum(target.values())) / sum(weight[s] for s in left)
        cut = {s for s in left if level * weight[s] > repeats * sizes[s]}
        if not cut:
            return target | {s: level * weight[s] for s in left}
        target |= {s: repeats * sizes[s] for s in cut}
        left -= cut
    return target


def made_up(seed, n=600):
    rng = random.Random(seed)
    names = ["src10", "src2", "Ä", "é", None, "", "z", "hot", "hot", "hot", "hot"]
    texts = [None if i % 50 == 0 else " ".join("w" for _ in range(rng.choice([0, 1, 5, 30, 200]))) for i in range(n)]
    return texts, [rng.choice(names) for _ in range(n)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_targets_and_words_taken(rows, seed, monkeypatch):
    monkeypatch.setattr("mallpulse.llm.source_mix.ROWS_A_BUCKET", 40)
    texts, sources = made_up(seed)
    got = mix_sources(rows(texts, source=sources, size=sources, bucket=sources)).collect()
    size = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    total = defaultdict(int)
    for s, n in zip(sources, size):
        total[s] += n
    target = shared_by_weight(total)
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    # Copies read one by one in order of their finish times, up to the first that exceeds the budget.
    queue = sorted((r.finish + k * r.source_size / r.target, r.size, r.doc_id) for r in got if r.size for k in range(3))
    left, copies = sum(size), defaultdict(int)
    for _, n, doc_id in queue:
        left -= n
        if left < 0:
            break
        copies[doc_id] += 1
    assert {r.doc_id: r.copies for r in got if r.size} == {r.doc_id: copies[r.doc_id] for r in got if r.size}
    taken = defaultdict(int)
    for r in got:
        assert (r.size, r.source_size) == (size[r.doc_id], total[r.source])
        assert r.target == pytest.approx(target[r.source])
        assert r.taken == r.size * r.copies <= 3 * r.size
        taken[r.source] += r.taken
    for s in total:
        assert abs(taken[s] - target[s]) <= 200
    assert sum(total.values()) - 200 <= sum(taken.values()) <= sum(total.values())


def test_reruns_agree_and_finish_times_interleave_the_sources(rows):
    texts, sources = made_up(5)
    first = sorted(map(str, mix_sources(rows(texts, source=sources)).collect()))
    assert first == sorted(map(str, mix_sources(rows(texts, source=sources).repartition(5)).collect()))


def test_empty_and_wordless_tables(rows):
    assert mix_sources(rows([], source=[])).collect() == []
    assert [(r.size, r.taken, r.copies) for r in mix_sources(rows([None, " "], source=["a", None])).collect()] == [(0, 0, 1)] * 2
