import random
import re

import pytest

from mallpulse.llm.ngram_join import ngram_jaccard_join


def brute_force(texts, width, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i:i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set()))
    near = [[j for j in range(len(texts)) if i != j and sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])] for i in range(len(texts))]
    low = list(range(len(texts)))
    for _ in texts:
        low = [min([low[i], *(low[j] for j in near[i])]) for i in range(len(texts))]
    return [(i, len(sets[i]), low[i], len(near[i])) for i in range(len(texts))]


def made_up_texts(seed):
    """Made-up documents: edited copies in chains, exact copies, short, blank and missing texts."""
    rng = random.Random(seed)
    texts = [None, "", " \t\n", "one", "ONE", "one two", "one  two", "a a a a a a a a a", "a a a", "é ü", "É ü"]
    for size in (8, 13, 40, 120, 400):
        text = [rng.choice("the of and") if rng.random() < .3 else f"w{rng.randrange(900)}" for _ in range(size)]
        for _ in range(14):
            texts.append(" ".join(text))
            for _ in range(rng.randrange(max(2, size // 60 + 1))):
                text[rng.randrange(len(text))] = f"x{rng.randrange(900)}"
            if rng.random() < .2:
                text = text[1:]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("width,percent,seed", [(3, 90, 1), (3, 90, 2), (5, 80, 3), (1, 50, 4)])
def test_same_classes_and_links_as_comparing_all_pairs(rows, width, percent, seed):
    texts = made_up_texts(seed)
    got = ngram_jaccard_join(rows(texts, node=["x"] * len(texts)), width, percent).collect()
    assert sorted(map(tuple, got)) == brute_force(texts, width, percent)


def test_empty_table(rows):
    assert ngram_jaccard_join(rows([])).collect() == []


def test_large_group_is_compared_in_blocks(rows):
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(base[:i % 60] + [f"x{i}"] + base[i % 60 + 1:]) for i in range(700)] + [" ".join(base)]
    got = ngram_jaccard_join(rows(texts), 3, 90).collect()
    assert sorted(map(tuple, got)) == brute_force(texts, 3, 90)


def test_missing_and_repeated_ids(spark):
    words = [[f"{c}{i}" for i in range(60)] for c in "abc"]
    near = [" ".join([*w[:-1], "x"]) for w in words]
    a, b, c = map(" ".join, words)
    data = [(None, a), (None, near[0]), (5, b), (5, c), (6, near[1]), (7, near[2])]
    got = ngram_jaccard_join(spark.createDataFrame(data, "doc_id long, text string"), 3, 90).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.n_links) for r in got) == [
        (0, 0, 1), (0, 0, 1), (5, 5, 1), (5, 5, 1), (6, 5, 1), (7, 5, 1)]
