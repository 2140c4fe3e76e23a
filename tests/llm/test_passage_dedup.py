import random
import re

import pytest

from mallpulse.llm.passage_dedup import remove_repeated_windows


def brute_force(texts, width):
    seen, out = set(), []
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for p in range(len(words) - width + 1):
            window = tuple(words[p:p + width])
            if window in seen:
                gone[p:p + width] = [True] * width
            seen.add(window)
        out.append((i, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    return out


def made_up(seed, width):
    """Made-up texts: shared passages about as long as the window, endless repetition, copies, blanks."""
    rng = random.Random(seed)

    def some(n):
        return [rng.choice(["a", "b", "é", "c\x1c"]) + str(rng.randrange(4)) for _ in range(n)]
    passages = [some(width + d) for d in (-2, -1, 0, 1, 5, 2 * width, 6 * width)]
    texts = [None, "", " \n", "x", "y " * (5 * width), "y " * (3 * width), "p q r " * (4 * width)]
    for _ in range(80):
        words = some(rng.randrange(3 * width))
        for _ in range(rng.randrange(4)):
            words += rng.choice(passages) + some(rng.randrange(width))
        texts.append("".join(w + rng.choice([" ", "\n", "  "]) for w in words))
    texts += [texts[-1], texts[20], texts[30] + " z"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("seed,width", [(1, 5), (2, 20), (3, 7), (4, 20)])
def test_removes_what_comparing_all_windows_removes(rows, seed, width):
    texts = made_up(seed, width)
    got = remove_repeated_windows(rows(texts, key=texts, spans=texts), width).collect()
    for g, want in zip(sorted(map(tuple, got)), brute_force(texts, width), strict=True):
        assert g == want


def test_repeated_rows_and_empty_table(spark, rows):
    assert remove_repeated_windows(rows([])).collect() == []
    text = " ".join(f"w{i}" for i in range(30))
    odd = spark.createDataFrame([(2, text), (2, text), (None, text), (None, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_windows(odd).collect()) == [(0, 0), (0, 0), (2, 30), (2, 30)]


@pytest.mark.parametrize("text", ["y " * 21, "y " * 29, "y z " * 15, "a b c d e f g " * 4])
def test_one_text_that_repeats_itself(rows, text):
    got = remove_repeated_windows(rows([text, "other"]), 20).collect()
    for g, want in zip(sorted(map(tuple, got)), brute_force([text, "other"], 20), strict=True):
        assert g == want
