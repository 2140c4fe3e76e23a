import random
import re

import pytest

from mallpulse.llm.contamination import find_benchmark

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_force(texts, items, width):
    windows = {}
    for name, item in items:
        words = WORD.findall(lower(item))
        for i in range(max(1, len(words) - width + 1) if words else 0):
            windows.setdefault(tuple(words[i:i + width]), set()).add(name)
    out = []
    for i, text in enumerate(texts):
        words = list(WORD.finditer(lower(text)))
        hit, names = set(), set()
        for size in {len(w) for w in windows}:
            for p in range(len(words) - size + 1):
                key = tuple(w[0] for w in words[p:p + size])
                if key in windows:
                    hit |= set(range(p, p + size))
                    names |= windows[key]
        out.append((i, len(words), [words[p].span() for p in sorted(hit)], sorted(str(n) for n in names if n is not None)))
    return out


def made_up(seed):
    """Made-up items, and documents that quote parts of them with other case and punctuation."""
    rng = random.Random(seed)

    def some(n):
        return [rng.choice(["Ab", "é", "x9", "日本", "𝒳"]) + str(rng.randrange(5)) for _ in range(n)]
    items = [(i, " ".join(some(rng.choice([1, 3, 5, 9, 30])))) for i in range(30)]
    items += [(None, " ".join(some(8))), (3, " ".join(some(12))), (90, None), (91, " ?! "), (92, items[5][1])]
    texts = [None, "", "...", "É" * 3]
    for _ in range(80):
        words = some(rng.randrange(9))
        for _ in range(rng.randrange(3)):
            quoted = WORD.findall(rng.choice(items)[1] or "")
            start = rng.randrange(len(quoted) + 1)
            words += quoted[start:start + rng.randrange(15)] + some(rng.randrange(4))
        texts.append("".join(rng.choice([w, w.upper(), w.lower()]) + rng.choice([" ", ", ", "\n", "-"]) for w in words))
    return texts + texts[-2:], items


@pytest.mark.parametrize("seed,width,block_bytes", [(1, 5, 1 << 20), (2, 10, 1 << 20), (3, 5, 300)])
def test_finds_what_comparing_all_windows_finds(spark, rows, seed, width, block_bytes):
    texts, items = made_up(seed)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark(rows(texts, items=texts, row=texts), benchmark, width, block_bytes).collect()
    got = sorted((r.doc_id, r.n_words, [tuple(h) for h in r.hits], r["items"]) for r in found)
    assert got == brute_force(texts, items, width)


def test_missing_ids_and_empty_tables(spark, rows):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.hits, r["items"]) for r in find_benchmark(rows(["a b"]), none).collect()] == [(2, [], [])]
    one = spark.createDataFrame([(7, "what is it")], "item_id long, text string")
    assert find_benchmark(rows([]), one).collect() == []
    odd = spark.createDataFrame([(None, "So: WHAT is it?"), (1, "what is it"), (1, "what is it")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, len(r.hits)) for r in find_benchmark(odd, one).collect()) == [(0, 3), (1, 3), (1, 3)]


def test_a_very_long_text(rows, spark):
    one = spark.createDataFrame([(7, " ".join(f"q{i}" for i in range(40)))], "item_id long, text string")
    text = "word " * 2_000_000 + " ".join(f"q{i}" for i in range(5, 25))
    found = find_benchmark(rows([text]), one).first()
    assert (len(found.hits), found.hits[0].start, found.hits[-1].end) == (20, 10_000_000, len(text))
