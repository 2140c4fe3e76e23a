import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mallpulse.llm.substring_dedup import remove_repeated_strings


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    often = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for i, d in enumerate(data):
        gone = bytearray(len(d))
        for p in range(len(d) - length + 1):
            if often[d[p:p + length]] > 1:
                gone[p:p + length] = b"\1" * length
        runs = sum(1 for p in range(len(d)) if gone[p] and (p == 0 or not gone[p - 1]))
        out.append((i, len(d), sum(gone), runs, bytes(c for c, g in zip(d, gone) if not g)))
    return out


def made_up(seed, length):
    """Made-up texts with shared passages around the length, runs of one letter, copies, blanks and NULL."""
    rng = random.Random(seed)
    letters = "abcdefé\n "
    passages = ["".join(rng.choice(letters) for _ in range(length + d)) for d in (-9, -1, 0, 1, 7, length, 3 * length)]
    texts = [None, "", "a", "a" * (length + 1), "a" * length * 4, "ab" * length * 2, "same text", "same text"]
    for _ in range(60):
        parts = ["".join(rng.choice(letters) for _ in range(rng.randrange(3 * length))) for _ in range(3)]
        for _ in range(rng.randrange(3)):
            parts.insert(rng.randrange(4), rng.choice(passages))
        texts.append("".join(parts))
    texts += [texts[-1], texts[-2] + "x", "x" + texts[-3]]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("seed,length", [(1, 16), (2, 40), (3, 33), (4, 400)])
def test_removes_what_comparing_all_strings_removes(rows, seed, length):
    texts = made_up(seed, length)
    got = remove_repeated_strings(rows(texts, key=texts, spans=texts), length).collect()
    for g, want in zip(sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got),
                       brute_force(texts, length), strict=True):
        assert g == want


def test_repeated_rows_and_empty_table(spark, rows):
    assert remove_repeated_strings(rows([])).collect() == []
    twice = spark.createDataFrame([(1, "x" + "ab" * 9), (1, "x" + "ab" * 9), (None, "q" * 10), (None, None)], "doc_id long, text string")
    got = remove_repeated_strings(twice, 16).collect()
    assert sorted((r.n_bytes, r.n_removed) for r in got) == [(0, 0), (10, 0), (19, 19), (19, 19)]


@pytest.mark.parametrize("text", ["y " * 21, "y " * 29, "y z " * 15, "a b c d e f g " * 4])
def test_one_text_that_repeats_itself(rows, text):
    got = remove_repeated_strings(rows([text, "other"]), 20).collect()
    for g, want in zip(sorted(map(tuple, got)), brute_force([text, "other"], 20), strict=True):
        assert g == want


@pytest.mark.parametrize("seed,length", [(5, 16), (6, 40), (7, 200)])
def test_one_copy_stays_if_asked(rows, seed, length):
    texts = made_up(seed, length)
    table = rows(texts)
    seen, want = set(), {}
    for i, _ in table.select("doc_id", F.xxhash64("doc_id", "text").alias("key")).orderBy("key").collect():
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1):
            if data[p:p + length] in seen:
                gone[p:p + length] = b"\1" * length
            seen.add(data[p:p + length])
        want[i] = bytes(c for c, g in zip(data, gone) if not g)
    assert {r.doc_id: bytes(r.kept) for r in remove_repeated_strings(table, length, keep_first=True).collect()} == want
