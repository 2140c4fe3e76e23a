import hashlib
import random

import pytest
from pyspark.sql import functions as F

from mallpulse.llm import fingerprints as fp


def shingles(text, width=5):
    w = (text or "").split()
    return {tuple(w[i:i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set())


def likeness(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def made_up(n=90):
    rng = random.Random(4)
    texts = [None, "", "é\U0001f600x", "a b", "a b"]
    for i in range(n):
        texts.append(" ".join(f"w{rng.randrange(3000)}é" for _ in range(rng.choice([3, 40, 900, 3000]))))
    texts[20] = texts[21] = texts[40]
    return texts


def test_edited_text_and_estimates(rows):
    texts = made_up()
    ids = sorted(range(len(texts)), key=lambda i: (i * 37) % 101)
    frame = rows(texts, sketch=texts).withColumn("doc_id", F.expr("doc_id * 37 % 101 - 5"))
    got = {r.doc_id: r for r in fp.edited_likeness(frame.repartition(7)).collect()}
    assert len(got) == len(texts)
    for a, b in zip(ids, ids[1:] + ids[:1]):
        text, following, row = texts[a] or "", texts[b] or "", got[a * 37 % 101 - 5]
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.near_edited == pytest.approx(likeness(text, edited), abs=0.12)
        assert row.near_next == pytest.approx(likeness(text, following), abs=0.12)
        assert row.n_shingles == pytest.approx(len(shingles(text)), rel=0.25)
    assert got[ids.index(20) and 20 * 37 % 101 - 5].fingerprint == got[21 * 37 % 101 - 5].fingerprint


def test_sketches_of_parts_merge_into_the_sketch_of_the_whole(rows):
    whole = " ".join(f"w{i}" for i in range(2000))
    words = whole.split()
    parts = [" ".join(words[:1004]), " ".join(words[1000:])]
    a, b, c = [fp.bottom_k(fp.shingle_hashes(F.lit(t))) for t in (whole, *parts)]
    row = rows(["x"]).select(a.alias("a"), fp.merge(b, c).alias("m"), fp.containment(b, a).alias("inside")).first()
    assert row.a == row.m and len(row.a) == fp.K and row.inside == pytest.approx(1, abs=0.2)


def test_few_rows(rows):
    assert fp.edited_likeness(rows([])).collect() == []
    one = fp.edited_likeness(rows(["a b c d"])).first()
    assert one.edited_sha256 == hashlib.sha256(b"a b a b").hexdigest() and one.near_next == 1.0


def test_one_row_per_document_with_missing_and_repeated_ids(spark):
    data = [(1, "a a"), (1, "a a"), (1, "b b"), (2, "c c"), (2, "d d"), (None, "e e"), (None, "f f"), (None, None)]
    got = fp.edited_likeness(spark.createDataFrame(data, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.doc_id or 9, r.n_chars) for r in got) == sorted((i or 9, len(t or "")) for i, t in data)
    assert sum(r.near_next == 1 for r in got) == 1
