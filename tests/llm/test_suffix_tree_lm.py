import math
import os
import re
import threading
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from mallpulse.llm import suffix_tree_lm
from mallpulse.llm.suffix_tree_lm import END, byte_chances, score_texts


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def test_counts_and_base_score(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()} | {-5: None, -6: "", -7: " É  x\x1c É"}
    extra = spark.createDataFrame([(i, texts[i], "x") for i in (-5, -6, -7)], "doc_id long, text string, word string")
    got = score_texts(docs.select("doc_id", "text").unionByName(extra.select("doc_id", "text"))).collect()
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    seen = Counter(w for i, t in texts.items() if not held[i] for w in tokens(t))
    total = sum(seen.values())
    assert sorted(r.doc_id for r in got) == sorted(texts)
    for r in got:
        words = tokens(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held[r.doc_id], len(words), sum(seen[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words))


def test_held_out_texts_score_higher_than_their_words_spelt_backwards(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").where("text is not null").collect()
    held = [r for r in docs if zlib.crc32(str(r.doc_id).encode()) % 7 == 2]
    # Ids of the held-out fold, so that the model does not learn from the turned texts.
    free = (i for i in range(10 ** 6, 10 ** 7) if zlib.crc32(str(i).encode()) % 7 == 2)
    turned = {next(free): r for r in held}
    rows = [*docs, *((i, " ".join(w[::-1] for w in r.text.split())) for i, r in turned.items())]
    scores = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(turned) > 50 and sum(scores[r.doc_id] > scores[i] for i, r in turned.items()) > 0.9 * len(turned)


def test_states_are_distributions_and_common_contexts_matter():
    # After "a" always "b"; after "b" each of the three alike, as without a context.
    counts = {(97, 98): 500, (98, 97): 166, (98, 98): 167, (98, END): 167, (99, 97): 500, (99, END): 500}
    before, after = np.divmod(np.arange(256 * (END + 1)), END + 1)
    n = np.array([counts.get(x, 0) for x in zip(before.tolist(), after.tolist())])
    start = np.full(len(n), 1 / (END + 1))
    none, one = (byte_chances(before, after, n, start, range(k)).reshape(256, END + 1) for k in (1, 2))
    assert none.sum(axis=1) == pytest.approx(1) and one.sum(axis=1) == pytest.approx(1)
    assert set(np.flatnonzero((none != one).any(axis=1))) == {97, 99}
    assert one[97, 98] > 0.95


def test_order_of_words_matters_in_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").where("text is not null").collect()
    held = [r for r in docs if zlib.crc32(str(r.doc_id).encode()) % 7 == 2 and len(set(r.text.split())) > 20]
    free = (i for i in range(10 ** 6, 10 ** 7) if zlib.crc32(str(i).encode()) % 7 == 2)
    turned = {next(free): r for r in held}
    rows = [*docs, *((i, " ".join(r.text.split()[::-1])) for i, r in turned.items())]
    scores = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(turned) > 50 and sum(scores[r.doc_id] > scores[i] for i, r in turned.items()) > 0.9 * len(turned)


def test_rare_contexts_count_however_large_the_corpus(spark):
    # Made-up words: "q" is always followed by "zx" in 40 of 300,000 kinds of words.
    rng = np.random.default_rng(5)
    common = ["".join(w) for w in rng.choice(list("abcdefgh"), (300_000, 8))]
    texts = [" ".join(common), " ".join(f"{w[:3]}qzx{w[3:6]}" for w in common[:40])]
    free = [i for i in range(99) if zlib.crc32(str(i).encode()) % 7 != 2][:2]
    held = [i for i in range(99) if zlib.crc32(str(i).encode()) % 7 == 2][:2]
    rows = [*zip(free, texts), (held[0], "hhhqzxhh"), (held[1], "hhhqxzhh")]
    got = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[held[0]] > got[held[1]] + 2


def test_tables_without_rows_or_training_texts(rows):
    assert score_texts(rows([])).collect() == []
    assert all(r.score < 0 for r in score_texts(rows(["a b"])).collect())


def test_growing_the_tree_leaves_no_shuffle_files_behind(spark, sf001):
    def files():
        disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}

    before = files()
    scores = score_texts(spark.read.parquet(f"{sf001}/documents.parquet").limit(200))
    # Spark removes the files in the background.
    until = time.monotonic() + 20
    while (left := files() - before) and time.monotonic() < until:
        time.sleep(0.2)
    assert not left
    assert scores.count() == 200


def test_words_too_common_for_one_task_give_the_same_scores(spark, sf001, monkeypatch):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(300).checkpoint()
    scores = [r.score for r in score_texts(docs).orderBy("doc_id").collect()]
    monkeypatch.setattr(suffix_tree_lm, "COMMON", 200)
    assert [r.score for r in score_texts(docs).orderBy("doc_id").collect()] == pytest.approx(scores)


def test_growing_the_tree_writes_little_more_than_its_texts(spark, tmp_path):
    # Made-up words in changing order, so that most pairs and triples of words are new.
    rng = np.random.default_rng(3)
    kinds = np.array(["".join(w) for w in rng.choice(list("abcdefgh"), (5_000, 5))])
    rows = [(i, " ".join(rng.choice(kinds, 2_000))) for i in range(400)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents")
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    most, done = 0, threading.Event()

    def watch():
        nonlocal most
        while not done.wait(0.05):
            files = [f for f in tracker.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f]
            most = max(most, sum(os.path.getsize(f) for f in files if os.path.exists(f)))

    watcher = threading.Thread(target=watch)
    watcher.start()
    try:
        assert score_texts(spark.read.parquet(f"{tmp_path}/documents")).count() == 400
    finally:
        done.set()
        watcher.join()
    assert 0 < most < 2.5 * sum(len(text) for _, text in rows)


@pytest.mark.parametrize("kind", [np.uint32, np.uint64])
def test_tokens_are_dealt_out_by_small_numbers(kind):
    """Every kind of token has one number, whichever slice asks, and numbers need no more bytes than there are kinds."""
    grams, parts, found = np.random.default_rng(1).integers(-2 ** 63, 2 ** 63, 3_000), 4, {}
    for part in range(parts):
        known = grams[grams % parts == part]
        table = pa.table({"gram": known, "seen": np.arange(len(known)), "score": -np.arange(float(len(known)))})
        asked = [np.sort(known[:500]), np.sort(known[300:])]
        rows = pa.table({"slice": [0, 1], "part": [part, part], "kinds": pa.array([x.tobytes() for x in asked], pa.binary())})
        got = suffix_tree_lm._look_up(parts, kind)(rows, table)
        for kinds, numbers in zip(asked, got["number"].to_pylist()):
            for gram, number in zip(kinds.tolist(), np.frombuffer(numbers, kind).tolist(), strict=True):
                assert found.setdefault(gram, number) == number
    assert len(set(found.values())) == len(found) == len(grams)
    assert max(found.values()) < 1.3 * len(grams)


def test_null_blank_and_repeated_texts_keep_their_scores(rows):
    texts = [None, "", " \t", "a b a b", "a b a b", "a"] * 5
    scores = [r.score for r in sorted(score_texts(rows(texts)).collect(), key=lambda r: r.doc_id)]
    assert len(scores) == len(texts)
    for i, text in enumerate(texts):
        assert scores[i] == pytest.approx(scores[texts.index(text)])
    assert scores[0] == pytest.approx(scores[1]) == pytest.approx(scores[2]) and scores[3] < scores[0] < 0
