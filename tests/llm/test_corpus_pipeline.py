import pytest

import corpus_pipeline


def test_whole_run_over_small_and_odd_tables(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        sizes = [docs.count()]
        for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
            out = stage(spark, docs, folder).checkpoint()
            if i < len(corpus_pipeline.STAGES) - 1:
                assert out.dtypes == [("doc_id", "bigint"), ("text", "string"), ("lang", "string"), ("source", "string"),
                                      ("n_chars", "bigint")]
            sizes.append(out.count())
            docs = out
        assert sizes[0] > sizes[1] > sizes[2] == sizes[3] and sizes[1] > 0.7 * sizes[0]
        assert docs.where("n_pieces is null or n_pieces < 0").count() == 0


def test_run_writes_every_stage(spark, sf0001):
    got = corpus_pipeline.run(spark, sf0001)
    assert got.columns == ["doc_id", "source", "n_pieces", "pieces"] and got.count() > 0


def test_empty_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf0001)
        assert docs.count() == 0


def test_mix_takes_each_row_by_its_own_copies(spark):
    # Made-up texts without an id, and others that share one; the mix leaves out some of each.
    data = [(None if i % 2 else 7, f"w{i} " * 50, "en", "abc"[i % 3], 9) for i in range(120)]
    docs = spark.createDataFrame(data, "doc_id long, text string, lang string, source string, n_chars long")
    got = [r.text for r in corpus_pipeline.mix_by_weight(spark, docs, "").collect()]
    for odd in (0, 1):
        texts = {t for i, (_, t, *_) in enumerate(data) if i % 2 == odd}
        assert 0 < len(texts & set(got)) < len(texts)
    assert len(got) == pytest.approx(len(data), abs=3)


def test_one_copy_of_every_text_and_passage_stays(spark):
    # Made-up texts: copies with one id, without an id and with ids of their own, and a passage within two other texts.
    def text(name, n=80):
        return " ".join(f"{name}{i}" for i in range(n))
    passage = text("shared")
    data = [(3, text("a")), (3, text("a")), (None, text("b")), (None, text("b")), (4, text("c")), (5, text("c")), (None, text("c")),
            (6, text("d") + " D " + passage), (7, text("e") + " E " + passage), (8, ""), (9, None), (None, text("f") + "!"), (10, text("f"))]
    docs = spark.createDataFrame([(*r, "en", "web", 9) for r in data], "doc_id long, text string, lang string, source string, n_chars long")
    left = corpus_pipeline.drop_near_copies(spark, docs, "").checkpoint()
    assert sorted(((r.doc_id or 0), r.text or "") for r in left.collect()) == sorted(
        [(3, text("a")), (0, text("b")), (4, text("c")), (6, data[7][1]), (7, data[8][1]), (8, ""), (9, ""), (10, text("f"))])
    cut = " ".join(r.text for r in corpus_pipeline.cut_repeated_passages(spark, left, "").collect())
    for whole in (*(text(name) for name in "abcdef"), passage):
        assert cut.count(whole) == 1
