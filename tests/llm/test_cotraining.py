import numpy as np
from pyspark.sql import functions as F

from mallpulse.llm import cotraining


def test_held_out_accuracy(spark, sf001):
    folder = sf001.replace("sf0.01", "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(4)) == 0
    model = cotraining.fit(docs, labels.where(~held))
    got = cotraining.score(docs, model).join(labels.where(held), "doc_id").toPandas()
    right = ((got.score >= 0.5) == (got.quality == 1))
    assert len(got) > 800 and right.mean() > 0.97
    assert right[got.quality == 1].mean() > 0.99
    assert abs(got.score.mean() - got.quality.mean()) < 0.03


def test_views_teach_each_other():
    rng = np.random.default_rng(1)
    truth = rng.integers(0, 2, 3000)
    text = (truth[:, None] + rng.normal(0, 0.6, (3000, 5))).astype(np.float32)
    meta = (truth[:, None] + rng.normal(0, 0.9, (3000, 3))).astype(np.float32)
    label = np.where(np.arange(3000) < 60, truth, -1)
    model = cotraining.co_train(text[:2000], meta[:2000], label[:2000])
    by_text, by_meta, both = (((s >= 0.5) == truth[2000:]).mean() for s in model.scores(text[2000:], meta[2000:]))
    assert min(by_text, by_meta) > 0.75 and both > 0.93


def test_odd_rows(spark):
    schema = "doc_id long, text string, source string, lang string, n_chars long, score string, quality string"
    odd = spark.createDataFrame([(1, None, None, None, None, "x", "y"), (1, "", "a", None, -5, None, None),
                                 (None, "é" * 9000, None, "en", 3, None, None)], schema)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    one = spark.createDataFrame([(1, 1, 0), (1, 1, 0), (None, 0, 0), (2, None, 0)], "doc_id long, quality int, toxic int")
    assert [r.score for r in cotraining.score(odd, cotraining.fit(odd, none)).collect()] == [0.5] * 3
    assert all(r.score > 0.5 for r in cotraining.score(odd, cotraining.fit(odd, one)).collect())
    assert cotraining.score(odd.limit(0), cotraining.fit(odd.limit(0), none)).collect() == []


def test_every_unlabelled_document_can_teach(spark):
    # Made-up rows: of 20,000 documents only the ten with a long stated length are certain.
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"), F.lit("s").alias("source"),
                                      F.lit("en").alias("lang"), F.when(F.col("id") % 2000 == 7, 10 ** 6).otherwise(0).alias("n_chars"))
    labels = spark.createDataFrame([(7, 1)], "doc_id long, quality int")
    weight = np.zeros(cotraining.META_WIDTH, np.float32)
    weight[80] = 10
    views = [cotraining.Linear(np.zeros(cotraining.TEXT_WIDTH, np.float32), 0.0), cotraining.Linear(weight, 0.0)]
    by_text, by_metadata = cotraining.certain_documents(docs, labels, views, 3.0, 600)
    assert by_text.count() == 0
    assert sorted(map(tuple, by_metadata.collect())) == [(2000 * i + 7, 1) for i in range(1, 10)]
