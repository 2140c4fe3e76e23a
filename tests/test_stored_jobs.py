"""Jobs that store their query's result: the stored rows equal the query, and reruns replace, not add."""

from compare import assert_same
from pyspark.sql import functions as F

from mallpulse.plans import affinity, audit, scorecard
from mallpulse.session import run_folder


def test_affinity_job_stores_rules_and_edges(spark, sf001):
    target = run_folder(spark, "affinity-job")
    for _ in range(2):
        stored = affinity.shop_affinity_job(spark, sf001, target)
    rules = affinity.rule_kulc_ir(spark, sf001)
    assert_same(stored.drop("snapshot_date"), rules.toPandas())
    edges = spark.read.parquet(f"{target}/edges")
    assert_same(edges.drop("snapshot_date"), affinity.affinity_edges(spark, sf001).toPandas())
    assert stored.select("snapshot_date").distinct().count() == 1


def test_audit_job_stores_both_tables(spark, sf001):
    target = run_folder(spark, "audit-job")
    for _ in range(2):
        across = audit.identifier_audit_job(spark, sf001, target)
    assert_same(across, audit.identifier_across_systems(spark, sf001).toPandas(), ignore=("ctime",))
    by_system = spark.read.parquet(f"{target}/by_system")
    assert_same(by_system, audit.identifier_by_system(spark, sf001).toPandas(), ignore=("ctime",))
    assert across.where(F.col("ctime").isNull()).count() == 0


def test_scorecard_job_keeps_offline_scores(spark, sf001):
    target = run_folder(spark, "scorecard-job")
    first = scorecard.shop_scorecard_job(spark, sf001, target)
    fresh = scorecard.shop_scorecard(spark, sf001)
    assert_same(first.drop("score_date"), fresh.toPandas())

    shops = spark.read.parquet(f"{sf001}/shops.parquet")
    offline_sid = shops.where(~F.col("is_online")).agg(F.min("sid")).first()[0]
    online_sid = first.agg(F.min("sid")).first()[0]
    old_day = F.lit("2000-01-01").cast("date")
    template = first.where(F.col("sid") == online_sid).limit(1)
    stale = template.withColumn("score_date", old_day)
    offline = template.withColumn("sid", F.lit(offline_sid).cast("bigint")).withColumn("score_date", old_day)
    seeded = run_folder(spark, "scorecard-seeded")
    first.unionByName(stale).unionByName(offline).write.parquet(seeded)

    second = scorecard.shop_scorecard_job(spark, sf001, seeded)
    kept = second.where(F.col("score_date") == old_day)
    assert [r.sid for r in kept.collect()] == [offline_sid]
    assert_same(second.where(F.col("score_date") != old_day).drop("score_date"), fresh.toPandas())
