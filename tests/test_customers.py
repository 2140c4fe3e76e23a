"""Customer scores, retention and recommendations against reference SQL, worked examples and reruns."""

import datetime as dt

from compare import assert_same, duck
from pyspark.sql import functions as F

from mallpulse.functions.ranks import bin_by_cuts, rank_cuts
from mallpulse.operators import customers as operators
from mallpulse.plans import customers as plans
from mallpulse.plans.storage import store_snapshot
from mallpulse.session import run_folder


def test_rfm_scores(spark, sf001):
    target = run_folder(spark, "rfm")
    plans.customer_rfm_job(spark, sf001, target, as_of="2024-07-01")
    for _ in range(2):
        stored = plans.customer_rfm_job(spark, sf001, target)
    assert_same(stored, duck(plans.CUSTOMER_RFM_SQL, sf001))
    days = spark.read.parquet(target).select("snapshot_date").distinct()
    assert sorted(str(r[0]) for r in days.collect()) == ["2024-07-01", "2025-01-01"]


def test_rank_bins_equal_counting_over_every_range(spark):
    rows = [(g, (i * i) % 37) for g, n in (("big", 400), ("small", 3), ("one", 1)) for i in range(n)]
    values = spark.createDataFrame(rows, "g string, v long")
    got = values.join(rank_cuts(values, ["g"], "v", 5), "g").select("g", "v", bin_by_cuts(F.col("v"), F.col("cuts"))).collect()
    for g, v, score in got:
        group = [y for x, y in rows if x == g]
        assert score == 1 + 5 * sum(y < v for y in group) // len(group)
    assert len(got) == len(rows)


def test_retention(spark, sf001):
    stored = plans.customer_retention_job(spark, sf001)
    assert_same(stored, duck(plans.CUSTOMER_RETENTION_SQL, sf001))
    assert stored.where("retained > customers or (month_no = 0 and retained <> customers)").count() == 0


def orders(spark, rows):
    """Paid orders made up for the test: mall, customer, day."""
    data = [(i, m, g, dt.date.fromisoformat(d), 2, None, None) for i, (m, g, d) in enumerate(rows)]
    return spark.createDataFrame(data, "order_no long, mid long, gid long, trade_date date, status int, "
                                       "pay_amount decimal(12,2), mtime timestamp_ntz")


def test_retention_lists_months_in_which_nobody_came_back(spark):
    seen = orders(spark, [(2, 1, "2024-01-31"), (2, 1, "2024-03-01"), (2, 2, "2024-01-01"), (2, None, "2024-02-01"),
                          (3, 1, "2024-04-02")])
    got = operators.customer_retention(seen, "2024-04-15").orderBy("month_no").collect()
    assert [(r.month_no, r.customers, r.retained, str(r.retention_rate)) for r in got] == [
        (0, 2, 2, "100.0"), (1, 2, 0, "0.0"), (2, 2, 1, "50.0")]
    assert operators.customer_retention(seen.limit(0), "2024-04-15").count() == 0


def test_recommendations(spark, sf001):
    assert_same(plans.shop_recommendation_job(spark, sf001), duck(plans.SHOP_RECOMMENDATION_SQL, sf001))


def test_recommendations_skip_visited_shops_and_other_malls(spark):
    baskets = spark.createDataFrame([(2, 1, [10, 11]), (2, 2, [99]), (3, 1, [10])], "mid long, gid long, shops array<long>")
    rules = spark.createDataFrame(
        [(2, 10, 11, .9), (2, 10, 12, .3), (2, 11, 12, .5), (2, 11, 13, .5), (2, 11, 12, .4), (2, 10, 0, .9), (2, 0, 14, .9),
         (2, 11, 14, .1)], "mid long, from_sid long, to_sid long, confidence double")
    got = operators.recommend_shops(baskets, rules, top=2).collect()
    assert sorted(map(tuple, got)) == [(2, 1, 1, 12, .5), (2, 1, 2, 13, .5)]


def test_recommending_leaves_the_baskets_where_they_are(spark, sf0001, monkeypatch):
    plan = []

    def stored(spark, df, target, day):
        plan.append(df._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0])
        return df
    monkeypatch.setattr(plans, "store_snapshot", stored)
    plans.shop_recommendation_job(spark, sf0001)
    join = plan[0][plan[0].index("Join"):]
    assert join.startswith("Join [mid") and "BroadcastHashJoin" in plan[0]
    assert "Exchange hashpartitioning" not in join[:join.index("BroadcastExchange")]


def test_an_empty_snapshot_replaces_an_earlier_one(spark):
    target, rows = run_folder(spark, "snapshot"), spark.range(3)
    assert store_snapshot(spark, rows, target, "2024-01-01").count() == 3
    store_snapshot(spark, rows, target, "2024-01-02")
    assert store_snapshot(spark, rows.limit(0), target, "2024-01-01").count() == 0
    assert spark.read.parquet(target).count() == 3
