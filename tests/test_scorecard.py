from compare import assert_same, duck
from pyspark.sql import functions as F

from mallpulse.functions import binning
from mallpulse.plans import scorecard


def test_contract_profile(spark, sf001):
    assert_same(scorecard.shop_contract_profile(spark, sf001), duck(scorecard.SHOP_CONTRACT_PROFILE_SQL, sf001))


def test_new_customers(spark, sf001):
    assert_same(scorecard.shop_new_customers(spark, sf001), duck(scorecard.SHOP_NEW_CUSTOMERS_SQL, sf001))


def test_tier_spend(spark, sf001):
    assert_same(scorecard.shop_tier_spend(spark, sf001), duck(scorecard.SHOP_TIER_SPEND_SQL, sf001))


def test_peer_categories(spark, sf001):
    assert_same(scorecard.peer_categories(spark, sf001), duck(scorecard.PEER_CATEGORIES_SQL, sf001))


def test_equal_width_and_quantile(spark, sf001):
    assert_same(scorecard.equal_width_score(spark, sf001), duck(scorecard.EQUAL_WIDTH_SCORE_SQL, sf001))
    assert_same(scorecard.quantile_score(spark, sf001), duck(scorecard.QUANTILE_SCORE_SQL, sf001))


def test_equal_width_worked_examples(spark):
    df = spark.createDataFrame([(1, 0.0), (1, 2.0), (1, 5.0), (1, 10.0), (2, 0.0), (2, 0.0), (3, 5.0), (3, 5.0)],
                               "g int, x double")
    out = df.select("g", "x", binning.equal_width_score(F.col("x"), ["g"], 5).alias("s"),
                    binning.equal_width_score(F.col("x"), ["g"], 5, False).alias("d")).orderBy("g", "x").collect()
    assert [r.s for r in out] == [1, 2, 3, 5, 1, 1, 5, 5]
    assert [r.d for r in out][:4] == [5, 4, 3, 1]


def test_quantile_worked_example(spark):
    df = spark.createDataFrame([(1, float(v)) for v in range(13)], "g int, x double")
    out = binning.quantile_score(df, "x", ["g"], 10).orderBy("x").collect()
    assert [r.score for r in out] == [1, 1, 2, 3, 4, 5, 5, 6, 7, 8, 9, 10, 10]
    rep = spark.createDataFrame([(1, 1.0), (1, 1.0), (1, 1.0), (1, 2.0)], "g int, x double")
    assert all(r.score is None for r in binning.quantile_score(rep, "x", ["g"], 10).collect())


def test_scorecard_composite_range(spark, sf001):
    card = scorecard.shop_scorecard(spark, sf001)
    row = card.agg(F.min("composite_score").alias("lo"), F.max("composite_score").alias("hi"),
                   F.count("*").alias("n")).first()
    assert row.n > 0 and 13 <= row.lo <= row.hi <= 100


def test_value_metrics_matches_sql(spark, sf001):
    assert_same(scorecard.shop_value_metrics(spark, sf001), duck(scorecard.SHOP_VALUE_METRICS_SQL, sf001))


def test_excluded_shops_get_no_metrics(spark, sf0001):
    found = {r.sid for r in scorecard.shop_value_metrics(spark, sf0001).collect()}
    shop = min(found)
    left = {r.sid for r in scorecard.shop_value_metrics(spark, sf0001, excluded_shops=[shop]).collect()}
    assert left == found - {shop}


def test_scorecard_matches_sql(spark, sf001):
    assert_same(scorecard.shop_scorecard(spark, sf001), duck(scorecard.SHOP_SCORECARD_SQL, sf001))


def test_visit_summary_equals_separate_figures(spark):
    import datetime as dt

    from mallpulse.operators import scorecard as ops

    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    visits = spark.createDataFrame(
        [(2, 10, 1, d1, 5.0), (2, 10, 1, d2, 7.0), (2, 11, 1, d2, 3.0), (2, 10, 2, d1, None),
         (2, 10, 3, d2, 4.0), (3, 12, 1, d1, 9.0)],
        "mid bigint, sid bigint, gid bigint, stat_date date, pay_amount_total double",
    ).withColumn("pay_amount_total", F.col("pay_amount_total").cast("decimal(22,2)"))
    # Customer 1 has two member rows (the later one counts), 2 has tier 4, 3 and mall 3 have none.
    members = spark.createDataFrame(
        [(1, 2, 1, 1, dt.datetime(2023, 1, 1)), (2, 2, 1, 3, dt.datetime(2023, 6, 1)),
         (3, 2, 2, 4, dt.datetime(2023, 1, 1))],
        "member_id bigint, mid bigint, gid bigint, grade_code int, ctime timestamp_ntz")
    fused = {(r.mid, r.sid): r for r in ops.visit_summary(visits, members).collect()}
    new = {(r.mid, r.sid): r for r in ops.shop_new_customers(visits).collect()}
    tiers = {(r.mid, r.sid): r for r in ops.shop_tier_spend(visits, members).collect()}
    counts = {(r.mid, r.sid): r["count"] for r in visits.groupBy("mid", "sid").count().collect()}
    assert set(fused) == set(new) == set(tiers) == set(counts)
    for k, r in fused.items():
        assert r.n_visits == counts[k]
        assert (r.new_people, r.new_pay_amount) == (new[k].new_people, new[k].new_pay_amount)
        assert (r.vip1, r.vip2, r.vip3) == (tiers[k].vip1, tiers[k].vip2, tiers[k].vip3)
    assert fused[(2, 10)].vip3 == 12 and fused[(2, 10)].vip1 == 4


def test_latest_membership_order_edges(spark):
    import datetime as dt

    from mallpulse.operators import scorecard as ops

    t = dt.datetime
    rows = [(2, 1, 1, t(2024, 3, 10, 2, 30), 7), (2, 1, 2, t(2024, 3, 10, 2, 30), 9),
            (2, 1, 3, None, 99), (2, 2, 1, None, 3), (2, 2, 2, None, None),
            (2, 3, 1, t(2024, 3, 10, 3, 0), None), (2, 3, 2, t(2024, 3, 10, 1, 59), 5),
            (2, 4, 1, t(1, 1, 1), -9223372036854775807), (2, 4, 2, t(1, 1, 1), -5),
            (2, 5, 1, t(9999, 12, 31, 23, 59, 59, 999999), 9223372036854775807), (2, 5, 2, t(2024, 1, 1), 1)]
    members = spark.createDataFrame(rows, "mid bigint, gid bigint, grade_code int, ctime timestamp_ntz, "
                                          "member_id bigint")

    def rank(r):
        return (r[3] is not None, r[3] or t(1, 1, 1), r[4] is not None, r[4] or 0)

    want = {}
    for r in rows:
        if r[1] not in want or rank(r) > rank(want[r[1]]):
            want[r[1]] = r
    got = {r.gid: r.grade_code for r in ops.latest_membership(members).collect()}
    assert got == {g: r[2] for g, r in want.items()}
