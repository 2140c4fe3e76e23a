import datetime as dt

from compare import assert_same, duck
from pyspark.sql import functions as F

from mallpulse.operators import affinity
from mallpulse.plans import affinity as plans


def test_baskets(spark, sf001):
    assert_same(plans.customer_baskets(spark, sf001), duck(plans.CUSTOMER_BASKETS_SQL, sf001))


def test_excluded_shops_leave_the_baskets(spark, sf0001):
    found = plans.customer_baskets(spark, sf0001)
    shop = found.select(F.explode("shops").alias("sid")).first().sid
    left = plans.customer_baskets(spark, sf0001, excluded_shops=[shop])
    want = (found.withColumn("shops", F.array_remove("shops", shop)).withColumn("n_shops", F.size("shops"))
            .where("n_shops > 0"))
    assert sorted(left.collect()) == sorted(want.collect())


def test_frequent_sets(spark, sf001):
    assert_same(plans.frequent_shop_sets(spark, sf001), duck(plans.FREQUENT_SHOP_SETS_SQL, sf001))


def test_rules_and_kulc(spark, sf001):
    assert_same(plans.association_rules(spark, sf001), duck(plans.ASSOCIATION_RULES_SQL, sf001))
    got = plans.rule_kulc_ir(spark, sf001)
    assert_same(got, duck(plans.RULE_KULC_IR_SQL, sf001))
    rev = got.select("mid", "segment", F.col("from_sid").alias("to_sid"), F.col("to_sid").alias("from_sid"),
                     F.col("ir").alias("rir"))
    prod = got.join(rev, ["mid", "segment", "from_sid", "to_sid"]).select((F.col("ir") * F.col("rir")).alias("p"))
    assert all(abs(r.p - 1) < 1e-9 for r in prod.collect())


def test_worked_example(spark):
    baskets = spark.createDataFrame(
        [(2, 0, g, s) for g, s in enumerate([[1, 2], [1, 2], [1, 3], [1], [0, 2]])],
        "mid bigint, segment int, gid bigint, shops array<bigint>")
    segs = (affinity.Segment(0, None, 0.0, 0.3, 0.0),)
    rules = affinity.association_rules(baskets, segs)
    got = {(r.from_sid, r.to_sid): r for r in rules.collect()}
    assert (1, 3) not in got and (3, 1) in got
    top = {(r.from_sid, r.to_sid): r for r in affinity.rule_kulc_ir(rules).collect()}
    assert set(top) == {(1, 2), (2, 1)}
    r12 = top[(1, 2)]
    assert abs(r12.support - 0.4) < 1e-12 and abs(r12.confidence - 0.5) < 1e-12
    assert abs(r12.lift - 0.4 / (0.8 * 0.6)) < 1e-12 and abs(r12.ir - 0.75) < 1e-12


def test_edges_and_cross_category(spark, sf001):
    assert_same(plans.affinity_edges(spark, sf001), duck(plans.AFFINITY_EDGES_SQL, sf001))
    assert_same(plans.cross_category_rules(spark, sf001), duck(plans.CROSS_CATEGORY_RULES_SQL, sf001))


def _brute_force_rules(baskets, min_support, min_confidence, min_lift):
    """Rules a->b over all shop pairs by direct counting, floors as in the segment definition."""
    n = len(baskets)
    shops = sorted({s for b in baskets for s in b})
    count = {s: sum(s in b for b in baskets) for s in shops}
    frequent = [s for s in shops if count[s] / n >= min_support]
    rules = {}
    for i, a in enumerate(frequent):
        for b in frequent[i + 1:]:
            both = sum(a in x and b in x for x in baskets)
            if both == 0 or both / n < min_support:
                continue
            lift = both * n / (count[a] * count[b])
            for f, t in ((a, b), (b, a)):
                conf = both / count[f]
                if conf >= min_confidence and lift >= min_lift:
                    rules[(f, t)] = (both / n, conf, lift)
    return rules


def test_rules_and_scores_match_brute_force(spark):
    import random

    rng = random.Random(7)
    baskets = [sorted(set(rng.sample(range(0, 9), rng.randint(1, 5)))) for _ in range(60)]
    baskets += [[3], [3], [0, 3, 5]]  # a lone-shop basket repeated, and shop 0 that the scores drop
    df = spark.createDataFrame([(2, 0, g, b) for g, b in enumerate(baskets)],
                               "mid bigint, segment int, gid bigint, shops array<bigint>")
    seg = affinity.Segment(0, None, 0.05, 0.2, 0.5)
    want = _brute_force_rules(baskets, 0.05, 0.2, 0.5)
    got = {(r.from_sid, r.to_sid): (r.support, r.confidence, r.lift)
           for r in affinity.association_rules(df, (seg,)).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert all(abs(x - y) < 1e-12 for x, y in zip(got[k], v))

    top = 5
    scored = []
    for (a, b), (_, conf, _) in want.items():
        if 0 in (a, b) or (b, a) not in want:
            continue
        rev = want[(b, a)][1]
        scored.append(((conf + rev) / 2, f"{min(a, b)} {max(a, b)}", a, b, conf / rev))
    # Kulczynski descending, then pair text descending, then source shop ascending.
    scored.sort(key=lambda r: (-r[0], tuple(-ord(c) for c in r[1]), r[2]))
    ranked = affinity.rule_kulc_ir(affinity.association_rules(df, (seg,)), top=top).collect()
    assert [(r.rank, r.from_sid, r.to_sid) for r in sorted(ranked, key=lambda r: r.rank)] == [
        (i + 1, a, b) for i, (_, _, a, b, _) in enumerate(scored[:top])]
    by_key = {(r.from_sid, r.to_sid): r for r in ranked}
    for kulc, _, a, b, ir in scored[:top]:
        assert abs(by_key[(a, b)].kulc - kulc) < 1e-12 and abs(by_key[(a, b)].ir - ir) < 1e-12


def test_baskets_count_an_order_by_its_newest_version_only(spark):
    # Made-up versions of orders: order, customer, business type, minute of the change (NULL is the oldest).
    versions = [(1, 7, 9, 1), (1, 7, 2, 2), (2, 7, 2, 1), (2, 7, 9, 2), (3, None, 2, 1), (4, 8, None, 1), (5, 8, 2, None), (5, None, 2, 3),
                (6, 8, 2, None), (6, 8, 2, None), (7, None, 2, None), (7, 9, 1, 5)]
    day = dt.datetime(2024, 5, 1)
    rows = [(o, 2, 10 + o, g, day.date(), b, 1, None if m is None else day + dt.timedelta(minutes=m)) for o, g, b, m in versions]
    feed = spark.createDataFrame(rows, "order_no long, mid long, sid long, gid long, trade_date date, biz_type int, prm_category_1 long, mtime timestamp_ntz")
    orders = affinity.basket_orders(feed, "2025-01-01")
    assert sorted((r.order_no, r.gid, r.biz_type) for r in orders.collect()) == [(1, 7, 2), (6, 8, 2), (7, 9, 1)]
    assert "max_by(biz_type" not in affinity.customer_baskets(orders)._jdf.queryExecution().executedPlan().toString()
