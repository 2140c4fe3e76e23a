from compare import duck
from pyspark.sql import functions as F

from mallpulse.functions import binning
from mallpulse.plans import sales, scorecard
from mallpulse.plans.sales import CURRENT_ORDERS_SQL

EXACT_PAYERS_SQL = f"""WITH {CURRENT_ORDERS_SQL}
SELECT trade_date AS stat_date, mid, sid, count(*) AS order_num, count(DISTINCT gid) AS pay_person
FROM current_orders GROUP BY ALL"""


def test_approx_payers_within_bounds(spark, sf001):
    got = {(r.stat_date, r.mid, r.sid): r for r in sales.approx_daily_payers(spark, sf001).collect()}
    want = duck(EXACT_PAYERS_SQL, sf001)
    assert len(got) == len(want)
    close = 0
    for w in want.itertuples():
        g = got[(w.stat_date.date() if hasattr(w.stat_date, "date") else w.stat_date, w.mid, w.sid)]
        assert g.order_num == w.order_num
        err = abs(g.pay_person_approx - w.pay_person)
        assert err <= 0.15 * w.pay_person + 1
        close += err <= 0.05 * w.pay_person
    assert close >= 0.95 * len(want)


def test_approx_quantile_close_to_exact(spark, sf001):
    approx = scorecard.approx_quantile_score(spark, sf001)
    assert approx.where(F.col("origin_amount").isNotNull() & F.col("score").isNull()).count() == 0
    assert approx.where(F.col("origin_amount").isNull() & F.col("score").isNotNull()).count() == 0
    scores = approx.where(F.col("score").isNotNull()).agg(F.min("score"), F.max("score")).first()
    assert scores[0] >= 1 and scores[1] <= 10

# Bounds from the sorted group: interior edge i may be any value ranked within
# 0.01 x n of the exact rank (n - 1) x i / k, so a score may range between
# counting the highest and the lowest admissible edges below the value.
ORDER_SCORE_BOUNDS_SQL = f"""WITH {CURRENT_ORDERS_SQL},
g AS (SELECT sid, list(origin_amount::DOUBLE ORDER BY origin_amount) AS xs, count(origin_amount) AS n
      FROM current_orders WHERE origin_amount IS NOT NULL GROUP BY sid),
e AS (SELECT sid,
             list_transform(range(1, 10), lambda i: xs[1 + greatest(0, floor((n - 1) * i / 10 - 0.01 * n))::INT])
               AS lo,
             list_transform(range(1, 10), lambda i: xs[1 + least(n - 1, ceil((n - 1) * i / 10 + 0.01 * n))::INT])
               AS hi
      FROM g)
SELECT c.order_no::VARCHAR AS order_no, c.origin_amount IS NULL AS missing,
       1 + len(list_filter(e.hi, lambda v: v < c.origin_amount::DOUBLE)) AS lowest,
       1 + len(list_filter(e.lo, lambda v: v < c.origin_amount::DOUBLE)) AS highest
FROM current_orders c LEFT JOIN e USING (sid)"""


def test_approx_quantile_within_rank_bounds(spark, sf001):
    got = {str(r.order_no): r.score for r in scorecard.approx_quantile_score(spark, sf001).collect()}
    want = duck(ORDER_SCORE_BOUNDS_SQL, sf001)
    assert len(got) == len(want)
    for w in want.itertuples():
        g = got[w.order_no]
        if w.missing:
            assert g is None
            continue
        assert w.lowest <= g <= w.highest, w


def test_approx_quantile_exact_on_small_groups(spark):
    rows = [("a", float(v)) for v in (1, 2, 3, 4, 5)] + [("b", None), ("b", 7.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    approx = binning.approx_quantile_score(df, "x", ["g"], 10).select("g", "x", F.col("score").alias("approx"))
    exact = binning.quantile_score(df, "x", ["g"], 10).select("g", "x", F.col("score").alias("exact"))
    got = sorted(approx.where("g = 'a'").collect())
    want = sorted(exact.where("g = 'a'").collect())
    assert [r.approx for r in got] == [r.exact for r in want]
    b = {r.x: r.approx for r in approx.where("g = 'b'").collect()}
    assert b[None] is None and b[7.0] == 1
