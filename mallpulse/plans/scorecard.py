"""Scorecard inputs and the nightly scorecard job, read from a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.functions import binning
from mallpulse.operators import sales, scorecard
from mallpulse.operators.orders import as_dealt, current_orders, current_orders_flagged
from mallpulse.plans.sales import CURRENT_ORDERS_SQL
from mallpulse.plans.storage import path_exists, staged_overwrite
from mallpulse.session import run_folder
from mallpulse.sources.tables import Tables

AS_OF = "2025-01-01"

SHOP_CONTRACT_PROFILE_SQL = f"""
WITH c AS (
  SELECT *, (SELECT sum(f.paid_acc) FROM (SELECT unnest(fees) AS f)
             WHERE f.fee_type IN (10001, 10018) AND f.status IN (0, 4, 5)) AS rent
  FROM shop_contracts
  WHERE status = 23 AND NOT (contract_kind = 2 AND contract_no LIKE '%modify%')),
cmp AS (SELECT contract_no, count(*) AS complaint FROM shop_feedback
        WHERE kind = 'complaint' AND contract_no IS NOT NULL GROUP BY 1),
rat AS (SELECT sid, round(avg(comment_score::DECIMAL(10,0)), 2)::DECIMAL(10,2) AS comment_score
        FROM shop_feedback WHERE kind = 'rating' GROUP BY 1)
SELECT DISTINCT s.sid, s.mid, s.prm_category_1, s.prm_category_2, c.contract_no, c.brand_name, c.area,
       c.rent::DECIMAL(22,2) AS rent, c.beg_date, c.end_date, cmp.complaint, rat.comment_score,
       (DATE '{AS_OF}' - c.beg_date) + 1 AS online_days, (c.end_date - c.beg_date) + 1 AS contract_days
FROM shops s JOIN c ON c.ext_id = s.ext_id
LEFT JOIN cmp ON cmp.contract_no = c.contract_no LEFT JOIN rat ON rat.sid = s.sid
"""

VISITS_SQL = f"""
{CURRENT_ORDERS_SQL},
visits AS (SELECT mid, sid, gid, trade_date AS stat_date, coalesce(sum(pay_amount), 0) AS pay_amount_total
           FROM current_orders WHERE gid IS NOT NULL GROUP BY ALL)
"""

SHOP_NEW_CUSTOMERS_SQL = f"""
WITH {VISITS_SQL},
f AS (SELECT mid, sid, gid, arg_min(pay_amount_total, stat_date) AS first_pay FROM visits GROUP BY ALL)
SELECT mid, sid, count(gid) AS new_people, sum(first_pay)::DECIMAL(32,2) AS new_pay_amount FROM f GROUP BY ALL
"""

LATEST_MEMBER_SQL = """
m AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY mid, gid
      ORDER BY ctime DESC, member_id DESC) AS rn FROM members) WHERE rn = 1)
"""

SHOP_TIER_SPEND_SQL = f"""
WITH {VISITS_SQL}, {LATEST_MEMBER_SQL},
t AS (SELECT v.*, coalesce(m.grade_code, 1) AS tier FROM visits v LEFT JOIN m USING (mid, gid))
SELECT mid, sid,
  coalesce(sum(pay_amount_total) FILTER (WHERE tier = 1), 0)::DECIMAL(32,2) AS vip1,
  coalesce(sum(pay_amount_total) FILTER (WHERE tier = 2), 0)::DECIMAL(32,2) AS vip2,
  coalesce(sum(pay_amount_total) FILTER (WHERE tier = 3), 0)::DECIMAL(32,2) AS vip3
FROM t GROUP BY ALL
"""

PEER_CATEGORIES_SQL = """
SELECT mid, category_level, prm_category_id, count(*) AS shop_count FROM (
  SELECT mid, 1 AS category_level, prm_category_1 AS prm_category_id FROM shops
  UNION ALL SELECT mid, 2, prm_category_2 FROM shops) WHERE prm_category_id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

EQUAL_WIDTH_SCORE_SQL = """
WITH s AS (SELECT sid, mid, area, area::DOUBLE AS x, min(area::DOUBLE) OVER (PARTITION BY mid) AS lo,
                  max(area::DOUBLE) OVER (PARTITION BY mid) AS hi FROM shops),
b AS (SELECT *, CASE WHEN x IS NULL THEN NULL WHEN lo = hi THEN (CASE WHEN x = 0 THEN 1 ELSE 5 END)
      ELSE 1 + (SELECT count(*) FROM range(1, 5) r(i) WHERE lo + i * ((hi - lo) / 5.0) <= x) END AS score_asc FROM s)
SELECT sid, mid, area, score_asc::INT AS score_asc, (6 - score_asc)::INT AS score_desc FROM b
"""

QUANTILE_SCORE_SQL = """
WITH e AS (SELECT mid, quantile_cont(area::DOUBLE, [0,0.1,0.2,0.3,0.4,0.5,0.6,0.7,0.8,0.9,1.0]) AS edges
           FROM shops WHERE area IS NOT NULL GROUP BY mid)
SELECT s.sid, s.mid, s.area,
  CASE WHEN s.area IS NULL OR len(list_distinct(e.edges)) < 11 THEN NULL
       ELSE 1 + len(list_filter(e.edges[2:10], lambda v: v < s.area::DOUBLE)) END::INT AS score
FROM shops s LEFT JOIN e USING (mid)
"""


def _ratio_sql(num: str, *dens: str, digits: int | None = 2) -> str:
    bad = " OR ".join([f"{num} IS NULL"] + [f"{d} IS NULL OR {d}::DOUBLE = 0" for d in dens])
    value = f"{num}::DOUBLE" + "".join(f" / {d}::DOUBLE" for d in dens)
    value = f"round({value}, {digits})" if digits is not None else value
    return f"CASE WHEN {bad} THEN 0.0 ELSE {value} END"


SHOP_VALUE_METRICS_SQL = f"""
WITH {VISITS_SQL}, {LATEST_MEMBER_SQL},
refunded AS (SELECT DISTINCT mid, order_no FROM payments WHERE kind = 'refund'),
o AS (SELECT c.*, r.order_no IS NOT NULL AS is_refund FROM current_orders c
      LEFT JOIN refunded r ON r.mid = c.mid AND r.order_no = c.order_no),
cat AS (SELECT trade_date, mid, sid, coalesce(prm_category_1, 0) AS c1, coalesce(prm_category_2, 0) AS c2,
        coalesce(sum(origin_amount), 0) AS sales_amount, count(*) AS order_num, count(DISTINCT gid) AS pay_person
        FROM o GROUP BY ALL),
ref AS (SELECT trade_date, mid, sid, count(*) FILTER (WHERE is_refund) AS refund_order FROM o GROUP BY ALL),
daily AS (SELECT cat.*, ref.refund_order FROM cat JOIN ref USING (trade_date, mid, sid)),
dt AS (SELECT mid, sid, sum(sales_amount) AS s_sales, sum(pay_person) AS s_payers, sum(refund_order) AS s_refunds,
       sum(order_num) AS s_orders, count(*) AS n_days FROM daily GROUP BY ALL),
vc AS (SELECT mid, sid, count(*) AS n_visits FROM visits GROUP BY ALL),
f AS (SELECT mid, sid, gid, arg_min(pay_amount_total, stat_date) AS first_pay FROM visits GROUP BY ALL),
nc AS (SELECT mid, sid, count(*) AS new_people, sum(first_pay) AS new_pay_amount FROM f GROUP BY ALL),
tv AS (SELECT v.*, coalesce(m.grade_code, 1) AS tier FROM visits v LEFT JOIN m USING (mid, gid)),
ts AS (SELECT mid, sid, coalesce(sum(pay_amount_total) FILTER (WHERE tier = 1), 0) AS vip1,
       coalesce(sum(pay_amount_total) FILTER (WHERE tier = 2), 0) AS vip2,
       coalesce(sum(pay_amount_total) FILTER (WHERE tier = 3), 0) AS vip3 FROM tv GROUP BY ALL),
p AS ({SHOP_CONTRACT_PROFILE_SQL}),
b AS (SELECT p.*, dt.*, vc.n_visits, nc.new_people, nc.new_pay_amount, ts.vip1, ts.vip2, ts.vip3
      FROM p JOIN shops s ON s.sid = p.sid AND s.is_online
      LEFT JOIN dt ON dt.mid = p.mid AND dt.sid = p.sid LEFT JOIN vc ON vc.mid = p.mid AND vc.sid = p.sid
      LEFT JOIN nc ON nc.mid = p.mid AND nc.sid = p.sid LEFT JOIN ts ON ts.mid = p.mid AND ts.sid = p.sid
      WHERE p.area IS NOT NULL)
SELECT mid, sid, prm_category_1, prm_category_2, contract_no,
  {_ratio_sql("s_sales", "online_days")} AS sales,
  {_ratio_sql("s_sales", "s_payers")} AS spend_per_payer,
  {_ratio_sql("s_sales", "area", "contract_days")} AS sales_efficiency,
  {_ratio_sql("rent * n_days", "area", "contract_days")} AS rent_efficiency,
  {_ratio_sql("s_refunds", "s_orders", digits=None)} AS refund,
  {_ratio_sql("n_visits", "online_days")} AS pay_person,
  {_ratio_sql("new_people", "online_days")} AS new_person,
  {_ratio_sql("new_pay_amount", "online_days")} AS new_person_pay,
  coalesce(complaint::DOUBLE, 0.0) AS complaint, coalesce(comment_score::DOUBLE, 5.0) AS comment,
  {_ratio_sql("vip1", "online_days")} AS vip1, {_ratio_sql("vip2", "online_days")} AS vip2,
  {_ratio_sql("vip3", "online_days")} AS vip3
FROM b
"""


def _bin_sql(name: str, k: int, higher: bool) -> str:
    w = "OVER (PARTITION BY mid, category_level, prm_category_id)"
    lo, hi, x = f"min({name}) {w}", f"max({name}) {w}", name
    edges = " + ".join(f"(CASE WHEN {lo} + {i}.0 * (({hi} - {lo}) / {k}.0) <= {x} THEN 1 ELSE 0 END)"
                       for i in range(1, k)) or "0"
    asc = (f"CASE WHEN {x} IS NULL THEN NULL WHEN {lo} = {hi} THEN (CASE WHEN {x} = 0 THEN 1 ELSE {k} END) "
           f"ELSE 1 + {edges} END")
    return f"({asc})::INT" if higher else f"({k + 1} - ({asc}))::INT"


SHOP_SCORECARD_SQL = f"""
WITH metrics AS ({SHOP_VALUE_METRICS_SQL}),
peers AS ({PEER_CATEGORIES_SQL}),
lv AS (SELECT m.*, 1 AS category_level, prm_category_1 AS prm_category_id FROM metrics m
       UNION ALL SELECT m.*, 2, prm_category_2 FROM metrics m),
p AS (SELECT * FROM lv WHERE (mid, category_level, prm_category_id) IN
      (SELECT (mid, category_level, prm_category_id) FROM peers)),
s AS (SELECT *, {", ".join(f"{_bin_sql(n, k, h)} AS {n}_score" for n, k, h in scorecard.SCORED_METRICS)} FROM p)
SELECT *, ({" + ".join(f"{n}_score" for n, _, _ in scorecard.SCORED_METRICS)}) AS composite_score FROM s
"""


def shop_contract_profile(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, base_dir)
    return scorecard.shop_contract_profile(t.shops, t.shop_contracts, t.shop_feedback, as_of)


def shop_new_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return scorecard.shop_new_customers(scorecard.visits(Tables(spark, base_dir).shop_orders))


def shop_tier_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return scorecard.shop_tier_spend(scorecard.visits(t.shop_orders), t.members)


def shop_value_metrics(spark: SparkSession, base_dir: str, as_of: str = AS_OF, excluded_shops=()) -> DataFrame:
    """Metrics from one reduction of the order feed, shared by the daily table and the visits.

    The reduction is checkpointed: its two consumers (daily figures and
    visits) need different columns, so without it column pruning would make
    Spark reduce (and shuffle) the feed twice. The visit figures come from
    one pass over the visits (``visit_summary``).
    """
    t = Tables(spark, base_dir)
    cur = current_orders_flagged(as_dealt(t.shop_orders).select(*sales.DAILY_COLUMNS, "pay_amount"), t.payments).checkpoint()
    visit_rows = scorecard.visits_from_current(cur)
    daily = sales.daily_stats_from_flagged(cur, t.shops)
    return scorecard.shop_value_metrics(
        scorecard.shop_contract_profile(t.shops, t.shop_contracts, t.shop_feedback, as_of),
        t.shops, daily, scorecard.visit_summary(visit_rows, t.members), excluded_shops=excluded_shops,
    )


def peer_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return scorecard.peer_categories(Tables(spark, base_dir).shops)


def equal_width_score(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    shops = Tables(spark, base_dir).shops.select("sid", "mid", "area")
    x = F.col("area").cast("double")
    return shops.select(
        "sid", "mid", "area",
        binning.equal_width_score(x, ["mid"], k, True).cast("int").alias("score_asc"),
        binning.equal_width_score(x, ["mid"], k, False).cast("int").alias("score_desc"),
    )


def quantile_score(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    shops = Tables(spark, base_dir).shops.select("sid", "mid", "area")
    return binning.quantile_score(shops, "area", ["mid"], k).select(
        "sid", "mid", "area", F.col("score").cast("int").alias("score"))


def approx_quantile_score(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    cur = current_orders(Tables(spark, base_dir).shop_orders.select("order_no", "sid", "origin_amount", "mtime"))
    # The scorer reads its input twice (sketch and scoring); the checkpoint keeps that to one reduction of the feed.
    stored = cur.select("order_no", "sid", "origin_amount").checkpoint()
    scored = binning.approx_quantile_score(stored, "origin_amount", ["sid"], k)
    return scored.select("order_no", "sid", "origin_amount", F.col("score").cast("int").alias("score"))


def shop_scorecard(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, base_dir)
    return scorecard.shop_scorecard(shop_value_metrics(spark, base_dir, as_of), scorecard.peer_categories(t.shops))


def replace_matching(spark: SparkSession, new_rows: DataFrame, target: str, match: DataFrame,
                     keys: list[str]) -> None:
    """Replace the stored rows whose ``keys`` appear in ``match`` by ``new_rows``.

    Stored rows of keys absent from ``match`` are kept as they are. The new
    version is staged before it replaces ``target``.
    """
    if path_exists(spark, target):
        stored = spark.read.schema(new_rows.schema).parquet(target)
        kept = stored.join(match.select(*keys).distinct(), keys, "left_anti")
        merged = new_rows.unionByName(kept.select(*new_rows.columns))
    else:
        merged = new_rows
    staged_overwrite(spark, merged, target)


def shop_scorecard_job(spark: SparkSession, base_dir: str, target: str | None = None,
                       as_of: str = AS_OF) -> DataFrame:
    """Score online shops and replace their stored scores; offline shops keep their last scores."""
    target = target or run_folder(spark, "shop_scores")
    t = Tables(spark, base_dir)
    scores = shop_scorecard(spark, base_dir, as_of).withColumn("score_date", F.lit(as_of).cast("date"))
    online = t.shops.where(F.col("is_online")).select("sid")
    replace_matching(spark, scores, target, online, ["sid"])
    return spark.read.schema(scores.schema).parquet(target)
