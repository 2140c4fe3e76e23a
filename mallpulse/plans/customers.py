"""Nightly customer jobs: recency, frequency and spend scores, retention, and shop recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mallpulse.operators import affinity, customers
from mallpulse.plans.affinity import BASKETS_SQL
from mallpulse.plans.sales import CURRENT_ORDERS_SQL
from mallpulse.plans.storage import store_snapshot
from mallpulse.session import run_folder
from mallpulse.sources.tables import Tables

AS_OF = "2025-01-01"

CUSTOMER_RFM_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
c AS (SELECT mid, gid, (DATE '{AS_OF}' - max(trade_date))::INT AS recency_days, count(DISTINCT trade_date) AS frequency,
      sum(coalesce(pay_amount, 0))::DECIMAL(22,2) AS monetary FROM current_orders
      WHERE status = 2 AND gid IS NOT NULL AND trade_date >= DATE '{AS_OF}' - INTERVAL 12 MONTH
      AND trade_date < DATE '{AS_OF}' GROUP BY ALL)
SELECT *,
  (1 + 5 * (rank() OVER (PARTITION BY mid ORDER BY recency_days DESC) - 1) // count(*) OVER (PARTITION BY mid))::INT AS r_score,
  (1 + 5 * (rank() OVER (PARTITION BY mid ORDER BY frequency) - 1) // count(*) OVER (PARTITION BY mid))::INT AS f_score,
  (1 + 5 * (rank() OVER (PARTITION BY mid ORDER BY monetary) - 1) // count(*) OVER (PARTITION BY mid))::INT AS m_score
FROM c"""

CUSTOMER_RETENTION_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
m AS (SELECT DISTINCT mid, gid, date_trunc('month', trade_date)::DATE AS month FROM current_orders
      WHERE status = 2 AND gid IS NOT NULL AND trade_date < DATE '{AS_OF}'),
c AS (SELECT mid, gid, min(month) AS cohort_month FROM m GROUP BY ALL),
size AS (SELECT mid, cohort_month, count(*) AS customers FROM c GROUP BY ALL),
grid AS (SELECT size.*, unnest(range(date_diff('month', cohort_month, DATE '{AS_OF}')))::INT AS month_no FROM size),
back AS (SELECT mid, cohort_month, date_diff('month', cohort_month, month)::INT AS month_no, count(*) AS retained
         FROM m JOIN c USING (mid, gid) GROUP BY ALL)
SELECT mid, cohort_month, month_no, customers, coalesce(retained, 0) AS retained,
       ((2000 * coalesce(retained, 0) + customers) // (2 * customers) / 10)::DECIMAL(10,1) AS retention_rate
FROM grid LEFT JOIN back USING (mid, cohort_month, month_no)"""

SHOP_RECOMMENDATION_SQL = f"""
WITH {BASKETS_SQL},
visited AS (SELECT mid, gid, unnest(shops) AS sid FROM baskets WHERE segment = 0),
found AS (SELECT v.mid, v.gid, k.to_sid AS sid, max(k.confidence) AS confidence
          FROM visited v JOIN kept k ON k.mid = v.mid AND k.from_sid = v.sid
          WHERE k.from_sid <> 0 AND k.to_sid <> 0 GROUP BY ALL)
SELECT mid, gid, (row_number() OVER (PARTITION BY mid, gid ORDER BY confidence DESC, sid))::INT AS rank, sid, confidence
FROM found ANTI JOIN visited USING (mid, gid, sid) QUALIFY rank <= 5"""


def customer_rfm(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    return customers.customer_rfm(Tables(spark, base_dir).shop_orders, as_of)


def customer_retention(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    return customers.customer_retention(Tables(spark, base_dir).shop_orders, as_of)


def customer_rfm_job(spark: SparkSession, base_dir: str, target: str | None = None, as_of: str = AS_OF) -> DataFrame:
    """Score every customer of a mall over the last 12 months and store the day's snapshot in ``target``.

    A rerun replaces that day's snapshot only. Returns the stored snapshot.
    """
    target = target or run_folder(spark, "customer_rfm")
    return store_snapshot(spark, customer_rfm(spark, base_dir, as_of), target, as_of)


def customer_retention_job(spark: SparkSession, base_dir: str, target: str | None = None, as_of: str = AS_OF) -> DataFrame:
    """Store the monthly retention of every cohort of customers, as known on ``as_of``."""
    target = target or run_folder(spark, "customer_retention")
    return store_snapshot(spark, customer_retention(spark, base_dir, as_of), target, as_of)


def shop_recommendation_job(spark: SparkSession, base_dir: str, target: str | None = None, as_of: str = AS_OF,
                            segments=affinity.DEFAULT_SEGMENTS) -> DataFrame:
    """Store up to five shops for each customer that the affinity rules suggest and the customer hasn't visited.

    Baskets span the whole mall, that is the segment without categories; the rules are those of all ``segments``.
    """
    target = target or run_folder(spark, "shop_recommendation")
    baskets = affinity.customer_baskets(affinity.basket_orders(Tables(spark, base_dir).shop_orders, as_of), segments).checkpoint()
    whole = next(s.segment for s in segments if s.categories is None)
    rules = affinity.association_rules(baskets, segments).persist()
    try:
        rules.count()  # Spark knows the size of stored rules, and while they are small it sends them to the baskets instead of shuffling both.
        found = customers.recommend_shops(baskets.where(baskets.segment == whole), rules)
        return store_snapshot(spark, found, target, as_of)
    finally:
        rules.unpersist()
