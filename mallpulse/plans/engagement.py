"""Jobs for the agents who write to customers: what outreach brings in, and tags for their contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mallpulse.operators import engagement
from mallpulse.plans.sales import CURRENT_ORDERS_SQL
from mallpulse.plans.storage import store_snapshot
from mallpulse.session import run_folder
from mallpulse.sources.tables import Tables

AS_OF = "2025-01-01"

OUTREACH_EFFECT_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
f AS (SELECT * FROM invite_log WHERE status = 1 QUALIFY row_number() OVER (PARTITION BY mid, gid ORDER BY ctime, log_id) = 1),
c AS (SELECT f.mid, f.aid, f.gid,
        count(*) FILTER (WHERE o.ctime < f.ctime) AS n_before, count(*) FILTER (WHERE o.ctime >= f.ctime) AS n_after,
        coalesce(sum(o.pay_amount) FILTER (WHERE o.ctime < f.ctime), 0) AS before,
        coalesce(sum(o.pay_amount) FILTER (WHERE o.ctime >= f.ctime), 0) AS after
      FROM f LEFT JOIN current_orders o ON o.mid = f.mid AND o.gid = f.gid AND o.status = 2 AND o.order_no <> f.order_no
        AND o.ctime >= f.ctime - INTERVAL 30 DAY AND o.ctime < f.ctime + INTERVAL 30 DAY
      WHERE f.ctime <= TIMESTAMP '{AS_OF}' - INTERVAL 30 DAY GROUP BY ALL)
SELECT mid, aid, count(*) AS customers, count(*) FILTER (WHERE n_before > 0) AS buyers_before,
       count(*) FILTER (WHERE n_after > 0) AS buyers_after, sum(before)::DECIMAL(22,2) AS spend_before,
       sum(after)::DECIMAL(22,2) AS spend_after
FROM c GROUP BY ALL"""

CONTACT_TAGS_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
p AS (SELECT mid, unionid, count(DISTINCT userid) AS agents FROM contacts WHERE unionid IS NOT NULL GROUP BY ALL),
b AS (SELECT m.mid, m.union_id AS unionid, o.trade_date, o.prm_category_2 AS category, coalesce(o.pay_amount, 0) AS amount
      FROM (SELECT DISTINCT mid, union_id, gid FROM members) m JOIN current_orders o ON o.mid = m.mid AND o.gid = m.gid
      WHERE o.status = 2 AND o.trade_date >= DATE '{AS_OF}' - INTERVAL 12 MONTH AND o.trade_date < DATE '{AS_OF}'),
t AS (SELECT mid, unionid, count(DISTINCT trade_date) AS visits, sum(amount) AS spend, max(trade_date) AS last_visit FROM b GROUP BY ALL),
k AS (SELECT mid, unionid, category FROM b WHERE category IS NOT NULL GROUP BY mid, unionid, category
      QUALIFY row_number() OVER (PARTITION BY mid, unionid ORDER BY sum(amount) DESC, category) = 1)
SELECT mid, unionid, agents, coalesce(visits, 0) AS visits, coalesce(spend, 0)::DECIMAL(22,2) AS spend, last_visit,
       category AS favourite_category
FROM p LEFT JOIN t USING (mid, unionid) LEFT JOIN k USING (mid, unionid)"""


def outreach_effect_job(spark: SparkSession, base_dir: str, target: str | None = None, as_of: str = AS_OF) -> DataFrame:
    """Store what customers bought before and after their first invitation, per mall and agent, as known on ``as_of``."""
    target = target or run_folder(spark, "outreach_effect")
    t = Tables(spark, base_dir)
    return store_snapshot(spark, engagement.outreach_effect(t.shop_orders, t.invite_log, as_of), target, as_of)


def contact_tagging_job(spark: SparkSession, base_dir: str, target: str | None = None, as_of: str = AS_OF) -> DataFrame:
    """Store what each messaging contact bought in the last 12 months, for the agents who serve them."""
    target = target or run_folder(spark, "contact_tags")
    t = Tables(spark, base_dir)
    return store_snapshot(spark, engagement.contact_tags(t.contacts, t.members, t.shop_orders, as_of), target, as_of)
