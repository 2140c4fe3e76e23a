"""Outreach queries and the job that applies a day's invitation outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.operators import outreach
from mallpulse.plans.sales import CURRENT_ORDERS_SQL
from mallpulse.plans.scorecard import LATEST_MEMBER_SQL
from mallpulse.plans.storage import append, files_per_slice, path_exists, replace_slices
from mallpulse.session import run_folder
from mallpulse.sources.tables import SCHEMAS, Tables

AS_OF = "2025-01-01"

_AGENTS = "agents AS (SELECT mobile AS aid, userid, name AS agent_name FROM staff WHERE regexp_matches(mobile, '^1[0-9]*$'))"
_FUNNEL_SELECT = """
SELECT ctime::DATE AS stat_date, mid, sid, sname, aid, agent_name, count(*) AS total,
  count(*) FILTER (WHERE status = 1) AS sent, count(*) FILTER (WHERE status IS DISTINCT FROM 1) AS failed,
  round(100.0 * count(*) FILTER (WHERE status = 1) / count(*), 1)::DECIMAL(10,1) AS sent_rate,
  count(*) FILTER (WHERE matched) AS invited,
  round(100.0 * count(*) FILTER (WHERE matched) / count(*), 1)::DECIMAL(10,1) AS invited_rate
FROM j GROUP BY ALL"""
INVITE_FUNNEL_BY_ID_SQL = f"""WITH {_AGENTS},
j AS (SELECT l.*, s.sname, a.agent_name, c.link_id IS NOT NULL AS matched
  FROM invite_log l JOIN shops s ON s.sid = l.sid JOIN members m ON m.mid = l.mid AND m.gid = l.gid
  JOIN agents a ON a.aid = l.aid
  LEFT JOIN contacts c ON c.userid = a.userid AND c.unionid = m.union_id
  WHERE l.ctime::DATE >= DATE '{AS_OF}' - 7)
{_FUNNEL_SELECT}"""
INVITE_FUNNEL_BY_NICKNAME_SQL = f"""WITH {_AGENTS},
c AS (SELECT DISTINCT userid, name FROM contacts WHERE add_way = 2 AND userid IS NOT NULL),
j AS (SELECT l.*, s.sname, a.agent_name, c.userid IS NOT NULL AS matched
  FROM invite_log l JOIN shops s ON s.sid = l.sid JOIN agents a ON a.aid = l.aid
  LEFT JOIN c ON c.userid = a.userid AND c.name = l.nickname
  WHERE l.ctime::DATE >= DATE '{AS_OF}' - 7)
{_FUNNEL_SELECT}"""
OUTREACH_ELIGIBILITY_SQL = f"""WITH {CURRENT_ORDERS_SQL}, {LATEST_MEMBER_SQL},
ag AS (SELECT DISTINCT phone AS aid, sid FROM shop_agents WHERE status = 1),
cand AS (SELECT DISTINCT o.mid, o.sid, o.gid, ag.aid FROM current_orders o JOIN ag ON ag.sid = o.sid
         WHERE o.send_status = 0 AND o.gid IS NOT NULL),
u AS (SELECT mobile AS aid, min(userid) AS userid FROM staff GROUP BY 1),
x AS (SELECT c.*, u.userid, m.union_id AS U, m.worker, m.gid IS NOT NULL AS is_member FROM cand c
      LEFT JOIN u USING (aid) LEFT JOIN m ON m.mid = c.mid AND m.gid = c.gid)
SELECT mid, sid, gid, aid, (CASE
  WHEN NOT is_member THEN 0
  WHEN EXISTS (SELECT 1 FROM contacts k WHERE k.mid = x.mid AND k.userid = x.userid AND k.unionid = x.U) THEN -2
  WHEN (SELECT count(*) FROM contacts k WHERE k.mid = x.mid AND k.userid IS NOT NULL AND k.unionid = x.U) > 10 THEN -3
  WHEN EXISTS (SELECT 1 FROM invite_log l WHERE l.status = 1 AND l.gid = x.gid AND l.aid = x.aid AND l.sid = x.sid
               AND l.ctime >= TIMESTAMP '{AS_OF}' - INTERVAL 7 DAY) THEN -4
  WHEN (SELECT count(DISTINCT l.ctime::DATE) FROM invite_log l WHERE l.status = 1 AND l.mid = x.mid AND l.gid = x.gid
        AND l.ctime >= TIMESTAMP '{AS_OF}' - INTERVAL 30 DAY) > 3 THEN -5
  WHEN (SELECT count(DISTINCT k.chat_owner) FROM contacts k WHERE k.mid = x.mid AND k.chat_id IS NOT NULL
        AND k.unionid = x.U) > 3 THEN -6
  WHEN worker = 1 AND mid > 2 THEN -7
  ELSE 0 END)::INT AS code FROM x"""
_LATEST = """SELECT aid, gid, arg_max(order_no, (ctime, order_no, coalesce(mtime, TIMESTAMP '0001-01-01'))) AS order_no,
  arg_max(mid, (ctime, order_no, coalesce(mtime, TIMESTAMP '0001-01-01'))) AS mid,
  arg_max(sid, (ctime, order_no, coalesce(mtime, TIMESTAMP '0001-01-01'))) AS sid, max(ctime) AS ctime
FROM r GROUP BY ALL"""
OUTREACH_CANDIDATES_SQL = f"""WITH ag AS (SELECT DISTINCT phone AS aid, sid FROM shop_agents WHERE status = 1),
rows AS (SELECT o.*, ag.aid FROM shop_orders o JOIN ag USING (sid)
         WHERE o.ctime::DATE = DATE '2024-12-31' AND o.gid IS NOT NULL),
r AS (SELECT * FROM rows WHERE send_status = 0 AND (aid, gid) NOT IN
      (SELECT (aid, gid) FROM rows WHERE send_status <> 0))
{_LATEST}"""
AGENT_CAPACITY_SQL = """WITH p AS (SELECT phone, count(DISTINCT sid) FILTER (WHERE status = 1) AS active_shops
                FROM shop_agents GROUP BY 1),
u AS (SELECT mobile AS phone, min(userid) AS userid FROM staff GROUP BY 1),
k AS (SELECT userid, count(*) AS n FROM contacts WHERE userid IS NOT NULL GROUP BY 1)
SELECT p.phone, u.userid, p.active_shops, (CASE WHEN u.userid IS NULL THEN 0 ELSE coalesce(k.n, 0) END)::BIGINT
       AS contact_count, (u.userid IS NOT NULL AND coalesce(k.n, 0) >= 20) AS at_cap
FROM p LEFT JOIN u USING (phone) LEFT JOIN k ON k.userid = u.userid"""
OUTREACH_OUTCOME_SQL = """WITH ag AS (SELECT DISTINCT phone AS aid, sid FROM shop_agents WHERE status = 1),
o AS (SELECT l.gid, ag.sid, arg_max(l.status, (l.ctime, l.log_id)) AS new_status FROM invite_log l
      JOIN ag ON ag.aid = l.aid WHERE l.ctime::DATE = DATE '2024-12-30' GROUP BY ALL)
SELECT s.order_no, s.mid, s.sid, s.gid, s.mtime, coalesce(o.new_status, s.send_status) AS send_status
FROM shop_orders s LEFT JOIN o ON o.gid = s.gid AND o.sid = s.sid"""


def invite_funnel_by_id(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, base_dir)
    return outreach.invite_funnel_by_id(t.invite_log, t.shops, t.members, t.staff, t.contacts, as_of)


def invite_funnel_by_nickname(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, base_dir)
    return outreach.invite_funnel_by_nickname(t.invite_log, t.shops, t.staff, t.contacts, as_of)


def outreach_eligibility(spark: SparkSession, base_dir: str, as_of: str = AS_OF,
                         limits: outreach.Limits = outreach.Limits()) -> DataFrame:
    t = Tables(spark, base_dir)
    cand = outreach.eligibility_candidates(t.shop_orders, t.shop_agents)
    return outreach.outreach_eligibility(cand, t.staff, t.members, t.contacts, t.invite_log, as_of, limits)


def outreach_candidates(spark: SparkSession, base_dir: str, as_of: str = "2024-12-31", days: int = 0) -> DataFrame:
    t = Tables(spark, base_dir)
    day = F.date_sub(F.lit(as_of).cast("date"), days)
    return outreach.outreach_candidates(t.shop_orders, t.shop_agents, day)


def agent_capacity(spark: SparkSession, base_dir: str, max_friends: int = 20) -> DataFrame:
    t = Tables(spark, base_dir)
    return outreach.agent_capacity(t.shop_agents, t.staff, t.contacts, max_friends)


def apply_day_outcomes(spark: SparkSession, queue: str, log: str, invite_log: DataFrame, shop_agents: DataFrame,
                       day) -> None:
    """Apply one day's outcomes to the order queue at ``queue`` and append them to ``log``.

    Only the queue's ``trade_date`` partitions holding an affected order are
    rewritten. The log append skips ``log_id`` values already present, so a
    rerun changes neither table.
    """
    schema = SCHEMAS["shop_orders"]
    orders = spark.read.schema(schema).parquet(queue)
    outcomes = outreach.latest_outcomes(invite_log, shop_agents, day)
    affected_days = orders.join(outcomes, ["gid", "sid"], "left_semi").select("trade_date").distinct()
    touched = orders.join(affected_days, "trade_date", "left_semi")
    sizes = touched.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("trade_date").alias("k")).first()
    replace_slices(spark, outreach.apply_outcomes(touched, outcomes), queue, ["trade_date"], reads_target=True,
                   spread=files_per_slice(sizes.n, sizes.k))
    todays = invite_log.where(F.to_date("ctime") == F.lit(day).cast("date"))
    if path_exists(spark, log):
        todays = todays.join(spark.read.schema(invite_log.schema).parquet(log).select("log_id"), "log_id", "left_anti")
    todays.write.mode("append").parquet(log)


def outreach_outcome_job(spark: SparkSession, base_dir: str, day: str = "2024-12-30",
                         folder: str | None = None) -> DataFrame:
    """Apply the day's outcomes to the order queue in ``folder`` and return the queue.

    A queue that does not exist yet is first seeded with the order feed.
    Applying the same day again changes nothing.
    """
    folder = folder or run_folder(spark, "outreach_outcomes")
    t = Tables(spark, base_dir)
    queue, log = f"{folder}/order_queue", f"{folder}/outreach_log"
    if not path_exists(spark, queue):
        append(t.shop_orders, queue, ["trade_date"])
    apply_day_outcomes(spark, queue, log, t.invite_log, t.shop_agents, day)
    stored = spark.read.schema(SCHEMAS["shop_orders"]).parquet(queue)
    return stored.select("order_no", "mid", "sid", "gid", "mtime", "send_status")
