"""Shop-affinity queries and the daily affinity snapshot job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.operators import affinity
from mallpulse.plans.sales import CURRENT_ORDERS_SQL
from mallpulse.plans.storage import replace_slices
from mallpulse.session import run_folder
from mallpulse.sources.tables import Tables

AS_OF = "2025-01-01"

def _baskets_sql(segments) -> str:
    """Reference SQL for the basket-to-rule chain over the given segments."""
    parts, floors = [], []
    for sg in segments:
        where = "" if sg.categories is None else f" WHERE prm_category_1 IN ({', '.join(map(str, sg.categories))})"
        parts.append(f"SELECT mid, {sg.segment} AS segment, gid, sid FROM o{where}")
        floors.append(f"WHEN {sg.segment} THEN {sg.min_support}")
    return f"""
{CURRENT_ORDERS_SQL},
o AS (SELECT * FROM current_orders WHERE trade_date >= DATE '{AS_OF}' - INTERVAL 12 MONTH
      AND trade_date < DATE '{AS_OF}' AND biz_type <> 9 AND gid IS NOT NULL),
seg AS ({" UNION ALL ".join(parts)}),
baskets AS (SELECT mid, segment, gid, list_sort(list(DISTINCT sid)) AS shops FROM seg GROUP BY ALL),
n AS (SELECT mid, segment, count(*) AS n_baskets,
      CASE segment {" ".join(floors)} END AS min_support FROM baskets GROUP BY ALL),
items AS (SELECT b.mid, b.segment, unnest(b.shops) AS sid FROM baskets b),
ic AS (SELECT mid, segment, sid, count(*) AS n_item FROM items GROUP BY ALL),
pc AS (SELECT x.mid, x.segment, x.sid AS a, y.sid AS b, count(*) AS n_set FROM
       (SELECT mid, segment, gid, unnest(shops) AS sid FROM baskets) x JOIN
       (SELECT mid, segment, gid, unnest(shops) AS sid FROM baskets) y
       ON x.mid = y.mid AND x.segment = y.segment AND x.gid = y.gid AND x.sid < y.sid GROUP BY ALL),
pairs AS (SELECT pc.*, n.n_baskets, pc.n_set / n.n_baskets AS support FROM pc JOIN n USING (mid, segment)
          WHERE pc.n_set / n.n_baskets >= n.min_support),
rules AS (
  SELECT p.mid, p.segment, p.a AS from_sid, p.b AS to_sid, p.support, p.n_set / ia.n_item AS confidence,
         p.n_set * p.n_baskets / (ia.n_item * ib.n_item) AS lift
  FROM pairs p JOIN ic ia ON ia.mid = p.mid AND ia.segment = p.segment AND ia.sid = p.a
  JOIN ic ib ON ib.mid = p.mid AND ib.segment = p.segment AND ib.sid = p.b
  UNION ALL
  SELECT p.mid, p.segment, p.b, p.a, p.support, p.n_set / ib.n_item, p.n_set * p.n_baskets / (ia.n_item * ib.n_item)
  FROM pairs p JOIN ic ia ON ia.mid = p.mid AND ia.segment = p.segment AND ia.sid = p.a
  JOIN ic ib ON ib.mid = p.mid AND ib.segment = p.segment AND ib.sid = p.b),
kept AS (SELECT * FROM rules WHERE confidence >= 0.005 AND lift >= 0.01),
kr AS (
  SELECT k.mid, k.segment, least(k.from_sid, k.to_sid)::VARCHAR || ' ' || greatest(k.from_sid, k.to_sid)::VARCHAR
         AS rule_set, k.from_sid, k.to_sid, k.support, k.confidence, k.lift,
         (k.confidence + r.confidence) / 2 AS kulc, k.confidence / r.confidence AS ir
  FROM kept k JOIN kept r ON r.mid = k.mid AND r.segment = k.segment AND r.from_sid = k.to_sid
   AND r.to_sid = k.from_sid WHERE k.from_sid <> 0 AND k.to_sid <> 0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY mid, segment ORDER BY kulc DESC, rule_set DESC,
           from_sid ASC)::INT AS rank FROM kr)
"""


BASKETS_SQL = _baskets_sql(affinity.DEFAULT_SEGMENTS)

CUSTOMER_BASKETS_SQL = f"WITH {BASKETS_SQL} SELECT mid, segment, gid, shops, len(shops)::INT AS n_shops FROM baskets"

FREQUENT_SHOP_SETS_SQL = f"""WITH {BASKETS_SQL}
SELECT ic.mid, ic.segment, [ic.sid] AS items, ic.n_item AS n_set, n.n_baskets, ic.n_item / n.n_baskets AS support
FROM ic JOIN n USING (mid, segment) WHERE ic.n_item / n.n_baskets >= n.min_support
UNION ALL SELECT mid, segment, [a, b], n_set, n_baskets, support FROM pairs"""

ASSOCIATION_RULES_SQL = f"WITH {BASKETS_SQL} SELECT * FROM kept"

RULE_KULC_IR_SQL = f"WITH {BASKETS_SQL} SELECT * FROM ranked WHERE rank <= 200"
CROSS_CATEGORY_RULES_SQL = (f"WITH {_baskets_sql(affinity.category_pair_segments())} "
                            "SELECT * FROM ranked WHERE rank <= 200")
_WIDTHS = ", ".join(str(w) for w in affinity.DECILE_WIDTHS)
AFFINITY_EDGES_SQL = f"""WITH {BASKETS_SQL},
top AS (SELECT * FROM ranked WHERE rank <= 200),
one AS (SELECT * EXCLUDE (k) FROM (SELECT *, row_number() OVER (PARTITION BY mid, segment, rule_set
        ORDER BY ir DESC, from_sid ASC) AS k FROM top) WHERE k = 1),
e AS (SELECT * EXCLUDE (r) FROM (SELECT *, row_number() OVER (PARTITION BY mid, segment
      ORDER BY ir DESC, from_sid ASC, to_sid ASC) AS r FROM one) WHERE r <= 30),
g AS (SELECT mid, segment, count(*) AS n, quantile_cont(ir, [0,0.1,0.2,0.3,0.4,0.5,0.6,0.7,0.8,0.9,1.0]) AS edges
      FROM e GROUP BY ALL)
SELECT e.mid, e.segment, e.from_sid, e.to_sid, a.sname AS from_name, b.sname AS to_name, e.ir,
       [{_WIDTHS}][1 + len(list_filter(g.edges[2:10], lambda v: v < e.ir))] AS width
FROM e JOIN g USING (mid, segment) LEFT JOIN shops a ON a.sid = e.from_sid LEFT JOIN shops b ON b.sid = e.to_sid
WHERE g.n >= 10 AND len(list_distinct(g.edges)) = 11"""


def _baskets(spark: SparkSession, base_dir: str, as_of: str, segments, excluded_shops=()) -> DataFrame:
    return affinity.customer_baskets(affinity.basket_orders(Tables(spark, base_dir).shop_orders, as_of), segments,
                                     excluded_shops)


def _stored_baskets(spark: SparkSession, base_dir: str, as_of: str, segments) -> DataFrame:
    """Baskets checkpointed once for the mining steps.

    Basket totals, single-shop counts and pair counts each need different
    basket columns, so without a stored copy column pruning would make Spark
    read and reduce the order feed once per consumer. Baskets are one row per
    customer and segment, far smaller than the feed.
    """
    return _baskets(spark, base_dir, as_of, segments).checkpoint()


def customer_baskets(spark: SparkSession, base_dir: str, as_of: str = AS_OF,
                     segments=affinity.DEFAULT_SEGMENTS, excluded_shops=()) -> DataFrame:
    return _baskets(spark, base_dir, as_of, segments, excluded_shops)


def frequent_shop_sets(spark: SparkSession, base_dir: str, as_of: str = AS_OF,
                       segments=affinity.DEFAULT_SEGMENTS) -> DataFrame:
    return affinity.frequent_shop_sets(_stored_baskets(spark, base_dir, as_of, segments), segments)


def association_rules(spark: SparkSession, base_dir: str, as_of: str = AS_OF,
                      segments=affinity.DEFAULT_SEGMENTS) -> DataFrame:
    return affinity.association_rules(_stored_baskets(spark, base_dir, as_of, segments), segments)


def rule_kulc_ir(spark: SparkSession, base_dir: str, as_of: str = AS_OF,
                 segments=affinity.DEFAULT_SEGMENTS) -> DataFrame:
    return affinity.rule_kulc_ir(association_rules(spark, base_dir, as_of, segments))


def affinity_edges(spark: SparkSession, base_dir: str, as_of: str = AS_OF,
                   segments=affinity.DEFAULT_SEGMENTS) -> DataFrame:
    top = rule_kulc_ir(spark, base_dir, as_of, segments)
    return affinity.affinity_edges(top, Tables(spark, base_dir).shops)


def cross_category_rules(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Top rule pairs where each segment is two level-1 categories taken together."""
    return rule_kulc_ir(spark, base_dir, as_of, affinity.category_pair_segments())


def shop_affinity_job(spark: SparkSession, base_dir: str, target: str | None = None,
                      as_of: str = AS_OF, segments=affinity.DEFAULT_SEGMENTS) -> DataFrame:
    """Mine rules, keep the top rule rows and the weighted edges, store both as a daily snapshot.

    ``target`` gets two tables, ``rules`` and ``edges``, partitioned by
    ``snapshot_date``; a rerun on the same day replaces that day only. The
    rules are checkpointed so that the edges reuse them instead of mining
    the baskets twice. Returns the stored rules of this snapshot.
    """
    target = target or run_folder(spark, "shop_affinity")
    snapshot = F.lit(as_of).cast("date").alias("snapshot_date")
    top = rule_kulc_ir(spark, base_dir, as_of, segments).checkpoint()
    edges = affinity.affinity_edges(top, Tables(spark, base_dir).shops)
    replace_slices(spark, top.select("*", snapshot), f"{target}/rules", ["snapshot_date"])
    replace_slices(spark, edges.select("*", snapshot), f"{target}/edges", ["snapshot_date"])
    stored = spark.read.parquet(f"{target}/rules")
    return stored.where(F.col("snapshot_date") == F.lit(as_of).cast("date"))
