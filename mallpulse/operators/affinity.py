"""Shop-affinity rules mined from customer baskets.

A basket is the set of distinct shops one customer bought at in one mall
over twelve months, within a segment (the whole mall, one category, or a set
of categories). From the baskets we count single shops and shop pairs,
derive directed rules with support, confidence and lift, score rule pairs by
the Kulczynski measure and the confidence ratio, and keep weighted edges.

Scale notes. Every step is keyed by ``(mid, segment)``; no Python loop runs
over malls or segments. Baskets are sets of shops, so their size is bounded
by the number of shops in a mall (a dimension), not by the customer's
activity: the placeholder customer who pays at every till still yields one
basket of at most that many shops. Pairs are formed only from shops that are
frequent on their own (the Apriori property: a pair is never more frequent
than either shop), and pair counts are combined map-side before the shuffle.
"""

from __future__ import annotations

import dataclasses
import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mallpulse.functions.binning import bin_by_edges, quantile_edges
from mallpulse.operators.orders import as_dealt, current_orders

EXCLUDED_BIZ_TYPE = 9
# Edge widths for confidence-ratio deciles 1..10.
DECILE_WIDTHS = [0.1, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.6, 1.0, 2.0]


@dataclasses.dataclass(frozen=True)
class Segment:
    """A basket segment: ``categories`` None means the whole mall."""

    segment: int
    categories: tuple[int, ...] | None
    min_support: float
    min_confidence: float = 0.005
    min_lift: float = 0.01


# The whole mall and the four level-1 categories, with their support floors.
DEFAULT_SEGMENTS = (
    Segment(0, None, 0.1),
    Segment(1, (1,), 0.001),
    Segment(2, (2,), 0.001),
    Segment(3, (3,), 0.001),
    Segment(4, (4,), 0.001),
)


def category_pair_segments(categories=(1, 2, 3, 4), min_support: float = 0.001) -> tuple[Segment, ...]:
    """Segments made of two level-1 categories taken together, numbered ``10 * a + b``."""
    return tuple(Segment(10 * a + b, (a, b), min_support) for a, b in itertools.combinations(categories, 2))


def segment_table(spark: SparkSession, segments) -> DataFrame:
    schema = T.StructType([
        T.StructField("segment", T.IntegerType()), T.StructField("min_support", T.DoubleType()),
        T.StructField("min_confidence", T.DoubleType()), T.StructField("min_lift", T.DoubleType()),
    ])
    rows = [(s.segment, float(s.min_support), float(s.min_confidence), float(s.min_lift)) for s in segments]
    return spark.createDataFrame(rows, schema)


def basket_orders(orders: DataFrame, as_of, months: int = 12) -> DataFrame:
    """Current orders of known customers in ``[as_of - months, as_of)``, business type 9 excluded."""
    as_of_date = F.lit(as_of).cast("date")
    window = (F.col("trade_date") >= F.add_months(as_of_date, -months)) & (F.col("trade_date") < as_of_date)
    # A version that doesn't count has no customer, so baskets need no business type and it isn't shuffled for them.
    customer = F.when(F.col("biz_type") != EXCLUDED_BIZ_TYPE, F.col("gid")).alias("gid")
    raw = as_dealt(orders).where(window).select("order_no", "mid", "sid", customer, "trade_date", "biz_type", "prm_category_1", "mtime")
    return current_orders(raw).where(F.col("gid").isNotNull())


def segments_of(category: Column, segments) -> Column:
    """The segment ids an order belongs to: every whole-mall segment plus those listing its category.

    The segment list is a parameter, so this is a literal CASE over its
    categories: each order is tagged in place, without a join or a second
    pass over the orders.
    """
    whole = [F.lit(s.segment) for s in segments if s.categories is None]
    by_category: dict[int, list[int]] = {}
    for s in segments:
        for c in s.categories or ():
            by_category.setdefault(c, []).append(s.segment)
    member = F.array().cast("array<int>")
    if by_category:
        case = None
        for c, segs in by_category.items():
            arr = F.array(*[F.lit(x) for x in segs])
            case = F.when(category == F.lit(c), arr) if case is None else case.when(category == F.lit(c), arr)
        member = F.coalesce(case, member)
    return F.concat(F.array(*whole).cast("array<int>"), member) if whole else member


def customer_baskets(orders: DataFrame, segments=DEFAULT_SEGMENTS, excluded_shops=()) -> DataFrame:
    """One row per (mid, segment, gid): the distinct shops, ascending, and their number.

    Purchases at ``excluded_shops`` (ids, such as car parks or service desks) don't count.
    """
    tagged = orders.where(~F.col("sid").isin(*excluded_shops)).select("mid", "gid", "sid", F.explode(segments_of(F.col("prm_category_1"), segments))
                           .alias("segment"))
    return (
        tagged.groupBy("mid", "segment", "gid")
        .agg(F.array_sort(F.collect_set("sid")).alias("shops"))
        .withColumn("n_shops", F.size("shops"))
    )


def _item_counts(baskets: DataFrame) -> DataFrame:
    return (
        baskets.select("mid", "segment", F.explode("shops").alias("sid"))
        .groupBy("mid", "segment", "sid").agg(F.count(F.lit(1)).alias("n_item"))
    )


def frequent_shop_sets(baskets: DataFrame, segments=DEFAULT_SEGMENTS) -> DataFrame:
    """Support of single shops and shop pairs at or above each segment's floor."""
    return _frequent(baskets, segments)[0]


def _frequent(baskets: DataFrame, segments):
    spark = baskets.sparkSession
    seg = F.broadcast(segment_table(spark, segments))
    totals = baskets.groupBy("mid", "segment").agg(F.count(F.lit(1)).alias("n_baskets")).join(seg, "segment")
    items = (
        _item_counts(baskets).join(totals, ["mid", "segment"])
        .withColumn("support", F.col("n_item") / F.col("n_baskets"))
        .where(F.col("support") >= F.col("min_support"))
    )
    # Frequent shops per (mid, segment): one row per mall and segment holding at most the
    # shops of that mall. Adaptive execution broadcasts the lists where their bytes allow it,
    # and splits a mall that holds a large share of the baskets where not.
    frequent = items.groupBy("mid", "segment").agg(F.collect_set("sid").alias("__frequent"))
    kept = (
        baskets.join(frequent, ["mid", "segment"])
        .select("mid", "segment", "gid", F.array_sort(F.array_intersect("shops", "__frequent")).alias("shops"))
        .where(F.size("shops") >= 2)
    )
    pairs = (
        kept.select("mid", "segment", F.posexplode("shops").alias("i", "a"), "shops")
        .select("mid", "segment", "a", F.explode(F.slice("shops", F.col("i") + 2, F.size("shops"))).alias("b"))
        .groupBy("mid", "segment", "a", "b").agg(F.count(F.lit(1)).alias("n_set"))
        .join(totals, ["mid", "segment"])
        .withColumn("support", F.col("n_set") / F.col("n_baskets"))
        .where(F.col("support") >= F.col("min_support"))
    )
    sets = items.select(
        "mid", "segment", F.array("sid").alias("items"), F.col("n_item").alias("n_set"), "n_baskets", "support"
    ).unionByName(pairs.select("mid", "segment", F.array("a", "b").alias("items"), "n_set", "n_baskets", "support"))
    return sets, items, pairs


def association_rules(baskets: DataFrame, segments=DEFAULT_SEGMENTS) -> DataFrame:
    """Directed rules a→b and b→a of every frequent pair passing confidence and lift floors."""
    _, items, pairs = _frequent(baskets, segments)
    counts = items.select("mid", "segment", "sid", "n_item")
    ca = counts.withColumnsRenamed({"sid": "a", "n_item": "n_a"})
    cb = counts.withColumnsRenamed({"sid": "b", "n_item": "n_b"})
    joined = pairs.join(ca, ["mid", "segment", "a"]).join(cb, ["mid", "segment", "b"])
    both = joined.select(
        "mid", "segment", "n_set", "n_baskets", "support", "min_confidence", "min_lift", "n_a", "n_b",
        F.explode(F.array(
            F.struct(F.col("a").alias("from_sid"), F.col("b").alias("to_sid"), F.col("n_a").alias("n_from")),
            F.struct(F.col("b").alias("from_sid"), F.col("a").alias("to_sid"), F.col("n_b").alias("n_from")),
        )).alias("r"),
    )
    rules = both.select(
        "mid", "segment", "r.from_sid", "r.to_sid", "support",
        (F.col("n_set") / F.col("r.n_from")).alias("confidence"),
        (F.col("n_set") * F.col("n_baskets") / (F.col("n_a") * F.col("n_b"))).alias("lift"),
        "min_confidence", "min_lift",
    )
    return rules.where((F.col("confidence") >= F.col("min_confidence")) & (F.col("lift") >= F.col("min_lift"))).drop(
        "min_confidence", "min_lift")


def rule_kulc_ir(rules: DataFrame, top: int = 200, drop_sid: int = 0) -> DataFrame:
    """Rule pairs kept in both directions, scored by Kulczynski and confidence ratio; top rows per segment.

    The two directions of a pair meet in one aggregate on the unordered pair
    (an exchange of the rules, combined map-side) instead of a self-join,
    so the rules are computed once. The top rows per segment come from a
    row-number limit, which Spark applies per task before the shuffle.
    """
    r = rules.where((F.col("from_sid") != drop_sid) & (F.col("to_sid") != drop_sid))
    lo, hi = F.least("from_sid", "to_sid"), F.greatest("from_sid", "to_sid")
    pairs = r.groupBy("mid", "segment", lo.alias("__lo"), hi.alias("__hi")).agg(
        F.max(F.when(F.col("from_sid") == lo, F.col("confidence"))).alias("__c_lo"),
        F.max(F.when(F.col("from_sid") == hi, F.col("confidence"))).alias("__c_hi"),
        F.max("support").alias("support"), F.max("lift").alias("lift"),
    ).where(F.col("__c_lo").isNotNull() & F.col("__c_hi").isNotNull())
    both = pairs.select(
        "mid", "segment", "support", "lift",
        F.concat_ws(" ", F.col("__lo").cast("string"), F.col("__hi").cast("string")).alias("rule_set"),
        F.explode(F.array(
            F.struct(F.col("__lo").alias("from_sid"), F.col("__hi").alias("to_sid"),
                     F.col("__c_lo").alias("confidence"), F.col("__c_hi").alias("rev")),
            F.struct(F.col("__hi").alias("from_sid"), F.col("__lo").alias("to_sid"),
                     F.col("__c_hi").alias("confidence"), F.col("__c_lo").alias("rev")),
        )).alias("d"),
    )
    scored = both.select(
        "mid", "segment", "rule_set", "d.from_sid", "d.to_sid", "support", "d.confidence", "lift",
        ((F.col("d.confidence") + F.col("d.rev")) / 2).alias("kulc"),
        (F.col("d.confidence") / F.col("d.rev")).alias("ir"),
    )
    w = Window.partitionBy("mid", "segment").orderBy(F.desc("kulc"), F.desc("rule_set"), F.asc("from_sid"))
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)


def affinity_edges(top_rules: DataFrame, shops: DataFrame, top: int = 30, min_edges: int = 10) -> DataFrame:
    """One direction per rule pair (the higher ratio), the top edges per segment, widths by ratio decile."""
    one_way = Window.partitionBy("mid", "segment", "rule_set").orderBy(F.desc("ir"), F.asc("from_sid"))
    best = top_rules.withColumn("__k", F.row_number().over(one_way)).where(F.col("__k") == 1)
    by_ir = Window.partitionBy("mid", "segment").orderBy(F.desc("ir"), F.asc("from_sid"), F.asc("to_sid"))
    ranked = best.withColumn("__r", F.row_number().over(by_ir)).where(F.col("__r") <= top)
    group = Window.partitionBy("mid", "segment")
    k = len(DECILE_WIDTHS)
    with_edges = ranked.select(
        "mid", "segment", "from_sid", "to_sid", "ir",
        F.count(F.lit(1)).over(group).alias("__n"),
        F.percentile(F.col("ir"), quantile_edges(k)).over(group).alias("__edges"),
    ).where((F.col("__n") >= min_edges) & (F.size(F.array_distinct("__edges")) == k + 1))
    widths = F.array(*[F.lit(w) for w in DECILE_WIDTHS])
    decile = bin_by_edges(F.col("ir"), F.col("__edges"), k)
    names = shops.select("sid", "sname")
    out = (
        with_edges.withColumn("width", F.element_at(widths, decile))
        .join(names.withColumnsRenamed({"sid": "from_sid", "sname": "from_name"}), "from_sid", "left")
        .join(names.withColumnsRenamed({"sid": "to_sid", "sname": "to_name"}), "to_sid", "left")
    )
    return out.select("mid", "segment", "from_sid", "to_sid", "from_name", "to_name", "ir", "width")
