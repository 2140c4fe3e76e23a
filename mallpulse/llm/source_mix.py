"""Mix sources to target weights by weighted fair queueing.

Every source sends its documents in a fixed shuffled order. A document's
virtual finish time is the number of words its source has sent by then,
divided by the source's target, so at any moment all sources have been served
in proportion to their targets. Reading all documents by finish time and
stopping at the total budget gives the mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mallpulse.session import checkpoint_root

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"
ROWS_A_BUCKET = 20_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeats: int = MOST_REPEATS) -> DataFrame:
    """Share the total of ``sizes(source, source_size)`` among the sources by weight.

    Weights go to sources in code point order, repeating, a NULL source last. No
    target exceeds ``repeats`` times its source's size; what is cut off is
    shared among the others by weight until none is above. Sorted by how soon a
    source is cut (its limit over its weight), the cut sources are a prefix, so
    one running sum finds the level at which the sharing ends.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    rows = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(repeats))
    soonest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = soonest.rowsBetween(Window.unboundedPreceding, -1), soonest.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) \
        / F.sum("weight").over(rest)
    # Past the first source that its limit does not cut, the levels only fall.
    return (rows.withColumn("level", level)
            .withColumn("final", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level")))
                        .over(everything))
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("final") * F.col("weight"), F.col("limit"))).alias("target")))


def _finish(copy: int | Column) -> Column:
    """Virtual finish time of a document's copy; each is sent one whole source after the one before."""
    return F.when(F.col("target") > 0, (F.col("sent") + F.col("source_size") * copy) / F.col("target")).otherwise(F.lit(0.0))


def _end_of_budget(sent: DataFrame, budget: int, repeats: int, buckets: int) -> float:
    """Finish time of the first copy that no longer fits the budget, all copies being read by finish time.

    Sources are served evenly, so ranges of equal time hold about as many words
    each. Ranges are summed in order, and only the one in which the budget ends
    is sorted. Past twice the time in which the budget should be spent, which
    only documents as large as their source's target can reach, one range takes all.
    """
    copies = sent.where("size > 0").withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1)))).select(
        "size", _finish(F.col("copy")).alias("finish"))
    ranged = copies.withColumn("range", F.least(F.floor(F.col("finish") * buckets), F.lit(2 * buckets)))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    last = (ranged.groupBy("range").agg(F.sum("size").alias("held"))
            .select("range", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
            .where(F.col("before") <= budget).orderBy(F.desc("range")).first())
    if last is None:
        return math.inf
    spent = F.sum("size").over(Window.orderBy("finish")) + last.before
    end = ranged.where(F.col("range") == last.range).withColumn("spent", spent).where(F.col("spent") > budget).agg(F.min("finish")).first()[0]
    return math.inf if end is None else end


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeats: int = MOST_REPEATS,
                seed: int = 17, carry: tuple[str, ...] = ()) -> DataFrame:
    """How often the mix takes each document, and when.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Returns one row per input
    row: ``doc_id``, ``source``, ``size`` (words in the text; 0 for NULL or
    blank), ``source_size``, ``target`` (see ``source_targets``), ``copies`` (how
    often the mix holds the document, at most ``repeats``), ``taken`` (``size``
    times ``copies``) and ``finish`` (virtual finish time of the first copy); also
    ``carried``, a struct of the row's columns in ``carry``, if there are any.

    The order within a source is a hash of the id and ``seed``, so reruns agree;
    rows that repeat an id share a place and are told apart by their text, and
    rows without an id are placed by their text. A
    source is sent again from the start when it runs out, up to ``repeats`` times. The
    mix ends where the next copy in finish order would exceed the total budget, the
    words of all documents, so a source may end a document above or below its target. Documents
    without words are taken once and cost nothing. Running sums go through small
    buckets of hash order and of finish time, so no source is one task.
    """
    checkpoint_root(docs.sparkSession)
    whole, carried = ([F.struct(*carry).alias("carried")], ["carried"]) if carry else ([], [])
    place = F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit(seed), "text")).otherwise(F.xxhash64(F.lit(seed), "doc_id"))
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
                        .alias("size"), place.alias("place"), F.xxhash64("text").alias("told"), *whole).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, repeats)
    rows, budget = sized.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    buckets = max(1, rows // ROWS_A_BUCKET)

    # Words that a source has sent before each document: whole buckets first, then within the bucket.
    bucket = F.pmod(F.shiftrightunsigned("place", 16), F.lit(buckets))
    placed = sized.withColumn("bucket", bucket)
    same = ["source", "bucket"]
    filled = placed.groupBy(*same).agg(F.sum("size").alias("held"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (filled.withColumn("start", F.coalesce(F.sum("held").over(earlier), F.lit(0))).alias("f")
              .join(targets.alias("t"), F.col("f.source").eqNullSafe(F.col("t.source")))
              .select("f.source", "bucket", "start", "source_size", "target"))
    within = Window.partitionBy(*same).orderBy("place", "size", "doc_id", "told").rowsBetween(Window.unboundedPreceding, 0)
    sent = placed.withColumn("sent", F.sum("size").over(within)).alias("d").join(
        starts.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.bucket") == F.col("s.bucket"))
    ).select("d.doc_id", "d.source", "d.size", "d.place", "source_size", "target", *carried,
             (F.col("sent") + F.col("start")).alias("sent"))

    end = _end_of_budget(sent, budget, repeats, buckets)
    taken = sum((_finish(k) < end).cast("int") for k in range(repeats))
    copies = F.when(F.col("size") == 0, F.lit(1)).otherwise(taken)
    return sent.select("doc_id", "source", "size", "source_size", "target", copies.cast("int").alias("copies"),
                       (F.col("size") * copies).cast("long").alias("taken"),
                       _finish(0).alias("finish"), *carried)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The whole corpus mixed so that every source comes near its target share."""
    mixed = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies", "finish")
