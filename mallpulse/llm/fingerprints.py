"""Bottom-k fingerprints of documents: mergeable sketches of their word shingles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mallpulse.session import checkpoint_root

BLANK = r"[\x20\x09-\x0D]+"
#: Hashes kept per document; the error of an estimated likeness is about 1 / sqrt(k).
K = 256


def shingle_hashes(text: Column, width: int = 5) -> Column:
    """Hashes of the distinct runs of ``width`` words; a shorter text is one run, a blank one none."""
    words = F.filter(F.split(text, BLANK), lambda w: w != "")
    runs = F.transform(F.array(words), lambda w: F.when(F.size(w) >= width, F.transform(
        F.sequence(F.lit(0), F.size(w) - width), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(width)))))
        .when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.expr("cast(array() as array<bigint>)")))
    return F.element_at(runs, 1)


def bottom_k(hashes: Column, k: int = K) -> Column:
    """The k least distinct hashes, ascending."""
    return F.slice(F.array_distinct(F.sort_array(hashes)), 1, k)


def merge(a: Column, b: Column, k: int = K) -> Column:
    """The sketch of two parts' union, from their sketches alone."""
    return bottom_k(F.concat(a, b), k)


def distinct_count(sketch: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles: exact below k, else from how far the k-th hash lies up the range."""
    reach = (F.element_at(sketch, -1).cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64)
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise((k - 1) / reach)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated Jaccard similarity: the share of the union's sketch that both sketches hold; 1 for two empty ones."""
    union = merge(a, b, k)
    both = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(both / F.size(union))


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of a's shingles that b holds too; 1 for an empty a."""
    shared = resemblance(a, b, k) * distinct_count(merge(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_count(a, k)))


def as_text(sketch: Column) -> Column:
    """A sketch as one string: hexadecimal hashes, 16 digits each."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def fingerprints(docs: DataFrame, width: int = 5, k: int = K) -> DataFrame:
    """One row per document: ``doc_id``, ``sketch`` and ``n_shingles`` (estimated distinct shingles).

    NULL and blank texts have an empty sketch; a text of fewer than ``width``
    words counts as one shingle. Other columns of ``docs`` are ignored.
    """
    sketched = docs.select("doc_id", bottom_k(shingle_hashes(F.coalesce("text", F.lit("")), width), k).alias("sketch"))
    return sketched.select("doc_id", "sketch", distinct_count(F.col("sketch"), k).alias("n_shingles"))


def with_next_text(texts: DataFrame) -> DataFrame:
    """Add ``next_text``: the text of the next row by id, the last row followed by the first.

    ``texts`` has ``doc_id``, ``text`` (never NULL) and ``row``, a hash of both. Rows are in order of
    id, missing ones last, then of hash. The ids alone are cut into ranges first. Then every text goes
    to its range, where the next one is at hand; only the first text of each
    range is also sent to the range before.
    """
    spark = texts.sparkSession
    checkpoint_root(spark)
    place = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    heads = (texts.select("doc_id", "row").repartitionByRange(ranges, F.col("doc_id").asc_nulls_last(), "row")
             .groupBy(F.spark_partition_id()).agg(F.min(place).alias("head")).select("head").checkpoint())
    bounds = heads.agg(F.sort_array(F.collect_list("head")).alias("heads"))
    part = F.size(F.filter("heads", lambda head: head <= place))
    inside = Window.partitionBy("part").orderBy(place)
    ordered = texts.crossJoin(F.broadcast(bounds)).withColumn("part", part).drop("heads").withColumn(
        "following", F.lead("text").over(inside))
    before = bounds.select(F.size("heads").alias("n"), F.posexplode("heads").alias("at", "head")).select(
        "head.row", F.when(F.col("at") == 0, F.col("n")).otherwise(F.col("at")).alias("part"))
    first = texts.join(before, "row").dropDuplicates(["row"]).select("part", F.col("text").alias("first_text"))
    return ordered.join(first, "part").withColumn("next_text", F.coalesce("following", "first_text")).drop(
        "part", "following", "first_text")


def edited_likeness(docs: DataFrame, width: int = 5, k: int = K) -> DataFrame:
    """Compare each document's fingerprint with that of an edited version and of the next document.

    The edited text has its last ``floor(n_chars / 2)`` characters replaced by
    the first as many of the next document by ascending id. NULL texts count as
    empty. There is one row per input row: rows that repeat an id follow each
    other by a hash of the text, and rows without an id come last.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))
    both = with_next_text(texts)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half),
                      F.substring(F.col("next_text"), F.lit(1), half))
    sketches = both.select("doc_id", F.length("text").cast("long").alias("n_chars"), "text", "next_text", edited.alias("edited"))
    sketches = sketches.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        *(bottom_k(shingle_hashes(F.col(c), width), k).alias(name)
          for c, name in (("text", "own"), ("edited", "changed"), ("next_text", "following"))))
    return sketches.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("changed"), k).alias("near_edited"),
        resemblance(F.col("own"), F.col("following"), k).alias("near_next"),
        distinct_count(F.col("own"), k).alias("n_shingles"),
        containment(F.col("own"), F.col("changed"), k).alias("contained_in_edited"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the whole corpus beside those of edited texts and neighbours."""
    return edited_likeness(spark.read.parquet(f"{folder}/documents.parquet"))
