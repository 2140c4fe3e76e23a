"""From raw documents to token ids: the stages of a training corpus, each written before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.llm import cotraining, ngram_join, pieces, source_mix, substring_dedup
from mallpulse.session import run_folder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Passages that occur twice are cut from this many bytes on, about 40 words.
PASSAGE = 200


def drop_poor_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the classifier finds more likely good than bad."""
    model = cotraining.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return cotraining.score(docs, model, COLUMNS).where("score >= 0.5").select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: five-word runs with a similarity of 0.8 or more.

    The one with the least id stays, one without an id only if none has any.
    Documents without words stay.
    """
    found = ngram_join.ngram_jaccard_join(docs, keyed=True).where("component is not null").select(
        "doc_id", "row", "component").checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    others = found.join(found.groupBy("component").agg(first.alias("first")), "component").where("row != first").select("row")
    left = docs.select(*COLUMNS, ngram_join.row_key().alias("row")).join(others, "row", "left_anti")
    # Rows that are equal in id and text share a key, and one of them stays.
    equal = found.groupBy("row").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("row")
    return left.join(equal, "row", "left_anti").unionByName(
        left.join(equal, "row", "left_semi").dropDuplicates(["row"])).select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur twice or more, all but one copy; a character cut in half goes whole."""
    cut = substring_dedup.remove_repeated_strings(docs, PASSAGE, ("doc_id", "lang", "source"), keep_first=True)
    left = F.col("kept").cast("string")
    text = F.when(F.is_valid_utf8(left), left).otherwise(F.replace(F.make_valid_utf8(left), F.lit("�"), F.lit("")))
    return cut.withColumn("text", text).select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"))


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their target weights."""
    mixed = source_mix.mix_sources(docs, carry=COLUMNS).where("copies > 0")
    return mixed.select("carried.*", F.explode(F.sequence(F.lit(1), "copies"))).select(*COLUMNS)


def to_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document, with its source and length."""
    found = pieces.encode(docs, pieces.model_path(), ("doc_id", "source"))
    return found.select("doc_id", "source", F.size("pieces").alias("n_pieces"), "pieces")


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_by_weight),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``."""
    target = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{i}")
        docs = spark.read.parquet(f"{target}/{i}")
    return docs
