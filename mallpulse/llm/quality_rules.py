"""Quality rules whose limits adapt to each language and source.

Instead of fixed cut-offs, each rule's limit is read from quantile sketches of
its measure: one sketch per language and source, merged into one per language
and one for the whole corpus. A group's quartiles are blended with those of the
wider one by its number of documents, so a small group borrows and a large one stands alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.session import checkpoint_root

BLANK = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Measures that a rule limits, with the quartile spread added above or below and the least distance kept.
RULES = {
    "symbol_share": ("high", 0.02),
    "dup_line_share": ("high", 0.20),
    "repeat_share": ("high", 0.20),
    "upper_share": ("high", 0.15),
    "long_word": ("high", 2.0),
    "short_word": ("low", 1.0),
}
#: Spreads between median and limit: far outside what a group's documents usually show.
SPREADS = 6.0
#: Documents that the quartiles of the wider group count for, beside a group's own.
BORROWED = 200


def _repeat_words(words: Column) -> Column:
    """Words covered by three-word windows that the text holds twice or more.

    Windows are sorted by hash and position, so equal ones stand side by side;
    the covered words are then summed from the sorted positions, each position
    adding at most the gap to the next. Linear but for the sorts.
    """
    windows = F.transform(F.array(words), lambda w: F.array_sort(F.transform(
        F.sequence(F.lit(0), F.size(w) - 3),
        lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("p")))))
    twice = F.transform(windows, lambda s: F.array_sort(F.transform(F.filter(
        s, lambda x, i: F.coalesce(x.h == F.get(s, i - 1).h, F.lit(False)) | F.coalesce(x.h == F.get(s, i + 1).h, F.lit(False))),
        lambda x: x.p)))
    covered = F.transform(twice, lambda p: F.aggregate(
        F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))), F.lit(0), lambda a, b: a + b))
    return F.when(F.size(words) >= 3, F.element_at(covered, 1)).otherwise(F.lit(0))


def measure(docs: DataFrame) -> DataFrame:
    """Add word, symbol, line and repetition counts of each whole text; NULL counts as empty."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "lang", "source", text.alias("text"))
    words = F.filter(F.split("text", BLANK), lambda w: w != "")
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.regexp_replace(line, BLANK, "")) > 0)
    rows = rows.select(
        "doc_id", "lang", "source", words.alias("words"), lines.alias("lines"),
        F.length(F.regexp_replace("text", BLANK, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))).cast("long").alias("n_upper"))
    return rows.select(
        "doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col("words")).cast("long").alias("n_repeat_words"), "n_upper", F.size("lines").alias("n_lines"))


def _ratio(a: str, b: str) -> Column:
    return F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(F.lit(0.0)).cast("double")


def _limits(shares: DataFrame) -> DataFrame:
    """One row per language and source with a struct of limits, from merged sketches."""
    names = ["symbol_share", "dup_line_share", "repeat_share", "upper_share", "word_length"]
    own = shares.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(c).alias(c) for c in names)).checkpoint()
    wide = own.groupBy("lang").agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(c).alias(c) for c in names))
    whole = own.agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(c).alias(c) for c in names))
    marks = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    found = (own.alias("o").join(wide.alias("w"), F.col("o.lang").eqNullSafe(F.col("w.lang")))
             .join(F.broadcast(whole.alias("a"))))

    def blended(own: Column, n: str, wider: Column) -> Column:
        return F.zip_with(own, wider, lambda x, y: (x * F.col(n) + y * BORROWED) / (F.col(n) + BORROWED))

    def quartiles(c: str) -> Column:
        group, language, corpus = (F.kll_sketch_get_quantile_double(f"{t}.{c}", marks) for t in "owa")
        return blended(group, "o.n", blended(language, "w.n", corpus))

    found = found.select(F.col("o.lang").alias("lang"), F.col("o.source").alias("source"), *(quartiles(c).alias(c) for c in names))

    def limit(rule: str) -> Column:
        side, least = RULES[rule]
        q = F.col("word_length" if rule in ("long_word", "short_word") else rule)
        away = F.greatest(F.lit(least), F.lit(SPREADS) * (F.get(q, F.lit(2)) - F.get(q, F.lit(0))))
        return F.get(q, F.lit(1)) + (away if side == "high" else -away)

    return found.select("lang", "source", *(limit(r).alias(f"{r}_limit") for r in RULES))


def quality_rules(docs: DataFrame) -> DataFrame:
    """Judge every document by limits that adapt to its language and source.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``. Returns one row
    per input row with the counts of ``measure``, ``base_failed`` (under 50
    words, or over half of the words in repeated windows) and ``kept``: false
    if ``base_failed`` or a share lies beyond its limit. A limit is the group's
    median plus or minus a multiple of its quartile spread. NULL languages and
    sources form groups of their own. Median and
    spread are blended with those of the language, and these with the whole
    corpus's, each counting for 200 documents. Only documents that pass the
    fixed rules feed the sketches.
    """
    checkpoint_root(docs.sparkSession)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = measure(docs).withColumn("base_failed", failed).select(
        "*", _ratio("n_symbols", "word_chars").alias("symbol_share"), _ratio("n_dup_lines", "n_lines").alias("dup_line_share"),
        _ratio("n_repeat_words", "n_words").alias("repeat_share"), _ratio("n_upper", "word_chars").alias("upper_share"),
        _ratio("word_chars", "n_words").alias("word_length")).checkpoint()
    limits = _limits(counted.where("not base_failed"))
    joined = counted.alias("c").join(
        limits.alias("l"), F.col("c.lang").eqNullSafe(F.col("l.lang")) & F.col("c.source").eqNullSafe(F.col("l.source")), "left")
    value = {r: F.col("word_length" if r in ("long_word", "short_word") else r) for r in RULES}
    within = [(value[r] <= F.col(f"{r}_limit")) if side == "high" else (value[r] >= F.col(f"{r}_limit"))
              for r, (side, _) in RULES.items()]
    verdict = within[0]
    for rule in within[1:]:
        verdict = verdict & rule
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(verdict, F.lit(True))).alias("kept"),
        "symbol_share", "dup_line_share", "repeat_share", "upper_share", "word_length", *(f"{r}_limit" for r in RULES))


def adaptive_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document in the corpus."""
    return quality_rules(spark.read.parquet(f"{folder}/documents.parquet"))
