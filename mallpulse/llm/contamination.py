"""Find benchmark questions and answers inside documents with one Aho-Corasick automaton.

Texts are compared by their words, in lower case and without punctuation. Every
word of the benchmark becomes one character, every other word a character that
no pattern holds. The automaton's patterns are the benchmark's windows of
consecutive words, and one pass over a document, read as such a string, finds
all of them. A match ends at a word, whose place in the original text is known.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.llm.words import Words, slices

WINDOW = 10
#: Benchmark text that one automaton takes in; about 100 MB of memory.
BLOCK_BYTES = 1 << 20
#: ASCII characters that separate words: all but letters and digits.
GAPS = np.array([code < 128 and not chr(code).isalnum() for code in range(256)])
#: Surrogates stand for no character of their own, so word numbers jump over them.
_SURROGATES = range(0xD800, 0xE000)


class Automaton:
    """All windows of ``width`` words of some benchmark items; an item of fewer words is one window."""

    def __init__(self, items: pa.Table, width: int):
        words = Words(items.column("text").combine_chunks(), lower=True, gaps=GAPS)
        self.vocabulary = np.unique(words.hash)
        text = self.spell(words.hash)
        windows: dict[str, set[str]] = {}
        for name, begin, end in zip(items.column("item_id").to_pylist(), words.first[:-1].tolist(), words.first[1:].tolist()):
            for start in range(begin, max(begin, end - width) + 1 if end > begin else begin):
                windows.setdefault(text[start:min(end, start + width)], set()).update([] if name is None else [name])
        self.owners = list(windows.values())
        self.sizes = np.array([len(w) for w in windows], np.int64)
        self.machine = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, window in enumerate(windows):
            self.machine.add_word(window, number)
        self.machine.make_automaton()

    def spell(self, hashes: np.ndarray) -> str:
        """One character for each word; words that the benchmark lacks all get the same one."""
        code = np.searchsorted(self.vocabulary, hashes)
        known = code < len(self.vocabulary)
        known[known] = self.vocabulary[code[known]] == hashes[known]
        code = np.where(known, code + 1, 0)
        code[code >= _SURROGATES.start] += len(_SURROGATES)
        return code.astype("<u4").tobytes().decode("utf-32-le")

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Last word and number of every window found; none reaches from one text into the next."""
        if not self.sizes.size:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        # An unknown word after each text keeps them apart.
        text = self.spell(np.insert(words.hash, words.first[1:], 0))
        found = np.array(list(self.machine.iter(text)), np.int64).reshape(-1, 2)
        apart = words.first[1:] + np.arange(len(words.first) - 1)
        return found[:, 0] - np.searchsorted(apart, found[:, 0]), found[:, 1]


def _scan(items: pa.Table, width: int, carry: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(items, width)
        for part in slices(batches, "text"):
            words = Words(part.column("text"), lower=True, gaps=GAPS)
            last, window = automaton.search(words)
            change = np.bincount(last - automaton.sizes[window] + 1, minlength=len(words.hash) + 1)
            change -= np.bincount(last + 1, minlength=len(words.hash) + 1)
            hit = np.flatnonzero(np.cumsum(change) > 0)
            document = np.searchsorted(words.first, last, "right") - 1
            owners: list[set[str]] = [set() for _ in range(part.num_rows)]
            for row, number in set(zip(document.tolist(), window.tolist())):
                owners[row] |= automaton.owners[number]

            # Bytes to characters: those that continue a character don't count.
            characters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)]) if len(hit) else np.zeros(1, np.int64)
            before = characters[words.offsets[np.searchsorted(words.first, hit, "right") - 1]]
            places = pa.StructArray.from_arrays(
                [pa.array(x.astype(np.int64)) for x in (characters[words.start[hit]] - before, characters[words.end[hit]] - before)],
                ["start", "end"])
            ends = pa.array(np.searchsorted(hit, words.first), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in carry), pa.array(np.diff(words.first), pa.int64()),
                 pa.ListArray.from_arrays(ends, places), pa.array([sorted(names) for names in owners], pa.list_(pa.string()))],
                [*carry, "n_words", "hits", "items"])
    return run


def find_benchmark(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Words of each document that lie in a passage of the benchmark, and the items they come from.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``;
    other columns are ignored. A passage is ``width`` consecutive words of an item,
    or the whole item if it has fewer. Returns one row per input row: ``doc_id``,
    ``n_words``, ``hits`` (``start`` and ``end`` of each such word in the original
    text, in characters) and ``items`` (ids as strings, sorted).

    NULL texts have no words. An item without an id is found like any other but
    adds nothing to ``items``; items that share an id count as one.

    An automaton takes in ``block_bytes`` of benchmark text, or one longer item. A
    larger benchmark is cut into blocks, each searched for by tasks of its own.
    """
    spark = docs.sparkSession
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    total = items.agg(F.sum(F.octet_length("text")).cast("long")).first()[0] or 0
    n_blocks = -(-total // block_bytes) or 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    carry = ["doc_id"] if n_blocks == 1 else ["doc_id", "row"]
    texts = docs.select("doc_id", "text", *([] if n_blocks == 1 else [F.xxhash64("doc_id", "text").alias("row")]))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, {'' if n_blocks == 1 else 'row long, '}n_words long, hits array<struct<start:long,end:long>>, "
              "items array<string>")
    found = [texts.mapInArrow(_scan(items.where(block == i).toArrow(), width, carry), schema) for i in range(n_blocks)]
    if n_blocks == 1:
        return found[0]
    # Equal rows have equal hits, so the other blocks' hits are joined once to each.
    more = reduce(DataFrame.unionByName, found[1:]).where("size(hits) > 0").groupBy("row").agg(
        F.array_distinct(F.flatten(F.collect_set("hits"))).alias("more_hits"), F.flatten(F.collect_set("items")).alias("more_items"))

    def merged(own: str, other: str):
        return F.array_sort(F.when(F.col(other).isNull(), F.col(own)).otherwise(F.array_union(own, other))).alias(own)
    return found[0].join(more, "row", "left").select("doc_id", "n_words", merged("hits", "more_hits"), merged("items", "more_items"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, how many of their words, and from which items."""
    found = find_benchmark(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
