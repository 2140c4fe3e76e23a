"""Remove passages that were written before: words covered by a window of words that also starts earlier.

Every text is cut into blocks of half a window, end to end, so any window holds
a whole block of its own text. The blocks are the index; every rolling run of as
many words probes it. Blocks that no other place holds are done, and with them
most of the text. The rest are extended to the maximal stretches that repeat:
first in runs, which are the windows around one least block of words, compared as
a whole; then, around blocks with several kinds of runs, window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mallpulse.llm.substring_dedup import Buckets
from mallpulse.llm.words import U64, Words, slices
from mallpulse.session import checkpoint_root

WINDOW = 20
SLICE = 1 << 20
#: Text bytes whose probes one task compares, and the least number of such tasks.
RANGE_BYTES, LEAST_RANGES = 64 << 20, 64
_LOW = U64(32)


def _rolling(column: pa.Array, block: int, ranges: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of every ``block`` words in a row, with their text and first word.

    The upper half of a fingerprint is its range. A range covers a fixed amount of
    text, so 32 bits below it tell blocks apart equally well at every size; the few
    that they confuse are compared once more than needed.
    """
    words = Words(column)
    value, whole = words.runs(block)
    value = ((value >> _LOW) * U64(ranges) >> _LOW) << _LOW | value & U64(0xFFFFFFFF)
    text = np.repeat(np.arange(len(column)), np.diff(words.first))
    place = np.arange(len(value)) - words.first[text]
    return value[whole], text[whole], place[whole]


def _packed(values: np.ndarray, ranges: int) -> pa.Array:
    """Sorted fingerprints as one binary value for each range."""
    ends = np.searchsorted(values, np.arange(ranges + 1).astype(U64) << _LOW) * 4
    return pa.Array.from_buffers(pa.binary(), ranges, [
        None, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(values.astype(np.uint32).tobytes())])


def _pack(block: int, ranges: int):
    """Index entries and probes of many texts at once, by range."""
    def row(blocks: list[np.ndarray], probes: list[np.ndarray]) -> pa.RecordBatch:
        probe = np.sort(np.concatenate(probes))
        more = np.ones(len(probe), bool)
        more[2:] = probe[2:] != probe[:-2]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.arange(ranges), pa.int32()), _packed(np.unique(np.concatenate(blocks)), ranges), _packed(probe[more], ranges)],
            ["range", "blocks", "probes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, probes, held = [], [], 0
        for part in slices(batches, "text"):
            value, _, place = _rolling(part.column("text"), block, ranges)
            blocks.append(value[place % block == 0])
            probes.append(value)
            held += len(value)
            if held >= min(1 << 24, max(1 << 21, 64 * ranges)):
                yield row(blocks, probes)
                blocks, probes, held = [], [], 0
        if held:
            yield row(blocks, probes)
    return run


def _probe(part: pa.Table) -> pa.Table:
    """Blocks of one range that a second place holds."""
    blocks, probes = (np.sort(np.frombuffer(b"".join(part.column(c).to_pylist()), np.uint32)) for c in ("blocks", "probes"))
    found = np.intersect1d(blocks, probes[1:][probes[1:] == probes[:-1]]).astype(np.int64)
    return pa.table({"block": found | part.column("range")[0].as_py() << 32})


def _place_blocks(block: int, ranges: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            value, text, place = _rolling(part.column("text"), block, ranges)
            own = place % block == 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(value[own].astype(np.int64)), pa.array(part.column("key").to_numpy()[text[own]]), pa.array(place[own])],
                ["block", "key", "place"])
    return run


def _repeated_blocks(texts: DataFrame, block: int) -> DataFrame:
    """For each ``key`` the ``places`` of those of its blocks that occur anywhere else, at any offset."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = LEAST_RANGES + size // RANGE_BYTES
    found = (texts.select("text").mapInArrow(_pack(block, ranges), "range int, blocks binary, probes binary")
             .groupBy("range").applyInArrow(_probe, "block long"))
    index = texts.select("key", "text").mapInArrow(_place_blocks(block, ranges), "block long, key long, place long")
    return index.join(found, "block").groupBy("key").agg(F.collect_set("place").alias("places"))


def _windows(column: pa.Array, width: int) -> Buckets:
    words = Words(column)
    return Buckets(words.hash, words.first, 1, max(1, width // 2), width)


def _find_runs(width: int):
    """Runs with a window that holds one of the listed blocks."""
    block = max(1, width // 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE):
            found = _windows(part.column("text"), width)
            first, last, anchor, whole = found.runs(width)
            places = part.column("places")
            begin = found.offsets[:-1]
            hit = np.repeat(begin, np.diff(places.offsets.to_numpy())) + places.flatten().to_numpy()
            near = np.bincount(np.maximum(hit - (width - block), 0), minlength=found.offsets[-1] + 1)
            near -= np.bincount(hit + 1, minlength=found.offsets[-1] + 1)
            near = np.concatenate([[0], np.cumsum(np.cumsum(near) > 0)])
            open_ = near[last + 1] > near[first]
            first, last, anchor, whole = first[open_], last[open_], anchor[open_], whole[open_]
            text = np.searchsorted(found.offsets, first, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.astype(np.int64)), pa.array(whole.astype(np.int64)), part.column("doc_id").take(pa.array(text)),
                 pa.array(part.column("key").to_numpy()[text]), pa.array((first - found.offsets[text]) << 12 | (last - first))],
                ["anchor", "run", "doc_id", "key", "span"])
    return run


def _find_windows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE):
            found = _windows(part.column("text"), width)
            spans = part.column("spans")
            text = np.repeat(np.arange(part.num_rows), np.diff(spans.offsets.to_numpy()))
            flat = spans.flatten()
            span, anchor = flat.field("span").to_numpy(), flat.field("anchor").to_numpy()
            size = (span & 4095) + 1
            start = np.repeat(span >> 12, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            text = np.repeat(text, size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(anchor, size)), pa.array(found.string[found.offsets[text] + start].astype(np.int64)),
                 part.column("doc_id").take(pa.array(text)), pa.array(part.column("key").to_numpy()[text]),
                 pa.array(start << 12)], ["anchor", "window", "doc_id", "key", "span"])
    return run


def _cut(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            counts, removed, texts = [], [], []
            spans = part.column("spans")
            ends, flat = spans.offsets.to_numpy() - spans.offsets[0].as_py(), spans.flatten().to_numpy()
            for i, text in enumerate(part.column("text").to_pylist()):
                words = (text or "").encode().split()
                own = flat[ends[i]:ends[i + 1]]
                counts.append(len(words))
                if len(own):
                    change = np.bincount(own >> 12, minlength=len(words) + 1)
                    change -= np.bincount((own >> 12) + (own & 4095) + width, minlength=len(words) + 1)
                    kept = np.cumsum(change)[:len(words)] == 0
                    words = [w for w, k in zip(words, kept.tolist()) if k]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                ["doc_id", "n_words", "n_removed", "text"])
    return run


def remove_repeated_windows(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """Remove each word covered by ``width`` consecutive words that also start earlier.

    Earlier means in a document of smaller id, or before in the same document;
    windows are judged on the input, so the first of all copies stays whole.
    ``docs`` needs ``doc_id`` (an integer) and ``text``. Returns one row per input
    row: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the remaining words
    joined by single spaces. NULL counts as empty. A missing id comes before all
    others. Rows equal in id and text are one document and don't remove each other.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    hits = _repeated_blocks(texts, max(1, width // 2)).checkpoint()
    # Every use of the runs reads all their columns, so that all share one exchange, as the joins with the texts do.
    runs = texts.join(hits, "key").mapInArrow(
        _find_runs(width), "anchor long, run long, doc_id long, key long, span long").repartition("anchor", "run")
    place = F.struct("doc_id", "key", "span")
    equal = runs.groupBy("anchor", "run").agg(F.min(place).alias("first"))
    copies = runs.join(equal, ["anchor", "run"]).where(place > F.col("first")).select("key", "span")

    # An anchor with a single kind of run is settled; elsewhere the earliest of each kind are compared.
    mixed = equal.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.max("first").alias("top")).where(
        "kinds > 1 and top is not null").select("anchor")
    second = (equal.join(mixed, "anchor", "left_semi").select("anchor", "first.key", "first.span").distinct()
              .groupBy("key").agg(F.collect_list(F.struct("anchor", "span")).alias("spans")))
    windows = (texts.join(second, "key").mapInArrow(_find_windows(width), "anchor long, window long, doc_id long, key long, span long")
               .withColumn("salt", F.pmod("window", F.lit(8))).repartition("anchor", "salt"))
    first = F.min(place).over(Window.partitionBy("anchor", "salt", "window"))
    later = windows.withColumn("first", first).where(place > F.col("first")).select("key", "span")

    gone = copies.unionByName(later).groupBy("key").agg(F.collect_set("span").alias("spans"))
    return texts.join(gone, "key", "left").withColumn(
        "spans", F.coalesce("spans", F.expr("cast(array() as array<bigint>)"))).mapInArrow(
        _cut(width), "doc_id long, n_words long, n_removed long, text string")


def repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 20 words that were written before."""
    found = remove_repeated_windows(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
