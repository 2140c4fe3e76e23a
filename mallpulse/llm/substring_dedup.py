"""Remove repeated passages: every byte covered by a string of ``length`` bytes that starts elsewhere too.

A suffix array restricted to what the task needs, sorted by bucket-pointer
refinement. Each position starts in the bucket of its short q-gram; a bucket is
refined by looking up the bucket of a later offset, and every refined bucket
serves the next step, so four look-ups tell strings of 400 bytes apart. Bucket
identifiers are fingerprints of the bucket's string, hence the same in every
task, and refinement needs no exchange between executors.

Only buckets that hold two positions matter, and most hold one. So positions
are first taken in runs: the strings around one anchor, the least bucket among
the grams inside them. Runs whose anchor occurs once are done. Runs equal as a
whole are repeated as a whole. Only the rest is compared string by string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mallpulse.llm.words import U64, _VALUES, mix, powers, slices, text_bytes
from mallpulse.session import checkpoint_root

LENGTH = 400
SLICE = 1 << 18
#: Length of the grams that anchor a run, in hundredths of the length of a string.
ANCHOR = 75
_LATER = U64(0xA24BAED4963EE407)


class Buckets:
    """Bucket identifiers of all positions of several texts, refined from ``reach`` items up to ``length``.

    ``bucket`` tells apart the strings of ``reach`` items that start at each
    position; ``offsets`` are the texts' first positions and the end.
    """

    def __init__(self, bucket: np.ndarray, offsets: np.ndarray, reach: int, anchor_length: int, length: int):
        self.offsets, self.anchor_length = offsets, anchor_length
        for goal in (anchor_length, length):
            while reach < goal:
                later = min(reach, goal - reach)
                n = max(0, len(bucket) - later)
                refined = bucket[:n] * _LATER
                refined += bucket[later:later + n]
                refined ^= refined >> U64(32)
                bucket = refined
                reach += later
            if goal == anchor_length:
                self.anchor = bucket
        self.string = bucket
        starts = np.repeat(offsets[1:] - length, np.diff(offsets))[:len(bucket)]
        self.whole = np.arange(len(bucket)) <= starts

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First and last position of each run of strings, the run's anchor bucket and its fingerprint.

        A run that holds its anchor more than once may repeat strings within
        itself. It is listed a second time under another fingerprint, so that
        the anchor never passes for one found once.
        """
        width, low, done = length - self.anchor_length + 1, self.anchor, 1
        while done < width:
            step = min(done, width - done)
            low = np.minimum(low[:-step], low[step:]) if len(low) > step else low[:0]
            done += step
        position = np.flatnonzero(self.whole)
        if not len(position):
            return position, position, low[:0], low[:0]
        low = low[position]
        fresh = np.ones(len(position), bool)
        fresh[1:] = (low[1:] != low[:-1]) | (position[1:] != position[:-1] + 1)
        text = np.searchsorted(self.offsets, position, "right")
        fresh[1:] |= text[1:] != text[:-1]
        head = np.flatnonzero(fresh)
        # Two strings tell a run's whole text apart only while they meet, so long runs are cut.
        since = np.arange(len(position)) - np.repeat(head, np.diff(np.append(head, len(position))))
        start = np.flatnonzero(since % min(4096, max(1, length // 2)) == 0)
        passed = self.anchor[position] == low
        passed[np.append(start[1:], len(position)) - 1] = False
        again = np.flatnonzero(np.logical_or.reduceat(passed, start))
        first, last, low = position[start], position[np.append(start[1:], len(position)) - 1], low[start]
        whole = mix(mix(self.string[first]) * _LATER + self.string[last] + (last - first).astype(U64))
        return tuple(np.concatenate([x, y]) for x, y in (
            (first, first[again]), (last, last[again]), (low, low[again]), (whole, mix(whole[again]))))


def _of_bytes(column: pa.Array, length: int) -> Buckets:
    data, offsets = text_bytes(column)
    gram = max(1, length // 16)
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(_VALUES[False][data] * powers(len(data)), out=sums[1:])
    n = max(0, len(data) - gram + 1)
    bucket = mix((sums[gram:gram + n] - sums[:n]) * powers(n, inverse=True))
    return Buckets(bucket, offsets, gram, length * ANCHOR // 100, length)


def _find_runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE):
            found = _of_bytes(part.column("text"), length)
            first, last, anchor, whole = found.runs(length)
            text = np.searchsorted(found.offsets, first, "right") - 1
            key = part.column("key").to_numpy()[text]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.astype(np.int64)), pa.array(whole.astype(np.int64)), pa.array(key),
                 pa.array((first - found.offsets[text]) << 12 | (last - first))], ["anchor", "run", "key", "span"])
    return run


def _find_strings(length: int):
    """The single strings of the spans listed for each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE):
            found = _of_bytes(part.column("text"), length)
            spans = part.column("spans")
            text = np.repeat(np.arange(part.num_rows), np.diff(spans.offsets.to_numpy()))
            flat = spans.flatten()
            span, anchor = flat.field("span").to_numpy(), flat.field("anchor").to_numpy()
            size = (span & 4095) + 1
            start = np.repeat(span >> 12, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            key = part.column("key").to_numpy()[text]
            string = found.string[np.repeat(found.offsets[text], size) + start]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(anchor, size)), pa.array(string.astype(np.int64)), pa.array(np.repeat(key, size)),
                 pa.array(start)], ["anchor", "string", "key", "start"])
    return run


def _cut(length: int, carry: tuple[str, ...]):
    """Take the strings that start at the listed places out of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE):
            data, offsets = text_bytes(part.column("text"))
            spans = part.column("spans")
            counts = np.diff(spans.offsets.to_numpy()) if part.num_rows else np.zeros(0, np.int64)
            span = spans.flatten().to_numpy()
            start = np.repeat(offsets[:-1], counts) + (span >> 12)
            change = np.bincount(start, minlength=len(data) + 1)
            change -= np.bincount(start + (span & 4095) + length, minlength=len(data) + 1)
            gone = np.cumsum(change)[:len(data)] > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            heads = offsets[:-1][offsets[:-1] < offsets[1:]]
            begins[heads] = gone[heads]
            total = np.concatenate([[0], np.cumsum(gone)])[offsets]
            runs = np.concatenate([[0], np.cumsum(begins)])[offsets]
            left = data[~gone].tobytes()
            ends = offsets - total
            kept = pa.Array.from_buffers(pa.large_binary(), part.num_rows,
                                         [None, pa.py_buffer(ends.astype(np.int64).tobytes()), pa.py_buffer(left)])
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in carry), pa.array(np.diff(offsets)), pa.array(np.diff(total)),
                 pa.array(np.diff(runs)), kept.cast(pa.binary())],
                [*carry, "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, carry: tuple[str, ...] = ("doc_id",),
                            keep_first: bool = False) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere else.

    ``docs`` needs ``doc_id`` and ``text``, read as UTF-8 bytes. Returns one row per
    input row: the columns named in ``carry`` and ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept``, the remaining bytes. Other
    columns are ignored.

    Overlapping occurrences count, in one text or several; strings never cross
    texts and are judged on the input, so every copy goes, the first included.
    With ``keep_first`` a string goes only where it also starts earlier, in the order of a hash of id
    and text, so one copy of every passage stays; rows equal in id and text are then one text.
    NULL counts as empty. Otherwise rows that are equal in id and text are texts of their
    own and remove each other. Strings are told apart by 64-bit fingerprints
    within the bucket of an anchor, which makes 128 bits.
    """
    checkpoint_root(docs.sparkSession)
    # One shuffled copy of the texts serves both the second look and the final cut, so both read the same columns.
    texts = docs.select(F.xxhash64("doc_id", "text").alias("key"), *carry, "text")
    runs = texts.select("key", "text").mapInArrow(
        _find_runs(length), "anchor long, run long, key long, span long").repartition("anchor")
    # The count reads every column, as the join below does, so that both share one exchange.
    shared = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("run", "key", "span")).alias("read")).where(
        "n > 1 and read is not null").select("anchor")
    kept = runs.join(shared, "anchor").checkpoint()
    place = F.struct("key", "span")
    equal = kept.groupBy("anchor", "run").agg(
        F.count(F.lit(1)).alias("n"), F.min("key").alias("first_key"), *([F.min(place).alias("first")] if keep_first else []))
    copies = F.col("n") > 1 if not keep_first else place > F.col("first")
    whole = kept.join(equal.where("n > 1"), ["anchor", "run"]).where(copies).select("key", "span")

    # Runs without an equal are compared string by string, with one of each set of equal runs around the anchor.
    # Where a first copy stays, that goes for all anchors with several kinds of runs.
    kinds = equal.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least"))
    mixed = kinds.where("kinds > 1" if keep_first else "least = 1").select("anchor")
    second = (kept.join(equal.join(mixed, "anchor", "left_semi"), ["anchor", "run"])
              .where("n = 1 or key = first_key").select("anchor", "key", "span").distinct()
              .groupBy("key").agg(F.collect_list(F.struct("anchor", "span")).alias("spans")))
    salt = F.pmod("string", F.lit(8)).alias("salt")
    strings = (texts.join(second, "key").mapInArrow(_find_strings(length), "anchor long, string long, key long, start long")
               .select("*", salt).repartition("anchor", "salt"))
    same = Window.partitionBy("anchor", "salt", "string")
    start = F.struct("key", "start")
    again = start > F.min(start).over(same) if keep_first else F.count(F.lit(1)).over(same) > 1
    repeated = strings.withColumn("again", again).where("again").select("key", F.shiftleft("start", 12).alias("span"))

    # Equal texts find the same spans, each of which is needed once.
    gone = whole.unionByName(repeated).groupBy("key").agg(F.collect_set("span").alias("spans"))
    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carry)
    return texts.join(gone, "key", "left").withColumn(
        "spans", F.coalesce("spans", F.expr("cast(array() as array<bigint>)"))).mapInArrow(
        _cut(length, carry), f"{kinds}, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur twice in the corpus."""
    found = remove_repeated_strings(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
