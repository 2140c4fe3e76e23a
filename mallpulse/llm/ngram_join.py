"""Exact Jaccard self-join of documents on word n-grams, by vertical partitioning.

The global order of n-grams is the order of their 64-bit hashes. Cutting that
order into fragments cuts every document's set into parts that line up. Two
sets of similar size that reach the threshold differ in fewer n-grams than
there are fragments with n-grams, so they agree wholly on one of these;
documents that share no fragment need no comparison. Many unrelated documents
share a fragment that holds only a common phrase, so bit sketches first rule out
sets that differ in too many n-grams. For the rest, the overlap is counted
fragment by fragment and the partial counts are summed per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mallpulse.llm.components import connected_components
from mallpulse.llm.words import U64, Words, mix, slices
from mallpulse.session import checkpoint_root

BLOCK = 256
SKETCH_BLOCK = 1024
SKETCHES_AT_ONCE = 4096
COUNTED_AT_ONCE = 4096


def _sets(words: Words, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-gram hashes, ascending; a text shorter than n words is one n-gram."""
    value, whole = words.runs(width)
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= width:
            yield np.unique(value[a:b][whole[a:b]])
        elif b > a:
            short = U64(b - a)
            for h in words.hash[a:b]:
                short = mix(np.array([short * U64(0xD6E8FEB86659FD93) + h]))[0]
            yield np.array([short], U64)
        else:
            yield value[:0]


def _identity(grams: np.ndarray) -> int:
    return int(mix(np.array([np.add.reduce(mix(grams)) + U64(len(grams))]))[0].astype(np.int64))


def _sketch(grams: np.ndarray) -> bytes:
    """Whether each of 2 to 4 cells per n-gram holds an odd number of them, as bits.

    Two sketches differ in no more bits than their sets differ in n-grams, also
    when the longer one is folded to the other's length.
    """
    cells = max(64, 1 << int(2 * len(grams) - 1).bit_length())
    odd = np.bincount((grams & U64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(bool)).tobytes()


class _Fragments:
    """How many fragments each range of set sizes needs, and the keys of a set's fragments."""

    def __init__(self, percent: int):
        self.percent = percent
        self.bounds, self.apart, self.counts, self.tops = [1], [], [], []

    def _extend(self, size: int) -> None:
        growth = max(1.5, 100 / self.percent)
        while self.bounds[-1] <= size:
            low = self.bounds[-1]
            top = max(low, int(low * growth)) + 1
            partner = (top - 1) * 100 // self.percent
            apart = (top - 1 + partner) * (100 - self.percent) // (100 + self.percent)
            self.apart.append(apart)
            # Some more, as chance leaves a few fragments empty.
            self.counts.append(int(apart * (1 + 2 * np.exp(-low / apart))) + 2 if apart else 0)
            self.tops.append(partner)
            self.bounds.append(top)

    def keys(self, grams: np.ndarray) -> np.ndarray:
        """Keys of all fragments that hold n-grams, cut finer until they outnumber the differences of linked sets.

        Of two linked sets, the one that needs fewer cuts then has a fragment that both agree on.
        """
        size = len(grams)
        self._extend(size)
        own = int(np.searchsorted(self.bounds, size, "right")) - 1
        value, place = mix(grams ^ U64(0x5DEECE66D)), grams >> U64(32)
        found = [grams[:0]]
        for group in (own, own - 1):
            if group < 0 or not self.apart[group] or (group < own and size > self.tops[group]):
                continue
            n, filled = self.counts[group], 0
            while filled <= self.apart[group] and n < 1 << 32:
                fragment = (place * U64(n)) >> U64(32)
                first = np.flatnonzero(np.concatenate([[True], fragment[1:] != fragment[:-1]]))
                found.append(mix(np.add.reduceat(value, first) ^ mix(fragment[first] + mix(np.array([n << 8 | group], U64)))))
                filled, n = len(first), 2 * n
        return np.concatenate(found)


def _summaries(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sizes, ids, sketches = [], [], []
            for grams in _sets(Words(part.column("text"), lower=True), width):
                sizes.append(len(grams))
                ids.append(_identity(grams) if len(grams) else None)
                sketches.append(_sketch(grams) if len(grams) else None)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("row"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(sketches, pa.binary())],
                ["doc_id", "row", "n_shingles", "node", "sketch"])
    return run


def _fragment_keys(width: int, percent: int):
    """Rows (fragment, node), once for equal sets of one slice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = _Fragments(percent)
        for part in slices(batches, "text"):
            sets = {_identity(g): g for g in _sets(Words(part.column("text"), lower=True), width) if len(g)}
            keys = [plan.keys(g) for g in sets.values()]
            if keys:
                node = np.repeat(np.array(list(sets), np.int64), [len(k) for k in keys])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).astype(np.int64)), pa.array(node)],
                                                 ["fragment", "node"])
    return run


def _first_reached(linked: np.ndarray) -> np.ndarray:
    """The first row that each row of a symmetric matrix of links can reach."""
    root = np.arange(len(linked))
    while True:
        reached = np.minimum(root, np.where(linked, root[None, :], len(root)).min(axis=1))
        if (reached == root).all():
            return root
        root = reached


def _possible(sketches: list[bytes], size: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of sets may be similar enough, going by the bits in which their sketches differ."""
    length = min(map(len, sketches))
    bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, length // 8), axis=0) for s in sketches])
    apart = np.stack([np.bitwise_count(bits ^ one).sum(axis=1, dtype=np.int64) for one in bits])
    return apart * (100 + percent) <= (size[:, None] + size[None, :]) * (100 - percent)


def _sift(percent: int):
    """Compare the sketches of sets that share a fragment: each set with the first one that it may be linked to."""
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("fragment", "ascending"), ("low", "ascending"), ("high", "ascending")])
        key = np.stack([group[c].to_numpy() for c in ("fragment", "low", "high")])
        cuts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
        node, size, block = (group[c].to_numpy() for c in ("node", "n_shingles", "block"))
        sketches, root = group["sketch"].to_pylist(), node.copy()
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(node)]):
            linked = _possible(sketches[a:b], size[a:b], percent)
            if key[1, a] != key[2, a]:
                linked &= block[a:b, None] != block[None, a:b]
            root[a:b] = node[a:b][_first_reached(linked)]
        return pa.table({"a": node[root != node], "b": root[root != node]})
    return run


def _with_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            grams = [g.tobytes() for g in _sets(Words(part.column("text"), lower=True), width)]
            yield pa.RecordBatch.from_arrays(
                [part.column(c) for c in ("node", "copies", "candidates", "blocks")] + [pa.array(grams, pa.binary())],
                ["node", "copies", "candidates", "blocks", "grams"])
    return run


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, summed over fragments of the n-gram order."""
    gram = np.concatenate(sets)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(gram, kind="stable")
    gram, row = gram[order], row[order]
    fresh = np.concatenate([[True], gram[1:] != gram[:-1]])[:len(gram)]
    column = np.cumsum(fresh) - 1
    shared = np.bincount(column)[column] > 1
    row, column = row[shared], np.cumsum(fresh[shared]) - 1
    total = np.zeros((len(sets), len(sets)), np.float64)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COUNTED_AT_ONCE):
        a, b = np.searchsorted(column, [low, low + COUNTED_AT_ONCE])
        held = np.zeros((len(sets), COUNTED_AT_ONCE), np.float32)
        held[row[a:b], column[a:b] - low] = 1
        total += held @ held.T
    return total


def _links(percent: int):
    """Compare the sets of one pair of blocks: each set's links there and the first set it reaches."""
    def run(group: pa.Table) -> pa.Table:
        sets = [np.frombuffer(g, U64) for g in group["grams"].to_pylist()]
        block, copies = group["block"].to_numpy(), group["copies"].to_numpy()
        size = np.array([len(s) for s in sets], np.float64)
        both = overlaps(sets)
        linked = 100 * both >= percent * (size[:, None] + size[None, :] - both)
        if group["low"][0].as_py() != group["high"][0].as_py():
            linked &= block[:, None] != block[None, :]
        np.fill_diagonal(linked, False)
        node = group["node"].to_numpy()
        return pa.table({"node": node, "root": node[_first_reached(linked)], "links": (linked @ copies).astype(np.int64)})
    return run


def _meetings(rows: DataFrame) -> DataFrame:
    """Repeat each row for every pair of blocks, ``low`` and ``high``, that its own block is part of."""
    return (rows.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .drop("blocks", "other"))


def _candidates(fragments: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that connect all sets which share a fragment and may be linked, going by their sketches."""
    inside = Window.partitionBy("fragment")
    shared = (fragments.withColumn("first", F.min("node").over(inside)).withColumn("last", F.max("node").over(inside))
              .where("first != last").select("fragment", "node").distinct().checkpoint())
    # Fragments that the same sets share need one comparison.
    once = (shared.groupBy("fragment").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("members"))
            .groupBy("n", "members").agg(F.min("fragment").alias("fragment"))
            .select("fragment", F.ceil(F.col("n") / SKETCH_BLOCK).cast("int").alias("blocks")))
    met = _meetings(shared.join(once, "fragment")).checkpoint()
    batches = met.count() // SKETCHES_AT_ONCE + 1
    return (met.join(sketches, "node").withColumn("batch", F.pmod(F.xxhash64("fragment", "low", "high"), F.lit(batches)))
            .groupBy("batch").applyInArrow(_sift(percent), "a long, b long").distinct())


def row_key() -> Column:
    """Tells rows apart by their id and text, so also where ids are missing or repeated."""
    return F.xxhash64("doc_id", "text")


def ngram_jaccard_join(docs: DataFrame, width: int = 5, percent: int = 80, keyed: bool = False) -> DataFrame:
    """Link documents whose sets of word n-grams have a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    compared with A-Z lower-cased. Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the least ``doc_id`` reachable over links)
    and ``n_links`` (documents linked with this one); if ``keyed`` also ``row``, its
    ``row_key``, and ``component``, which names its class even where ids are missing
    (NULL without words). Ids may be missing or repeated: rows are linked by their texts,
    and ``component_id`` is NULL where no document within reach has an id.

    A text with fewer than ``width`` words is one n-gram; a NULL, empty or blank
    text has none and is linked with nothing. Equal sets are compared once and
    stand for all their copies. Candidates that share fragments are compared in
    blocks of about 256 sets, so no task holds a large group and no pair of a
    group becomes a row. Equality of sets and n-grams is that of 64-bit hashes.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select("doc_id", "text", row_key().alias("row"))
    known = texts.mapInArrow(_summaries(width), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                                "row long, n_shingles long, node long, sketch binary").checkpoint()
    fragments = texts.mapInArrow(_fragment_keys(width, percent), "fragment long, node long")
    sketches = known.where("node is not null").select("node", "n_shingles", "sketch").dropDuplicates(["node"])
    candidates = connected_components(_candidates(fragments, sketches, percent))

    nodes = known.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.min("row").alias("row"),
                                                               F.count(F.lit(1)).alias("copies"))
    sizes = candidates.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    chosen = (candidates.join(sizes, "component").join(nodes, "node")
              .select("row", "node", "copies", F.col("component").alias("candidates"),
                      "blocks"))
    sets = texts.join(chosen, "row").dropDuplicates(["node"]).mapInArrow(
        _with_sets(width), "node long, copies long, candidates long, blocks int, grams binary")
    links = (_meetings(sets).groupBy("candidates", "low", "high")
             .applyInArrow(_links(percent), "node long, root long, links long").checkpoint())

    joined = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = (nodes.join(joined, "node", "left").join(counted, "node", "left")
                .select("node", "first_id", "copies", F.coalesce("component", "node").alias("component"),
                        F.coalesce("links", F.lit(0)).alias("links")))
    heads = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = labelled.join(heads, "component").select(
        "node", "component", "component_id", (F.col("links") + F.col("copies") - 1).alias("n_links"))
    return known.join(classes, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), *(["row", "component"] if keyed else []))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share nine tenths of their word triples."""
    return ngram_jaccard_join(spark.read.parquet(f"{folder}/documents.parquet"), width=3, percent=90)
