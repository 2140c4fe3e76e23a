"""Mine hard negatives with a multiway hyperplane tree in the manner of GNAT.

Each node of the tree has a few split points, and a vector belongs to the
nearest one's subtree. A split point knows the range of its distances to the
vectors of every sibling's subtree. A search for all vectors whose distance to
an anchor lies in a window compares these ranges with the anchor's distance to
the split point and leaves out every subtree that can't hold one. What remains
are leaves, whose vectors are all compared.

Scores are inner products. With one more coordinate all vectors get the same
length, and then a window of scores is a window of distances.

The tree grows from a bounded sample, but its ranges cover all vectors, so the
sample decides how much can be left out and never what is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mallpulse.llm.vectors import common_length, complete
from mallpulse.session import checkpoint_root

FANOUT = 8
#: Vectors from which the tree grows, and below which a node of it becomes a leaf.
SAMPLE, LEAF = 4096, 64
#: Vectors of one block of a leaf, and anchors compared with it at once.
BLOCK, GROUP = 4096, 256
#: No vector may have a squared length of this or more, so that scores are exact; as a bound, it lets every score pass.
TOO_LONG = 1 << 50
_BLOCK_SCHEMA = "leaf int, part int, ids array<long>, labels array<long>, x binary"
_VISIT_SCHEMA = ("leaf int, part int, anchors array<long>, anchor_labels array<long>, anchor_x binary, low array<long>, "
                 "high array<long>")


class Node:
    """Split points of one node, their subtrees, and the distance range of each point to each subtree."""

    def __init__(self, splits: np.ndarray):
        self.splits = splits
        self.children: list[Node | int] = []
        self.low = np.full((len(splits), len(splits)), np.inf)
        self.high = np.full((len(splits), len(splits)), -np.inf)


class Tree:
    """The tree over vectors of ``length`` entries whose squared norm is at most ``bound``."""

    def __init__(self, sample: np.ndarray, bound: float):
        self.bound, self.length, self.rounding = bound, sample.shape[1], 1e-6 * np.sqrt(bound) + 1e-9
        self.nodes: list[Node] = []
        #: For every leaf the nodes above it, each with the number of the subtree taken.
        self.paths: list[list[tuple[int, int]]] = []
        self.root = self._grow(self.lift(sample), [])

    def lift(self, x: np.ndarray) -> np.ndarray:
        """Add the coordinate that makes all vectors equally long."""
        x = x.astype(float)
        return np.column_stack([x, np.sqrt(np.maximum(self.bound - np.square(x).sum(axis=1), 0))])

    def _grow(self, points: np.ndarray, path: list[tuple[int, int]]) -> Node | int:
        splits, nearest = [0], distances(points, points[:1])[:, 0]
        while len(points) > LEAF and len(splits) < FANOUT and nearest.max() > self.rounding:
            splits.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, distances(points, points[splits[-1:]])[:, 0])
        if len(splits) == 1:
            self.paths.append(path)
            return len(self.paths) - 1
        node, number = Node(points[splits]), len(self.nodes)
        self.nodes.append(node)
        owner = distances(points, node.splits).argmin(axis=1)
        node.children = [self._grow(points[owner == j], [*path, (number, j)]) for j in range(len(splits))]
        return node

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        x, found = self.lift(x), np.zeros(len(x), np.int32)

        def descend(node: Node | int, rows: np.ndarray) -> None:
            if isinstance(node, int):
                found[rows] = node
            elif len(rows):
                owner = distances(x[rows], node.splits).argmin(axis=1)
                for j, child in enumerate(node.children):
                    descend(child, rows[owner == j])
        descend(self.root, np.arange(len(x)))
        return found

    def reached(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which leaves may hold a vector whose score with an anchor lies between ``low`` and ``high``."""
        anchors = anchors.astype(float)
        size = np.square(anchors).sum(axis=1) + self.bound
        near = np.sqrt(np.maximum(size - 2.0 * high, 0)) - self.rounding
        far = np.sqrt(np.maximum(size - 2.0 * low, 0)) + self.rounding
        anchors = np.column_stack([anchors, np.zeros(len(anchors))])
        found = np.zeros((len(anchors), len(self.paths)), bool)

        def descend(node: Node | int, rows: np.ndarray) -> None:
            if isinstance(node, int):
                found[rows, node] = True
            elif len(rows):
                away = distances(anchors[rows], node.splits)[:, :, None]
                inner, outer = near[rows, None, None], far[rows, None, None]
                kept = ((away + node.high >= inner) & (away - node.high <= outer) & (node.low - away <= outer)).all(axis=1)
                for j, child in enumerate(node.children):
                    descend(child, rows[kept[:, j]])
        descend(self.root, np.flatnonzero(low <= high))
        return found


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of ``x`` to every row of ``y``."""
    return np.sqrt(np.maximum(np.square(x).sum(axis=1)[:, None] + np.square(y).sum(axis=1) - 2 * x @ y.T, 0))


def squared_length(vector: str) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))


def _matrix(column: pa.Array, length: int, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, length)


def _place(tree: Tree, kind: str):
    """Find each vector's leaf and store the vector in as few bytes as it needs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column("vector").flatten().to_numpy().reshape(-1, tree.length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tree.leaves(x)), *(batch.column(c) for c in ("vec_id", "label", "anchor")),
                     pa.array([row.tobytes() for row in x.astype(kind)])], ["leaf", "vec_id", "label", "anchor", "x"])
    return run


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join neighbouring vectors of one leaf into blocks."""
    part = TaskContext.get().partitionId()
    for batch in batches:
        leaf = batch.column("leaf").to_numpy()
        heads = np.flatnonzero(np.diff(leaf, prepend=-1))
        for start, end in zip(heads, np.append(heads[1:], len(leaf))):
            for at in range(start, end, BLOCK):
                rows = batch.slice(at, min(BLOCK, end - at))
                whole = pa.array([0, rows.num_rows], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([leaf[at]], pa.int32()), pa.array([part], pa.int32()),
                     *(pa.ListArray.from_arrays(whole, rows.column(c)) for c in ("vec_id", "label")),
                     pa.array([b"".join(rows.column("x").to_pylist())])], ["leaf", "part", "ids", "labels", "x"])


def _ranges(tree: Tree, kind: str):
    """Least and greatest distance of the split points above a leaf to the vectors in it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for leaf, x in zip(batch.column("leaf").to_pylist(), batch.column("x")):
                x = tree.lift(_matrix(pa.array([x.as_py()]), tree.length, kind))
                for node, subtree in tree.paths[leaf]:
                    away = distances(tree.nodes[node].splits, x)
                    found += [(node, i, subtree, low, high) for i, (low, high) in enumerate(zip(away.min(axis=1), away.max(axis=1)))]
            names = ["node", "split", "subtree", "low", "high"]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in found], pa.schema(
                [(name, pa.int64()) for name in names[:3]] + [(name, pa.float64()) for name in names[3:]]))
    return run


def _visit(tree: Tree, kind: str, parts: dict[int, list[int]], home: bool):
    """Send groups of anchors to the leaves that they must search: their own, or all others that a window reaches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, GROUP):
                group = batch.slice(at, GROUP)
                x = _matrix(group.column("x"), tree.length, kind)
                low, high = (group.column(c).flatten().to_numpy().reshape(len(x), -1) for c in ("low", "high"))
                own = np.zeros((len(x), len(tree.paths)), bool)
                own[np.arange(len(x)), group.column("leaf").to_numpy()] = True
                if not home:
                    windows = low.shape[1]
                    reached = tree.reached(np.repeat(x, windows, axis=0), low.ravel(), high.ravel())
                    own = reached.reshape(len(x), windows, -1).any(axis=1) & ~own
                for leaf in np.flatnonzero(own.any(axis=0)).tolist():
                    rows = np.flatnonzero(own[:, leaf])
                    ids, labels = (pa.array([group.column(c).take(pa.array(rows)).to_pylist()]) for c in ("vec_id", "label"))
                    sent = [ids, labels, pa.array([x[rows].tobytes()]), pa.array([low[rows].ravel()]), pa.array([high[rows].ravel()])]
                    for part in parts.get(leaf, []):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([leaf], pa.int32()), pa.array([part], pa.int32()), *sent],
                            ["leaf", "part", "anchors", "anchor_labels", "anchor_x", "low", "high"])
    return run


def _compare(length: int, kind: str, same_label: bool, k: int):
    """The ``k`` best vectors of a block for every anchor and window sent to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                def column(name: str) -> np.ndarray:
                    return batch.column(name).slice(i, 1).flatten().to_numpy()
                ids, anchors = column("ids"), column("anchors")
                x, y = (_matrix(batch.column(c).slice(i, 1), length, kind).astype(float) for c in ("anchor_x", "x"))
                score = (x @ y.T).astype(np.int64)
                eligible = (column("anchor_labels")[:, None] == column("labels")) == same_label
                eligible &= anchors[:, None] != ids
                # Blocks are sorted by id, so one number orders by score and then by id. The sentinel comes last.
                order = np.where(eligible, -score * BLOCK + np.arange(len(ids)), np.iinfo(np.int64).max)
                order.sort(axis=1)
                low, high = (column(c).reshape(len(anchors), -1) for c in ("low", "high"))
                for window in range(low.shape[1]):
                    first = (order < -high[:, window, None] * BLOCK).sum(axis=1)
                    place = first[:, None] + np.arange(k)
                    best = np.take_along_axis(order, np.minimum(place, len(ids) - 1), axis=1)
                    score = -(best // BLOCK)
                    found = (place < len(ids)) & (best < np.iinfo(np.int64).max) & (score >= low[:, window, None])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(anchors, found.sum(axis=1))), pa.array(np.full(found.sum(), window, np.int32)),
                         pa.array(ids[best[found] % BLOCK]), pa.array(score[found])], ["vec_id", "window", "found", "score"])
    return run


class Index:
    """All usable vectors, in blocks by leaf, and the tree that finds them."""

    def __init__(self, vectors: DataFrame, length: int):
        bound = vectors.agg(F.max(squared_length("vector"))).first()[0]
        self.kind = "<i2" if bound < 1 << 30 else "<i4"
        sample = vectors.select("vector", F.xxhash64("vec_id", "vector").alias("order")).orderBy("order").limit(SAMPLE)
        self.tree = Tree(np.array([row.vector for row in sample.collect()], np.int64), bound)
        placed = vectors.mapInArrow(_place(self.tree, self.kind), "leaf int, vec_id long, label long, anchor boolean, x binary")
        self.placed = placed.checkpoint()
        # Ranges of leaf and id cut a leaf that holds much of the table into several parts.
        self.blocks = (self.placed.repartitionByRange("leaf", "vec_id").sortWithinPartitions("leaf", "vec_id")
                       .select("leaf", "vec_id", "label", "x").mapInArrow(_pack, _BLOCK_SCHEMA).checkpoint())
        ranges = self.blocks.select("leaf", "x").mapInArrow(
            _ranges(self.tree, self.kind), "node long, split long, subtree long, low double, high double")
        for row in ranges.groupBy("node", "split", "subtree").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect():
            node = self.tree.nodes[row.node]
            node.low[row.split, row.subtree], node.high[row.split, row.subtree] = row.low, row.high
        self.parts: dict[int, list[int]] = {}
        for row in self.blocks.select("leaf", "part").distinct().collect():
            self.parts.setdefault(row.leaf, []).append(row.part)

    def search(self, requests: DataFrame, same_label: bool, k: int) -> DataFrame:
        """The ``k`` best vectors of each window: ``vec_id`` of the anchor, ``window``, ``found``, ``score`` and ``rank``.

        ``requests`` has the columns of ``placed`` and the windows' bounds ``low`` and ``high``
        as lists. An anchor's own leaf comes first. If it fills a window, only
        what scores as high is looked for elsewhere.
        """
        best = Window.partitionBy("vec_id", "window").orderBy(F.desc("score"), "found")

        def matches(rows: DataFrame, home: bool) -> DataFrame:
            visits = rows.mapInArrow(_visit(self.tree, self.kind, self.parts, home), _VISIT_SCHEMA)
            return visits.join(self.blocks, ["leaf", "part"]).mapInArrow(
                _compare(self.tree.length, self.kind, same_label, k), "vec_id long, window int, found long, score long"
            ).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        near = matches(requests, True).checkpoint()
        full = near.where(F.col("rank") == k).groupBy("vec_id").agg(
            F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("least"))

        def raised(low: Column, window: Column) -> Column:
            return F.greatest(low, F.coalesce(F.col("least")[window], low))
        rest = requests.join(full, "vec_id", "left").withColumn("low", F.transform("low", raised)).drop("least")
        return near.unionByName(matches(rest, False)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and positive, the best-scoring vectors of other labels that score clearly less than the positive.

    ``vectors`` needs ``vec_id`` and ``label`` (whole numbers), ``vector`` (an array of
    whole numbers, embeddings in fixed point) and ``anchor``, true for the rows to
    search for. A score is the inner product with the anchor; equal scores go by id.
    An anchor's positives are its best ``positives`` other vectors of its label. A
    negative has another label and scores ``low`` to ``high`` percent of the positive.
    Returns the first ``negatives`` of each: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id, a label or a complete vector take no part, nor do vectors of
    another number of entries than most or a squared length of 2**50 or more. Repeated rows count each time, but never as partners
    of an anchor of their id; an id with several anchor rows is searched for once, with the
    least of them. A positive that scores less than 0 has no negatives.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    usable = vectors.where(complete("vector") & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.col("vector").cast("array<long>").alias("vector"), F.coalesce("anchor", F.lit(False)).alias("anchor")
    ).where(squared_length("vector") < TOO_LONG)
    common = common_length(usable, "vector")
    if common is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
                                         "negative_score long")
    index = Index(usable.where(F.size("vector") == common[0]), common[0])
    anchors = index.placed.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "x", "leaf")).alias("row")).select(
        "vec_id", "row.*").repartitionByRange("leaf", "vec_id")
    everything = anchors.withColumns({"low": F.array(F.lit(-TOO_LONG)), "high": F.array(F.lit(TOO_LONG))})
    best = index.search(everything, True, positives).checkpoint()

    partners = best.groupBy("vec_id").agg(F.array_sort(F.collect_list(F.struct("rank", "found", "score"))).alias("partners"))
    windows = anchors.join(partners, "vec_id").select(
        *anchors.columns, F.transform("partners", lambda p: F.ceil(p["score"] * low / 100)).alias("low"),
        F.transform("partners", lambda p: F.floor(p["score"] * high / 100)).alias("high"))
    found = index.search(windows, False, negatives)
    named = best.select("vec_id", (F.col("rank") - 1).alias("window"), F.col("found").alias("positive_id"),
                        F.col("score").alias("positive_score"))
    return found.join(named, ["vec_id", "window"]).select(
        F.col("vec_id").alias("anchor_id"), "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
