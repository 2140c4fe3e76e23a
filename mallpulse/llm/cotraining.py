"""Quality classifier by co-training: a text view and a metadata view teach each other.

Both views learn from a bounded sample of labelled documents. In each round both
views score all unlabelled documents, and each also learns from a bounded
sample of those of which the other one is certain. Held-out labels then calibrate each
view and weigh the two into one score, and every document of the corpus is
scored where it lies.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.llm.words import U64, Words, slices
from mallpulse.session import checkpoint_root

#: Features of a text take many times its bytes, so few are computed at once.
SLICE = 1 << 20
PAIRS = 512
TEXT_WIDTH = PAIRS + 5
META_WIDTH = 64 + 16 + 1
_PAIR = ((np.arange(65536, dtype=np.uint64) * U64(0x9E3779B97F4A7C15)) >> U64(55)).astype(np.int64)


def text_features(column: pa.Array) -> np.ndarray:
    """Hashed frequencies of byte pairs, word length, and how much words and lines repeat."""
    words = Words(column, lower=False)
    data, n = words.data.astype(np.int64), len(words.offsets) - 1
    size = np.diff(words.offsets)
    text = np.repeat(np.arange(n), size)
    held = np.bincount(text[:-1] * PAIRS + _PAIR[data[:-1] * 256 + data[1:]], minlength=n * PAIRS)[:n * PAIRS] \
        if len(data) > 1 else np.zeros(n * PAIRS)
    out = np.zeros((n, TEXT_WIDTH), np.float32)
    out[:, :PAIRS] = np.sqrt(held.reshape(n, PAIRS) / np.maximum(size, 1)[:, None])
    for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
        if a == b:
            continue
        own = words.hash[a:b]
        once, often = np.unique(own, return_counts=True)
        breaks = np.flatnonzero(words.data[words.offsets[i]:words.offsets[i + 1]] == 10)
        heads = own[np.unique(np.searchsorted(words.start[a:b] - words.offsets[i], breaks)).clip(0, b - a - 1)]
        out[i, PAIRS:] = (len(once) / (b - a), often.max() / (b - a), size[i] / (b - a) / 10,
                          len(np.unique(heads)) / max(1, len(heads)), np.log1p(b - a) / 10)
    return out


def metadata_features(source: list, lang: list, n_chars: list) -> np.ndarray:
    """Hashed source and language, and the stated length; none of the text itself."""
    out = np.zeros((len(source), META_WIDTH), np.float32)
    rows = np.arange(len(source))
    out[rows, [zlib.crc32(repr(s).encode()) % 64 for s in source]] = 1
    out[rows, [64 + zlib.crc32(repr(s).encode()) % 16 for s in lang]] = 1
    out[:, 80] = np.log1p([max(0, n or 0) for n in n_chars]) / 10
    return out


@dataclass
class Linear:
    """Logistic regression on standardised features."""

    weight: np.ndarray
    bias: float

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 400) -> Linear:
        if not len(y):
            return cls(np.zeros(x.shape[1], np.float32), 0.0)
        mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-3
        z = np.hstack([(x - mean) / spread, np.ones((len(x), 1), np.float32)]).astype(np.float32)
        rate = 4.0 / (np.linalg.norm(z, 2) ** 2 / len(y) + penalty)
        w = ahead = np.zeros(z.shape[1], np.float32)
        for k in range(steps):
            slope = z.T @ (1 / (1 + np.exp(-np.clip(z @ ahead, -30, 30))) - y) / len(y) + penalty * ahead
            after = ahead - rate * slope
            ahead, w = after + k / (k + 3) * (after - w), after
        return cls((w[:-1] / spread).astype(np.float32), float(w[-1] - (w[:-1] * mean / spread).sum()))

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip(x @ self.weight + self.bias, -30, 30)


@dataclass
class Model:
    """Two views and the weights that calibrate and join them."""

    text: Linear
    metadata: Linear
    calibrated: tuple[Linear, Linear]
    joint: Linear

    def scores(self, text: np.ndarray, metadata: np.ndarray) -> list[np.ndarray]:
        """Chance of good quality by text, by metadata, and by both."""
        views = np.stack([c.logit(v.logit(x)[:, None]) for c, v, x in zip(
            self.calibrated, (self.text, self.metadata), (text, metadata))], axis=1)
        return [1 / (1 + np.exp(-v)) for v in (views[:, 0], views[:, 1], self.joint.logit(views))]


#: Text features, metadata features and verdicts of some documents.
Lesson = tuple[np.ndarray, np.ndarray, np.ndarray]
Draw = Callable[[list[Linear], float, int], list[Lesson]]


def co_train(text: np.ndarray, metadata: np.ndarray, label: np.ndarray, draw: Draw | None = None, rounds: int = 3,
             most: int = 600, certain: float = 0.95) -> Model:
    """Fit both views; ``label`` is 1, 0 or -1 for unlabelled rows.

    A fifth of the labelled rows is kept apart to calibrate. In each round, each
    view hands the other a sample of the unlabelled documents to which it gives a
    chance of ``certain`` or more of being good, or of being bad: ``most`` in the
    first round, twice as many in the second, and so on. The samples are drawn
    afresh each time. ``draw(views, sure, most)`` returns both views' samples, each
    as text features, metadata features and verdicts; without it they come from the unlabelled rows.
    """
    known, pool = np.flatnonzero(label >= 0), np.flatnonzero(label < 0)
    held, train = known[::5], known[np.arange(len(known)) % 5 != 0]
    if not len(train):
        held = train = known
    views = (text, metadata)

    def from_rows(fitted: list[Linear], sure: float, most: int) -> list[Lesson]:
        lessons = []
        for view, x in zip(fitted, views):
            logit = view.logit(x[pool])
            chosen = np.flatnonzero(np.abs(logit) >= sure)[:most]
            lessons.append((text[pool[chosen]], metadata[pool[chosen]], logit[chosen] > 0))
        return lessons

    fitted = [Linear.fit(x[train], label[train]) for x in views]
    for k in range(rounds if len(np.unique(label[train])) > 1 else 0):
        by_text, by_metadata = (draw or from_rows)(fitted, np.log(certain / (1 - certain)), most * (k + 1))
        fitted = [Linear.fit(np.vstack([x[train], lesson[i]]), np.concatenate([label[train], lesson[2]]))
                  for i, (x, lesson) in enumerate(zip(views, (by_metadata, by_text)))]
    logits = [v.logit(x[held])[:, None] for v, x in zip(fitted, views)]
    calibrated = tuple(Linear.fit(z, label[held]) for z in logits)
    both = np.hstack([c.logit(z)[:, None] for c, z in zip(calibrated, logits)])
    return Model(*fitted, calibrated, Linear.fit(both, label[held]))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text", SLICE):
        meta = metadata_features(*(part.column(c).to_pylist() for c in ("source", "lang", "n_chars")))
        yield pa.RecordBatch.from_arrays(
            [part.column("quality"), pa.array([x.tobytes() for x in text_features(part.column("text"))], pa.binary()),
             pa.array([x.tobytes() for x in meta], pa.binary())], ["quality", "text", "metadata"])


def _viewed(docs: DataFrame, *carry: str) -> DataFrame:
    return docs.select(*carry, "text", "source", "lang", F.col("n_chars").cast("long").alias("n_chars"))


def _matrices(docs: DataFrame, chosen: DataFrame) -> Lesson:
    """Features and ``quality`` of the chosen documents; ``chosen`` must be bounded."""
    sample = _viewed(docs, "doc_id").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").drop("doc_id")
    found = sample.mapInArrow(_features, "quality int, text binary, metadata binary").toArrow()
    text, metadata = (np.frombuffer(b"".join(found[name].to_pylist()), np.float32).reshape(-1, width)
                      for name, width in (("text", TEXT_WIDTH), ("metadata", META_WIDTH)))
    return text, metadata, found["quality"].to_numpy()


def certain_documents(docs: DataFrame, labels: DataFrame, views: list[Linear], sure: float, most: int) -> list[DataFrame]:
    """For each view ``doc_id, quality`` of at most ``most`` documents of which it is certain, the least by a hash of their id.

    All documents without a label are scored where they lie.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE):
            meta = metadata_features(*(part.column(c).to_pylist() for c in ("source", "lang", "n_chars")))
            logits = [v.logit(x).astype(np.float64) for v, x in zip(views, (text_features(part.column("text")), meta))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, logits)], ["doc_id", "by_text", "by_metadata"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = (_viewed(docs.where("doc_id is not null"), "doc_id").mapInArrow(run, f"doc_id {kind}, by_text double, by_metadata double")
              .where(F.greatest(F.abs("by_text"), F.abs("by_metadata")) >= sure)
              .join(labels.select("doc_id"), "doc_id", "left_anti").checkpoint())
    return [scored.where(F.abs(c) >= sure).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
            .select("doc_id", (F.col(c) > 0).cast("int").alias("quality")) for c in ("by_text", "by_metadata")]


def fit(docs: DataFrame, labels: DataFrame, labelled: int = 6000) -> Model:
    """Fit on at most ``labelled`` labelled documents, the least by a hash of their id, and on all unlabelled ones.

    ``labels`` needs ``doc_id`` and ``quality`` (1 good, 0 bad; others are ignored).
    A document labelled both ways is not used. Without labels every score is one half.
    """
    checkpoint_root(docs.sparkSession)
    clean = (labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id")
             .agg(F.min("quality").alias("quality"), F.max("quality").alias("most")).where("quality = most").drop("most"))
    taught = clean.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled)

    def draw(views: list[Linear], sure: float, most: int) -> list[Lesson]:
        return [_matrices(docs, chosen) for chosen in certain_documents(docs, labels, views, sure, most)]

    return co_train(*_matrices(docs, taught), draw)


def score(docs: DataFrame, model: Model, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Score every whole text: the columns in ``carry``, ``text_score``, ``metadata_score`` and ``score``.

    Scores are chances of good quality. NULL texts count as empty, NULL metadata
    as values of their own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE):
            meta = metadata_features(*(part.column(c).to_pylist() for c in ("source", "lang", "n_chars")))
            found = model.scores(text_features(part.column("text")), meta)
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in carry), *(pa.array(s, pa.float64()) for s in found)],
                                             [*carry, "text_score", "metadata_score", "score"])

    kinds = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in carry)
    viewed = docs.select(*dict.fromkeys([*carry, "text", "source", "lang", "n_chars"]))
    return viewed.mapInArrow(run, kinds + "text_score double, metadata_score double, score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document in the corpus, learnt from the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score(docs, model).withColumn("kept", F.col("score") >= 0.5)
