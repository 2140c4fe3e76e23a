"""Encode and decode text with a SentencePiece vocabulary, by a Viterbi search shared between words.

The distinct marked words of a slice, without those known from earlier texts, are sorted, which lines them up as a
depth-first walk through their trie: each word continues the previous one from
their common prefix on, and the forward table of that prefix is used again.
An entry of the table is the last piece of the prefix's segmentation. In a
byte-pair vocabulary a piece may follow another only where merging the two
strings together would leave the boundary standing; exactly one segmentation
of a word has that property throughout, and it is the one merging gives.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.llm.words import slices

MARK = "▁"
MODEL = "piece_bpe_32k.model"
SLICE = 2 << 20
#: Words, and pairs of pieces, that a task keeps what it found about; about 60 MB each.
KNOWN = 400_000
_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


class Vocabulary:
    """Pieces, scores and byte fall-backs of a model; plain data, so it travels with a task."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.ids, self.scores, self.output, self.of_byte = {}, {}, [b""] * size, [0] * 256
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.of_byte[int(piece[3:5], 16)] = i
                self.output[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.ids[piece], self.scores[piece], self.output[i] = i, model.get_score(i), piece.encode()
        # Lengths of the pieces with the same last four characters, longest first; fewer characters may be a piece too.
        sizes: dict[str, set[int]] = {}
        for piece in self.ids:
            if len(piece) > 3:
                sizes.setdefault(piece[-4:], {1, 2, 3}).add(len(piece))
        self.sizes = {ending: tuple(sorted(found, reverse=True)) for ending, found in sizes.items()}


class Segmenter:
    """Cuts words into pieces. Words and what it learns about pairs of pieces are kept for later texts."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.stands: dict[tuple[str, str], bool] = {}
        self.table: dict[str, tuple[int, ...]] = {}

    def learn(self, words: set[str]) -> dict[str, tuple[int, ...]]:
        """A table that holds the piece ids of at least ``words``."""
        if len(self.table) > KNOWN:
            self.table = {word: self.table[word] for word in words & self.table.keys()}
        self.table.update(self.words(sorted(words.difference(self.table))))
        return self.table

    def merged(self, text: str) -> list[str]:
        """The pieces that merging gives: always the best-scored neighbours first, the leftmost of equals."""
        parts, scores = list(text), self.vocabulary.scores
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stands(self, left: str, right: str) -> bool:
        known = self.stands.get((left, right))
        if known is None:
            if len(self.stands) >= KNOWN:
                self.stands.clear()
            known = self.stands[left, right] = self.merged(left + right) == ([left, right] if left else [right])
        return known

    def words(self, words: list[str]) -> dict[str, tuple[int, ...]]:
        """Piece ids of each word; ``words`` are distinct and sorted."""
        ids, sizes, stands, of_byte = self.vocabulary.ids, self.vocabulary.sizes, self.stands, self.vocabulary.of_byte
        found, before, last = {}, "", [""]
        for word in words:
            shared = len(os.path.commonprefix((before, word)))
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for size in sizes.get(word[max(0, end - 4):end], (3, 2, 1)):
                    start = end - size
                    if start < 0:
                        continue
                    piece = word[start:end]
                    if piece in ids or size == 1:
                        known = stands.get((last[start], piece))
                        if known or known is None and self._stands(last[start], piece):
                            last.append(piece)
                            break
            pieces, end = [], len(word)
            while end:
                piece = last[end]
                number = ids.get(piece)
                if number is None:
                    pieces.extend(of_byte[b] for b in reversed(piece.encode()))
                else:
                    pieces.append(number)
                end -= len(piece)
            found[word] = tuple(reversed(pieces))
            before = word
        return found


def _encode(vocabulary: Vocabulary, carry: tuple[str, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(vocabulary)
        for part in slices(batches, "text", SLICE):
            texts = [_WORD.findall(MARK + t.replace(" ", MARK)) if t else [] for t in part.column("text").to_pylist()]
            words = pa.array(chain.from_iterable(texts), pa.large_string()).dictionary_encode()
            kinds = words.dictionary.to_pylist()
            table = segmenter.learn(set(kinds))
            found = [table[word] for word in kinds]
            # Arrow repeats the pieces of each kind of word where the texts have it.
            flat = pa.array(found, pa.list_(pa.int32())).take(words.indices).flatten()
            size = np.fromiter(map(len, found), np.int64, len(found))[words.indices.to_numpy()]
            ends = np.concatenate([[0], np.cumsum(size)])[np.cumsum([0, *map(len, texts)])]
            pieces = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), flat)
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in carry), pieces], [*carry, "pieces"])
    return run


def _decode(vocabulary: Vocabulary, carry: tuple[str, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output = pa.array(vocabulary.output, pa.large_binary())
        for part in batches:
            lists = part.column("pieces")
            spelt = output.take(lists.flatten())
            _, starts, data = spelt.buffers()
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            ends = np.frombuffer(starts, np.int64)[np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])].tolist() if len(spelt) \
                else [0] * (part.num_rows + 1)
            raw = memoryview(data or b"")
            texts = [str(raw[a:b], "utf-8", "replace").replace(MARK, " ")[1:] for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in carry), pa.array(texts, pa.string())],
                                             [*carry, "text"])
    return run


def _schema(frame: DataFrame, carry: tuple[str, ...]) -> str:
    return "".join(f"`{c}` {frame.schema[c].dataType.simpleString()}, " for c in carry)


def model_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def encode(docs: DataFrame, model: str, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Piece ids of every whole text: the columns in ``carry`` and ``pieces``, one row per input row.

    NULL and empty texts have no pieces. Characters outside the vocabulary become
    one piece per UTF-8 byte. The model file is read once, where the job starts.
    """
    return docs.select(*carry, "text").mapInArrow(_encode(Vocabulary(model), carry), _schema(docs, carry) + "pieces array<int>")


def decode(encoded: DataFrame, model: str, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The texts that ``pieces`` spell: the inverse of ``encode``, but that NULL comes back as an empty text
    and the word mark U+2581, where a text holds it, as a space."""
    return encoded.select(*carry, "pieces").mapInArrow(_decode(Vocabulary(model), carry), _schema(encoded, carry) + "text string")


def round_trip(docs: DataFrame, model: str, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``encode`` and ``decode`` in one pass: the columns in ``carry``, ``pieces``, and the ``text`` that they spell."""
    vocabulary = Vocabulary(model)
    there, back = _encode(vocabulary, carry), _decode(vocabulary, (*carry, "pieces"))
    return docs.select(*carry, "text").mapInArrow(lambda batches: back(there(batches)),
                                                  _schema(docs, carry) + "pieces array<int>, text string")


def corpus_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The whole corpus as piece ids, with a hash of each text decoded from them."""
    found = round_trip(spark.read.parquet(f"{folder}/documents.parquet"), model_path())
    return found.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces",
                        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
