"""Language-model scores from a probabilistic suffix tree over words.

A context (the last words before a token, of any number up to a limit) becomes a
state only if it is common enough and the words after it differ clearly from
those after the next shorter state. Each token is scored by the longest state
that ends the text so far. Below the words, a second tree over their bytes
learns from each kind of word once, so it knows how new words are spelt, and its
chances smooth the word counts.

Both trees grow in groups that Spark deals out: a context and the shorter ones it
falls back on end in the same word (or the same two bytes), so all that follows
that word is counted and scored in one task, and sums go back to the texts by way
of their slice of the corpus. What follows a very common word is counted in tables
and joined instead. Groups are made in shares of the last words, one after the
other, and only one share takes up disk at a time. Their rows hold many values
each, packed into binary columns.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.llm.words import SLICE_BYTES, U64, Words, mix, slices
from mallpulse.session import checkpoint_root

FOLDS, HELD_OUT = 7, 2
#: Most words, and most bytes within a word, that a context holds.
WORDS_BACK, BYTES_BACK = 2, 6
#: Least number of training tokens that follow a context for it to become a state.
LEAST = 4
#: Least gain in log-likelihood (nats, over all its occurrences) for a context to become a state.
DIVERGENCE = 6.0
PRIOR = 5.0
END, START = 256, 32
_END_OF_TEXT, _START_OF_TEXT = U64(0x8F1BBCDCBFA53E0B), U64(0x5BE0CD19137E2179)
_STEP = U64(0xD6E8FEB86659FD93)
#: Parts into which the bytes of words are dealt.
GROUPS = 256
#: Parts into which contexts are dealt by their last word. More parts need less disk and read the tokens more often.
SHARES = 8
#: Tokens, or kinds of tokens, that a task takes up at once, more or less.
GROUP = 1 << 18
#: Training tokens after one word from which on they are shared out among tasks.
COMMON = 4_000_000
_SUMS = "slice long, text binary, score binary"


def _held_out(doc_id: int | None) -> bool:
    return zlib.crc32(str("" if doc_id is None else doc_id).encode()) % FOLDS == HELD_OUT


def _learnt(part: pa.RecordBatch) -> np.ndarray:
    return np.array([not _held_out(i) for i in part.column("doc_id").to_pylist()])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Kinds of words in a slice, with their spelling and how often training texts hold them."""
    for part in slices(batches, "text"):
        words = Words(part.column("text"), lower=True)
        kinds, places, kind = np.unique(words.hash, return_index=True, return_inverse=True)
        count = np.bincount(kind, np.repeat(_learnt(part), np.diff(words.first)), len(kinds)).astype(np.int64)
        raw = words.data.tobytes().lower()
        spelt = [raw[a:b] for a, b in zip(words.start[places].tolist(), words.end[places].tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(kinds.astype(np.int64)), pa.array(spelt, pa.binary()), pa.array(count)],
                                         ["word", "spelling", "n"])


def _packed(values: np.ndarray, size: np.ndarray) -> pa.Array:
    """One binary value for each row, with the next ``size`` values end to end."""
    ends = (np.append(0, np.cumsum(size)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(values.tobytes())])


def _unpacked(rows: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows[name].to_pylist()), kind)


def _dealt(number: int, group: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each group of a slice's values, which keep their order."""
    order = np.argsort(group, kind="stable")
    groups, size = np.unique(group, return_counts=True)
    return pa.RecordBatch.from_pydict({"slice": np.full(len(groups), number), "part": groups.astype(np.int64)}
                                      | {name: _packed(x[order], size) for name, x in columns.items()})


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    return enumerate(slices(batches, "text", 2 * SLICE_BYTES), TaskContext.get().partitionId() << 32)


def _with_ends(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a slice's tokens, and how many each text has."""
    words = Words(part.column("text"), lower=True)
    return np.insert(words.hash, words.first[1:], _END_OF_TEXT), np.diff(words.first) + 1


def _before(tokens: np.ndarray, place: np.ndarray, rows: np.ndarray, k: int, start: np.unsignedinteger = _START_OF_TEXT) -> np.ndarray:
    """The token ``k`` places before each of some rows; ``place`` is their place in the text."""
    return np.where(place >= k, tokens[np.maximum(rows - k, 0)], start)


def _tokens(part: pa.RecordBatch, back: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Tokens after a common word: text, a hash of the last ``back`` words, and of the token after its last 0 to ``back``."""
    tokens, size = _with_ends(part)
    text, rows = np.repeat(np.arange(part.num_rows), size), np.arange(len(tokens))
    place = rows - (np.cumsum(size) - size)[text]
    rows = np.flatnonzero(np.isin(_before(tokens, place, rows, 1), common))
    text, place, token = text[rows], place[rows], tokens[rows]
    context, grams = np.zeros(len(rows), U64), [token]
    for k in range(1, back + 1):
        context = mix(context * _STEP + _before(tokens, place, rows, k))
        grams.append(mix(context * _STEP + token + U64(k)))
    return text, context, grams


def _followers(back: int, common: np.ndarray):
    """How often training texts hold each token after its last ``back`` words; 0 if only others do."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            text, context, grams = _tokens(part, back, common)
            kinds, places, kind = np.unique(grams[back], return_index=True, return_inverse=True)
            count = np.bincount(kind, _learnt(part)[text], len(kinds)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(x.astype(np.int64)) for x in (kinds, context[places], grams[back - 1][places])), pa.array(count)],
                ["gram", "context", "shorter", "n"])
    return run


def _postings(back: int, common: np.ndarray):
    """One row for each token and context in a slice with the text of every occurrence."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in _numbered(batches):
            text, _, grams = _tokens(part, back, common)
            order = np.argsort(grams[back], kind="stable")
            gram, text = grams[back][order], text[order].astype(np.uint16)
            first = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]])[:len(gram)])
            ends = np.append(first, len(order)).astype(np.int32) * 2
            texts = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(text.tobytes())])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(first), number)), pa.array(gram[first].astype(np.int64)), texts],
                                             ["slice", "gram", "texts"])
    return run


def _in_parts(tokens: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The kinds of tokens part by part, the part of each, and the tokens as places among those kinds."""
    kinds, codes = np.unique(tokens, return_inverse=True)
    part = kinds.astype(np.int64) % parts
    order = np.argsort(part, kind="stable")
    place = np.empty(len(kinds), np.uint32)
    place[order] = np.arange(len(kinds))
    return kinds[order], part[order], place[codes]


def _kinds(parts: int):
    """The kinds of tokens in each slice, dealt by their hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in _numbered(batches):
            kinds, parts_of, _ = _in_parts(_with_ends(part)[0], parts)
            yield _dealt(number, parts_of, kinds=kinds)
    return run


def _look_up(parts: int, narrow: type):
    """Counts, chances and numbers of the kinds of tokens that slices ask for. Numbers run through all parts, so they are small."""
    def run(asked: pa.Table, table: pa.Table) -> pa.Table:
        known, kinds = table["gram"].to_numpy(), _unpacked(asked, "kinds", np.int64)
        order = np.argsort(known)
        place = np.searchsorted(known, kinds, sorter=order)
        rows, size = order[place], pc.binary_length(asked["kinds"]).to_numpy() // 8
        number = place * parts + np.repeat(asked["part"].to_numpy(), size)
        return pa.table({"slice": asked["slice"], "part": asked["part"], "seen": _packed(table["seen"].to_numpy()[rows], size),
                         "score": _packed(table["score"].to_numpy()[rows], size), "number": _packed(number.astype(narrow), size)})
    return run


def _codes(parts: int):
    """One row for each slice: its texts, and their tokens as places among its kinds of tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in _numbered(batches):
            tokens, size = _with_ends(part)
            codes, one = _in_parts(tokens, parts)[2], lambda x: _packed(x, np.array([len(x)]))
            yield pa.RecordBatch.from_pydict({
                "slice": [number], "doc_id": pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("doc_id")),
                "size": one(size), "learnt": one(_learnt(part)), "codes": [pa.compress(codes, "zstd", asbytes=True)]})
    return run


def _read_codes(row: pa.Table, size: np.ndarray) -> np.ndarray:
    return np.frombuffer(pa.decompress(row["codes"][0].as_py(), 4 * int(size.sum()), "zstd"), np.uint32)


def _with_chances(total: int, kinds_learnt: int, most: int):
    """Slices with the chance and number of each kind of token, if it is seen over ``most`` times, and each text's known tokens and sum of add-one chances."""
    def run(rows: pa.Table, found: pa.Table) -> pa.Table:
        # In the order of parts they are in the order of the slice's kinds.
        found = found.sort_by("part")
        size, seen = _unpacked(rows, "size", np.int64), _unpacked(found, "seen", np.int64)
        codes = _read_codes(rows, size)
        first, base = np.cumsum(size) - size, np.log10((seen + 1) / (total + kinds_learnt + 1))
        for name, x in (("known", np.add.reduceat((seen > 0)[codes].astype(np.int64), first)), ("base", np.add.reduceat(base[codes], first)),
                        ("common", seen > most)):
            rows = rows.append_column(name, _packed(x, np.array([len(x)])))
        for name in ("score", "number"):
            rows = rows.append_column(name, pa.array([b"".join(found[name].to_pylist())], pa.binary()))
        return rows
    return run


def _branches(share: int, parts: int, narrow: type, starts: bool):
    """Tokens whose previous word is in the share and not a common one, dealt by that word; with ``starts`` also the first ones of texts.

    Tokens are given by their numbers, and the start of a text by the largest one.
    """
    start = narrow(np.iinfo(narrow).max)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (pa.table(batch.slice(i, 1)) for i in range(batch.num_rows)):
                size, number = _unpacked(row, "size", np.int64), _unpacked(row, "number", narrow)
                codes, ends = _read_codes(row, size), np.cumsum(size)
                first, mine = ends - size, ((number % SHARES == share) & ~_unpacked(row, "common", bool))[codes]
                # No token of a text comes after its end.
                mine[ends - 1] = False
                at = np.flatnonzero(mine) + 1
                if starts and start % SHARES == share:
                    at = np.sort(np.concatenate([at, first]))
                text = np.repeat(np.arange(len(size), dtype=np.uint32), size)[at]
                tokens, place = number[codes], at - first[text]
                last = _before(tokens, place, at, 1, start)
                yield _dealt(row["slice"][0].as_py(), last // SHARES % parts, text=text, last=last, token=tokens[at],
                             before=_before(tokens, place, at, 2, start), score=_unpacked(row, "score", float)[codes[at]],
                             learnt=_unpacked(row, "learnt", bool)[text])
    return run


def longer_chances(context: np.ndarray, token: np.ndarray, learnt: np.ndarray, score: np.ndarray) -> np.ndarray:
    """What ``lengthen`` gives, for all tokens after some contexts: ``score`` has the log10 chances by the next shorter ones."""
    _, first, gram = np.unique(mix(context * _STEP + token), return_index=True, return_inverse=True)
    _, state = np.unique(context[first], return_inverse=True)
    n, shorter = np.bincount(gram, learnt), score[first]
    held, kinds = np.bincount(state, n), np.bincount(state, n > 0)
    some = np.maximum(n, 1)
    gain = np.bincount(state, n * (np.log(some) - shorter * math.log(10))) - held * np.log(np.maximum(held, 1))
    stands = ((held >= LEAST) & (gain >= kinds + DIVERGENCE))[state]
    kinds, held = np.maximum(kinds, 1)[state], held[state]
    # A new word's chance may be too small for anything but its logarithm.
    mixed = np.where(n > 0, np.log10(some + kinds * 10 ** shorter), np.log10(kinds) + shorter) - np.log10(held + kinds)
    return np.where(stands, mixed, shorter)[gram]


def _totals(rows: pa.Table, score: np.ndarray) -> pa.Table:
    """The scores of each row added up by text."""
    text = _unpacked(rows, "text", np.uint32)
    row = np.repeat(np.arange(len(rows)), pc.binary_length(rows["text"]).to_numpy() // 4)
    first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (row[1:] != row[:-1])))
    size = np.bincount(row[first], minlength=len(rows))
    return pa.table({"slice": rows["slice"], "text": _packed(text[first], size), "score": _packed(np.add.reduceat(score, first), size)})


def _grow(narrow: type):
    """Sums of log10 chances for each slice and text, over all tokens after some words."""
    def run(rows: pa.Table) -> pa.Table:
        last, before, token = (_unpacked(rows, c, narrow).astype(U64) for c in ("last", "before", "token"))
        learnt, score = _unpacked(rows, "learnt", bool), _unpacked(rows, "score", float)
        for context in (mix(last), mix(last * _STEP + before)):
            score = longer_chances(context, token, learnt, score)
        return _totals(rows, score)
    return run


def _add_up(rows: pa.Table) -> pa.Table:
    """One row for each slice, with one sum for each of its texts."""
    sums = np.bincount(_unpacked(rows, "text", np.uint32), _unpacked(rows, "score", float))
    size = np.array([len(sums)])
    return pa.table({"slice": rows["slice"][:1], "text": _packed(np.arange(len(sums), dtype=np.uint32), size), "score": _packed(sums, size)})


def _texts(rows: pa.Table, sums: pa.Table) -> pa.Table:
    """One row for each text of a slice."""
    size = _unpacked(rows, "size", np.int64)
    score = np.bincount(_unpacked(sums, "text", np.uint32), _unpacked(sums, "score", float), len(size))
    return pa.table({"doc_id": rows["doc_id"].combine_chunks().flatten(), "words": size, "known": _unpacked(rows, "known", np.int64),
                     "base": _unpacked(rows, "base", float), "score": score})


def _bytes(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every byte of a word, and its end: the word's place, the bytes before packed into one number, the byte, and if the word is learnt.

    The last byte before is the lowest of that number.
    """
    spelt = part.column("spelling").to_pylist()
    size = np.array([len(s) + 2 for s in spelt], np.int64)
    # Each word is a start, its bytes and an end; the start is a space, which no word holds.
    symbol = np.frombuffer(b"".join(b" " + s + b" " for s in spelt), np.uint8).astype(np.int64)
    word = np.repeat(np.arange(len(spelt), dtype=np.uint32), size)
    place = np.arange(len(symbol)) - (np.cumsum(size) - size)[word]
    context = np.zeros(len(symbol), np.int64)
    for k in range(1, BYTES_BACK + 1):
        context |= np.where(place >= k, np.roll(symbol, k), 0) << (8 * (k - 1))
    symbol[np.cumsum(size) - 1] = END
    rows = np.flatnonzero(place)
    return word[rows], context[rows], symbol[rows], (part.column("n").to_numpy() > 0)[word[rows]]


def _last_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte or end follows each byte in the words of a partition."""
    grid = np.zeros(256 * (END + 1), np.int64)
    for part in batches:
        _, context, symbol, learnt = _bytes(part)
        grid += np.bincount((context & 255) * (END + 1) + symbol, learnt, len(grid)).astype(np.int64)
    cells = np.flatnonzero(grid)
    yield pa.RecordBatch.from_pydict({"cell": cells, "n": grid[cells]})


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    return enumerate((part for part in batches if part.num_rows), TaskContext.get().partitionId() << 32)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of a block of words, dealt by the two bytes before them."""
    for number, part in _blocks(batches):
        word, context, symbol, learnt = _bytes(part)
        yield _dealt(number, mix((context & 65535).astype(U64)) % U64(GROUPS), text=word, place=(context << 9 | symbol) << 1 | learnt)


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for number, part in _blocks(batches):
        size = np.array([part.num_rows])
        yield pa.RecordBatch.from_pydict({"slice": [number], "word": _packed(part.column("word").to_numpy(), size),
                                          "n": _packed(part.column("n").to_numpy(), size)})


def byte_chances(context: np.ndarray, symbol: np.ndarray, n: np.ndarray, chance: np.ndarray, sizes: range) -> np.ndarray:
    """Chance of each symbol by the longest state among the last ``sizes`` bytes of its context.

    ``chance`` is what shorter states give. All rows whose contexts share their
    last ``sizes[0]`` bytes must be there.
    """
    chance, length = chance.copy(), np.full(len(context), BYTES_BACK)
    for k in range(BYTES_BACK, 0, -1):
        length[(context >> (8 * (k - 1))) & 255 == START] = k
    for k in sizes:
        rows = np.flatnonzero(length >= k)
        pairs, first, pair = np.unique((context[rows] & ((1 << 8 * k) - 1)) << 9 | symbol[rows], return_index=True, return_inverse=True)
        _, state = np.unique(pairs >> 9, return_inverse=True)
        often, shorter = np.bincount(pair, n[rows], len(pairs)), chance[rows[first]]
        total = np.bincount(state, often)
        smooth = (often + PRIOR * shorter) / (total[state] + PRIOR)
        gain = np.bincount(state, often * np.log(smooth / shorter))
        stands = (total >= LEAST) & (gain >= DIVERGENCE) if k else total >= 0
        chance[rows] = np.where(stands[state], smooth, shorter)[pair]
    return chance


def spelling_scores(words: DataFrame) -> DataFrame:
    """``word, n, spelt``: log10 chance of each word's bytes and end, learnt from the words with ``n > 0``, each once.

    ``words`` must give its rows in the same order each time, as a checkpoint does.
    """
    # One row at most for every pair of bytes, whatever the size of the corpus.
    last = words.mapInArrow(_last_bytes, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    grid = np.zeros(256 * (END + 1))
    grid[last["cell"].to_numpy()] = last["n"].to_numpy()
    before, after = np.divmod(np.arange(grid.size), END + 1)
    known = byte_chances(before, after, grid, np.full(grid.size, 1 / (END + 1)), range(2)).reshape(256, END + 1)

    def longer(rows: pa.Table) -> pa.Table:
        place = _unpacked(rows, "place", np.int64)
        pairs, pair = np.unique(place >> 1, return_inverse=True)
        context, symbol = pairs >> 9, pairs & 511
        chance = byte_chances(context, symbol, np.bincount(pair, place & 1), known[context & 255, symbol], range(2, BYTES_BACK + 1))
        return _totals(rows, np.log10(chance)[pair])

    def spelt(block: pa.Table, sums: pa.Table) -> pa.Table:
        word = _unpacked(block, "word", np.int64)
        return pa.table({"word": word, "n": _unpacked(block, "n", np.int64),
                         "spelt": np.bincount(_unpacked(sums, "text", np.uint32), _unpacked(sums, "score", float), len(word))})

    sums = words.mapInArrow(_places, "slice long, part long, text binary, place binary").groupBy("part").applyInArrow(longer, _SUMS)
    return words.mapInArrow(_words, "slice long, word binary, n binary").groupBy("slice").cogroup(sums.groupBy("slice")).applyInArrow(
        spelt, "word long, n long, spelt double")


def lengthen(followers: DataFrame, shorter: DataFrame) -> DataFrame:
    """``gram, seen, score``: chances after contexts of one more word.

    ``followers`` has ``gram, context, shorter, n``; ``shorter`` has the log10
    chances after contexts without their first word. A context becomes a state if
    the gain in log-likelihood exceeds the number of different followers it has
    to learn by ``DIVERGENCE``. That number is also the weight of the shorter context.
    """
    rows = followers.join(shorter.withColumnRenamed("gram", "shorter"), "shorter").select("gram", "context", "n", "seen", "score")
    n, held = F.col("n"), F.col("held")
    learnt = n > 0
    # The states read every column, as the join below does, so that both share the exchanges of the join above.
    states = (rows.groupBy("context")
              .agg(F.sum("n").alias("held"), F.count_if(learnt).alias("kinds"),
                   F.sum(F.when(learnt, n * (F.log(n) - F.col("score") * math.log(10)))).alias("gain"), F.max("seen").alias("read"))
              .where((held >= LEAST) & (F.col("gain") - held * F.log(held) >= F.col("kinds") + DIVERGENCE) & F.col("read").isNotNull())
              .drop("gain", "read"))
    # A new word's chance may be too small for anything but its logarithm.
    mixed = F.when(n > 0, F.log10(n + F.col("kinds") * F.pow(F.lit(10.0), "score"))).otherwise(F.log10("kinds") + F.col("score"))
    return rows.join(states, "context", "left").select(
        "gram", "seen", F.coalesce(mixed - F.log10(held + F.col("kinds")), "score").alias("score"))


@contextmanager
def _shuffles_dropped_after_use(spark: SparkSession):
    """Queries made in here remove their shuffle files as soon as they end."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _sum_up(group: pa.Table) -> pa.Table:
    """The sum of log10 chances for each text of one slice."""
    texts = group["texts"].to_pylist()
    text = np.frombuffer(b"".join(texts), np.uint16)
    sums = np.bincount(text, np.repeat(group["score"].to_numpy(), [len(t) // 2 for t in texts]))
    size = np.array([len(sums)])
    return pa.table({"slice": group["slice"][:1], "text": _packed(np.arange(len(sums), dtype=np.uint32), size), "score": _packed(sums, size)})


def _single_words(texts: DataFrame, ends: int) -> tuple[DataFrame, int, int, int]:
    """``gram, seen, score`` of tokens without a context, and the number of training tokens, of their kinds and of all words' kinds."""
    words = (texts.mapInArrow(_counts, "word long, spelling binary, n long").groupBy("word", "spelling")
             .agg(F.sum("n").alias("n")).checkpoint())
    seen = words.agg(F.sum("n"), F.count(F.when(F.col("n") > 0, 1)), F.count(F.when(F.col("n") == 1, 1)), F.count(F.lit(1))).first()
    total, kinds, once = (seen[0] or 0) + ends, seen[1] + (ends > 0), seen[2]

    # A text ends after about as many words as training texts have; any other token is a word.
    last = (ends + 1) / (total + 2)
    # A word's own count, smoothed by its spelling; words seen once tell how often a new one comes.
    new = float(max(1, once))
    chance = F.log10((F.col("n") + new * F.pow(F.lit(10.0), "spelt")) / (total - ends + new))
    rare = F.col("spelt") + math.log10(new / (total - ends + new))
    score = F.when(F.col("n") > 0, chance).otherwise(rare) + math.log10(1 - last)
    end = texts.sparkSession.range(1).select(F.lit(int(_END_OF_TEXT.astype(np.int64))).alias("gram"), F.lit(ends).cast("long").alias("seen"),
                                             F.lit(math.log10(last)).alias("score"))
    table = spelling_scores(words).select(F.col("word").alias("gram"), F.col("n").alias("seen"), score.alias("score"))
    return table.unionByName(end).checkpoint(), total, kinds, seen[3]


def _score_after_common(texts: DataFrame, table: DataFrame, common: np.ndarray) -> DataFrame:
    """Sums per text over the tokens after a common word, of which one task could not hold all."""
    for back in range(1, WORDS_BACK + 1):
        followers = texts.mapInArrow(_followers(back, common), "gram long, context long, shorter long, n long").groupBy("gram").agg(
            F.any_value("context").alias("context"), F.any_value("shorter").alias("shorter"), F.sum("n").alias("n"))
        table = lengthen(followers, table)
    return (texts.mapInArrow(_postings(WORDS_BACK, common), "slice long, gram long, texts binary").join(table, "gram")
            .select("slice", "texts", "score").groupBy("slice").applyInArrow(_sum_up, _SUMS))


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every whole text by a tree grown from the texts outside the held-out fold.

    ``docs`` needs ``doc_id`` (an integer) and ``text``. Tokens are the words, A-Z
    lower-cased, and one end of text. Returns one row per input row: ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``,
    ``base_score`` (add-one word frequencies) and ``score``, both log10 chances of
    the text. NULL and blank texts are an end alone. Without training texts every
    byte is equally likely. Equality of words and contexts is that of 64-bit hashes.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    fold = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(FOLDS)) == HELD_OUT
    with _shuffles_dropped_after_use(docs.sparkSession):
        table, total, kinds, words = _single_words(texts, texts.where(~fold).count())
        parts, narrow = 1 + kinds // GROUP, np.uint32 if words < 1 << 31 else U64
        found = texts.mapInArrow(_kinds(parts), "slice long, part long, kinds binary").groupBy("part").cogroup(
            table.withColumn("part", F.pmod("gram", F.lit(parts))).groupBy("part")).applyInArrow(
            _look_up(parts, narrow), "slice long, part long, seen binary, score binary, number binary")
        coded = "slice long, doc_id array<long>, size binary, learnt binary, codes binary"
        read = texts.mapInArrow(_codes(parts), coded).groupBy("slice").cogroup(found.groupBy("slice")).applyInArrow(
            _with_chances(total, kinds, COMMON), f"{coded}, known binary, base binary, common binary, score binary, number binary").checkpoint()
        often = np.array([r.gram for r in table.where(F.col("seen") > COMMON).select("gram").collect()], np.int64).astype(U64)
        # As many texts start as end.
        common, starts = np.where(often == _END_OF_TEXT, _START_OF_TEXT, often), _END_OF_TEXT not in often
        branches = "slice long, part long, text binary, last binary, token binary, before binary, score binary, learnt binary"
        sums = [read.mapInArrow(_branches(share, 1 + total // SHARES // GROUP, narrow, starts), branches).groupBy("part")
                .applyInArrow(_grow(narrow), _SUMS).groupBy("slice").applyInArrow(_add_up, _SUMS).checkpoint() for share in range(SHARES)]
        if len(common):
            sums.append(_score_after_common(texts, table, common).checkpoint())
    scored = read.select("slice", "doc_id", "size", "known", "base").groupBy("slice").cogroup(
        reduce(DataFrame.unionByName, sums).groupBy("slice")).applyInArrow(
        _texts, "doc_id long, words long, known long, base double, score double")
    return scored.select("doc_id", fold.alias("held_out"), F.col("words").alias("n_tokens"), F.col("known").alias("n_known"),
                         F.lit(total).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), "score")


def corpus_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of the whole corpus."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"))
