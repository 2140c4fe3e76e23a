"""Rebuild conversations from messages that quote each other.

Quote marks at the start of a line give its level. Runs of lines of one level
are passages; a passage's words, lower-cased and joined by single spaces, are
hashed, so re-wrapped quotes still match. A quoted passage is traced to the
last message before it that holds the same passage as its own text. That link
makes the reply tree, whose messages are returned without their quotes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mallpulse.llm.components import connected_components
from mallpulse.session import checkpoint_root

EVENTS_A_BUCKET = 20_000
_MARKS = re.compile(r"(?:[ \t]?>)+")
_INTRODUCTION = re.compile(r"\s*(?:On|Am|Le|El)\b.*:\s*")


def split_quotes(text: str | None) -> tuple[str, list[tuple[int, int, int]]]:
    """A message's own text, and its passages as (level, hash, characters); own passages have level 0.

    A line such as "On Monday, A wrote:" just above a deeper quote belongs to neither.
    """
    lines = []
    for line in (text or "").split("\n"):
        marks = _MARKS.match(line)
        lines.append((marks[0].count(">"), line[marks.end():]) if marks else (0, line))
    lines = [(level, line) for i, (level, line) in enumerate(lines)
             if not (i + 1 < len(lines) and lines[i + 1][0] > level and _INTRODUCTION.fullmatch(line))]
    passages, words, at = [], [], 0
    for level, line in [*lines, (-1, "")]:
        found = line.lower().split()
        if words and (level != at or not found):
            passage = " ".join(words)
            mark = int.from_bytes(blake2b(passage.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)
            passages.append((at, mark, len(passage)))
            words = []
        at = level
        words += found
    return "\n".join(line for level, line in lines if level == 0).strip(), passages


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("level", pa.int32()), ("passage", pa.int64()), ("size", pa.int32())]))
    for part in batches:
        found = [split_quotes(t) for t in part.column("text").to_pylist()]
        passages = [[{"level": a, "passage": b, "size": c} for a, b, c in p] for _, p in found]
        yield pa.RecordBatch.from_arrays(
            [*(part.column(c) for c in ("message_id", "sent", "role")), pa.array([t for t, _ in found], pa.string()),
             pa.array(passages, kind)], ["message_id", "sent", "role", "text", "passages"])


def _last_before(events: DataFrame, buckets: int) -> DataFrame:
    """For each quoted passage, the last message before it that wrote the passage.

    A passage may be very common, so its events are cut into stretches of time:
    the last writer within the stretch, or else the last of the stretches before.
    """
    span = events.agg(F.min("sent").alias("low"), (F.max("sent") - F.min("sent") + 1).alias("width"))
    cut = F.floor((F.col("sent") - F.col("low")) / F.col("width") * buckets)
    events = events.join(F.broadcast(span)).withColumn("stretch", cut).drop("low", "width")
    writer = F.when(F.col("level") == 0, F.struct("sent", "message_id"))
    within = Window.partitionBy("passage", "stretch").orderBy("sent", F.col("level").desc(), "message_id")
    near = events.withColumn("near", F.last(writer, ignorenulls=True).over(within)).where("level > 0")
    lasts = events.where("level = 0").groupBy("passage", "stretch").agg(F.max(F.struct("sent", "message_id")).alias("far"))
    asked = near.select("passage", "stretch").distinct().withColumn("far", F.lit(None).cast(lasts.schema["far"].dataType))
    order = Window.partitionBy("passage").orderBy("stretch", F.col("far").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    earlier = (asked.unionByName(lasts).withColumn("before", F.last("far", ignorenulls=True).over(order))
               .where("far is null").drop("far"))
    return near.join(earlier, ["passage", "stretch"], "left").withColumn("origin", F.coalesce("near", "before"))


def link_quotes(messages: DataFrame) -> DataFrame:
    """Order messages into conversations by what they quote.

    ``messages`` needs ``message_id`` and ``sent`` (integers; ``sent`` orders the
    messages), ``role`` and ``text``. Returns one row per message:
    ``conversation_id`` (its least message id), ``sent``, ``message_id``,
    ``parent_id`` (the message replied to, or NULL), ``role``, ``text`` without
    quotes, ``n_quotes`` and ``turn`` (text under a role header). Sorted by
    ``conversation_id, sent, message_id``, replies follow what they answer.

    The parent is the writer of the least nested quoted passage that can be
    traced, so a missing message is bridged by what it quoted; of several, the
    longest counts, then the latest. NULL and blank texts quote nothing. Messages
    without an id are left out of the linking and stand alone.
    """
    checkpoint_root(messages.sparkSession)
    read = messages.select("message_id", F.coalesce(F.col("sent").cast("long"), F.lit(0)).alias("sent"),
                           F.col("role").cast("string").alias("role"), "text").mapInArrow(
        _split, "message_id long, sent long, role string, text string, "
                "passages array<struct<level: int, passage: long, size: int>>").checkpoint()
    events = read.where("message_id is not null").select("message_id", "sent", F.inline("passages"))
    traced = _last_before(events, 1 + read.count() // EVENTS_A_BUCKET).where("origin.message_id != message_id")
    best = F.max_by(F.col("origin.message_id"), F.struct(-F.col("level"), "size", F.col("origin.sent"), F.col("origin.message_id")))
    parents = traced.groupBy("message_id").agg(best.alias("parent_id")).checkpoint()
    threads = connected_components(parents.select(F.col("message_id").alias("a"), F.col("parent_id").alias("b")))
    quotes = F.size(F.filter("passages", lambda p: p.level > 0))
    header = F.concat(F.lit("<|"), F.coalesce("role", F.lit("user")), F.lit("|>\n"), "text")
    return (read.join(parents, "message_id", "left").join(threads.withColumnRenamed("node", "message_id"), "message_id", "left")
            .select(F.coalesce("component", "message_id").alias("conversation_id"), "sent", "message_id", "parent_id", "role",
                    "text", quotes.alias("n_quotes"), header.alias("turn")))
