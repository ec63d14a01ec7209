"""Conversations from messages that quote each other.

Mail-like messages repeat what they answer, with a `>` before each quoted line, `>>` for a quote
within a quote. Each quoted passage is looked up among those that others wrote themselves. That tells
which message an answer belongs to, and the quotes themselves can go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignals.llm.tables import stored

QUOTE_MARKS = r"^\s*(?:>\s?)+"
# A line that only announces a quote, such as "On Monday, Ann wrote:".
ANNOUNCEMENT = r"(?i)^\s*(?:on\b.*\bwrote|am\b.*\bschrieb\b.*|le\b.*\ba écrit|el\b.*\bescribió)\s*:\s*$"

# Turns of a conversation that are searched together.
STRETCH = 1024


def quote_level(line: Column) -> Column:
    """The number of quote marks that a line begins with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, QUOTE_MARKS, 0), "[^>]", ""))


def passages(text: str) -> set[tuple[int, int, bool, bytes]]:
    """Level, length, whether the next level counts, and hash of each passage of a message.

    Neighbouring lines of one level are a passage, joined by single blanks, so that line breaks don't matter.
    So are its paragraphs and lines, for answers that quote a part. Where the message quotes something one
    level further, each passage also comes with a hash of both.
    """
    lines = []
    for line in text.split("\n"):
        marks = re.match(QUOTE_MARKS, line)
        if marks or not re.match(ANNOUNCEMENT, line):
            lines.append((marks.group().count(">") if marks else 0, " ".join(line[marks.end() if marks else 0:].lower().split())))
    filled = [x for x in lines if x[1]]
    groups = [(level, [x[1] for x in run]) for level, run in groupby(filled, lambda x: x[0])]
    groups += [(level, [x[1] for x in run]) for (level, _), run in groupby(lines, lambda x: (x[0], x[1] != ""))]
    whole: dict[int, list[str]] = {}
    for level, words in filled:
        whole.setdefault(level, []).append(words)
    nested = {level: " ".join(words) for level, words in whole.items()}
    digest = lambda *parts: blake2b("\n".join(parts).encode("utf-8", "surrogatepass"), digest_size=16).digest()
    found = set()
    for level, passage in {*filled, *((level, " ".join(words)) for level, words in groups)}:
        if passage:
            found.add((level, len(passage), False, digest(passage)))
            if level + 1 in nested:
                found.add((level, len(passage), True, digest(passage, nested[level + 1])))
    return found


def message_passages(messages: DataFrame) -> DataFrame:
    """`conv_id`, `turn`, `level`, `size`, `nested` and `passage` (hash) of all passages of `messages`."""
    schema = messages.select("conv_id", "turn", F.lit(0).alias("level"), F.lit(0).alias("size"), F.lit(True).alias("nested"), F.lit(b"").alias("passage")).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, *x) for i, text in enumerate(batch.column(2).to_pylist()) for x in passages(text or "")]
            if found:
                row, level, size, nested, passage = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(level, pa.int32()),
                     pa.array(size, pa.int32()), pa.array(nested), pa.array(passage, pa.binary())], schema.names)

    return messages.select("conv_id", "turn", "text").mapInArrow(cut, schema)


def with_writers(found: DataFrame) -> DataFrame:
    """The passages with `written_turn`, the latest earlier message of the conversation that wrote each.

    Turns are cut into stretches, so that a passage that is written all the time isn't one task's work.
    """
    found = found.withColumn("stretch", F.floor(F.col("turn") / STRETCH)).withColumn("wrote", F.when(F.col("level") == 0, F.col("turn")))
    keys = ["conv_id", "passage", "stretch"]
    before = Window.partitionBy("conv_id", "passage").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = found.groupBy(*keys).agg(F.max("wrote").alias("last")).select(*keys, F.max("last").over(before).alias("earlier"))
    inside = Window.partitionBy(*keys).orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    return found.withColumn("near", F.max("wrote").over(inside)).join(stretches, keys).withColumn("written_turn", F.coalesce("near", "earlier"))


def without_quotes(text: Column) -> Column:
    """`text` without quoted lines, the lines that announce them, and empty lines around the rest.

    A text without a quote stays as it is.
    """
    lines = F.split(text, "\n")
    own = F.filter(lines, lambda x: (quote_level(x) == 0) & ~x.rlike(ANNOUNCEMENT))
    quotes = F.exists(lines, lambda x: quote_level(x) > 0)
    return F.when(quotes, F.regexp_replace(F.array_join(own, "\n"), r"^\s*\n|\s+$", "")).otherwise(text)


def thread_starts(parents: DataFrame) -> DataFrame:
    """`conv_id`, `turn` and `thread_turn`, the first message above each that has a `parent_turn`.

    Every round looks up from where the last one ended, so the way doubles each time, and a message
    that has reached its thread's start rests.
    """
    moving = parents.select("conv_id", "turn", F.col("parent_turn").alias("thread_turn"))
    resting = moving.limit(0)
    while not moving.isEmpty():
        above = moving.union(resting).select("conv_id", F.col("turn").alias("thread_turn"), F.col("thread_turn").alias("higher"))
        looked = stored(moving.join(above, ["conv_id", "thread_turn"], "left"), "threads")
        resting = resting.union(looked.where("higher is null").select("conv_id", "turn", "thread_turn"))
        moving = looked.where("higher is not null").select("conv_id", "turn", F.col("higher").alias("thread_turn"))
    return resting


def reply_order(messages: DataFrame) -> DataFrame:
    """`messages` without quotes, with what each answers, every thread in order.

    Needs `conv_id`, `turn` (a number, the order of arrival in the conversation) and `text`. `parent_turn` is
    the latest earlier message that wrote the longest known passage of the outermost quote level that has one;
    among messages that wrote the same, one that also quotes the same comes first. It is null for a message
    that quotes none. `thread_turn` is the first message of its thread. A message only answers earlier
    ones, so the order by thread and turn puts each after the one it answers. Rows that repeat a message stay, and rows with a null
    key or text are threads of their own.
    """
    found = with_writers(stored(message_passages(messages), "passages"))
    known = found.where("level > 0 and written_turn is not null")
    best = F.max(F.struct(-F.col("level"), "size", "nested", "written_turn"))
    parents = known.groupBy("conv_id", "turn").agg(best["written_turn"].alias("parent_turn"))
    parents = stored(parents, "reply-links")
    found = parents.join(thread_starts(parents), ["conv_id", "turn"])
    rows = messages.select("conv_id", "turn", F.struct(*(F.col(f"`{c}`") for c in messages.columns)).alias("message"))
    kept = {c: F.col("message")[c] for c in messages.columns if c not in ("parent_turn", "thread_turn")}
    kept["text"] = without_quotes(F.col("message.text"))
    rows = rows.join(found, ["conv_id", "turn"], "left")
    return rows.select(*(v.alias(k) for k, v in kept.items()), "parent_turn", F.coalesce("thread_turn", "turn").alias("thread_turn")) \
        .orderBy("conv_id", "thread_turn", "turn")
