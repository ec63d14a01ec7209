"""Packing tokenised documents into sequences of a fixed length.

Only the number of pieces of each length matters to a packing, and there are no more lengths than a
sequence has tokens. So the packing is worked out once on these counts, as a list of patterns with
the number of times each is used, whatever the number of documents. The pieces of a length are then
numbered across the cluster, and their numbers give them their places.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barsignals.llm.tables import batch_by_batch

# Words whose ids a Python worker remembers, and the longest that it remembers.
REMEMBERED, LONGEST = 600_000, 40
# A Latin letter and a mark after it. The tokenizer splits them anyway; a blank between them makes fewer distinct words.
# Letters that it turns into one with a combining sign, as U+0130 and some of other scripts, don't count: the sign joins the mark.
MARKED = r"([^\PL\x{130}\x{250}-\x{10FFFF}])([.,;:!?#*$%&)])"
# Documents whose distinct words are looked up together.
TOGETHER = 500
# Pieces of one length that are numbered together in one task, on average.
NUMBERED_TOGETHER = 5_000



def byte_letters() -> str:
    """The character that byte-level vocabularies write for each byte: itself where it is visible, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in visible else next(others)) for b in range(256))


class Words:
    """The token ids of single words, as little-endian unsigned 32-bit numbers.

    For byte-level tokenizers that put text in lower case, drop white space and split letters from
    all else, so that the ids of a text are those of its words in turn. A word of Latin letters is then
    one entry of the model: looking it up directly gives the ids that `encode` gives, in a third of
    the time. All other words are encoded.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = dict(enumerate(byte_letters()))
        self.known: dict[str, bytes] = {}

    def ids(self, word: str) -> bytes:
        if (ids := self.known.get(word)) is None:
            lower = word.lower()
            # Lower case can add a mark to a letter, so that too must be all letters.
            if word.isalpha() and lower.isalpha() and max(word) < "\u0250":
                written = lower if lower.isascii() else lower.encode().decode("latin-1").translate(self.letters)
                ids = packed_numbers([token.id for token in self.tokenizer.model.tokenize(written)])
            else:
                ids = self.encoded(word)
            if len(word) <= LONGEST:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                self.known[word] = ids
        return ids

    def encoded(self, text: str) -> bytes:
        return packed_numbers(self.tokenizer.encode(text, add_special_tokens=False).ids)


def packed_numbers(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@cache
def words_of(path: str) -> Words:
    """The words of a tokenizer, kept for as long as the Python worker lives."""
    return Words(path)


def token_ids(texts: pa.Array, path: str) -> list[np.ndarray]:
    """The token ids of each text (null: none). Every distinct word of `texts` is looked up once."""
    texts = pc.replace_substring_regex(pc.fill_null(texts, ""), MARKED, r"\1 \2")
    words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
    coded = words.flatten().dictionary_encode()
    ids = list(map(words_of(path).ids, coded.dictionary.to_pylist()))
    sizes = np.array([len(x) // 4 for x in ids], dtype=np.int64)
    ids = np.frombuffer(b"".join(ids), dtype="<u4")
    word = coded.indices.to_numpy()
    length = sizes[word]
    ends = np.cumsum(length)
    first = (np.cumsum(sizes) - sizes)[word] - (ends - length)
    tokens = ids[np.repeat(first, length) + np.arange(length.sum())]
    last_words = np.cumsum(pc.list_value_length(words).to_numpy())
    return np.split(tokens, ends[last_words[:-1] - 1])


def token_pieces(docs: DataFrame, tokenizer_path: str, longest: int = 2048, end_id: int = 0) -> DataFrame:
    """Every document as pieces of at most `longest` tokens, ended by the token `end_id`.

    Columns: `doc_id`, `piece` (from 0), `start` (the document's tokens before it), `length` and
    `ids` (binary, little-endian unsigned 32-bit). Documents are cut only where `longest` forces it.
    Null and empty texts give one piece with the end token. Repeated rows give repeated pieces.
    """
    schema = docs.select("doc_id", F.lit(0).alias("piece"), F.lit(0).cast("long").alias("start"),
                         F.lit(0).cast("long").alias("length"), F.lit(b"").alias("ids")).schema
    end = packed_numbers([end_id])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                some = batch.slice(at, TOGETHER)
                ids = [x.tobytes() + end for x in token_ids(some.column(1), tokenizer_path)]
                made = [(i, n, begin // 4, x[begin:begin + 4 * longest]) for i, x in enumerate(ids)
                        for n, begin in enumerate(range(0, len(x), 4 * longest))]
                rows, piece, start, parts = zip(*made)
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array([len(x) // 4 for x in parts], pa.int64()), pa.array(parts, pa.binary())], schema.names)

    return docs.select("doc_id", "text").mapInArrow(batch_by_batch(cut), schema)


def best_two_fit(counts: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Patterns that use up `counts[n]` pieces of each length n; a sequence holds `len(counts) - 1` tokens.

    A pattern maps lengths to numbers of pieces and comes with the times it is used. Each sequence is
    filled greedily with the longest piece that fits. Then its smallest piece gives way to the two
    unpacked ones that fill the widened gap best, if they leave less of it than before.
    """
    left, room = counts.astype(np.int64), len(counts) - 1
    left[0] = 0
    patterns = []
    while left.any():
        pattern: dict[int, int] = {}
        free, gap = left.copy(), room
        while len(fitting := np.flatnonzero(free[:gap + 1])):
            longest = int(fitting[-1])
            n = min(int(free[longest]), gap // longest)
            pattern[longest] = n
            free[longest] -= n
            gap -= n * longest
        if gap:
            smallest = min(pattern)
            wide = gap + smallest
            first = np.flatnonzero(free[:wide])
            if len(first):
                upto = np.maximum.accumulate(np.where(free[:wide + 1] > 0, np.arange(wide + 1), 0))
                second = upto[wide - first]
                # Two of the same length need two pieces; else the next shorter one is taken.
                lone = (second == first) & (free[first] < 2)
                second[lone] = upto[first[lone] - 1]
                total = np.where(second > 0, first + second, 0)
                best = int(total.argmax())
                if total[best] > smallest:
                    pattern[smallest] -= 1
                    for length in (int(first[best]), int(second[best])):
                        pattern[length] = pattern.get(length, 0) + 1
                    pattern = {length: n for length, n in pattern.items() if n}
        times = min(int(left[length]) // n for length, n in pattern.items())
        for length, n in pattern.items():
            left[length] -= n * times
        patterns.append((pattern, times))
    return patterns


def pack(pieces: DataFrame, room: int = 2048) -> DataFrame:
    """`pieces` with `sequence_id` and `offset`: their places in sequences of at most `room` tokens.

    Needs `doc_id` and `length` (1 to `room`, a long). Sequences are filled without gaps from
    offset 0. `pieces` is read more than once, so store it first when it is costly to make. The
    driver holds one number for each length. Repeated rows get places of their own.
    """
    rows = pieces.select(F.struct(*(F.col(f"`{c}`") for c in pieces.columns)).alias("row"), "length",
                         F.xxhash64(*(f"`{c}`" for c in pieces.columns)).alias("draw"))
    counts = np.zeros(room + 1, dtype=np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    slots = []  # length, first number, number a sequence takes, first sequence, offset
    taken, sequences = np.zeros(room + 1, dtype=np.int64), 0
    for pattern, times in best_two_fit(counts):
        offset = 0
        for length, n in pattern.items():
            slots.append((length, taken[length], n, sequences, offset))
            taken[length] += n * times
            offset += n * length
        sequences += times
    length_of, first, per, sequence, offset = np.array(sorted(slots), dtype=np.int64).reshape(-1, 5).T
    wide = int(counts.max()) + 1
    keys = length_of * wide + first

    # Only lengths and numbers go to Python; the pieces, with their token ids, stay where they are.
    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        length, number = length.to_numpy(zero_copy_only=False), number.to_numpy(zero_copy_only=False)
        slot = np.searchsorted(keys, length * wide + number, side="right") - 1
        turn, nth = np.divmod(number - first[slot], per[slot])
        return pa.StructArray.from_arrays([pa.array(sequence[slot] + turn), pa.array(offset[slot] + nth * length)], ["sequence_id", "offset"])

    # Number the pieces of each length: within groups drawn by hash, after the groups before.
    groups = int(counts.sum()) // NUMBERED_TOGETHER + 1
    rows = rows.withColumn("group", F.pmod("draw", F.lit(groups)))
    sizes = rows.groupBy("length", "group").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    nth = F.row_number().over(Window.partitionBy("length", "group").orderBy("draw"))
    numbered = rows.withColumn("nth", nth).join(sizes, ["length", "group"])
    placed = numbered.select("row", place("length", F.col("before") + F.col("nth") - 1).alias("place"))
    return placed.select(*(F.col("row")[c].alias(c) for c in pieces.columns if c not in ("sequence_id", "offset")), "place.sequence_id", "place.offset")
