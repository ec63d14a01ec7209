"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two fingerprints at most three bits apart meet in the middle: each emits every variant within half
that distance, one flipped bit, and both emit a common one. An even distance halves exactly. For an
odd one the bits are cut into three blocks and each variant leaves one block out, the one that holds
the odd bit; 43 of 64 bits remain, enough to keep chance meetings rare in billions of documents.
Variants are shuffled, and fingerprints that meet are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.llm.components import class_components
from barsignals.llm.tables import batch_by_batch, stored

SEED = 42
BLOCKS = (range(0, 21), range(21, 42), range(42, 64))
# Fingerprints that share a variant are compared pair by pair up to this many, and by look-up beyond.
PAIRWISE = 4096


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of UTF-8 text as an unsigned number; 0 without a word.

    A bit is set when over half the shingles' hashes have it. A-Z count as lower case, words end at
    ASCII white space, repeated shingles count each time, and fewer words than a shingle form one.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:i + n] for i in range(min(shingle_words, len(words))))))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(ones, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Columns `doc_id` and `fingerprint` (the 64 bits as a signed long) of every row."""
    schema = docs.select("doc_id", F.lit(0).cast("long").alias("fingerprint")).schema

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(batch_by_batch(compute), schema)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _left_out(max_bits: int) -> list[int]:
    """The bits that each kind of variant leaves out."""
    return [sum(1 << bit for bit in block) for block in BLOCKS] if max_bits % 2 else [0]


def variants(prints: DataFrame, max_bits: int) -> DataFrame:
    """Each distinct `fingerprint` once for every `variant` within half of `max_bits`.

    `kind` tells which bits the variant leaves out (see `_left_out`); only variants of one kind meet.
    """
    made = []
    for kind, left_out in enumerate(_left_out(max_bits)):
        rest = F.col("fingerprint").bitwiseAND(F.lit(_signed(~left_out & (1 << 64) - 1)))
        bits = [1 << i for i in range(64) if not left_out >> i & 1]
        made += [F.struct(F.lit(kind).cast("byte").alias("kind"), rest.bitwiseXOR(F.lit(_signed(sum(flipped)))).alias("variant"))
                 for n in range(max_bits // 2 + 1) for flipped in combinations(bits, n)]
    return prints.select("fingerprint", F.explode(F.array(*made)).alias("made")).select("made.*", "fingerprint")


def links_by_pairs(variant: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all prints at most `max_bits` apart within runs of equal `variant`.

    Pairs are compared at growing distance within the sorted runs. One that earlier links connect
    already needs no link of its own, so a crowd of near copies gives few more links than prints.
    """
    distinct, of = np.unique(prints, return_inverse=True)
    root = np.arange(len(distinct))
    found = [np.empty((2, 0), dtype=prints.dtype)]
    for lag in range(1, len(variant)):
        i = np.flatnonzero(variant[lag:] == variant[:-lag])
        if not len(i):
            break
        near = np.bitwise_count(prints[i] ^ prints[i + lag]) <= max_bits
        a, b = of[i[near]], of[i[near] + lag]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
        if len(a):
            found.append(np.stack([distinct[a], distinct[b]]))
            np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
            while (higher := root[root]).tobytes() != root.tobytes():
                root = higher
    return tuple(np.concatenate(found, axis=1))


def links_by_look_up(left_out: int, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The same for one run of any size whose variants leave out the bits `left_out`, in time that grows with the run.

    Members of a run are at most `max_bits - max_bits % 2` apart outside the bits left out. Equal
    there, or one bit apart for an odd distance, they are near without a comparison. Of the pairs
    three bits apart, only those whose bits are all left out remain; their partners are looked up.
    (Pairs with two bits left out and one not meet again in a run that leaves out the one.)
    """
    bits = [np.uint64(1 << i) for i in range(64) if left_out >> i & 1]
    prints = np.sort(prints)
    hidden, first, of = np.unique(prints & np.uint64(left_out), return_index=True, return_inverse=True)
    found = [np.stack([prints, prints[first[of]]])]

    def partners(values: np.ndarray, flip: np.uint64) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(values, values ^ flip), len(values) - 1)
        i = np.flatnonzero(values[at] == values ^ flip)
        return i, at[i]

    for bit in bits:
        i, j = partners(hidden, bit)
        found.append(np.stack([prints[first[i]], prints[first[j]]]))
    for three in combinations(bits, 3) if max_bits == 3 else ():
        i, j = partners(prints, three[0] | three[1] | three[2])
        found.append(np.stack([prints[i], prints[j]]))
    links = np.concatenate(found, axis=1)
    return tuple(links[:, links[0] != links[1]])


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links `a`, `b` that connect all those of the distinct `prints` that are at most `max_bits` apart."""

    masks = _left_out(max_bits)

    def links(kind: np.ndarray, variant: np.ndarray, found: np.ndarray) -> Iterator[pa.RecordBatch]:
        found = found.view(np.uint64)
        starts = np.flatnonzero(np.concatenate([[True], (variant[1:] != variant[:-1]) | (kind[1:] != kind[:-1])]))
        sizes = np.diff(np.append(starts, len(variant)))
        some = np.repeat((sizes > 1) & (sizes <= PAIRWISE), sizes)
        made = [links_by_pairs(np.repeat(starts, sizes)[some], found[some], max_bits)]
        for i in np.flatnonzero(sizes > PAIRWISE):
            run = found[starts[i]:starts[i] + sizes[i]]
            made.append(links_by_look_up(masks[kind[starts[i]]], run, max_bits))
        for a, b in made:
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []  # the run that the last batch ended in
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(tuple(c.to_numpy(zero_copy_only=False) for c in batch.columns))
            if held[0][1][0] == held[-1][1][-1]:
                continue
            columns = [np.concatenate(x) for x in zip(*held)]
            last = np.searchsorted(columns[1], columns[1][-1])
            yield from links(*(c[:last] for c in columns))
            held = [tuple(c[last:] for c in columns)]
        if held:
            yield from links(*(np.concatenate(x) for x in zip(*held)))

    # A few megabytes of fingerprints make many rows, so they are spread before.
    spread = prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fingerprint")
    met = variants(spread, max_bits)
    met = met.select("kind", "variant", "fingerprint").repartition("variant").sortWithinPartitions("variant", "kind")
    return met.mapInArrow(meet, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """`doc_id`, `fingerprint` (signed long) and `component_id` of every row of `docs`.

    Documents are linked when their fingerprints differ in at most `max_bits` bits (0 to 3); the
    component is the smallest `doc_id` that links reach, the document's own included. Texts that are
    null, empty or blank share fingerprint 0 and are linked like any others. Repeated rows give
    repeated results. A null `doc_id` names no component: such a row gets that of the documents
    with its fingerprint, or null.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0, 1, 2 or 3")
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    named = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    links = stored(near_links(named, max_bits), "near-fingerprints") if max_bits else None
    if links is not None:
        named = class_components(named, links, "fingerprint")
    else:
        named = named.withColumnRenamed("first_id", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of `docs` whose document is the first of its component, each `doc_id` once.

    Rows without a `doc_id` cannot be told apart and all stay.
    """
    found = near_duplicates(docs.select("doc_id", "text"), shingle_words, max_bits)
    firsts = found.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    kept = docs.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.union(docs.where(F.col("doc_id").isNull())).select(*(f"`{c}`" for c in docs.columns))
