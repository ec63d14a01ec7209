"""Near-duplicate documents by min-max hashing of their word shingles.

Each permutation of the shingles' hashes gives two values, the smallest and the largest, so a
signature needs half as many permutations as one of minima alone, and estimates likeness with less
variance. Signatures are cut into bands. Documents that agree in a whole band are candidates, and
the full sets of shingles decide.

Texts with equal sets count once. Every candidate is first compared with one other member of each
band. Members that this leaves apart are then compared with all others of the band, in small cells
that give back links only, so a large group makes neither a large task nor a table of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from barsignals.llm.components import class_components
from barsignals.llm.tables import stored

# Two sets at the least likeness of 0.8 agree in three permutations' minima and maxima with
# probability 0.8 ** 6, and so miss each other in all bands 5 times in a million.
BANDS = 40
BAND_PERMUTATIONS = 3
# Signatures that agree less are not compared in full. Six standard deviations below a likeness of 0.8.
LEAST_AGREEMENT = 0.64

_draw = np.random.default_rng(11)
_FACTORS = _draw.integers(0, 1 << 63, BANDS * BAND_PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ADDED = _draw.integers(0, 1 << 63, BANDS * BAND_PERMUTATIONS, dtype=np.uint64)
_PLACES = _draw.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Shingles on either side of a cell, in which members of one band are compared.
CELL_SHINGLES = 1 << 18
# Shingles of a long text that are permuted at a time.
_BLOCK = 4096


def _mixed(x: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on all bits of `x`."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: bytes | None, shingle_words: int = 4) -> np.ndarray:
    """The sorted hashes of the distinct shingles of UTF-8 text.

    A-Z count as lower case and words end at ASCII white space. Fewer words than a shingle form one;
    a text without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], dtype=np.uint64)
    width = min(shingle_words, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, dtype=np.uint64)
    for i in range(width):
        total += hashes[i:i + n] * _PLACES[i]
    return np.unique(_mixed(total))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum and the maximum of a non-empty set under each permutation: one row for each permutation."""
    least, most = None, None
    for i in range(0, len(shingles), _BLOCK):
        permuted = _FACTORS[:, None] * shingles[None, i:i + _BLOCK] + _ADDED[:, None]
        low, high = permuted.min(axis=1), permuted.max(axis=1)
        least, most = (low, high) if least is None else (np.minimum(least, low), np.maximum(most, high))
    return np.stack([least, most], axis=1)


def bands(signed: np.ndarray) -> np.ndarray:
    """One hash for each band of a signature."""
    rows = signed.reshape(BANDS, -1)
    return _mixed((rows * _PLACES[:rows.shape[1]]).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def digest(shingles: np.ndarray) -> bytes:
    """A name for a set: 128 bits that only equal sets share."""
    return xxhash.xxh3_128_digest(shingles.tobytes())


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """`doc_id`, `n_shingles`, `digest` of the set, its `bands`, and a byte of each value in `sketch`."""
    schema = docs.select("doc_id").schema
    schema = schema.add("n_shingles", "long").add("digest", "binary").add("bands", ArrayType(LongType())).add("sketch", "binary")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, banded, sketches = [], [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), shingle_words)
                signed = signature(shingles) if len(shingles) else None
                sizes.append(len(shingles))
                digests.append(digest(shingles))
                banded.append(None if signed is None else bands(signed).view(np.int64))
                sketches.append(None if signed is None else (signed >> np.uint64(24)).astype(np.uint8).tobytes())
            made = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(banded, pa.list_(pa.int64())), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], schema.names)

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(compute, schema)


def near_sets(pairs: DataFrame, classes: DataFrame, docs: DataFrame, percent: int, shingle_words: int = 4) -> DataFrame:
    """The `pairs` (`a`, `b`: digests) whose sets share at least `percent` of their union.

    Signatures sort out most others before texts are fetched from `docs`. Where several texts have one `doc_id`,
    the digest tells which one is meant.
    """
    for end in ("b", "a"):
        columns = [F.col("digest").alias(end), F.col("first_id").alias(f"{end}_id"), F.col("sketch").alias(f"{end}_sketch")]
        pairs = pairs.join(classes.select(*columns), end)
    found = pairs.select("a", "b", "a_id", "b_id")

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), dtype=np.uint8).reshape(batch.num_rows, -1) for i in (4, 5))
                yield batch.select(found_columns).filter(pa.array((a == b).mean(axis=1) >= LEAST_AGREEMENT))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for ends in zip(*(batch.column(i).to_pylist() for i in range(4))):
                a, b = (shingle_set(text, shingle_words) for text in ends[2:])
                shared = len(np.intersect1d(a, b, assume_unique=True))
                near.append(100 * shared >= percent * (len(a) + len(b) - shared) and (digest(a), digest(b)) == ends[:2])
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    found_columns = found.columns
    likely = stored(pairs.select(*found_columns, "a_sketch", "b_sketch").mapInArrow(agree, found.schema), "likely-pairs")
    for end in ("b", "a"):
        texts = docs.select(F.col("doc_id").alias(f"{end}_id"), F.col("text").cast("binary").alias(f"{end}_text"))
        likely = likely.join(texts, f"{end}_id")
    return likely.select("a", "b", "a_text", "b_text").mapInArrow(confirm, "a binary, b binary").distinct()


def first_pairs(classes: DataFrame) -> DataFrame:
    """Each class with the lowest digest of every band that it shares with others."""
    members = classes.select("digest", F.explode("bands").alias("band"))
    lowest = members.groupBy("band").agg(F.min("digest").alias("a"), F.max("digest").alias("highest")).where("a < highest")
    return members.join(lowest, "band").where("digest > a").select("a", F.col("digest").alias("b")).distinct()


def open_cells(classes: DataFrame) -> DataFrame:
    """Members of bands that hold several components, dealt to cells in which they are compared.

    `classes` has a column `component_id`. Only members outside a band's largest component seek partners,
    so a crowd of near copies that is connected already costs nothing. Seekers are cut into slices and
    all members into shares of about `CELL_SHINGLES` shingles each. Every slice meets every share in a cell of
    its own, so a cell stays small however many members a band has.
    """
    members = classes.select("digest", "n_shingles", "component_id", F.explode("bands").alias("band"))
    parts = members.groupBy("band", "component_id").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("size"))
    largest = F.max(F.struct("members", "component_id", "size")).alias("largest")
    parts = parts.groupBy("band").agg(largest, F.count("*").alias("parts"), F.sum("size").alias("size")).where("parts > 1")
    cells = lambda size: F.ceil(size / CELL_SHINGLES)
    parts = parts.select("band", F.col("largest.component_id").alias("main"), cells(F.col("size")).alias("shares"),
                         cells(F.col("size") - F.col("largest.size")).alias("slices"))
    dealt = members.join(parts, "band").withColumn("seeks", F.col("component_id") != F.col("main"))
    dealt = dealt.withColumn("slice", F.pmod(F.xxhash64("digest"), "slices")).withColumn("share", F.pmod(F.xxhash64("digest", F.lit(1)), "shares"))
    cell = lambda part, share: F.struct(part.alias("slice"), share.alias("share"))
    sought = F.transform(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1), lambda i: cell(i, F.col("share")))
    seeking = F.transform(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1), lambda i: cell(F.col("slice"), i))
    cells = F.when(F.col("seeks"), F.array_union(sought, seeking)).otherwise(sought)
    return dealt.withColumn("cell", F.explode(cells)).select(
        "band", "cell", "digest", "component_id", (F.col("seeks") & (F.col("cell.slice") == F.col("slice"))).alias("seeks"),
        (F.col("cell.share") == F.col("share")).alias("sought"))


def shingle_sets(wanted: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """`digest` and `shingles` (64-bit hashes, one after the other) of the sets that `wanted` names by `digest` and `first_id`."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), shingle_words) for text in batch.column(1)]
            # Another text with the same `doc_id` has another digest.
            same = pa.array([digest(s) == d for s, d in zip(sets, batch.column(0).to_pylist())], pa.bool_())
            made = pa.array([s.tobytes() for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), made], ["digest", "shingles"]).filter(same)

    texts = docs.select(F.col("doc_id").alias("first_id"), F.col("text").cast("binary").alias("text"))
    found = wanted.join(texts, "first_id").select("digest", "text").mapInArrow(compute, "digest binary, shingles binary")
    return found.dropDuplicates(["digest"])


def shared_shingles(some: list[np.ndarray], others: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For each of `others`, how many shingles it shares with each of `some`."""
    values = np.concatenate(some)
    order = np.argsort(values)
    values, owner = values[order], np.repeat(np.arange(len(some)), [len(s) for s in some])[order]
    for other in others:
        first, end = np.searchsorted(values, other), np.searchsorted(values, other, "right")
        n = end - first
        at = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
        yield np.bincount(owner[at], minlength=len(some))


def links_in_cell(cell: pa.Table, percent: int) -> pa.Table:
    """Links that connect all near sets of one cell, no more than one for each pair of components they join."""
    names, sets = cell["digest"].to_pylist(), [np.frombuffer(s, dtype=np.uint64) for s in cell["shingles"].to_pylist()]
    component = np.unique(cell["component_id"].to_numpy(), return_inverse=True)[1]
    seekers, sought = (np.flatnonzero(cell[c].to_numpy()) for c in ("seeks", "sought"))
    found = []
    if len(seekers):
        sizes = np.array([len(sets[i]) for i in seekers])
        for j, shared in zip(sought, shared_shingles([sets[i] for i in seekers], [sets[j] for j in sought])):
            near = seekers[100 * shared >= percent * (sizes + len(sets[j]) - shared)]
            joined, first = np.unique(component[near], return_index=True)
            apart = joined != component[j]
            if apart.any():
                found += [(names[i], names[j]) for i in near[first[apart]]]
                component[np.isin(component, joined)] = component[j]
    return pa.table({"a": pa.array([a for a, _ in found], pa.binary()), "b": pa.array([b for _, b in found], pa.binary())})


def open_links(classes: DataFrame, docs: DataFrame, percent: int, shingle_words: int = 4) -> DataFrame:
    """Links `a`, `b` between near sets that share a band and are not in one component yet."""
    cells = stored(open_cells(classes), "open-cells")
    wanted = cells.select("digest").distinct().join(classes.select("digest", "first_id"), "digest")
    filled = cells.join(stored(shingle_sets(wanted, docs, shingle_words), "open-sets"), "digest")
    return filled.groupBy("band", "cell").applyInArrow(lambda cell: links_in_cell(cell, percent), "a binary, b binary").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, percent: int = 80) -> DataFrame:
    """`doc_id`, `n_shingles`, `component_id` and `kept` of every row of `docs`.

    Documents are linked when their sets of distinct shingles share at least `percent` of their
    union (80 or more, for which the bands are made). The component is the smallest `doc_id` that links
    reach, and only that document is `kept`. Texts that are null, empty or blank have no shingles and are linked
    with nothing. Repeated rows give repeated results. A row without a `doc_id` is kept and names no
    component: it gets that of the documents with the same set of shingles, or null.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be from 80 to 100")
    prints = stored(fingerprints(docs, shingle_words), "min-max-fingerprints")
    same = (F.first(c).alias(c) for c in ("n_shingles", "bands", "sketch"))
    classes = prints.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id"), *same)
    classes = stored(classes, "shingle-sets")
    links = stored(near_sets(first_pairs(classes), classes, docs, percent, shingle_words), "near-sets")
    found = class_components(classes.select("digest", "first_id"), links, "digest")
    joined = classes.drop("sketch").join(found, "digest")
    more = stored(open_links(joined, docs, percent, shingle_words), "open-links")
    if not more.isEmpty():
        found = class_components(classes.select("digest", "first_id"), links.union(more), "digest")
    result = prints.select("doc_id", "n_shingles", "digest").join(found, "digest", "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    result = result.select("doc_id", "n_shingles", component.alias("component_id"))
    return result.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("doc_id").isNull()))
