"""Fingerprints that estimate how much of one text another contains.

A sketch keeps every hash of a text's shingles below a fixed fraction of all hashes, and the smallest
ones in any case, so that a short text has a sketch too. A long text has a longer sketch than a short one, so
the part of a short text's sketch that a long one's holds estimates containment however unequal
they are. The sketch of several texts together comes from the union of theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignals.llm.tables import words

SHINGLE_WORDS = 5
KEPT_FRACTION = 0.25
# Hashes that a text keeps at least, if it has as many.
LEAST_KEPT = 64


def shingle_hashes(found: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Hashes of all runs of `shingle_words` words of an array of words; one of all words when there are fewer."""
    n = F.greatest(F.size(found) - (shingle_words - 1), F.lit(1))
    names = [f"w{i}" for i in range(shingle_words)]
    runs = F.arrays_zip(*(F.slice(found, F.lit(i), n).alias(name) for i, name in enumerate(names, 1)))
    return F.transform(runs, lambda x: F.xxhash64(*(x[name] for name in names)))


def last_kept(fraction: float) -> int:
    """The highest hash that is kept from every text."""
    return int(fraction * (1 << 64)) - (1 << 63) - 1


def kept(hashes: Column, fraction: float = KEPT_FRACTION) -> Column:
    """The sorted distinct ones of `hashes` that a sketch keeps."""
    return F.filter(F.array_sort(F.array_distinct(hashes)), lambda h, i: (h <= last_kept(fraction)) | (i < LEAST_KEPT))


def sketch(found: Column, shingle_words: int = SHINGLE_WORDS, fraction: float = KEPT_FRACTION) -> Column:
    """The sorted distinct shingle hashes below `fraction` of their range, and the `LEAST_KEPT` smallest; empty for no words."""
    return kept(shingle_hashes(found, shingle_words), fraction)


def cut_off(hashes: Column, fraction: float = KEPT_FRACTION) -> Column:
    """The hash up to which a sketch has all of its text's; a sketch that isn't full has them all."""
    return F.when(F.size(hashes) < LEAST_KEPT, F.lit((1 << 63) - 1)).otherwise(F.greatest(F.lit(last_kept(fraction)), F.array_max(hashes)))


def likeness(a: Column, b: Column, fraction: float = KEPT_FRACTION) -> Column:
    """The estimated part of the smaller text that the other contains, 0 to 1.

    Sketches are compared as far as both have all hashes. Two texts without words are alike, one
    without and one with words are not. A short text may have no hash in the range that a long one
    keeps; then nothing tells that they share anything, and the likeness is 0.
    """
    common = F.least(cut_off(a, fraction), cut_off(b, fraction))

    def compared(last: Column) -> Column:
        number = lambda hashes: F.size(F.filter(hashes, lambda h: h <= last))
        return F.coalesce(F.try_divide(number(F.array_intersect(a, b)), F.least(number(a), number(b))), F.lit(0.0))

    # As the element of an array, the common cut-off is worked out once and not for every hash.
    estimate = F.get(F.transform(F.array(common), compared), F.lit(0))
    return F.when(a == b, 1.0).when(F.least(F.size(a), F.size(b)) == 0, 0.0).otherwise(estimate)


def merged(sketches: Column, fraction: float = KEPT_FRACTION) -> Column:
    """Aggregate: the sketch of all texts of a group together."""
    return kept(F.flatten(F.collect_set(sketches)), fraction)


def text_form(hashes: Column) -> Column:
    """A sketch as text: the low 32 bits of each hash in hexadecimal."""
    digits = F.transform(hashes, lambda h: F.lpad(F.hex(h.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))
    return F.lower(F.array_join(digits, ""))


def with_next(docs: DataFrame, key: str, value: str) -> DataFrame:
    """`key`, `value` and `next`: the value of the row with the next higher key; the last has the first row's.

    No sort passes through one task: keys are cut into four ranges for each shuffle partition,
    and the first row of each range is also sent to the range before. The driver holds one key for
    each range. Rows with equal keys follow each other by value; rows without a key have a null `next`
    or that of another such row.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = docs.select(key).dropna().repartitionByRange(ranges, key)
    firsts = keys.groupBy(F.spark_partition_id().alias("range")).agg(F.min(key).alias("first")).collect()
    bounds = F.array(*(F.lit(first) for first in sorted({row["first"] for row in firsts})))
    n = F.size(bounds)
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(firsts).bit_length()))))
    search = F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(F.get(bounds, at + step - 1) <= F.col(key), step).otherwise(0))
    rows = docs.select(key, value, search.alias("range"))
    own = F.struct(F.col("range"), F.lit(False).alias("borrowed"))
    before = F.struct(F.when(F.col("range") > 1, F.col("range") - 1).otherwise(n).alias("range"), F.lit(True).alias("borrowed"))
    is_first = F.get(bounds, F.col("range") - 1) == F.col(key)
    sent = F.when(is_first, F.array(own, before)).otherwise(F.array(own))
    rows = rows.select(key, value, F.explode(sent).alias("to")).select(key, value, "to.*")
    order = Window.partitionBy("range").orderBy("borrowed", key, F.xxhash64(value))
    return rows.select(key, value, F.lead(value).over(order).alias("next"), "borrowed").where("not borrowed").drop("borrowed")
