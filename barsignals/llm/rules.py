"""Quality rules: a table of limits on the measures of a text, compiled into one projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsignals.llm.tables import words

SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\x0b\x0c\r"

# Frequent short words of English, German, Spanish and French.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "on", "with", "was", "are", "this",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "ein", "eine", "auf", "für",
    "de", "la", "que", "el", "en", "y", "los", "las", "del", "un", "una", "por", "con", "para",
    "le", "les", "et", "des", "du", "est", "dans", "qui", "pour", "sur", "au", "pas",
)

# (measure, least, most): a text fails when the measure lies outside; None is no limit.
LIMITS = (
    ("n_words", 50, None),
    ("repeat_ratio", None, 0.5),
    ("word_length", 2, 12),
    ("symbol_ratio", None, 0.05),
    ("stop_ratio", 0.02, None),
    ("dup_line_ratio", None, 0.4),
)


def measured(docs: DataFrame) -> DataFrame:
    """Every row of `docs` as a struct `doc`, and the measures of its `text` that limits can name.

    Words end at ASCII white space. `n_dup_lines` counts lines with a word that equal an earlier
    line, `n_repeat_words` words within windows of three words that the text has at least twice.
    Equal windows are found by sorting their hashes, and only in texts that repeat one.
    Null texts count as empty; ratios of a text without words are 0.
    """
    text, found, hashes, ordered = F.col("text"), F.col("found"), F.col("hashes"), F.col("ordered")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("doc", "text", words(text).alias("found"))
    windows = F.greatest(F.size(found) - 2, F.lit(0))
    threes = F.arrays_zip(*(F.slice(found, F.lit(i), windows).alias(name) for i, name in enumerate("abc", 1)))
    rows = rows.select("doc", "text", "found", F.transform(threes, lambda x: F.xxhash64(x["a"], x["b"], x["c"])).alias("hashes"))
    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
    rows = rows.select("doc", "text", "found", F.when(repeats, placed).alias("ordered"))
    twice = F.filter(ordered, lambda x, i: (x["hash"] == F.get(ordered, i - 1)["hash"]) | (x["hash"] == F.get(ordered, i + 1)["hash"]))
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda x: x["at"])),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("until")),
        lambda done, at: F.struct((done["n"] + at + 3 - F.greatest(at, done["until"])).alias("n"), (at + 3).alias("until")),
        lambda done: done["n"])
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, WHITE, "")) > 0)
    rows = rows.select(
        "doc", F.size(found).cast("long").alias("n_words"), F.length(F.translate(text, WHITE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"), lines.alias("lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size(F.filter(found, lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"))
    n_lines = F.size("lines")
    rows = rows.select("*", (n_lines - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), n_lines.alias("n_lines"))
    ratio = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return rows.drop("lines").withColumns({
        "repeat_ratio": ratio("n_repeat_words", "n_words"), "word_length": ratio("word_chars", "n_words"),
        "symbol_ratio": ratio("n_symbols", "word_chars"), "stop_ratio": ratio("n_stop_words", "n_words"),
        "dup_line_ratio": ratio("n_dup_lines", "n_lines")})


def within(limits: tuple[tuple[str, float | None, float | None], ...] = LIMITS) -> Column:
    """True where every measure lies within its limits, both ends included."""
    kept = F.lit(True)
    for measure, least, most in limits:
        if least is not None:
            kept &= F.col(measure) >= least
        if most is not None:
            kept &= F.col(measure) <= most
    return kept
