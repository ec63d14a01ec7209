"""Groups spelling variants: words one edit apart, and the common form that a rare one stands for.

All words lie in a trie that is a table of edges, read from both ends of a word. One edit leaves at least half of
a word unchanged at its start or its end, so each word enters the trie at its own half and walks
on from there, letter by letter. Its states (letters, position, node, edited) are joined with the edges of their nodes,
one level at a time. A state that is at the end of its word after one edit, at the end of another word, has found a neighbour.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsignals.llm.tables import stored

# Latin letters, with all from U+00C0 to U+00FF.
LETTERS = "A-Za-zÀ-ÿ"


def word_counts(docs: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """The words of all texts that are long and common enough: `word`, and how often it occurs, `n`.

    A word is a run of Latin letters that no other such letter touches; A-Z count as lower case. Null texts have none.
    """
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    found = docs.select(F.explode(F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{least_letters},}}"), F.lit(0))).alias("word"))
    return found.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _node(backward: Column, start: Column) -> Column:
    return F.xxhash64(backward, start)


def _ahead(letters: Column, at: Column) -> Column:
    """One of 64 bits for the next letters after `at` and the number of all that follow."""
    rest = F.length(letters) - at
    place = F.pmod(F.xxhash64(F.substring(letters, at + 1, F.lit(3)), rest), F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def both_ways(words: DataFrame) -> DataFrame:
    """Each word's `letters` as they are and `backward`."""
    ways = F.array(F.struct(F.lit(False).alias("backward"), F.col("word").alias("letters")),
                   F.struct(F.lit(True).alias("backward"), F.reverse("word").alias("letters")))
    return words.select(F.explode(ways).alias("way")).select("way.*")


def trie_edges(ways: DataFrame) -> DataFrame:
    """The edges that lead on from each word's half: `node`, `letter`, `child`.

    `below` is the number of words that pass, `ahead` marks how they go on (see `_ahead`).
    """
    n = F.length("letters")
    passed = ways.select("*", F.explode(F.sequence(F.floor((n - 1) / 2).cast("int"), n - 1)).alias("at"))
    at = F.col("at")
    start = lambda length: F.substring("letters", F.lit(1), length)
    edges = passed.select(_node(F.col("backward"), start(at)).alias("node"), F.substring("letters", at + 1, F.lit(1)).alias("letter"),
                          _node(F.col("backward"), start(at + 1)).alias("child"), _ahead(F.col("letters"), at + 1).alias("ahead"))
    return edges.groupBy("node", "letter", "child").agg(F.count("*").alias("below"), F.bit_or("ahead").alias("ahead"))


def next_level(states: DataFrame, edges: DataFrame) -> DataFrame:
    """All states one edge further down: matched, or with one letter replaced or inserted.

    A pair of words is found from one side only: from the shorter one, or from the one whose letter comes first.
    States from which no other word can be reached are left out.
    """
    at, letters = F.col("at"), F.col("letters")
    own = F.substring(letters, at + 1, F.lit(1))
    state = lambda to, edited: F.struct(to.alias("at"), F.lit(edited).alias("edited"))
    goes_on = lambda to: F.col("ahead").bitwiseAND(_ahead(letters, to)) != 0
    matches, fresh = F.col("letter") == own, ~F.col("edited")
    steps = F.array(F.when(matches & fresh & (F.col("below") > 1), state(at + 1, False)),
                    F.when(matches & ~fresh & goes_on(at + 1), state(at + 1, True)),
                    F.when(fresh & (F.col("letter") > own) & (own != "") & goes_on(at + 1), state(at + 1, True)),
                    F.when(fresh & ~matches & goes_on(at), state(at, True)))
    moved = states.join(edges, "node").select("backward", "letters", F.col("child").alias("node"), F.explode(steps).alias("to"))
    return moved.where("to is not null").select("backward", "letters", "node", "to.*")


def neighbours(words: DataFrame) -> DataFrame:
    """All pairs `a`, `b` of distinct `word`s that one inserted, deleted or replaced letter tells apart, each once.

    The number of rounds grows with the longest start that near words share.
    """
    ways = stored(both_ways(words.where("word <> ''")), "spelling-words")
    edges = stored(trie_edges(ways), "spelling-edges")
    half = F.floor(F.length("letters") / 2).cast("int")
    states = ways.select("backward", "letters", _node(F.col("backward"), F.substring("letters", F.lit(1), half)).alias("node"),
                         half.alias("at"), F.lit(False).alias("edited"))
    arrived = None
    while arrived is None or not states.isEmpty():
        states = stored(next_level(states, edges), "spelling-states")
        ended = F.col("edited") & (F.col("at") == F.length("letters"))
        done = states.where(ended).select("backward", "letters", "node")
        arrived = done if arrived is None else arrived.union(done)
        states = states.where(~ended)
    ends = ways.select(_node(F.col("backward"), F.col("letters")).alias("node"), F.col("letters").alias("other"))
    as_word = lambda c: F.when(F.col("backward"), F.reverse(c)).otherwise(F.col(c))
    pairs = arrived.join(ends, "node").where(F.levenshtein("letters", "other", 1) == 1)
    return pairs.select(as_word("letters").alias("a"), as_word("other").alias("b")).distinct()


def variants(words: DataFrame, times: int = 10) -> DataFrame:
    """The common form of each `word` (with its count `n`), if it has one.

    Adds `n_near`, the number of words one letter apart; `form`, the most frequent of these if it is at least
    `times` as frequent as the word, with its count `form_n`; and `root`, where following forms leads. Of equally
    frequent ones, the first by code points counts. Each word has one row; a null or empty one has no neighbours.
    """
    words = stored(words.select("word", "n"), "word-counts")
    pairs = neighbours(words)
    both = pairs.union(pairs.select("b", "a")).toDF("word", "near")
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    near = both.join(counts, "near").join(words, "word")
    common = F.when(F.col("near_n") >= times * F.col("n"), F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    near = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(common).alias("best"))
    near = stored(near.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.order")).alias("form_n")), "word-forms")
    result = words.join(near, "word", "left").join(roots(near.dropna(subset=["form"])), "word", "left")
    return result.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")


def roots(forms: DataFrame) -> DataFrame:
    """`word` and the `root` that it reaches from `form` to `form`; each round doubles the steps taken."""
    reached = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "word-roots")
    while not reached.where("moved").isEmpty():
        higher = reached.select(F.col("word").alias("root"), F.col("root").alias("higher"))
        further = reached.join(higher, "root", "left")
        reached = stored(further.select("word", F.coalesce("higher", "root").alias("root"), F.col("higher").isNotNull().alias("moved")), "word-roots")
    return reached.select("word", "root")
