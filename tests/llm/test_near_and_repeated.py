"""Near duplicates by shingles, repeated stretches and spelling variants against plain searches over small rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from barsignals.llm import minmax, repeats, spelling

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None, width: int = 4) -> frozenset:
    found = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")]
    return frozenset(tuple(found[i:i + width]) for i in range(max(1, len(found) - width + 1))) if found else frozenset()


def near_components(docs: list[tuple]) -> dict:
    """The smallest id that links reach, by comparing all pairs."""
    root = {i: i for i, _ in docs}
    sets = {i: shingles(t) for i, t in docs}

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if j < i and a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((top(i), top(j)))
                root[high] = low
    return {i: top(i) for i in root}


@pytest.fixture(scope="module")
def families():
    """Texts in families of copies that drift apart, one edit after the other, and odd texts."""
    draw = random.Random(4)
    texts = [None, "", " \n", "one two", "ONE  two", "one", "x" * 50_000, "one two"]
    for _ in range(6):
        text = [f"w{draw.randrange(300)}" for _ in range(draw.choice([5, 20, 90]))]
        for _ in range(25):
            texts.append(" ".join(text))
            text = text.copy()
            text[draw.randrange(len(text))] = f"w{draw.randrange(300)}"
    draw.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("cell_shingles", [minmax.CELL_SHINGLES, 150])
def test_near_duplicates_are_those_of_all_pairs(spark, families, monkeypatch, cell_shingles):
    monkeypatch.setattr(minmax, "CELL_SHINGLES", cell_shingles)
    docs = spark.createDataFrame([(i, t, "a", "b") for i, t in families], "doc_id long, text string, digest string, band string")
    found = {r["doc_id"]: r for r in minmax.near_duplicates(docs).collect()}
    expected = near_components(families)
    assert {i: r["component_id"] for i, r in found.items()} == expected
    assert all(r["kept"] == (i == expected[i]) for i, r in found.items())
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(shingles(t)) for i, t in families}


def test_group_of_texts_that_are_alike_but_mostly_not_near(spark):
    draw = random.Random(8)
    base = [f"w{i}" for i in range(100)]
    rows = []
    for i in range(250):
        text = base.copy()
        for at in draw.sample(range(100), draw.choice([1, 2, 5, 8])):
            text[at] = f"v{draw.randrange(10**6)}"
        rows.append((i, " ".join(text)))
    found = minmax.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = near_components(rows)
    assert 50 < len(set(expected.values())) < 200
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == expected


def test_near_duplicates_of_odd_tables(spark):
    table = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    assert minmax.near_duplicates(table([])).collect() == []
    found = minmax.near_duplicates(table([(3, "a b c"), (3, "a b c"), (None, "a b c"), (None, None), (5, None)]))
    assert Counter(map(tuple, found.collect())) == Counter(
        {(3, 1, 3, True): 2, (None, 1, 3, True): 1, (None, 0, None, True): 1, (5, 0, 5, True): 1})


def test_signature_estimates_likeness():
    a, b = (minmax.shingle_set(" ".join(f"w{i}" for i in range(at, at + 1003)).encode()) for at in (0, 200))
    agreement = (minmax.signature(a) == minmax.signature(b)).mean()
    assert abs(agreement - 800 / 1200) < 0.1


def all_runs(words: list) -> list[tuple]:
    """Start, length and smallest period of every run, by trying each period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start >= period:
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


def word_sequences() -> list[list[bytes]]:
    """Random words of few kinds, powers of passages, mirrored and Fibonacci words: rich in runs within runs."""
    draw, made = random.Random(8), [[], [0]]
    fibonacci = [0, 1, 0]
    while len(fibonacci) < 230:
        fibonacci = fibonacci + fibonacci[:len(fibonacci) * 34 // 55 + 1]
    for _ in range(400):
        kinds, text = draw.choice([1, 2, 2, 3]), []
        while len(text) < draw.randint(1, 200):
            text += [draw.randrange(kinds) for _ in range(draw.choice([1, 2, 3, 9, 30]))] * draw.choice([1, 2, 3, 20])
        made += [text[:260], (text + text[::-1])[:260]]
    made.append(fibonacci)
    return [[b"%d" % w for w in text] for text in made]


@pytest.mark.parametrize("together", [1, 40])
def test_runs_are_those_of_all_periods(together):
    texts = word_sequences()
    for at in range(0, len(texts), together):
        group = texts[at:at + together]
        for text, (runs, left) in zip(group, repeats.runs_of_texts(group, 2), strict=True):
            expected = all_runs(text)
            assert sorted(map(tuple, runs.tolist())) == expected
            dropped = {i for s, n, p in expected for i in range(s + p, s + n)}
            assert left == [w for i, w in enumerate(text) if i not in dropped]


def test_periodic_runs_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "a b " * 6), (3, "a b " * 6), (None, "a b c"), (4, "x " * 300_000), (5, "y " * 11)]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, runs string")
    found = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in repeats.periodic_runs(docs).collect()]
    two = (3, [(0, 12, 2)], "a b")
    assert sorted(found, key=str) == sorted([(1, [], ""), (2, [], ""), two, two, (None, [], "a b c"), (4, [(0, 300_000, 1)], "x"),
                                             (5, [], " ".join("y" * 11))], key=str)
    assert repeats.periodic_runs(docs.limit(0)).collect() == []


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_are_those_of_all_pairs(spark):
    draw = random.Random(2)
    words = {"", "a", "b", "ab", "z" * 70, "z" * 71, "é" * 9, "é" * 8 + "è"}
    for _ in range(25):
        word = [draw.choice("abcdé") for _ in range(draw.randint(1, 14))]
        for _ in range(8):
            words.add("".join(word))
            at = draw.randrange(len(word) + 1)
            word[at:at + draw.randint(0, 1)] = draw.choice(["", "a", "b", "c"])
            word = word or ["a"]
    counts = {w: draw.choice([1, 2, 10, 20, 100, 1000, 20_000]) for w in words}
    table = spark.createDataFrame([(w, n, 0) for w, n in counts.items()], "word string, n long, node int")
    near = {w: [v for v in words if w and v and one_edit(w, v)] for w in words}
    form = {w: min((v for v in near[w] if counts[v] >= 10 * counts[w]), key=lambda v: (-counts[v], v), default=None) for w in words}

    def root(w: str) -> str:
        while form[w] is not None:
            w = form[w]
        return w

    found = {r["word"]: tuple(r)[1:] for r in spelling.variants(table).collect()}
    assert found == {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in words}
    assert spelling.variants(table.limit(0)).collect() == []


def test_words_of_texts(spark):
    texts = [("Straße MÜLLEREI müllerei", 1), (None, 2), ("", 3), ("mÜllerei xmüllereix Kolonne1kolonne", 4)]
    docs = spark.createDataFrame(texts, "text string, n int")
    assert {r["word"]: r["n"] for r in spelling.word_counts(docs).collect()} == {"mÜllerei": 2, "kolonne": 2}
