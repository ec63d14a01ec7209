"""Operators and pipeline stages on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from barsignals.llm import mixing, packing, quality, queries, quotes, rules, secrets, simhash, sketches, toxicity, urls
from barsignals.llm.components import connected_components
from barsignals.llm.tables import batch_by_batch

DOCS = "doc_id long, text string, lang string, source string, n_chars long, sequence_id string, finish string, row string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls in every column, empty, blank and long texts, repeated rows, and columns named like the operators' own."""
    prose = " ".join(f"word{i % 97} and the" for i in range(400))
    texts = [None, "", "  \n ", prose, prose, prose + " more", "x" * 50_000, 'say token = "made-up-0123456789" twice', "one"]
    rows = [(i, t, "en", f"s{i % 2}" if i % 3 else None, None, "a", "b", "c") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None, None, None, None, None, None)], DOCS)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_and_no_rows(spark, small, odd_docs, name, stage):
    found = stage(spark, odd_docs, small)
    rows = found.collect()
    assert rows
    if name != "packing":
        assert found.columns == odd_docs.columns
    assert stage(spark, odd_docs.limit(0), small).collect() == []


def test_near_duplicates_stay_once_and_others_stay(spark, small, odd_docs):
    kept = [r["doc_id"] for r in simhash.one_of_each(odd_docs).collect()]
    assert len(kept) == len(set(kept)) and {0, 3, 6, 7, 8, None} <= set(kept) and not {1, 2, 4} & set(kept)


def test_secrets_go_and_the_rest_stays(spark, odd_docs):
    found = {r["doc_id"]: r["text"] for r in secrets.without_secrets(spark, odd_docs).collect()}
    assert found[7] == 'say [secret]" twice'
    assert all(found[r["doc_id"]] == r["text"] for r in odd_docs.collect() if r["doc_id"] != 7)


def test_places_and_cuts_of_very_many_secrets(spark):
    # Made-up tokens, on both sides of the numbers of matches that are worked on together.
    pattern = re.compile(r"token=([a-z0-9]+)")
    texts = {n: "é𝄞 " + "".join(f"{'x' * (i % 5)} token={'k' * (4 + i % 6)};" for i in range(n)) for n in (1, 255, 256, 257, 1000)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: [(x["start"], x["end"]) for x in r["findings"]] for r in secrets.findings(docs, secrets.update_ledger(spark, docs)).collect()}
    clean = {r["doc_id"]: r["text"] for r in secrets.without_secrets(spark, docs).collect()}
    for n, text in texts.items():
        assert found[n] == [m.span() for m in pattern.finditer(text) if len(m[1]) >= 6]
        assert clean[n] == pattern.sub(lambda m: "[secret]" if len(m[1]) >= 6 else m[0], text)


def test_ledger_scans_only_what_is_new(spark, tmp_path):
    folder = str(tmp_path / "ledger")
    texts = lambda *xs: spark.createDataFrame([(f"path{i}", x) for i, x in enumerate(xs)], "path string, text string")
    first = texts("AKIA" + "A" * 16, "plain", "plain", None)
    n = len(secrets.RULES)
    assert secrets.update_ledger(spark, first, folder).count() == 3 * n
    assert secrets.update_ledger(spark, first, folder).count() == 3 * n
    ledger = secrets.update_ledger(spark, texts("plain", "new"), folder)
    assert ledger.count() == 4 * n
    newer = (*secrets.RULES[1:], secrets.Rule("assign", "plain", 0, 1, "plain", version=2))
    ledger = secrets.update_ledger(spark, first, folder, newer)
    assert ledger.count() == 4 * n + 3
    found = {r["path"]: [x["kind"] for x in r["findings"]] for r in secrets.findings(first, ledger, newer).collect()}
    assert found == {"path0": ["access"], "path1": ["assign"], "path2": ["assign"], "path3": []}


def near_groups(prints: list[int], max_bits: int) -> set[frozenset]:
    left, groups = set(prints), set()
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            a = todo.pop()
            group.add(a)
            near = {b for b in left if (a ^ b).bit_count() <= max_bits}
            left -= near
            todo += near
        groups.add(frozenset(group))
    return groups


@pytest.mark.parametrize("pairwise", [4096, 2])
@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_near_links_find_every_pair(spark, monkeypatch, max_bits, pairwise):
    draw = random.Random(max_bits)
    prints = {0, (1 << 64) - 1}
    for _ in range(40):
        seed = draw.getrandbits(64)
        prints |= {seed} | {seed ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 4))) for _ in range(12)}
        low = draw.randrange(0, 61)  # neighbouring bits fall into one block
        prints |= {seed ^ 7 << low}
    table = spark.createDataFrame([(simhash._signed(p),) for p in prints], "fingerprint long")
    met = simhash.variants(table, max_bits).toPandas()
    links = set()
    for (kind, _), run in met.groupby(["kind", "variant"])["fingerprint"]:
        values = run.to_numpy().view(np.uint64)
        if len(values) > pairwise:
            a, b = simhash.links_by_look_up(simhash._left_out(max_bits)[kind], values, max_bits)
        else:
            a, b = simhash.links_by_pairs(np.zeros(len(values)), values, max_bits)
        links |= set(zip(map(int, a), map(int, b)))
    assert all((a ^ b).bit_count() <= max_bits for a, b in links)
    linked = {p: {p} for p in prints}
    for a, b in links:
        if linked[a] is not linked[b]:
            linked[a] |= linked[b]
            for p in linked[b]:
                linked[p] = linked[a]
    assert {frozenset(g) for g in linked.values()} == near_groups(list(prints), max_bits)


def test_large_runs_link_near_prints_only(spark):
    # 5,000 made-up fingerprints with the same low and high bits, so that all of them share variants.
    draw = random.Random(3)
    prints = {draw.getrandbits(21) << 21 for _ in range(5000)}
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = [(r["a"], r["b"]) for r in simhash.near_links(table, 3).collect()]
    assert links and all((a ^ b).bit_count() <= 3 for a, b in links)
    root = {p: p for p in prints}

    def top(p: int) -> int:
        while root[p] != p:
            p = root[p]
        return p

    for a, b in links:
        root[top(a)] = top(b)
    groups = {}
    for p in prints:
        groups.setdefault(top(p), set()).add(p)
    assert {frozenset(g) for g in groups.values()} == near_groups(list(prints), 3)


def test_components_of_chains_stars_and_loops(spark):
    links = [*((i, i + 1) for i in range(100, 160)), *((7, i) for i in range(200, 260)), (5, 5), (None, 3), (9, 8), (8, 9)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(200, 260)} | {9: 8}


def test_packing_uses_every_piece_once():
    counts = np.random.default_rng(1).integers(0, 30, 101)
    counts[0] = 0
    used = np.zeros_like(counts)
    patterns = packing.best_two_fit(counts)
    for pattern, times in patterns:
        assert sum(length * n for length, n in pattern.items()) <= 100
        for length, n in pattern.items():
            used[length] += n * times
    assert (used == counts).all()
    least = max((counts * np.arange(101)).sum() / 100, counts[51:].sum())
    assert sum(times for _, times in patterns) <= 1.05 * least
    # 60 leaves 40 that 35 fills best at first; 20 and 20 fill it whole.
    two = np.bincount([60, 35, 20, 20], minlength=101)
    assert packing.best_two_fit(two)[0] == ({60: 1, 20: 2}, 1)


def test_token_ids_are_those_of_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    tokenizer, draw = Tokenizer.from_file(path), random.Random(7)
    odd = "aZbé ßİıŁǅ.,!?#)%&1\n\u0301\u1e96ŉẞΣςк字'-_\u1ff2\u095e\u0b5c"
    letter = lambda: draw.choice(odd) if draw.random() < 0.8 else chr(draw.choice([draw.randrange(0x20, 0x250), draw.randrange(0x370, 0x2000)]))
    texts = ["".join(letter() for _ in range(draw.randint(0, 12))) for _ in range(5000)]
    found = packing.token_ids(pa.array(texts), path)
    assert [x.tolist() for x in found] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_packed_stage_returns_the_sequences(spark, small):
    # Made-up texts: a document taken twice, the second time cut.
    texts = ["the first and the second", "the first", "another " * 3000]
    docs = spark.createDataFrame([(1, texts[0]), (1, texts[1]), (2, texts[2])], "doc_id long, text string")
    sequences = {}
    for r in sorted(corpus_pipeline.packed(spark, docs, small).collect(), key=lambda r: (r["sequence_id"], r["offset"])):
        ids = np.frombuffer(r["ids"], dtype="<u4").tolist()
        before = sequences.setdefault(r["sequence_id"], [])
        assert (len(before), len(ids)) == (r["offset"], r["length"])
        before += ids
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    expected = [[*tokenizer.encode(t, add_special_tokens=False).ids, 0] for t in texts]
    assert sorted(sum(sequences.values(), [])) == sorted(sum(expected, []))
    joined = [" ".join(map(str, s)) for s in sequences.values()]
    assert all(any(" ".join(map(str, e)) in s for s in joined) for e in expected[:2])


def test_packed_sequences_move_their_tokens(spark, small, monkeypatch):
    moved, pack = [], packing.pack
    monkeypatch.setattr(packing, "pack", lambda pieces, room: moved.append(pieces.columns) or pack(pieces, room))
    assert "ids_crc32" in queries.packed_sequences(spark, small).columns and "ids" in moved[0]


def test_mix_cuts_at_word_ends(spark):
    text = " a  bc\nd e "
    cut = spark.range(5).select(mixing.first_words(F.lit(text), F.col("id")).alias("t")).collect()
    assert [r["t"] for r in cut] == ["", " a", " a  bc", " a  bc\nd", " a  bc\nd e"]


def test_sketches_merge(spark):
    df = spark.createDataFrame([(["a", "b", "c", "d", "e", "f"],), (["b", "c", "d", "e", "f", "g"],), ([],)], "w array<string>")
    rows = df.select(sketches.sketch(F.col("w"), fraction=1.0).alias("s"))
    assert [len(r["s"]) for r in rows.collect()] == [2, 2, 0]
    assert len(rows.limit(2).agg(sketches.merged(F.col("s")).alias("s")).first()["s"]) == 3


def test_sketches_of_short_texts(spark):
    texts = [[f"w{i}" for i in range(at, at + n)] for at in range(0, 2000, 100) for n in (1, 4, 10)]
    other = [w + ["more", "words", "after", "it"] for w in texts]
    rows = spark.createDataFrame([*zip(texts, other, texts[1:] + texts[:1]), ([], ["one"], [])], "a array<string>, b array<string>, c array<string>")
    a, b, c = (sketches.sketch(F.col(x)) for x in "abc")
    found = rows.select("a", a.alias("s"), sketches.likeness(a, b).alias("longer"), sketches.likeness(a, c).alias("next")).collect()
    assert [len(r["s"]) for r in found] == [max(min(len(r["a"]), 1), len(r["a"]) - 4) for r in found]
    assert all(r["longer"] == (len(r["a"]) > 4) and r["next"] == 0 for r in found[:-1])
    assert (found[-1]["longer"], found[-1]["next"]) == (0, 1)


def test_likeness_is_never_null(spark):
    # One short text against long ones: mostly, it has no hash in the range that they keep.
    rows = [([f"w{i}" for i in range(at, at + 2)], [f"v{i}" for i in range(at, at + 900)]) for at in range(0, 3000, 100)]
    a, b = (sketches.sketch(F.col(x)) for x in "ab")
    found = spark.createDataFrame(rows, "a array<string>, b array<string>").select(sketches.likeness(a, b).alias("x")).collect()
    assert [r["x"] for r in found] == [0.0] * len(rows)


def test_next_of_few_rows(spark):
    rows = lambda *ids: spark.createDataFrame([(i, f"t{i}") for i in ids], "k long, v string")
    assert {r["k"]: r["next"] for r in sketches.with_next(rows(5, 1, 9), "k", "v").collect()} == {1: "t5", 5: "t9", 9: "t1"}
    assert sketches.with_next(rows(4), "k", "v").first()["next"] == "t4"
    assert sketches.with_next(rows(4).limit(0), "k", "v").collect() == []


def test_attention_finds_the_bad_passage():
    draw = np.random.default_rng(3)
    good = lambda: " ".join("".join(draw.choice(list("aeinrst"), 5)) for _ in range(quality.PASSAGE_WORDS))
    bags = [quality.encode(" ".join([good(), good() if i % 2 else "### $$$ " * (quality.PASSAGE_WORDS // 2), good()]).encode()) for i in range(80)]
    labels = np.arange(80) % 2
    model = quality.fit_bags(bags[:60], labels[:60].astype(float))
    starts = np.arange(0, 3 * 20, 3)
    found = model.forward(np.concatenate([b[:3] for b in bags[60:]]), starts)
    assert ((found["score"] > 0.5) == labels[60:]).all()


def test_messages_agree_with_all_paths():
    draw = np.random.default_rng(5)
    emission, move = draw.normal(size=(5, 1)), draw.normal(size=(2, 2))
    weight = np.zeros((5, 2))
    for path in range(32):
        states = [path >> t & 1 for t in range(5)]
        w = np.exp(sum(emission[t, 0] * s for t, s in enumerate(states)) + sum(move[a, b] for a, b in zip(states, states[1:])))
        weight[range(5), states] += w
    ahead, back = toxicity.messages(emission, np.array([5]), move)
    both = (ahead * back)[:, 0]
    assert both / both.sum(axis=1, keepdims=True) == pytest.approx(weight / weight.sum(axis=1, keepdims=True))


def test_long_texts_are_one_chain():
    draw = np.random.default_rng(3)
    move = np.array([[2.0, -1.5], [-1.0, 2.5]])
    texts = [draw.normal(size=n) for n in (1000, 1, 64, 0, 65, 128, 300)]
    found = toxicity.ChainField(np.zeros(1), move, np.zeros(3)).marginals(texts)
    for text, toxic in zip(texts, found, strict=True):
        assert len(toxic) == len(text)
        if len(text):
            ahead, back = toxicity.messages(text[:, None], np.array([len(text)]), move)
            both = (ahead * back)[:, 0]
            assert toxic == pytest.approx(both[:, 1] / both.sum(axis=1))


def test_toxic_passage_counts_in_a_long_clean_text():
    passage = np.ones(3)
    alone, within = toxicity.evidence([passage, np.concatenate([np.zeros(20_000), passage, np.zeros(20_000)])])
    assert within == pytest.approx(alone) and alone[1] > 20


def test_models_without_labels_and_odd_texts(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for operator in (quality, toxicity):
        scores = operator.score(odd_docs, operator.fit(odd_docs, none)).collect()
        assert len(scores) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in scores)


def test_limits_and_rules_on_odd_rows(spark, odd_docs):
    assert rules.measured(odd_docs).where(rules.within()).count() <= odd_docs.count() == rules.measured(odd_docs).count()
    pages = spark.createDataFrame([(1, None, "x"), (1, "", "y"), (2, "a://B.Net", None), (None, "no host", None)], "page_id long, url string, host string")
    assert sorted((r["host"], r["verdict"]) for r in urls.judge(pages).collect()) == [("", "allow")] * 3 + [("b.net", "allow")]


def test_templates_learn_from_pages_without_a_rule(spark):
    # Made-up pages: one host is bad but for its help pages, another is good; some pages have no label.
    rows = [*(("a://bad.example.com/x/%d" % i, False) for i in range(20)), *(("a://bad.example.com/help/%d" % i, True) for i in range(20, 30)),
            *(("a://good.example.com/x/%d" % i, True) for i in range(30, 50)), ("a://bad.example.com/x/y/1", None), ("a://bad.example.com/help/y/1", None),
            ("a://good.example.com/z/1", None), ("a://new.example.com/x/1", None)]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, good boolean")
    found = {r["page_id"]: r["verdict"] for r in urls.judge(pages, "good").collect()}
    assert found == {i: "block" if i < 20 or i == 50 else "allow" for i in range(len(rows))}


def test_page_text_is_what_the_page_shows():
    page = '<html><head><title>t</title></head><nav>menu</nav><script>var t="</p>";</script><!-- ad --><p>a &lt;b&gt; <b>c</b></p>1 < 2<br>d<footer>f'
    assert urls.text_of(page) == "a <b> c\n1 < 2\nd" and urls.text_of(None) == ""


def test_replies_find_what_they_quote(spark):
    # Made-up mails.
    mails = [(1, 0, "Shall we meet?\nOn Monday?"), (1, 1, "Something else."), (1, 2, "Yes.\n\nOn Sunday, Ann wrote:\n> Shall we meet?\n> On Monday?"),
             (1, 3, "Fine.\n\n> Yes.\n>> shall we  meet?"), (2, 0, "> Shall we meet?\nNo"), (2, 1, None), (None, 1, "x"), (1, 1, "Something else.")]
    found = quotes.reply_order(spark.createDataFrame(mails, "conv_id long, turn long, text string")).collect()
    assert len(found) == len(mails)
    assert {(r["conv_id"], r["turn"]): (r["text"], r["parent_turn"], r["thread_turn"]) for r in found} == {
        (1, 0): ("Shall we meet?\nOn Monday?", None, 0), (1, 1): ("Something else.", None, 1), (1, 2): ("Yes.", 0, 0), (1, 3): ("Fine.", 2, 0),
        (2, 0): ("No", None, 0), (2, 1): (None, None, 1), (None, 1): ("x", None, 1)}


def test_replies_to_repeated_and_rewrapped_messages(spark):
    # Made-up mails.
    mails = [(0, "Tea?"), (1, "Cake or bread, and who brings it?"), (2, "Yes\n> Tea?"), (3, "Yes\n> Cake or bread, and who brings it?"),
             (4, "Good\n> Yes\n>> Tea?"), (5, "Fine\n> Yes"), (6, "Bread\n> Cake or bread,\n> and who brings it?"), (2000, "Late\n> Yes")]
    found = quotes.reply_order(spark.createDataFrame([(1, *m) for m in mails], "conv_id long, turn long, text string")).collect()
    assert {r["turn"]: r["parent_turn"] for r in found} == {0: None, 1: None, 2: 0, 3: 1, 4: 2, 5: 3, 6: 1, 2000: 3}


def test_spare_memory_is_given_back_after_each_batch(monkeypatch):
    given_back, seen = [], []
    monkeypatch.setattr(pa, "default_memory_pool", lambda: type("Pool", (), {"release_unused": lambda self: given_back.append(len(seen))})())

    def work(batches):
        for batch in batches:
            seen.append(batch.num_rows)
            yield batch

    batches = [pa.RecordBatch.from_pydict({"n": list(range(n))}) for n in (3, 0, 2)]
    assert [b.num_rows for b in batch_by_batch(work)(iter(batches))] == seen == [3, 0, 2]
    assert given_back == [1, 2, 3]
