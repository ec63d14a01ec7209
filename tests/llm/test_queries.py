"""Each query over whole tables, against plain definitions in Python."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from barsignals.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root) -> str:
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder) -> dict:
    rows = spark.read.parquet(f"{folder}/documents.parquet").collect()
    return {r["doc_id"]: r for r in rows}


def by_id(df, key="doc_id") -> dict:
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    kinds = [("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
             ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24)]
    return sorted((m.start(), place, m.end(), kind) for place, (kind, pattern, group, least) in enumerate(kinds)
                  for m in re.finditer(pattern, text, re.ASCII) if len(m.group(group)) >= least)


def test_secret_spans(spark, folder, docs):
    found = by_id(queries.secret_spans(spark, folder))
    assert found.keys() == docs.keys()
    seen = Counter()
    for doc_id, row in found.items():
        spans = plain_spans(docs[doc_id]["text"] or "")
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        assert row["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == tuple(sum(s[3] == k for s in spans) for k in ("assign", "access", "hex"))
        assert set(joined.split(",")) - {""} <= set(row["spans"].split(","))
        seen.update(s[3] for s in spans)
    assert seen["assign"] and seen["hex"]


def test_packed_sequences(spark, folder, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, places = defaultdict(list), defaultdict(list)
    for row in queries.packed_sequences(spark, folder).collect():
        pieces[row["doc_id"]].append(row)
        places[row["sequence_id"]].append((row["offset"], row["length"]))
    assert pieces.keys() == docs.keys()
    total = 0
    for doc_id, found in pieces.items():
        ids = np.array([*tokenizer.encode(docs[doc_id]["text"] or "", add_special_tokens=False).ids, 0], dtype="<u4")
        total += len(ids)
        found.sort(key=lambda r: r["piece"])
        assert [r["piece"] for r in found] == list(range(-(-len(ids) // 2048)))
        for n, r in enumerate(found):
            part = ids[2048 * n:2048 * (n + 1)]
            assert (r["start"], r["length"], r["ids_crc32"]) == (2048 * n, len(part), zlib.crc32(part.tobytes()))
    for sequence in places.values():
        sequence.sort()
        assert [at for at, _ in sequence] == [0, *np.cumsum([n for _, n in sequence])[:-1]]
        assert sum(n for _, n in sequence) <= 2048
    assert len(places) <= 1.01 * total / 2048 + 1


def test_source_mix(spark, folder, docs):
    size = {i: len(WORD.findall(r["text"] or "")) for i, r in docs.items()}
    sources = defaultdict(int)
    for i, r in docs.items():
        sources[r["source"]] += size[i]
    order = sorted(sources, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (3, 1, 2)[n % 3] for n, s in enumerate(order)}
    target, budget, open_ = {}, 1.5 * sum(sources.values()), set(order)
    while True:
        level = (budget - sum(target.values())) / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * sources[s]}
        if not full:
            break
        target |= {s: 2.0 * sources[s] for s in full}
        open_ -= full
    target |= {s: level * weight[s] for s in open_}
    taken = defaultdict(int)
    found = by_id(queries.source_mix(spark, folder))
    assert found.keys() == docs.keys()
    for i, r in found.items():
        source = docs[i]["source"]
        assert (r["size"], r["source_size"]) == (size[i], sources[source])
        assert r["target"] == pytest.approx(target[source])
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[source] += r["taken"]
    for source in sources:
        assert abs(taken[source] - target[source]) <= 1


def plain_fingerprint(text: str) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(spark, folder, docs):
    found = by_id(queries.near_copies(spark, folder))
    assert found.keys() == docs.keys()
    prints = {i: plain_fingerprint(r["text"] or "") for i, r in docs.items()}
    assert {i: r["fingerprint"] for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    root = {i: i for i in docs}
    ids, values = np.array(list(prints)), np.array(list(prints.values()), dtype=np.uint64)
    changed = True
    while changed:
        changed = False
        for i, p in prints.items():
            near = ids[np.bitwise_count(values ^ np.uint64(p)) <= 3]
            lowest = min(root[int(j)] for j in near)
            for j in map(int, near):
                changed |= root[j] != lowest
                root[j] = lowest
    assert {i: r["component_id"] for i, r in found.items()} == root


def test_quality_rules(spark, folder, docs):
    found = by_id(queries.quality_rules(spark, folder))
    assert found.keys() == docs.keys()
    for i, r in found.items():
        text = docs[i]["text"] or ""
        words = WORD.findall(text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"]) == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text))
        assert (r["n_dup_lines"], r["n_repeat_words"]) == (len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r["base_failed"] and r["kept"])


def test_edited_likeness(spark, folder, docs):
    found = by_id(queries.edited_likeness(spark, folder))
    assert found.keys() == docs.keys()
    order = sorted(docs)
    error = []
    for i, after in zip(order, [*order[1:], order[0]]):
        text, following, r = docs[i]["text"] or "", docs[after]["text"] or "", found[i]
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r["fingerprint"] == found[after]["fingerprint"]) or text != following
        a, b = ({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} for w in map(WORD.findall, (text, edited)))
        if min(len(a), len(b)) > 200:
            error.append(r["near_edited"] - len(a & b) / min(len(a), len(b)))
        c = WORD.findall(following)
        c = {tuple(c[k:k + 5]) for k in range(max(1, len(c) - 4))}
        assert 0 <= r["near_next"] <= 1
        if min(len(a), len(c)) > 200:
            error.append(r["near_next"] - len(a & c) / min(len(a), len(c)))
    assert np.sqrt(np.mean(np.square(error))) < 0.1


def test_url_verdicts(spark, folder):
    rules = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect()
    found = by_id(queries.url_verdicts(spark, folder), "page_id")
    assert len(found) == len(pages)
    for page in pages:
        rest = (page["url"] or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        fits = [(h + p, v) for (h, p), v in rules.items() if f".{host.lower()}".endswith(f".{h}") and path.startswith(p)]
        rule, verdict = max(fits, key=lambda x: len(x[0]), default=(None, None))
        r = found[page["page_id"]]
        assert (r["host"], r["path"], r["rule"]) == (host.lower(), path, rule)
        assert r["verdict"] == verdict or rule is None and r["verdict"] in ("block", "allow")


@pytest.mark.parametrize("query, label, least", [("quality_scores", "quality", 0.95), ("toxicity_scores", "toxic", 0.9)])
def test_models_on_held_out_documents(spark, data_root, query, label, least):
    folder = os.path.join(data_root, "sf0.1")
    found = by_id(getattr(queries, query)(spark, folder))
    rows = spark.read.parquet(f"{folder}/labels.parquet").collect()
    assert len(found) == spark.read.parquet(f"{folder}/documents.parquet").count()
    held = {i for i in found if zlib.crc32(str(i).encode()) % 5 == 0}
    assert held == {i for i, r in found.items() if r["held_out"]}
    right = [found[r["doc_id"]]["predicted"] == r[label] for r in rows if r["doc_id"] in held]
    assert np.mean(right) >= least
