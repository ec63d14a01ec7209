"""Scoring documents by their passages: attention-based multiple-instance learning.

A document is a bag of passages. Each passage is encoded on its own; a gated attention, learnt from
labels of whole documents only, weighs the passages, and the weighted sum of their codes is scored.
So one bad passage can decide about a long document, and the weights tell which one it was.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.llm.tables import batch_by_batch

PASSAGE_WORDS = 128
# Labelled documents that the model is fitted on at most, the first ones by hash of their id.
FITTED_DOCUMENTS = 12_000

# Byte classes: lower case, upper case, digits, white space, line feeds, sentence marks, quotes and
# brackets, other symbols one by one, and bytes of characters beyond ASCII.
_CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\x0b\x0c", b"\n", b".,;:?", b"'\"()[]{}",
            *(bytes([c]) for c in b"!#$%&*+-/<=>@\\^_`|~"), bytes(range(128, 256))]
CLASS = np.full(256, len(_CLASSES), dtype=np.uint8)
for _i, _members in enumerate(_CLASSES):
    CLASS[list(_members)] = _i
N_CLASSES = len(_CLASSES) + 1
HASHED = 32
FEATURES = N_CLASSES + HASHED + 4


def encode(text: bytes | None) -> np.ndarray:
    """One row of features for each passage of `PASSAGE_WORDS` words; an empty text has one of zeros.

    Shares of byte classes and of hashed pairs of bytes, the part of distinct words, the mean and the
    spread of word lengths, and how full the passage is.
    """
    words = (text or b"").split(b" ")
    rows = np.zeros((max(1, -(-len(words) // PASSAGE_WORDS)), FEATURES), dtype=np.float32)
    if not text:
        return rows
    for row, at in zip(rows, range(0, len(words), PASSAGE_WORDS)):
        some = words[at:at + PASSAGE_WORDS]
        raw = np.frombuffer(b" ".join(some), dtype=np.uint8)
        if not len(raw):
            continue
        row[:N_CLASSES] = np.bincount(CLASS[raw], minlength=N_CLASSES) / len(raw)
        pairs = (raw[:-1].astype(np.uint32) * 2654435761 ^ raw[1:].astype(np.uint32) * 40503) >> 7
        row[N_CLASSES:N_CLASSES + HASHED] = np.bincount(pairs % HASHED, minlength=HASHED) / len(raw)
        row[-4:] = len(set(some)) / len(some), len(raw) / len(some) / 10, len(set(map(len, some))) / 20, len(some) / PASSAGE_WORDS
    return rows


@dataclass
class AttentionModel:
    """Scaling of the features, and weights of the encoder, the gated attention and the score."""
    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, rows: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of bags of rows; bag i begins at row `starts[i]`."""
        w = self.weights
        x = (rows - self.mean) / self.scale
        code = np.tanh(x @ w["encode"] + w["encode_0"])
        view, gate = np.tanh(code @ w["view"]), 1 / (1 + np.exp(-code @ w["gate"]))
        weight = np.exp(np.clip((view * gate) @ w["attend"], -30, 30))
        bag = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(rows))))
        attention = weight / np.add.reduceat(weight, starts)[bag]
        whole = np.add.reduceat(code * attention[:, None], starts)
        score = 1 / (1 + np.exp(-np.clip(whole @ w["score"] + w["score_0"], -30, 30)))
        return {"x": x, "code": code, "view": view, "gate": gate, "attention": attention, "bag": bag, "whole": whole, "score": score}

    def gradients(self, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        w, f = self.weights, self.forward(rows, starts)
        bag, attention, code, view, gate = f["bag"], f["attention"], f["code"], f["view"], f["gate"]
        d_score = (f["score"] - labels) / len(labels)
        d_whole = d_score[:, None] * w["score"]
        d_attention = (d_whole[bag] * code).sum(axis=1)
        d_logit = attention * (d_attention - np.add.reduceat(d_attention * attention, starts)[bag])
        d_view = d_logit[:, None] * w["attend"] * gate * (1 - view ** 2)
        d_gate = d_logit[:, None] * w["attend"] * view * gate * (1 - gate)
        d_code = (d_whole[bag] * attention[:, None] + d_view @ w["view"].T + d_gate @ w["gate"].T) * (1 - code ** 2)
        return {"score": f["whole"].T @ d_score, "score_0": d_score.sum(), "attend": (view * gate).T @ d_logit,
                "view": code.T @ d_view, "gate": code.T @ d_gate, "encode": f["x"].T @ d_code, "encode_0": d_code.sum(axis=0)}


def fit_bags(bags: list[np.ndarray], labels: np.ndarray, width: int = 24, epochs: int = 40, batch: int = 128, seed: int = 7) -> AttentionModel:
    """An attention model fitted by Adam; without a single bag, one that scores every text 0.5."""
    draw = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES, width), "encode_0": (width,), "view": (width, width), "gate": (width, width), "attend": (width,),
              "score": (width,), "score_0": ()}
    rows = np.concatenate(bags) if bags else np.zeros((1, FEATURES), dtype=np.float32)
    model = AttentionModel(rows.mean(axis=0), rows.std(axis=0) + 1e-3,
                           {k: draw.normal(size=s) * (0.1 if len(s) else 0) * (len(bags) > 0) for k, s in shapes.items()})
    momentum, spread = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    step = 0
    for epoch in range(epochs):
        order = draw.permutation(len(bags))
        for at in range(0, len(bags), batch):
            some = order[at:at + batch]
            starts = np.cumsum([0, *(len(bags[i]) for i in some[:-1])])
            step += 1
            rate = 0.005 * (1 - epoch / epochs)
            for k, g in model.gradients(np.concatenate([bags[i] for i in some]), starts, labels[some]).items():
                g = g + 1e-4 * model.weights[k]
                momentum[k] = 0.9 * momentum[k] + 0.1 * g
                spread[k] = 0.99 * spread[k] + 0.01 * g ** 2
                model.weights[k] = model.weights[k] - rate * (momentum[k] / (1 - 0.9 ** step)) / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-8)
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """`doc_id`, `label` and `text` of at most `most` documents with a label, the first by hash of `doc_id`.

    The ids are drawn first, so only their texts are moved.
    """
    drawn = labels.select("doc_id", F.col(label).cast("double").alias("label")).dropna().dropDuplicates(["doc_id"])
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.join(F.broadcast(drawn), "doc_id")


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = FITTED_DOCUMENTS) -> AttentionModel:
    """A model of `label` (0 or 1) in `labels`, by `doc_id`, fitted on the texts of at most `most` documents.

    Passages are encoded on the cluster; the driver gets their features, bounded by `most` and by
    the length of single documents. Null labels and labels without a document are left out.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [encode(t).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.string()), batch.column("label"), pa.array(made, pa.binary())],
                                             ["doc_id", "label", "rows"])

    sample = labelled_sample(docs, labels, label, most).mapInArrow(encoded, "doc_id string, label double, rows binary")
    found = sorted(sample.toArrow().to_pylist(), key=lambda x: (x["doc_id"], x["rows"]))
    bags = [np.frombuffer(x["rows"], dtype=np.float32).reshape(-1, FEATURES) for x in found]
    return fit_bags(bags, np.array([x["label"] for x in found]))


def score(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """`doc_id`, `score` (0 to 1), and the passage that weighed most with its weight, for every row of `docs`.

    Null and empty texts are scored as one empty passage. Repeated rows get equal scores.
    """
    schema = docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("passage"), F.lit(0.0).alias("weight")).schema

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                bags = [encode(t) for t in some.column(1).to_pylist()]
                starts = np.cumsum([0, *map(len, bags[:-1])])
                out = model.forward(np.concatenate(bags), starts)
                top = [int(a.argmax()) for a in np.split(out["attention"], starts[1:])]
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(out["score"]), pa.array(top, pa.int32()),
                                                  pa.array(out["attention"][starts + top])], schema.names)

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(scored, schema)


def keep_good(docs: DataFrame, model: AttentionModel, least: float) -> DataFrame:
    """The rows of `docs` whose texts score at least `least`, with all columns as they are.

    Each row is judged where it is read: nothing is shuffled, and equal texts have equal fates.
    """
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for at in range(0, batch.num_rows, 500):
                bags = [encode(t) for t in texts.slice(at, 500).to_pylist()]
                scores = model.forward(np.concatenate(bags), np.cumsum([0, *map(len, bags[:-1])]))["score"]
                yield batch.slice(at, 500).filter(pa.array(scores >= least))

    return docs.mapInArrow(batch_by_batch(kept), docs.schema)
