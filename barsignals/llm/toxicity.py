"""Toxic spans and document scores from a linear-chain conditional random field.

Only whole documents carry labels, so tokens get theirs from them: a word of a toxic document is
labelled toxic when its form is found in toxic documents far more often than in others. On these
labels the field learns weights of word forms and of staying in or leaving a toxic span.
Forward-backward gives each token's probability; a document's score comes from all of them and the highest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.llm.quality import labelled_sample

# Labelled documents that the model is fitted on at most, the first ones by hash of their id.
FITTED_DOCUMENTS = 6_000
# Tokens in one block. Blocks are worked on side by side, and a text's pass their messages on to each other.
BLOCK = 64
SLOTS = 1 << 17
# Word forms whose weight a Python worker remembers.
REMEMBERED = 400_000
# A form marks toxic words when this many toxic documents have it, and when they are this share of all that do.
TOXIC_DOCUMENTS, TOXIC_SHARE = 10, 0.45


def forms(word: str) -> list[int]:
    """Slots of the word without marks around it, in lower case, and of its beginnings and ends."""
    bare = word.strip(".,;:!?\"'()[]{}#*$%&|<>").lower()
    return [crc32(f"{kind}{part}".encode("utf-8", "surrogatepass")) % SLOTS
            for kind, part in (("=", bare), ("<4", bare[:4]), ("<6", bare[:6]), (">4", bare[-4:]))]


def messages(emission: np.ndarray, length: np.ndarray, move: np.ndarray, before: np.ndarray | None = None,
             after: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Scaled forward and backward messages, shaped (tokens, chains, 2).

    `emission` is the log weight of the toxic state against the other, shaped (tokens, chains);
    `move[i, j]` the log weight of going from state i to j; `length` each chain's number of tokens.
    `before` and `after`, shaped (chains, 2), are what the tokens around a chain tell its first and last one.
    """
    steps, n = emission.shape
    pot = np.stack([np.ones_like(emission), np.exp(np.clip(emission, -30, 30))], axis=-1)
    pass_on = np.exp(move)
    before, after = (np.ones((n, 2)) if m is None else m for m in (before, after))
    ahead, back = np.empty((steps, n, 2)), np.tile(after, (steps, 1, 1))
    for t in range(steps):
        ahead[t] = (before if t == 0 else ahead[t - 1] @ pass_on) * pot[t]
        ahead[t] /= ahead[t].sum(axis=1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        came = (back[t + 1] * pot[t + 1]) @ pass_on.T
        back[t] = np.where((t + 1 < length)[:, None], came / came.sum(axis=1, keepdims=True), after)
    return ahead, back


def messages_between(emission: np.ndarray, length: np.ndarray, move: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each block's neighbours tell its first and its last token, where text i has the next `blocks[i]` of them.

    A block's tokens together weigh each pair of its first and last state, so a message crosses it in one step.
    """
    pass_on = np.exp(move)
    pot = np.stack([np.ones_like(emission), np.exp(np.clip(emission, -30, 30))], axis=-1)
    across = np.eye(2) * pot[0][:, None, :]
    for t in range(1, len(emission)):
        further = (across @ pass_on) * pot[t][:, None, :]
        across = np.where((t < length)[:, None, None], further / further.sum(axis=(1, 2), keepdims=True), across)
    before, after = np.ones((2, len(length), 2))
    first = np.cumsum(blocks) - blocks
    for k in range(1, blocks.max()):
        at = first[blocks > k] + k
        came = (before[at - 1, None] @ across[at - 1])[:, 0] @ pass_on
        before[at] = came / came.sum(axis=1, keepdims=True)
        at = (first + blocks - 1)[blocks > k] - k
        came = (across[at + 1] @ after[at + 1, :, None])[..., 0] @ pass_on.T
        after[at] = came / came.sum(axis=1, keepdims=True)
    return before, after


def in_blocks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A text's token values in blocks of `BLOCK`, shaped (blocks, tokens), and their lengths."""
    n = -(-len(values) // BLOCK)
    padded = np.zeros(n * BLOCK, dtype=values.dtype)
    padded[:len(values)] = values
    return padded.reshape(n, BLOCK), np.minimum(BLOCK, len(values) - BLOCK * np.arange(n))


@dataclass
class ChainField:
    """Weights of word forms and moves, and of the document score."""
    weights: np.ndarray
    move: np.ndarray
    document: np.ndarray

    def marginals(self, emissions: list[np.ndarray]) -> list[np.ndarray]:
        """Each token's probability of being toxic, for each text's emissions; a whole text is one chain."""
        cut = [in_blocks(e) for e in emissions]
        length = np.concatenate([n for _, n in cut])
        if not len(length):
            return [np.zeros(0) for _ in emissions]
        emission, blocks = np.concatenate([e for e, _ in cut]).T, np.array([len(n) for _, n in cut])
        ahead, back = messages(emission, length, self.move, *messages_between(emission, length, self.move, blocks))
        both = ahead * back
        toxic = (both[..., 1] / both.sum(axis=-1)).T
        ends = np.cumsum(blocks)
        return [part.reshape(-1)[:len(e)] for part, e in zip(np.split(toxic, ends[:-1]), emissions)]

    def scores(self, marginals: list[np.ndarray]) -> np.ndarray:
        """Scores of documents from their tokens' probabilities."""
        return 1 / (1 + np.exp(-np.clip(evidence(marginals) @ self.document, -30, 30)))


def evidence(marginals: list[np.ndarray]) -> np.ndarray:
    """For each text a constant, the evidence of all its tokens together, and that of the strongest.

    A clean word has no evidence, so none of a toxic passage's is lost in a long text.
    """
    return np.array([[1.0, -np.log1p(-0.999 * m).sum(), m.max(initial=0.0)] for m in marginals]).reshape(-1, 3)


class Emissions(dict):
    """The emission of each word met so far."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        value = float(self.weights[forms(word)].sum())
        if len(self) < REMEMBERED:
            self[word] = value
        return value

    def of(self, text: str) -> np.ndarray:
        return np.array(list(map(self.__getitem__, text.split())), dtype=np.float64)


def toxic_types(slots: np.ndarray, tokens: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """True for each word with a form that is far more frequent in toxic documents than in others.

    `slots` has the forms of each word, `tokens` the words of each document by their place in `slots`.
    """
    toxic, every = np.zeros(SLOTS, dtype=np.int64), np.zeros(SLOTS, dtype=np.int64)
    for words, label in zip(tokens, labels):
        found = np.unique(slots[np.unique(words), :3])
        every[found] += 1
        toxic[found] += label > 0.5
    marks = (toxic >= TOXIC_DOCUMENTS) & (toxic >= TOXIC_SHARE * every)
    return marks[slots[:, :3]].any(axis=1)


def fit_texts(texts: list[str], labels: np.ndarray, epochs: int = 6, batch: int = 64, seed: int = 7) -> ChainField:
    """A field fitted on texts and their labels; without texts, one that scores each 0.5.

    Its weights are learnt from each block of tokens by itself, the document score from whole texts.
    """
    types: dict[str, int] = {}
    tokens = [np.array([types.setdefault(w, len(types)) for w in text.split()], dtype=np.int32) for text in texts]
    slots = np.array([forms(word) for word in types], dtype=np.int32).reshape(-1, 4)
    is_toxic = toxic_types(slots, tokens, labels)
    model = ChainField(np.zeros(SLOTS), np.zeros((2, 2)), np.zeros(3))
    draw = np.random.default_rng(seed)
    power, move_power = np.full(SLOTS, 1e-3), np.full((2, 2), 1e-3)
    filled = [i for i, t in enumerate(tokens) if len(t)]
    for _ in range(epochs):
        order = draw.permutation(filled)
        for at in range(0, len(order), batch):
            some = order[at:at + batch]
            cut = [in_blocks(tokens[i]) for i in some]
            token, length = np.concatenate([t for t, _ in cut]).T, np.concatenate([n for _, n in cut])
            real = np.arange(BLOCK)[:, None] < length
            truth = is_toxic[token] & (np.repeat(labels[some], [len(n) for _, n in cut]) > 0.5) & real
            emission = np.where(real, model.weights[slots[token]].sum(axis=-1), 0)
            ahead, back = messages(emission, length, model.move)
            both = ahead * back
            slope = np.where(real, truth - both[..., 1] / both.sum(axis=-1), 0)
            change = np.bincount(slots[token].reshape(-1), np.repeat(slope.reshape(-1), 4), minlength=SLOTS)
            power += change ** 2
            model.weights += 0.5 * change / np.sqrt(power)
            pot = np.stack([np.ones_like(emission), np.exp(np.clip(emission, -30, 30))], axis=-1)
            pairs = ahead[:-1, :, :, None] * np.exp(model.move) * (pot * back)[1:, :, None, :]
            pairs *= (real[1:] / pairs.sum(axis=(2, 3)))[..., None, None]
            state = truth.astype(int)
            seen = np.bincount((2 * state[:-1] + state[1:])[real[1:]], minlength=4).reshape(2, 2)
            change = seen - pairs.sum(axis=(0, 1))
            move_power += change ** 2
            model.move += 0.1 * change / np.sqrt(move_power)
    emit = model.weights[slots].sum(axis=1)
    facts = evidence([m for at in range(0, len(tokens), 500) for m in model.marginals([emit[t] for t in tokens[at:at + 500]])])
    for _ in range(30 if len(facts) else 0):  # logistic regression by Newton's method
        guess = 1 / (1 + np.exp(-np.clip(facts @ model.document, -30, 30)))
        curve = (facts * (guess * (1 - guess))[:, None]).T @ facts + 0.1 * np.eye(3)
        model.document += np.linalg.solve(curve, facts.T @ (labels - guess) - 0.1 * model.document)
    return model


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = FITTED_DOCUMENTS) -> ChainField:
    """A field for `label` (0 or 1) in `labels`, by `doc_id`, fitted on the driver on at most `most` documents."""
    sample = labelled_sample(docs, labels, label, most).select("doc_id", "label", F.col("text").cast("string").alias("text"))
    found = sorted(sample.toArrow().to_pylist(), key=lambda x: (str(x["doc_id"]), x["text"]))
    return fit_texts([x["text"] for x in found], np.array([x["label"] for x in found]))


def score(docs: DataFrame, model: ChainField) -> DataFrame:
    """`doc_id`, `score` (0 to 1) and `spans` of every row of `docs`.

    `spans` has `start`, `end` (code points, end exclusive) and `probability` of each word that is
    toxic rather than not. Null, empty and blank texts have no spans and the score of no evidence.
    """
    schema = docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(None).cast(
        "array<struct<start:int,end:int,probability:double>>").alias("spans")).schema
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Emissions(model.weights)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                texts = [t or "" for t in some.column(1).to_pylist()]
                found = model.marginals([known.of(t) for t in texts])
                spans = []
                for text, toxic in zip(texts, found):
                    places = [m.span() for m in re.finditer(r"\S+", text)] if (toxic >= 0.5).any() else []
                    spans.append([{"start": places[i][0], "end": places[i][1], "probability": float(toxic[i])} for i in np.flatnonzero(toxic >= 0.5)])
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(model.scores(found)), pa.array(spans, pa.list_(span))], schema.names)

    return docs.select("doc_id", "text").mapInArrow(scored, schema)
