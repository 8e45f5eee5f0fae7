"""Toxicity scores from subword-bag embeddings averaged into a linear softmax.

A word is represented by its character n-grams (three to five characters, word ends included) and
by itself; each hashes to an embedding.  The embeddings of a passage are averaged and classified by
a linear softmax, and both layers are trained jointly in numpy.  Misspellings that never occurred
in training share most n-grams with known words and so their vectors.

A long text may hold a few toxic words among thousands of others, which an average over the text
would drown.  Texts are therefore averaged over passages of a few words, and the most toxic passage
decides, in training as in scoring.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.labelled import labelled_sample

BUCKETS_LOG2 = 17
PASSAGE_WORDS = 20
PIECE_CHARS = 1 << 16
TRAINING_ROWS = 3000
TRAINING_CHARS = 20_000
THRESHOLD = 0.3

WORD = re.compile(r"[^\x00-\x20\xa0]+")
# Part of the labelled texts held back to place the threshold, and how many misses a false alarm weighs.
HELD_BACK, FALSE_ALARM = 5, 3.0

_BASE = np.uint32(0x9E3779B1)


def subwords(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Embedding buckets of all subwords of a text, their number and passage, by character.

    Column j of the buckets belongs to character j: the n-grams that begin just before it and, where
    a word begins, the word itself; 0 stands for none.  A word that only repeats the one before it in
    its passage counts for the length of its passage but not for its meaning: its subwords get bucket 0, whose
    embedding stays zero.
    """
    codes = np.frombuffer(f" {text.lower()}    ".encode("utf-32-le", "replace"), np.uint32)
    letter = (codes > 32) & (codes != 0xA0)
    codes = np.where(letter, codes, np.uint32(32))
    edge = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    first, last = edge[::2], edge[1::2]
    n = len(codes) - 4
    letters = np.zeros(len(codes) + 1, np.uint32)
    np.cumsum(codes * (codes + _BASE), dtype=np.uint32, out=letters[1:])
    whole = (letters[last] - letters[first]) * _BASE + codes[first] * np.uint32(31) + codes[last - 1]
    fresh = np.concatenate([[True], whole[1:] != whole[:-1]])[:len(whole)]
    fresh[::PASSAGE_WORDS] = True
    gaps = np.diff(np.concatenate([[0], first[1:], [n]])) if len(first) else np.array([n])

    buckets = np.zeros((4, n), np.uint32)
    valid = letter[:n].copy()
    count = valid.astype(np.int8)
    live = valid & np.repeat(fresh if len(first) else np.array([True]), gaps)
    value = codes[1:n] * _BASE + codes[:n - 1] * np.uint32(0x85EBCA6B)
    for k in range(3):
        value = (value ^ (value >> np.uint32(15))) * _BASE + codes[k + 2:k + 1 + n]
        buckets[k, 1:] = (value * _BASE >> np.uint32(32 - BUCKETS_LOG2)) * live[1:]
        if k < 2:
            valid &= letter[k + 1:k + 1 + n]
            live &= valid
            count += valid
    count[first] += 1
    buckets[3, first] = ((whole ^ (whole >> np.uint32(15))) * _BASE >> np.uint32(32 - BUCKETS_LOG2)) * fresh
    return buckets, count, np.repeat(np.arange(max(len(first), 1)) // PASSAGE_WORDS, gaps)


def pieces(text: str) -> list[str]:
    """Cut a long text into pieces of whole passages and at most PIECE_CHARS, to bound memory.

    Only a passage that is longer by itself makes a longer piece, so scores do not depend on the cuts.
    """
    out, at, length = [], 0, PIECE_CHARS
    while len(text) - at > length:
        begins = [m.start() for m in WORD.finditer(text, at, at + length)][::PASSAGE_WORDS]
        if len(begins) < 2:
            length *= 2
            continue
        out.append(text[at:begins[-1]])
        at, length = begins[-1], PIECE_CHARS
    return [*out, text[at:]]


@dataclass
class ToxicityModel:
    """Per subword its folded weight (embedding times the difference of the softmax rows)."""

    weights: np.ndarray
    bias: float

    def passages(self, text: str) -> np.ndarray:
        """Mean weight of each passage's subwords; none for a text without words."""
        buckets, count, passage = subwords(text)
        total = self.weights.take(buckets).sum(axis=0)
        number = np.bincount(passage, count)
        return np.bincount(passage, total)[number > 0] / number[number > 0]

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic; 0 for a text without words."""
        best = [m.max() for m in map(self.passages, pieces(text or "")) if len(m)]
        return float(1 / (1 + np.exp(-np.clip(max(best) + self.bias, -50, 50)))) if best else 0.0


def fit(texts: list[str], toxic: np.ndarray, prior: float, dimensions: int = 8, epochs: int = 8,
        rate: float = 0.5, seed: int = 0) -> ToxicityModel:
    """Train embeddings and softmax jointly with Adagrad on each text's most toxic passage.

    In the first epoch a text's passage is drawn at random, as nothing is known yet.  ``prior`` is
    the share of toxic texts to expect; the sample may hold another share.
    """
    rng = np.random.default_rng(seed)
    embed = np.zeros((1 << BUCKETS_LOG2, dimensions), np.float32)
    softmax = rng.normal(0, 1, (dimensions, 2)).astype(np.float32)
    offset = np.zeros(2, np.float32)
    seen_embed, seen_softmax = np.full(len(embed), 1e-3, np.float32), np.full(softmax.shape, 1e-3, np.float32)
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), 64):
            batch = order[at:at + 64]
            model = ToxicityModel(embed @ (softmax[:, 1] - softmax[:, 0]), 0.0)
            bags, sizes, labels = [], [], []
            for i in batch.tolist():
                means = model.passages(texts[i])
                if len(means):
                    chosen = int(np.argmax(means)) if epoch else int(rng.integers(len(means)))
                    buckets, count, passage = subwords(texts[i])
                    bags.append(buckets[:, passage == chosen].ravel())
                    sizes.append(count[passage == chosen].sum())
                    labels.append(int(toxic[i]))
            if not bags:
                continue
            flat, lengths, sizes = np.concatenate(bags), np.array([len(b) for b in bags]), np.array(sizes)
            edges = np.concatenate([[0], np.cumsum(lengths)[:-1]])
            mean = np.add.reduceat(embed[flat], edges) / sizes[:, None]
            logits = mean @ softmax + offset
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(labels)), labels] -= 1
            to_mean = p @ softmax.T
            to_softmax = mean.T @ p
            seen_softmax += to_softmax ** 2
            softmax -= rate * to_softmax / np.sqrt(seen_softmax)
            offset -= 0.05 * p.mean(axis=0)
            hit, own = np.unique(flat, return_inverse=True)
            step = np.zeros((len(hit), dimensions), np.float32)
            np.add.at(step, own, np.repeat(to_mean / sizes[:, None], lengths, axis=0).astype(np.float32))
            seen_embed[hit] += (step ** 2).mean(axis=1)
            embed[hit] -= rate * step / np.sqrt(seen_embed[hit])[:, None]
            embed[0] = 0
    share = np.clip(np.mean(toxic) if len(toxic) else prior, 1e-3, 1 - 1e-3)
    prior = np.clip(prior, 1e-3, 1 - 1e-3)
    shift = np.log(prior / (1 - prior)) - np.log(share / (1 - share))
    return ToxicityModel((embed @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(offset[1] - offset[0] + shift))


def separating_odds(odds: np.ndarray, toxic: np.ndarray) -> float:
    """The log odds that best separate toxic from other texts, in the middle of equally good ones."""
    order = np.argsort(odds)
    odds, toxic = odds[order], toxic[order] == 1
    misses = np.concatenate([[0], np.cumsum(toxic)]) / toxic.sum()
    alarms = 1 - np.concatenate([[0], np.cumsum(~toxic)]) / (~toxic).sum()
    edges = np.concatenate([[odds[0] - 1], odds, [odds[-1] + 1]])
    cost = np.where(np.diff(edges) > 0, misses + FALSE_ALARM * alarms, np.inf)
    best = int(np.argmin(cost))
    return float(edges[best] + edges[best + 1]) / 2


def fit_with_threshold(texts: list[str], toxic: np.ndarray, prior: float) -> ToxicityModel:
    """A model whose score reaches THRESHOLD where texts that it was not trained on are best separated.

    A first model, which does not see every fifth text of each class, tells on these where that is; the
    model returned learns from all texts.  With fewer than five toxic or other texts the score is the
    probability that training alone suggests.
    """
    model = fit(texts, toxic, prior)
    held = np.zeros(len(texts), bool)
    for label in (0, 1):
        held[np.flatnonzero(toxic == label)[HELD_BACK - 1::HELD_BACK]] = True
    if len(set(toxic[held].tolist())) < 2:
        return model
    first = fit([t for t, h in zip(texts, held, strict=True) if not h], toxic[~held], prior)
    scores = np.clip([first.score(t) for t, h in zip(texts, held, strict=True) if h], 1e-12, 1 - 1e-12)
    model.bias += float(np.log(THRESHOLD / (1 - THRESHOLD))) - separating_odds(np.log(scores / (1 - scores)), toxic[held])
    return model


def train(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
          text_col: str = "text", rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit a model on at most ``rows`` labelled texts of each class (see `labelled_sample`).

    Without any labelled text the model gives every text with words the same score.
    """
    texts, toxic, prior = labelled_sample(docs, labels, label_col, id_col, text_col, rows, TRAINING_CHARS)
    return fit_with_threshold(texts, toxic, prior)


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every row, from its whole text; null and empty texts get 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            scores = [shared.value.score(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scored = texts.mapInArrow(score, f"id {texts.schema['id'].dataType.simpleString()}, score double")
    return scored.withColumnRenamed("id", id_col)


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array([shared.value.score(t.as_py()) < threshold for t in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
