"""Text quality by compression: which of two dictionaries explains a text better?

One zstandard dictionary is built from texts labelled good, one from texts labelled bad.  A text
compresses better with the dictionary that resembles it.  The text is cut into short blocks, each
compressed on its own with either dictionary, so that the dictionaries matter over the whole text
and not only at its start.  The difference of the compressed sizes, divided by their sum, and how
well the text compresses at all are mapped to a probability by a logistic calibration.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.labelled import labelled_sample

BLOCK_BYTES = 1024
DICTIONARY_BYTES = 1 << 16
TRAINING_ROWS = 3000
TRAINING_CHARS = 20_000
LEVEL = 3


def _blocks(text: str) -> list[bytes]:
    data = text.encode("utf-8", "replace")
    return [data[at:at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]


def build_dictionary(texts: list[str]) -> bytes:
    """A zstandard dictionary of the texts' blocks; with too few texts, their bytes as they are."""
    blocks = [b for t in texts for b in _blocks(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-DICTIONARY_BYTES:] or b"\\n" * 8


class QualityModel:
    """Two dictionaries and the calibration of what they say about a text."""

    def __init__(self, good: bytes, bad: bytes, weights: np.ndarray):
        self.good, self.bad, self.weights = good, bad, weights
        self._compressors: list | None = None

    def __getstate__(self):
        return {**self.__dict__, "_compressors": None}

    def features(self, text: str | None) -> np.ndarray:
        if self._compressors is None:
            self._compressors = [
                zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_checksum=False,
                                         write_content_size=False, write_dict_id=False) for d in (self.good, self.bad)]
        blocks = _blocks(text or "")
        with_good, with_bad = (sum(len(c.compress(b)) for b in blocks) for c in self._compressors)
        size = sum(map(len, blocks))
        if not size:
            return np.array([1.0, 0.0, 0.0])
        gain = (with_bad - with_good) / (with_bad + with_good)
        return np.array([1.0, 10 * gain, np.log(min(with_good, with_bad) / size)])

    def score(self, text: str | None) -> float:
        """Probability that the text is good; an empty text gets the calibration's intercept."""
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.weights, -50, 50))))


def calibrate(features: np.ndarray, good: np.ndarray, prior: float, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method; the intercept is moved to the expected share of 1."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -50, 50)))
        slope = features.T @ (good - p) - ridge * weights
        curve = (features * (p * (1 - p))[:, None]).T @ features + ridge * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    share, prior = (np.clip(x, 1e-3, 1 - 1e-3) for x in (good.mean() if len(good) else prior, prior))
    weights[0] += np.log(prior / (1 - prior)) - np.log(share / (1 - share))
    return weights


def fit(texts: list[str], good: np.ndarray, prior: float) -> QualityModel:
    """Build the dictionaries from every other text and calibrate on the rest."""
    build = [[t for t, g in zip(texts[::2], good[::2].tolist(), strict=True) if g == label] for label in (1, 0)]
    model = QualityModel(build_dictionary(build[0]), build_dictionary(build[1]), np.zeros(3))
    rest = np.array([model.features(t) for t in texts[1::2]]).reshape(-1, 3)
    model.weights = calibrate(rest, good[1::2], prior)
    return model


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
          text_col: str = "text", rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit a model on at most ``rows`` labelled texts of each class (see `labelled_sample`)."""
    return fit(*labelled_sample(docs, labels, label_col, id_col, text_col, rows, TRAINING_CHARS))


def quality_scores(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every row, from its whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            scores = [shared.value.score(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scored = texts.mapInArrow(score, f"id {texts.schema['id'].dataType.simpleString()}, score double")
    return scored.withColumnRenamed("id", id_col)
