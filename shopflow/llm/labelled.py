"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str, text_col: str,
                    rows: int, chars: int) -> tuple[list[str], np.ndarray, float]:
    """Texts and 0/1 labels for fitting, and the share of label 1 among all labelled ids.

    At most ``rows`` ids of each class are taken, in the order of a hash of the id, so the sample
    is repeatable and independent of the table's order.  Texts longer than ``chars`` characters are
    left out of the fit.  Null labels and ids without a text are ignored.  The sampled labels are
    bounded and so broadcast to the documents, which are not shuffled.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    order = (F.xxhash64("id"), "id")
    chosen = known.where("label = 1").orderBy(*order).limit(rows).union(
        known.where("label = 0").orderBy(*order).limit(rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.length("text") <= chars)
    found = sorted((r.id, r.text, r.label) for r in texts.join(F.broadcast(chosen), "id").toLocalIterator())
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return [t for _, t, _ in found], np.array([label for _, _, label in found], np.int64), share
