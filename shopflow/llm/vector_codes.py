"""Compress vectors into short codes: every part of a vector becomes the number of its nearest codebook entry.

Vectors are scaled to integers and cut into equal parts; each part position has a codebook of a few
entries, fitted by ball k-means.  The parts that belong to an entry lie in a ball around it.  Another
entry can take over parts of the ball only if it is nearer to the entry than twice the ball's radius: a
neighbour.  Parts closer to their entry than half the way to its nearest neighbour form the ball's stable
core and need no further distance; those between half the way to the k-th neighbour and half the way
to the next lie in a ring and are compared with k neighbours only.  All distances are integers, so the
codes are exactly those of comparing every part with every entry, ties included.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096


def nearest_entries(parts: np.ndarray, codes: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest of ``entries`` for each of ``parts``, ties to the lower number.

    ``codes`` holds the entry that each part belonged to so far; any will do, a near one saves work.
    """
    own = ((parts - entries[codes]) ** 2).sum(axis=1)
    radius = np.zeros(len(entries), np.int64)
    np.maximum.at(radius, codes, own)
    gaps = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    np.fill_diagonal(gaps, -1)
    order = np.argsort(gaps, axis=1, kind="stable")
    gaps = np.take_along_axis(gaps, order, axis=1)
    neighbours = (gaps <= 4 * radius[:, None]).sum(axis=1)
    best, nearest = own.copy(), codes.copy()
    ring = np.arange(len(parts))
    for k in range(1, int(neighbours.max(initial=0))):
        ring = ring[gaps[codes[ring], k] <= 4 * own[ring]]
        other = order[codes[ring], k]
        distance = ((parts[ring] - entries[other]) ** 2).sum(axis=1)
        closer = (distance < best[ring]) | ((distance == best[ring]) & (other < nearest[ring]))
        best[ring[closer]], nearest[ring[closer]] = distance[closer], other[closer]
    return nearest, best


def _encode(vectors: np.ndarray, codes: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of whole vectors (n, parts, width) and their squared distances summed over parts."""
    found = [nearest_entries(vectors[:, p], codes[:, p], books[p]) for p in range(len(books))]
    return np.stack([f[0] for f in found], axis=1), sum(f[1] for f in found)


def _is_whole(vector: Column) -> Column:
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def _scaled(values: np.ndarray) -> np.ndarray:
    scaled = np.floor(values.astype(np.float64) * SCALE)
    # Squared distances of so large components could exceed 64 bits.
    if len(scaled) and np.abs(scaled).max() >= 2 ** 26:
        raise OverflowError(f"vector components must lie within {2 ** 26 // SCALE} of zero")
    return scaled.astype(np.int64)


def _start(rows: DataFrame, width: int) -> np.ndarray:
    """The parts of the vectors with the least ids, as first entries of each codebook: (parts, entries, width)."""
    first = rows.orderBy(F.asc_nulls_last("id"), "vector").select("vector").limit(ENTRIES).collect()
    return np.stack([_scaled(np.array(r.vector)).reshape(PARTS, width) for r in first], axis=1)


def _recode(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """Give every vector (id, kept, vector, codes) the codes of its nearest entries; adds its ``error``."""
    shared = rows.sparkSession.sparkContext.broadcast(books)

    def recode(batches):
        books = shared.value
        for batch in batches:
            table = dict(zip(batch.schema.names, batch.columns, strict=True))
            vectors = np.frombuffer(b"".join(table["vector"].to_pylist()), np.int32).astype(np.int64)
            codes = np.frombuffer(b"".join(table["codes"].to_pylist()), np.uint8).astype(np.int64)
            codes, error = _encode(vectors.reshape(-1, PARTS, books.shape[2]), codes.reshape(-1, PARTS), books)
            packed = [row.tobytes() for row in codes.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([table["id"], table["kept"], table["vector"], pa.array(packed, pa.binary()), pa.array(error, pa.int64())],
                                             ["id", "kept", "vector", "codes", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    return rows.mapInArrow(recode, f"id {kinds['id']}, kept {kinds['kept']}, vector binary, codes binary, error long")


def _integers(rows: DataFrame) -> DataFrame:
    """Scale the vectors and give all parts the first entry."""
    def scale(batches):
        for batch in batches:
            table = dict(zip(batch.schema.names, batch.columns, strict=True))
            vectors = [_scaled(np.array(v)).astype(np.int32).tobytes() for v in table["vector"].to_pylist()]
            yield pa.RecordBatch.from_arrays([table["id"], table["kept"], pa.array(vectors, pa.binary()), pa.array([bytes(PARTS)] * len(vectors), pa.binary())],
                                             ["id", "kept", "vector", "codes"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    return rows.mapInArrow(scale, f"id {kinds['id']}, kept {kinds['kept']}, vector binary, codes binary")


def _means(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry's parts averaged, rounded down; unused entries stay.

    Tasks add up their own parts, so only one number per entry and component leaves a task.
    """
    shape = (*books.shape[:2], books.shape[2] + 1)

    def add(batches):
        total = np.zeros(shape, np.int64)
        for batch in batches:
            vectors = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32).astype(np.int64).reshape(-1, PARTS, shape[2] - 1)
            codes = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, PARTS)
            for p in range(PARTS):
                np.add.at(total[p, :, :-1], codes[:, p], vectors[:, p])
                total[p, :, -1] += np.bincount(codes[:, p], minlength=shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["slot", "value"])

    sums = np.zeros(shape, np.int64)
    for r in rows.select("vector", "codes").mapInArrow(add, "slot long, value long").groupBy("slot").agg(F.sum("value").alias("value")).collect():
        sums.ravel()[r.slot] = r.value
    counts = sums[:, :, -1:]
    return np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), books)


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal text, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def vector_codes(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: str | None = None,
                 rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors and the codebooks (parts, entries, components) behind them.

    The table has (id, code, error) and the column ``keep`` of every row whose vector is not null and holds neither
    null nor non-finite components; other rows have no code.  ``code`` has two hex digits per part and
    ``error`` is the squared distance between vector and entries.  All vectors need the same length, a
    multiple of the number of parts.  Codebooks begin with the parts of the vectors with the least ids, null
    ids last, and have fewer entries if the table has fewer vectors.  Repeated rows count as often as they
    occur.  An empty table gives no rows and empty codebooks.

    Vectors stay in Spark's cache between rounds, in memory or on disk; parts lost with an executor are
    computed again from the table.
    """
    usable = table.select(F.col(id_col).alias("id"), (F.col(keep) if keep else F.lit(None).cast("int")).alias("kept"),
                          F.col(vector_col).alias("vector")).where(_is_whole(F.col("vector")))
    lengths = usable.select(F.size("vector").alias("n")).agg(F.min("n"), F.max("n")).first()
    if lengths[0] != lengths[1] or (lengths[0] or 0) % PARTS:
        raise ValueError(f"vectors have {lengths[0]} to {lengths[1]} components, not one multiple of {PARTS}")
    width = (lengths[0] or 0) // PARTS
    books = _start(usable, width) if lengths[0] else np.zeros((PARTS, 0, 0), np.int64)
    state, cached = _integers(usable), []
    for _ in range(rounds if books.size else 0):
        state = _recode(state, books).persist()
        books = _means(state, books)
        for old in cached:
            old.unpersist()
        cached = [state]
    code = F.lower(F.hex("codes"))
    last = _recode(state, books) if books.size else state.withColumn("error", F.lit(0).cast("long")).limit(0)
    coded = last.select(F.col("id").alias(id_col), *([F.col("kept").alias(keep)] if keep else []), code.alias("code"), "error").checkpoint()
    for old in cached:
        old.unpersist()
    return coded, books
