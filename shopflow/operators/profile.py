"""Profile of raw payloads, to notice fields that the declared event schema drops in silence.

Spark's JSON functions read declared fields, one level, or the last of repeated keys. Payloads of unknown
shape are therefore walked in Python, in Arrow batches that are counted before anything is shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from shopflow import schemas

COUNTS = "path string, type string, messages bigint, first_seen bigint, last_seen bigint"


class _Members(list):
    """Key and value pairs of a JSON object, repeated keys included."""


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _type_of(value) -> str:
    if isinstance(value, _Members):
        return "object"
    if isinstance(value, list):
        return "list"
    if isinstance(value, str):
        return "text"
    if isinstance(value, bool):
        return "boolean"
    return "null" if value is None else "number"


def payload_fields(payload: bytes | None) -> set[tuple[str, str]]:
    """The path and type of every value inside a payload; none unless it is one UTF-8 JSON object.

    A path joins the keys that lead to a value by '.', with '[]' for each list that it is an element of.
    A payload nested deeper than Python's JSON parser allows counts as unreadable.
    """
    try:
        # Numbers are only told from other types, so their size does not matter.
        root = json.loads((payload or b"").decode("utf-8"), object_pairs_hook=_Members, parse_constant=_no_constant, parse_int=float)
    except (ValueError, RecursionError):
        return set()
    if not isinstance(root, _Members):
        return set()
    found, waiting = set(), list(root)
    while waiting:
        path, value = waiting.pop()
        found.add((path, _type_of(value)))
        if isinstance(value, _Members):
            waiting += [(f"{path}.{key}", inner) for key, inner in value]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", inner) for inner in value]
    # Half of a surrogate pair is valid in JSON but not in a text column.
    return {(path.encode("utf-8", "replace").decode("utf-8"), kind) for path, kind in found}


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[tuple[str, str], list[int]] = {}
        for payload, t in zip(batch.column(0), batch.column(1).to_pylist()):
            for field in payload_fields(payload.as_py()):
                seen = counts.setdefault(field, [0, t, t])
                seen[:] = seen[0] + 1, min(seen[1], t), max(seen[2], t)
        columns = [*zip(*[(*field, *seen) for field, seen in counts.items()])] or [()] * 5
        types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["path", "type", "messages", "first_seen", "last_seen"])


def declared_paths(kind: T.DataType = schemas.EVENT, path: str = "") -> list[str]:
    """The paths of all fields and list elements of a schema."""
    if isinstance(kind, T.StructType):
        inner = [(f"{path}.{f.name}" if path else f.name, f.dataType) for f in kind.fields]
    else:
        inner = [(f"{path}[]", kind.elementType)] if isinstance(kind, T.ArrayType) else []
    return [p for name, t in inner for p in (name, *declared_paths(t, name))]


def field_profile(messages: DataFrame) -> DataFrame:
    """One row per path and type found in the payloads (see `payload_fields`).

    Returns (path, type, messages, first_seen, last_seen, declared): the messages with such a value, their
    first and last arrival, and whether the event schema has a field or list elements at that path.
    """
    counted = messages.select("value", F.unix_micros("timestamp").alias("t")).mapInArrow(_count_fields, COUNTS)
    return counted.groupBy("path", "type").agg(
        F.sum("messages").alias("messages"), F.timestamp_micros(F.min("first_seen")).alias("first_seen"),
        F.timestamp_micros(F.max("last_seen")).alias("last_seen"), F.col("path").isin(declared_paths()).alias("declared"))
