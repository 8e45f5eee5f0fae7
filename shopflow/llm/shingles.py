"""Word and shingle fingerprints of texts, computed on Arrow string buffers with numpy.

A word is a run of bytes other than space and the control characters 0x09-0x0D, with A-Z read as
a-z.  UTF-8 bytes beyond ASCII never match either set, so bytes can be scanned without decoding.
A word's fingerprint is a polynomial over its bytes modulo 2^64, taken from running sums: every
word of a block costs the same few vector operations, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 16

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _byte_codes() -> np.ndarray:
    codes = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    codes[65:91] = codes[97:123]
    return codes


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n + 1, np.uint64(base))
    steps[0] = 1
    return np.multiply.accumulate(steps)


_CODES = _byte_codes()
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_UP = _powers(_BASE, BLOCK_BYTES)
_DOWN = _powers(_INVERSE, BLOCK_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that all bits depend on all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * _MIX[0]
    x = x ^ (x >> np.uint64(27))
    x = x * _MIX[1]
    return x ^ (x >> np.uint64(31))


def _block_words(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Raw polynomial, first byte and end of every word of a block of at most BLOCK_BYTES bytes.

    ``edges`` holds the positions where one text ends and the next begins.
    """
    word = ~_IS_SPACE[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    inner = edges[(edges > 0) & (edges < len(data))]
    first[inner] = word[inner]
    last[inner - 1] = word[inner - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _UP[:len(data)], out=total[1:])
    return (total[end] - total[start]) * _DOWN[start], start, end


def _long_text_words(data: np.ndarray) -> np.ndarray:
    """Raw word polynomials of one text of any length, block by block.

    A word cut by the end of a block stays open: its polynomial and length are carried on, and the
    rest of it is added with the powers it would have had in one piece.
    """
    out: list[np.ndarray] = []
    carried, length = 0, 0
    for at in range(0, len(data), BLOCK_BYTES):
        block = data[at:at + BLOCK_BYTES]
        raw, start, end = _block_words(block, np.zeros(0, np.int64))
        if length:
            if len(raw) and start[0] == 0:
                carried = (carried + int(raw[0]) * pow(_BASE, length, 1 << 64)) % (1 << 64)
                length += int(end[0])
                if end[0] == len(block):
                    continue
                raw, start, end = raw[1:], start[1:], end[1:]
            out.append(np.array([carried], np.uint64))
            length = 0
        if len(raw) and end[-1] == len(block):
            carried, length = int(raw[-1]), int(end[-1] - start[-1])
            raw = raw[:-1]
        out.append(raw)
    if length:
        out.append(np.array([carried], np.uint64))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def word_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word fingerprints of consecutive texts: (hashes, bounds) with one bound more than texts.

    Texts are taken together up to a block of bytes, longer ones alone.  Null counts as empty.
    """
    texts = pc.fill_null(texts, "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + BLOCK_BYTES, side="right")) - 1)
        part = data[ends[i]:ends[j]]
        if len(part) > BLOCK_BYTES:
            raw = _long_text_words(part)
            bounds = np.array([0, len(raw)])
        else:
            edges = (ends[i:j + 1] - ends[i]).astype(np.int64)
            raw, start, _ = _block_words(part, edges)
            bounds = np.searchsorted(start, edges)
        yield mix(raw), bounds
        i = j


def _run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Fingerprints of all runs of ``n`` words, by their first word."""
    count = max(0, len(words) - n + 1)
    runs = np.full(count, np.uint64(n))
    for k in range(n):
        runs = runs * np.uint64(_BASE) + words[k:k + count]
    return mix(runs)


def shingle_sets(texts: pa.Array, shorter: Iterable[int] = ()) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct fingerprints of its runs of five words.

    A text with one to four words has one shingle, the whole sequence; a text without words has
    none.  Runs of each length in ``shorter`` are added; they equal the shingles of texts so short.
    """
    shorter = list(shorter)
    for words, bounds in word_hashes(texts):
        runs = {n: _run_hashes(words, n) for n in (SHINGLE_WORDS, *shorter)}
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b == a:
                yield words[:0]
                continue
            own = runs[SHINGLE_WORDS][a:b - SHINGLE_WORDS + 1] if b - a >= SHINGLE_WORDS else _run_hashes(words[a:b], b - a)
            if shorter:
                own = np.concatenate([own, *[runs[n][a:max(a, b - n + 1)] for n in shorter]])
            own = np.sort(own)
            fresh = np.empty(len(own), bool)
            fresh[0] = True
            np.not_equal(own[1:], own[:-1], out=fresh[1:])
            yield own[fresh]
