"""R-tree over group-count vectors of sets, for finding sets that may be similar.

The members of a set are hashed into groups; the counts per group are a point.  Two sets share at
most the sum over groups of the smaller count, and a set shares at most the sum of minima with a
box's upper corner with any set inside the box.  Boxes and points whose bound is too low for the
wanted Jaccard similarity are skipped, so every similar pair survives.

The more members a set has, the more groups it takes to tell it from others.  Larger sets are
counted in more groups; halving their number adds up neighbours, so sets of similar size can always
be compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LEAST_BITS, MOST_BITS = 6, 12
FANOUT = 16


def group_counts(members: np.ndarray) -> np.ndarray:
    """Number of a set's fingerprints in each group, which their top bits name."""
    bits = min(MOST_BITS, max(LEAST_BITS, (len(members) // 4).bit_length()))
    return np.bincount((members >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits).astype(np.int32)


def pack_counts(counts: np.ndarray) -> bytes:
    """The counts after one byte that tells how many bytes each takes; 0 for half a byte, up to 15."""
    if counts.max() < 16:
        small = counts.astype(np.uint8)
        return b"\0" + (small[::2] | small[1::2] << 4).tobytes()
    kind = np.min_scalar_type(int(counts.max()))
    return bytes([kind.itemsize]) + counts.astype(kind).tobytes()


def unpack_counts(packed: bytes) -> np.ndarray:
    if packed[0]:
        return np.frombuffer(packed, f"u{packed[0]}", offset=1).astype(np.int32)
    pairs = np.frombuffer(packed, np.uint8, offset=1)
    return np.stack([pairs & 15, pairs >> 4], axis=1).ravel().astype(np.int32)


def count_trees(counts: list[np.ndarray], percent: int) -> Iterator[tuple[np.ndarray, CountTree]]:
    """Trees that together hold every similar pair, each with the indexes of its sets.

    Similar sets have the same number of groups or neighbouring ones (``percent`` must be over 50).
    """
    groups = np.array([len(c) for c in counts])
    for number in np.unique(groups):
        at = np.flatnonzero((groups == number) | (groups == 2 * number))
        if len(at) > 1:
            yield at, CountTree(np.array([counts[i].reshape(number, -1).sum(axis=1) for i in at]), percent)


class CountTree:
    """Packed R-tree: points are sorted by set size, then within runs of boxes by one coordinate."""

    def __init__(self, counts: np.ndarray, percent: int):
        """``counts`` has one row of group counts per set."""
        self.percent = percent
        self.counts = counts
        self.sizes = self.counts.sum(axis=1)
        order = np.argsort(self.sizes, kind="stable")
        run = FANOUT * FANOUT
        axis = int(np.argmax(self.counts.var(axis=0))) if len(counts) else 0
        for at in range(0, len(order), run):
            part = order[at:at + run]
            order[at:at + run] = part[np.argsort(self.counts[part, axis], kind="stable")]
        self.order = order
        upper, least = self.counts[order], self.sizes[order]
        self.levels = [(upper, least)]
        while len(upper) > FANOUT:
            cuts = np.arange(0, len(upper), FANOUT)
            upper, least = np.maximum.reduceat(upper, cuts), np.minimum.reduceat(least, cuts)
            self.levels.append((upper, least))

    def partners(self, i: int) -> np.ndarray:
        """Indexes of the sets that may be similar to set ``i`` (itself among them)."""
        own, size = self.counts[i], self.sizes[i]
        at = np.arange(len(self.levels[-1][1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            upper, least = self.levels[depth]
            shared = np.minimum(upper[at], own).sum(axis=1)
            at = at[(100 + self.percent) * shared >= self.percent * (size + least[at])]
            if depth:
                below = len(self.levels[depth - 1][1])
                at = (at[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                at = at[at < below]
        return self.order[at]
