"""Build a bin-packing plan for training sequences from a histogram of piece lengths.

The histogram has at most `capacity` entries regardless of corpus size. Sequences with the same
pattern are planned together, so the size of the plan also scales with the capacity.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

MAX_COMPLEMENT_PIECES = 3


class PackingPattern(NamedTuple):
    """A combination of piece `lengths` shared by `n_sequences` sequences."""

    lengths: tuple[int, ...]
    n_sequences: int


class _PiecePool:
    """Unassigned pieces, with an index of the sums of one, two and three lengths.

    `sums[k][s]` is the number of ordered k-tuples of available lengths that sum to s. It ignores
    how many pieces each length has, which is checked when a combination is selected.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        self.sums = [np.eye(1, capacity + 1, dtype=np.int64)[0]]
        for _ in range(MAX_COMPLEMENT_PIECES):
            self.sums.append(
                np.convolve(self.sums[-1], self.counts > 0)[: capacity + 1]
            )

    def complement(
        self, gap: int, size: int, reserved: Counter
    ) -> tuple[int, ...] | None:
        """Return the lengths of `size` unreserved pieces that sum to `gap`, or None."""
        if not self.sums[size][gap]:
            return None
        if size == 0:
            return ()
        candidates = np.flatnonzero(
            self.sums[1][: gap + 1] * self.sums[size - 1][gap::-1]
        )
        # Try the most even splits first. This saves short pieces, which fit anywhere, for last.
        for length in candidates[
            np.abs(size * candidates - gap).argsort(kind="stable")
        ].tolist():
            if reserved[length] < self.counts[length]:
                rest = self.complement(
                    gap - length, size - 1, reserved + Counter([length])
                )
                if rest is not None:
                    return (length, *rest)
        return None

    def longest(self, limit: int, reserved: Counter) -> int | None:
        """Return the largest length up to `limit` that has an unreserved piece, or None."""
        lengths = np.flatnonzero(self.counts[: limit + 1])[::-1]
        return next((int(n) for n in lengths if reserved[n] < self.counts[n]), None)

    def consume(self, combination: Counter) -> PackingPattern:
        """Remove `combination` from the pool as many times as possible and return its pattern."""
        n_sequences = int(
            min(self.counts[length] // n for length, n in combination.items())
        )
        for length, n in combination.items():
            self.counts[length] -= n * n_sequences
            if not self.counts[length]:
                self._unindex(length)
        return PackingPattern(
            tuple(sorted(combination.elements(), reverse=True)), n_sequences
        )

    def _unindex(self, length: int) -> None:
        """Subtract the tuples containing `length` from `sums`, using the binomial theorem."""
        for size, binomials in enumerate(((1,), (2, 1), (3, 3, 1)), 1):
            for multiplicity, coefficient in enumerate(binomials, 1):
                shifted = self.sums[size][multiplicity * length :]
                shifted -= coefficient * self.sums[size - multiplicity][: len(shifted)]


def _fill_exactly(pool: _PiecePool, first_length: int, capacity: int) -> Counter | None:
    """Greedily extend a piece until a small complement fills the sequence, or return None."""
    reserved = Counter([first_length])
    gap = capacity - first_length
    while True:
        for size in range(MAX_COMPLEMENT_PIECES + 1):
            if (complement := pool.complement(gap, size, reserved)) is not None:
                return reserved + Counter(complement)
        # Each added piece leaves space for two more of its length, for a complement to fill.
        if (length := pool.longest(gap // MAX_COMPLEMENT_PIECES, reserved)) is None:
            return None
        n = min(
            pool.counts[length] - reserved[length],
            max(1, gap // length - MAX_COMPLEMENT_PIECES),
        )
        reserved[length] += int(n)
        gap -= length * int(n)


def _exact_patterns(pool: _PiecePool, capacity: int) -> Iterator[PackingPattern]:
    for length in range(capacity, 0, -1):
        while pool.counts[length] and (
            combination := _fill_exactly(pool, length, capacity)
        ):
            yield pool.consume(combination)


def _best_fit_patterns(counts: np.ndarray, capacity: int) -> list[PackingPattern]:
    """Pack with best-fit decreasing: assign each piece to the fullest sequence that can hold it."""
    patterns_by_gap: list[tuple[int, PackingPattern]] = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            index = bisect_left(patterns_by_gap, (length,))
            is_new = index == len(patterns_by_gap)
            gap, (lengths, n_sequences) = (
                (capacity, ((), remaining)) if is_new else patterns_by_gap.pop(index)
            )
            per_sequence = min(gap // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            insort(
                patterns_by_gap,
                (
                    gap - per_sequence * length,
                    PackingPattern(lengths + (length,) * per_sequence, n_filled),
                ),
            )
            if n_filled < n_sequences and not is_new:
                insort(
                    patterns_by_gap,
                    (gap, PackingPattern(lengths, n_sequences - n_filled)),
                )
            remaining -= n_filled * per_sequence
    return [pattern for _, pattern in patterns_by_gap]


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Fill sequences exactly, longest pieces first, then pack the rest with best-fit decreasing."""
    pool = _PiecePool(histogram, capacity)
    exact_patterns = list(_exact_patterns(pool, capacity))
    return exact_patterns + _best_fit_patterns(pool.counts, capacity)
