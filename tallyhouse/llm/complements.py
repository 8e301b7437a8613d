"""Plan how to bin-pack pieces into sequences, using only a histogram of piece lengths.

Each sequence starts with the longest available piece. A subset-sum index then checks whether one, two or
three available pieces fill the remaining gap exactly. If not, the best-fitting piece is added and the
lookup is repeated. This is done immediately, since later exact matches would use up the short pieces needed.
Each pattern is repeated as often as the counts allow, so runtime depends on capacity, not corpus size.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

MAX_INDEXED_PIECES = 3


class PackingPattern(NamedTuple):
    """The piece lengths in a sequence, and the number of sequences that use this pattern."""

    lengths: tuple[int, ...]
    sequences: int


class SubsetSumIndex:
    """Index of available pieces. ``ways[n, total]`` counts the combinations of n lengths that sum to ``total``."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.ways = np.zeros((MAX_INDEXED_PIECES + 1, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for length, count in counts.items():
            self.add(length, count)

    def add(self, length: int, count: int) -> None:
        """Add ``count`` pieces of the given length, or remove them if ``count`` is negative."""
        old_count, new_count = (
            min(self.counts[length] + delta, MAX_INDEXED_PIECES) for delta in (0, count)
        )
        self.counts[length] += count
        if old_count != new_count:
            # Subtract the combinations that use this length, fewest pieces first, then add those now possible.
            for n_pieces in range(1, MAX_INDEXED_PIECES + 1):
                self.ways[n_pieces] -= self._ways_using(length, old_count, n_pieces)
            for n_pieces in range(MAX_INDEXED_PIECES, 0, -1):
                self.ways[n_pieces] += self._ways_using(length, new_count, n_pieces)

    def complement(self, gap: int) -> tuple[int, ...] | None:
        """Find the fewest available pieces that fill the gap exactly, preferring similar lengths to save short ones."""
        for n_pieces in np.flatnonzero(self.ways[:, gap]):
            for lengths in self._choices(gap, n_pieces, longest=gap):
                if all(
                    self.counts[length] >= lengths.count(length) for length in lengths
                ):
                    return lengths
        return None

    def best_fit(self, gap: int) -> int:
        """Return the longest available length that fits in the gap, or 0 if none fits."""
        return int(np.flatnonzero(self.counts[: gap + 1]).max(initial=0))

    def _ways_using(self, length: int, n_available: int, n_pieces: int) -> np.ndarray:
        ways = np.zeros(len(self.counts), np.int64)
        for n_used in range(
            1, min(n_available, n_pieces, (len(ways) - 1) // length) + 1
        ):
            ways[n_used * length :] += self.ways[n_pieces - n_used, : -n_used * length]
        return ways

    def _choices(
        self, total: int, n_pieces: int, longest: int
    ) -> Iterator[tuple[int, ...]]:
        if not n_pieces:
            yield ()
            return
        candidates = np.arange(-(-total // n_pieces), min(longest, total) + 1)
        for first in candidates[
            (self.counts[candidates] > 0)
            & (self.ways[n_pieces - 1, total - candidates] > 0)
        ].tolist():
            yield from (
                (first, *rest)
                for rest in self._choices(total - first, n_pieces - 1, first)
            )


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that use exactly ``counts[length]`` pieces of each length from 1 to ``capacity``."""
    index = SubsetSumIndex(counts, capacity)
    patterns = []
    while longest := index.best_fit(capacity):
        lengths = _take_sequence(index, longest, capacity)
        pattern_counts = Counter(lengths)
        repeats = min(
            int(index.counts[length]) // count
            for length, count in pattern_counts.items()
        )
        for length, count in pattern_counts.items():
            index.add(length, -count * repeats)
        patterns.append(PackingPattern(lengths, 1 + repeats))
    return patterns


def _take_sequence(
    index: SubsetSumIndex, longest: int, capacity: int
) -> tuple[int, ...]:
    """Build one sequence by removing pieces from the index until it is full or no remaining piece fits."""
    lengths, gap, selected = [], capacity, (longest,)
    while selected:
        for length in selected:
            index.add(length, -1)
        lengths += selected
        gap -= sum(selected)
        selected = index.complement(gap)
        if selected is None and (best_fit_length := index.best_fit(gap)):
            selected = (best_fit_length,)
    return tuple(lengths)
