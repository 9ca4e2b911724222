"""Banded edit distance between word sequences, using furthest-reaching diagonals (Ukkonen, 1985)."""

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from orderline.llm.batches import lengths_to_offsets, positions_in_runs

_STRIDE = 16
_DIAGONALS_PER_BATCH = 1 << 15
_UNREACHED = -(1 << 40)


def labelled_words(words: np.ndarray) -> np.ndarray:
    """Make a text's 32-bit word ids unique by packing each with its occurrence index."""
    sorted_words = np.sort(words)
    return (positions_in_runs(sorted_words) << 32) | sorted_words


class Aligner:
    """Computes word-level edit distances for text pairs, given as a (2, n) array of indices."""

    def __init__(self, texts: Sequence[np.ndarray]):
        self._texts = texts
        self._lengths = np.array([len(words) for words in texts])
        self._starts = lengths_to_offsets(self._lengths + 1)
        # Terminate each text with a sentinel that never matches the other side.
        self._left, self._right = (
            np.concatenate(
                [*(part for words in texts for part in (words, [eos])), [eos] * _STRIDE]
            )
            for eos in (-1, -2)
        )
        self._ahead = [
            sliding_window_view(side, _STRIDE) for side in (self._left, self._right)
        ]

    def are_similar(self, pairs: np.ndarray, threshold: float) -> np.ndarray:
        """Return whether `1 - edit_distance / max_length >= threshold` for each pair."""
        max_edits = self._limits(pairs, threshold)
        return self.distances(pairs, max_edits) <= max_edits

    def spare_edits(self, pairs: np.ndarray, threshold: float) -> np.ndarray:
        """Return each pair's edit budget at `threshold` minus its bag-distance lower bound.

        A negative result rules the pair out, at a much lower cost than a full alignment.
        """
        encoded = pa.array(
            np.concatenate([*map(labelled_words, self._texts)])
        ).dictionary_encode()
        bags = np.split(encoded.indices.to_numpy(), np.cumsum(self._lengths)[:-1])
        overlap = np.zeros(pairs.shape[1], np.int64)
        seen_in = np.full(len(encoded.dictionary), -1)
        for left, group in groupby(
            enumerate(pairs.T.tolist()), key=lambda entry: entry[1][0]
        ):
            seen_in[bags[left]] = left
            for pair_idx, (_, right) in group:
                overlap[pair_idx] = np.count_nonzero(seen_in.take(bags[right]) == left)
        return self._limits(pairs, threshold) - (
            self._lengths[pairs].max(axis=0) - overlap
        )

    def distances(self, pairs: np.ndarray, max_edits: np.ndarray) -> np.ndarray:
        """Return each pair's Levenshtein distance, capped at `max_edits + 1`.

        Only diagonals that can still reach the end within the edit budget are explored, so memory
        is linear and similar texts align quickly at any length.
        """
        distances = max_edits + 1
        for batch in _batch_by_band_width(max_edits):
            distances[batch] = self._align(pairs[:, batch], max_edits[batch])
        return distances

    def _align(self, pairs: np.ndarray, max_edits: np.ndarray) -> np.ndarray:
        # Diagonal d aligns left word i with right word i + d. `furthest` is the largest i reached.
        centre = max_edits.max() + 1
        distances = max_edits + 1
        furthest = np.full((len(max_edits), 2 * centre + 1), _UNREACHED)
        furthest[:, centre] = -1
        targets = self._lengths[pairs[1]] - self._lengths[pairs[0]]
        active = np.flatnonzero(np.abs(targets) <= max_edits)
        edits = 0
        while len(active):
            (left, right), target, budget = (
                pairs[:, active, None],
                targets[active],
                max_edits[active] - edits,
            )
            low = max(-edits, (target - budget).min())
            high = min(edits, (target + budget).max())
            diagonals = np.arange(low, high + 1)
            band = furthest[active, low + centre - 1 : high + centre + 2]
            rows = np.maximum(np.maximum(band[:, 1:-1], band[:, 2:]) + 1, band[:, :-2])
            ends = np.minimum(self._lengths[left], self._lengths[right] - diagonals)
            rows = np.minimum(rows, ends)
            rows += self._runs(
                self._starts[left] + rows, self._starts[right] + rows + diagonals
            )
            furthest[active, low + centre : high + centre + 1] = rows

            is_aligned = furthest[active, target + centre] == self._lengths[left[:, 0]]
            distances[active[is_aligned]] = edits
            active = active[~is_aligned & (budget > 0)]
            edits = edits + 1
        return distances

    def _runs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Count the consecutive matching words starting at each pair of positions."""
        run_lengths = np.zeros(left.size, np.int64)
        starts = (left.ravel(), right.ravel())
        is_match = self._left.take(starts[0], mode="clip") == self._right.take(
            starts[1], mode="clip"
        )
        active = np.flatnonzero(is_match)
        while len(active):
            left_pos, right_pos = (
                start[active] + run_lengths[active] for start in starts
            )
            mismatches = self._ahead[0][left_pos] != self._ahead[1][right_pos]
            steps = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), _STRIDE)
            run_lengths[active] += steps
            active = active[steps == _STRIDE]
        return run_lengths.reshape(left.shape)

    def _limits(self, pairs: np.ndarray, threshold: float) -> np.ndarray:
        return ((1 - threshold) * self._lengths[pairs].max(axis=0) + 1e-9).astype(
            np.int64
        )


def _batch_by_band_width(max_edits: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of pair indices with similar band widths, for vectorised alignment."""
    order = np.argsort(-max_edits, kind="stable")
    while len(order):
        batch_size = _DIAGONALS_PER_BATCH // (max_edits[order[0]] + 1) + 1
        yield order[:batch_size]
        order = order[batch_size:]
