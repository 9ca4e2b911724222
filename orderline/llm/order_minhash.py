"""Order MinHash (Marcais et al., 2019): locality-sensitive hashing for edit similarity.

Each shingle is labelled with its occurrence number to distinguish repeats. A sketch consists of
the few labelled shingles with the smallest hashes, in text order. Two texts collide in a sketch
only if both the shingles and their order match.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from orderline.llm.alignment import labelled_words
from orderline.llm.batches import (
    ASCII_SEPARATORS,
    splitmix64,
    positions_in_runs,
    split_words,
)

WORD_HASH_DTYPE = np.dtype("<u4")

_HASHES_PER_BATCH = 1 << 17
_SIGNATURE_BINS = 512
# Four standard errors of the overlap estimated from two signatures.
_SIGNATURE_SLACK = 0.14


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return the word hashes of each text, ignoring case, whitespace and ASCII punctuation."""
    words = split_words(texts, ASCII_SEPARATORS)
    vocabulary = pc.utf8_lower(words.vocabulary).view(pa.large_binary())
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, vocabulary.to_numpy(False)), WORD_HASH_DTYPE
    )[words.codes]
    return [hashes[start:end] for start, end in pairwise(words.offsets)]


@dataclass(frozen=True)
class OrderMinHash:
    """Builds `sketches` sketches per text, each with `picks` shingles of `shingle_words` words.

    If two texts share a fraction J of their shingles, in the same order, each sketch collides with
    probability about J ** `picks`. With the defaults, the false negative rate is 1 in 100 million
    for pairs with 10% of their words changed at random, and about 1 in 40 for pairs with 20%
    changed at random.
    """

    shingle_words: int = 5
    picks: int = 2
    sketches: int = 96
    seed: int = 0

    def keys(self, texts: list[np.ndarray]) -> np.ndarray:
        """Return one 64-bit key per sketch for each text."""
        rng = np.random.default_rng(self.seed)
        multipliers = (
            rng.integers(1 << 32, size=(self.sketches, 1), dtype=np.uint32) | 1
        )
        selected = np.stack(
            [
                self._choose(self.labelled_shingles(words), multipliers)
                for words in texts
            ]
        )
        keys = np.arange(self.sketches, dtype=np.uint64)
        for i in range(self.picks):
            keys = splitmix64(keys + selected[:, :, i])
        return keys.view(np.int64)

    def labelled_shingles(self, words: np.ndarray) -> np.ndarray:
        """Hash each shingle with its occurrence number, in text order.

        Partial shingles at both ends are included, so even very short similar texts share several.
        """
        weights = splitmix64(np.arange(self.shingle_words)) | np.uint64(1)
        shingles = np.convolve(
            words if len(words) else np.zeros(1, WORD_HASH_DTYPE), weights
        )
        order = np.argsort(shingles, kind="stable")
        shingles[order] += positions_in_runs(shingles[order]).view(np.uint64)
        return splitmix64(shingles)

    def _choose(self, shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        positions = np.empty((len(multipliers), self.picks), np.int64)
        shingles_u32 = shingles.astype(np.uint32)
        batch_size = _HASHES_PER_BATCH // len(shingles) + 1
        for start in range(0, len(multipliers), batch_size):
            hashes = multipliers[start : start + batch_size] * shingles_u32
            for i in range(self.picks):
                positions[start : start + batch_size, i] = min_idx = hashes.argmin(
                    axis=1
                )
                hashes[np.arange(len(hashes)), min_idx] = 0xFFFFFFFF
        return shingles[np.sort(positions)]


def signature(words: np.ndarray) -> bytes:
    """Return a 128-byte signature for estimating word overlap between texts, ignoring order.

    Labelled words are hashed into bins. Each bin stores an occupancy flag and one bit of its
    minimum hash.
    """
    hashes, bins = np.divmod(splitmix64(labelled_words(words)), _SIGNATURE_BINS)
    empty_sentinel = np.uint64(1 << 63)
    min_hashes = np.full(_SIGNATURE_BINS, empty_sentinel)
    np.minimum.at(min_hashes, bins.view(np.int64), hashes)
    return np.packbits([min_hashes != empty_sentinel, min_hashes & 1 == 1]).tobytes()


def may_overlap(
    signatures: list[bytes],
    lengths: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_similarity: float,
) -> np.ndarray:
    """Check whether each left-right pair may share enough words to reach `min_similarity`.

    This filters out pairs whose sketches collide only because of shared boilerplate.
    """
    bits = np.unpackbits(np.frombuffer(b"".join(signatures), np.uint8))
    occupied, low_bits = (
        bits.reshape(-1, 2, _SIGNATURE_BINS).astype(np.float32).swapaxes(0, 1)
    )
    signs = occupied - 2 * low_bits
    num_occupied = occupied.sum(axis=1)
    # Bins with different words cancel out on average, so the dot product estimates the matches.
    intersection = signs[left] @ signs[right].T
    union = (
        num_occupied[left, None]
        + num_occupied[right]
        - occupied[left] @ occupied[right].T
    )

    lengths = lengths.astype(np.float32)
    min_shared = min_similarity * np.maximum(lengths[left, None], lengths[right])
    min_jaccard = min_shared / (lengths[left, None] + lengths[right] - min_shared)
    return (intersection + 1) / union + _SIGNATURE_SLACK >= min_jaccard
