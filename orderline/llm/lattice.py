"""Segmentation lattice over the pieces of a SentencePiece vocabulary.

Nodes are byte positions and edges are pieces. A path's probability is proportional to the
product of its pieces' probabilities, each raised to the power `alpha`.

Every path passes through the positions that no piece can span. Texts are split there into chunks,
mostly words, and the sublattice for each distinct chunk is built once per batch.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from orderline.llm.batches import (
    from_byte_buffers,
    splitmix64,
    lengths_to_offsets,
    to_byte_buffers,
)
from orderline.llm.pieces import Vocabulary

END = -1

# Cap for edges that have an alternative, so their probability never rounds to 1.
_NEAR_CERTAIN_LOG_PROB = -1e-12
# The multiplier and increment of Knuth's 64-bit linear congruential generator.
_MULTIPLIER = np.uint64(6364136223846793005)
_INCREMENT = np.uint64(1442695040888963407)


class Lattice:
    """Array-backed segmentation lattices for a batch of texts.

    Text `t` consists of chunks `text_chunks[t]` to `text_chunks[t + 1]`, and chunk `c` starts at
    node `entries[c]`. Node `n` has outgoing edges `first_edges[n]` to `first_edges[n + 1]`. For
    each edge, `pieces` holds the piece id, `targets` the target node (`END` at the end of a chunk),
    and `log_probs` the log probability of taking the edge given its source node.
    """

    def __init__(self, texts: pa.Array, vocabulary: Vocabulary, alpha: float):
        chunks, codes, self.text_chunks = _split_into_chunks(texts, vocabulary)
        data, offsets = to_byte_buffers(chunks)
        bytes_left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))

        # Number nodes by distance from the end of their chunk, so edges point to lower node ids.
        positions = np.argsort(
            bytes_left.astype(np.min_scalar_type(bytes_left.max(initial=0))),
            kind="stable",
        )
        nodes = np.empty(len(data) + 1, np.int32)
        nodes[positions], bytes_left = np.arange(len(data)), bytes_left[positions]
        self.entries = nodes[offsets[:-1]][codes]

        matches = vocabulary.matches(data, positions, bytes_left)
        degrees = np.zeros(len(data), np.int64)
        for _, sources, _ in matches:
            degrees[sources] += 1
        self.first_edges = lengths_to_offsets(degrees)
        self.pieces, self.targets = np.empty((2, self.first_edges[-1]), np.int32)
        next_slots = self.first_edges[:-1].copy()
        for length, sources, pieces in reversed(matches):
            edges = next_slots[sources]
            targets = nodes[positions[sources] + length]
            self.pieces[edges] = pieces
            self.targets[edges] = np.where(bytes_left[sources] > length, targets, END)
            next_slots[sources] = edges + 1

        self.log_probs = self._normalised(
            alpha * vocabulary.log_probs[self.pieces], bytes_left, degrees
        )
        self._cumulative = self._cumulated(degrees)

    def edges_of(self, node: int) -> range:
        """Return the outgoing edges of a node."""
        return range(self.first_edges.item(node), self.first_edges.item(node + 1))

    def rivals_of(self, edge: int) -> list[int]:
        """Return the other edges with the same source node."""
        node = int(self.first_edges.searchsorted(edge, "right")) - 1
        return [sibling for sibling in self.edges_of(node) if sibling != edge]

    def draw_paths(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample one path per text, returning the edges and each chunk's offset into them.

        Sampling is vectorised across chunks. A text's path depends on its seed, not on other texts.
        """
        counts = np.diff(self.text_chunks)
        chunks = np.arange(len(self.entries))
        rng_states = splitmix64(
            np.repeat(splitmix64(seeds).view(np.int64) - self.text_chunks[:-1], counts)
            + chunks
        )
        nodes, steps = self.entries, []
        lengths = np.zeros(len(chunks), np.int64)
        while len(chunks):
            rng_states = rng_states * _MULTIPLIER + _INCREMENT
            uniform_samples = (rng_states >> np.uint64(11)).view(np.int64) * 2.0**-53
            edges = self.first_edges[nodes]
            pending = np.flatnonzero(uniform_samples >= self._cumulative[edges])
            while len(pending):
                edges[pending] += 1
                pending = pending[
                    uniform_samples[pending] >= self._cumulative[edges[pending]]
                ]
            steps.append((chunks, edges))
            lengths[chunks], nodes = len(steps), self.targets[edges]
            active = np.flatnonzero(nodes != END)
            chunks = chunks[active]
            rng_states = rng_states[active]
            nodes = nodes[active]

        offsets = lengths_to_offsets(lengths)
        paths = np.empty(offsets[-1], np.int32)
        for step, (chunks, edges) in enumerate(steps):
            paths[offsets[chunks] + step] = edges
        return paths, offsets

    def _normalised(
        self, scores: np.ndarray, bytes_left: np.ndarray, degrees: np.ndarray
    ) -> np.ndarray:
        """Convert edge scores to conditional log probabilities with the backward algorithm."""
        log_beta = np.zeros(len(bytes_left) + 1)
        level_offsets = np.flatnonzero(np.diff(bytes_left, prepend=0, append=0))
        for start, end in pairwise(level_offsets.tolist()):
            edges = slice(self.first_edges[start], self.first_edges[end])
            scores[edges] += log_beta[self.targets[edges]]
            edge_offsets = self.first_edges[start:end] - edges.start
            log_beta[start:end] = np.logaddexp.reduceat(scores[edges], edge_offsets)
        max_log_probs = np.repeat(
            np.where(degrees > 1, _NEAR_CERTAIN_LOG_PROB, 0), degrees
        )
        return np.minimum(scores - np.repeat(log_beta[:-1], degrees), max_log_probs)

    def _cumulated(self, degrees: np.ndarray) -> np.ndarray:
        """Compute cumulative probabilities over each node's outgoing edges."""
        cumulative = np.exp(self.log_probs)
        nodes = np.arange(len(degrees))
        for offset in range(1, degrees.max(initial=0) - 1):
            nodes = nodes[degrees[nodes] > offset + 1]
            edges = self.first_edges[nodes] + offset
            cumulative[edges] += cumulative[edges - 1]
        cumulative[self.first_edges[1:] - 1] = np.inf
        return cumulative


def _split_into_chunks(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct chunks, their dictionary codes in text order, and per-text code offsets."""
    data, offsets = to_byte_buffers(texts)
    is_nonempty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
    offsets = offsets + lengths_to_offsets(is_nonempty)

    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.can_join(data[:-1], data[1:])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = from_byte_buffers(data, boundaries).dictionary_encode()
    return (
        chunks.dictionary,
        chunks.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )
