"""Array-backed SentencePiece vocabulary that operates on UTF-8 bytes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from orderline.llm.batches import from_byte_buffers, to_byte_buffers

_SPACE_MARK = "▁"
_BYTE_FALLBACK_PENALTY = 10.0


class Vocabulary:
    """Vocabulary of a lossless model: one with byte fallback and no text normalisation.

    Pieces are stored with literal spaces, so even text containing the model's whitespace marker
    round-trips exactly.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        probe = " ﬁ  A\n"
        preserves_text = processor.normalize(probe) == f" {probe}".replace(
            " ", _SPACE_MARK
        )
        if not (preserves_text and all(map(processor.is_byte, byte_ids))):
            raise ValueError(
                "The model must have byte fallback, a dummy prefix and no normaliser"
            )

        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        self._text_pieces = {
            piece_id: processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
            for piece_id in ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        self._byte_ids = np.array(byte_ids)
        id_to_bytes = self._text_pieces | {
            piece_id: bytes([n]) for n, piece_id in enumerate(byte_ids)
        }
        self.spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in ids], pa.large_binary()
        )

        log_probs = _log_probs(
            np.array([processor.get_score(p) for p in self._text_pieces])
        )
        self.log_probs = np.full(len(ids), log_probs.min() - _BYTE_FALLBACK_PENALTY)
        self.log_probs[list(self._text_pieces)] = log_probs

        self._joins = np.zeros(1 << 16, bool)
        self._joins[
            [a << 8 | b for s in self._text_pieces.values() for a, b in pairwise(s)]
        ] = True
        self._trie: tuple[np.ndarray, np.ndarray] | None = None

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode the ids between each pair of consecutive offsets into a string.

        Control ids decode to empty strings, and invalid UTF-8 is replaced with U+FFFD.
        """
        data, byte_offsets = to_byte_buffers(self.spellings.take(ids))
        texts = from_byte_buffers(data, byte_offsets[offsets]).to_pylist()
        return [text.removeprefix(b" ").decode(errors="replace") for text in texts]

    def can_join(self, left_bytes: np.ndarray, right_bytes: np.ndarray) -> np.ndarray:
        """Check whether each byte pair occurs consecutively in any piece."""
        return self._joins[left_bytes.astype(np.uint16) << 8 | right_bytes]

    def matches(
        self, data: np.ndarray, positions: np.ndarray, bytes_left: np.ndarray
    ) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Find pieces that start at `positions` in `data` and fit in `bytes_left`, shortest first.

        Each entry is (length, indices into `positions`, piece ids). Positions with no match fall
        back to a single-byte piece.
        """
        # The trie is large, so build it lazily in the task that needs it.
        children, terminal_ids = self._trie = self._trie or self._build_trie()
        sources = np.arange(len(positions))
        states = children[0][data[positions]]
        results = []
        is_unmatched = np.ones(len(positions), bool)
        while len(sources):
            length = len(results) + 1
            piece_ids = terminal_ids[states]
            matched = np.flatnonzero(piece_ids >= 0)
            results.append((length, sources[matched], piece_ids[matched]))
            is_unmatched[sources[matched]] = False
            active = np.flatnonzero((states > 0) & (bytes_left[sources] > length))
            sources = sources[active]
            states = children[states[active], data[positions[sources] + length]]
        unmatched = np.flatnonzero(is_unmatched)
        return [(1, unmatched, self._byte_ids[data[positions[unmatched]]]), *results]

    def _build_trie(self) -> tuple[np.ndarray, np.ndarray]:
        """Build the byte transition table (0 if none) and each state's piece id (-1 if none)."""
        pieces = self._text_pieces.values()
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        children = np.zeros((len(states), 256), np.min_scalar_type(len(states)))
        for prefix in prefixes[1:]:
            children[states[prefix[:-1]], prefix[-1]] = states[prefix]
        terminal_ids = np.full(len(states), -1, np.int32)
        terminal_ids[[states[piece] for piece in pieces]] = list(self._text_pieces)
        return children, terminal_ids


def _log_probs(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores unchanged, or convert BPE ranks to log probabilities by Zipf's law."""
    if not np.array_equal(scores, scores.round()):
        return scores
    weights = 1 / np.arange(1, len(scores) + 1)
    return np.log(weights / weights.sum())
