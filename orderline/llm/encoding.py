"""Encode text to token ids with `tokenizers`, caching per word to avoid repeated work."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from orderline.llm.batches import (
    WHITE_SPACE,
    Words,
    from_byte_buffers,
    split_words,
    to_byte_buffers,
)

TOKEN_ID = np.dtype("<u4")

_ID_BYTES = TOKEN_ID.itemsize
_MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 128
_WORD_DELIMITER = "`"
_LOWERCASE_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_TRAILING_PUNCTUATION = "[.,;:!?%&*$#]"
_PLAIN_WORD = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+{_TRAILING_PUNCTUATION}*$"
_PROBE_TEXT = " It's 12 ,\n\tagain.  ÉTÉ!? Straße;:%&*$# \r\n"


class Encoder:
    """Produces the same ids as tokenizing each full text, without adding special tokens.

    If the tokenizer ignores whitespace and case, a text's ids are the concatenated ids of its
    words, so each distinct word is encoded once. Other tokenizers receive the texts unchanged.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.large_utf8())
        self._word_ids = pa.array([], pa.large_binary())
        self._divider = self._ids(_WORD_DELIMITER)
        probe_ids = self._encode_by_word(pa.array([_PROBE_TEXT], pa.large_utf8()))
        self._words_suffice = probe_ids == [self._ids(_PROBE_TEXT)]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text as packed `TOKEN_ID` values."""
        if self._words_suffice:
            return self._encode_by_word(texts)
        return [self._ids(text) for text in texts.to_pylist()]

    def _encode_by_word(self, texts: pa.Array) -> list[bytes]:
        raw = split_words(texts, WHITE_SPACE)
        normalized = split_words(_normalize_words(raw.vocabulary), WHITE_SPACE)
        return _concat_token_ids(
            _concat_token_ids(self._look_up(normalized.vocabulary), normalized), raw
        ).to_pylist()

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding and storing any cache misses."""
        num_cached = len(self._words) if len(self._words) <= _MAX_CACHED_WORDS else 0
        encoded = pa.concat_arrays(
            [self._words[:num_cached], words]
        ).dictionary_encode()
        new_ids = self._ids_of_new(encoded.dictionary[num_cached:])
        self._words = encoded.dictionary
        self._word_ids = pa.concat_arrays([self._word_ids[:num_cached], new_ids])
        return self._word_ids.take(encoded.indices[num_cached:])

    def _ids_of_new(self, words: pa.Array) -> pa.Array:
        is_lowercase = pc.match_substring_regex(words, f"^[{_LOWERCASE_LETTERS}]+$")
        lowercase_ids = self._ids_of_bare(
            words.filter(is_lowercase).to_numpy(zero_copy_only=False)
        )
        others = words.filter(pc.invert(is_lowercase)).to_pylist()
        batches = (
            others[i : i + _WORDS_PER_CALL]
            for i in range(0, len(others), _WORDS_PER_CALL)
        )
        other_ids = (ids for batch in batches for ids in self._ids_of_each(batch))
        ordered_ids = [
            next(lowercase_ids if flag else other_ids)
            for flag in is_lowercase.to_numpy(False).tolist()
        ]
        return pa.array(ordered_ids, pa.large_binary())

    def _ids_of_bare(self, words: Iterable[str]) -> Iterator[bytes]:
        """Pass lowercase-only words directly to the model; they need no normalising or splitting."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        tokenize = self._tokenizer.model.tokenize
        char_map = [chr(code) for code in range(256)]
        for char in _LOWERCASE_LETTERS if pre_tokenizer else ():
            char_map[ord(char)] = "".join(
                part for part, _ in pre_tokenizer.pre_tokenize_str(char)
            )
        for word in words:
            tokens = tokenize(word if word.isascii() else word.translate(char_map))
            yield b"".join([token.id.to_bytes(_ID_BYTES, "little") for token in tokens])

    def _ids_of_each(self, words: list[str]) -> list[bytes]:
        """Encode delimiter-joined words in one call, or one by one if the split is ambiguous."""
        joined_ids = self._ids(f" {_WORD_DELIMITER} ".join(words))
        parts = joined_ids.split(self._divider) if self._divider else []
        if len(parts) != len(words) or any(
            n % TOKEN_ID.itemsize for n in set(map(len, parts))
        ):
            return [self._ids(word) for word in words]
        return parts

    def _ids(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID).tobytes()


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase plain words and split off their trailing punctuation to reduce cardinality."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words), f"{_TRAILING_PUNCTUATION}+", r" \0"
    )
    return pc.if_else(pc.match_substring_regex(words, _PLAIN_WORD), normalized, words)


def _concat_token_ids(word_ids: pa.Array, words: Words) -> pa.Array:
    """Concatenate per-word token ids into one sequence per text."""
    ids, word_offsets = to_byte_buffers(word_ids.take(words.codes))
    return from_byte_buffers(ids, word_offsets[words.offsets])
