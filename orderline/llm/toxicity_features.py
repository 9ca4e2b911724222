"""Dense features for toxicity classification. Each is computed over the whole text."""

import re
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderline.llm.batches import (
    WHITE_SPACE,
    Words,
    to_list_array,
    lengths_to_offsets,
    split_words,
    to_byte_buffers,
)

# Common English insults and profanity. Other words, in any language, are learned from labels.
SEED_LEXICON = """
    asshole bastard bitch bullshit cretin cunt dickhead disgusting dumb dumbass fuck fucker fucking
    idiot idiotic idiots imbecile jerk loser losers moron moronic morons pathetic prick scum scumbag
    shit slut stupid twat wanker whore worthless
""".split()

# Second-person words in English, German, French and Spanish.
SECOND_PERSON = """
    you your youre yours yourself u ur
    du dich dir dein deine euch
    tu toi vous votre
    tú usted ustedes
""".split()

FEATURES = (
    "lexicon_density",
    "lexicon_hits",
    "lexicon_variety",
    "seed_density",
    "word_weight_density",
    "stem_weight_density",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
)

_STEM_LENGTH = 4
_HIGH_CONFIDENCE_WEIGHT = 0.4
_CONTEXT_WINDOW_WORDS = 4

# Symbols that can obfuscate a letter are not treated as word separators.
_SEPARATORS = WHITE_SPACE + b'\x00.,;:?"()[]{}<>/\\|='
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_OUTER_PUNCTUATION = "!#%&'*+-^_`~"
_FILLER_CHARS = re.compile(r"[^\w\n]|_")
_REPEATED_LETTERS = re.compile(r"([a-z])\1\1+")
_PLAIN_SPELLING = r"^(\pL{2,}['’-]\pL+|\PL*)$"


class Lexicon:
    """Words and stems that indicate toxicity, each with weights from 0 to 1.

    A term has one weight per lexicon variant, and the variant is selected per text.
    """

    def __init__(self, weights: Mapping[str, Sequence[float]], num_variants: int):
        self._terms = pa.array(list(weights), pa.large_string())
        self._weights = np.array(list(weights.values()), np.float32).reshape(
            -1, num_variants
        )

    def weigh(self, terms: Words, variants: pa.Array) -> np.ndarray:
        """Look up the weight of each term in a batch of texts. Unknown terms get 0."""
        lexicon_indices = (
            pc.index_in(terms.vocabulary, self._terms).fill_null(-1).to_numpy()
        )
        match_positions = np.flatnonzero((lexicon_indices >= 0)[terms.codes])
        match_variants = variants.to_numpy()[
            np.searchsorted(terms.offsets, match_positions, "right") - 1
        ]
        weights = np.zeros(len(terms.codes), np.float32)
        weights[match_positions] = self._weights[
            lexicon_indices[terms.codes[match_positions]], match_variants
        ]
        return weights


def distinct_terms(texts: pa.Array) -> pa.Array:
    """Return each text's distinct words and stems, the candidate terms for a lexicon."""
    words = split_words(texts, _SEPARATORS)
    normalized_vocab, _ = _deobfuscate_words(words.vocabulary)
    terms = pa.concat_arrays(
        [normalized_vocab, _stem_words(normalized_vocab)]
    ).dictionary_encode()
    codes = terms.indices.to_numpy().reshape(2, -1)[:, words.codes]
    pairs = np.sort(((words.text_numbers() << 32) | codes).ravel())
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    offsets = lengths_to_offsets(np.bincount(pairs >> 32, minlength=len(texts)))
    return to_list_array(
        offsets, terms.dictionary.take(pairs & 0xFFFFFFFF).cast(pa.string())
    )


def extract_dense_features(
    texts: pa.Array, lexicon: Lexicon, variants: pa.Array
) -> pa.Array:
    """Compute the `FEATURES` of each text. All are 0 for an empty text."""
    words = split_words(texts, _SEPARATORS)
    raw_vocab = words.vocabulary
    codes = words.codes
    text_indices = words.text_numbers()
    normalized_vocab, is_obfuscated = _deobfuscate_words(raw_vocab)

    def expand_to_words(values: pa.Array) -> np.ndarray:
        return values.to_numpy(zero_copy_only=False)[codes]

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero(values > 0)
        return np.bincount(text_indices[positions], values[positions], len(texts))

    def density(values: np.ndarray) -> np.ndarray:
        return sum_per_text(values) / np.maximum(np.diff(words.offsets), 1)

    is_seed = expand_to_words(pc.is_in(normalized_vocab, pa.array(SEED_LEXICON)))
    is_second_person = expand_to_words(
        pc.is_in(normalized_vocab, pa.array(SECOND_PERSON))
    )
    word_weight = lexicon.weigh(words._replace(vocabulary=normalized_vocab), variants)
    stem_weight = lexicon.weigh(
        words._replace(vocabulary=_stem_words(normalized_vocab)), variants
    )
    is_hit = is_seed | (word_weight + stem_weight >= _HIGH_CONFIDENCE_WEIGHT)
    distinct_hit_text_indices = (
        np.unique((text_indices[is_hit] << 32) | codes[is_hit]) >> 32
    )

    features = {
        "lexicon_density": density(is_hit),
        "lexicon_hits": sum_per_text(is_hit),
        "lexicon_variety": np.bincount(distinct_hit_text_indices, minlength=len(texts)),
        "seed_density": density(is_seed),
        "word_weight_density": density(np.maximum(word_weight, is_seed)),
        "stem_weight_density": density(np.maximum(stem_weight, is_seed)),
        "second_person_density": density(is_second_person),
        "second_person_proximity": density(
            is_hit & _is_near_marked_word(is_second_person, words)
        ),
        "capital_rate": density(expand_to_words(pc.utf8_is_upper(raw_vocab))),
        "punctuation_rate": _byte_rate(texts, _PUNCTUATION),
        "exclamation_rate": _byte_rate(texts, b"!?"),
        "obfuscation_rate": density(expand_to_words(is_obfuscated)),
    }
    feature_matrix = np.column_stack([features[name] for name in FEATURES])
    return to_list_array(
        np.arange(len(texts) + 1) * len(FEATURES), feature_matrix.ravel()
    )


def _deobfuscate_words(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return the normalized words and a mask of those that were obfuscated.

    `1D!OT!!`, `i-d-i-o-t` and `idiooot` all normalize to `idiot`.
    """
    words = pc.ascii_rtrim(
        pc.ascii_ltrim(pc.utf8_lower(words), _OUTER_PUNCTUATION),
        _OUTER_PUNCTUATION + "$@",
    )
    data, offsets = to_byte_buffers(words)
    triple_starts = np.flatnonzero((data[:-2] == data[1:-1]) & (data[:-2] == data[2:]))
    next_word_indices = np.searchsorted(offsets, triple_starts, "right")
    needs_cleanup = ~pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
    needs_cleanup[
        next_word_indices[triple_starts + 2 < offsets[next_word_indices]] - 1
    ] = True

    candidates = words.filter(needs_cleanup)
    lines = "".join(f"{word}\n" for word in candidates.to_numpy(zero_copy_only=False))
    lines = _REPEATED_LETTERS.sub(
        r"\1", _FILLER_CHARS.sub("", lines.translate(_LEETSPEAK_TABLE))
    )
    normalized = pa.array(lines.split("\n")[:-1], pa.large_string())
    is_obfuscated = pc.invert(pc.match_substring_regex(candidates, _PLAIN_SPELLING))
    is_obfuscated = pc.replace_with_mask(needs_cleanup, needs_cleanup, is_obfuscated)
    return pc.replace_with_mask(words, needs_cleanup, normalized), is_obfuscated


def _stem_words(words: pa.Array) -> pa.Array:
    """Reduce each word to a hyphen-padded prefix, so that its inflected forms share a stem."""
    return pc.utf8_rpad(
        pc.utf8_slice_codeunits(words, 0, _STEM_LENGTH), _STEM_LENGTH + 1, "-"
    )


def _is_near_marked_word(is_marked: np.ndarray, words: Words) -> np.ndarray:
    """Flag each word within `_CONTEXT_WINDOW_WORDS` of a marked word in the same text."""
    marked_positions = np.flatnonzero(is_marked)[:, None]
    next_text = np.searchsorted(words.offsets, marked_positions, "right")
    windows = marked_positions + np.arange(
        -_CONTEXT_WINDOW_WORDS, _CONTEXT_WINDOW_WORDS + 1
    )
    is_near = np.zeros_like(is_marked)
    is_near[
        np.clip(windows, words.offsets[next_text - 1], words.offsets[next_text] - 1)
    ] = True
    return is_near


def _byte_rate(texts: pa.Array, target_bytes: bytes) -> np.ndarray:
    data, offsets = to_byte_buffers(texts)
    positions = np.flatnonzero(np.isin(np.arange(256), list(target_bytes))[data])
    return np.diff(np.searchsorted(positions, offsets)) / np.maximum(
        np.diff(offsets), 1
    )
