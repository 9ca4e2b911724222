"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams (n = 1 to 3) in descending frequency. The
distance from a document to a language is the out-of-place measure: the sum of rank differences over
the document's profile, with the maximum penalty for n-grams missing from the language's profile.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, inline, sort_array, struct

from orderline.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
    text_udf,
)
from orderline.operators.ranking import top_n_per_group

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Pack each n-gram into an integer, first character in the high bits, to preserve sort order.
_NGRAM_LENGTH = 3
_CODE_POINT_BITS = 21
_SHIFTS = [_CODE_POINT_BITS * i for i in reversed(range(_NGRAM_LENGTH))]
_SPACE = ord(" ")

Profiles = Mapping[str, Sequence[str]]


def fit_language_profiles(
    documents: DataFrame, profile_size: int = 1000
) -> dict[str, list[str]]:
    """Return the most frequent n-grams for each non-null `lang`, in rank order.

    Ties are broken by n-gram sort order. Duplicate rows are all counted. Languages whose texts have
    no letters are omitted, and empty input returns no profiles. Raises `ValueError` if there are
    more than `MAX_LANGUAGES` profiles, since every task holds them all in memory.
    """
    count_udf = text_udf(
        _count_by_language, "array<struct<gram: bigint, occurrences: bigint>>"
    )
    labelled = documents.where(col("lang").isNotNull())
    counts = labelled.select("lang", inline(count_udf("text", "lang")))
    totals = counts.groupBy("lang", "gram").agg(
        F.sum("occurrences").alias("occurrences")
    )
    ranked = top_n_per_group(
        totals, profile_size, ["lang"], [desc("occurrences"), "gram"]
    )
    sorted_ngrams = sort_array(collect_list(struct("position", "gram")))["gram"]
    profiles = (
        ranked.groupBy("lang")
        .agg(sorted_ngrams)
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"The column lang names more than {MAX_LANGUAGES} languages")
    return {
        language: [_unpack_ngram(ngram) for ngram in ngrams]
        for language, ngrams in profiles
    }


def identify_language(
    documents: DataFrame, profiles: Profiles, document_profile_size: int = 400
) -> DataFrame:
    """Add `lang_pred`, the language predicted from the full text, and `lang_score`.

    The score is 1 - distance / maximum distance: 1 if the ranks match the language's profile, and
    0 if no n-gram is known. Ties are broken by language sort order. The result is `und` with score
    0 if the text is null or has no letters, or if there are no profiles. Rows are classified
    independently, without a shuffle. Existing columns with the output names are overwritten.
    """
    rank_table = _RankTable(profiles)

    def predict_language(texts: pa.Array) -> pa.Array:
        predictions = [
            rank_table.nearest(text, document_profile_size)
            for text in texts.to_pylist()
        ]
        return pa.array(
            predictions, pa.struct({"language": pa.string(), "score": pa.float64()})
        )

    prediction = text_udf(predict_language, "struct<language: string, score: double>")(
        "text"
    )
    return documents.withColumns(
        {"lang_pred": prediction["language"], "lang_score": prediction["score"]}
    )


class _RankTable:
    """Lookup table of n-gram ranks by language, with -1 for n-grams missing from a profile."""

    def __init__(self, profiles: Profiles):
        self.languages = sorted(profiles)
        packed = [
            [_pack_ngram(ngram) for ngram in profiles[language]]
            for language in self.languages
        ]
        self.penalty = max(map(len, packed), default=0)
        self.grams = np.array(sorted(set().union(*packed)), np.int64)
        self.ranks = np.full((len(self.grams), len(packed)), -1, np.int32)
        for column, ngrams in enumerate(packed):
            self.ranks[np.searchsorted(self.grams, ngrams), column] = np.arange(
                len(ngrams)
            )

    def nearest(self, text: str, profile_size: int) -> tuple[str, float]:
        ngrams, counts = _count_ngrams(text)
        if not len(ngrams) or not self.penalty:
            return UNDETERMINED, 0.0
        profile = ngrams[
            np.argsort(-counts, kind="stable")[: min(profile_size, self.penalty)]
        ]
        rows = np.minimum(np.searchsorted(self.grams, profile), len(self.grams) - 1)
        ranks = self.ranks[rows]
        is_known = (self.grams[rows] == profile)[:, None] & (ranks >= 0)
        rank_diffs = np.abs(ranks - np.arange(len(profile))[:, None])
        distances = np.where(is_known, rank_diffs, self.penalty).sum(axis=0)
        best = distances.argmin()
        return self.languages[best], 1 - distances[best] / (len(profile) * self.penalty)


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of a text's lowercased, space-padded words, and their counts."""
    characters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(characters.view("<U1"))
    codes = np.where(is_letter, characters, _SPACE).astype(np.int64)
    unigrams = codes << _SHIFTS[0]
    bigrams = unigrams[:-1] | (codes[1:] << _SHIFTS[1])
    trigrams = bigrams[:-1] | codes[2:]
    ngrams = [
        unigrams[is_letter],
        bigrams[is_letter[:-1] | is_letter[1:]],
        trigrams[is_letter[1:-1]],
    ]
    return np.unique(np.concatenate(ngrams), return_counts=True)


def _count_by_language(texts: pa.Array, languages: pa.Array) -> pa.Array:
    """Count n-grams per language, emitting the totals on its first row and empty lists elsewhere."""
    codes = languages.dictionary_encode().indices.to_numpy()
    lengths = np.zeros(len(texts), np.int64)
    counts_by_language = []
    for code, first_row in zip(*np.unique(codes, return_index=True), strict=True):
        ngrams, counts = _count_ngrams(
            " ".join(texts.filter(codes == code).to_pylist())
        )
        lengths[first_row] = len(ngrams)
        counts_by_language.append(to_struct_array(gram=ngrams, occurrences=counts))
    return to_list_array(
        lengths_to_offsets(lengths), pa.concat_arrays(counts_by_language)
    )


def _pack_ngram(ngram: str) -> int:
    return sum(
        ord(character) << shift
        for character, shift in zip(ngram, _SHIFTS, strict=False)
    )


def _unpack_ngram(ngram: int) -> str:
    codes = [(ngram >> shift) % (1 << _CODE_POINT_BITS) for shift in _SHIFTS]
    return "".join(chr(code) for code in codes if code)
