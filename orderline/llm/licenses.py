"""Licence detection using automata compiled from templates."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    create_map,
    lit,
    transform,
)

from orderline.llm.automata import ANY_WORD, Automaton
from orderline.llm.batches import (
    ASCII_SEPARATORS,
    split_words,
    to_struct_array,
    text_udf,
)
from orderline.llm.license_templates import CONFIDENCE_BY_KIND, TEMPLATES, Template

_MATCH = pa.struct(
    {"label": pa.utf8(), "kind": pa.utf8(), "start": pa.int64(), "end": pa.int64()}
)
_SCAN_TYPE = """struct<
    n_words: bigint, matches: array<struct<label: string, kind: string, start: bigint, end: bigint>>
>"""


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Add `n_words` and `license_matches`, an array of all template matches in the text.

    Each match has the template's `label` and `kind`, and zero-based word offsets `start` and `end`
    (exclusive). Matches are sorted by start, then by template order. Matches of different templates
    may overlap. Only the longest match is kept for each template and end offset.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Null
    or empty texts have no words and no matches. Each row is scanned in full and independently,
    without a shuffle. Existing columns with the output names are overwritten.
    """
    scan = text_udf(_Scanner(templates).scan, _SCAN_TYPE)("text")
    return documents.withColumns(
        {"n_words": scan["n_words"], "license_matches": scan["matches"]}
    )


def license_labels(matches: Column) -> Column:
    """Return the sorted, distinct labels of the matches."""
    return array_sort(array_distinct(matches["label"]))


def license_confidence(matches: Column) -> Column:
    """Return the highest confidence (0 to 1) among the matches, or 0 if there are none."""
    confidence_map = create_map(
        *[lit(part) for entry in CONFIDENCE_BY_KIND.items() for part in entry]
    )
    max_confidence = array_max(
        transform(matches, lambda match: confidence_map[match["kind"]])
    )
    return coalesce(max_confidence, lit(0.0))


class _Scanner:
    """Template matcher that runs automata only where a template's two-word prefix occurs."""

    def __init__(self, templates: Sequence[Template]):
        self.by_first_word: dict[str, list[tuple[Template, Automaton]]] = {}
        prefixes = set()
        for template in templates:
            automaton = Automaton(template.markup)
            for first in automaton.expected(automaton.start):
                self.by_first_word.setdefault(first, []).append((template, automaton))
                second_words = automaton.expected(
                    automaton.step(automaton.start, first)
                )
                prefixes |= {(first, second) for second in second_words}

        # Index 0, `ANY_WORD`, is also the fallback for words that appear in no prefix.
        self.opening_words = sorted({ANY_WORD}.union(*prefixes))
        word_to_id = {word: index for index, word in enumerate(self.opening_words)}
        self.is_opening = np.zeros((len(word_to_id), len(word_to_id)), bool)
        for first, second in prefixes:
            self.is_opening[word_to_id[first], word_to_id[second]] = True
        self.is_opening |= self.is_opening[:, :1]

    def scan(self, texts: pa.Array) -> pa.Array:
        words = split_words(pc.ascii_lower(texts), ASCII_SEPARATORS)
        code_to_id = pc.index_in(
            words.vocabulary, pa.array(self.opening_words, pa.large_string())
        )
        word_ids = np.append(code_to_id.fill_null(0).to_numpy()[words.codes], 0)
        starts = np.flatnonzero(self.is_opening[word_ids[:-1], word_ids[1:]])
        rows = np.searchsorted(words.offsets, starts, "right") - 1

        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        matches_by_row = [{} for _ in range(len(texts))]
        for start, row in zip(starts.tolist(), rows.tolist(), strict=True):
            remaining_codes = words.codes[start : words.offsets[row + 1]]
            match_start = start - words.offsets[row]
            for template, automaton in self.by_first_word[
                vocabulary[remaining_codes[0]]
            ]:
                if length := automaton.longest_match(
                    vocabulary[code] for code in remaining_codes
                ):
                    match = (
                        template.label,
                        template.kind,
                        match_start,
                        match_start + length,
                    )
                    matches_by_row[row].setdefault(
                        (template, match_start + length), match
                    )
        matches = pa.array(
            [list(by_end.values()) for by_end in matches_by_row], pa.list_(_MATCH)
        )
        return to_struct_array(n_words=np.diff(words.offsets), matches=matches)
