"""Test rank-order n-gram profiles against a reference implementation and on unseen texts."""

import re
from collections import Counter

import pytest

from orderline.llm.language import identify_language, fit_language_profiles
from orderline.llm.queries import document_languages
from orderline.sources.tables import TableFolder
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, get_physical_plan, rows


def build_ngram_profile(texts, size):
    words = [
        f" {word} " for text in texts for word in re.findall(r"[^\W\d_]+", text.lower())
    ]
    counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    return sorted(counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], ngram))[
        :size
    ]


def nearest(text, profiles):
    doc_profile = build_ngram_profile([text], 40)
    distance, language = min(
        (
            sum(
                abs(ngrams.index(g) - n) if g in ngrams else 80
                for n, g in enumerate(doc_profile)
            ),
            language,
        )
        for language, ngrams in profiles.items()
    )
    return language, 1 - distance / len(doc_profile) / 80


def test_profiles_and_distances_match_reference_implementation(spark):
    languages = list(SYLLABLES) * 8
    texts = [
        generate_text(n, 40, language).title() + ", 42!"
        for n, language in enumerate(languages)
    ]
    labels = [*languages, None, "aa", "zz"]
    training_df = make_documents(spark, [*texts, "unlabelled", None, "7"], lang=labels)
    profiles = fit_language_profiles(training_df, 80)
    assert profiles == {
        language: build_ngram_profile(texts[n::3], 80)
        for n, language in enumerate(SYLLABLES)
    }

    unseen = [
        generate_text(99, num_words, language)
        for language in SYLLABLES
        for num_words in (3, 3, 20_000)
    ]
    result = identify_language(make_documents(spark, unseen), profiles, 40)
    expected = [(n, *nearest(text, profiles)) for n, text in enumerate(unseen)]
    assert_same_rows(rows(result, "doc_id", "lang_pred", "lang_score"), expected)
    assert [language for _, language, _ in expected] == sorted(list(SYLLABLES) * 3)
    assert "Exchange" not in get_physical_plan(result)


def test_texts_without_letters_are_undetermined_and_ties_break_alphabetically(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [None, "", "12 ²?", "漢字", "a"])
    )
    result = identify_language(docs, {"yy": ["a"], "xx": ["a"]})
    assert [r.lang_pred for r in result.collect()] == ["und", "und", "und", "xx", "xx"]
    assert set(rows(result, "lang_score", "score")) == {(0.0, "theirs")}


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = make_documents(spark, [], lang=[])
    profiles = fit_language_profiles(empty_df)
    assert rows(identify_language(make_documents(spark, ["word"]), profiles)) == [
        (0, "word", "und", 0)
    ]
    assert rows(identify_language(empty_df, profiles)) == []


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    predictions = document_languages(spark, sample_dir).where("held_out")
    with_labels = predictions.join(
        TableFolder(spark, sample_dir)["documents"], "doc_id"
    )
    correct = [
        predicted == label
        for predicted, label in rows(with_labels, "lang_pred", "lang")
    ]
    assert sum(correct) / len(correct) == pytest.approx(1, abs=0.02)
