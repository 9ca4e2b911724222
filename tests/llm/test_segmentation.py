"""Tests for segmentation sampling against exhaustive enumeration, and for round-trip decoding."""

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from orderline.llm.pieces import Vocabulary
from orderline.llm.queries import SEGMENTATION_MODEL, get_tokenizer_path
from orderline.llm.segmentation import decode_ids, sample_segmentations, sample_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import rows

MODEL = get_tokenizer_path(SEGMENTATION_MODEL)
ALPHA = 0.2


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(Path(MODEL).read_bytes())


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_file=MODEL)


def sample(vocabulary, texts, num_samples, seeds=None):
    seeds = np.arange(len(texts)) if seeds is None else np.array(seeds)
    return sample_texts(
        pa.array(texts, pa.large_string()), seeds, vocabulary, num_samples, ALPHA
    )


def enumerate_segmentations(vocabulary, processor, text):
    """Return a mapping from every segmentation of `text` to its probability."""

    def segment(suffix):
        if not suffix:
            yield ()
        for end in range(1, len(suffix) + 1):
            if piece_id := processor.piece_to_id(suffix[:end]):
                yield from ((piece_id, *tail) for tail in segment(suffix[end:]))

    segmentations = segment("▁" + text.replace(" ", "▁"))
    weights = {
        ids: math.exp(ALPHA * vocabulary.log_probs[list(ids)].sum())
        for ids in segmentations
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_exhaustive_sampling_returns_each_segmentation_once_with_its_probability(
    vocabulary, processor
):
    expected = enumerate_segmentations(vocabulary, processor, "the cat, ok")
    (samples,) = sample(vocabulary, ["the cat, ok"], len(expected) + 2)
    assert len(samples) == len(expected) > 100
    assert {tuple(s.ids): math.exp(s.log_prob) for s in samples} == pytest.approx(
        expected
    )
    assert {s.log_inclusion for s in samples} == {0}


def test_distribution_matches_sampling_without_replacement(vocabulary, processor):
    probabilities = enumerate_segmentations(vocabulary, processor, "at a")
    num_trials = 8000
    trials = sample(vocabulary, ["at a"] * num_trials, 3)
    observed_counts = Counter(
        tuple(tuple(s.ids) for s in samples) for samples in trials
    )
    for outcome, count in observed_counts.items():
        p1, p2, p3 = (probabilities[ids] for ids in outcome)
        expected = num_trials * p1 * p2 / (1 - p1) * p3 / (1 - p1 - p2)
        assert abs(count - expected) < 5 * math.sqrt(expected) + 3


def test_inclusion_probabilities_give_unbiased_estimates(vocabulary, processor):
    probabilities = enumerate_segmentations(vocabulary, processor, "the cat")
    mean_length = sum(
        len(ids) * probability for ids, probability in probabilities.items()
    )
    estimates = [
        sum(len(s.ids) * math.exp(s.log_prob - s.log_inclusion) for s in samples)
        for samples in sample(vocabulary, ["the cat"] * 4000, 5)
    ]
    assert np.mean(estimates) == pytest.approx(mean_length, rel=0.03)


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=8))
def test_text_round_trips_through_vocabulary_and_sentencepiece(
    vocabulary, processor, texts
):
    for text, samples in zip(texts, sample(vocabulary, texts, 3), strict=True):
        assert {vocabulary.decode(s.ids, [0, len(s.ids)])[0] for s in samples} == {text}
        assert {processor.decode(s.ids.tolist()) for s in samples} == {text}


def test_samples_depend_on_seed_but_not_on_batch(vocabulary):
    def get_ids(samples):
        return [s.ids.tolist() for s in samples]

    (unbatched,) = sample(vocabulary, [generate_text(1)], 3, [7])
    _, batched, reseeded = sample(
        vocabulary, [generate_text(2), generate_text(1), generate_text(1)], 3, [1, 7, 8]
    )
    assert get_ids(unbatched) == get_ids(batched) != get_ids(reseeded)


def test_encodes_edge_case_long_and_duplicate_rows_losslessly(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 30_000), "again", "again", "no id"]
    ids = [*range(len(texts) - 3), 50, 50, None]
    sampled_df = sample_segmentations(
        with_conflicting_columns(make_documents(spark, texts, ids)), MODEL
    )
    decoded_rows = sampled_df.withColumn("text", decode_ids("ids", MODEL)).collect()

    assert {(r.doc_id, r.text) for r in decoded_rows} == {
        (i, t or "") for i, t in zip(ids, texts)
    }
    assert all(r.round_trip for r in decoded_rows)
    assert [(r.ids, r.log_prob) for r in decoded_rows if r.doc_id == 0] == [([], 0)]
    assert list(
        Counter(tuple(r.ids) for r in decoded_rows if r.doc_id == 50).values()
    ) == [2, 2, 2]
    assert rows(sample_segmentations(make_documents(spark, []), MODEL)) == []


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = [None, [None], [-1], [10**6], [1, 2]]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "i array<int>")
    assert [text for (text,) in ids_df.select(decode_ids("i", MODEL)).collect()] == [
        None
    ] * 4 + [""]
