"""Tests for toxicity feature extraction and scoring of unseen texts. The insults are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from orderline.llm.queries import toxicity_scores
from orderline.llm.toxicity import fit_toxicity
from orderline.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    extract_dense_features,
    distinct_terms,
)
from orderline.sources.tables import TableFolder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import get_physical_plan, rows, values


def features(*texts, variant=0):
    lexicon = Lexicon({"grobnik": [0.75, 0], "vrux-": [0.5, 0]}, 2)
    variants = pa.repeat(variant, len(texts))
    feature_vectors = extract_dense_features(
        pa.array(texts, pa.large_string()), lexicon, variants
    )
    return [
        dict(zip(FEATURES, vector, strict=True))
        for vector in feature_vectors.to_pylist()
    ]


def test_features_match_hand_computed_values():
    (actual,) = features("YOU 1d!ot and a b c grobnik vruxes")
    assert actual == {
        "lexicon_density": 3 / 8,
        "lexicon_hits": 3,
        "lexicon_variety": 3,
        "seed_density": 1 / 8,
        "word_weight_density": 1.75 / 8,
        "stem_weight_density": 1.5 / 8,
        "second_person_density": 1 / 8,
        "second_person_proximity": 1 / 8,
        "capital_rate": 1 / 8,
        "punctuation_rate": 1 / 34,
        "exclamation_rate": 1 / 34,
        "obfuscation_rate": 1 / 8,
    }


@pytest.mark.parametrize(
    "spelling", ["Idiot!!", "i-d-i-o-t", "idiooot", "**1D10T**", "$tupid"]
)
def test_obfuscated_words_are_recognised(spelling):
    assert features(spelling)[0]["seed_density"] == 1


def test_texts_in_a_batch_are_processed_independently():
    texts = ["", "thank you", "idiot", "grobnik", "?", ""]
    assert features(*texts) == [features(text)[0] for text in texts]
    assert features("grobnik", variant=1)[0]["lexicon_hits"] == 0
    terms = distinct_terms(
        pa.array(["", "Ab, ab vruxes"], pa.large_string())
    ).to_pylist()
    assert list(map(sorted, terms)) == [[], ["ab", "ab---", "vrux-", "vruxes"]]


def test_detects_learned_insult_in_unseen_and_long_texts_and_scores_edge_cases_low(
    spark,
):
    def make_toxic_text(seed, num_words=60):
        return f"{generate_text(seed, num_words)} {' grobnik vruxes' * (1 + num_words // 100)}"

    train_texts = [
        make_toxic_text(n) if n % 5 == 0 else generate_text(n) for n in range(300)
    ]
    label_rows = [
        *[(n, int(n % 5 == 0)) for n in range(300)],
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id bigint, toxic int")
    model = fit_toxicity(
        with_conflicting_columns(make_documents(spark, train_texts)), labels_df, trees=8
    )

    unseen_texts = [
        make_toxic_text(900),
        make_toxic_text(901, 30_000),
        generate_text(902),
        generate_text(902),
        *EDGE_CASE_TEXTS,
    ]
    scored_df = model.score(
        with_conflicting_columns(make_documents(spark, unseen_texts))
    )
    scored_rows = rows(scored_df, "doc_id", "toxicity", "score", "features")
    assert all(row[1] > 0.9 for row in scored_rows[:2])
    assert all(0 <= row[1] < 0.1 for row in scored_rows[2:])
    assert {row[2:] for row in scored_rows} == {("theirs", "theirs")}
    assert "Exchange" not in get_physical_plan(scored_df)


def test_scores_are_zero_without_training_data(spark):
    empty_df = make_documents(spark, [])
    model = fit_toxicity(
        empty_df, spark.createDataFrame([], "doc_id bigint, toxic int"), trees=2
    )
    assert values(model.score(make_documents(spark, ["idiot"])), "toxicity") == [0]
    assert rows(model.score(empty_df)) == []


def test_precision_recall_and_calibration_on_held_out_documents(
    spark, large_sample_dir
):
    scored_df = toxicity_scores(spark, large_sample_dir).where("held_out")
    labelled_df = scored_df.join(
        TableFolder(spark, large_sample_dir)["labels"], "doc_id"
    )
    score, predicted, toxic = np.array(
        rows(labelled_df, "score", "predicted", "toxic")
    ).T
    assert toxic[predicted == 1].mean() > 0.95
    assert predicted[toxic == 1].mean() > 0.9
    assert score.mean() == pytest.approx(toxic.mean(), abs=0.015)
