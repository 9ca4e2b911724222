"""Tests for Order MinHash and banded alignment against brute-force pairwise edit distance."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from orderline.llm import text_dedup
from orderline.llm.alignment import Aligner
from orderline.llm.order_minhash import OrderMinHash, hash_words, may_overlap, signature
from tests.llm.corpus import (
    brute_force_connected_components,
    make_documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import rows, values

SEQUENCES = st.lists(st.integers(0, 2), max_size=50)


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def words_of(*texts):
    return hash_words(pa.array(texts, pa.large_string()))


def sketch_match_rate(left, right, minhash=OrderMinHash(sketches=2000)):
    return np.equal(*minhash.keys(words_of(left, right))).mean()


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(SEQUENCES, SEQUENCES, st.integers(0, 30)), min_size=1, max_size=5
    )
)
def test_banded_edit_distance_matches_reference_within_limit(cases):
    aligner = Aligner(
        [np.array(words, np.uint32) for *pair, _ in cases for words in pair]
    )
    pairs = np.arange(2 * len(cases)).reshape(-1, 2).T
    limits = np.array([c[2] for c in cases])
    expected = [
        min(reference_edit_distance(left, right), limit + 1)
        for left, right, limit in cases
    ]
    assert aligner.distances(pairs, limits).tolist() == expected


def test_similarity_threshold_is_inclusive():
    text = generate_text(1, 100)
    pairs = np.array([[0, 0], [1, 2]])
    aligner = Aligner(
        words_of(
            text, replace_random_words(text, 0.2), replace_random_words(text, 0.21)
        )
    )
    assert aligner.are_similar(pairs, 0.8).tolist() == [True, False]
    assert aligner.spare_edits(pairs, 0.8).tolist() == [0, -1]


def test_sketches_are_sensitive_to_word_order_and_repeat_count():
    first = generate_text(1, 300)
    second = generate_text(2, 300)
    assert sketch_match_rate(first, first.upper().replace(" ", ", ")) == 1
    assert 0.4 < sketch_match_rate(f"{first} {second}", f"{second} {first}") < 0.55
    assert sketch_match_rate(f"{first} " * 2, f"{first} " * 8) < 0.1


def test_pairs_at_threshold_collide_and_pass_signature_filter():
    texts = [generate_text(n, (5, 10, 40, 300, 2000)[n % 5]) for n in range(200)]
    pairs = [(text, replace_random_words(text, 0.2, n)) for n, text in enumerate(texts)]
    assert (
        np.mean([sketch_match_rate(*pair, OrderMinHash()) > 0 for pair in pairs]) > 0.93
    )
    for pair in pairs:
        word_hashes = words_of(*pair)
        lengths = np.array([len(hashes) for hashes in word_hashes])
        assert may_overlap(list(map(signature, word_hashes)), lengths, [0], [1], 0.8)


def test_clusters_match_brute_force_pairwise_alignment(spark, as_at_scale):
    shared_prefix = generate_text("passage", 30)
    edit_chain = [generate_text("chain", 40)]
    for step in range(5):
        edit_chain.append(replace_random_words(edit_chain[-1], 0.1, step))
    texts = [
        *[f"{shared_prefix} {generate_text(n, 12 - n % 9)}" for n in range(36)],
        *[replace_random_words(generate_text("crowd", 40), 0.05, n) for n in range(40)],
        *[generate_text("copied", 40)] * 10,
        *edit_chain[::-1],
        *[generate_text(n + 100, 40) for n in range(8)],
    ]

    def are_near_duplicates(i, j):
        left, right = texts[i].split(), texts[j].split()
        has_word_overlap = len(set(left) & set(right)) > 15
        return has_word_overlap and 5 * reference_edit_distance(left, right) <= max(
            len(left), len(right)
        )

    clustered_df = text_dedup.cluster_near_duplicates(
        make_documents(spark, texts), block_rows=16
    )
    expected = brute_force_connected_components(len(texts), are_near_duplicates)
    assert rows(clustered_df, "doc_id", "class_id") == list(enumerate(expected))


def test_deduplication_handles_edge_case_long_and_duplicate_rows(spark):
    long_text = generate_text(1, 40_000)
    same_prefix_text = f"{long_text[: len(long_text) // 2]} {generate_text(2, 20_000)}"
    texts = [
        None,
        "",
        "?!",
        "?!",
        "...",
        "Hi",
        "hi!",
        long_text,
        replace_random_words(long_text, 0.01),
        same_prefix_text,
    ]
    texts += ["same"] * 4
    documents_df = with_conflicting_columns(
        make_documents(spark, texts, [*range(10), 10, 10, None, None])
    )
    deduplicated_df = text_dedup.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert values(deduplicated_df, "doc_id") == [0, 2, 4, 5, 7, 9, 10, None, None]


def test_empty_input_returns_no_clusters(spark):
    assert rows(text_dedup.cluster_near_duplicates(make_documents(spark, []))) == []
