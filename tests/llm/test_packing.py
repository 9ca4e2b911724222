"""Tests for cutting-stock plans against known optima and packed token ids against the tokenizer."""

from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderline.llm.cutting_stock import plan_bins, solve_relaxation
from orderline.llm.encoding import TOKEN_ID, Encoder
from orderline.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from orderline.llm.queries import PACKING_TOKENIZER, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import rows

TOKENIZER = get_tokenizer_path(PACKING_TOKENIZER)
FRAGMENTS = [
    *" \n\t\x85\xa0`'.,!$*1JÉßΣİ̌",
    "'s",
    "Word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def make_histogram(capacity, counts):
    return np.array([counts.get(width, 0) for width in range(capacity + 1)])


def numbers(ids):
    return np.frombuffer(ids, TOKEN_ID).tolist()


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        list(map(numbers, encoder.encode(pa.array(texts, pa.large_string()))))
        == expected
    )


def test_lp_relaxation_reaches_known_optimum():
    # The paper-mill example from Chvatal's "Linear Programming".
    _, pattern_counts = solve_relaxation(
        make_histogram(100, {45: 97, 36: 610, 31: 395, 14: 211})
    )
    assert pattern_counts.sum() == pytest.approx(452.25)


def test_plan_beats_first_fit_decreasing_at_any_scale():
    # First-fit decreasing needs 11 bins for every 9 in the optimal plan.
    demand = make_histogram(100, {51: 6, 27: 6, 26: 6, 23: 12})
    for scale in (1, 10**10):
        assert sum(num_bins for _, num_bins in plan_bins(demand * scale)) == 9 * scale


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**9)))
def test_plan_meets_demand_exactly_within_capacity(counts):
    demand = make_histogram(40, counts)
    plan = plan_bins(demand)
    assert (sum(pattern * num_bins for pattern, num_bins in plan) == demand).all()
    assert all(
        pattern @ np.arange(41) <= 40 and num_bins > 0 for pattern, num_bins in plan
    )


def test_packs_every_token_once_with_little_padding(spark, as_at_scale):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *[generate_text(n, 1 + n % 70) for n in range(500)],
        "again",
    ]
    ids = [*range(len(texts)), len(texts) - 1, None]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts += ["again", "no id"]
    pieces_df = chunk_documents(
        with_conflicting_columns(make_documents(spark, texts, ids)), TOKENIZER, 256, 2
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df), 256, length_classes=128
    )

    encoded = [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts
    ]
    expected = [
        (str(doc_id), start, len(token_ids), token_ids[start : start + 256])
        for doc_id, token_ids in zip(ids, encoded, strict=True)
        for start in range(0, len(token_ids), 256)
    ]
    packed_rows = packed_df.collect()
    pieces_by_sequence = defaultdict(list)
    actual = [
        (str(row.doc_id), row.start, row.doc_tokens, numbers(row.ids))
        for row in packed_rows
    ]
    assert sorted(actual) == sorted(expected)

    for piece in sorted(packed_rows, key=lambda piece: piece.offset):
        pieces_by_sequence[piece.sequence_id].append(piece)
    assert sorted(pieces_by_sequence) == list(range(len(pieces_by_sequence)))
    assert sum(map(len, encoded)) > 0.99 * 256 * len(pieces_by_sequence)
    for sequence in assemble_sequences(packed_df, 256, pad_id=7).collect():
        pieces = pieces_by_sequence[sequence.sequence_id]
        *offsets, num_tokens = accumulate(sequence.lengths, initial=0)
        padding = [7] * (256 - num_tokens) * (num_tokens.bit_count() > 1)
        assert [piece.offset for piece in pieces] == offsets
        assert (
            numbers(sequence.ids)
            == numbers(b"".join(piece.ids for piece in pieces)) + padding
        )


def test_packing_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        rows(
            pack_pieces(
                chunk_documents(make_documents(spark, []), TOKENIZER, 64, 2), 64
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(
            chunk_documents(
                make_documents(spark, [generate_text(1)]), TOKENIZER, 64, 2
            ),
            8,
        )
