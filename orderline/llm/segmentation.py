"""SentencePiece encoding and decoding, with several distinct sampled segmentations per text.

Training on multiple segmentations of a text makes a model robust to how words are tokenised (Kudo,
2018). Sampling without replacement avoids duplicate samples. Weighting each sample by its
probability divided by its inclusion probability keeps averages over the samples unbiased.
"""

from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from orderline.llm.batches import (
    to_list_array,
    splitmix64,
    lengths_to_offsets,
    positions_in_runs,
    iter_text_slices,
)
from orderline.llm.gumbel_search import GumbelSearch, Sample
from orderline.llm.lattice import Lattice
from orderline.llm.pieces import Vocabulary

_SLICE_BYTES = 4 << 20
_SAMPLE_SCHEMA = """
    doc_id bigint, sample int, ids array<int>, log_prob double, log_inclusion double,
    round_trip boolean
"""


def sample_segmentations(
    documents: DataFrame,
    model_file: str,
    num_samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample `num_samples` distinct segmentations of each full text, or all if fewer exist.

    Returns one row per `doc_id` and zero-based `sample`, with the token `ids`; `log_prob`, the log
    probability among all segmentations; `log_inclusion`, the log inclusion probability; and
    `round_trip`, whether the ids decode to the original text. A larger `alpha` favours the most
    likely segmentations.

    Sampling depends only on `seed`, the id and the text, so task retries and duplicate rows give
    identical results. Rows with a null id share one key. A null or empty text has a single empty
    segmentation. Other columns are ignored, and no shuffle is needed.
    """
    vocabulary = Vocabulary(Path(model_file).read_bytes())

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, doc_ids, seeds in iter_text_slices(batch.columns, _SLICE_BYTES):
                text_samples = sample_texts(
                    texts, seeds.to_numpy(), vocabulary, num_samples, alpha
                )
                yield _build_sample_batch(doc_ids, texts, text_samples, vocabulary)

    doc_id = col("doc_id").cast("long")
    seeded_docs = documents.select(
        "text", doc_id, xxhash64(lit(seed), doc_id).alias("seed")
    )
    return seeded_docs.mapInArrow(segment_batches, _SAMPLE_SCHEMA)


def decode_ids(ids: Column | str, model_file: str) -> Column:
    """Decode token ids to text. Returns null for a null array or any null or out-of-range id."""
    vocabulary = Vocabulary(Path(model_file).read_bytes())

    def decode_row(tokens: np.ndarray | None) -> str | None:
        if tokens is None or not np.all(
            (tokens >= 0) & (tokens < len(vocabulary.spellings))
        ):
            return None
        return vocabulary.decode(
            tokens.astype(np.int64), lengths_to_offsets([len(tokens)])
        )[0]

    @arrow_udf("string")
    def decode_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            map(decode_row, batch.to_numpy(zero_copy_only=False)), pa.string()
        )

    return decode_batch(ids)


def sample_texts(
    texts: pa.Array,
    seeds: np.ndarray,
    vocabulary: Vocabulary,
    num_samples: int,
    alpha: float,
) -> list[list[Sample]]:
    """Sample segmentations for each text in a batch, using one shared lattice."""
    lattice = Lattice(texts, vocabulary, alpha)
    draws = [
        lattice.draw_paths(splitmix64(seeds) + np.uint64(i)) for i in range(num_samples)
    ]
    return [
        GumbelSearch(lattice, text_index, draws, seed).samples()
        for text_index, seed in enumerate(seeds.tolist())
    ]


def _build_sample_batch(
    doc_ids: pa.Array,
    texts: pa.Array,
    text_samples: list[list[Sample]],
    vocabulary: Vocabulary,
) -> pa.RecordBatch:
    row_indices = np.repeat(
        np.arange(len(texts)), [len(samples) for samples in text_samples]
    )
    ids, log_probs, log_inclusions = zip(
        *chain.from_iterable(text_samples), strict=True
    )
    ids, offsets = np.concatenate(ids), lengths_to_offsets(
        [len(tokens) for tokens in ids]
    )
    decoded = pa.array(vocabulary.decode(ids, offsets), texts.type)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_indices),
            "sample": positions_in_runs(row_indices).astype(np.int32),
            "ids": to_list_array(offsets, ids),
            "log_prob": np.array(log_probs),
            "log_inclusion": np.array(log_inclusions),
            "round_trip": pc.equal(decoded, texts.take(row_indices)),
        }
    )
