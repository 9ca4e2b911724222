"""Queries that run each operator on a folder of tables with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from orderline.llm import language, licenses, packing, sanitising, sharding
from orderline.llm.columns import text_or_empty
from orderline.llm.embedding_dedup import find_embedding_components
from orderline.llm.license_templates import MENTION
from orderline.llm.neighbours import find_nearest_neighbours
from orderline.llm.segmentation import sample_segmentations
from orderline.llm.text_dedup import cluster_near_duplicates
from orderline.llm.toxicity import fit_toxicity
from orderline.sources.tables import TableFolder

SEGMENTATION_MODEL = "piece_bpe_32k.model"
DUPLICATE_COSINE_THRESHOLD = 0.93
NUM_SHARDS = 24
TOXICITY_THRESHOLD = 0.7
QUERY_ID_STEP = 50
NUM_NEIGHBOURS = 5
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"


def get_tokenizer_path(name: str) -> str:
    """Resolve a tokenizer file name against the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece encodings per document, each with a round-trip check."""
    return sample_segmentations(
        _read_documents(spark, data_dir), get_tokenizer_path(SEGMENTATION_MODEL)
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label and select one to keep per cluster."""
    return find_embedding_components(
        TableFolder(spark, data_dir)["embeddings"], DUPLICATE_COSINE_THRESHOLD
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of five folds is `held_out` from training."""
    documents = _read_documents(spark, data_dir).withColumn(
        "held_out", _assign_fold(5) == 0
    )
    profiles = language.fit_language_profiles(documents.where(~col("held_out")))
    predictions = language.identify_language(documents, profiles)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", col("lang_score").alias("score")
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and select one to keep per cluster."""
    return cluster_near_duplicates(_read_documents(spark, data_dir)).drop("n_rows")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in 24 byte-balanced shards, with its size and checksum.

    `grown_shard` is null because balancing by bytes moves rows across all shards when one is added.
    """
    return sharding.shard_documents(
        _read_documents(spark, data_dir), NUM_SHARDS
    ).select(
        "doc_id",
        sharding.document_size().alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A third of the labels are `held_out` from training."""
    documents = _read_documents(spark, data_dir)
    held_out = _assign_fold(3) == 1
    model = fit_toxicity(
        documents, TableFolder(spark, data_dir)["labels"].where(~held_out)
    )
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each with an id divisible by 50."""
    is_query = col("vec_id") % QUERY_ID_STEP == 0
    return find_nearest_neighbours(
        TableFolder(spark, data_dir)["embeddings"], is_query, NUM_NEIGHBOURS
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licences in each document. The `base` columns cover only mentions of licence names."""
    matches = col("license_matches")
    mentions = F.filter(matches, lambda match: match["kind"] == MENTION)
    return licenses.scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions["start"]).alias("first_word"),
        array_max(mentions["start"]).alias("last_word"),
        array_join(licenses.license_labels(mentions), ",").alias("base_labels"),
        array_join(licenses.license_labels(matches), ",").alias("labels"),
        licenses.license_confidence(matches).alias("score"),
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of identifiers and disclosing terms per document, without their values."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    identifiers = F.filter("spans", lambda span: span["kind"] != sanitising.TERM_KIND)
    return sanitising.sanitise(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            count_spans(p.kind).alias(f"n_{p.kind}")
            for p in sanitising.IDENTIFIER_PATTERNS
        ],
        sha2(format_spans(identifiers), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's position in 4,096-token sequences, with a checksum instead of its ids."""
    chunks = packing.chunk_documents(
        _read_documents(spark, data_dir),
        get_tokenizer_path(PACKING_TOKENIZER),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    chunk_metadata = chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    return packing.pack_pieces(chunk_metadata, SEQUENCE_TOKENS)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir)["documents"]


def _assign_fold(num_folds: int) -> Column:
    """Assign a fold from the CRC32 of `doc_id`, so that other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
