"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the table directory. Every
stage except the last preserves the input columns. All stages return an empty result for empty
input, and extra columns pass through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, inline, length, size, struct, when

from orderline.llm import queries as settings
from orderline.llm.language import (
    UNDETERMINED,
    identify_language,
    fit_language_profiles,
)
from orderline.llm.packing import chunk_documents, pack_pieces
from orderline.llm.sanitising import sanitise
from orderline.llm.text_dedup import drop_near_duplicates
from orderline.llm.toxicity import fit_toxicity
from orderline.sources.tables import TableFolder
from orderline.sources.workspace import scratch_folder

MIN_LANGUAGE_SCORE = 0.25


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fitted on the labels in `sf_dir`. Null texts are kept."""
    tables = TableFolder(spark, sf_dir)
    scored = fit_toxicity(tables["documents"], tables["labels"]).score(
        _wrap_documents(docs)
    )
    return scored.where(col("toxicity") < settings.TOXICITY_THRESHOLD).select(
        "document.*"
    )


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no language profile or contain no letters.

    Profiles are fitted on the documents in `sf_dir`. If none of those has a language label, the
    input is returned unchanged.
    """
    profiles = fit_language_profiles(TableFolder(spark, sf_dir)["documents"])
    if not profiles:
        return docs
    is_known = (col("lang_pred") != UNDETERMINED) & (
        col("lang_score") >= MIN_LANGUAGE_SCORE
    )
    return (
        identify_language(_wrap_documents(docs), profiles)
        .where(is_known)
        .select("document.*")
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row for the first document of each cluster."""
    return drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact identifiers and the terms that reveal them, updating `n_chars` for changed texts."""
    document = col("document")
    text = col("sanitised_text")
    redacted = document.withField("text", text)
    if "n_chars" in docs.columns:
        redacted = redacted.withField(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )
    output_doc = when(size("spans") > 0, redacted).otherwise(document)
    return sanitise(_wrap_documents(docs)).select(inline(array(output_doc)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, checksum and packed position."""
    tokenizer_path = settings.get_tokenizer_path(settings.PACKING_TOKENIZER)
    chunks = chunk_documents(
        docs, tokenizer_path, settings.SEQUENCE_TOKENS, settings.END_OF_DOCUMENT_ID
    )
    return pack_pieces(chunks, settings.SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("near_duplicates", drop_copies),
    ("personal_data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing the output of each."""
    docs = TableFolder(spark, sf_dir)["documents"]
    scratch = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = scratch.write(name, stage(spark, docs, sf_dir))
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select `text` and the full row as a struct, avoiding collisions with operator columns."""
    return docs.select("text", struct("*").alias("document"))
