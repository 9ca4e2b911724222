"""Redaction of personal data and of the terms that disclose it.

Masking an address is not enough if a rare name nearby always co-occurs with it. Following
Sanchez and Batet, "C-sanitized" (2016), a protected entity c has information content
IC(c) = -log p(c), of which a term t discloses PMI(c; t) = log p(c | t) - log p(c). Probabilities
are relative document frequencies. A term that discloses too much about an entity in the same
document is generalised, or removed if its generalisation still discloses too much.

The implementation uses only DataFrame operations. Duplicate texts are processed once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_union,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    format_string,
    greatest,
    inline,
    isnull,
    least,
    left,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    posexplode,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    upper,
    when,
)

from orderline.llm.columns import fingerprint, let, text_or_empty
from orderline.llm.identifiers import IDENTIFIER_PATTERNS, IdentifierPattern
from orderline.operators.frames import unused_column_name, union_all
from orderline.operators.joins import fits_broadcast, lookup_join
from orderline.sources.tables import TableFolder
from orderline.sources.workspace import materialize, temporary_folder

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"

_WORD = IdentifierPattern(TERM_KIND, r"[\p{L}\p{M}\p{N}]++")
_TERM_SPAN = "struct<start: bigint, end: bigint, replacement: string>"
_SPAN_FIELDS = ("kind", "start", "end", "replacement")


def first_letters(term: Column) -> Column:
    """Generalise a term to a prefix and a wildcard, e.g. `kowalski` to `kow*`."""
    return concat(left(term, least(lit(3), length(term) - 1)), lit("*"))


@dataclass(frozen=True)
class RedactionPolicy:
    """The identifiers to protect and the thresholds for redacting related terms.

    A term is unsafe if it discloses at least `max_disclosure` of an entity's information content;
    at 1, only terms that never occur without the entity are unsafe. The two must co-occur in at
    least `min_texts` distinct texts, since one co-occurrence is no evidence for a rare word.
    `generalise` maps a lower-case term to a broader one, for example through a taxonomy lookup.
    """

    identifiers: Sequence[IdentifierPattern] = IDENTIFIER_PATTERNS
    max_disclosure: float = 0.95
    min_texts: int = 3
    generalise: Callable[[Column], Column] = first_letters


DEFAULT_POLICY = RedactionPolicy()


def sanitise(
    documents: DataFrame, policy: RedactionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add `spans`, the text ranges to redact, and the resulting `sanitised_text`.

    Each span has a `kind` (an identifier kind or `term`), zero-based `start` and exclusive `end`
    offsets in code points, and a `replacement`. Spans are sorted by start, then by kind in policy
    order. They may overlap; a span nested inside another has no effect on the output text.

    Documents without identifiers, including null and empty texts, are unchanged and have no spans.
    Duplicate rows count towards the probabilities and are preserved in the output.
    Only the `text` column is read. Existing columns with the output names are overwritten.
    """
    texts = documents.select(text_or_empty().alias("text"))
    with temporary_folder(documents.sparkSession, "sanitising") as scratch:
        pii_texts = scratch.write("exposed", _texts_with_identifiers(texts, policy))
        mentions = scratch.write(
            "mentions", _find_identifiers(pii_texts, policy.identifiers)
        )
        spans = mentions.withColumn("replacement", format_string("[%s]", upper("kind")))
        entities = _find_recurring_entities(pii_texts, mentions, policy, scratch)
        if entities is not None:
            unsafe_terms = _find_unsafe_terms(
                texts, pii_texts, entities, policy, scratch
            )
            term_spans = _find_term_spans(
                pii_texts, scratch.write("unsafe", unsafe_terms), policy
            )
            spans = spans.drop("value").unionByName(term_spans)
        edits = materialize(_group_edits_by_text(spans, policy), "sanitising_edits")

    edits_col = unused_column_name(documents, "edits")
    spans = transform(
        edits_col, lambda edit: struct(*[edit[f].alias(f) for f in _SPAN_FIELDS])
    )
    redacted = when(isnull(edits_col), col("text")).otherwise(
        _apply_edits(col(edits_col))
    )
    return (
        _join_edits(documents, edits.withColumnRenamed("edits", edits_col), policy)
        .withColumns({"spans": coalesce(spans, array()), "sanitised_text": redacted})
        .drop(edits_col)
    )


def _has_identifier(policy: RedactionPolicy) -> Column:
    return reduce(
        or_,
        [identifier.occurs_in(text_or_empty()) for identifier in policy.identifiers],
    )


def _texts_with_identifiers(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return each distinct `text` containing an identifier, with `text_id` and a `copies` count."""
    pii_texts = texts.where(_has_identifier(policy))
    distinct_texts = pii_texts.groupBy("text").agg(count("*").alias("copies"))
    return distinct_texts.withColumn("text_id", fingerprint(col("text")))


def _join_edits(
    documents: DataFrame, edits: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Left-join edits to documents, without shuffling the majority that have no identifiers."""
    join_key = unused_column_name(documents, "text_id")
    keyed = documents.withColumn(join_key, fingerprint(text_or_empty()))
    edits = edits.withColumnRenamed("text_id", join_key)
    if fits_broadcast(edits):
        return lookup_join(keyed, edits, [join_key]).drop(join_key)
    pii_docs = lookup_join(
        keyed.where(_has_identifier(policy)), edits, [join_key], keys_like=keyed
    )
    clean_docs = documents.where(~_has_identifier(policy))
    return clean_docs.unionByName(pii_docs.drop(join_key), allowMissingColumns=True)


def _find_identifiers(
    texts: DataFrame, identifiers: Sequence[IdentifierPattern]
) -> DataFrame:
    """Return one row per valid match, with `text_id`, `kind`, `value`, `start` and `end`.

    Spark's regex extraction does not return offsets, so they are computed as a running sum of the
    lengths of the matches and the gaps between them.
    """

    def find_candidates(identifier: IdentifierPattern) -> DataFrame:
        pairs = posexplode(_matches_and_gaps(identifier))
        matches = texts.select("text_id", pairs.alias("place", "pair"))
        return matches.select(
            "text_id", lit(identifier.kind).alias("kind"), "place", "pair.*"
        )

    value = col("value")
    running_window = Window.partitionBy("text_id", "kind").orderBy("place")
    end = F.sum(col("gap") + length(value)).over(running_window)
    validity_checks = [
        when(col("kind") == p.kind, p.is_valid(value)) for p in identifiers
    ]
    return (
        union_all(map(find_candidates, identifiers))
        .where(value.isNotNull())
        .select(
            "text_id",
            "kind",
            value,
            (end - length(value)).alias("start"),
            end.alias("end"),
        )
        .where(coalesce(*validity_checks))
    )


def _matches_and_gaps(identifier: IdentifierPattern) -> Column:
    """Pair each matched `value` with the preceding `gap` length. The trailing gap comes last."""
    gaps = transform(split("text", identifier.pattern), lambda gap: length(gap))
    return arrays_zip(
        identifier.candidates(col("text")).alias("value"), gaps.alias("gap")
    )


def _terms(policy: RedactionPolicy) -> Column:
    """Explode `text` into its distinct words and their distinct generalisations."""

    def add_generalisations(words: Column) -> Column:
        return array_union(
            words, transform(words, lambda word: policy.generalise(word))
        )

    words = transform(_WORD.candidates(col("text")), lambda word: lower(word))
    return explode(let(array_distinct(words), add_generalisations)).alias("term")


def _find_unsafe_terms(
    texts: DataFrame,
    pii_texts: DataFrame,
    entities: DataFrame,
    policy: RedactionPolicy,
    scratch: TableFolder,
) -> DataFrame:
    """Return the (`text_id`, `term`) pairs that disclose too much about an entity in that text."""
    num_docs = max(texts.count(), 1)

    def is_unsafe(joint_count: Column, entity_count: Column) -> Column:
        information_content = log(num_docs / entity_count)
        pmi = log(joint_count / col("with_term")) + information_content
        return (pmi > 0) & (pmi >= policy.max_disclosure * information_content)

    def count_cooccurrences(df: DataFrame, *keys: str) -> DataFrame:
        counts = F.sum("copies").alias("together"), count("*").alias("texts")
        return df.groupBy(*keys).agg(*counts).where(col("texts") >= policy.min_texts)

    # Prune most terms with an upper bound before generating pairs: they would be safe even if all
    # of their texts that contain an identifier mentioned the same very rare entity.
    occurrences = pii_texts.select("text_id", "copies", _terms(policy))
    doc_freqs = (
        texts.select(_terms(policy)).groupBy("term").agg(count("*").alias("with_term"))
    )
    candidates = count_cooccurrences(occurrences, "term").join(doc_freqs, "term")
    candidates = candidates.where(is_unsafe(col("together"), lit(policy.min_texts)))
    candidates = scratch.write("suspects", candidates.select("term", "with_term"))

    pairs = lookup_join(occurrences, candidates, ["term"], "inner").join(
        entities, "text_id"
    )
    pairs = scratch.write("pairs", pairs)
    unsafe_pairs = count_cooccurrences(
        pairs, "entity", "term", "with_entity", "with_term"
    )
    unsafe_pairs = unsafe_pairs.where(is_unsafe(col("together"), col("with_entity")))
    unsafe_pairs = scratch.write("telling", unsafe_pairs.select("entity", "term"))
    unsafe_terms = lookup_join(pairs, unsafe_pairs, ["entity", "term"], "left_semi")
    return unsafe_terms.select("text_id", "term").distinct()


def _find_recurring_entities(
    pii_texts: DataFrame,
    mentions: DataFrame,
    policy: RedactionPolicy,
    scratch: TableFolder,
) -> DataFrame | None:
    """Return `text_id`, `entity` and `with_entity` (its document count) for recurring entities.

    Entities that occur in exactly the same texts, as in a copied directory, are disclosed by the
    same terms, so only one representative is kept. Returns None if no entity reaches `min_texts`.
    """
    text_entities = mentions.select(
        "text_id", lower("value").alias("entity")
    ).distinct()
    entity_stats = (
        text_entities.join(pii_texts.select("text_id", "copies"), "text_id")
        .groupBy("entity")
        .agg(
            count("*").alias("texts"),
            F.sum("copies").alias("with_entity"),
            struct(bit_xor("text_id.high"), bit_xor("text_id.low")).alias("text_set"),
        )
        .where(col("texts") >= policy.min_texts)
    )
    deduped = entity_stats.groupBy("text_set", "with_entity").agg(
        F.min("entity").alias("entity")
    )
    entities = scratch.write("entities", deduped.drop("text_set"))
    return (
        None
        if entities.isEmpty()
        else lookup_join(text_entities, entities, ["entity"], "inner")
    )


def _find_term_spans(
    pii_texts: DataFrame, unsafe_terms: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return a span per unsafe term occurrence, replaced by its generalisation if that is safe."""
    generalised = unsafe_terms.withColumn("broader", policy.generalise(col("term")))
    removals = unsafe_terms.toDF("text_id", "broader").withColumn(
        "removal", lit(REDACTION_PLACEHOLDER)
    )
    map_entry = struct(
        "term", coalesce("removal", "broader", lit(REDACTION_PLACEHOLDER))
    )
    replacements = (
        generalised.join(removals, ["text_id", "broader"], "left")
        .groupBy("text_id")
        .agg(map_from_entries(collect_list(map_entry)).alias("replacements"))
    )

    def accumulate_spans(acc: Column, word: Column) -> Column:
        start = acc["end"] + word["gap"]
        end = start + length(word["value"])
        replacement = try_element_at("replacements", lower(word["value"]))
        appended = concat(
            acc["spans"], array(struct(start, end, replacement).cast(_TERM_SPAN))
        )
        spans = when(replacement.isNull(), acc["spans"]).otherwise(appended)
        return struct(end.alias("end"), spans.alias("spans"))

    initial = struct(lit(0), array()).cast(
        f"struct<end: int, spans: array<{_TERM_SPAN}>>"
    )
    spans = aggregate(_matches_and_gaps(_WORD), initial, accumulate_spans)["spans"]
    term_spans = pii_texts.join(replacements, "text_id").select(
        "text_id", inline(spans)
    )
    return term_spans.withColumn("kind", lit(TERM_KIND))


def _group_edits_by_text(spans: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Collect each text's sorted spans, adding `covered`, the maximum end of preceding spans."""
    kinds = lit([*(identifier.kind for identifier in policy.identifiers), TERM_KIND])
    preceding = Window.partitionBy("text_id").orderBy("start", "order")
    preceding = preceding.rowsBetween(Window.unboundedPreceding, -1)
    edit = struct("start", "order", "end", "kind", "replacement", "covered")
    return (
        spans.withColumn("order", array_position(kinds, col("kind")))
        .withColumn("covered", coalesce(F.max("end").over(preceding), lit(0)))
        .where((col("kind") != TERM_KIND) | (col("end") > col("covered")))
        .groupBy("text_id")
        .agg(sort_array(collect_list(edit)).alias("edits"))
    )


def _apply_edits(edits: Column) -> Column:
    """Apply edits to `text`, splitting it first because each `substr` would scan from the start."""

    def join_segments(characters: Column) -> Column:
        def build_segment(edit: Column) -> Column:
            gap = greatest(edit["start"] - edit["covered"], lit(0))
            gap_text = array_join(F.slice(characters, edit["covered"] + 1, gap), "")
            return when(
                edit["end"] > edit["covered"], concat(gap_text, edit["replacement"])
            )

        return array_join(transform(edits, build_segment), "")

    tail = substr(col("text"), array_max(edits["end"]) + 1)
    return concat(let(split("text", ""), join_segments), tail)
