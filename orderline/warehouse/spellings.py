"""Find city spelling variants that split a destination and its rates across dimension rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    left,
    length,
    lit,
    lower,
    sequence,
    struct,
    substr,
)

from orderline.functions.hashing import row_fingerprint
from orderline.functions.nulls import all_not_null
from orderline.operators.components import connected_components
from orderline.operators.frames import alias_columns
from orderline.operators.joins import lookup_join
from orderline.schema import DESTINATION_ATTRIBUTES
from orderline.sources.workspace import checkpoint, materialize

_DESTINATION_COLUMNS = tuple(DESTINATION_ATTRIBUTES.values())
_STATE_KEY_COLUMNS = _DESTINATION_COLUMNS[:-1]


def destination_spelling_groups(geography: DataFrame, staging: DataFrame) -> DataFrame:
    """Return each stored or staged destination with its group's size and canonical city name.

    Two cities in the same state share an edge if their case-insensitive Levenshtein distance is
    at most 1. Each connected component is a group, and its `main_city` is the spelling with the
    most staged lines. Destinations with a null attribute are excluded.
    """
    staged = staging.select(
        *alias_columns(DESTINATION_ATTRIBUTES), lit(1).alias("lines")
    )
    destinations = checkpoint(
        staged.union(geography.select(*_DESTINATION_COLUMNS, lit(0)))
        .where(all_not_null(*_DESTINATION_COLUMNS))
        .groupBy(*_DESTINATION_COLUMNS)
        .agg(F.sum("lines").alias("line_count"), lower("city").alias("spelling"))
        .withColumn("node", row_fingerprint([*_STATE_KEY_COLUMNS, "spelling"]))
    )
    edges = _build_single_edit_edges(
        destinations.select(*_STATE_KEY_COLUMNS, "spelling", "node").distinct()
    )
    with_components = destinations.join(connected_components(edges), "node", "left")
    clustered = with_components.withColumn("root", coalesce("root", "node"))

    most_frequent = F.min(struct(-col("line_count"), "city"))
    groups = clustered.groupBy("root").agg(
        count("*").alias("group_size"), most_frequent["city"].alias("main_city")
    )
    enriched = lookup_join(clustered, materialize(groups, "spelling_groups"), ["root"])
    return enriched.select(
        *_DESTINATION_COLUMNS, "line_count", "group_size", "main_city"
    )


def _build_single_edit_edges(spellings: DataFrame) -> DataFrame:
    """Build edges connecting all spellings within edit distance 1, without pairwise comparison.

    A spelling yields one pattern per position where a wildcard can be substituted or inserted:
    `ab` yields `*b`, `a*`, `*ab`, `a*b` and `ab*`. Two spellings are within one edit if and only if
    they share a pattern, so an edge from each to the pattern's minimum node connects them all.
    """
    spelling = col("spelling")
    position = col("place")
    patterns = (
        spellings.withColumn("place", explode(sequence(lit(0), length(spelling))))
        .withColumn("resumes", explode(array(position, position + 1)))
        .where(col("resumes") <= length(spelling))
        .withColumn("head", left(spelling, position))
        .withColumn("tail", substr(spelling, col("resumes") + 1))
        .select(
            "node",
            row_fingerprint([*_STATE_KEY_COLUMNS, "head", "tail"]).alias("pattern"),
        )
    )
    # Spellings that share a pattern differ by one character, so alphabet size bounds each window.
    return patterns.select(
        "node", F.min("node").over(Window.partitionBy("pattern")).alias("peer")
    )
