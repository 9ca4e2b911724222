"""Incrementally update a stored star schema.

Every job is idempotent and safe to rerun after an interruption. Concurrent jobs must not write
to the same warehouse.
"""

from functools import cache
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    grouping,
    isnull,
    lit,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
)

from orderline.functions.nulls import all_not_null
from orderline.operators.joins import HotKeys, fits_broadcast, lookup_join
from orderline.operators.repeats import find_duplicate_keys
from orderline.schema import CUSTOMER_ATTRIBUTES, FACT_TABLE, STAR_KEYS
from orderline.session import run_concurrently
from orderline.sources.rewrite import (
    CHANGE_KEPT,
    replace_fact_files,
    recover_table,
    rewrite_table,
)
from orderline.sources.tables import TableFolder, repartition_by_month
from orderline.sources.workspace import materialize
from orderline.warehouse import dimensions
from orderline.warehouse.fact import (
    LOOKUP_COLUMNS,
    NATURAL_KEYS,
    build_fact,
    null_lookup_columns,
)
from orderline.warehouse.history import get_latest_customer_attributes

_ROWS_PER_TASK = 1_000_000


def update_star(warehouse: TableFolder, staging: DataFrame) -> DataFrame:
    """Merge staged lines into all dimensions and then the fact table. Returns the merged fact."""
    run_concurrently(
        warehouse.spark,
        lambda: upsert_dim_customer(warehouse, staging),
        lambda: upsert_dim_product(warehouse, staging),
    )
    return merge_fact_lines(warehouse, staging)


def upsert_dim_customer(warehouse: TableFolder, staging: DataFrame) -> DataFrame:
    """Upsert customers using the attributes of their latest staged line (SCD Type 1).

    Returns the updated dimension with a `change` column: inserted, updated or unchanged.
    """
    existing = recover_table(warehouse, "dim_customer").select(
        "customer_id", struct(*CUSTOMER_ATTRIBUTES.values()).alias("stored")
    )
    change_type = (
        when(isnull("stored"), "inserted")
        .when(col("description") != col("stored"), "updated")
        .otherwise("unchanged")
    )
    upserted = (
        existing.join(get_latest_customer_attributes(staging), "customer_id", "full")
        .withColumn("current", coalesce("description", "stored"))
        .select("customer_id", "current.*", change_type.alias("change"))
    )
    return rewrite_table(warehouse, "dim_customer", upserted)


def upsert_dim_product(warehouse: TableFolder, staging: DataFrame) -> DataFrame:
    """Upsert products from staged lines, keeping the maximum value of each attribute."""
    incoming = dimensions.build_dim_product(
        staging.where(all_not_null("product_card_id"))
    )
    candidates = recover_table(warehouse, "dim_product").unionByName(incoming)
    return rewrite_table(
        warehouse,
        "dim_product",
        dimensions.max_values_per_key(candidates, "product_id"),
    )


def extend_dimension(
    warehouse: TableFolder, name: str, staging: DataFrame
) -> DataFrame:
    """Append new members to `dim_geography` or `dim_shipping`, preserving existing surrogate keys.

    Returns the reloaded dimension, with `is_new` marking the members added by this call.
    """
    key, existing = STAR_KEYS[name], warehouse[name]
    max_key = existing.agg(coalesce(F.max(key), lit(0))).first()[0]
    staged = dimensions.distinct_members(staging, NATURAL_KEYS[name])
    new_members = dimensions.assign_surrogate_keys(
        staged.subtract(existing.select(*staged.columns)), key
    )
    inserts = new_members.withColumn(key, col(key) + max_key)
    return warehouse.append(name, inserts).withColumn("is_new", col(key) > max_key)


def merge_fact_lines(warehouse: TableFolder, staging: DataFrame) -> DataFrame:
    """Upsert staged lines into the fact table by line id, rewriting only the affected files.

    Both surrogate-key dimensions are extended first. Lines that cannot be merged are written to
    the `quarantined_lines` table. Returns the result of `upsert_fact`.
    """
    flagged, (geography, shipping) = run_concurrently(
        warehouse.spark,
        lambda: _with_rejection_reason(staging),
        lambda: _extend_dimensions(warehouse, staging),
    )
    is_valid_and_unique = isnull("reason") & isnull("versions")
    invalid_or_duplicate = materialize(
        flagged.where(~is_valid_and_unique), "unsound_or_repeated_lines"
    )
    rejected = invalid_or_duplicate.where(all_not_null("reason")).select(
        *staging.columns, "reason"
    )

    # Deduplicate only the few lines that have duplicates, to avoid shuffling the rest.
    unique_lines = build_fact(flagged.where(is_valid_and_unique), geography, shipping)
    duplicates = build_fact(
        invalid_or_duplicate.where(isnull("reason")), geography, shipping
    )
    lines, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            unique_lines.union(duplicates.distinct()), "incoming_lines"
        ),
        lambda: warehouse.write("quarantined_lines", rejected.distinct()),
    )
    return upsert_fact(warehouse, lines)


def upsert_fact(warehouse: TableFolder, lines: DataFrame) -> DataFrame:
    """Upsert `lines`, which must be unique by line id, replacing all fact rows with a matching id.

    Returns the merged fact table with a `change` column: kept, replaced or inserted.
    """
    fact = recover_table(warehouse, FACT_TABLE)
    file_hash = _file_hash("_metadata.file_path")
    hot_ids = HotKeys(fact, ["line_id"])
    # The fact and incoming row counts together are an upper bound for every join below.
    max_rows = cache(lambda: hot_ids.row_count + lines.count())

    def join_on_line_id(df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            df, lookup_df, ["line_id"], how, hot_ids, _ROWS_PER_TASK, max_rows
        )

    # Every stored id may be shuffled and sorted, so carry a hash instead of the long file path.
    # A hash collision only causes an unaffected file to be rewritten unchanged.
    locations = fact.select("line_id", file_hash.alias("file"))
    incoming_ids = lines.select("line_id")
    superseded = join_on_line_id(locations, incoming_ids, "left_semi")
    superseded = superseded.groupBy("line_id").agg(collect_set("file").alias("files"))
    superseded = materialize(superseded, "superseded_lines")
    file_hashes = [
        value for (value,) in superseded.select(explode("files")).distinct().collect()
    ]

    replaced_ids = superseded.select("line_id")
    retained = join_on_line_id(
        fact.where(file_hash.isin(file_hashes)), replaced_ids, "left_anti"
    )
    if not fits_broadcast(replaced_ids):
        retained = repartition_by_month(retained)
    changes = replaced_ids.withColumn("change", lit("replaced"))
    incoming = join_on_line_id(lines, changes, "left").fillna("inserted", "change")
    merged = retained.withColumn("change", lit(CHANGE_KEPT)).unionByName(
        repartition_by_month(incoming)
    )
    return replace_fact_files(warehouse, _find_files_by_hash(fact, file_hashes), merged)


def _extend_dimensions(warehouse: TableFolder, staging: DataFrame) -> list[DataFrame]:
    """Extend the geography and shipping dimensions with a single scan of the staged lines."""
    grouped = staging.groupingSets(
        [list(key) for key in NATURAL_KEYS.values()], *LOOKUP_COLUMNS
    )
    is_mode = (grouping("shipping_mode") == 0).alias("is_mode")
    members = materialize(grouped.agg(is_mode), "staged_members")
    return run_concurrently(
        warehouse.spark,
        lambda: extend_dimension(
            warehouse, "dim_geography", members.where("NOT is_mode")
        ),
        lambda: extend_dimension(warehouse, "dim_shipping", members.where("is_mode")),
    )


def _file_hash(path_col: str) -> Column:
    """Hash a fact file's month partition and name, which are identical in scans and listings."""
    return xxhash64(substring_index(path_col, "/", -2))


def _find_files_by_hash(fact: DataFrame, hashes: list[int]) -> list[str]:
    """Resolve `_file_hash` values to file paths without opening any files."""
    input_files = split(lit("\n".join(fact.inputFiles())), "\n")
    paths = fact.sparkSession.tvf.explode(input_files).toDF("path")
    return [
        unquote(path)
        for (path,) in paths.where(_file_hash("path").isin(hashes)).collect()
    ]


def _with_rejection_reason(staging: DataFrame) -> DataFrame:
    """Add a `reason` for rows that cannot be merged and a `versions` count for duplicate ids."""
    duplicates = find_duplicate_keys(staging, "order_item_id").select(
        "order_item_id", "versions"
    )
    reason = (
        when(isnull("order_item_id"), "no line id")
        .when(col("versions") > 1, "conflicting versions of the line")
        .when(
            null_lookup_columns() != "", concat(lit("null in "), null_lookup_columns())
        )
    )
    joined = lookup_join(
        staging, materialize(duplicates, "repeated_line_ids"), ["order_item_id"]
    )
    return joined.withColumn("reason", reason)
