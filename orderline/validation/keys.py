"""Row count, primary key and foreign key checks, since Parquet enforces no constraints."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    lit,
    posexplode,
    unix_date,
    when,
)

from orderline.functions.bitmaps import id_bitmap, id_bucket, count_bitmap_ids
from orderline.functions.indicators import flag
from orderline.functions.nulls import all_not_null
from orderline.functions.numbers import sum_or_zero
from orderline.operators.frames import (
    aggregate_to_rows,
    columns_of_type,
    union_with_label,
)
from orderline.schema import FACT_TABLE, FOREIGN_KEYS, STAR_KEYS
from orderline.sources.tables import Tables


def table_volumes(tables: Tables, names: Iterable[str]) -> DataFrame:
    """Return each table's row count, numbered in name order. Raises if a table is missing."""
    counts = {
        name: tables[name].agg(
            lit(position).alias("position"), count("*").alias("row_count")
        )
        for position, name in enumerate(sorted(names), 1)
    }
    return union_with_label("table_name", counts)


def key_uniqueness(rows: DataFrame, key: str) -> DataFrame:
    """Return one row showing whether `key` is non-null and unique. Nulls count as duplicates."""
    if key in columns_of_type(rows, "bigint", "int"):
        bucket = id_bucket(col(key))
        bitmap = id_bitmap(col(key))
    else:
        # For other types, each key value gets its own bucket with a single-bit bitmap.
        bucket = col(key)
        bitmap = F.max(flag(all_not_null(key)))
    buckets = rows.groupBy(bucket.alias("block")).agg(
        count("*").alias("rows"), count(key).alias("keys"), bitmap.alias("bitmap")
    )
    counts = buckets.agg(
        sum_or_zero("rows").alias("row_count"),
        sum_or_zero("keys").alias("non_null_keys"),
        count_bitmap_ids("bitmap").alias("distinct_keys"),
    )
    duplicate_count = col("row_count") - col("distinct_keys")
    return counts.withColumns(
        {"possible_duplicates": duplicate_count, "key_holds": duplicate_count == 0}
    )


def check_primary_keys(tables: Tables, keys: Mapping[str, str]) -> DataFrame:
    """Run `key_uniqueness` on each table in `keys` and label each result with its `key_column`."""
    checks = {
        name: key_uniqueness(tables[name], key).select(
            lit(key).alias("key_column"), "*"
        )
        for name, key in keys.items()
    }
    return union_with_label("table_name", checks)


def referential_integrity(
    tables: Tables, dimensions: Iterable[str] = tuple(FOREIGN_KEYS)
) -> DataFrame:
    """Count orphan fact rows (null or unmatched key) and distinct missing keys per dimension.

    The fact table is scanned once. Fact and dimension keys share one aggregation, so partial
    aggregation reduces hot keys before the shuffle. The optimiser would push an anti join below
    any aggregation, shuffling every fact row.
    """
    fact, names = tables[FACT_TABLE], list(dimensions)
    foreign_keys = array(*[_to_numeric_key(fact, FOREIGN_KEYS[name]) for name in names])
    keys_df = fact.select(posexplode(foreign_keys), lit(False)).toDF(
        "place", "key", "is_member"
    )
    for dim_index, name in enumerate(names):
        dim_df, key = tables[name], STAR_KEYS[name]
        non_null_df = dim_df.where(all_not_null(key))
        keys_df = keys_df.union(
            non_null_df.select(lit(dim_index), _to_numeric_key(dim_df, key), lit(True))
        )

    grouped_keys = keys_df.groupBy("place", "key")
    key_stats_df = grouped_keys.agg(
        count("*").alias("rows"), bool_or("is_member").alias("is_known")
    )
    counts = [
        {
            "dimension": lit(name),
            "orphan_rows": sum_or_zero(when(col("place") == dim_index, col("rows"))),
            "missing_keys": count(when(col("place") == dim_index, col("key"))),
        }
        for dim_index, name in enumerate(names)
    ]
    return aggregate_to_rows(key_stats_df.where(~col("is_known")), counts)


def _to_numeric_key(rows: DataFrame, key: str) -> Column:
    return unix_date(key) if key in columns_of_type(rows, "date") else col(key)
