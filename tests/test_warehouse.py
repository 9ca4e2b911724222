"""Tests for building and incrementally updating the star schema."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, lit, sequence

from orderline.schema import FACT_TABLE, STAGING_TABLE
from orderline.sources import files, rewrite
from orderline.warehouse import (
    dimensions,
    fact,
    history,
    incremental,
    restatements,
    spellings,
)
from tests.support.builders import make_star_schema, table
from tests.support.compare import collect_single_row, rows, values


def build_fact(staging_df, **options):
    dimension_dfs = dimensions.build_dim_geography(
        staging_df
    ), dimensions.build_dim_shipping(staging_df)
    return fact.build_fact(staging_df, *dimension_dfs, **options)


@pytest.fixture
def warehouse(spark, folder):
    """Write a star schema with lines 1 (duplicated), 2 and 3 in January, February and March."""
    lines = [{"line_id": n, "order_date": date(2016, n, 3)} for n in (1, 1, 2, 3)]
    tables = make_star_schema(
        spark, *lines, {"line_id": None}, dim_geography=[{"geography_id": 40}]
    ).tables
    folder.write_all(tables)
    return folder


def test_dim_customer_takes_max_of_each_column_independently(spark):
    addresses = [("Austin", "TX"), ("Boston", "MA"), (None, None)]
    staging_df = table(
        spark,
        STAGING_TABLE,
        *[{"customer_city": c, "customer_state": s} for c, s in addresses],
    )
    assert rows(dimensions.build_dim_customer(staging_df), "city", "state") == [
        ("Boston", "TX")
    ]


def test_surrogate_keys_follow_code_point_order_with_nulls_last(spark, as_at_scale):
    cities = ["Zell", "arles", "Évry", None]
    staging_df = table(
        spark, STAGING_TABLE, *[{"order_city": city} for city in cities[::-1] * 2]
    )
    geography_df = dimensions.build_dim_geography(staging_df.repartition(3))
    assert rows(geography_df, "geography_id", "city") == list(enumerate(cities, 1))


def test_dim_date_includes_start_and_end_dates(spark):
    assert rows(
        dimensions.build_dim_date(spark, date(2016, 3, 31), date(2016, 4, 1))
    ) == [
        (date(2016, 3, 31), 2016, 1, 3, "2016-03"),
        (date(2016, 4, 1), 2016, 2, 4, "2016-04"),
    ]


def test_lines_with_null_join_keys_are_dropped_unless_null_safe(spark):
    staging_df = table(
        spark, STAGING_TABLE, {}, {"order_city": None}, {"shipping_mode": None}
    )
    key_columns = ("line_id", "geography_id", "shipping_id")
    assert rows(build_fact(staging_df), *key_columns) == [(1, 1, 1)]
    assert rows(build_fact(staging_df, null_safe=True), *key_columns) == [
        (1, 1, 1),
        (2, 2, 1),
        (3, 1, 2),
    ]


def test_order_grain_takes_delivery_data_from_eligible_lines_only(spark):
    fact_df = table(
        spark, FACT_TABLE, {}, {"is_cancelled": 1, "is_late": 1, "actual_days": 9}
    )
    order = collect_single_row(fact.build_order_grain(fact_df))
    assert (order.line_count, order.net_sales) == (2, Decimal(180))
    assert (order.is_eligible, order.is_late, order.actual_days) == (1, 0, 4)


def test_unknown_attribute_raises_error_with_its_name(spark):
    with pytest.raises(ValueError, match="colour"):
        make_star_schema(spark, {}).lines("market", "colour")


def test_returning_to_an_earlier_address_starts_a_new_version(spark):
    orders = [
        (1, 9, "A"),
        (2, 9, "X"),
        (2, 17, "B"),
        (3, 9, "B"),
        (4, 9, None),
        (5, 9, "A"),
    ]
    lines = [
        {"order_ts": datetime(2016, 1, d, h), "customer_city": city}
        for d, h, city in orders
    ]
    history_df = history.customer_attribute_history(table(spark, STAGING_TABLE, *lines))
    assert rows(history_df, "version", "city", "valid_from", "valid_to") == [
        (1, "A", date(2016, 1, 1), date(2016, 1, 2)),
        (2, "B", date(2016, 1, 2), date(2016, 1, 4)),
        (3, None, date(2016, 1, 4), date(2016, 1, 5)),
        (4, "A", date(2016, 1, 5), None),
    ]


def test_spelling_variants_are_grouped_transitively_within_a_state(spark):
    # The misspellings are synthetic test data.
    cities = ["Porto", "Porto", "PORTO", "Pórto", "Pórtos", "Ptoro"]
    lines = [
        *[{"order_city": c} for c in cities],
        {"order_city": "Porta", "order_state": "Cape"},
    ]
    groups_df = spellings.destination_spelling_groups(
        table(spark, "dim_geography", {"city": "Port"}),
        table(spark, STAGING_TABLE, *lines),
    )
    assert rows(groups_df, "city", "line_count", "group_size", "main_city") == [
        ("PORTO", 1, 5, "Porto"),
        ("Port", 0, 5, "Porto"),
        ("Porta", 1, 1, "Porta"),
        ("Porto", 2, 5, "Porto"),
        ("Ptoro", 1, 1, "Ptoro"),
        ("Pórto", 1, 5, "Porto"),
        ("Pórtos", 1, 5, "Porto"),
    ]


def test_customer_upsert_uses_latest_line_and_is_idempotent(spark, warehouse):
    latest_line = {"order_ts": datetime(2017, 1, 1), "customer_city": None}
    staging_df = table(
        spark,
        STAGING_TABLE,
        latest_line,
        {"customer_city": "Older"},
        {"customer_id": 2},
    )
    columns = ("customer_id", "city", "change")
    first_run = rows(incremental.upsert_dim_customer(warehouse, staging_df), *columns)
    assert first_run == [(1, None, "updated"), (2, "Ashford", "inserted")]
    second_run = rows(incremental.upsert_dim_customer(warehouse, staging_df), *columns)
    assert second_run == [(1, None, "unchanged"), (2, "Ashford", "unchanged")]


def test_extend_dimension_assigns_next_surrogate_keys_and_is_idempotent(
    spark, warehouse
):
    staging_df = table(
        spark, STAGING_TABLE, {}, {"order_city": None}, {"order_city": "Abbey"}
    )
    for is_new in (True, False):
        extended_df = incremental.extend_dimension(
            warehouse, "dim_geography", staging_df
        )
        expected = [(40, "Port", False), (41, "Abbey", is_new), (42, None, is_new)]
        assert rows(extended_df, "geography_id", "city", "is_new") == expected


def test_merge_upserts_valid_lines_and_quarantines_invalid_lines(spark, warehouse):
    staging_df = table(
        spark,
        STAGING_TABLE,
        *[{"order_item_id": 1, "order_status": "ARCHIVED"}] * 2,
        {
            "order_item_id": 5,
            "shipping_mode": "Drone",
            "customer_id": 8,
            "product_card_id": 9,
        },
        *[{"order_item_id": 3, "sales": sales} for sales in (1.0, 2.0)],
        {"order_item_id": 6, "order_city": None},
        {"order_item_id": None},
    )
    unaffected_files = [
        path for path in warehouse[FACT_TABLE].inputFiles() if "2016-01-01" not in path
    ]
    merged_df = incremental.update_star(warehouse, staging_df)
    changes = [change for _, change in rows(merged_df, "line_id", "change")]
    assert changes == ["replaced", "kept", "kept", "inserted", "kept"]
    assert rows(merged_df.drop("change")) == rows(warehouse[FACT_TABLE])
    assert rows(warehouse[FACT_TABLE], "line_id", "order_status", "shipping_id") == [
        (1, "ARCHIVED", 1),
        (2, "COMPLETE", 1),
        (3, "COMPLETE", 1),
        (5, "COMPLETE", 2),
        (None, "COMPLETE", 1),
    ]
    assert rows(warehouse["quarantined_lines"], "order_item_id", "reason") == [
        *[(3, "conflicting versions of the line")] * 2,
        (6, "null in order_city"),
        (None, "no line id"),
    ]
    assert values(warehouse["dim_customer"], "customer_id") == [1, 8]
    assert values(warehouse["dim_product"], "product_id") == [1, 9]
    assert len(unaffected_files) == 2
    assert set(unaffected_files) < set(warehouse[FACT_TABLE].inputFiles())


def test_merge_recovers_from_interrupted_rewrite_without_data_loss(
    spark, warehouse, monkeypatch
):
    moved_to_january_df = table(spark, STAGING_TABLE, {"order_item_id": 2})
    original_move = files.move

    def move_and_crash(*args):
        original_move(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", move_and_crash)
        incremental.merge_fact_lines(warehouse, moved_to_january_df)
    incremental.merge_fact_lines(warehouse, moved_to_january_df)

    line_months = [
        (line_id, day.month)
        for line_id, day in rows(warehouse[FACT_TABLE], "line_id", "order_date")
    ]
    assert line_months == [(1, 1), (1, 1), (2, 1), (3, 3), (None, 1)]


def test_merge_rewrites_only_affected_files_and_writes_each_row_once(spark, warehouse):
    def count_rows_on_disk():
        parquet_files = Path(warehouse.path).rglob("*part-*.parquet")
        return sum(pq.read_metadata(path).num_rows for path in parquet_files)

    original_files = set(warehouse[FACT_TABLE].inputFiles())
    warehouse.append(
        FACT_TABLE, table(spark, FACT_TABLE, {"line_id": 8}, {"line_id": 9}).coalesce(1)
    )
    row_count_before = count_rows_on_disk()
    merged_df = incremental.upsert_fact(
        warehouse, table(spark, FACT_TABLE, {"line_id": 9}, {"line_id": 10})
    )

    assert rows(merged_df.where("line_id > 7"), "line_id", "change") == [
        (8, "kept"),
        (9, "replaced"),
        (10, "inserted"),
    ]
    assert original_files < set(warehouse[FACT_TABLE].inputFiles())
    assert count_rows_on_disk() - row_count_before == 3


def test_merge_rewrites_large_file_in_bounded_splits(
    spark, folder, configure, monkeypatch
):
    configure({"parquet.block.size": 20_000, "spark.sql.files.minPartitionNum": 1})
    monkeypatch.setattr(rewrite, "_SORTED_SPLIT_BYTES", 20_000, raising=False)
    line_ids = explode(sequence(lit(0).cast("bigint"), lit(39_999)))
    (_,) = folder.write(
        FACT_TABLE, table(spark, FACT_TABLE, {}).withColumn("line_id", line_ids)
    ).inputFiles()
    original_max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")

    merged_df = incremental.upsert_fact(
        folder, table(spark, FACT_TABLE, {"line_id": 9})
    )

    assert values(merged_df, "line_id") == list(range(40_000))
    assert values(merged_df.where("change != 'kept'"), "line_id") == [9]
    output_files = Path(folder.location(FACT_TABLE)).rglob("*part-*.parquet")
    assert max(pq.read_metadata(path).num_rows for path in output_files) < 10_000
    assert (
        spark.conf.get("spark.sql.files.maxPartitionBytes")
        == original_max_partition_bytes
    )


def test_restatement_lists_each_changed_value(spark):
    restated_line = {
        "order_item_id": 1,
        "order_status": None,
        "order_profit_per_order": -0.5,
    }
    staging_df = table(
        spark,
        STAGING_TABLE,
        restated_line,
        {},
        restated_line,
        {"order_item_id": 7, "type": "WIRE"},
    )
    assert rows(
        restatements.restated_line_changes(table(spark, FACT_TABLE, {}, {}), staging_df)
    ) == [
        (1, "order_status", "COMPLETE", None),
        (1, "profit", "9.00", "-0.50"),
    ]
