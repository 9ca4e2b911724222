"""Tests for streaming jobs across restarts, with late-arriving and duplicate input."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from orderline.schema import FACT_TABLE, LANDED_TABLE, STAGING_TABLE
from orderline.sources.tables import TableFolder
from orderline.streaming import loads, queries, running, totals
from orderline.streaming.replay import replay_as_stream
from tests.support.builders import make_export_csv, make_star_schema, table
from tests.support.compare import collect_single_row, rows, values
from tests.support.privacy import assert_no_personal_data


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to a file source and runs a job until they are processed."""
    source_dir = str(tmp_path / "inbox")

    def run(job, table_name, *row_overrides):
        input_df = table(spark, table_name, *row_overrides)
        input_df.coalesce(1).write.parquet(source_dir, mode="append")
        stream_df = spark.readStream.schema(input_df.schema).parquet(source_dir)
        running.start(spark, job(stream_df), state_partitions=2).awaitTermination()

    return run


@pytest.fixture
def crash_after(monkeypatch, deliver):
    """Like `deliver`, but the job fails after a write and before the checkpoint commit."""

    def run(method_name, *deliver_args):
        original_write = getattr(TableFolder, method_name)

        def write_and_crash(*args):
            original_write(*args)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(TableFolder, method_name, write_and_crash)
            deliver(*deliver_args)

    return run


def test_redelivered_file_is_loaded_once(folder, deliver, crash_after):
    def job(landed_df):
        return loads.files_to_staging(landed_df, folder)

    january = {"content": make_export_csv({}, {})}
    # The invalid amount and the header-only file are synthetic test data.
    february = {"content": make_export_csv({"order_item_id": 2}, {"sales": "?"})}
    crash_after("write_batch", job, LANDED_TABLE, january, january)
    deliver(
        job,
        LANDED_TABLE,
        february,
        january | {"file_name": "again.csv"},
        {"content": b"Sales"},
    )
    assert values(folder[STAGING_TABLE], "order_item_id") == [1, 1, 2]
    assert values(folder["quarantined_records"], "reason") == [
        "unreadable number: sales"
    ]
    assert values(folder["rejected_files"], "file_id") == [3]


def test_append_fact_deduplicates_and_quarantines_unmatched_rows(
    spark, folder, deliver, crash_after
):
    def job(staging_df):
        return loads.append_fact(staging_df, make_star_schema(spark).tables, folder)

    first_batch = [{}, {"order_city": "Unknown"}, {"shipping_mode": None}]
    crash_after("write_batch", job, STAGING_TABLE, *first_batch)
    deliver(
        job, STAGING_TABLE, *first_batch, {"order_item_id": 1, "order_status": "HELD"}
    )
    assert rows(folder[FACT_TABLE], "line_id", "order_status") == [
        (1, "COMPLETE"),
        (1, "HELD"),
    ]
    assert values(folder["parked_lines"], "order_item_id") == [2, 3]


def test_dim_product_keeps_max_values_across_batches(
    spark, folder, deliver, crash_after
):
    def job(staging_df):
        return loads.update_dim_product(staging_df, folder)

    folder.write("dim_product", table(spark, "dim_product", {}, {"product": "Unsold"}))
    crash_after(
        "write", job, STAGING_TABLE, {"product_name": "Torch", "product_price": 5.0}
    )
    deliver(job, STAGING_TABLE, {"product_price": 60.0}, {"product_card_id": None})
    products = rows(folder["dim_product"], "product_id", "product", "price")
    assert products == [(1, "Torch", 60.0), (2, "Unsold", 50.0)]


def test_daily_sales_includes_lines_arriving_years_late(
    spark, folder, deliver, crash_after
):
    def job(fact_df):
        return totals.daily_sales(fact_df, make_star_schema(spark).tables, folder)

    crash_after("write", job, FACT_TABLE, {}, {"order_date": date(2018, 12, 1)})
    deliver(job, FACT_TABLE, {})
    daily_totals = rows(folder["daily_sales"], "order_date", "line_count", "net_sales")
    assert daily_totals == [(date(2016, 1, 3), 2, 180), (date(2018, 12, 1), 1, 90)]


def test_service_level_updates_order_to_late_without_double_counting(
    spark, folder, deliver, crash_after
):
    def job(fact_df):
        return totals.service_level(fact_df, make_star_schema(spark).tables, folder)

    deliver(job, FACT_TABLE, {}, {"order_id": 2})
    assert collect_single_row(folder["service_level"]) == (
        "Standard Class",
        2,
        0,
        2,
        0.0,
    )
    crash_after("write", job, FACT_TABLE, {"is_late": 1})
    deliver(
        job,
        FACT_TABLE,
        {"is_late": 1},
        {"order_id": 2, "is_late": 1, "is_cancelled": 1},
    )
    assert collect_single_row(folder["service_level"]) == (
        "Standard Class",
        2,
        1,
        1,
        50.0,
    )


def test_replay_emits_each_row_once_and_preserves_session_config(spark, folder):
    batches, original_conf = {}, spark.conf.getAll

    def record_batch(batch_df, batch_id):
        batches[batch_id] = values(batch_df, "product_id")

    folder.write("dim_product", table(spark, "dim_product", *[{}] * 90))
    replay_as_stream(
        folder,
        "dim_product",
        lambda df: running.for_each_batch(df, record_batch, folder, "note"),
    )
    assert sorted(batches) == [0, 1, 2]
    assert sorted(sum(batches.values(), [])) == list(range(1, 91))
    assert spark.conf.getAll == original_conf


def test_scratch_dir_contains_no_personal_data_during_file_replay(
    spark, folder, tmp_path, monkeypatch
):
    scratch_dir = tmp_path / "scratch"
    original_write = TableFolder.write_batch
    scan_results = []
    monkeypatch.setattr(
        "orderline.sources.workspace.shared_root", lambda _: str(scratch_dir)
    )

    def write_and_scan(*args):
        original_write(*args)
        scan_results.append(assert_no_personal_data(scratch_dir))

    monkeypatch.setattr(TableFolder, "write_batch", write_and_scan)
    files = [
        {"content": make_export_csv({"order_item_id": item_id})} for item_id in range(3)
    ]
    folder.write(LANDED_TABLE, table(spark, LANDED_TABLE, *files).coalesce(1))
    assert values(
        queries.stream_files_to_staging(spark, folder.path), "order_item_id"
    ) == [0, 1, 2]
    assert len(scan_results) == 3
