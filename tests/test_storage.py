"""Tests for table folders, CSV I/O and scratch storage."""

import math
from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, spark_partition_id

from orderline import errors
from orderline.schema import FACT_TABLE, STAGING_TABLE
from orderline.session import run_concurrently
from orderline.sources import csv_files, workspace
from orderline.sources.rewrite import replace_fact_files, recover_table, rewrite_table
from orderline.sources.tables import TableFolder
from tests.support.builders import DEFAULT_RAW_LINE, make_export_csv, table
from tests.support.compare import assert_same_rows, rows, values

EDGE_CASE_TEXTS = [
    "Bogotá",
    'a "b", c',
    '"',
    "\\",
    '\\"',
    " pad ",
    "a\nb",
    "a\r\nb",
    "\r",
    "NA",
    "漢",
]
EDGE_CASE_LINES = [
    *[{"product_name": text} for text in [*EDGE_CASE_TEXTS, "long" * 20_000, None]],
    {"order_item_id": 2**63 - 1, "sales": 0.1 + 0.2, "margin": -1e-7},
    {
        "order_item_id": -(2**63),
        "order_ts": datetime(2016, 3, 13, 2, 30, 1, 5),
        "ship_ts": None,
    },
    *[{"order_item_id": None}] * 2,
]


def make_stub_session(master):
    """Return a mock SparkSession with an empty config."""
    return Mock(
        sparkContext=Mock(master=master, getCheckpointDir=lambda: None), conf={}
    )


def test_missing_table_error_includes_table_name(folder):
    with pytest.raises(errors.MissingTableError, match="dim_product"):
        folder["dim_product"]


def test_fact_table_is_partitioned_by_month_and_round_trips(spark, folder):
    fact = table(
        spark, FACT_TABLE, {}, {"order_date": date(2017, 5, 9)}, {"order_date": None}
    )
    assert rows(folder.write(FACT_TABLE, fact)) == rows(fact)
    assert len({Path(path).parent for path in folder[FACT_TABLE].inputFiles()}) == 3


def test_month_partition_of_duplicates_is_written_by_multiple_tasks(
    spark, folder, as_at_scale
):
    duplicates_df = table(spark, FACT_TABLE, *[{"line_id": 1}] * 64).repartition(8)
    assert len(folder.write(FACT_TABLE, duplicates_df).inputFiles()) > 3


def test_replace_fact_files_rejects_unpartitioned_table(spark, folder):
    table(spark, FACT_TABLE, {}).write.parquet(folder.location(FACT_TABLE))
    with pytest.raises(errors.OrderlineError, match="not stored by order month"):
        replace_fact_files(
            folder, [], table(spark, FACT_TABLE, {}).withColumn("change", lit("new"))
        )


def test_write_batch_rejects_table_created_by_full_write(spark, folder):
    lines = folder.write(STAGING_TABLE, table(spark, STAGING_TABLE, {}))
    with pytest.raises(errors.OrderlineError, match="written whole"):
        folder.write_batch(0, {STAGING_TABLE: lines})


def test_clean_csv_round_trip(spark, folder, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    lines = table(
        spark, STAGING_TABLE, *EDGE_CASE_LINES, {"sales": math.nan, "margin": -math.inf}
    )
    csv_files.write_clean_csv(lines.union(lines), folder)
    csv_files.write_clean_csv(lines, folder)
    assert_same_rows(csv_files.read_clean_csv(folder).collect(), lines.collect())


def test_read_export_csv_splits_file_across_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "20000"})
    overrides = {"order_city": 'Bogotá, "D.C."', "sales": "NA"}
    path = tmp_path / "export.csv"
    path.write_bytes(
        make_export_csv(*[overrides] * 300, columns=sorted(DEFAULT_RAW_LINE))
    )

    raw = csv_files.read_export_csv(spark, str(path))
    assert raw.select(spark_partition_id()).distinct().count() > 1
    assert (
        rows(raw)
        == [tuple({**DEFAULT_RAW_LINE, **overrides, "sales": None}.values())] * 300
    )


def test_read_export_csv_raises_on_malformed_number(spark, tmp_path):
    # The malformed quantity is a synthetic test case.
    (tmp_path / "export.csv").write_bytes(
        make_export_csv({"order_item_quantity": "2 pcs"})
    )
    with pytest.raises(SparkRuntimeException, match="order_item_quantity"):
        csv_files.read_export_csv(spark, str(tmp_path)).collect()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    with pytest.raises(errors.MissingSettingError, match="spark.checkpoint.dir"):
        workspace.shared_root(make_stub_session("yarn"))


def test_shared_root_falls_back_to_temp_dir_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_stub_session("local[2]")
    root = workspace.shared_root(session)
    assert Path(root).parent == tmp_path
    session.sparkContext.setCheckpointDir.assert_called_once_with(root)


def test_materialize_writes_under_checkpoint_dir(spark):
    stored_df = workspace.materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in stored_df.inputFiles()
    )


def test_temporary_folder_cleanup_preserves_other_tables(spark):
    other_df = workspace.materialize(spark.range(3), "numbers")
    with workspace.temporary_folder(spark, "numbers") as temp_folder:
        temp_folder.write("numbers", spark.range(3))
    assert not Path(temp_folder.path).exists()
    assert other_df.count() == 3


def test_recover_table_completes_interrupted_rewrite(spark, folder, monkeypatch):
    stored_df = folder.write("dim_product", table(spark, "dim_product", {}, {}))
    original_write = TableFolder.write

    def truncate_and_fail(self, name, df):
        if name != "dim_product":
            return original_write(self, name, df)
        original_write(self, name, df.where(lit(False)))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableFolder, "write", truncate_and_fail)
        rewrite_table(
            folder, "dim_product", stored_df.withColumn("price", col("price") + 1)
        )
    assert folder["dim_product"].isEmpty()
    assert values(recover_table(folder, "dim_product"), "price") == [51.0, 51.0]


def test_writes_preserve_unrelated_files_in_folder(spark, folder):
    unrelated_file = Path(folder.path, "notes.txt")
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("kept")
    csv_files.write_clean_csv(
        folder.write(STAGING_TABLE, table(spark, STAGING_TABLE, {})), folder
    )
    assert unrelated_file.read_text() == "kept"


def test_run_concurrently_waits_for_all_actions_before_raising(spark, folder):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: folder.write("numbers", spark.range(3))
        )
    assert folder["numbers"].count() == 3
