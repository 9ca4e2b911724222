"""Tests for multi-step jobs: output tables, failure recovery and idempotency."""

import math
import re
from datetime import datetime

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import explode, lit, sequence

from orderline import plain_sql
from orderline.cleaning.intake import take_in
from orderline.errors import KeyConstraintError, ControlTotalError
from orderline.plans import export, publish, refresh, report_tables, update
from orderline.plans.progress import ProgressTracker
from orderline.reports.service import service_level
from orderline.schema import (
    FACT_TABLE,
    PRIMARY_KEYS,
    RAW_TABLE,
    RAW_COLUMNS,
    STAGING_TABLE,
    STAR_KEYS,
)
from orderline.sources import rewrite
from orderline.sources.csv_files import write_clean_csv
from orderline.sources.landed import ParsingRules
from orderline.sources.landing_folder import read_landing_folder
from orderline.sources.tables import TableFolder
from orderline.sources.workspace import unique_name
from orderline.warehouse import incremental
from orderline.warehouse.star import open_star_schema
from tests.support.builders import (
    make_export_csv,
    make_landed_files,
    make_star_schema,
    table,
)
from tests.support.compare import (
    assert_same_result,
    connect_duckdb,
    collect_single_row,
    rows,
    values,
)
from tests.support.executions import distinct_scans, executed_plans, count_table_scans
from tests.support.privacy import assert_no_personal_data

# The invalid quantity, timestamp and header are synthetic test data.
EXPORTS = [
    make_export_csv(
        {"days_for_shipping_real": 6},
        {"order_item_id": 2, "order_id": 2, "shipping_date_dateorders": "soon"},
        {"order_item_id": 3, "order_id": 3, "order_status": "CANCELED"},
        {"order_item_id": 4, "order_item_quantity": "2 pcs"},
    ),
    b"Order Id\n1\n",
]


def snapshot_warehouse(warehouse):
    return {name: rows(warehouse[name]) for name in PRIMARY_KEYS}


def test_profile_export_writes_detail_tables_without_personal_data(spark, folder):
    summary = collect_single_row(
        export.profile_export(make_landed_files(spark, *EXPORTS), folder)
    )
    assert (summary.row_count, summary.line_id_unique, summary.late_line_pct) == (
        3,
        True,
        50.0,
    )
    assert all(name in folder for name in export.PROFILES)
    assert_no_personal_data(folder.path)


def test_clean_export_accounts_for_every_record_and_overwrites_output(spark, folder):
    export.clean_export(make_landed_files(spark, *EXPORTS * 2), folder)
    clean_df = export.clean_export(make_landed_files(spark, *EXPORTS), folder)
    assert values(clean_df, "order_item_id") == [1, 2, 3]
    assert values(folder["rejected_files"], "file_id") == [2]
    assert values(folder["quarantined_records"], "record_number") == [4]
    assert values(folder["unreadable_times"], "ship_text") == ["soon"]
    summary = collect_single_row(folder["summary"])
    assert (summary.rows_read, summary.rows_written, summary.cancelled_lines) == (
        3,
        3,
        1,
    )
    assert_no_personal_data(folder.path)


def test_ingest_reuses_scans_of_records_and_clean_files(spark, folder, tmp_path):
    (tmp_path / "export.csv").write_bytes(EXPORTS[0])
    splits_df = read_landing_folder(spark, str(tmp_path), lines_per_block=1.6)
    with executed_plans(spark) as plans:
        stats_df = export.ingest_export(splits_df, folder)

    assert rows(stats_df.where("column_name = 'order_status'")) == [
        ("clean", "order_status", 3, 0, 2, 24),
        ("raw", "order_status", 3, 0, 2, 24),
    ]
    assert values(folder["quarantined_records"], "record_number") == [4]
    assert rows(folder["summary"], "rows_read", "rows_quarantined", "rows_written") == [
        (3, 1, 3)
    ]
    assert distinct_scans(plans, "records.parquet") == 9
    assert distinct_scans(plans, "clean_lines") == 2


@pytest.mark.parametrize("copies", [0, 2])
def test_profile_tables_match_standalone_profile_functions(spark, folder, copies):
    overrides = [
        {"order_item_id": 1},
        {"order_item_id": 2, "days_for_shipping_real": 6, "benefit_per_order": 8.0},
        {"order_item_id": 2, "days_for_shipping_real": None, "order_status": None},
        {
            "order_item_id": None,
            "delivery_status": None,
            "order_profit_per_order": -1.0,
        },
        dict.fromkeys(RAW_COLUMNS),
    ] * copies
    export.profile_export(make_landed_files(spark, make_export_csv(*overrides)), folder)
    for name, profile_fn in export.PROFILES.items():
        expected_df = profile_fn(table(spark, RAW_TABLE, *overrides))
        assert (folder[name].dtypes, rows(folder[name])) == (
            expected_df.dtypes,
            rows(expected_df),
        )


def test_key_violation_fails_build_and_next_build_overwrites_it(spark, folder):
    namespace = unique_name("dw")
    duplicates_df = table(
        spark,
        STAGING_TABLE,
        *[{"order_item_id": 7, "order_ts": datetime(2015, 5, 5)}] * 2,
    )
    publish.publish_star(duplicates_df, folder, namespace)
    assert publish.read_build_status(folder) == f"failed: broken key in {FACT_TABLE}"

    checks_df = publish.publish_star(table(spark, STAGING_TABLE, {}), folder, namespace)
    assert values(checks_df, "key_holds") == [True] * 6
    assert publish.read_build_status(folder) == "succeeded"
    assert {entry.name for entry in spark.catalog.listTables(namespace)} == set(
        STAR_KEYS
    )
    assert values(spark.table(f"{namespace}.{FACT_TABLE}"), "line_id") == [1]


def test_strict_build_preserves_existing_star_schema_on_key_violation(spark, folder):
    namespace = unique_name("dw")
    publish.publish_star(
        table(spark, STAGING_TABLE, {}), folder, namespace, strict=True
    )
    invalid_df = table(
        spark, STAGING_TABLE, {"order_item_id": 2}, {"customer_id": None}
    )
    with pytest.raises(KeyConstraintError, match=f"dim_customer, {FACT_TABLE}"):
        publish.publish_star(invalid_df, folder, namespace, strict=True)
    assert publish.read_build_status(folder) == "succeeded"
    assert values(folder[FACT_TABLE], "line_id") == [1]


def test_recovering_interrupted_update_does_not_revert_later_rebuild(
    spark, folder, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(rewrite, "_put_in_place", lambda *_: None)
        rewrite.rewrite_table(
            folder, "dim_product", table(spark, "dim_product", {"product": "Stale"})
        )
    publish.write_star(
        table(spark, STAGING_TABLE, {}), ProgressTracker.of_run(folder), ["dim_product"]
    )
    assert values(rewrite.recover_table(folder, "dim_product"), "product") == [
        "Lantern"
    ]


def test_refresh_runs_end_to_end_despite_failed_checks(spark, folder, tmp_path):
    for index, content in enumerate(EXPORTS):
        (tmp_path / f"{index}.csv").write_bytes(content)
    report_df = refresh.refresh_warehouse(spark, str(tmp_path), folder.path)
    assert rows(report_df) == [
        (False, "Standard Class", 2, 1, 50.0),
        (True, None, 2, 1, 50.0),
    ]
    failed_checks_df = (folder / "validation")["verdicts"].where("NOT passed")
    assert values(failed_checks_df, "check_name") == ["missing_ship_date"]
    assert values((folder / "quarantine")["rejected_files"], "file_name") == ["1.csv"]
    assert_no_personal_data(folder.path)


def test_resumed_refresh_rewrites_only_partially_written_table(
    spark, folder, monkeypatch
):
    raw_df = table(spark, RAW_TABLE, {}, {"order_city": "Abbey"}, {"order_item_id": 1})
    baseline = folder / "unbroken"
    resumed = folder / "resumed"
    original_write = TableFolder.write
    refresh.refresh_from_raw(raw_df, ProgressTracker.of_run(baseline))

    def interrupt_fact_write(self, name, df):
        if name != FACT_TABLE:
            return original_write(self, name, df)
        original_write(self, name, df.limit(1))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableFolder, "write", interrupt_fact_write)
        refresh.refresh_from_raw(raw_df, ProgressTracker.of_run(resumed, "nightly"))
    staged_files = resumed[STAGING_TABLE].inputFiles()
    refresh.refresh_from_raw(raw_df, ProgressTracker.of_run(resumed, "nightly"))

    assert snapshot_warehouse(resumed) == snapshot_warehouse(baseline)
    assert resumed[STAGING_TABLE].inputFiles() == staged_files
    assert not ProgressTracker.of_run(resumed, "next night").is_complete(STAGING_TABLE)


def test_build_is_deterministic_under_task_retries(spark, folder, as_at_scale):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    lines_df = table(
        spark, STAGING_TABLE, *[{"order_city": f"City {n % 37}"} for n in range(200)]
    )
    flaky_df = lines_df.coalesce(3).mapInArrow(fail_first_attempt, lines_df.schema)
    for name, staged_df in {"steady": lines_df, "flaky": flaky_df}.items():
        publish.write_star(
            staged_df, ProgressTracker.of_run(folder / name), [FACT_TABLE]
        )
    assert rows((folder / "flaky")[FACT_TABLE]) == rows((folder / "steady")[FACT_TABLE])


def test_fact_with_mismatched_surrogate_keys_is_rejected(spark, folder):
    folder.write_all(make_star_schema(spark, {"geography_id": 2}).tables)
    with pytest.raises(KeyConstraintError):
        refresh.verify_surrogate_keys(folder)


def test_report_tables_are_written_and_totals_must_reconcile(spark, folder):
    star = make_star_schema(spark, {}, {"order_id": 2, "is_late": 1})
    assert report_tables.refresh_report_tables(star, folder).count() == 14
    assert collect_single_row(folder["service_level"]) == (2, 2, 1, 1, 50.0)

    folder.write(
        "service_level", service_level(make_star_schema(spark, {}, {"order_id": 2}))
    )
    with pytest.raises(ControlTotalError, match="disagree on late_orders$"):
        report_tables.verify_headline_totals(folder)


def test_report_tables_match_reference_sql(spark, folder, awkward_dir):
    manifest_df = report_tables.refresh_report_tables(
        open_star_schema(spark, awkward_dir), folder
    )
    with connect_duckdb(awkward_dir) as connection:
        for name in values(manifest_df, "table_name"):
            assert_same_result(
                folder[name], connection.sql(plain_sql.load_statement(name))
            )


def test_parsed_records_are_stored_with_personal_data_encrypted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "orderline.sources.workspace.shared_root", lambda _: str(tmp_path)
    )
    with take_in(make_landed_files(spark, *EXPORTS), all_columns=True) as intake:
        assert values(intake.raw_lines(), "customer_zipcode") == [98765] * 3
        assert_no_personal_data(tmp_path)
    assert not list(tmp_path.rglob("part-*"))


def test_clean_export_keeps_requested_extra_columns(spark, folder):
    extra_fields = {"problem": " two  words ", "zone": "NA"}
    files_df = make_landed_files(
        spark, make_export_csv(extra_fields, columns=[*extra_fields, *RAW_COLUMNS])
    )
    clean_df = export.clean_export(files_df, folder, ParsingRules(list(extra_fields)))
    assert (len(clean_df.columns), collect_single_row(clean_df)[40:]) == (
        42,
        ("two words", None),
    )
    assert len(export.clean_export(files_df, folder).columns) == 40


def test_update_refreshes_catalog_idempotently_and_reports_out_of_range_amounts(
    spark, folder, caplog
):
    namespace = unique_name("dw")
    publish.publish_star(
        table(spark, STAGING_TABLE, {"sales": 1e17}), folder, namespace
    )
    assert rows((folder / "validation")["unfit_amounts"]) == [(1, "sales", 1e17)]

    new_line = {"order_item_id": 2, "order_ts": datetime(2017, 5, 5), "customer_id": 8}
    amounts = {
        "sales": math.nan,
        "order_item_total": -math.inf,
        "order_item_discount": 9e15,
    }
    for _ in range(2):
        update.update_published_star(
            table(spark, STAGING_TABLE, new_line | amounts), folder, namespace
        )
        assert values(spark.table(f"{namespace}.{FACT_TABLE}"), "line_id") == [1, 2]
        assert values(spark.table(f"{namespace}.dim_customer"), "customer_id") == [1, 8]
    assert rows((folder / "validation")["unfit_amounts"]) == [
        (2, "order_item_total", -math.inf)
    ]
    assert "1 amounts do not fit" in caplog.text


def test_large_merge_reuses_fact_and_staging_scans(spark, folder, as_at_scale):
    star_tables = make_star_schema(spark, {}).tables
    ids = explode(sequence(lit(1).cast("bigint"), lit(60_000)))
    folder.write_all(
        star_tables | {FACT_TABLE: star_tables[FACT_TABLE].withColumn("line_id", ids)}
    )
    incoming_lines = [{"order_item_id": line_id} for line_id in (0, 1, 1, None, None)]
    staged_df = folder.write(
        STAGING_TABLE, table(spark, STAGING_TABLE, *incoming_lines)
    )
    with executed_plans(spark) as plans:
        merged_df = incremental.merge_fact_lines(folder, staged_df)

    change_counts = dict(rows(merged_df.groupBy("change").count()))
    assert change_counts == {"inserted": 1, "kept": 59_999, "replaced": 1}
    assert rows(folder["quarantined_lines"], "order_item_id", "reason") == [
        (None, "no line id")
    ]
    # One fact scan only filters on file paths and does not open any files.
    # Three staging scans detect skewed join keys, since nothing is broadcast.
    assert (
        count_table_scans(plans, FACT_TABLE),
        count_table_scans(plans, STAGING_TABLE),
    ) == (4, 7)


def test_merge_handles_special_characters_in_paths_and_empty_tables(spark, folder):
    warehouse = folder / "50% more+ lines"
    warehouse.write_all(make_star_schema(spark).tables)
    undated_line = {"order_item_id": 2, "order_ts": None}
    for incoming_lines, expected_changes in [
        ([{}, undated_line], ["inserted", "inserted"]),
        ([], ["kept", "kept"]),
        ([undated_line, undated_line], ["kept", "replaced"]),
    ]:
        merged_df = incremental.merge_fact_lines(
            warehouse, table(spark, STAGING_TABLE, *incoming_lines)
        )
        assert rows(merged_df, "line_id", "change") == list(
            enumerate(expected_changes, 1)
        )


def test_large_upsert_scales_join_partitions_with_row_count(
    spark, folder, as_at_scale, monkeypatch
):
    num_partitions = spark.sparkContext.defaultParallelism + 9
    monkeypatch.setattr(incremental, "_ROWS_PER_TASK", 10, raising=False)
    existing_ids = range(10 * num_partitions - 2)
    folder.write(
        FACT_TABLE, table(spark, FACT_TABLE, *[{"line_id": n} for n in existing_ids])
    )
    with executed_plans(spark) as plans:
        updates_df = table(spark, FACT_TABLE, {"line_id": -1}, {"line_id": 0})
        merged_df = incremental.upsert_fact(folder, updates_df)

    unchanged_rows = [(n, "kept") for n in existing_ids[1:]]
    assert rows(merged_df, "line_id", "change") == [
        (-1, "inserted"),
        (0, "replaced"),
        *unchanged_rows,
    ]
    assert re.search(
        rf"hashpartitioning\(line_id#\w+, _salt#\w+, {num_partitions}\)", "".join(plans)
    )
