"""End-to-end tests that run CLI commands in typical user workflows."""

from datetime import datetime

import pytest

from orderline import cli
from orderline.plans.publish import publish_star
from orderline.queries import QUERIES
from orderline.schema import FACT_TABLE, STAGING_TABLE
from tests.support.builders import make_export_csv, make_star_schema, table
from tests.support.compare import collect_single_row, values


@pytest.fixture
def run(spark):
    """Return a function that runs a CLI command in the test session and returns its exit code."""
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def export_dir(tmp_path):
    directory = tmp_path / "export"
    directory.mkdir()
    late_line = {"order_item_id": 2, "order_id": 2, "days_for_shipping_real": 9}
    (directory / "january.csv").write_bytes(make_export_csv({}, late_line))
    return directory


def test_commands_build_star_schema_from_export_and_merge_updates(
    spark, run, export_dir, folder, capsys
):
    assert run("profile", export_dir, (folder / "profile").path) == 0
    assert run("clean", export_dir, folder.path) == 0
    for command in ("load", "publish", "validate"):
        assert run(command, folder.path) == 0
    assert "order_date_orphans" in capsys.readouterr().out
    assert run("reports", folder.path, (folder / "report").path) == 0
    assert (
        collect_single_row((folder / "report")["service_level"]).late_rate_pct == 50.0
    )

    february_line = {"order_item_id": 3, "order_date_dateorders": "2/1/2016 9:00"}
    (export_dir / "february.csv").write_bytes(make_export_csv(february_line))
    assert run("clean", export_dir, (folder / "update").path) == 0
    assert run("merge", (folder / "update").path, folder.path) == 0
    assert values(spark.table(f"dw.{FACT_TABLE}"), "line_id") == [1, 2, 3]
    assert run("register", folder.path, "--namespace", "second_dw") == 0
    assert spark.table(f"second_dw.{FACT_TABLE}").count() == 3


@pytest.mark.parametrize("command", ["refresh", "bulk-refresh"])
def test_refresh_logs_failed_checks_and_validate_exits_nonzero(
    spark, run, export_dir, folder, caplog, command
):
    publish_star(
        table(spark, STAGING_TABLE, {"order_ts": datetime(2015, 5, 5)}), folder
    )
    (export_dir / "again.csv").write_bytes(make_export_csv({}))
    assert run(command, export_dir, folder.path) == 0
    assert values(folder[FACT_TABLE], "line_id") == [1, 1, 2]
    assert values(spark.table(f"dw.{FACT_TABLE}"), "line_id") == [1, 1, 2]
    assert "duplicate_lines" in caplog.text
    assert run("validate", folder.path) == 1


def test_watch_ingests_only_new_files(run, export_dir, folder):
    assert run("watch", export_dir, folder.path) == 0
    (export_dir / "february.csv").write_bytes(make_export_csv({"order_item_id": 3}))
    assert run("watch", export_dir, folder.path) == 0
    assert values(folder[STAGING_TABLE], "order_item_id") == [1, 2, 3]


def test_chained_streams_compute_service_level_from_landed_files(
    spark, run, export_dir, folder
):
    warehouse = folder / "warehouse"
    stream_folder = folder / "live"
    warehouse.write_all(make_star_schema(spark).tables)
    assert run("watch", export_dir, stream_folder.path) == 0
    for job in ("fact", "service-level"):
        assert (
            run("follow", job, stream_folder.path, warehouse.path, stream_folder.path)
            == 0
        )
    assert collect_single_row(stream_folder["service_level"]) == (
        "Standard Class",
        2,
        1,
        1,
        50.0,
    )


def test_trained_model_scores_all_orders(run, sample_dir, folder):
    assert run("train", "delivery-days", sample_dir, folder.path) == 0
    assert run("score", "delivery-days", folder.path, sample_dir, folder.path) == 0
    assert folder["order_scores"].count() > folder["scores"].count()


def test_queries_can_be_listed_run_and_saved(run, sample_dir, folder, capsys):
    assert run("--list") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert run("query", "seasonality", sample_dir, "--output", folder.path) == 0
    assert folder["seasonality"].count() == 12


def test_missing_table_is_reported_without_traceback(run, folder, caplog):
    assert run("query", "table_volumes", folder.path) == 1
    assert "dim_customer is absent" in caplog.text
