"""Command-line interface with one subcommand per job and configurable input and output paths.

The exit code is 0 on success, 1 if a job fails with an `OrderlineError`, and 2 for invalid
arguments.
"""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from orderline.errors import FailedChecksError, OrderlineError
from orderline.functions.text import normalize_name
from orderline.models import predictions
from orderline.plans import export, publish, refresh, report_tables, staging, update
from orderline.plans.progress import ProgressTracker
from orderline.queries import QUERIES
from orderline.schema import FACT_TABLE, STAGING_TABLE, STAR_KEYS
from orderline.session import build_session
from orderline.sources import catalog
from orderline.sources.csv_files import read_clean_csv, read_export_csv
from orderline.sources.jdbc import Database
from orderline.sources.landed import ParsingRules
from orderline.sources.landing_folder import open_landed, stream_landing_folder
from orderline.sources.tables import TableFolder
from orderline.sources.workspace import materialize
from orderline.streaming import loads, running, totals
from orderline.validation import suite
from orderline.warehouse.star import open_star_schema

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], DataFrame | None]

# Streaming jobs that need the dimension tables, each with its source table.
_STREAMING_JOBS = {
    "fact": (STAGING_TABLE, loads.append_fact),
    "daily-sales": (FACT_TABLE, totals.daily_sales),
    "service-level": (FACT_TABLE, totals.service_level),
}

_ARGUMENTS = {
    "export": {"help": "folder of landed CSV files, or one such file"},
    "warehouse": {"help": "folder of the clean lines, staging and the star"},
    "clean": {"help": "folder that the clean command wrote to"},
    "tables": {"help": "folder of Parquet tables"},
    "output": {"help": "folder to write to"},
    "model": {"help": "folder that the train command wrote to"},
    "inbox": {"help": "folder of the table that is followed"},
    "job": {"choices": _STREAMING_JOBS, "help": "what to keep current"},
    "target": {"choices": sorted(predictions.TARGETS), "help": "what to predict"},
    "name": {"choices": QUERIES, "metavar": "name", "help": "a name that --list shows"},
    "--namespace": {
        "help": "catalog namespace or database schema (default: %(default)s)"
    },
    "--strict": {
        "action": "store_true",
        "help": "publish nothing if a primary key is broken",
    },
    "--run-id": {"help": "resume this run, passing over the tables that it completed"},
    "--multi-line": {"action": "store_true", "help": "allow line breaks inside quotes"},
    "--keep": {
        "nargs": "+",
        "default": [],
        "metavar": "NAME",
        "help": "extra columns to keep",
    },
    "--zero-fractions": {
        "action": "store_true",
        "help": "read 725.0 as a whole number",
    },
    "--every": {"help": 'keep looking for files at an interval such as "5 minutes"'},
    "--output": {"help": "folder in which to store the whole result"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command given in `argv`, show its result, and return the exit code."""
    parser = _build_parser()
    call = parser.parse_args(argv)
    if call.list:
        for name, query in QUERIES.items():
            print(f"{name:30} {query.__doc__.splitlines()[0]}")
        return 0
    if "command" not in call:
        parser.error("name a command")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("orderline").setLevel(logging.INFO)
    try:
        result = call.command(build_session(call.master), call)
    except OrderlineError as error:
        log.error("%s", error)
        return 1
    if result is not None:
        result.show(call.show, truncate=40)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "orderline", description="Order-line analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    parser.add_argument(
        "--show", type=int, default=60, help="rows of the result to print"
    )
    parser.add_argument("--list", action="store_true", help="list the queries and stop")
    subparsers = parser.add_subparsers(title="commands", metavar="command")

    def add_command(
        name: str, command: Command, *arguments: str, **defaults: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(command=command, **defaults)

    read_args = ("--keep", "--zero-fractions")
    refresh_args = ("export", "warehouse", "--run-id")
    add_command("profile", _profile, "export", "output", "--zero-fractions")
    add_command("clean", _clean, "export", "output", *read_args)
    add_command("ingest", _ingest, "export", "output", *read_args)
    add_command(
        "stage", _stage, "export", "warehouse", "--namespace", namespace="staging"
    )
    add_command("load", _load, "warehouse", "--namespace", namespace="staging")
    add_command(
        "load-database", _load_database, "clean", "--namespace", namespace="staging"
    )
    add_command(
        "publish", _publish, "warehouse", "--namespace", "--strict", namespace="dw"
    )
    add_command("register", _register, "warehouse", "--namespace", namespace="dw")
    add_command("validate", _validate, "warehouse")
    add_command("reports", _reports, "warehouse", "output")
    add_command(
        "refresh", _refresh, *refresh_args, *read_args, "--namespace", namespace="dw"
    )
    add_command(
        "bulk-refresh",
        _bulk_refresh,
        *refresh_args,
        "--multi-line",
        "--namespace",
        namespace="dw",
    )
    add_command("merge", _merge, "clean", "warehouse", "--namespace", namespace="dw")
    add_command("watch", _watch, "export", "output", "--every")
    add_command("follow", _follow, "job", "inbox", "warehouse", "output", "--every")
    add_command("train", _train, "target", "warehouse", "output")
    add_command("score", _score, "target", "model", "warehouse", "output")
    add_command("query", _query, "name", "tables", "--output")
    return parser


def _build_read_options(call: Namespace) -> ParsingRules:
    return ParsingRules(
        sorted({normalize_name(name) for name in call.keep}), call.zero_fractions
    )


def _profile(spark: SparkSession, call: Namespace) -> DataFrame:
    """Profile an export before cleaning it."""
    landed = open_landed(spark, call.export)
    rules = ParsingRules((), call.zero_fractions)
    return export.profile_export(landed, TableFolder(spark, call.output), rules)


def _clean(spark: SparkSession, call: Namespace) -> DataFrame:
    """Clean an export and write it as CSV, quarantining unparseable input."""
    output = TableFolder(spark, call.output)
    export.clean_export(
        open_landed(spark, call.export), output, _build_read_options(call)
    )
    return output["summary"]


def _ingest(spark: SparkSession, call: Namespace) -> DataFrame:
    """Profile and clean an export, reading it once."""
    output = TableFolder(spark, call.output)
    return export.ingest_export(
        open_landed(spark, call.export), output, _build_read_options(call)
    )


def _stage(spark: SparkSession, call: Namespace) -> DataFrame:
    """Clean and stage an export, including any extra columns in its files."""
    warehouse = TableFolder(spark, call.warehouse)
    staging.stage_with_extra_columns(
        open_landed(spark, call.export), warehouse, call.namespace
    )
    return warehouse["extra_columns"].groupBy("column_name", "skipped").count()


def _load(spark: SparkSession, call: Namespace) -> DataFrame:
    """Overwrite the staging table from the clean CSV files in the same folder."""
    control_totals = staging.load_staging(
        TableFolder(spark, call.warehouse), call.namespace
    )
    return control_totals.orderBy("order_month")


def _load_database(spark: SparkSession, call: Namespace) -> DataFrame:
    """Overwrite the staging table in the database configured by environment variables."""
    database = Database.from_environment()
    lines = read_clean_csv(TableFolder(spark, call.clean))
    return staging.load_staging_database(lines, database, call.namespace)


def _publish(spark: SparkSession, call: Namespace) -> DataFrame:
    """Rebuild the star schema from the staging table and check its key constraints."""
    warehouse = TableFolder(spark, call.warehouse)
    return publish.publish_star(
        warehouse[STAGING_TABLE], warehouse, call.namespace, call.strict
    )


def _register(spark: SparkSession, call: Namespace) -> None:
    """Register an existing star schema in the catalog."""
    catalog.replace_namespace(
        TableFolder(spark, call.warehouse), call.namespace, STAR_KEYS
    )


def _validate(spark: SparkSession, call: Namespace) -> None:
    """Validate the star schema against staging, exiting with an error if any check fails."""
    warehouse = TableFolder(spark, call.warehouse)
    check_results = suite.validate_star(warehouse, warehouse / "validation")
    check_results.orderBy("block", "check_name").show(call.show, truncate=False)
    failed = suite.failed_checks(check_results)
    if failed:
        raise FailedChecksError(f"These checks failed: {', '.join(failed)}")


def _reports(spark: SparkSession, call: Namespace) -> DataFrame:
    """Refresh the tables behind the five report pages."""
    star = open_star_schema(spark, call.warehouse)
    return report_tables.refresh_report_tables(star, TableFolder(spark, call.output))


def _refresh(spark: SparkSession, call: Namespace) -> DataFrame:
    """Clean, stage, build the star schema and validate it in one run."""
    return refresh.refresh_warehouse(
        spark,
        call.export,
        call.warehouse,
        call.run_id,
        call.namespace,
        _build_read_options(call),
    )


def _bulk_refresh(spark: SparkSession, call: Namespace) -> DataFrame:
    """Refresh from CSV files with identical headers, failing on any malformed record."""
    raw_df = read_export_csv(spark, call.export, multi_line=call.multi_line)
    warehouse = TableFolder(spark, call.warehouse)
    refresh.refresh_from_raw(raw_df, ProgressTracker.of_run(warehouse, call.run_id))
    return refresh.finish_refresh(warehouse, call.namespace).orderBy(
        "block", "check_name"
    )


def _merge(spark: SparkSession, call: Namespace) -> DataFrame:
    """Upsert clean order lines into an existing star schema."""
    clean_folder = TableFolder(spark, call.clean)
    lines = materialize(read_clean_csv(clean_folder), "staged_lines")
    merged = update.update_published_star(
        lines, TableFolder(spark, call.warehouse), call.namespace
    )
    return merged.groupBy("change").count()


def _watch(spark: SparkSession, call: Namespace) -> None:
    """Append files that have landed since the last run to the staging table."""
    landed = stream_landing_folder(spark, call.export)
    job = loads.files_to_staging(landed, TableFolder(spark, call.output))
    running.start(spark, job, call.every).awaitTermination()


def _follow(spark: SparkSession, call: Namespace) -> None:
    """Run a streaming job on the order lines appended to a table since the last run."""
    source = TableFolder(spark, call.inbox)
    warehouse = TableFolder(spark, call.warehouse)
    table, build_job = _STREAMING_JOBS[call.job]
    job = build_job(
        source.read_stream(table), warehouse, TableFolder(spark, call.output)
    )
    running.start(spark, job, call.every).awaitTermination()


def _train(spark: SparkSession, call: Namespace) -> DataFrame:
    """Train an order model, evaluate it on later orders and save it to a new folder."""
    output = TableFolder(spark, call.output)
    predictions.backtest(
        open_star_schema(spark, call.warehouse),
        predictions.TARGETS[call.target],
        output,
    )
    return output["evaluation"]


def _score(spark: SparkSession, call: Namespace) -> DataFrame:
    """Score every order in a star schema with a saved model."""
    star = open_star_schema(spark, call.warehouse)
    model_folder = TableFolder(spark, call.model)
    scores = predictions.score_orders(
        star, predictions.TARGETS[call.target], model_folder
    )
    return TableFolder(spark, call.output).write("order_scores", scores)


def _query(spark: SparkSession, call: Namespace) -> DataFrame:
    """Run a query on a folder of tables without modifying them."""
    result = QUERIES[call.name](spark, call.tables)
    return (
        TableFolder(spark, call.output).write(call.name, result)
        if call.output
        else result
    )
