"""Jobs that profile a landed export and clean it into CSV."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, length, lit, when

from orderline.cleaning.findings import summarize_cleaning
from orderline.cleaning.intake import IngestionResult, take_in
from orderline.errors import OrderlineError
from orderline.functions.numbers import sum_or_zero
from orderline.operators.frames import (
    as_scalar_subquery,
    columns_of_type,
    union_with_label,
    aggregate_per_column,
    merge_summaries,
)
from orderline.profiling import columns, lines, redundancy, values
from orderline.schema import RAW_COLUMNS, REDUNDANT_COLUMN_PAIRS
from orderline.session import map_concurrently, run_concurrently
from orderline.sources.csv_files import CLEAN_CSV, read_clean_csv, write_clean_csv
from orderline.sources.landed import (
    DEFAULT_PARSING_RULES,
    ParsingRules,
    tally_records,
    unexpected_columns,
)
from orderline.sources.tables import TableFolder, Tables
from orderline.sources.workspace import materialize, materialize_together
from orderline.validation.totals import verify_load

log = logging.getLogger(__name__)

Summary = Callable[[DataFrame], DataFrame]

MAX_EXTRA_COLUMNS = 2000

# Maps each profile table to the function that builds it from the raw lines.
PROFILES = {
    "numeric_summary": lambda raw: columns.describe_numeric(
        raw, lines.SUMMARY_DECIMAL_PLACES
    ),
    "status_crosstab": partial(
        values.crosstab, down="order_status", across="delivery_status"
    ),
    "delivery_statuses": partial(values.value_counts, column="delivery_status"),
    "distinct_counts": lambda raw: columns.distinct_counts(raw, raw.columns),
    "columns": columns.profile_columns,
    "grain": lambda raw: values.check_grain(raw, "order_item_id"),
    "twin_columns": lambda raw: redundancy.compare_column_pairs(
        raw, REDUNDANT_COLUMN_PAIRS
    ),
    "late_rule_agreement": lines.late_rule_agreement,
    "line_shares": lambda raw: as_scalar_subquery(lines.line_shares(raw)),
    "period": lambda raw: as_scalar_subquery(lines.timestamp_period_check(raw)),
}

# Each group of aggregates runs as subqueries of one query and shares a scan. The groups are
# separate because a combined aggregate is so wide that it costs more than the second scan.
_COLUMN_TOTALS = ("columns",)
_LINE_TOTALS = ("twin_columns", "numeric_summary", "line_shares", "period")
# These profiles only need line counts grouped by `_STATUS_COLUMNS`.
_STATUS_PROFILES = ("status_crosstab", "delivery_statuses", "late_rule_agreement")
_STATUS_COLUMNS = (
    "order_status",
    "delivery_status",
    "days_for_shipping_real",
    "days_for_shipment_scheduled",
)


def profile_export(
    landed: DataFrame, output: TableFolder, rules: ParsingRules = DEFAULT_PARSING_RULES
) -> DataFrame:
    """Write the `PROFILES` tables for the parseable records and return the one-row `summary`.

    PII columns are included in the counts, but their values never appear in the profile.
    """
    with take_in(landed, rules, all_columns=True) as ingestion:
        return _write_profile(ingestion, output)["summary"]


def clean_export(
    landed: DataFrame, output: TableFolder, rules: ParsingRules = DEFAULT_PARSING_RULES
) -> DataFrame:
    """Clean the parseable records, write them to the `clean_lines` CSV folder and read it back.

    Also writes `rejected_files`, `quarantined_records`, `unreadable_times` and `summary`. None of
    them contains PII. A rerun overwrites all outputs.
    """
    with take_in(landed, rules) as ingestion:
        return _write_clean_lines(ingestion, output)[CLEAN_CSV]


def ingest_export(
    landed: DataFrame, output: TableFolder, rules: ParsingRules = DEFAULT_PARSING_RULES
) -> DataFrame:
    """Combine `clean_export` and `profile_export` (under `profile`), reading the files once.

    Writes and returns `column_figures`: row, null, distinct and character counts per column for
    the `raw` and `clean` stages, which show the effect of cleaning.
    """
    profile_folder = output / "profile"
    with take_in(landed, rules, all_columns=True) as ingestion:
        raw, clean = run_concurrently(
            output.spark,
            lambda: _write_profile(ingestion, profile_folder, sizes=_column_sizes),
            lambda: _write_clean_lines(ingestion, output, sizes=_column_sizes),
        )
        clean_counts = columns.distinct_counts(
            clean[CLEAN_CSV], clean[CLEAN_CSV].columns
        )
        stats_by_stage = {
            "raw": _build_column_stats(raw["sizes"], raw["distinct_counts"]),
            "clean": _build_column_stats(clean["sizes"], clean_counts),
        }
        return output.write("column_figures", union_with_label("stage", stats_by_stage))


def find_extra_columns(landed: DataFrame, output: TableFolder) -> list[str]:
    """Write the unexpected columns and their files to `extra_columns`; return the usable names."""
    extra_columns = output.write("extra_columns", unexpected_columns(landed))
    usable_columns = (
        extra_columns.where(isnull("skipped")).select("column_name").distinct()
    )
    names = sorted(name for (name,) in usable_columns.take(MAX_EXTRA_COLUMNS + 1))
    if len(names) > MAX_EXTRA_COLUMNS:
        raise OrderlineError(
            f"The files have over {MAX_EXTRA_COLUMNS} extra columns: name some"
        )
    return names


def _write_profile(
    ingestion: IngestionResult, output: TableFolder, **extra_summaries: Summary
) -> Tables:
    """Write the profile tables; return them with `extra_summaries` from the `columns` scan."""
    spark = output.spark
    raw = ingestion.raw_lines().select(*RAW_COLUMNS)

    def write_table(name: str, rows: DataFrame = raw, **options: Column) -> DataFrame:
        return output.write(name, PROFILES[name](rows, **options))

    def write_totals(
        names: Sequence[str], **extra_builders: Summary
    ) -> dict[str, DataFrame]:
        builders = {name: PROFILES[name] for name in names} | extra_builders
        totals = materialize_together(
            {name: build(raw) for name, build in builders.items()}, "raw_totals"
        )
        return totals | output.write_all({name: totals[name] for name in names})

    def write_status_profiles() -> dict[str, DataFrame]:
        counts = materialize(raw.groupBy(*_STATUS_COLUMNS).count(), "status_counts")
        write_from_counts = partial(write_table, rows=counts, weight=col("count"))
        return map_concurrently(spark, write_from_counts, _STATUS_PROFILES)

    remaining = [
        n for n in PROFILES if n not in _COLUMN_TOTALS + _LINE_TOTALS + _STATUS_PROFILES
    ]
    groups = run_concurrently(
        spark,
        lambda: write_totals(_COLUMN_TOTALS, **extra_summaries),
        lambda: write_totals(_LINE_TOTALS),
        write_status_profiles,
        lambda: map_concurrently(spark, write_table, remaining),
    )
    tables = {name: table for group in groups for name, table in group.items()}
    return tables | {"summary": output.write("summary", _profile_summary(tables))}


def _write_clean_lines(
    ingestion: IngestionResult, output: TableFolder, **extra_summaries: Summary
) -> Tables:
    """Write and reread `clean_lines`; return it with `extra_summaries` from the summary scan."""

    def write_findings() -> Row:
        record_counts = materialize(tally_records(ingestion.parsed), "record_tally")
        output.write_all(ingestion.findings(record_counts))
        is_valid = isnull("problem")
        return record_counts.agg(
            sum_or_zero(when(is_valid, col("record_count"))).alias("rows_read"),
            count_if(~is_valid & isnull("rejection")).alias("rows_quarantined"),
        ).first()

    _, input_counts = run_concurrently(
        output.spark,
        lambda: write_clean_csv(ingestion.clean_lines(), output),
        write_findings,
    )
    clean_lines = read_clean_csv(output)
    summary = (
        summarize_cleaning(clean_lines)
        .withColumnRenamed("row_count", "rows_written")
        .withColumns(
            {name: lit(n).cast("bigint") for name, n in input_counts.asDict().items()}
        )
    )
    totals = {"summary": as_scalar_subquery(summary)} | {
        name: build(clean_lines) for name, build in extra_summaries.items()
    }
    totals = materialize_together(totals, "clean_totals")
    counts = output.write("summary", totals["summary"]).first()
    log.info("Cleaned the export into %s: %s", output.path, counts.asDict())
    verify_load(CLEAN_CSV, counts.rows_read, counts.rows_written)
    return totals | {CLEAN_CSV: clean_lines}


def _column_sizes(rows: DataFrame) -> DataFrame:
    string_columns = columns_of_type(rows, "string")

    def size_aggregates(name: str) -> dict[str, Column]:
        return {
            "row_count": count("*"),
            "null_count": count("*") - count(name),
            "text_chars": (
                sum_or_zero(length(name))
                if name in string_columns
                else lit(None).cast("bigint")
            ),
        }

    return aggregate_per_column(rows, rows.columns, size_aggregates)


def _build_column_stats(sizes: DataFrame, distinct_counts: DataFrame) -> DataFrame:
    stats = sizes.join(distinct_counts, "column_name")
    return stats.select(
        "column_name", "row_count", "null_count", "distinct_count", "text_chars"
    )


def _profile_summary(profile: Tables) -> DataFrame:
    def get_distinct_count(column: str) -> Column:
        return F.max(when(col("column_name") == column, col("distinct_count")))

    return merge_summaries(
        profile["columns"].agg(
            F.max("row_count").alias("row_count"),
            F.max("position").alias("column_count"),
        ),
        profile["grain"].withColumnRenamed("is_unique", "line_id_unique"),
        profile["distinct_counts"].agg(
            get_distinct_count("order_id").alias("order_count"),
            get_distinct_count("customer_id").alias("customer_count"),
        ),
        profile["line_shares"],
        profile["period"],
    )
