"""Read raw exports, and read and write clean order lines, using Spark's built-in CSV source."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, raise_error, when

from orderline.functions.csv_text import EXPORT_ENCODING
from orderline.functions.fields import present, cast_field
from orderline.operators.frames import normalize_column_names, require_columns
from orderline.schema import CLEAN_COLUMNS, RAW_COLUMNS, to_ddl
from orderline.sources.tables import (
    TableFolder,
    record_extra_columns,
    with_extra_columns,
)

CLEAN_CSV = "clean_lines"

# Quotes are doubled and backslashes are literal, as in RFC 4180. Spark's defaults would escape with
# backslashes, trim values and truncate timestamps to milliseconds.
_CLEAN_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def read_export_csv(
    spark: SparkSession,
    path: str,
    encoding: str = EXPORT_ENCODING,
    columns: Mapping[str, str] = RAW_COLUMNS,
    multi_line: bool = False,
) -> DataFrame:
    """Read a raw export whose files share one header, resolving `columns` by normalised name.

    This reader fails fast for all-or-nothing loads: a mismatched header or an unparseable number
    fails the job. `multi_line` allows line breaks in quoted fields, but limits parallelism to one
    task per file. Use `orderline.sources.landing_folder` to quarantine invalid input instead.
    """
    raw_df = spark.read.csv(
        path,
        header=True,
        encoding=encoding,
        escape='"',
        multiLine=multi_line,
        enforceSchema=False,
        mode="FAILFAST",
    )
    raw_df = require_columns(normalize_column_names(raw_df), columns)

    def cast_or_fail(name: str, data_type: str) -> Column:
        field = col(name)
        error = raise_error(f"Column {name} holds a value that is no {data_type}")
        return coalesce(
            cast_field(field, data_type), when(present(field).isNotNull(), error)
        )

    return raw_df.select(
        *[
            cast_or_fail(name, data_type).alias(name)
            for name, data_type in columns.items()
        ]
    )


def write_clean_csv(lines: DataFrame, folder: TableFolder) -> None:
    """Overwrite the folder's `clean_lines` with UTF-8 CSV files that include a header.

    The clean columns come first, followed by any extra columns in `lines` as strings.
    """
    path = f"{folder.path}/{CLEAN_CSV}"
    extra_cols = lines.drop(*CLEAN_COLUMNS).columns
    lines.select(*CLEAN_COLUMNS, *extra_cols).write.options(**_CLEAN_CSV_OPTIONS).csv(
        path, mode="overwrite"
    )
    record_extra_columns(folder.spark, path, extra_cols)


def read_clean_csv(folder: TableFolder) -> DataFrame:
    """Read the output of `write_clean_csv`. Empty strings become null; other values round-trip."""
    path = f"{folder.path}/{CLEAN_CSV}"
    columns = with_extra_columns(folder.spark, path, CLEAN_COLUMNS)
    reader = folder.spark.read.schema(to_ddl(columns)).options(**_CLEAN_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")
