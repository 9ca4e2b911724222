"""Parse landed export files, stored as DataFrame rows, into order lines.

Spark's CSV reader resolves columns by position and expects all files to share one header. Landed
files vary in column order and may be malformed, so this module tokenises the CSV and resolves
columns by header name, using only native Spark expressions.

Each input row contains a whole file, or one `part` of it with the file's header. `part` is null for
the first part of a file.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_remove,
    array_repeat,
    col,
    concat,
    concat_ws,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from orderline.functions import csv_text
from orderline.functions.fields import present, cast_field
from orderline.operators.frames import estimated_bytes, alias_expressions
from orderline.schema import CLEAN_COLUMNS, RAW_COLUMNS

PART_COLUMN = "part"
EXTRAS_COLUMN = "extras"
RECORDS_PER_CHUNK = 1000

# Maximum size of a Spark binary value.
_MAX_FILE_BYTES = 2 << 30
_BYTES_PER_TASK = 32 << 20


@dataclass(frozen=True)
class ParsingRules:
    """Options for accepting input beyond the 51 expected columns and their standard formats.

    `extra_columns` lists additional normalised header names to load as strings. `zero_fractions`
    accepts integers written as `725.0`, as exported by tools that store nullable integers as floats.
    """

    extra_columns: Sequence[str] = ()
    zero_fractions: bool = False

    def __post_init__(self):
        conflicts = [
            name for name in self.extra_columns if name in RAW_COLUMNS | CLEAN_COLUMNS
        ]
        if conflicts:
            raise ValueError(f"Not extra columns: {', '.join(conflicts)}")


DEFAULT_PARSING_RULES = ParsingRules()


def check_headers(landed_df: DataFrame) -> DataFrame:
    """Return one row per file listing its missing, unexpected and duplicate header names.

    `passed` is true if every expected column appears exactly once. Extra columns are allowed.
    """
    names = col("names")
    return _extract_headers(landed_df).select(
        "file_id",
        "file_name",
        F.size(names).alias("column_count"),
        _missing_names(names).alias("missing"),
        _format_names(array_except(names, _expected_names())).alias("unexpected"),
        _duplicate_names(names).alias("clashing"),
        _is_valid_header(names).alias("passed"),
    )


def unexpected_columns(landed_df: DataFrame) -> DataFrame:
    """List unexpected columns per file with a valid header, with any skip reason in `skipped`."""
    names, name = col("names"), col("column_name")
    skip_reason = (
        when(name == "", "no name")
        .when(_is_duplicate_name(names, name), "comes twice")
        .when(name.isin(*CLEAN_COLUMNS), "name of a clean column")
    )
    return (
        _extract_headers(landed_df)
        .where(_is_valid_header(names))
        .withColumn("column_name", explode(array_except(names, _expected_names())))
        .select("file_id", "file_name", "column_name", skip_reason.alias("skipped"))
    )


def sanitized_header() -> Column:
    """Build a header that resolves columns like the one in `content` but contains no data values.

    An invalid header may be a data row, so only its expected column names are retained.
    """
    headers = array(_header_names())
    sanitized = transform(
        headers,
        lambda names: when(_is_valid_header(names), names).otherwise(
            _filter_expected_names(names)
        ),
    )
    return array_join(sanitized[0], ",")


def split_records(
    landed_df: DataFrame, records_per_chunk: int = RECORDS_PER_CHUNK
) -> DataFrame:
    """Split files with valid headers into one row per record, with nullable string fields.

    `record_number` is the 1-based index of each non-blank data record within its file or part.
    `extra_fields` is the record's field count minus the header's. The expected columns follow.
    """
    records = _split_into_fields(landed_df, (), records_per_chunk)
    return records.where(isnull("rejection")).drop("rejection", EXTRAS_COLUMN)


def parse_records(
    landed_df: DataFrame, rules: ParsingRules = DEFAULT_PARSING_RULES
) -> DataFrame:
    """Parse and validate files in one pass, for `accepted_records` and `build_quarantine_tables`.

    Each row is either a record, whose `problem` is null if it is valid, or a file-level `rejection`.
    Error messages include column names but never values, which may contain PII.
    """
    records = _split_into_fields(landed_df, rules.extra_columns, RECORDS_PER_CHUNK)
    numeric_cols = {
        name: data_type
        for name, data_type in RAW_COLUMNS.items()
        if data_type != "string"
    }
    cast_exprs = {
        f"typed_{name}": cast_field(col(name), data_type, rules.zero_fractions)
        for name, data_type in numeric_cols.items()
    }
    records = _with_pushdown_barrier(records, ["*"], **cast_exprs)

    cast_errors = [
        when(isnotnull(name) & isnull(f"typed_{name}"), name) for name in numeric_cols
    ]
    invalid_cols = concat_ws(",", *cast_errors)
    error_reason = (
        when(isnotnull("rejection"), "rejected file")
        .when(col("extra_fields") < 0, "too few fields")
        .when(col("extra_fields") > 0, "too many fields")
        .when(invalid_cols != "", concat(lit("unreadable number: "), invalid_cols))
    )
    return records.select(
        *_source_key_columns(landed_df),
        "record_number",
        "rejection",
        error_reason.alias("problem"),
        *[
            col(f"typed_{name}").alias(name) if name in numeric_cols else name
            for name in RAW_COLUMNS
        ],
        *([EXTRAS_COLUMN] if rules.extra_columns else []),
    )


def accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return valid records with their `file_id` and any extra fields in the `extras` array."""
    return parsed_df.where(isnull("problem")).drop(
        PART_COLUMN, "record_number", "rejection", "problem"
    )


def tally_records(parsed_df: DataFrame) -> DataFrame:
    """Summarise parsed records for `build_quarantine_tables`, with a `record_count` per row.

    Valid records collapse into one row per file or part. All other rows are kept, even duplicates.
    """
    is_valid = isnull("problem")
    count = col("count")
    record_number = when(~is_valid, col("record_number")).alias("record_number")
    summary_df = parsed_df.groupBy(
        *_source_key_columns(parsed_df), record_number, "rejection", "problem"
    ).count()
    counts = when(is_valid, array(count)).otherwise(
        array_repeat(lit(1), count.cast("int"))
    )
    return summary_df.withColumn("record_count", explode(counts)).drop("count")


def quarantined_records(parsed_df: DataFrame) -> DataFrame:
    """Return the file ID, record number within the file and error reason of each invalid record."""
    records = parsed_df.where(isnull("rejection"))
    record_number = col("record_number").cast("bigint")
    invalid_df = records.where(isnotnull("problem"))
    if PART_COLUMN in parsed_df.columns:
        join_key = struct("file_id", PART_COLUMN).alias("place")
        part_offset = F.sum("count").over(
            Window.partitionBy("file_id").orderBy(PART_COLUMN)
        ) - col("count")
        part_size = (
            F.sum("record_count")
            if "record_count" in parsed_df.columns
            else F.count("*")
        )
        part_sizes = records.groupBy("file_id", PART_COLUMN).agg(
            part_size.alias("count")
        )
        offsets = part_sizes.select(join_key, part_offset.alias("before"))
        invalid_df = invalid_df.select("*", join_key).join(offsets, "place")
        record_number += col("before")
    return invalid_df.select("file_id", record_number, "problem").toDF(
        "file_id", "record_number", "reason"
    )


def rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files that cannot be loaded, with their rejection reasons."""
    return (
        _filter_first_parts(parsed_df)
        .where(isnotnull("rejection"))
        .select("file_id", "rejection.*")
    )


def build_quarantine_tables(parsed_df: DataFrame) -> dict[str, DataFrame]:
    """Build the rejected file and quarantined record tables, which cover all invalid input."""
    return {
        "rejected_files": rejected_files(parsed_df),
        "quarantined_records": quarantined_records(parsed_df),
    }


def _split_into_fields(
    landed_df: DataFrame, extra_columns: Sequence[str], records_per_chunk: int
) -> DataFrame:
    chunks = _repartition_chunks(
        _split_into_chunks(
            landed_df, [*RAW_COLUMNS, *extra_columns], records_per_chunk
        ),
        landed_df,
    )
    metadata_cols = [*_source_key_columns(landed_df), "rejection", "width", "places"]
    records = chunks.select(
        *metadata_cols, "chunk", posexplode_outer("records").alias("offset", "record")
    ).withColumn("record_number", col("chunk") * records_per_chunk + col("offset") + 1)
    field_values = transform(csv_text.split_fields(col("record")), present)
    fields_df = _with_pushdown_barrier(
        records, [*metadata_cols, "record_number"], fields=field_values
    )

    fields, indices = col("fields"), col("places")
    extra_indices = F.slice(indices, len(RAW_COLUMNS) + 1, len(extra_columns))
    return fields_df.select(
        *_source_key_columns(landed_df),
        "record_number",
        "rejection",
        (F.size(fields) - col("width")).alias("extra_fields"),
        *[get(fields, indices[i]).alias(name) for i, name in enumerate(RAW_COLUMNS)],
        transform(extra_indices, lambda index: get(fields, index)).alias(EXTRAS_COLUMN),
    )


def _split_into_chunks(
    landed_df: DataFrame, columns: Sequence[str], size: int
) -> DataFrame:
    """Split each file's `records` into chunks, with the header `width` and column indices (`places`).

    A file with an invalid header produces a single `rejection` row instead.
    """
    records, names = col("records"), col("names")
    all_records = csv_text.records(csv_text.decode_export("content"))
    records_df = _with_pushdown_barrier(
        landed_df, [*_source_key_columns(landed_df), "file_name"], records=all_records
    )
    with_header_df = _with_pushdown_barrier(
        records_df, ["*"], names=csv_text.parse_header_names(get(records, 0))
    )

    def find_column_index(name: Column) -> Column:
        return when(
            ~_is_duplicate_name(names, name),
            array_position(names, name).cast("int") - 1,
        )

    header_errors = {
        "missing": _missing_names(names),
        "clashing": _duplicate_names(names),
    }
    reasons = [
        when(invalid_cols != "", concat(lit(f"{error_type} columns: "), invalid_cols))
        for error_type, invalid_cols in header_errors.items()
    ]
    rejection = struct("file_name", concat_ws("; ", *reasons).alias("reason"))
    chunk_starts = sequence(lit(2), F.size(records), lit(size))
    chunks = transform(chunk_starts, lambda start: F.slice(records, start, size))
    validated_df = with_header_df.where(
        ~_is_valid_header(names) | (F.size(records) > 1)
    ).select(
        *_source_key_columns(landed_df),
        when(~_is_valid_header(names), rejection).alias("rejection"),
        F.size(names).alias("width"),
        transform(_to_name_array(columns), find_column_index).alias("places"),
        when(_is_valid_header(names), chunks).alias("chunks"),
    )
    return validated_df.select(
        "*", posexplode_outer("chunks").alias("chunk", "records")
    ).drop("chunks")


def _repartition_chunks(chunks: DataFrame, landed_df: DataFrame) -> DataFrame:
    """Repartition chunks evenly so that a large file is parsed in parallel.

    Skip the shuffle if files are already split into parts, or if the input per core is at least the
    maximum file size.
    """
    parallelism = landed_df.sparkSession.sparkContext.defaultParallelism
    input_bytes = 0 if landed_df.isStreaming else estimated_bytes(landed_df)
    if PART_COLUMN in landed_df.columns or input_bytes >= parallelism * _MAX_FILE_BYTES:
        return chunks
    return chunks.repartition(
        max(parallelism, input_bytes // _BYTES_PER_TASK), "file_id", "chunk"
    )


def _with_pushdown_barrier(
    rows: DataFrame, keep: Sequence[str], **exprs: Column
) -> DataFrame:
    """Add columns via a generator so that predicate pushdown cannot duplicate their computation."""
    return rows.select(*keep, inline(array(struct(*alias_expressions(exprs)))))


def _source_key_columns(rows: DataFrame) -> list[str]:
    return [name for name in ("file_id", PART_COLUMN) if name in rows.columns]


def _filter_first_parts(rows: DataFrame) -> DataFrame:
    return rows.where(isnull(PART_COLUMN)) if PART_COLUMN in rows.columns else rows


def _extract_headers(landed_df: DataFrame) -> DataFrame:
    return _with_pushdown_barrier(
        _filter_first_parts(landed_df), ["file_id", "file_name"], names=_header_names()
    )


def _header_names() -> Column:
    return csv_text.parse_header_names(
        csv_text.extract_first_record(csv_text.decode_export("content"))
    )


def _to_name_array(names: Sequence[str]) -> Column:
    return split(lit(",".join(names)), ",")


def _expected_names() -> Column:
    return _to_name_array(list(RAW_COLUMNS))


def _filter_expected_names(names: Column) -> Column:
    return F.filter(names, lambda name: array_contains(_expected_names(), name))


def _is_valid_header(names: Column) -> Column:
    return sort_array(_filter_expected_names(names)) == sort_array(_expected_names())


def _is_duplicate_name(names: Column, name: Column) -> Column:
    return F.size(array_remove(names, name)) < F.size(names) - 1


def _missing_names(names: Column) -> Column:
    return _format_names(array_except(_expected_names(), names))


def _duplicate_names(names: Column) -> Column:
    return _format_names(
        F.filter(_expected_names(), lambda name: _is_duplicate_name(names, name))
    )


def _format_names(names: Column) -> Column:
    return array_join(sort_array(names), ",")
