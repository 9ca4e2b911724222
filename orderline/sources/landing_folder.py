"""Read CSV files of any size from a landing folder into the landed files format.

Spark can split a file on line breaks, but quoted fields may contain them, which limits its CSV
reader to one task per file. This module instead reads files as text lines in parallel. The first
pass checks whether a quoted field may span the boundaries of each block of lines. The second merges
blocks into parts that are guaranteed to start on a record boundary. Each part includes its file's
header, so it can be parsed like a small file.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    desc,
    encode,
    floor,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    replace,
    sort_array,
    struct,
    substring_index,
    url_decode,
    when,
    xxhash64,
)

from orderline.errors import MissingTableError
from orderline.functions import csv_text
from orderline.operators.joins import lookup_join
from orderline.schema import LANDED_TABLE
from orderline.sources import files
from orderline.sources.landed import PART_COLUMN, sanitized_header
from orderline.sources.tables import MAX_BYTES_PER_BATCH, TableFolder
from orderline.sources.workspace import materialize

# Deliberately fractional, so records with a fixed line count cannot span every block boundary.
LINES_PER_BLOCK = 1000.618

_CSV_FILES = "*.[cC][sS][vV]"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def open_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read an export from a folder's landed files table, its CSV files, or a single CSV file.

    Raises `MissingTableError` if none exists, so that a wrong path cannot empty the warehouse.
    """
    folder = TableFolder(spark, path)
    if path.lower().endswith(".csv") and files.exists(spark, path):
        return read_landing_folder(spark, path)
    if LANDED_TABLE in folder:
        return folder[LANDED_TABLE]
    if not files.glob_exists(spark, f"{path}/{_CSV_FILES}"):
        raise MissingTableError(
            f"{path} holds neither CSV files nor the table {LANDED_TABLE}"
        )
    return read_landing_folder(spark, path)


def read_landing_folder(
    spark: SparkSession, path: str, lines_per_block: float = LINES_PER_BLOCK
) -> DataFrame:
    """Return one row per `part` of each file. `file_id` is a hash of the file path."""
    lines = _read_numbered_lines(spark, path, lines_per_block)
    reassigned_blocks = materialize(_find_reassigned_blocks(lines), "export_blocks")
    assigned_lines = lookup_join(
        lines, reassigned_blocks, ["file_id", "block"], keys_like=reassigned_blocks
    )

    headers = _assemble_parts(assigned_lines.where("is_first")).select(
        "file_id", sanitized_header().alias("header")
    )
    headers = materialize(headers, "export_headers")
    parts = lookup_join(
        _assemble_parts(assigned_lines), headers, ["file_id"], keys_like=lines
    )
    content_with_header = concat(col("header").cast("binary"), lit(b"\n"), "content")
    parts = parts.withColumn(
        "content",
        when(isnull(PART_COLUMN), col("content")).otherwise(content_with_header),
    )
    return parts.drop("header").unionByName(
        _empty_files(spark, path), allowMissingColumns=True
    )


def stream_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """Stream CSV files arriving in a folder, one row per file, in size-limited micro-batches."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files_df = reader.load(
        path, pathGlobFilter=_CSV_FILES, maxBytesPerTrigger=MAX_BYTES_PER_BATCH
    )
    return _to_landed_schema(files_df)


def _read_numbered_lines(
    spark: SparkSession, path: str, lines_per_block: float
) -> DataFrame:
    """Read each line as `bytes`, with `block` and `number` as its sort keys within the file."""
    text_df = spark.read.text(path, lineSep="\n", pathGlobFilter=_CSV_FILES).select(
        xxhash64("_metadata.file_path").alias("file_id"),
        url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
            "file_name"
        ),
        col("_metadata.file_block_start").alias("split"),
        col("value").cast("binary").alias("bytes"),
    )
    # Input splits depend on the cores available. Pin them via the RDD so all passes use the same ones.
    pinned_jdf = spark._jsparkSession.createDataFrame(
        text_df._jdf.rdd(), text_df._jdf.schema()
    )
    pinned_df = DataFrame(pinned_jdf, spark)
    block = struct("split", floor(col("number") / lines_per_block).alias("run"))
    return pinned_df.withColumn("number", monotonically_increasing_id()).withColumn(
        "block", block
    )


def _find_reassigned_blocks(lines: DataFrame) -> DataFrame:
    """Return blocks that do not start their own part, with their part's starting block in `from`.

    Blocks up to and including the header belong to the first part, which is flagged `is_first`.
    """
    line = csv_text.decode_export("bytes")
    quote_line_number = when(csv_text.has_unpaired_quote(line), col("number"))
    blocks = lines.groupBy("file_id", "block").agg(
        min_by(csv_text.may_close_field(line), quote_line_number).alias("may_close"),
        max_by(csv_text.may_leave_field_open(line), quote_line_number).alias(
            "may_open"
        ),
        bool_or(~csv_text.is_blank(line)).alias("has_text"),
    )
    # These window partitions contain only one small row per thousand lines of a file.
    file_window = Window.partitionBy("file_id")
    asc_window = file_window.orderBy("block")
    desc_window = file_window.orderBy(desc("block"))
    preceding_window = asc_window.rowsBetween(Window.unboundedPreceding, -1)
    may_be_open = last("may_open", True).over(preceding_window)
    may_be_quoted = may_be_open & last("may_close", True).over(desc_window)
    starts_part = bool_or("has_text").over(
        preceding_window
    ) & ~may_be_quoted.eqNullSafe(True)
    return (
        blocks.withColumn("start", when(starts_part, col("block")))
        .withColumn("from", last("start", True).over(asc_window))
        .where(isnull("start"))
        .select("file_id", "block", "from", isnull("from").alias("is_first"))
    )


def _assemble_parts(assigned_lines: DataFrame) -> DataFrame:
    part = (
        when(isnull("is_first"), col("block")).otherwise(col("from")).alias(PART_COLUMN)
    )
    numbered_line = struct("number", csv_text.decode_export("bytes").alias("line"))
    sorted_lines = sort_array(collect_list(numbered_line))
    text = concat(array_join(sorted_lines["line"], "\n"), lit("\n"))
    content = encode(text, csv_text.EXPORT_ENCODING).alias("content")
    return assigned_lines.groupBy("file_id", "file_name", part).agg(content)


def _empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return a row per zero-byte file. Readers skip these, but they must be reported as rejected."""
    pattern = path if path.lower().endswith(".csv") else f"{path}/{_CSV_FILES}"
    paths = lit(files.find_empty_files(spark, pattern)).cast("array<string>")
    return _to_landed_schema(
        spark.tvf.explode(paths).toDF("path").withColumn("content", lit(b""))
    )


def _to_landed_schema(files_df: DataFrame) -> DataFrame:
    file_name = substring_index("path", "/", -1)
    return files_df.select(
        xxhash64("path").alias("file_id"), file_name.alias("file_name"), "content"
    )
