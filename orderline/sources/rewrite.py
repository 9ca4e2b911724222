"""Crash-safe rewrites of a table from data derived from that same table.

Spark cannot overwrite a path it is reading, and an interrupted overwrite would lose both the old
and the new data. New rows are therefore written to a pending location and recorded in a marker
file, after which publishing can be retried until it succeeds. Dimensions are overwritten with a
copy. The fact table is too large to copy, so new files are moved in and replaced files moved out.
"""

import json
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_substr

from orderline.errors import OrderlineError
from orderline.schema import FACT_TABLE, TABLE_COLUMNS
from orderline.session import smaller_splits
from orderline.sources import files
from orderline.sources.tables import MONTH_COLUMN, TableFolder, with_month
from orderline.sources.workspace import unique_name

CHANGE_KEPT = "kept"

# Write tasks sort rows by month, which expands them to over ten times their size on disk.
_SORTED_SPLIT_BYTES = 16 << 20


def rewrite_table(folder: TableFolder, name: str, rows: DataFrame) -> DataFrame:
    """Overwrite a table and return the pending copy of `rows`, valid until the next rewrite.

    Derive `rows` from `recover_table` in case an earlier rewrite was interrupted. Columns outside
    the table schema, such as a change type, appear only in the returned DataFrame.
    """
    pending_df = folder.write(_pending_table_name(name), rows)
    _commit(folder, name, moves=None)
    return pending_df


def replace_fact_files(
    folder: TableFolder, old_paths: Collection[str], lines: DataFrame
) -> DataFrame:
    """Replace the given fact table files with `lines`, writing each row only once.

    `lines` must have a `change` column. Returns the full fact table with that column, set to `kept`
    for rows in untouched files. Replaced files are archived in a new directory under `retired`.
    """
    spark = folder.spark
    table_path = folder.location(FACT_TABLE)
    run_id = unique_name("merge")
    if (
        not folder[FACT_TABLE]
        .where(~col("_metadata.file_path").contains(f"/{MONTH_COLUMN}="))
        .isEmpty()
    ):
        raise OrderlineError(f"{table_path} is not stored by order month")
    pending_path = f"{folder.path}/pending/{run_id}"
    with smaller_splits(spark, _SORTED_SPLIT_BYTES):
        with_month(lines).write.parquet(
            pending_path, partitionBy=["change", MONTH_COLUMN]
        )

    moves = []
    for path in files.matches(spark, f"{pending_path}/*/*/part-*"):
        change, month_dir, file_name = path.split("/")[-3:]
        moves.append(
            (
                path,
                f"{table_path}/{month_dir}/{run_id}-{change.removeprefix('change=')}-{file_name}",
            )
        )
    for path in old_paths:
        moves.append(
            (path, "/".join([folder.path, "retired", run_id, *path.split("/")[-2:]]))
        )
    _commit(folder, FACT_TABLE, moves)

    change = regexp_substr("_metadata.file_name", lit(f"(?<=^{run_id}-)[a-z]+"))
    return folder[FACT_TABLE].withColumn("change", coalesce(change, lit(CHANGE_KEPT)))


def recover_table(folder: TableFolder, name: str) -> DataFrame:
    """Complete any interrupted rewrite and return the table."""
    marker = files.read_marker(folder.spark, _marker(folder, name))
    if marker:
        _put_in_place(folder, name, json.loads(marker)["moves"])
    return folder[name]


def clear_pending_rewrite(folder: TableFolder, name: str) -> None:
    """Clear the pending rewrite marker. Call this before rebuilding a table from another source."""
    if files.exists(folder.spark, _marker(folder, name)):
        files.write_marker(folder.spark, _marker(folder, name), "")


def _commit(
    folder: TableFolder, name: str, moves: list[tuple[str, str]] | None
) -> None:
    files.write_marker(
        folder.spark, _marker(folder, name), json.dumps({"moves": moves})
    )
    _put_in_place(folder, name, moves)


def _put_in_place(
    folder: TableFolder, name: str, moves: list[tuple[str, str]] | None
) -> None:
    if moves is None:
        folder.write(
            name, folder[_pending_table_name(name)].select(*TABLE_COLUMNS[name])
        )
    for source, target in moves or ():
        if files.exists(folder.spark, source):
            files.move(folder.spark, source, target)
    clear_pending_rewrite(folder, name)


def _pending_table_name(name: str) -> str:
    return f"pending/{name}_rows"


def _marker(folder: TableFolder, name: str) -> str:
    return f"{folder.path}/pending/{name}.json"
