"""Read and write the directories of Parquet tables that every job uses for input and output."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import spark_partition_id

from orderline.errors import MissingTableError, OrderlineError
from orderline.functions.times import period_start
from orderline.schema import FACT_TABLE, STAGING_TABLE, TABLE_COLUMNS, to_ddl
from orderline.session import map_concurrently
from orderline.sources import files

# The fact table is partitioned by order month so that date filters skip whole files.
MONTH_COLUMN = "order_month"
_PARTS_PER_MONTH = 8

# Spark readers ignore files whose names start with an underscore.
_EXTRA_COLUMNS_MARKER = "_extra_columns"

# Tables written by a stream are partitioned by micro-batch.
_BATCH_ID_COLUMN = "batch_id"
MAX_FILES_PER_BATCH = 2000
MAX_BYTES_PER_BATCH = 8 << 30


class Tables(Protocol):
    """Table lookup by name, such as a `TableFolder` or a dict of DataFrames."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class TableFolder:
    """Tables stored as `<path>/<name>.parquet` on any file system accessible to Spark."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> TableFolder:
        return TableFolder(self.spark, f"{self.path}/{name}")

    def __contains__(self, name: str) -> bool:
        return files.exists(self.spark, self.location(name))

    def __getitem__(self, name: str) -> DataFrame:
        location = self._existing_location(name)
        if name not in TABLE_COLUMNS:
            return self.spark.read.parquet(location).drop(_BATCH_ID_COLUMN)
        columns = self.columns(name)
        partition_columns = {_BATCH_ID_COLUMN, MONTH_COLUMN} - columns.keys()
        return (
            self.spark.read.schema(to_ddl(columns))
            .parquet(location)
            .drop(*partition_columns)
        )

    def columns(self, name: str) -> Mapping[str, str]:
        """Return a built-in table's column names and types, including any extra staging columns."""
        if name == STAGING_TABLE:
            return with_extra_columns(
                self.spark, self.location(name), TABLE_COLUMNS[name]
            )
        return TABLE_COLUMNS[name]

    def location(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.path}/{name}.parquet"

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        writer = _build_writer(name, rows).option("partitionOverwriteMode", "static")
        writer.parquet(self.location(name), "overwrite")
        if name == STAGING_TABLE:
            extra_columns = rows.drop(*TABLE_COLUMNS[name]).columns
            record_extra_columns(self.spark, self.location(name), extra_columns)
        if name in TABLE_COLUMNS:
            return self[name]
        return self.spark.read.schema(rows.schema).parquet(self.location(name))

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently and read them back."""
        return map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table and read back the full table."""
        _build_writer(name, rows).parquet(self.location(name), "append")
        return self[name]

    def read_stream(
        self, name: str, files_per_batch: int = MAX_FILES_PER_BATCH
    ) -> DataFrame:
        """Read an append-only table as a stream, using its declared schema."""
        reader = self.spark.readStream.schema(to_ddl(TABLE_COLUMNS[name]))
        configured_reader = reader.options(
            maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
        )
        return configured_reader.parquet(self._existing_location(name))

    def write_batch(self, batch_id: int, tables: Mapping[str, DataFrame]) -> None:
        """Write one micro-batch to several tables. A retried batch overwrites its own partition."""

        def write_partition(name: str) -> None:
            location = self.location(name)
            # Spark would ignore the table's top-level data files once batch partitions were added.
            if files.exists(self.spark, f"{location}/_SUCCESS"):
                raise OrderlineError(
                    f"{location} was written whole, so no stream can add to it"
                )
            tables[name].write.parquet(
                f"{location}/{_BATCH_ID_COLUMN}={batch_id}", "overwrite"
            )

        map_concurrently(self.spark, write_partition, tables)

    def _existing_location(self, name: str) -> str:
        if name not in self:
            raise MissingTableError(
                f"Table {name} is absent: nothing at {self.location(name)}"
            )
        return self.location(name)


def record_extra_columns(spark: SparkSession, path: str, names: Sequence[str]) -> None:
    """Record in a marker file any undeclared string columns just written to `path`."""
    if names:
        files.write_marker(spark, f"{path}/{_EXTRA_COLUMNS_MARKER}", "\n".join(names))


def with_extra_columns(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> dict[str, str]:
    """Return the declared `columns` followed by any extra columns recorded for `path`."""
    marker_text = files.read_marker(spark, f"{path}/{_EXTRA_COLUMNS_MARKER}") or ""
    return {**columns, **dict.fromkeys(marker_text.splitlines(), "string")}


def repartition_by_month(df: DataFrame) -> DataFrame:
    """Repartition fact rows so that each task handles few months and writes full-sized files.

    Otherwise, late-arriving rows spread every month across every task. Months are salted to avoid
    stragglers caused by skew, and Spark splits any partition that is still too large.
    """
    salted_df = with_month(df).withColumn(
        "_part", spark_partition_id() % _PARTS_PER_MONTH
    )
    return salted_df.hint("rebalance", MONTH_COLUMN, "_part").drop(
        MONTH_COLUMN, "_part"
    )


def with_month(df: DataFrame) -> DataFrame:
    """Add the order month partition column to fact rows."""
    return df.withColumn(MONTH_COLUMN, period_start("order_date"))


def _build_writer(name: str, rows: DataFrame) -> DataFrameWriter:
    if name != FACT_TABLE:
        return rows.write
    return with_month(repartition_by_month(rows)).write.partitionBy(MONTH_COLUMN)
