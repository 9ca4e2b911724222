"""Shared scratch storage for intermediate results that must survive executor loss."""

import logging
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, struct

from orderline.errors import MissingSettingError
from orderline.sources import files
from orderline.sources.tables import TableFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

log = logging.getLogger(__name__)
_setup_lock = threading.Lock()


def shared_root(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    with _setup_lock:
        root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
        if not root and not context.master.startswith("local"):
            raise MissingSettingError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        root = root or tempfile.mkdtemp(prefix="orderline-")
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(root)
    return root.rstrip("/")


def unique_name(label: str) -> str:
    """Generate a directory or namespace name that is unique across runs."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def scratch_folder(spark: SparkSession, label: str) -> TableFolder:
    """Return a new, empty folder in shared storage and log its path."""
    path = f"{shared_root(spark)}/orderline/{unique_name(label)}"
    log.info("Storing %s in %s", label, path)
    return TableFolder(spark, path)


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[TableFolder]:
    """Create a scratch folder and delete it when the context exits."""
    folder = scratch_folder(spark, label)
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder.path)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def working_copy(tables: TableFolder, *names: str) -> TableFolder:
    """Copy tables to a scratch folder so that updates can run without modifying the originals."""
    copy = scratch_folder(tables.spark, "warehouse")
    copy.write_all({name: tables[name] for name in names})
    return copy


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` eagerly to truncate lineage. Later reads see the same partitions."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` as a scratch table.

    Unlike a checkpoint, a table supports column pruning and has size statistics, which let Spark
    choose a broadcast join before shuffling the other side.
    """
    return scratch_folder(rows.sparkSession, label).write("rows", rows)


def materialize_together(
    tables: Mapping[str, DataFrame], label: str
) -> dict[str, DataFrame]:
    """Materialize several small tables in one query so that Spark can share their scans."""
    struct_dfs = [df.select(struct("*").alias(name)) for name, df in tables.items()]
    union_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), struct_dfs
    )
    stored_df = materialize(union_df, label)
    return {
        name: stored_df.where(isnotnull(name)).select(f"{name}.*") for name in tables
    }
