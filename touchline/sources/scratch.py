"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

A written table cuts the lineage, survives the loss of any executor and tells the optimizer its true
size. Each application works in a new sub-folder of its own, which goes away when it ends. Loops
and streams give their tables back earlier, by :func:`release` or :func:`scratch_scope`. Only
folders that this module has made are ever removed.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from touchline.sources.folders import FolderError, resolve_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_application_folders: dict[str, str] = {}
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope: ContextVar[dict[str, SparkSession]] = ContextVar("scratch_scope")


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It is optional only in local mode."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise FolderError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique temporary path that stays valid until the application exits."""
    return f"{_get_application_folder(spark, get_shared_root(spark))}/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, to avoid recomputation or truncate lineage."""
    spark = rows.sparkSession
    folder = scratch_folder(spark, "table")
    _scope.get({})[folder] = spark
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(folder)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _table_folders[materialized_df] = folder
    return materialized_df


def materialize_and_measure(
    rows: DataFrame, /, **measures: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also collect aggregate metrics during the write."""
    observation = Observation()
    metric_exprs = [measure.alias(name) for name, measure in measures.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also count the rows during the write."""
    materialized_df, metrics = materialize_and_measure(rows, rows=F.count("*"))
    return materialized_df, metrics["rows"]


def release(*dfs: DataFrame) -> None:
    """Delete :func:`materialize` results that are no longer read. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _table_folders.pop(df, None):
            _scope.get({}).pop(folder, None)
            _delete_folder(df.sparkSession, folder)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the tables that the current thread materialized within the block.

    Yields a function that retains a table by moving it to the parent scope, and returns that table.
    """
    parent_scope, current_scope = _scope.get({}), {}

    def retain(df: DataFrame) -> DataFrame:
        folder = _table_folders[df]
        parent_scope[folder] = current_scope.pop(folder)
        return df

    token = _scope.set(current_scope)
    try:
        yield retain
    finally:
        _scope.reset(token)
        for folder, spark in current_scope.items():
            _delete_folder(spark, folder)


def _delete_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = resolve_path(spark, folder)
    file_system.delete(hadoop_path, True)


def _get_application_folder(spark: SparkSession, root: str) -> str:
    if root not in _application_folders:
        folder = f"{root.rstrip('/')}/touchline-{uuid4().hex}"
        file_system, hadoop_path = resolve_path(spark, folder)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
        _application_folders[root] = folder
    return _application_folders[root]
