"""Cluster runtime utilities: shared scratch storage, durable checkpoints and size checks."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Row limit for configuration tables (runs, suites and rule files). Exceeding it indicates an error.
MAX_CONFIGURATION_ROWS = 100_000
# The optimiser reports at least this many bytes for a source of unknown size.
SIZE_UNKNOWN = 2**56

_HALF_SPLIT_BYTES = 2 * 2**20
_BYTES_PER_PARTITION = 32 * 2**20
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scoped_checkpoint_dirs: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)
_checkpoint_dir_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="sluiceway-")
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/sluiceway/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a small DataFrame to shared storage so it survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a large DataFrame as Parquet, enabling pruning and accurate size statistics downstream."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    if (scoped_dirs := _scoped_checkpoint_dirs.get()) is not None:
        scoped_dirs.append(path)
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _checkpoint_dir_by_df[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if (path := _checkpoint_dir_by_df.pop(df, None)) is not None:
            _delete_checkpoint(df.sparkSession, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that ``materialize`` created within the block.

    Use this only when all results of the block are persisted to tables.
    """
    scoped_dirs = []
    token = _scoped_checkpoint_dirs.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_checkpoint_dirs.reset(token)
        for path in scoped_dirs:
            _delete_checkpoint(spark, path)


def _delete_checkpoint(spark: SparkSession, folder: str) -> None:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle cleanup within the block, deleting shuffle files as soon as each query finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate, based on file sizes, without triggering a job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def input_bytes(rows: DataFrame) -> int:
    """Return the largest known source table size in the query plan, without triggering a job."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())]
    return max((size for size in sizes if size < SIZE_UNKNOWN), default=0)


def is_small(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the auto-broadcast threshold, without triggering a job."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def collect_configuration(rows: DataFrame, description: str) -> list[Row]:
    """Collect a configuration table to the driver. Raise rather than truncate if it exceeds the row limit."""
    collected_rows = rows.limit(MAX_CONFIGURATION_ROWS + 1).collect()
    if len(collected_rows) > MAX_CONFIGURATION_ROWS:
        raise ValueError(f"more than {MAX_CONFIGURATION_ROWS} {description}")
    return collected_rows


def collect_run_ids(rows: DataFrame) -> list[int]:
    """Return the distinct ``run_id`` values in ascending order."""
    return sorted(
        row.run_id
        for row in collect_configuration(rows.select("run_id").distinct(), "runs")
    )


def broadcast_runs(runs_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a DataFrame with one row per run if its count is within the configuration limit."""
    return (
        runs_df.hint("broadcast")
        if runs_df.count() <= MAX_CONFIGURATION_ROWS
        else runs_df
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few Python tuples as a local relation, without starting a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def repartition_small_input(df: DataFrame, key: str) -> DataFrame:
    """Repartition an input across all cores if it is too small for Spark to split. Large inputs are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if estimated_bytes(df) < parallelism * _HALF_SPLIT_BYTES
        else df
    )


def repartition_evenly(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows across all cores for expensive processing, even if they come from only a few files."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    target_partitions = min(
        input_bytes(rows) // _BYTES_PER_PARTITION, shuffle_partitions(rows.sparkSession)
    )
    return rows.repartition(parallelism * (target_partitions // parallelism + 1), *keys)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently and return their results. Exceptions propagate to the caller."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
