"""Base class for streaming jobs: starting, resuming from a checkpoint and backfilling from a stored table.

No job uses a watermark, because payments can arrive months late and must still be counted. Spark
delivers each micro-batch at least once with a stable batch ID. The jobs key their writes on that ID, so
reprocessing a batch is idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sluiceway.runtime import estimated_bytes, new_scratch_path, scratch_scope
from sluiceway.sources.folders import escape_glob

# For state too large for the heap: RocksDB keeps it on executor disks, and checkpoints upload only the changelog.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_BYTES_PER_PARTITION = 64 * 2**20
_MAX_FILES_BEFORE_STOP = 1_000


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``path``.

    ``settings`` apply unless the session already sets them. Spark fixes the number of state partitions
    on the first start; it is the session's number of shuffle partitions unless ``state_partitions`` is set.
    """

    schema: ClassVar[StructType]
    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.state_partitions: int | None = None

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's stateful transformation. Only updated rows are passed to ``write_batch``."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last completed micro-batch."""

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the job on any stream matching its ``schema``, with a ``DataStreamWriter`` trigger."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._write_and_tidy)
            .option("checkpointLocation", f"{self.path}/progress")
        )
        settings = {
            name: value
            for name, value in self.settings.items()
            if not self.spark.conf.get(name, None)
        }
        if self.state_partitions:
            settings[_SHUFFLE_PARTITIONS_SETTING] = str(self.state_partitions)
        with _override_session_settings(self.spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, landing_path: str, **options: Any) -> None:
        """Process the Parquet files added to ``landing_path`` since the last call, then stop."""
        # By default Spark skips files that are a week older than the newest one it has seen.
        reader = (
            self.spark.readStream.schema(self.schema)
            .option("maxFileAge", "36500d")
            .options(**options)
        )
        self.start(reader.parquet(landing_path), availableNow=True).awaitTermination()

    def replay(self, path: str) -> DataFrame:
        """Stream a stored Parquet table through a new job and return the result.

        The job processes some of the files, stops, and resumes from its checkpoint for the rest, so
        recovery failures surface early. Files are read in place, except that a single-file table is
        first copied into two files.
        """
        source_df = self.spark.read.schema(self.schema).parquet(path)
        target_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            estimated_bytes(source_df) // _BYTES_PER_PARTITION,
        )
        self.state_partitions = self.state_partitions or min(
            target_partitions, int(self.spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))
        )
        if len(source_df.inputFiles()) == 1:
            path = new_scratch_path(self.spark, "landing")
            source_df.write.option(
                "maxRecordsPerFile", (source_df.count() + 1) // 2
            ).parquet(path)
            source_df = self.spark.read.schema(self.schema).parquet(path)

        file_patterns = sorted(
            escape_glob(file.rpartition("/")[2]) for file in source_df.inputFiles()
        )
        initial_patterns = file_patterns[
            : min(len(file_patterns) // 2, _MAX_FILES_BEFORE_STOP)
        ]
        self.catch_up(path, pathGlobFilter="{" + ",".join(initial_patterns) + "}")
        self.catch_up(path)
        return self.read()

    def _write_and_tidy(self, batch_df: DataFrame, batch: int) -> None:
        with scratch_scope(self.spark):
            self.write_batch(batch_df, batch)


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A streaming query keeps the settings it was started with."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
