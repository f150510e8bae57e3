"""Base class for streaming jobs: file source, checkpointing and state store configuration."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creditloom.errors import InputError
from creditloom.operators.frames import create_local_df
from creditloom.sources import files
from creditloom.sources.catalog import read_source
from creditloom.sources.schemas import SCHEMAS
from creditloom.sources.scratch import is_local_mode

# A backlog is processed in micro-batches of about this size, which bounds the shuffle per batch.
MAX_BATCH_BYTES = 8 * 1024**3

# By default Spark ignores files more than a week older than the newest file.
_MAX_FILE_AGE = "36500d"

_MIN_CLUSTER_PARTITIONS = 200
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamingJob(ABC):
    """Streams one source table and incrementally updates the tables in ``output_dir``.

    The source is ``<input_dir>/<table>.parquet``: a file, or a folder that new files land in.
    The checkpoint is stored with the output, so a job restarted on the same folder resumes where
    it stopped. All writes are idempotent under micro-batch replay.

    Late data is never dropped, so there is no watermark. Aggregation state is kept in RocksDB.
    """

    source: str
    output_mode = "update"

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str):
        self.spark = spark
        self.input_dir = input_dir
        self.output_dir = output_dir

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations to the source."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream to the output tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, trigger_interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the query. Without an interval such as ``"1 minute"``, it stops once caught up."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.transform(self._feed(files_per_batch))
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write_batch)
            .option("checkpointLocation", f"{self.output_dir}/progress")
            .trigger(**trigger)
        )
        with _state_store_defaults(self.spark):
            return writer.start()

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Process all available input and return the result."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        if not files.list_names(self.spark, f"{self.output_dir}/progress/commits"):
            # No input has arrived yet; write an empty batch to initialise the output schemas.
            empty_df = create_local_df(self.spark, [], SCHEMAS[self.source].ddl)
            self.write_batch(self.transform(empty_df), -1)
        return self.read()

    def _feed(self, files_per_batch: int | None) -> DataFrame:
        path = f"{self.input_dir}/{self.source}.parquet"
        if not files.exists(self.spark, path):
            raise InputError(f"The feed {path} is missing.")
        if files.size(self.spark, path):
            # Validate first: an explicit schema silently reads a missing required column as null.
            read_source(self.spark, path, self.source)
        reader = self.spark.readStream.schema(SCHEMAS[self.source].ddl)
        reader = reader.option("maxFileAge", _MAX_FILE_AGE)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        # Braces make the path a glob, which unlike a plain path may also refer to a single file.
        return reader.parquet(f"{self.input_dir}/{{{self.source}.parquet}}")


def batch_partitions(spark: SparkSession) -> int:
    """Return the partition count for micro-batches, at least one per core.

    A minimum applies on clusters, which may scale out after the state partition count is fixed.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local_mode(spark) else max(cores, _MIN_CLUSTER_PARTITIONS)


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a query copies at startup."""
    defaults = {
        f"{_STATE_STORE_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.shuffle.partitions": str(batch_partitions(spark)),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
