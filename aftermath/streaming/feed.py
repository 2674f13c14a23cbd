"""Read Parquet files as a stream and publish each micro-batch exactly once."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aftermath.errors import JobError
from aftermath.plans.staging import get_scratch_dir, get_partition_count
from aftermath.session import clone_session
from aftermath.sources import files
from aftermath.sources.formats import write_files
from aftermath.sources.outputs import OutputFolder, find_published
from aftermath.sources.tables import get_file_sizes, read_table, require_input

BATCH_LIMIT_SETTING = "spark.aftermath.batchBytesPerCore"
_DEFAULT_BATCH_LIMIT = 128 * 1024 * 1024

# State outgrows the default on-heap store, so keep it in RocksDB on the executors' disks.
# Changelog checkpointing uploads only the changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default, Spark skips incoming files that are over a week older than the newest file.
_MAX_FILE_AGE = "36500d"

# Bytes per task when replaying a table: the minimum per batch and the maximum across all batches.
_MIN_BYTES_PER_TASK = 64 * 1024
_MAX_BYTES_PER_TASK = 128 * 1024 * 1024
_MIN_REPLAY_BATCHES = 3


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source over a folder of Parquet files, with its trigger settings.

    Each batch reads whole files up to `bytes_per_batch` (default: 128 MB per core), and always at
    least one file. With a trigger `interval` such as '30 seconds', the query runs until it is
    stopped or `should_stop` returns True. Without one, it processes the available files and exits.
    `partitions` overrides the session's shuffle partition count and, on the first run, fixes the
    number of state stores.
    """

    location: str
    bytes_per_batch: int | None = None
    interval: str | None = None
    partitions: int | None = None
    should_stop: Callable[[], bool] | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Validate the schema of any existing files and open the stream in an isolated session."""
        require_input(spark, self.location)
        if files.find_first_data_file(spark, self.location):
            read_table(spark, self.location, schema)
        overrides = {
            key: spark.conf.get(key, value)
            for key, value in _STATE_STORE_SETTINGS.items()
        }
        if self.partitions:
            overrides["spark.sql.shuffle.partitions"] = str(self.partitions)
        return (
            clone_session(spark, overrides)
            .readStream.schema(schema)
            .option(
                "maxBytesPerTrigger", self.bytes_per_batch or _get_batch_limit(spark)
            )
            .option("maxFileAge", _MAX_FILE_AGE)
            .parquet(self.location)
        )

    def run(
        self,
        stream_df: DataFrame,
        out: OutputFolder,
        write_batch: Callable[[DataFrame], None],
        output_mode: str = "append",
    ) -> OutputFolder:
        """Stage each batch in `out` with `write_batch`, then publish it with its batch ID.

        Spark replays a batch if the query stopped before committing it to the checkpoint. If that
        batch was already published, it is only executed to rebuild the streaming state.
        """
        checkpoint = f"{out.location}/_stream"
        if out.last_batch is not None and not files.exists(out.spark, checkpoint):
            raise JobError(
                f"The stream cannot resume without {checkpoint}. Give it a new output."
            )

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            if out.last_batch is not None and batch_id <= out.last_batch:
                batch_df.write.save(format="noop", mode="append")
            else:
                write_batch(batch_df)
                out.publish(batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .trigger(**trigger)
            .foreachBatch(publish_batch)
        )
        query = writer.start(checkpointLocation=checkpoint)
        try:
            while not query.awaitTermination(timeout=1):
                if self.should_stop and self.should_stop():
                    break
        finally:
            query.stop()
        return out


def create_replay_source(
    spark: SparkSession, location: str, schema: StructType
) -> FileStreamSource:
    """Create a source that replays a stored table in bounded batches, e.g. for a backfill.

    Even small tables are split into several batches. The table is streamed in place unless it is
    a published dataset or has a file much larger than a batch. In those cases it is first
    repartitioned into a scratch folder.
    """
    df = read_table(spark, location, schema)
    total_bytes, max_file_bytes = get_file_sizes(spark, location)
    num_batches = max(
        _MIN_REPLAY_BATCHES, math.ceil(total_bytes / _get_batch_limit(spark))
    )
    tasks_per_batch = min(
        math.ceil(total_bytes / num_batches / _MIN_BYTES_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    num_partitions = min(
        get_partition_count(spark),
        max(tasks_per_batch, total_bytes // _MAX_BYTES_PER_TASK),
    )
    if max_file_bytes > 2 * total_bytes / num_batches or find_published(
        spark, location
    ):
        location = get_scratch_dir(spark)
        write_files(df.repartition(num_batches * tasks_per_batch), location, "parquet")
        total_bytes, max_file_bytes = get_file_sizes(spark, location)
    # A batch stops before the file that would exceed its limit, so add half a file of headroom.
    return FileStreamSource(
        location,
        total_bytes // num_batches + max_file_bytes // 2,
        partitions=num_partitions,
    )


def _get_batch_limit(spark: SparkSession) -> int:
    bytes_per_core = int(
        spark.conf.get(BATCH_LIMIT_SETTING, None) or _DEFAULT_BATCH_LIMIT
    )
    return bytes_per_core * spark.sparkContext.defaultParallelism
