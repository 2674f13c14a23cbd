"""Materializing intermediate results so that they are computed once and survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from aftermath.errors import JobError

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
BROADCAST_LIMIT_SETTING = "spark.aftermath.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_BYTES_PER_CELL = 16


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all machines share, named by `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if context.master.partition("[")[0] != "local":
            raise JobError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="aftermath-"))
        return context.getCheckpointDir()
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def get_scratch_dir(spark: SparkSession, name: str | None = None) -> str:
    """Return a per-application path under the checkpoint directory, unique unless `name` is set."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/aftermath-{app_id}/{name or uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute a DataFrame and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a `with` block, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_partition_count(spark: SparkSession) -> int:
    """Return the partition count for data that is cheap to shuffle but expensive to process.

    By default, adaptive execution sizes partitions by bytes, which would leave cores idle.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def with_columns_evaluated_once(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like `withColumns`, but prevent expensive expressions from being re-evaluated.

    Catalyst inlines a column's expression into every downstream filter on it. A generator blocks
    that pushdown, so the columns are produced by one that yields exactly one row. The expressions
    must not read struct fields: nested column pruning below a generator can corrupt the plan.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    record = F.struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select(*passthrough_cols, F.inline(F.array(record)))


@dataclass(frozen=True)
class Sized:
    """A DataFrame that is cheap to re-read, with its row count and estimated size."""

    rows: DataFrame
    count: int
    size_in_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        limit = self.rows.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, None)
        return self.size_in_bytes <= int(limit or _DEFAULT_BROADCAST_LIMIT)

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is within the broadcast limit."""
        return F.broadcast(self.rows) if self.fits_broadcast else self.rows

    def part(self, *columns: Column | str, where: Column | None = None) -> "Sized":
        """Select `columns`, optionally filtering the rows by `where` first."""
        filtered = self.rows if where is None else self.rows.filter(where)
        return self._smaller(filtered.select(*columns))

    def ids(self, column: str) -> "Sized":
        """Select a single numeric column, estimating its size from the row count."""
        return Sized(self.rows.select(column), self.count, self.count * _BYTES_PER_CELL)

    def summed(self, keys: Sequence[str], column: str, output_col: str) -> "Sized":
        """Sum `column` grouped by `keys`. The result is never larger than this table."""
        return self._smaller(
            self.rows.groupBy(*keys).agg(F.sum(column).alias(output_col))
        )

    def _smaller(self, rows: DataFrame) -> "Sized":
        """Reuse this size as an upper bound for `rows`, or re-measure if too large to broadcast."""
        return replace(self, rows=rows) if self.fits_broadcast else measure(rows)


def measure(rows: DataFrame) -> Sized:
    """Count the rows of a written or checkpointed table and estimate its in-memory size."""
    row_bytes = F.lit(_BYTES_PER_CELL * len(rows.columns)).cast("long")
    for field in rows.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.zeroifnull(F.octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            row_bytes += F.zeroifnull(F.octet_length(F.to_json(field.name))) * 4
    count, total_bytes = rows.agg(F.count("*"), F.sum(row_bytes)).first()
    return Sized(rows, count, total_bytes or 0)


def materialize_with_size(rows: DataFrame) -> Sized:
    """Checkpoint a DataFrame and return it with its row count and estimated size."""
    return measure(materialize(rows))
