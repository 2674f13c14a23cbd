"""A versioned job output folder whose datasets are committed together atomically.

    <output>/predictions/7f3a.../part-00000.json     immutable data file
    <output>/_versions/2.json                        manifest of the data folders in version 2

Readers use the latest version, and a manifest is only committed once all its data is written.
An interrupted job therefore leaves the previous version readable, a rerun replaces it without
duplicates, and no file is ever overwritten or deleted.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aftermath.errors import ConcurrentPublishError, InputError
from aftermath.plans.joins import prefilter_by_keys
from aftermath.plans.staging import Sized
from aftermath.sources import files
from aftermath.sources.formats import read_files, write_files

# Compact append and upsert folders in groups of this size to limit the folder count.
_MERGE_RUN = 32

# Compaction merges patches into the base table once they exceed this fraction of its size.
_PATCH_SHARE = 0.25


@dataclass(frozen=True)
class _Dataset:
    """A dataset's manifest entry. Rows in `patches` replace earlier rows with the same `key`."""

    folders: list[str]
    file_format: str | None = None
    schema: dict | None = None
    appends: int = 0
    key: str | list[str] | None = None
    patches: list[str] = field(default_factory=list)


class OutputFolder:
    """The latest version of an output folder, plus any changes staged since it was opened.

    Changes are visible through this instance immediately, and to other readers after `publish`.
    """

    def __init__(
        self, spark: SparkSession, location: str, log: str = "_versions"
    ) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self._log = f"{self.location}/{log}"
        self.version = self._latest_version()
        self.last_batch: int | None = None
        self._datasets: dict[str, _Dataset] = {}
        if self.version:
            manifest = json.loads(
                files.read_text(spark, self._version_file(self.version))
            )
            self.last_batch = manifest["last_batch"]
            self._datasets = {
                name: _Dataset(**entry) for name, entry in manifest["datasets"].items()
            }

    def __contains__(self, name: str) -> bool:
        return name in self._datasets

    @property
    def names(self) -> list[str]:
        return sorted(self._datasets)

    def paths(self, name: str) -> list[str]:
        """Return the dataset's current data folders. Its other folders are obsolete."""
        dataset = self._dataset(name)
        return self._absolute(dataset.folders + dataset.patches)

    def read(self, name: str, for_keys: Sized | None = None) -> DataFrame:
        """Read the dataset. `for_keys` is a best-effort filter, so other keys may still appear."""
        dataset = self._dataset(name)

        def prefilter(rows: DataFrame) -> DataFrame:
            return prefilter_by_keys(rows, for_keys) if for_keys else rows

        base_df = prefilter(self._read_folders(dataset, dataset.folders))
        if not dataset.patches:
            return base_df
        patched_keys_df = prefilter(
            self._read_folders(dataset, dataset.patches)
        ).select(dataset.key)
        unchanged_df = base_df.join(patched_keys_df, dataset.key, "left_anti").select(
            *base_df.columns
        )
        return unchanged_df.union(prefilter(self._read_patches(dataset)))

    def write(
        self,
        name: str,
        rows: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Replace the dataset's contents with `rows`."""
        folder = self._write_folder(name, rows, file_format, partition_by)
        self._datasets[name] = _Dataset([folder], file_format, rows.schema.jsonValue())

    def append(self, name: str, rows: DataFrame) -> None:
        """Append `rows` to the dataset."""
        if name not in self:
            self.write(name, rows)
            return
        dataset = self._datasets[name]
        folders = [
            *dataset.folders,
            self._write_folder(name, rows, dataset.file_format),
        ]
        tier_writes = append_count = dataset.appends + 1
        while tier_writes % _MERGE_RUN == 0:
            recent_df = self._read_folders(dataset, folders[-_MERGE_RUN:])
            folders[-_MERGE_RUN:] = [
                self._write_folder(name, recent_df, dataset.file_format)
            ]
            tier_writes //= _MERGE_RUN
        self._datasets[name] = replace(dataset, folders=folders, appends=append_count)

    def upsert(self, name: str, rows: DataFrame, key: str | list[str]) -> None:
        """Insert or replace the rows by their unique `key`.

        Changes are stored as merge-on-read patches. The base table is only rewritten once the
        patches grow large.
        """
        if name not in self:
            self.write(name, rows)
            return
        dataset = self._datasets[name]
        patches = [
            *dataset.patches,
            self._write_folder(name, rows, dataset.file_format),
        ]
        dataset = self._datasets[name] = replace(dataset, key=key, patches=patches)
        if len(patches) < _MERGE_RUN:
            return
        if self._size(patches) > _PATCH_SHARE * self._size(dataset.folders):
            self.write(name, self.read(name), dataset.file_format)
        else:
            merged_patch = self._write_folder(
                name, self._read_patches(dataset), dataset.file_format
            )
            self._datasets[name] = replace(dataset, patches=[merged_patch])

    def reserve(self, name: str) -> str:
        """Allocate a folder where the caller can write a non-tabular dataset, such as a model."""
        self._datasets[name] = _Dataset([self._new_folder(name)])
        return self.paths(name)[0]

    def adopt(self, other: "OutputFolder") -> None:
        """Replace the dataset entries with those from another version log at the same location."""
        self._datasets = dict(other._datasets)

    def publish(self, batch: int | None = None) -> "OutputFolder":
        """Commit all staged changes atomically. Streams pass `batch` to record the batch ID."""
        if batch is not None:
            self.last_batch = batch
        datasets = {name: asdict(dataset) for name, dataset in self._datasets.items()}
        manifest = {"last_batch": self.last_batch, "datasets": datasets}
        temp_path = f"{self._log}/{uuid.uuid4().hex}.draft"
        files.write_text(self.spark, temp_path, json.dumps(manifest))
        if not files.rename_if_free(
            self.spark, temp_path, self._version_file(self.version + 1)
        ):
            raise ConcurrentPublishError(
                f"Another run has published to {self.location} meanwhile."
            )
        self.version += 1
        return self

    def _dataset(self, name: str) -> _Dataset:
        if name not in self:
            raise InputError(
                f"No dataset '{name}' has been published in {self.location}."
            )
        return self._datasets[name]

    def _version_file(self, version: int) -> str:
        return f"{self._log}/{version}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are consecutive from 1, so no directory listing is needed.
        """

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._version_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _absolute(self, folders: Sequence[str]) -> list[str]:
        return [f"{self.location}/{folder}" for folder in folders]

    def _size(self, folders: Sequence[str]) -> int:
        return sum(
            files.size_in_bytes(self.spark, path) for path in self._absolute(folders)
        )

    def _new_folder(self, name: str) -> str:
        return f"{name}/{uuid.uuid4().hex}"

    def _read_folders(self, dataset: _Dataset, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(dataset.schema)
        return read_files(
            self.spark, self._absolute(folders), dataset.file_format, schema
        )

    def _read_patches(self, dataset: _Dataset) -> DataFrame:
        """Return the latest upserted row for each key. Keys must be unique within each patch."""
        patch_dfs = [
            self._read_folders(dataset, [patch]).withColumn("_patch", F.lit(index))
            for index, patch in enumerate(dataset.patches)
        ]
        latest_patch = F.max("_patch").over(Window.partitionBy(dataset.key))
        combined_df = reduce(DataFrame.union, patch_dfs).withColumn(
            "_last", latest_patch
        )
        return combined_df.filter("_patch = _last").drop("_patch", "_last")

    def _write_folder(
        self,
        name: str,
        rows: DataFrame,
        file_format: str,
        partition_by: Sequence[str] = (),
    ) -> str:
        folder = self._new_folder(name)
        write_files(rows, f"{self.location}/{folder}", file_format, partition_by)
        return folder


def find_published(
    spark: SparkSession, location: str
) -> tuple[OutputFolder, str] | None:
    """Resolve `<output folder>/<dataset>` to its output folder and name, or None if unpublished."""
    parent, _, name = location.rstrip("/").rpartition("/")
    output = OutputFolder(spark, parent or ".")
    return (output, name) if name in output else None
