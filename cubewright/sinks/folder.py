"""A Parquet table with atomic commits across partitions.

Overwriting a Parquet folder deletes the old data before the new data is committed. Instead, each
write is a regular partitioned write to a new folder, committed by creating a small versioned
manifest of the active partition folders. A job that fails before then leaves the table unchanged.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cubewright.filesystem import UniqueFolder, HadoopPath
from cubewright.schemas import conform_to_schema, create_empty_df

# Maps partition columns to the SQL expressions that derive them. They are not in the table schema.
Partitioning = Mapping[str, str]
# Maps partition columns to the values to select, formatted as they appear in folder names.
PartitionFilter = Mapping[str, Collection[str]]

# Writer tasks per partition, unless the partition is large enough for Spark to split it further.
WRITERS_PER_PARTITION = 8

# Folders written by this run and not yet deleted, keyed by table root and then by manifest entry.
_own_folders: dict[str, dict[str, UniqueFolder]] = defaultdict(dict)


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits first. The write had no effect and can be retried."""


@dataclass(frozen=True)
class _Manifest:
    version: int
    schema: dict[str, Any]
    partition_by: Partitioning = field(default_factory=dict)
    folders: Sequence[str] = ()
    notes: dict[str, Any] = field(default_factory=dict)

    def chosen(self, filters: PartitionFilter) -> list[str]:
        """Return the folders that match `filters`, ignoring filters on non-partition columns."""

        def matches_filters(folder: str) -> bool:
            partition_spec = (segment.split("=") for segment in folder.split("/")[1:])
            return all(
                value in filters[name]
                for name, value in partition_spec
                if name in filters
            )

        return list(filter(matches_filters, self.folders))


_EMPTY_MANIFEST = _Manifest(version=0, schema={})


class FolderTable:
    """A versioned Parquet table stored under `path`.

    Write methods accept commit metadata as keyword `notes`, such as the last completed day or
    batch. It is stored in the manifest, so data and metadata are committed atomically.
    """

    def __init__(self, spark: SparkSession, path: str | os.PathLike[str]) -> None:
        self._spark = spark
        self._root = HadoopPath(spark, path)
        self._seen = _EMPTY_MANIFEST

    def __repr__(self) -> str:
        return f"FolderTable({str(self._root)!r})"

    def __eq__(self, other: object) -> bool:
        return isinstance(other, FolderTable) and str(self._root) == str(other._root)

    def __hash__(self) -> int:
        return hash(str(self._root))

    def exists(self) -> bool:
        return self._latest() is not _EMPTY_MANIFEST

    @property
    def notes(self) -> dict[str, Any]:
        return dict(self._latest().notes)

    @property
    def partition_by(self) -> Partitioning:
        return self._current().partition_by

    def partition_values(self, column: str) -> set[str]:
        segments = (
            segment
            for folder in self._current().folders
            for segment in folder.split("/")
        )
        return {
            segment.split("=")[1]
            for segment in segments
            if segment.startswith(f"{column}=")
        }

    def read(self, filters: PartitionFilter | None = None) -> DataFrame:
        current = self._current()
        return self._scan(current, current.chosen(filters or {}))

    def recreate(self, schema: StructType) -> None:
        """Reset the table to an empty one with the given schema, and clear its `notes`."""
        self._commit(_Manifest(self._latest().version + 1, schema.jsonValue()))

    def create_if_missing(
        self, schema: StructType, partition_by: Partitioning | None = None
    ) -> None:
        if not self.exists():
            with suppress(ConcurrentWriteError):
                self._commit(_Manifest(1, schema.jsonValue(), partition_by or {}))

    def replace(
        self,
        df: DataFrame,
        partition_by: Partitioning | None = None,
        *,
        rebalance: bool = True,
        **notes: Any,
    ) -> None:
        """Overwrite the entire table with `df`.

        With `rebalance=False` the shuffle is skipped, and each task writes one file per partition
        that it has rows for. Use this when the data is already evenly distributed.
        """
        base = _Manifest(
            self._latest().version, df.schema.jsonValue(), partition_by or {}
        )
        self._switch(base, [], df, notes, rebalance)

    def append(self, df: DataFrame, **notes: Any) -> None:
        self._switch(self._current(), [], df, notes)

    def update(
        self,
        filters: PartitionFilter,
        transform: Callable[[DataFrame], DataFrame],
        *,
        rebalance: bool = True,
        **notes: Any,
    ) -> None:
        """Rewrite the partitions that match `filters` using `transform`. No others are read.

        See `replace` for `rebalance`.
        """
        base = self._current()
        folders = base.chosen(filters)
        self._switch(
            base, folders, transform(self._scan(base, folders)), notes, rebalance
        )

    def gather(self, num_writes: int) -> None:
        """Compact the last `num_writes` small appends into one without changing the data."""
        base = self._current()
        recent_writes = list(
            dict.fromkeys(folder.split("/")[0] for folder in base.folders)
        )[-num_writes:]
        folders = [
            folder for folder in base.folders if folder.split("/")[0] in recent_writes
        ]
        self._switch(base, folders, self._scan(base, folders).hint("rebalance"), {})

    def expire(self) -> None:
        """Delete the superseded folders written by this run.

        The previous table version stays readable. Folders written by other runs are never deleted;
        `unused_folders` lists them for a retention job.
        """
        owned = _own_folders[str(self._root)]
        # Snapshot the folders before reading the manifest to exclude other threads' newer commits.
        candidates, latest = set(owned), self._current()
        previous = self._load(max(latest.version - 1, 1))
        for folder in candidates - {*previous.folders, *latest.folders}:
            if superseded := owned.pop(folder, None):
                superseded.remove()

    def unused_folders(self) -> list[str]:
        """List partition folders not in the current manifest, including in-progress writes."""
        current = self._current()
        stored = (self._root / "data").subfolders(1 + len(current.partition_by))
        return [
            f"{self._root}/data/{name}"
            for name in sorted({*stored} - {*current.folders})
        ]

    def _manifest_path(self, version: int) -> HadoopPath:
        return self._root / f"manifests/{version:012d}.json"

    def _load(self, version: int) -> _Manifest:
        return _Manifest(**json.loads(self._manifest_path(version).read_text()))

    def _latest(self) -> _Manifest:
        version = self._seen.version
        if version == 0:
            names = (self._root / "manifests").names()
            version = int(names[-1].removesuffix(".json")) if names else 0
        while self._manifest_path(version + 1).exists():
            version += 1
        if version != self._seen.version:
            self._seen = self._load(version)
        return self._seen

    def _current(self) -> _Manifest:
        latest = self._latest()
        if latest is _EMPTY_MANIFEST:
            raise FileNotFoundError(f"there is no table at {self._root}")
        return latest

    def _scan(self, manifest: _Manifest, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        if not folders:
            return create_empty_df(self._spark, schema)
        return self._spark.read.schema(schema).parquet(
            *(f"{self._root}/data/{f}" for f in folders)
        )

    def _switch(
        self,
        base: _Manifest,
        replaced_folders: Sequence[str],
        df: DataFrame,
        notes: dict[str, Any],
        rebalance: bool = True,
    ) -> None:
        """Write `df` and commit its folders on top of `base`, in place of `replaced_folders`."""
        df = conform_to_schema(df, StructType.fromJson(base.schema), repr(self))
        if partition_columns := list(base.partition_by):
            df = df.withColumns(
                {name: F.expr(sql) for name, sql in base.partition_by.items()}
            )
        if partition_columns and rebalance:
            df = df.withColumn(
                "_writer", F.spark_partition_id() % WRITERS_PER_PARTITION
            )
            df = df.hint("rebalance", *partition_columns, "_writer").drop("_writer")
        output_folder = UniqueFolder(self._spark, f"{self._root}/data", "write")
        df.write.parquet(str(output_folder), partitionBy=partition_columns or None)
        added = output_folder.parts(len(partition_columns))

        removed = set(replaced_folders)
        folders = [
            *(folder for folder in base.folders if folder not in removed),
            *added,
        ]
        notes = {**base.notes, **notes}
        self._commit(
            replace(base, version=base.version + 1, folders=folders, notes=notes)
        )
        _own_folders[str(self._root)].update(added)

    def _commit(self, manifest: _Manifest) -> None:
        try:
            self._manifest_path(manifest.version).create_text(
                json.dumps(asdict(manifest))
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self!r} was changed by another writer"
            ) from error
        self._seen = manifest
