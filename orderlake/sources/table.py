"""Versioned, partitioned Parquet tables with atomic commits.

Overwriting a Parquet directory in place exposes partial results to readers and loses rows if
the job fails. Instead, each change is written to a new directory and committed with a small
versioned snapshot file that lists the table's active directories::

    data/kind=append/write=<batch>/<partition>/  appended rows; running streams watch only these
    data/kind=rewrite/write=<id>/<partition>/    output of merges, overwrites and compactions
    _versions/<n>/snapshot.json.gz               active directories and committed batches

Committed files are never modified or deleted, which gives readers snapshot isolation. Like
Spark's streaming checkpoints, this requires a file system with atomic renames.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from hashlib import sha1
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    from_json,
    lit,
    regexp_extract,
)
from pyspark.sql.types import (
    BinaryType,
    DataType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from orderlake.schemas import build_schema
from orderlake.session import use_tuning_conf
from orderlake.sources import manifests
from orderlake.sources.parquet import build_file_stream_reader, write_partitioned
from orderlake.sources.partitions import (
    Partition,
    create_partition_df,
    parse_partition_path,
)
from orderlake.sources.storage import Folder, require_atomic_renames

_APPEND_DIR = "data/kind=append"
_REWRITE_DIR = "data/kind=rewrite"
_VERSIONS_DIR = "_versions"
_SNAPSHOT_FILE = "snapshot.json.gz"
_PUBLISHED_MARKER = "_shown"
# Spark writes both null and empty partition values under this name.
_NULL_PARTITION_SUFFIX = "=__HIVE_DEFAULT_PARTITION__"
# The fixed schema of Spark's binaryFile source.
_BINARY_FILE_SCHEMA = build_schema(
    path=StringType(),
    modificationTime=TimestampType(),
    length=LongType(),
    content=BinaryType(),
)

log = logging.getLogger(__name__)


class TableSpec(NamedTuple):
    """A table's path relative to the lake root, its schema and its partition columns."""

    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()


class Batch(NamedTuple):
    """Idempotency key for a write. Batch numbers increase monotonically per writer."""

    writer: str
    number: int


class ConcurrentRewriteError(RuntimeError):
    """A concurrent job rewrote the table first. Nothing was committed; retry the job."""


@dataclass(frozen=True)
class Snapshot:
    """A table version, optionally restricted to a subset of its partitions."""

    table: Table
    version: int
    folders: tuple[str, ...]
    # The last committed batch number per writer, and the count of data-changing rewrites.
    batches: dict[str, int]
    rewrites: int
    schema: StructType

    def has(self, batch: Batch | None) -> bool:
        """Return whether ``batch`` has been committed."""
        return batch is not None and batch.number <= self.batches.get(batch.writer, -1)

    def next_batch(self, writer: str) -> Batch:
        """Return the next batch ID for ``writer``. It is stable until that batch is committed."""
        return Batch(writer, self.batches.get(writer, -1) + 1)

    def partitions(self) -> dict[Partition, list[str]]:
        """Map each partition to the locations of its data directories."""
        locations: dict[Partition, list[str]] = {}
        for folder in self.folders:
            locations.setdefault(self._partition(folder), []).append(
                self.table.root / folder
            )
        return locations

    def where(self, condition: Column | str | None) -> Snapshot:
        """Prune this snapshot with an optional predicate on the partition columns."""
        if condition is None:
            return self
        partitions = list(self.partitions())
        partitions_df = create_partition_df(
            self.table.spark,
            self.table.partition_schema,
            partitions,
            _index=list(range(len(partitions))),
        )
        return self.only(
            {
                partitions[row["_index"]]
                for row in partitions_df.where(condition).collect()
            }
        )

    def only(self, partitions: Collection[Partition]) -> Snapshot:
        """Restrict this snapshot to ``partitions``."""
        selected = tuple(
            name for name in self.folders if self._partition(name) in partitions
        )
        return replace(self, folders=selected)

    def since(self, previous: Snapshot) -> Snapshot:
        """Restrict this snapshot to the directories added since ``previous``."""
        return replace(self, folders=_exclude_folders(self.folders, previous.folders))

    def appended(self) -> Snapshot:
        """Restrict this snapshot to appended data that has not been rewritten."""
        return replace(
            self, folders=tuple(f for f in self.folders if f.startswith(_APPEND_DIR))
        )

    def read(self) -> DataFrame:
        """Read this snapshot using the table's declared schema."""
        return self.table.scan(self._locations())

    def files(self) -> DataFrame:
        """List data files as ``file_path``, ``size_bytes``, ``added_ts`` and partition columns."""
        schema = build_schema(_BINARY_FILE_SCHEMA, self.table.partition_schema)
        return self.table.scan(self._locations(), "binaryFile", schema).select(
            col("path").alias("file_path"),
            col("length").alias("size_bytes"),
            col("modificationTime").alias("added_ts"),
            *self.table.partition_by,
        )

    def _locations(self) -> list[str]:
        return [self.table.root / name for name in self.folders]

    def _partition(self, folder: str) -> Partition:
        return parse_partition_path(folder, len(self.table.partition_by))


class Table:
    """A versioned Parquet table. Use :meth:`create` or :meth:`open` to get an instance."""

    def __init__(
        self,
        spark: SparkSession,
        root: Folder,
        schema: StructType,
        partition_by: Sequence[str],
    ):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.partition_schema = StructType([schema[name] for name in partition_by])
        self._last_seen = 0

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        location: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> Table:
        """Create an empty table, or open the existing one with its rows and any added columns."""
        require_atomic_renames(location)
        root = Folder(spark, location)
        table = cls(spark, root, schema.toNullable(), partition_by)
        if not root.exists(f"{_VERSIONS_DIR}/0"):
            root.make(_APPEND_DIR)
            root.make(_VERSIONS_DIR)
            if table._try_publish(Snapshot(table, 0, (), {}, 0, table.schema)):
                return table
        existing = cls.open(spark, location)
        if (existing.schema[: len(schema)], existing.partition_by) != (
            table.schema,
            table.partition_by,
        ):
            raise ValueError(
                f"{location} holds {existing._declaration()}, not {table._declaration()}"
            )
        return existing

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Table:
        """Open the table at ``location`` with its latest schema."""
        root = Folder(spark, location)
        if not root.exists(f"{_VERSIONS_DIR}/0"):
            raise FileNotFoundError(f"no table at {location}")
        metadata = json.loads(
            root.read(
                f"{_VERSIONS_DIR}/{_find_latest_version(root, 0)}/{_SNAPSHOT_FILE}"
            )
        )
        return cls(
            spark,
            root,
            StructType.fromJson(metadata["schema"]),
            metadata["partition_by"],
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load the snapshot for ``version``, defaulting to the latest."""
        if version is None:
            version = self._last_seen = _find_latest_version(self.root, self._last_seen)
        metadata = json.loads(
            self.root.read(f"{_VERSIONS_DIR}/{version}/{_SNAPSHOT_FILE}")
        )
        folders = tuple(metadata["folders"])
        schema = StructType.fromJson(metadata["schema"])
        return Snapshot(
            self, version, folders, metadata["batches"], metadata["rewrites"], schema
        )

    def read(self, where: Column | str | None = None) -> DataFrame:
        """Read the latest snapshot, pruning partitions with ``where`` before listing files."""
        return self.snapshot().where(where).read()

    def unused_files(self) -> DataFrame:
        """List the data files that are superseded or not yet committed.

        Files still referenced by a manifest or an external table count as in use.
        """
        current = self.snapshot()
        pinned_versions = {
            int(self.root.read(name))
            for name in self.root.find(f"{_PUBLISHED_MARKER}/*")
        }
        folders = set(current.folders).union(
            *(self.snapshot(version).folders for version in pinned_versions)
        )
        used_df = replace(current, folders=tuple(folders)).files().select("file_path")
        if self.root.exists(manifests.MANIFEST_DIR):
            used_df = used_df.union(manifests.read_manifests(self).select("file_path"))
        return (
            replace(current, folders=("data",))
            .files()
            .join(used_df, "file_path", "left_anti")
        )

    def note_shown(self, reader_name: str, version: int) -> None:
        """Pin ``version`` for a reader, keeping its files in use until the pin is replaced."""
        self.root.put(f"{_PUBLISHED_MARKER}/{_hash_parts(reader_name)}", str(version))

    def scan(
        self,
        locations: list[str],
        file_format: str = "parquet",
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read only the given files or directories of the table, including partition values."""
        schema = schema or self.schema
        read_schema = build_schema(schema, kind=StringType(), write=StringType())
        with use_tuning_conf(self.spark):
            df = self.spark.read.load(
                locations, file_format, read_schema, basePath=self.root / "data"
            )
        # The constant filter lets the optimizer eliminate joins when there are no files to read.
        return df.where(lit(bool(locations))).select(*schema.names)

    def stream(self, checkpoint: str, source_name: str = "source") -> DataFrame:
        """Stream the table's initial snapshot, then each later append exactly once.

        Later rewrites are not emitted, and files superseded before the start are never read.
        The starting version is saved in ``checkpoint``; use a distinct ``source_name`` per table.
        """
        checkpoint_dir = Folder(self.spark, checkpoint)
        initial = self.snapshot(
            checkpoint_dir.decided_once(source_name, lambda: self.snapshot().version)
        )
        write_dirs = {
            folder: "/".join(folder.split("/")[:3]) for folder in initial.folders
        }
        source_dirs = {
            _APPEND_DIR,
            *(path for path in write_dirs.values() if path.startswith(_REWRITE_DIR)),
        }
        data_schema = StructType(
            [f for f in self.schema if f.name not in self.partition_by]
        )
        layout_schema = build_schema(kind=StringType(), write=StringType())
        reader = build_file_stream_reader(
            self.spark, build_schema(data_schema, layout_schema, self.partition_schema)
        )
        with use_tuning_conf(self.spark):
            df = reader.option("basePath", self.root / "data").parquet(
                self.root / f"{{{','.join(sorted(source_dirs))}}}"
            )

        # Both predicates depend only on paths. One SQL IN list is far cheaper than many literals.
        initial_hashes = "', '".join(
            _hash_parts(
                *parse_partition_path(write_dir, 1),
                *parse_partition_path(folder, len(self.partition_by)),
            )
            for folder, write_dir in write_dirs.items()
        )
        folder_key = concat_ws(
            "\0", "write", *(col(c).cast("string") for c in self.partition_by)
        )
        writer, batch_number = (
            regexp_extract("write", r"^(.*)-(\d+)$", group) for group in (1, 2)
        )
        last_committed = from_json(
            lit(json.dumps(initial.batches)), "map<string, bigint>"
        )[writer]
        is_new_batch = batch_number.try_cast("bigint") > coalesce(
            last_committed, lit(-1)
        )
        df = df.withColumn("_folder", F.sha1(folder_key))
        return df.where(is_new_batch | expr(f"_folder IN ('{initial_hashes}')")).select(
            *self.schema.names
        )

    def append(self, df: DataFrame, batch: Batch, *, rebalance: bool = True) -> bool:
        """Append ``df`` idempotently. Any number of writers may append concurrently.

        Streams may see the files just before the commit, so a failed append must be retried with
        the same ``batch``. The retry returns False without evaluating ``df`` if an earlier attempt
        already wrote the data. An empty DataFrame creates no files and no new version.
        Without ``rebalance`` there is no shuffle, and each task writes one file per partition.
        """
        if self.snapshot().has(batch):
            return False
        write_dir = f"{_APPEND_DIR}/write={batch.writer}-{batch.number}"
        is_first_attempt = not self.root.exists(write_dir)
        if is_first_attempt:
            with self.root.draft() as staging_path:
                if not self._write(df, staging_path, rebalance=rebalance):
                    return True
                self.root.claim(staging_path, write_dir)
        new_folders = self._folders_of(write_dir)
        self._publish(
            lambda current: replace(current, folders=current.folders + new_folders),
            batch,
        )
        return is_first_attempt

    def rewrite(
        self,
        target: Snapshot,
        df: DataFrame,
        batch: Batch | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        """Replace ``target``, which is all or part of the current snapshot, with ``df``.

        All other files, including concurrent appends, are preserved. Since ``df`` may depend
        on the whole table, any concurrent rewrite is a conflict.
        """
        if target.has(batch):
            return
        new_folders = self._write(
            df, f"{_REWRITE_DIR}/write={uuid4().hex}", sort_by=sort_by
        )

        def apply_rewrite(current: Snapshot) -> Snapshot:
            if current.rewrites != target.rewrites:
                raise ConcurrentRewriteError(self.root.location)
            return replace(
                _replace_folders(current, target, new_folders),
                rewrites=current.rewrites + 1,
            )

        self._publish(apply_rewrite, batch)

    def rearrange(self, target: Snapshot, df: DataFrame) -> None:
        """Change the file layout of ``target`` to one file per task and partition of ``df``.

        The rows must be unchanged, so this conflicts only with jobs that replace the same files.
        """
        new_folders = self._write(
            df, f"{_REWRITE_DIR}/write={uuid4().hex}", rebalance=False
        )
        self._publish(
            lambda current: _replace_folders(current, target, new_folders), batch=None
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.rewrite(self.snapshot(), df)

    def add_column(self, name: str, data_type: DataType) -> None:
        """Add a column that is null for existing rows. This is a metadata-only change."""
        if name in self.schema.names:
            if self.schema[name].dataType != data_type:
                raise ValueError(
                    f"{self.root.location} has {self.schema[name].simpleString()}"
                )
            return
        new_schema = build_schema(self.schema, **{name: data_type})
        self._publish(
            lambda current: replace(
                _replace_folders(current, current.only(()), ()), schema=new_schema
            ),
            None,
        )
        self.schema = new_schema

    def _declaration(self) -> str:
        return f"{self.schema.simpleString()} partitioned by {list(self.partition_by)}"

    def _write(
        self, df: DataFrame, write_dir: str, **layout_options
    ) -> tuple[str, ...]:
        """Write ``df`` under ``write_dir`` and return the resulting partition directories."""
        conformed_df = df.select(*self.schema.names).to(self.schema)
        write_partitioned(
            conformed_df, self.root / write_dir, self.partition_by, **layout_options
        )
        folders = self._folders_of(write_dir)
        if any(_NULL_PARTITION_SUFFIX in folder for folder in folders):
            raise ValueError(
                f"the partition columns {self.partition_by} cannot be null or empty"
            )
        return folders

    def _folders_of(self, write_dir: str) -> tuple[str, ...]:
        return tuple(
            sorted(self.root.find(write_dir + "/*=*" * len(self.partition_by)))
        )

    def _publish(
        self, apply_change: Callable[[Snapshot], Snapshot], batch: Batch | None
    ) -> None:
        """Commit a change to the latest snapshot, retrying if another writer commits first."""
        batch_update = {batch.writer: batch.number} if batch else {}
        while not (current := self.snapshot()).has(batch):
            batches = {**current.batches, **batch_update}
            next_snapshot = replace(
                apply_change(current), version=current.version + 1, batches=batches
            )
            if self._try_publish(next_snapshot):
                log.info(
                    "published version %d of %s",
                    next_snapshot.version,
                    self.root.location,
                )
                break
        manifests.update_manifests_if_enabled(self)

    def _try_publish(self, snapshot: Snapshot) -> bool:
        require_atomic_renames(self.root.location)
        metadata = {
            "schema": snapshot.schema.jsonValue(),
            "partition_by": self.partition_by,
            "folders": snapshot.folders,
            "batches": snapshot.batches,
            "rewrites": snapshot.rewrites,
        }
        with self.root.draft() as staging_path:
            self.root.create(f"{staging_path}/{_SNAPSHOT_FILE}", json.dumps(metadata))
            return self.root.claim(staging_path, f"{_VERSIONS_DIR}/{snapshot.version}")


def _find_latest_version(root: Folder, start_version: int) -> int:
    """Find the latest version. Versions have no gaps, so exponential search avoids a listing."""
    version, step = start_version, 1
    while step:
        if root.exists(f"{_VERSIONS_DIR}/{version + step}"):
            version, step = version + step, step * 2
        else:
            step //= 2
    return version


def _hash_parts(*parts: str) -> str:
    return sha1("\0".join(parts).encode(), usedforsecurity=False).hexdigest()


def _replace_folders(
    current: Snapshot, target: Snapshot, new_folders: tuple[str, ...]
) -> Snapshot:
    # A job that opened the table before a column was added would lose that column's values.
    if current.schema != current.table.schema or not set(target.folders) <= set(
        current.folders
    ):
        raise ConcurrentRewriteError(current.table.root.location)
    return replace(
        current, folders=_exclude_folders(current.folders, target.folders) + new_folders
    )


def _exclude_folders(
    folders: tuple[str, ...], to_exclude: tuple[str, ...]
) -> tuple[str, ...]:
    excluded = set(to_exclude)
    return tuple(name for name in folders if name not in excluded)
