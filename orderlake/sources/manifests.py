"""Symlink manifests: per-partition lists of active data files for external query engines.

A table directory also contains superseded files, so external engines must not list it directly.
They read ``_symlink_format_manifest/year=../month=../day=../hour=../manifest`` instead, a text
file with one absolute path per line, as Hive's ``SymlinkTextInputFormat`` expects.
"""

from __future__ import annotations

from collections.abc import Collection
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    lit,
    regexp_extract,
    replace,
    sha1,
    url_decode,
)

from orderlake.sources.parquet import get_write_options
from orderlake.sources.partitions import (
    Partition,
    parse_partition_path,
    format_partition_path,
)
from orderlake.sources.storage import Folder, parallel_for_each

if TYPE_CHECKING:
    from orderlake.sources.table import Snapshot, Table

MANIFEST_DIR = "_symlink_format_manifest"
# Stores the table version that the manifests reflect. Empty while an update is in progress.
_MANIFEST_VERSION_PATH = f"{MANIFEST_DIR}/_version"
_AUTO_UPDATE_MARKER = f"{MANIFEST_DIR}/_upkeep"


def write_manifests(table: Table, *, only_changed: bool = False) -> None:
    """Overwrite each partition's manifest with its current data files.

    Partitions that no longer have rows get an empty manifest. With ``only_changed``, only
    partitions changed since the last manifest update are rewritten, unless that update failed.
    """
    previous = get_manifest_snapshot(table) if only_changed else None
    current = table.snapshot()
    # Repeat after a concurrent commit, since this pass may have overwritten newer manifests.
    while previous is None or previous.version != current.version:
        existing, active = (
            previous.partitions() if previous else _list_manifest_partitions(table)
        ), current.partitions()
        table.root.put(_MANIFEST_VERSION_PATH, "")
        if changed := {key for key in active if active[key] != existing.get(key)}:
            files_df = (
                current.only(changed)
                .files()
                .withColumn("folder", manifest_dir_column(table))
            )
            write_file_lists(files_df, table.root / MANIFEST_DIR)
        stale_dirs = (
            format_partition_path(get_external_partition_columns(table), key)
            for key in existing.keys() - active.keys()
        )
        parallel_for_each(
            lambda folder: table.root.put(f"{MANIFEST_DIR}/{folder}/manifest", ""),
            stale_dirs,
        )
        table.root.put(_MANIFEST_VERSION_PATH, str(current.version))
        previous, current = current, table.snapshot()


def enable_manifest_auto_update(table: Table) -> None:
    """Update the manifests now and after every future commit to the table, from any job."""
    table.root.put(_AUTO_UPDATE_MARKER, "")
    update_manifests_if_enabled(table)


def update_manifests_if_enabled(table: Table) -> None:
    """Update the manifests if auto-update is enabled for the table."""
    if table.root.exists(_AUTO_UPDATE_MARKER):
        write_manifests(table, only_changed=True)


def write_file_lists(files_df: DataFrame, location: str) -> None:
    """Write ``<location>/<folder>/manifest`` for each ``folder`` in ``files_df``.

    Each manifest lists the folder's non-null ``file_path`` values. Manifests are staged by the
    executors and then renamed atomically, so readers never see a partial file.
    """
    target = Folder(files_df.sparkSession, location)
    keyed_df = files_df.select("folder", "file_path", sha1("folder").alias("list"))
    counts_df = keyed_df.groupBy("folder", "list").agg(
        count("file_path").alias("lines")
    )
    lines_df = keyed_df.where(col("file_path").isNotNull()).select("list", "file_path")
    num_tasks = files_df.sparkSession.sparkContext.defaultParallelism
    with target.draft() as staging_path:
        sorted_df = lines_df.repartition(num_tasks, "list").sortWithinPartitions(
            "list", "file_path"
        )
        writer = sorted_df.write.options(
            maxRecordsPerFile=0, **get_write_options(target.location)
        )
        writer.partitionBy("list").text(target / staging_path, compression="none")
        staged_files = {
            name.split("/")[1]: name
            for name in target.find(f"{staging_path}/list=*/part-*")
        }

        def publish_manifest(row: Row) -> None:
            if row.lines:
                target.publish_file(
                    staged_files[f"list={row.list}"], f"{row.folder}/manifest"
                )
            else:
                target.put(f"{row.folder}/manifest", "")

        parallel_for_each(publish_manifest, counts_df.collect())


def get_manifest_snapshot(table: Table) -> Snapshot | None:
    """Return the snapshot that the manifests reflect, or None if they are missing or incomplete."""
    version = table.root.exists(_MANIFEST_VERSION_PATH) and table.root.read(
        _MANIFEST_VERSION_PATH
    )
    return table.snapshot(int(version)) if version else None


def read_manifests(table: Table) -> DataFrame:
    """Read all manifest entries as ``partition_path`` and ``file_path`` columns."""
    lines_df = table.spark.read.text(
        table.root / MANIFEST_DIR, recursiveFileLookup=True
    )
    partition_path = regexp_extract(
        source_file_column(), f".*/{MANIFEST_DIR}/(.*)/manifest", 1
    )
    return lines_df.select(
        partition_path.alias("partition_path"), col("value").alias("file_path")
    )


def read_listed_files(table: Table) -> DataFrame:
    """Read only the data files listed in the manifests, as an external engine would.

    Only the paths are collected to the driver, where Spark needs them to plan any scan.
    """
    paths_df = read_manifests(table).select("file_path")
    return table.scan([row.file_path for row in paths_df.collect()])


def source_file_column() -> Column:
    """Return each row's source file path, URL-decoded to match manifest entries."""
    return url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))


def manifest_dir_column(table: Table) -> Column:
    """Return the relative manifest directory for each row's partition."""
    columns = get_external_partition_columns(table)
    values = [col(column).cast("string") for column in table.partition_by]
    return format_string(
        format_partition_path(columns, ("%s",) * len(columns)), *values
    )


def get_external_partition_columns(table: Table) -> list[str]:
    """Return the partition column names for external engines, without the ``ingest_`` prefix."""
    return [name.removeprefix("ingest_") for name in table.partition_by]


def build_symlink_table_ddl(
    table: Table, name: str, hidden: Collection[str] = ()
) -> str:
    """Build the Hive DDL for an external table backed by the manifests of ``table``."""
    data_fields = [
        field
        for field in table.schema
        if field.name not in (*table.partition_by, *hidden)
    ]
    column_ddl = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in data_fields
    )
    partition_ddl = ", ".join(
        f"`{column}` string" for column in get_external_partition_columns(table)
    )
    # Hive's standard SerDe and format classes for Parquet with symlink manifests.
    return (
        f"CREATE EXTERNAL TABLE IF NOT EXISTS {name} ({column_ddl})\n"
        f"PARTITIONED BY ({partition_ddl})\n"
        "ROW FORMAT SERDE 'org.apache.hadoop.hive.ql.io.parquet.serde.ParquetHiveSerDe'\n"
        "STORED AS INPUTFORMAT 'org.apache.hadoop.hive.ql.io.SymlinkTextInputFormat'\n"
        "OUTPUTFORMAT 'org.apache.hadoop.hive.ql.io.HiveIgnoreKeyTextOutputFormat'\n"
        f"LOCATION '{table.root / MANIFEST_DIR}'"
    )


def build_symlink_partition_ddl(table: Table, name: str) -> list[str]:
    """Build an ``ADD PARTITION`` statement per partition, for engines without ``MSCK REPAIR``."""
    columns = get_external_partition_columns(table)
    statements = []
    for partition in sorted(table.snapshot().partitions()):
        partition_spec = ", ".join(map("`{}`='{}'".format, columns, partition))
        location = (
            table.root / f"{MANIFEST_DIR}/{format_partition_path(columns, partition)}"
        )
        statements.append(
            f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({partition_spec}) LOCATION '{location}'"
        )
    return statements


def _list_manifest_partitions(table: Table) -> dict[Partition, None]:
    """List the partitions that have a manifest, regardless of its contents."""
    depth = len(table.partition_by)
    folders = table.root.find(MANIFEST_DIR + "/*=*" * depth)
    return dict.fromkeys(parse_partition_path(folder, depth) for folder in folders)
