"""Bin packing of each folder's small files into groups of the target file size.

Next-fit packing is sequential, and one folder may hold a third of all files. This algorithm
achieves the same fill ratio using running sums, which can be computed in parallel slices:

* Files above 64 MiB get a size class: the number of such files that fit in 1 GiB, from 8 to 15.
  That many files of one class always fill more than 8/9 of a group.
* The files remaining from those classes, at most 84, are packed sequentially.
* Tiny files, up to 64 MiB, continue from the last of those groups, split at every 960 MiB of
  their running sum. A split overshoots by less than 64 MiB, so each group gets 896 to 1024 MiB.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from orderlake.functions.numbers import floor_div
from orderlake.operators.compaction import SMALL_FILE_BYTES, TARGET_FILE_BYTES
from orderlake.operators.skew import HotKeys, lookup_join
from orderlake.operators.timeline import scan, sum_before
from orderlake.sources.scratch import materialize

FULL_BYTES = TARGET_FILE_BYTES - SMALL_FILE_BYTES
_TINY_FILE_BYTES = SMALL_FILE_BYTES // 2
_SPLIT_BYTES = TARGET_FILE_BYTES - _TINY_FILE_BYTES
_TINY_FILE_CLASS = 0
_NUM_SLICES = 1024


def pack_files(files: DataFrame) -> DataFrame:
    """Assign a ``group_no`` to each small file (``file_path``, ``folder``, ``size_bytes``).

    Groups are numbered from 1 within a folder. None exceeds ``TARGET_FILE_BYTES``, and all
    but the last exceed ``FULL_BYTES``. The assignment is deterministic.
    """
    size = col("size_bytes")
    files_per_group = col("fit")
    position = col("position")
    is_tiny = files_per_group == _TINY_FILE_CLASS
    size_class = when(size > _TINY_FILE_BYTES, floor_div(lit(TARGET_FILE_BYTES), size))
    classified = files.withColumn("fit", size_class.otherwise(_TINY_FILE_CLASS))
    slice_index = pmod(xxhash64("file_path"), _NUM_SLICES)
    # The position within a size class is a byte offset for tiny files and a file index otherwise.
    positioned = scan(
        classified,
        ["folder", "fit"],
        struct(slice_index, "file_path"),
        slice_index,
        HotKeys.of("folder", files),
        position=sum_before(when(is_tiny, size).otherwise(1)),
    )
    enriched = materialize(
        positioned.join(_count_size_class_groups(classified), ["folder", "fit"]),
        "packing",
    )

    in_class_group = position < col("class_groups") * files_per_group
    class_group_index = col("groups_before") + floor_div(position, files_per_group)
    remaining = _pack_remaining_files(enriched.where(~is_tiny & ~in_class_group))
    remaining_group_index = col("folder_groups") + col("turn")
    last_groups = remaining.groupBy("folder").agg(
        F.max(struct("turn", "load")).alias("last")
    )
    tiny_files = lookup_join(enriched.where(is_tiny), last_groups, ["folder"], "left")
    tiny_group_index = col("folder_groups") + floor_div(
        _tiny_files_start_offset(col("last")) + position, _SPLIT_BYTES
    )

    def assign_group_no(df: DataFrame, group_index: Column) -> DataFrame:
        return df.select(
            "file_path", "folder", "size_bytes", (group_index + 1).alias("group_no")
        )

    return (
        assign_group_no(enriched.where(in_class_group), class_group_index)
        .union(assign_group_no(remaining, remaining_group_index))
        .union(assign_group_no(tiny_files, tiny_group_index))
    )


def _count_size_class_groups(classified: DataFrame) -> DataFrame:
    """Count the full groups in each size class, in the preceding classes and in the folder."""
    full_groups = when(
        col("fit") != _TINY_FILE_CLASS, floor_div(count("*"), col("fit"))
    )
    folder_window = Window.partitionBy("folder")
    group_count = col("class_groups")
    size_classes = classified.groupBy("folder", "fit").agg(
        full_groups.otherwise(0).alias("class_groups")
    )
    return size_classes.withColumns(
        {
            "groups_before": F.sum(group_count).over(folder_window.orderBy("fit"))
            - group_count,
            "folder_groups": F.sum(group_count).over(folder_window),
        }
    )


def _pack_remaining_files(remaining: DataFrame) -> DataFrame:
    """Assign the remaining files to groups using next-fit bin packing.

    ``turn`` is the zero-based group index, and ``load`` is the group's cumulative size up to and
    including the file.
    """

    def assign_file(acc: Column, file: Column) -> Column:
        previous = element_at(acc, -1)
        size = file["size_bytes"]
        fits = previous["load"] + size <= TARGET_FILE_BYTES
        group_index = when(fits, previous["turn"]).otherwise(previous["turn"] + 1)
        group_bytes = when(fits, previous["load"] + size).otherwise(size)
        return array_append(
            acc, struct(group_index.alias("turn"), group_bytes.alias("load"))
        )

    zero = lit(0).cast("bigint")
    initial_state = array(struct(zero.alias("turn"), zero.alias("load")))
    sorted_files = sort_array(collect_list(struct("size_bytes", "file_path")))
    return (
        remaining.groupBy("folder", "folder_groups")
        .agg(sorted_files.alias("file"))
        .withColumn(
            "step",
            F.slice(aggregate("file", initial_state, assign_file), 2, F.size("file")),
        )
        .select("folder", "folder_groups", inline(arrays_zip("file", "step")))
        .select("folder", "folder_groups", "file.*", "step.*")
    )


def _tiny_files_start_offset(last_group: Column) -> Column:
    """Return the tiny files' starting byte offset: in the last group, or after it if it is full."""
    offset_in_group = when(last_group["load"] > FULL_BYTES, _SPLIT_BYTES).otherwise(
        last_group["load"]
    )
    return coalesce(last_group["turn"] * _SPLIT_BYTES + offset_in_group, lit(0))
