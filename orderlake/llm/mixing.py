"""Mix sources to target weights using pivotal sampling (dependent rounding).

A source sampled at a rate of 1.4 includes each document once, plus an extra copy with probability
0.4. Independent Bernoulli draws would miss the target by the square root of the source's size.
The pivotal method (Deville and Tillé, 1998) randomly redistributes expected word counts between
two documents at a time until one is fully selected or rejected. Each step preserves both
expectations and their sum, so every source ends within half a document of its target.

Documents are sampled in blocks, and each block passes its one undecided document to the next level
of a tree aggregation. No task holds more than one block of a source, or the full list of sources,
which may be as granular as web hosts. The implementation uses only the DataFrame API.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from orderlake.llm.corpus import document_key
from orderlake.operators.skew import lookup_join
from orderlake.sources.scratch import materialize


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    source_order = col("source").asc_nulls_last()
    sources = docs.select("source").distinct().repartitionByRange(source_order)
    # Spark resamples range boundaries for every job, so materialize to keep partition ids stable.
    sources = materialize(sources.withColumn("range", spark_partition_id()), "sources")
    # This unpartitioned window sees at most one row per shuffle partition.
    offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    partition_offsets = sources.groupBy("range").count().withColumn("before", offset)
    source_index = (
        col("before")
        + row_number().over(Window.partitionBy("range").orderBy(source_order))
        - 1
    )
    weight = lit([float(value) for value in weight_cycle])[
        (source_index % len(weight_cycle)).cast("int")
    ]
    return sources.join(broadcast(partition_offsets), "range").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 256,
) -> DataFrame:
    """Compute how many copies to sample of each row in ``docs``, which must include ``source``.

    A total of ``budget`` times the corpus word count is allocated across sources according to
    ``weights`` (``source``, ``weight``). Each target is capped at ``max_copies`` times the source
    size, and the excess is redistributed by weight. Returns each row's ``key``, ``doc_id``,
    ``source`` and ``size`` in words, its source's ``source_size`` and ``target``, its number of
    ``copies`` and the resulting word count as ``taken``.

    The result depends on ``seed`` and ``fan_in`` (documents per block), but not on row order or
    partitioning. Null is treated as a regular source. Sources without a positive weight and
    documents without words get no copies. Rows with the same id, source and text all count, and
    are rounded together as one long document. Empty input produces an empty plan.
    """
    if fan_in < 2:
        raise ValueError("a block needs two documents or more")
    doc_sizes = docs.select(
        _row_key(), _source_join_key(), word_count("text").alias("size")
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    targets = _compute_source_targets(doc_sizes, weights, budget, max_copies)
    doc_rates = lookup_join(doc_sizes, targets, ["stratum"])

    units = doc_rates.where((col("size") > 0) & (col("rate") % 1 > 0))
    units = units.groupBy("stratum", "documents", "rate", "key").agg(
        F.sum("size").alias("size")
    )
    unit = struct("size", "key", (col("size") * (col("rate") % 1)).alias("mass"))
    units = units.select("stratum", "documents", unit.alias("unit"))
    max_source_docs = targets.agg(F.max("documents")).first()[0] or 0
    extra_copies = _sample_extra_copies(
        units, max_source_docs, fan_in, seed
    ).withColumn("extra", lit(1))

    copies = floor("rate") + coalesce("extra", lit(0))
    copies = when(col("size") > 0, copies).otherwise(0).cast("int")
    return doc_rates.join(extra_copies, "key", "left").select(
        "key",
        "key.doc_id",
        "stratum.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` according to its copy count from :func:`plan_mix`.

    ``copy_no`` numbers each row's copies from 1, replacing any existing column of that name.
    """
    copy_counts = plan.where(col("copies") > 0).select("key", "copies").distinct()
    rows = docs.select(_row_key(), struct("*").alias("row")).join(copy_counts, "key")
    rows = rows.select("row", explode(sequence(lit(1), "copies")).alias("copy_no"))
    return rows.select(
        col("row").withField("copy_no", col("copy_no")).alias("row")
    ).select("row.*")


def _row_key() -> Column:
    return document_key("source", "text").alias("key")


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("stratum")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's target word count and the sampling ``rate`` that meets it."""
    weights = weights.groupBy(_source_join_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = doc_sizes.groupBy("stratum").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    weight = greatest("weight", lit(0.0))
    capacity = when(weight > 0, col("source_size") * max_copies).otherwise(0)
    sources = sources.join(weights, "stratum", "left").withColumns(
        {"weight": weight, "room": capacity}
    )
    sources = materialize(sources, "sources")

    target = least(
        col("room").cast("double"),
        _solve_words_per_weight(sources, budget) * col("weight"),
    )
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return sources.withColumns({"target": target, "rate": rate}).drop("weight", "room")


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for the words per unit of weight allocated to sources below their cap.

    Each iteration redistributes the excess from capped sources, which raises the estimate and may
    cap more of them. This is Newton's method, so it takes few iterations even with many sources.
    """

    def redistribute(estimate: float) -> float:
        is_capped = col("room") <= estimate * col("weight")
        capped_words = F.sum(when(is_capped, col("room")).otherwise(0))
        remaining_words = F.sum("source_size") * float(budget) - capped_words
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        return (
            sources.agg(try_divide(remaining_words, uncapped_weight)).first()[0] or 0.0
        )

    estimate = 0.0
    while (next_estimate := redistribute(estimate)) > estimate:
        estimate = next_estimate
    return estimate


def _sample_extra_copies(
    units: DataFrame, max_source_docs: int, fan_in: int, seed: int
) -> DataFrame:
    """Return the keys of the sampling units selected for an extra copy."""
    selected_dfs = []
    for level in count(1):
        num_blocks = ceil(col("documents") / float(fan_in**level))
        block_id = pmod(
            xxhash64(lit("block"), lit(seed), lit(level), "unit.key"), num_blocks
        )
        # Process small documents last so that the undecided one tends to be small.
        sorted_units = sort_array(collect_list("unit"), asc=False)
        blocks = units.groupBy("stratum", "documents", block_id).agg(
            sorted_units.alias("queue")
        )
        outcome = _pivotal_sample_block(col("queue"), seed, level).alias("outcome")
        blocks = materialize(blocks.select("stratum", "documents", outcome), "trades")
        selected_dfs.append(blocks.select(explode("outcome.chosen").alias("key")))
        units = blocks.select(
            "stratum", "documents", col("outcome.undecided").alias("unit")
        )
        if fan_in**level >= max_source_docs:
            break
    rounded_up_keys = units.where(2 * col("unit.mass") >= col("unit.size")).select(
        "unit.key"
    )
    return reduce(DataFrame.union, selected_dfs, rounded_up_keys)


def _pivotal_sample_block(units: Column, seed: int, level: int) -> Column:
    """Run pivotal sampling on a block, returning the ``chosen`` keys and one ``undecided`` unit."""

    def pivotal_step(state: Column, unit: Column) -> Column:
        pivot = state["undecided"]
        total_mass = pivot["mass"] + unit["mass"]
        max_mass = least(total_mass, pivot["size"])
        min_mass = total_mass - least(total_mass, unit["size"])
        hash_bits = xxhash64(lit("coin"), lit(seed), lit(level), unit["key"])
        uniform_draw = shiftrightunsigned(hash_bits, 11) / float(1 << 53)

        def transfer_mass(recipient: Column, donor: Column) -> Column:
            """Move mass to ``recipient`` until it reaches its size or ``donor`` has none left."""
            remainder = donor.withField("mass", total_mass - recipient["size"])
            recipient_selected = _sampling_state(
                array_append(state["chosen"], recipient["key"]), remainder
            )
            donor_rejected = _sampling_state(
                state["chosen"], recipient.withField("mass", total_mass)
            )
            return when(total_mass >= recipient["size"], recipient_selected).otherwise(
                donor_rejected
            )

        # This probability preserves the expected mass of both units.
        pivot_receives = uniform_draw * (max_mass - min_mass) < pivot["mass"] - min_mass
        return when(pivot_receives, transfer_mass(pivot, unit)).otherwise(
            transfer_mass(unit, pivot)
        )

    initial_state = _sampling_state(F.slice(units["key"], 1, 0), units[0])
    return aggregate(F.slice(units, 2, size(units)), initial_state, pivotal_step)


def _sampling_state(chosen: Column, undecided: Column) -> Column:
    return struct(chosen.alias("chosen"), undecided.alias("undecided"))
