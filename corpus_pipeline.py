"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory containing the corpus tables. All stages preserve every column of
``docs``, and the last adds ``copy_no``. Empty input produces empty output. See each operator's
docstring for how it handles null IDs, duplicate rows and ties.

Two stages use Python UDFs that are evaluated lazily, when the caller writes the result. When called
directly, they therefore leave small Arrow batches enabled on the session, unless a batch size is
already configured. :func:`run` restores the original session configuration.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from orderlake.llm.corpus import (
    enable_small_arrow_batches,
    read_repartitioned,
    read_table,
    small_arrow_batches,
)
from orderlake.llm.decontamination import drop_contaminated
from orderlake.llm.language import fit_language_model, filter_by_language_score
from orderlake.llm.line_dedup import drop_repeated_lines
from orderlake.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from orderlake.llm.near_dedup import drop_near_duplicates
from orderlake.llm.plans import SOURCE_WEIGHTS
from orderlake.sources.scratch import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents where at least half the text is confidently in one of the labelled languages.

    Drops rows whose text is null or has no letters. ``lang`` may be null and is left unchanged.
    """
    enable_small_arrow_batches(spark)
    return filter_by_language_score(docs, fit_language_model(docs), min_score=0.5)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen spans of three or more lines and recompute ``n_chars``.

    Documents that become blank are dropped. Texts that were already null or blank are preserved.
    """
    return drop_repeated_lines(docs, window=3).withColumn(
        "n_chars", length("text").cast("long")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the lowest ID per cluster.

    Rows whose text is null or has no words never match and are always kept.
    """
    return drop_near_duplicates(docs, percent=80, width=5)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table. Null texts never match."""
    enable_small_arrow_batches(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so that word counts follow the source weights.

    Excludes rows whose text is null or has no words. A null source is treated as a separate source.
    """
    return apply_mix(
        docs, plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), max_copies=3)
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_repartitioned(spark, sf_dir, "documents")
    with small_arrow_batches(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
