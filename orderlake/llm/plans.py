"""Plans that run each operator on a full corpus table, as ``(spark, corpus_dir) -> DataFrame``.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``, each
stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from orderlake.llm.corpus import read_repartitioned, read_table
from orderlake.llm.decontamination import find_contamination
from orderlake.llm.html_text import extract_visible_text
from orderlake.llm.language import fit_language_model
from orderlake.llm.line_dedup import find_repeated_lines
from orderlake.llm.mixing import assign_cyclic_weights, plan_mix
from orderlake.llm.near_dedup import find_near_duplicate_groups
from orderlake.llm.neighbours import GraphIndex
from orderlake.llm.quality import fit_quality_model
from orderlake.llm.token_counts import TokenCache, Tokenizer
from orderlake.llm.warc import read_warc, resolve_revisits, write_warc
from orderlake.sources.scratch import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
CONTEXT_TOKENS = 4096


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Plan a weighted mix targeting the corpus word count, with up to three copies per document."""
    docs = read_table(spark, corpus_dir, "documents")
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), budget=1.0, max_copies=3
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def line_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove spans of three or more lines that appeared earlier in the corpus."""
    return find_repeated_lines(read_table(spark, corpus_dir, "documents"), window=3)


def nearest_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    return GraphIndex.build(embeddings).search(
        embeddings.where(col("vec_id") % 20 == 0), k=20
    )


def language_id(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_repartitioned(spark, corpus_dir, "documents")
    is_held_out = _fold_id(4) == 2
    prediction = fit_language_model(docs.where(~is_held_out)).identify("text")
    return docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    ).select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.mixture",
    )


def page_text(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the visible text of each page, preserving its layout."""
    pages = read_repartitioned(spark, corpus_dir, "pages")
    return pages.select("page_id", "url", extract_visible_text("html").alias("text"))


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 20% from training."""
    docs = read_repartitioned(spark, corpus_dir, "documents")
    is_held_out = _fold_id(5) == 0
    labels = read_table(spark, corpus_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )
    model = fit_quality_model(
        read_table(spark, corpus_dir, "documents"), labels.where(~is_held_out)
    )
    scored = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.3).cast("int"))


def warc_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write pages to WARC with deduplicated payloads, then read back the record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    write_warc(read_table(spark, corpus_dir, "pages"), archive_dir, min_revisit_bytes=0)
    return resolve_revisits(read_warc(spark, archive_dir, payloads=False)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "fault",
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have at least 85% Jaccard similarity."""
    return find_near_duplicate_groups(
        read_repartitioned(spark, corpus_dir, "documents"), percent=85, width=5
    )


def contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find benchmark items in each document, allowing up to 20% of their words to differ."""
    docs = read_repartitioned(spark, corpus_dir, "documents")
    return find_contamination(docs, read_table(spark, corpus_dir, "benchmark"))


def token_counts(
    spark: SparkSession, corpus_dir: str, cache_path: str | None = None
) -> DataFrame:
    """Count tokens per document, reusing the cache at ``cache_path`` or creating a new one."""
    tokenizer = Tokenizer.load("piece_bpe_32k.model")
    token_cache = TokenCache(
        spark, cache_path or new_scratch_path(spark, "token-cache"), tokenizer
    )
    counts = token_cache.count(read_table(spark, corpus_dir, "documents"))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
