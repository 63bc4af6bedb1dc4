"""A fastText-style quality classifier using learned subword embeddings (Joulin et al., 2016).

Words, their character n-grams and word bigrams are hashed into feature buckets, preserving case and
punctuation. Each bucket has a learned embedding. A text is represented by the mean of its feature
embeddings, which a softmax layer converts to label probabilities.

Training runs stochastic gradient descent on a bounded sample. Scoring uses the full text of every
document and requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    row_number,
    xxhash64,
)

from orderlake.llm.corpus import document_key, apply_text_udf, sanitize_text
from orderlake.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    concat_ranges,
    ngram_hashes,
    split_batch,
    split_words,
)

_BUCKET_BITS = 19
_NGRAM_SIZES = range(2, 5)
# The softmax layer uses a lower learning rate because every example updates it, whereas an
# embedding is updated only by examples that contain its bucket.
_OUTPUT_LR_SCALE = 0.05
# Small samples train for extra epochs to reach roughly this many steps in total.
_MIN_STEPS = 8000


@dataclass(frozen=True)
class QualityModel:
    """Feature bucket embeddings and a softmax layer over labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, using only the bias if text is null or has no words."""
        # Averaging is linear, so executors need only each bucket's contribution to the log-odds.
        bucket_logits = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        intercept = float(self.bias[1] - self.bias[0])
        return apply_text_udf(
            lambda texts: _predict_scores(split_words(texts), bucket_logits, intercept),
            "double",
            text,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 20_000,
    max_bytes: int = 16 << 20,
    dimensions: int = 8,
    epochs: int = 5,
    learning_rate: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train a classifier on ``labels``, which maps each ``doc_id`` to a ``label`` of 0 or 1.

    Whole labelled documents are sampled in hash order, up to ``max_documents`` and ``max_bytes`` in
    total, so the model does not depend on row order or partitioning. Null ids and other label
    values are ignored. Duplicate rows count once, and a document with both labels gets a soft
    label of 0.5. If there are no labelled documents, every text scores 0.5.
    """
    sample = _sample_training_data(docs, labels, max_documents, max_bytes, seed)
    texts = sample["text"].combine_chunks()
    feature_bags = [
        bag
        for chunk in split_batch(texts)
        for bag in _iter_feature_bags(split_words(chunk))
    ]
    sample_labels = sample["label"].to_numpy()
    targets = np.column_stack([1 - sample_labels, sample_labels]).astype(np.float32)

    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << _BUCKET_BITS, dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    effective_epochs = max(epochs, _MIN_STEPS // max(1, len(feature_bags)))
    training_order = np.concatenate(
        [rng.permutation(len(feature_bags)) for _ in range(effective_epochs)]
    )
    for step, example_index in enumerate(training_order):
        buckets, weights = feature_bags[example_index]
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = weights @ vectors
        logits = mean_embedding @ output + bias
        error = np.exp(logits - np.logaddexp(*logits)) - targets[example_index]
        error *= learning_rate * (1 - step / len(training_order))
        # Normalize so that a step moves the mean embedding equally far for long and short texts.
        update_weights = weights / (weights @ weights) if len(weights) else weights
        embeddings[buckets] = vectors - np.outer(update_weights, output @ error)
        output -= _OUTPUT_LR_SCALE * np.outer(mean_embedding, error)
        bias -= error
    return QualityModel(embeddings, output, bias)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int, seed: int
) -> pa.Table:
    """Collect sampled ``text`` and ``label`` rows in hash order, shuffling only sampled texts."""
    labels = labels.where(col("label").isin(0, 1)).groupBy("doc_id")
    labels = labels.agg(((F.min("label") + F.max("label")) / 2).alias("label"))
    docs = docs.select(
        "doc_id", document_key("text").alias("key"), sanitize_text("text").alias("text")
    )
    doc_sizes = docs.select(
        "doc_id", "key", octet_length("text").alias("bytes")
    ).distinct()

    sort_keys = (xxhash64(lit(seed), "key"), "key")
    sampled_keys = doc_sizes.where(col("bytes") <= max_bytes).join(labels, "doc_id")
    sampled_keys = sampled_keys.orderBy(*sort_keys).limit(max_documents)
    sampled_keys = sampled_keys.withColumns(
        {
            "place": row_number().over(Window.orderBy(*sort_keys)),
            "bytes": F.sum("bytes").over(Window.orderBy(*sort_keys)),
        }
    ).where(col("bytes") <= max_bytes)
    sample = (
        docs.join(broadcast(sampled_keys), "key")
        .select("place", "text", "label")
        .distinct()
    )
    return sample.toArrow().sort_by("place")


def _iter_vocabulary_features(
    words: TokenizedTexts,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield vocabulary indices and feature buckets for whole words, then character n-grams."""
    yield np.arange(len(words.vocabulary)), (
        words.hashes() >> (64 - _BUCKET_BITS)
    ).view(np.int64)
    yield from words.ngrams(_NGRAM_SIZES, _BUCKET_BITS)


def _iter_text_features(
    words: TokenizedTexts,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's word codes and bigram buckets.

    All bigrams that repeat a word share one bucket, so keyword stuffing is detected for any word.
    """
    *_, bigrams = ngram_hashes(words.hashes()[words.codes], 2)
    bigrams = np.where(np.diff(words.codes), bigrams >> (64 - _BUCKET_BITS), 0).astype(
        np.int32
    )
    for start, codes in zip(words.offsets, words, strict=False):
        yield codes, bigrams[start : start + max(0, len(codes) - 1)]


def _iter_feature_bags(
    words: TokenizedTexts,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature buckets and their relative frequencies."""
    word_ids, buckets = map(
        np.concatenate, zip(*_iter_vocabulary_features(words), strict=True)
    )
    buckets = buckets[np.argsort(word_ids, kind="stable")].astype(np.int32)
    features_per_word = np.bincount(word_ids)
    offsets = lengths_to_offsets(features_per_word)
    for codes, bigrams in _iter_text_features(words):
        features = np.append(
            buckets[concat_ranges(offsets[codes], features_per_word[codes])], bigrams
        )
        distinct_buckets, counts = np.unique(features, return_counts=True)
        yield distinct_buckets, (counts / max(1, len(features))).astype(np.float32)


def _predict_scores(
    words: TokenizedTexts, bucket_logits: np.ndarray, intercept: float
) -> pa.Array:
    word_logits, features_per_word = np.zeros((2, len(words.vocabulary)))
    for word_ids, buckets in _iter_vocabulary_features(words):
        word_logits += np.bincount(word_ids, bucket_logits[buckets], len(word_logits))
        features_per_word += np.bincount(word_ids, minlength=len(word_logits))
    margins = [
        (word_logits[codes].sum() + bucket_logits[bigrams].sum())
        / max(1, features_per_word[codes].sum() + len(bigrams))
        for codes, bigrams in _iter_text_features(words)
    ]
    return pa.array(np.exp(-np.logaddexp(0, -intercept - np.array(margins))))
