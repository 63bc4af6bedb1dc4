"""Language identification with support for multilingual documents.

Training counts hashed character n-grams per language over all labelled documents, which gives
every word a likelihood in every language. Each document is modelled as a mixture of languages
(Lui, Lau and Baldwin, 2014), with proportions estimated by expectation-maximisation (EM).
Languages are added to the mixture greedily, as long as each improves the log likelihood by more
than a penalty.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderlake.llm.corpus import apply_text_udf, sanitize_text
from orderlake.llm.words import split_normalized_words, split_batch

UNDETERMINED = "und"
# A model takes half a megabyte per language, regardless of the training data size.
MAX_LANGUAGES = 256
_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
_NGRAM_SIZES = range(1, 5)
# Interpolation weight of the n-gram distribution pooled across all languages.
_SMOOTHING = 0.01
# EM has converged when no mixture proportion changes by more than this.
_TOLERANCE = 1e-3

_MIXTURE_TYPE = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
_RESULT_TYPE = pa.struct(
    [("lang", pa.string()), ("score", pa.float64()), ("mixture", _MIXTURE_TYPE)]
)


@dataclass(frozen=True)
class LanguageModel:
    """The log probability of each n-gram bucket (columns) in each language (rows)."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def identify(self, text: Column | str, penalty: float = 8.0) -> Column:
        """Return a struct of the text's primary ``lang``, its ``score`` and the full ``mixture``.

        The mixture lists each language's share of the letters in descending order. The score is
        the primary language's share times the posterior probability that those letters belong to
        it. Each additional language must improve the log likelihood by ``penalty`` nats on top of
        the Bayesian information criterion (BIC) penalty. Ties go to the language that sorts first.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no
        languages.
        """
        schema = "lang string, score double, mixture array<struct<lang: string, share: double>>"
        return apply_text_udf(
            lambda texts: self._identify(texts, penalty), schema, text
        )

    def _identify(self, texts: pa.Array, penalty: float) -> pa.Array:
        words = split_normalized_words(texts, digits=False)
        log_probs = np.zeros((len(words.vocabulary), len(self.languages)))
        for vocab_indices, buckets in words.ngrams(_NGRAM_SIZES, _BUCKET_BITS):
            for lang_index, bucket_log_probs in enumerate(self.log_probabilities):
                log_probs[:, lang_index] += np.bincount(
                    vocab_indices, bucket_log_probs[buckets], len(log_probs)
                )
        # Average over n-gram sizes, since each size counts the same letters again.
        log_probs /= len(_NGRAM_SIZES)
        lengths = words.lengths()
        has_letters = pc.match_substring_regex(texts, r"\pL").to_pylist()

        results = []
        for word_ids, has_letter in zip(words, has_letters, strict=True):
            if not (has_letter and len(word_ids) and self.languages):
                results.append((UNDETERMINED, 0.0, []))
                continue
            word_ids, counts = np.unique(word_ids, return_counts=True)
            selected, posteriors = select_languages(
                log_probs[word_ids], counts, penalty
            )
            letter_counts = (counts * lengths[word_ids]) @ posteriors
            shares, order = letter_counts / letter_counts.sum(), np.lexsort(
                (selected, -letter_counts)
            )
            lang_scores = (counts * posteriors[:, order[0]]) @ log_probs[word_ids]
            confidence = np.exp(
                lang_scores[selected[order[0]]] - np.logaddexp.reduce(lang_scores)
            )
            mixture = [(self.languages[selected[i]], shares[i]) for i in order]
            results.append((mixture[0][0], mixture[0][1] * confidence, mixture))
        return pa.array(results, _RESULT_TYPE)


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang``, including duplicate rows.

    Languages whose texts contain no letters are skipped. More than ``MAX_LANGUAGES`` labels raise
    ``ValueError``, which bounds the counts collected to the driver and the model sent to executors.
    """
    labelled = docs.where(col("lang").isNotNull()).select(
        "lang", sanitize_text("text").alias("text")
    )
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    ngram_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, bucket long, ngrams long"
    )
    ngram_counts = (
        ngram_counts.groupBy("lang", "bucket")
        .agg(F.sum("ngrams").alias("ngrams"))
        .toArrow()
    )

    languages = ngram_counts["lang"].unique().sort()
    counts = np.zeros((len(languages), _BUCKETS))
    counts[pc.index_in(ngram_counts["lang"], languages), ngram_counts["bucket"]] = (
        ngram_counts["ngrams"]
    )
    pooled_probs = (counts.sum(axis=0) + 1) / (counts.sum() + _BUCKETS)
    lang_probs = counts / counts.sum(axis=1, keepdims=True)
    smoothed_probs = (1 - _SMOOTHING) * lang_probs + _SMOOTHING * pooled_probs
    return LanguageModel(
        tuple(languages.to_pylist()), np.log(smoothed_probs).astype(np.float32)
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose primary language scores at least ``min_score``.

    If the model has no languages, only rows whose text is null or has no letters are dropped.
    """
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    return docs.where(model.identify("text")["score"] >= min_score)


def select_languages(
    log_probs: np.ndarray, counts: np.ndarray, penalty: float
) -> tuple[list[int], np.ndarray]:
    """Greedily select a document's languages; return their indices and per-word posteriors.

    ``log_probs`` holds the log likelihood of each distinct word (rows) in each language (columns).
    """
    selected = [int(np.argmax(counts @ log_probs))]
    mixture_log_probs = log_probs[:, selected[0]]
    posteriors = np.ones((len(counts), 1))
    min_gain = penalty + np.log(counts.sum()) / 2
    while len(selected) < log_probs.shape[1]:
        # Try the language with the largest potential log likelihood gain over the current mixture.
        potential_gains = counts @ np.maximum(log_probs - mixture_log_probs[:, None], 0)
        potential_gains[selected] = -np.inf
        if potential_gains.max() <= min_gain:
            break
        candidate = [*selected, int(potential_gains.argmax())]
        candidate_log_probs, candidate_posteriors = _fit_mixture(
            log_probs[:, candidate], counts
        )
        if counts @ (candidate_log_probs - mixture_log_probs) <= min_gain:
            break
        selected = candidate
        mixture_log_probs = candidate_log_probs
        posteriors = candidate_posteriors
    return selected, posteriors


def _fit_mixture(
    log_probs: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit mixture proportions with EM; return each word's log likelihood and language posteriors."""
    log_scale = log_probs.max(axis=1)
    likelihoods = np.exp(log_probs - log_scale[:, None])
    weights = counts / counts.sum()
    proportions = np.full(log_probs.shape[1], 1 / log_probs.shape[1])
    delta = 1.0
    while delta > _TOLERANCE:
        updated = proportions * ((weights / (likelihoods @ proportions)) @ likelihoods)
        proportions, delta = updated, np.abs(updated - proportions).max()
    marginals = likelihoods @ proportions
    return log_scale + np.log(marginals), likelihoods * proportions / marginals[:, None]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams by language and hash bucket within one partition."""
    counts_by_language: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            bucket_counts = counts_by_language.setdefault(language, np.zeros(_BUCKETS))
            for texts in split_batch(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                words = split_normalized_words(texts, digits=False)
                word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
                for vocab_indices, buckets in words.ngrams(_NGRAM_SIZES, _BUCKET_BITS):
                    bucket_counts += np.bincount(
                        buckets, word_counts[vocab_indices], _BUCKETS
                    )
    for language, bucket_counts in counts_by_language.items():
        nonzero = np.flatnonzero(bucket_counts)
        columns = [
            pa.repeat(language, len(nonzero)),
            nonzero,
            bucket_counts[nonzero].astype(np.int64),
        ]
        yield pa.record_batch(columns, ["lang", "bucket", "ngrams"])
