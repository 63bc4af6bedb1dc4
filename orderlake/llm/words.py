"""Vectorized word tokenization and word and character n-gram hashing for batches of texts."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash

# This slice size keeps the intermediate arrays within a few hundred megabytes.
_SLICE_BYTES = 2 << 20
# Per-row overhead counted towards the slice size, since even empty texts produce output.
_ROW_BYTES = 256
# Scripts written without spaces between words. Each character is treated as a word.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


def split_batch(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch into slices of a few megabytes each, keeping every text intact."""
    sizes = pc.binary_length(texts).to_numpy() + _ROW_BYTES
    boundaries = (
        np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // _SLICE_BYTES)) + 1
    )
    for start, stop in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield texts[start:stop]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def ngram_hashes(values: np.ndarray, max_order: int) -> Iterator[np.ndarray]:
    """Yield the n-gram hashes at every start position, for n from 1 to ``max_order``."""
    hashes = mix64(values + 1)
    for order in range(1, max_order + 1):
        yield hashes
        if order < max_order:
            hashes = mix64(hashes[:-1] + values[order:])


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts stored as dictionary-encoded words.

    Text ``i`` has the words ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``. Per-word values are
    computed once per vocabulary entry.
    """

    vocabulary: list[str]
    codes: np.ndarray
    offsets: np.ndarray

    def __iter__(self) -> Iterator[np.ndarray]:
        """Iterate over the word codes of each text."""
        return (
            self.codes[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        digests = map(xxhash.xxh3_64_intdigest, map(str.encode, self.vocabulary))
        return np.fromiter(digests, np.uint64, len(self.vocabulary))

    def lengths(self) -> np.ndarray:
        """Return the character count of each vocabulary entry."""
        return np.fromiter(map(len, self.vocabulary), np.int64, len(self.vocabulary))

    def ngrams(
        self, orders: range, bits: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each order, yield the vocabulary index and hash bucket of every character n-gram.

        Words are padded with a space at both ends, so n-grams capture prefixes and suffixes.
        """
        padded = f" {'  '.join(self.vocabulary)} " if self.vocabulary else ""
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
        word_ids = np.repeat(np.arange(len(self.vocabulary)), self.lengths() + 2)
        for order, hashes in enumerate(ngram_hashes(code_points, orders[-1]), 1):
            if order in orders:
                start_word_ids = word_ids[: len(hashes)]
                in_word = start_word_ids == word_ids[order - 1 :]
                yield start_word_ids[in_word], (hashes[in_word] >> (64 - bits)).view(
                    np.int64
                )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace, without normalization."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return TokenizedTexts(
        vocabulary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(is_word)[token_lists.offsets],
    )


def split_normalized_words(texts: pa.Array, *, digits: bool) -> TokenizedTexts:
    """Tokenize into NFKC-normalized, case-folded runs of letters and, optionally, ``digits``."""
    raw = split_words(texts)
    normalized = unicodedata.normalize("NFKC", "\n".join(raw.vocabulary)).casefold()
    allowed_pattern = r"[\n\p{L}\p{M}\p{N}]" if digits else r"[\n\p{L}\p{M}]"
    subtokens = split_words(
        pa.array(_insert_word_boundaries(normalized, allowed_pattern).split("\n"))
    )
    counts = np.diff(subtokens.offsets)[raw.codes]
    codes = subtokens.codes[concat_ranges(subtokens.offsets[raw.codes], counts)]
    return TokenizedTexts(
        subtokens.vocabulary, codes, lengths_to_offsets(counts)[raw.offsets]
    )


def _insert_word_boundaries(text: str, allowed_pattern: str) -> str:
    """Replace disallowed characters with spaces, and space-pad characters of unspaced scripts."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    # Regex matching is slow, so run it on the distinct characters rather than the whole text.
    alphabet = "".join(
        map(chr, np.flatnonzero(char_counts := np.bincount(code_points)))
    )
    translation_table = np.full(len(char_counts), ord(" "), "<u4")
    allowed_code_points = list(map(ord, regex.findall(allowed_pattern, alphabet)))
    translation_table[allowed_code_points] = allowed_code_points
    text = translation_table[code_points].tobytes().decode("utf-32-le")
    return (
        regex.sub(_UNSPACED_SCRIPTS, r" \g<0> ", text)
        if regex.search(_UNSPACED_SCRIPTS, alphabet)
        else text
    )
