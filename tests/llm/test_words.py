import re
import unicodedata

import pyarrow as pa
import regex
from hypothesis import given
from hypothesis import strategies as st

from orderlake.llm.words import split_normalized_words, split_batch, split_words

TEXTS = st.lists(st.text("aB ß,7é\t\n\x0b\x1c\xa0ﬁ", max_size=12), max_size=5)


def decode_words(words) -> list[list[str]]:
    return [[words.vocabulary[code] for code in codes] for codes in words]


@given(TEXTS)
def test_splits_on_ascii_whitespace_only(texts):
    result = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    assert decode_words(result) == [
        re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts
    ]


@given(TEXTS)
def test_normalized_words_ignore_case_unicode_form_and_punctuation(texts):
    normalized = [unicodedata.normalize("NFKC", text).casefold() for text in texts]
    result = split_normalized_words(pa.array(texts, pa.string()), digits=True)
    assert decode_words(result) == [
        regex.findall(r"[\p{L}\p{N}]+", text) for text in normalized
    ]


def test_splits_each_ideograph_and_optionally_excludes_digits():
    assert decode_words(
        split_normalized_words(pa.array(["ab中文 x1y"]), digits=False)
    ) == [["ab", "中", "文", "x", "y"]]


def test_ngrams_do_not_cross_padded_word_boundaries():
    (vocab_indices, buckets), *_ = split_words(pa.array(["abc a xabc"])).ngrams(
        range(3, 4), 30
    )
    assert vocab_indices.tolist() == [0, 0, 0, 1, 2, 2, 2, 2]
    assert buckets[1:3].tolist() == buckets[6:].tolist()
    assert len(set(buckets)) == 6


def test_split_batch_preserves_texts_and_order():
    texts = ["a" * 3_000_000, "", *["b" * 900_000] * 5]
    batches = [batch.to_pylist() for batch in split_batch(pa.array(texts))]
    assert len(batches) > 2
    assert sum(batches, []) == texts
