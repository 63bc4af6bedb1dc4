import os
from pathlib import Path

import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import regexp_replace

from orderlake.llm import plans
from orderlake.llm.corpus import read_table
from orderlake.llm.token_counts import TokenCache, Tokenizer
from tests.llm.support import make_documents_df, generate_text
from tests.support import assert_rows_equal, collect_rows

PIECES = "piece_bpe_32k.model"
BYTES = "byte_bpe_50k.json"


def reference_token_counts(tokenizer_file: str, rows: list[tuple]) -> list[tuple]:
    """Return (doc_id, byte count, token count) rows by calling the tokenizer library directly."""
    path = str(Path(os.environ["TOKENIZER_DIR"], tokenizer_file))
    texts = [text or "" for _, text in rows]
    if tokenizer_file == PIECES:
        tokens = sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    else:
        tokens = tokenizers.Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    tokenized_rows = zip(rows, texts, tokens, strict=True)
    return [
        (row[0], len(text.encode()), len(encoded))
        for row, text, encoded in tokenized_rows
    ]


def test_sample_corpus_counts_match_tokenizer_library(spark, corpus):
    expected = reference_token_counts(
        PIECES, collect_rows(read_table(spark, corpus, "documents"), "doc_id", "text")
    )
    assert_rows_equal(
        plans.token_counts(spark, corpus), [(*row, row[2] > 4096) for row in expected]
    )


def test_shared_cache_isolates_counts_by_tokenizer(spark, tmp_path, as_if_large):
    texts = [None, "", " ", "<s> <|endoftext|>", "a\r\nb", "a\nb", "é", "e\u0301"]
    rows = [
        *enumerate(texts),
        (6, "é"),
        (6, "other"),
        (20, "é"),
        (21, generate_text(1, 60_000)),
    ]
    rows += [(None, "😀\0"), (None, "😀\0")]
    for tokenizer_file in (PIECES, BYTES):
        cache = TokenCache(spark, str(tmp_path), Tokenizer.load(tokenizer_file))
        assert_rows_equal(
            cache.count(make_documents_df(spark, rows)),
            reference_token_counts(tokenizer_file, rows),
        )
        assert cache.stored().count() == 10


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    cache = TokenCache(spark, str(tmp_path), Tokenizer.load(PIECES))
    assert cache.count(make_documents_df(spark, [])).collect() == []
    initial_rows = [(n, generate_text(n % 3, 9)) for n in range(30)]
    new_rows = [(40, "new"), (41, "new")]
    for rows in (initial_rows, initial_rows, initial_rows + new_rows):
        assert_rows_equal(
            cache.count(make_documents_df(spark, rows)),
            reference_token_counts(PIECES, rows),
        )
    appended_counts = [
        spark.read.parquet(str(run_dir)).count()
        for run_dir in tmp_path.glob("tokenizer=*/*")
    ]
    assert sorted(appended_counts) == [1, 3]


def test_texts_equal_after_normalisation_share_cache_entry(spark, tmp_path):
    cache = TokenCache(spark, str(tmp_path), Tokenizer.load(PIECES))
    docs = make_documents_df(spark, [(1, "a\r\nb"), (2, "a\nb")])
    counts = cache.count(
        docs, normalise=lambda text: regexp_replace(text, "\r\n", "\n")
    )
    assert_rows_equal(
        counts, reference_token_counts(PIECES, [(1, "a\nb"), (2, "a\nb")])
    )
    assert cache.stored().count() == 1


def test_rejects_unsupported_tokenizer_file_extension():
    with pytest.raises(ValueError, match="should end in"):
        Tokenizer.load("vocabulary.txt")
