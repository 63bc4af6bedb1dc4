"""Cached token counting, so that each distinct text is tokenized only once per tokenizer.

A corpus is recounted after every change, but most of its texts are unchanged. The cache is keyed
by text digest and tokenizer version. Each run joins its digests against the cache, tokenizes the
deduplicated cache misses and appends their counts.
"""

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from importlib import metadata
from pathlib import Path
from typing import Self
from uuid import uuid4

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length, sha2, unhex, xxhash64

from orderlake.llm.corpus import sanitize_text
from orderlake.operators.skew import lookup_join
from orderlake.sources.parquet import write_partitioned
from orderlake.sources.scratch import materialize
from orderlake.sources.storage import Folder

_LIBRARIES = {".model": "sentencepiece", ".json": "tokenizers"}


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer's library name and vocabulary file contents, serialized with each task."""

    library: str
    contents: bytes

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Self:
        """Read a ``.model`` or ``.json`` file from ``folder`` (default: ``$TOKENIZER_DIR``)."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in _LIBRARIES:
            raise ValueError(f"{name} should end in one of {', '.join(_LIBRARIES)}")
        return cls(_LIBRARIES[path.suffix], path.read_bytes())

    @property
    def version(self) -> str:
        """A digest of everything that affects counts: the file contents and library version."""
        release = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(release.encode() + self.contents).hexdigest()

    def counter(self) -> Callable[[str], int]:
        """Return a function that counts tokens without truncation, padding or special tokens."""
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.contents)
            return lambda text: len(processor.encode(text))
        encoder = tokenizers.Tokenizer.from_buffer(self.contents)
        encoder.no_truncation()
        encoder.no_padding()
        return lambda text: len(encoder.encode(text, add_special_tokens=False))


class TokenCache:
    """A token count cache for one tokenizer, stored in the shared folder ``location``.

    Each run commits its counts atomically as a new folder, so failed and concurrent runs are safe.
    """

    def __init__(self, spark: SparkSession, location: str, tokenizer: Tokenizer):
        self.spark, self.tokenizer = spark, tokenizer
        self._root = Folder(spark, location)
        self._partition = f"tokenizer={tokenizer.version}"
        self._root.make(self._partition)

    def stored(self) -> DataFrame:
        """Read all cached counts. Concurrent runs may have written duplicate digests."""
        reader = self.spark.read.schema("digest binary, n_tokens long")
        return reader.option("recursiveFileLookup", True).parquet(
            self._root / self._partition
        )

    def count(
        self, docs: DataFrame, normalise: Callable[[Column], Column] | None = None
    ) -> DataFrame:
        """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row's normalised text.

        Null text becomes empty and invalid UTF-8 is repaired. ``normalise`` can add steps such as
        unifying line endings. Its output is both hashed and tokenized, so cached counts stay valid
        for other callers. Duplicate rows, null ids and empty input are supported.
        """
        text = sanitize_text(normalise(col("text")) if normalise else "text")
        texts = docs.select("doc_id", text.alias("text")).withColumns(
            {"digest": unhex(sha2("text", 256)), "copy": xxhash64("doc_id")}
        )
        n_bytes = octet_length("text").cast("long").alias("n_bytes")
        digests = materialize(
            texts.select("doc_id", "digest", "copy", n_bytes), "digests"
        )

        distinct = digests.groupBy("digest").agg(F.min("copy").alias("copy"))
        misses = materialize(
            distinct.join(self.stored(), "digest", "left_anti"), "misses"
        )
        if not misses.isEmpty():
            # Including "copy" in the join key avoids skew from heavily duplicated texts.
            uncached = texts.join(misses, ["digest", "copy"], "left_semi")
            self._append(uncached.dropDuplicates(["digest", "copy"]))

        counts = (
            self.stored().groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
        )
        return lookup_join(digests, counts, ["digest"]).select(
            "doc_id", "n_bytes", "n_tokens"
        )

    def _append(self, uncached: DataFrame) -> None:
        tokenizer = self.tokenizer

        @arrow_udf("long")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            count = tokenizer.counter()
            for texts in batches:
                yield pa.array([count(text.as_py()) for text in texts], pa.int64())

        with self._root.draft() as staging_dir:
            counts = uncached.select("digest", count_tokens("text").alias("n_tokens"))
            write_partitioned(counts, self._root / staging_dir, ())
            self._root.claim(staging_dir, f"{self._partition}/{uuid4().hex}")
