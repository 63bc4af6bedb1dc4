"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = """key row size stratum lines spans digest node label score kept rows copy block shard
    vector weight payload first_id matches found set sketch bytes place a.b""".split()

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi na ta ri su pe".split(),
    "bb": "sch ung ber ö gen keit ver zt".split(),
    "cc": "жи по ст ра но ве ли да".split(),
}


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with internal ones and must not affect any operator."""
    return df.select(
        "*",
        *(lit("x").alias(name) for name in COLLIDING_COLUMNS if name not in df.columns),
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame with ID, text and ``extra_schema`` columns, then the colliding columns."""
    schema = ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    return with_colliding_columns(make_df(spark, schema, rows))


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Apply ``num_edits`` random word replacements, insertions or deletions to ``text``."""
    rng, words = random.Random(seed), text.split()
    for edit_index in range(num_edits):
        pos = rng.randrange(len(words))
        new_word = f"new{seed}x{edit_index}"
        words[pos : pos + 1] = rng.choice([[new_word], [new_word, words[pos]], []])
    return " ".join(words)


def sql(data_dir, query: str, *table_names: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in table_names:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query))
