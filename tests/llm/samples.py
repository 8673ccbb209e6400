"""Builders for small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burbuja.llm.documents import create_local_dataframe

# Names that could collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = [
    "score",
    "kept",
    "size",
    "words",
    "position",
    "token",
    "document",
    "node",
    "shard",
    "path",
    "n_words",
    "n_lines",
    "toxic",
    "_fields",
    "_found",
    "_document",
    "_route",
    "_metadata",
    "a.b",
]


def make_text(seed: int, n_words: int) -> str:
    """Generate synthetic words; texts from different seeds share no 5-grams."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdgklmnprst" for vowel in "aeiou"]
    return " ".join("".join(rng.choices(syllables, k=2)) for _ in range(n_words))


def replace_word(text: str, index: int, word: str) -> str:
    words = text.split(" ")
    return " ".join([*words[:index], word, *words[index + 1 :]])


def documents(spark: SparkSession, rows: Iterable[tuple] | dict) -> DataFrame:
    """Build a DataFrame from IDs and texts, adding a null ``lang`` and `CONFLICTING_COLUMNS`."""
    pairs = rows.items() if isinstance(rows, dict) else rows
    docs_df = create_local_dataframe(
        spark, pairs, "doc_id bigint, text string"
    ).repartition(2)
    extra_columns = (F.lit("own").alias(name) for name in CONFLICTING_COLUMNS)
    return docs_df.select("*", F.lit(None).cast("string").alias("lang"), *extra_columns)


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
