"""Helpers for building small synthetic test corpora."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.operators.frames import create_local_df

SYLLABLES = "ka lo mi ren tu ves ab or il ne sha qu ö ña".split()

# Edge cases for splitting, counting and encoding text.
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\t\r\x0b\x0c",
    "one",
    "two words",
    "  Mixed CASE  ÄÖÜ İ ſ K \u00a0 nbsp\u2003em \x1c sep\x85 \0 nul ",
    "🚚 emoji 漢字漢字 🚚\r\nline\r\n\r\nline\r\n",
    "it's 'll we've, done... ?! 12,345.6 a.b,c <|endoftext|> x<|endoftext|>.\n\n  y",
    "é" * 5000,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(random: Random, n_words: int) -> str:
    """Generate sentences of random synthetic words."""
    words = []
    for index in range(n_words):
        word = "".join(random.choices(SYLLABLES, k=random.randint(1, 4)))
        suffix = random.choice((".", ".", ".\n")) if index % 9 == 8 else ""
        words.append((word.capitalize() if index % 9 == 0 else word) + suffix)
    return " ".join(words).replace("\n ", "\n")


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of documents with sequential ids starting at 0."""
    return make_docs_df(spark, enumerate(texts))


def make_docs_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)


def make_labels_df(
    spark: SparkSession, label_col: str, labels: Iterable[int | None]
) -> DataFrame:
    return create_local_df(spark, enumerate(labels), f"doc_id bigint, {label_col} int")


def with_conflicting_columns(df: DataFrame, col_names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, and one that needs quoting."""
    return df.withColumns(dict.fromkeys([*col_names.split(), "a.b c"], F.lit("mine")))


def collect_in_id_order(df: DataFrame, col_name: str) -> list:
    return (
        df.select("doc_id", col_name).toArrow().sort_by("doc_id")[col_name].to_pylist()
    )
