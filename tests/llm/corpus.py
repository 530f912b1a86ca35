"""Small test corpora. All texts are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMNS = "row spans cut n_words id_key fingerprint score ids start root counts word base".split()

EDGE_CASE_DOCUMENTS: list[Document] = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\v\f\r "),
    (-4, "One"),
    (-5, "  ÄÖ Grüße İstanbul 😀\x00 中文\n\nend.\t"),
    (-6, "a repeated row"),
    (-6, "a repeated row"),
    (-6, "the same id with another text"),
    (None, "a row without an id"),
    (None, None),
    (2**63 - 1, "x" * 3000),
]


def make_documents(
    spark: SparkSession, rows: Iterable[Document], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with extra columns to expose name collisions in operators."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string").repartition(
        num_partitions
    )
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def split_words(text: str | None, fold_case: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        text.translate(_ASCII_LOWERCASE_MAP) if fold_case else text,
    )


def random_words(rng: Random, length: int, vocab_size: int = 500) -> list[str]:
    """Generate random words with a skewed frequency distribution, as in real text."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(length)]


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    edited = list(words)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = f"edit{rng.randrange(10**6)}"
    return edited
