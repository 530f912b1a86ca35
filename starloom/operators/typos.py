"""Find pairs of strings at edit distance 1 without a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import levenshtein


def find_pairs_one_edit_apart(df: DataFrame, text_col: str) -> DataFrame:
    """Return every pair of rows whose `text_col` values have a Levenshtein distance of 1.

    Rows are returned as structs `a` and `b`, with the smaller string in `a`. The strings must be
    distinct and ASCII. `df` is read several times.

    Candidates are found by joining on each string and its single-character deletion variants. Two
    strings differ by a substitution if deleting the same position makes them equal, and by an
    insertion if one is a variant of the other. The alphabet size bounds the matches in both joins,
    so a common prefix or suffix does not create a hot key.
    """
    # Hash the variants so that a long string is not shuffled once per character.
    keyed_df = df.selectExpr(f"xxhash64({text_col}) AS id", "struct(*) AS row")
    encoded_df = keyed_df.selectExpr("id", f"CAST(row.{text_col} AS binary) AS bytes")
    variants = encoded_df.selectExpr(
        "*", "explode(sequence(1, length(bytes))) AS cut"
    ).selectExpr(
        "id",
        "cut",
        "xxhash64(substr(bytes, 1, cut - 1) || substr(bytes, cut + 1)) AS variant",
    )
    # Force a sort-merge join: Spark underestimates the exploded rows and would broadcast them.
    variants = variants.hint("merge")
    substitutions = variants.join(
        variants.withColumnRenamed("id", "other"), ["variant", "cut"]
    )
    insertions = variants.join(
        keyed_df.selectExpr("id AS variant", "id AS other"), "variant"
    )
    candidates = (
        substitutions.filter("id < other")
        .select("id", "other")
        .union(insertions.select("id", "other"))
    )
    is_ordered = f"row.{text_col} < rival.{text_col}"
    return (
        candidates.distinct()
        .join(keyed_df, "id")
        .join(keyed_df.toDF("other", "rival"), "other")
        .filter(levenshtein(f"row.{text_col}", f"rival.{text_col}", 1) == 1)
        .selectExpr(
            f"IF({is_ordered}, row, rival) AS a", f"IF({is_ordered}, rival, row) AS b"
        )
    )
