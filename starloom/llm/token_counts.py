"""Count tokens from unigram forward scores without materializing the tokens.

The distinct pre-tokens in each slice of text are inserted into a trie. The best score for a prefix
depends only on that prefix, so it is computed once per node, regardless of how many words share it.
Each terminal node holds the token count that is reused for every occurrence of its word.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from starloom.llm import arrays
from starloom.llm.pieces import (
    MAX_BATCHED_LENGTH,
    SCORE_UNIT,
    PieceTable,
    broadcast_piece_table,
)
from starloom.llm.tasks import sliced_udf, encode_utf8

_COUNTS_SCHEMA = "n_tokens long, n_pretokens long, log_probability double"


def count_tokens(
    documents: DataFrame, model_file: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns and the SentencePiece token counts of each row's `text`.

    `n_tokens` is the number of pieces the model produces, and `log_probability` is the sum of their
    `PieceTable` scores. `n_pretokens` is the number of independently segmented pre-tokens. All
    three are 0 for null or empty text. Rows are counted independently, so duplicates are preserved.
    """
    get_table = broadcast_piece_table(documents.sparkSession, model_file)

    def count_batch(texts: pa.Array) -> pa.Array:
        distinct_pretokens, indices, offsets = get_table().pretokens(texts)
        counts, scores = count_pretoken_pieces(get_table(), distinct_pretokens)
        return arrays.to_struct_array(
            n_tokens=arrays.segment_sums(counts[indices], offsets),
            n_pretokens=np.diff(offsets),
            log_probability=arrays.segment_sums(scores[indices], offsets) * SCORE_UNIT,
        )

    counts = sliced_udf(count_batch, _COUNTS_SCHEMA, encode_utf8("text"))
    counts_df = documents.select(struct(*keep).alias("kept"), counts.alias("counts"))
    return counts_df.select("kept.*", "counts.*")


def token_totals(documents: DataFrame, model_file: str, by: Sequence[str]) -> DataFrame:
    """Return `n_documents` and `n_tokens` grouped by the `by` columns, including null keys."""
    counts_df = count_tokens(documents, model_file, keep=by)
    return counts_df.groupBy(*by).agg(
        count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    )


def count_pretoken_pieces(
    table: PieceTable, pretokens: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the piece count and score of each pre-token in a single trie traversal.

    The trie is built level by level. Each node inherits its ancestors' scores and counts from its
    parent, going back as far as the maximum piece length, so only one level is kept in memory.
    """
    data, offsets = arrays.from_binary_array(pretokens)
    lengths = np.diff(offsets)
    counts, scores = np.zeros((2, len(pretokens)), np.int64)
    for index in np.flatnonzero(lengths > MAX_BATCHED_LENGTH):
        piece_ids = table.search_alone(pretokens[index].as_py())
        counts[index], scores[index] = len(piece_ids), sum(
            map(table.scores_by_id.get, piece_ids)
        )

    active = np.flatnonzero(lengths <= MAX_BATCHED_LENGTH)
    nodes = np.zeros(len(active), np.int64)
    frontier = table.begin(1)
    frontier_counts = np.zeros((1, 1), np.int64)
    for depth in range(lengths[active].max(initial=0)):
        edges, nodes = np.unique(
            nodes * 256 + data[offsets[active] + depth], return_inverse=True
        )
        parents = edges // 256
        frontier, _, last_piece_length = table.advance(
            frontier.take(parents), edges.astype(np.uint8)
        )
        frontier_counts = table.push(
            frontier_counts[parents, last_piece_length - 1] + 1,
            frontier_counts[parents],
        )

        is_terminal = lengths[active] == depth + 1
        counts[active[is_terminal]] = frontier_counts[nodes[is_terminal], 0]
        scores[active[is_terminal]] = frontier.scores[nodes[is_terminal], 0]
        active = active[~is_terminal]
        nodes = nodes[~is_terminal]
    return counts, scores
