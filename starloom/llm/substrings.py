"""Exact substring deduplication: remove passages that occur more than once in a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, when

from starloom.llm import arrays
from starloom.llm.suffix_trees import TreeShape, find_repeated_spans
from starloom.llm.tasks import (
    with_join_keys,
    sliced_udf,
    stored,
    stored_briefly,
    encode_utf8,
)
from starloom.llm.words import Words

_JOIN_KEYS = ["id_key", "text_key"]


def remove_repeats(
    documents: DataFrame, min_words: int = 35, group_size: int = 1 << 19
) -> DataFrame:
    """Remove every sequence of at least `min_words` words that also occurs at another position.

    Words are matched exactly, ignoring the whitespace between them. Repeats are detected on the
    original input, and all occurrences are removed, including those within a single document.
    Every row of `documents` is returned with its remaining `text` and the following columns, which
    overwrite existing columns of the same name:

    - `n_words` and `n_removed`: the original word count and the number of words removed;
    - `removed_spans`: the removed word ranges, from `start` (inclusive) to `end` (exclusive).

    Whitespace in the remaining text is preserved. Null texts and texts without repeats are
    unchanged. Each row is a separate document even if its `doc_id` is null or not unique, so all
    words in a duplicate row count as repeated. `group_size` is the number of suffixes a task holds
    in memory at a time.

    Detection runs in two passes. A sparse, shallow suffix tree over a tenth of the suffixes filters
    out text that cannot contain a repeat. The full tree is then built over the remaining passages.
    """
    row = (
        col("row")
        .withField("n_words", col("n_words"))
        .withField("n_removed", col("n_removed"))
        .withField("removed_spans", coalesce("spans", array()))
    )
    return (
        _remove_repeated_spans(documents, min_words, group_size)
        .select(row.alias("row"))
        .select("row.*")
    )


def deduplicate_substrings(
    documents: DataFrame, min_words: int = 35, group_size: int = 1 << 19
) -> DataFrame:
    """Remove repeats as in `remove_repeats`, returning only the original columns.

    Rows that lose all their words are dropped. Rows that had no words to begin with are kept.
    """
    deduplicated_df = _remove_repeated_spans(documents, min_words, group_size)
    return deduplicated_df.filter("n_removed < n_words OR n_words = 0").select("row.*")


def _remove_repeated_spans(
    documents: DataFrame, min_words: int, group_size: int
) -> DataFrame:
    """Return each `row` with repeats removed, plus `n_words`, `n_removed` and removed `spans`."""
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    keyed_df = with_join_keys(documents)
    text = encode_utf8("row.text")
    repeats_df = _find_repeats(
        keyed_df.select(*_JOIN_KEYS, text.alias("text")), min_words, group_size
    )
    removal_result = sliced_udf(
        _remove_spans, "text binary, n_words long, n_removed long", text, "spans"
    )
    cleaned_df = keyed_df.join(repeats_df, _JOIN_KEYS, "left").withColumn(
        "cut", removal_result
    )
    remaining_text = when(col("row.text").isNotNull(), col("cut.text").cast("string"))
    row = col("row").withField("text", remaining_text).alias("row")
    return cleaned_df.select(row, "cut.n_words", "cut.n_removed", "spans")


def _find_repeats(texts: DataFrame, min_words: int, group_size: int) -> DataFrame:
    """Return the repeated `spans` of each text, omitting texts without repeats."""
    seed_words = min_words // 3 + 1
    sparse_shape = TreeShape(depth=seed_words, spacing=min_words - seed_words + 1)
    prefiltered_df = find_repeated_spans(
        texts.withColumn("base", lit(0)), sparse_shape, group_size
    )
    with stored_briefly(prefiltered_df) as candidates_df:
        excerpts = sliced_udf(
            _extract_spans, "array<struct<base: int, text: binary>>", "text", "spans"
        )
        excerpts_df = texts.join(candidates_df, _JOIN_KEYS).select(
            *_JOIN_KEYS, excerpts.alias("excerpts")
        )
        with stored_briefly(
            excerpts_df.select(*_JOIN_KEYS, inline("excerpts"))
        ) as passages_df:
            return stored(
                find_repeated_spans(passages_df, TreeShape(min_words), group_size),
                "repeats",
            )


def _locate_spans(
    words: Words, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's start and end index in `words`, and the span offsets of each text."""
    flat_spans, span_offsets = arrays.from_lists(spans)
    text_indices = arrays.parent_indices(span_offsets)
    starts, ends = (
        words.bounds[text_indices] + field.to_numpy() for field in flat_spans.flatten()
    )
    return starts, np.minimum(ends, words.bounds[text_indices + 1]), span_offsets


def _extract_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    """Extract the text of each span along with its starting word offset."""
    words = Words(texts)
    starts, ends, span_offsets = _locate_spans(words, spans)
    sizes = words.ends[ends - 1] - words.starts[starts]
    data = words.data[arrays.concat_ranges(words.starts[starts], sizes)]
    excerpts = arrays.to_struct_array(
        base=spans.flatten().field("start"),
        text=arrays.to_binary_array(data, arrays.lengths_to_offsets(sizes)),
    )
    return arrays.to_list_array(excerpts, span_offsets)


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    """Remove the given spans and their trailing whitespace from each text."""
    words = Words(texts)
    starts, ends, span_offsets = _locate_spans(words, spans)
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    text_ends = words.byte_bounds[arrays.parent_indices(span_offsets) + 1]
    sizes = np.minimum(next_word_starts, text_ends) - words.starts[starts]
    remaining = np.delete(words.data, arrays.concat_ranges(words.starts[starts], sizes))
    return arrays.to_struct_array(
        text=arrays.to_binary_array(
            remaining,
            words.byte_bounds - arrays.lengths_to_offsets(sizes)[span_offsets],
        ),
        n_words=words.counts,
        n_removed=arrays.segment_sums(ends - starts, span_offsets),
    )
