"""A class-based bigram language model (Brown et al., 1992) for perplexity scoring.

    P(word | previous word) = P(its class | the previous word's class) * P(word | its class)

A text's tokens are its words, with A-Z lower-cased, followed by an end token. Exact counts are kept
for every word in the corpus. Words are clustered in *units*: a word that reaches a minimum count is
its own unit, while rarer and out-of-vocabulary words share units based on a hash of their suffix.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    greatest,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    zeroifnull,
)

from starloom.llm import arrays
from starloom.llm.tasks import (
    PACKED_SCHEMA,
    bucket_count,
    cache_per_worker,
    sliced_udf,
    stored,
    stored_briefly,
    slice_text_batches,
    encode_utf8,
)
from starloom.llm.word_classes import BOUNDARY, cluster_units, pack_bigrams
from starloom.llm.words import Words

# Additive smoothing constant for the unigram baseline.
BASE_PRIOR = 0.1
# Discount subtracted from each word's count within its class; also the count of an unseen word.
DISCOUNT = 0.5

# Units 1 to _ENDINGS are suffix hash buckets; the units of frequent words come after them.
_ENDINGS, _ENDING_BYTES = 8191, 4
# Maximum length of a broadcast word.
_COMMON_WORD_BYTES = 64
# Number of slices whose counts a task pre-aggregates before emitting them.
_SLICES_PER_COUNT = 4
_ROWS_PER_BATCH = 1 << 16
_TOKENS_PER_BUCKET = 1 << 21
# `monotonically_increasing_id` stores the row number within a partition in this many low bits.
_ROW_BITS = 33
# `path` holds each word's unit or class. `rare` words, which are missing from the lexicon, get the
# negated value for their suffix as a placeholder until a join finds those that have their own unit.
_UNRESOLVED_PATH_SCHEMA = "path binary, rare array<binary>"
_PARTIAL_SCORES_SCHEMA = (
    f"n_tokens long, n_known long, base double, score double, {_UNRESOLVED_PATH_SCHEMA}"
)


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words with their counts and unit ids (0 if a word has no unit of its own)."""

    words: pa.Array
    counts: np.ndarray
    units: np.ndarray

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit and count, falling back to its suffix unit and a count of 0."""
        ranks = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        data, offsets = arrays.from_binary_array(words)
        suffix_hashes = np.zeros(len(words), np.uint64)
        for i in range(1, _ENDING_BYTES + 1):
            suffix_hashes = arrays.mix64(
                suffix_hashes + data[np.maximum(offsets[1:] - i, offsets[:-1])]
            )
        suffix_buckets = (suffix_hashes % _ENDINGS).astype(np.int32)
        units = np.append(self.units, 0)[ranks]
        return (
            np.where(units > 0, units, 1 + suffix_buckets).astype(np.int32),
            np.append(self.counts, 0)[ranks],
        )


@dataclass(frozen=True)
class ClassBigramModel:
    """A trained model: a `vocabulary` table, the class of each unit, and class bigram counts.

    The table holds every `word` with its `count` and `unit`, which is null if the word is too rare.
    """

    vocabulary: DataFrame
    distinct_words: int
    lexicon: Callable[[], Lexicon]
    classes: np.ndarray
    transitions: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Score the full `text` of each row. Null or empty text is scored as just the end token.

        In addition to `doc_id`, which may be null or duplicated, each output row has:

        - `n_tokens`, of which `n_known` were seen among the `train_tokens` of the training texts;
        - `score`, the log10 probability of the text, and its per-token `perplexity`;
        - `base_score`, the log10 probability under a unigram model smoothed with `BASE_PRIOR`.

        The most frequent words are broadcast; counts and units for all others come from a join.
        """
        partial_scores = sliced_udf(
            self._partial_scorer(), _PARTIAL_SCORES_SCHEMA, encode_utf8("text")
        )
        partial_df = documents.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            partial_scores.alias("partial"),
        )
        partial_df = stored(
            partial_df.select("row", "doc_id", "partial.*"), "partial-scores"
        )
        count = zeroifnull("count")
        rare_scores_df = (
            partial_df.select("row", posexplode("rare").alias("place", "word"))
            .join(self.vocabulary, "word", "left")
            .groupBy("row")
            .agg(
                F.count("count").alias("rare_known"),
                F.sum(log10(count + BASE_PRIOR)).alias("rare_base"),
                F.sum(log10(greatest(count - DISCOUNT, lit(DISCOUNT)))).alias(
                    "rare_score"
                ),
                _collect_rare_units(),
            )
        )
        train_tokens = int(self.transitions.sum())
        distinct_tokens = self.distinct_words + (train_tokens > 0)
        log_denominator = math.log10(train_tokens + BASE_PRIOR * (distinct_tokens + 1))
        base_score = (
            col("base") + zeroifnull("rare_base") - col("n_tokens") * log_denominator
        )
        transition_score = sliced_udf(self._move_scorer(), "double", "path", "found")
        joined_df = partial_df.join(rare_scores_df, "row", "left").withColumn(
            "moves", transition_score
        )
        score = col("moves") + col("score") + zeroifnull("rare_score")
        return joined_df.select(
            "doc_id",
            "n_tokens",
            (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
            lit(train_tokens).cast("long").alias("train_tokens"),
            base_score.alias("base_score"),
            score.alias("score"),
            F.pow(10, -score / col("n_tokens")).alias("perplexity"),
        )

    def class_probabilities(self) -> np.ndarray:
        """Return the matrix of P(column class | row class), smoothed towards the class priors."""
        class_totals = self.transitions.sum(axis=0)
        prior_weight = len(self.transitions)
        priors = (class_totals + 1) / (class_totals + 1).sum()
        return (self.transitions + prior_weight * priors) / (
            class_totals[:, None] + prior_weight
        )

    def _move_scorer(self) -> Callable[[pa.Array, pa.Array], pa.Array]:
        """Return a function that sums the class-dependent log-probability terms of each text."""
        classes = self.classes
        class_totals = self.transitions.sum(axis=0)
        divisors = np.where(
            np.arange(len(class_totals)) == BOUNDARY, 1, class_totals + DISCOUNT
        )
        transition_scores = np.log10(self.class_probabilities() / divisors)

        def score_transitions(paths: pa.Array, rare_units: pa.Array) -> pa.Array:
            path, offsets = _resolve_path(paths, rare_units, classes)
            return pa.array(
                arrays.segment_sums(transition_scores[path[:-1], path[1:]], offsets)
            )

        return score_transitions

    def _partial_scorer(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that sums each text's word-count terms, excluding `rare` words."""
        get_lexicon, classes = self.lexicon, self.classes
        end_count = int(self.transitions[:, BOUNDARY].sum())

        def compute_partial_scores(texts: pa.Array) -> pa.Array:
            words = Words(texts, fold_case=True)
            unique_words, inverse = words.distinct()
            units, counts = get_lexicon().look_up(unique_words)

            def sum_lexicon_terms(values: np.ndarray) -> np.ndarray:
                return arrays.segment_sums(
                    (values * (counts > 0))[inverse], words.bounds
                )

            known_counts = sum_lexicon_terms(np.ones_like(counts))
            return arrays.to_struct_array(
                n_tokens=words.counts + 1,
                n_known=known_counts + (end_count > 0),
                base=sum_lexicon_terms(np.log10(counts + BASE_PRIOR))
                + math.log10(end_count + BASE_PRIOR),
                score=sum_lexicon_terms(
                    np.log10(np.maximum(counts - DISCOUNT, DISCOUNT))
                ),
                **_build_unresolved_path(
                    words, unique_words, inverse, classes[units], counts == 0
                ),
            )

        return compute_partial_scores


def train_language_model(
    documents: DataFrame,
    class_count: int = 48,
    sweeps: int = 3,
    min_count: int = 20,
    broadcast_words: int = 1 << 17,
) -> ClassBigramModel:
    """Train on the full `text` of every row, including duplicates.

    Empty input gives a uniform model. Words that occur at least `min_count` times are clustered
    individually, and each unit may be reassigned once in each of the `sweeps` passes. The counts
    and units of the top `broadcast_words` words are broadcast, which saves time without affecting
    scores.
    """
    if class_count < 2:
        raise ValueError("class_count must be at least 2")
    texts = documents.select(encode_utf8("text").alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word binary, count long")
    word_counts = stored(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "vocabulary"
    )
    frequent_words, num_word_units = _assign_unit_ids(
        word_counts.filter(col("count") >= min_count)
    )
    infrequent_words = word_counts.filter(col("count") < min_count)
    vocabulary = frequent_words.unionByName(infrequent_words, allowMissingColumns=True)
    lexicon_df = vocabulary.filter(length("word") <= _COMMON_WORD_BYTES).fillna(
        0, "unit"
    )
    lexicon_df = lexicon_df.orderBy(desc("count"), "word").limit(broadcast_words)
    words, *numeric_columns = (
        column.combine_chunks() for column in lexicon_df.toArrow().columns
    )
    get_lexicon = cache_per_worker(
        documents.sparkSession, Lexicon, words, *(c.to_numpy() for c in numeric_columns)
    )
    vocabulary_size, num_tokens = word_counts.agg(
        F.count("*"), zeroifnull(F.sum("count"))
    ).first()
    num_buckets = bucket_count(documents.sparkSession, num_tokens, _TOKENS_PER_BUCKET)

    def build_unit_paths(texts: pa.Array) -> pa.Array:
        words = Words(texts, fold_case=True)
        unique_words, inverse = words.distinct()
        units, counts = get_lexicon().look_up(unique_words)
        return arrays.to_struct_array(
            **_build_unresolved_path(words, unique_words, inverse, units, counts == 0)
        )

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(slice_text_batches(batches), _SLICES_PER_COUNT):
            sequences = [
                _resolve_path(batch["text"], batch["found"])[0][1:]
                for batch in batch_group
            ]
            yield pack_bigrams(
                np.concatenate([[BOUNDARY], *sequences], dtype=np.int32), num_buckets
            )

    # The most frequent words start in their own classes; all other units start in class 1.
    initial_classes = np.ones(
        1 + _ENDINGS + num_word_units, np.min_scalar_type(-class_count)
    )
    seeds = np.arange(min(class_count - 2, num_word_units))
    initial_classes[BOUNDARY], initial_classes[1 + _ENDINGS + seeds] = (
        BOUNDARY,
        2 + seeds,
    )
    unresolved_df = texts.select(
        sliced_udf(build_unit_paths, _UNRESOLVED_PATH_SCHEMA, "text").alias("open")
    )
    unresolved_df = unresolved_df.select(
        monotonically_increasing_id().alias("row"), "open.*"
    )
    with ExitStack() as stack:
        with stored_briefly(unresolved_df, "zstd") as staged_df:
            rare_words = staged_df.select(
                "row", posexplode("rare").alias("place", "word")
            )
            rare_units = (
                rare_words.join(frequent_words, "word")
                .groupBy("row")
                .agg(_collect_rare_units())
            )
            joined_df = staged_df.join(rare_units, "row", "left").select(
                col("path").alias("text"), "found"
            )
            paths = stack.enter_context(stored_briefly(joined_df, "zstd"))
        bigrams = paths.mapInArrow(count_bigrams, PACKED_SCHEMA)
        classes, transitions = cluster_units(
            bigrams, num_buckets, initial_classes, class_count, sweeps, min_count
        )
    return ClassBigramModel(
        vocabulary, vocabulary_size, get_lexicon, classes, transitions
    )


def _assign_unit_ids(word_counts: DataFrame) -> tuple[DataFrame, int]:
    """Assign consecutive `unit` ids by descending `count`; return the result and its row count."""
    sorted_df = word_counts.orderBy(desc("count"), "word")
    sorted_df = stored(
        sorted_df.withColumn("id", monotonically_increasing_id()), "units"
    )
    partition_id = shiftright("id", _ROW_BITS)
    row_index = col("id") % (1 << _ROW_BITS)
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = arrays.lengths_to_offsets(
        [sizes.get(n, 0) for n in range(max(sizes, default=0) + 1)]
    )
    unit = 1 + _ENDINGS + lit(offsets)[partition_id.cast("int")] + row_index
    return sorted_df.select("word", "count", unit.cast("int").alias("unit")), int(
        offsets[-1]
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        unique_words, inverse = Words(batch["text"], fold_case=True).distinct()
        return pa.table({"word": unique_words, "count": np.bincount(inverse)})

    for partial_counts in batched(
        map(count_batch, slice_text_batches(batches)), _SLICES_PER_COUNT
    ):
        by_word = pa.concat_tables(partial_counts).group_by("word", use_threads=False)
        totals = by_word.aggregate([("count", "sum")])
        yield from totals.rename_columns(["word", "count"]).to_batches(_ROWS_PER_BATCH)


def _build_unresolved_path(
    words: Words,
    unique_words: pa.Array,
    inverse: np.ndarray,
    values: np.ndarray,
    is_rare: np.ndarray,
) -> dict[str, pa.Array]:
    """Build the `_UNRESOLVED_PATH_SCHEMA` columns from the unit or class of each unique word."""
    rare_positions = np.flatnonzero(is_rare[inverse])
    rare_offsets = np.searchsorted(rare_positions, words.bounds)
    return {
        "path": arrays.to_binary_array(
            np.where(is_rare, -values, values)[inverse], words.bounds
        ),
        "rare": arrays.to_list_array(
            unique_words.take(inverse[rare_positions]), rare_offsets
        ),
    }


def _collect_rare_units() -> Column:
    """Collect each rare word's non-null `unit`, bit-packed with its index (`place`) in `rare`."""
    return collect_list(expr("shiftleft(bigint(place), 32) | unit")).alias("found")


def _resolve_path(
    paths: pa.Array, rare_units: pa.Array, classes: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the units of all words, or their `classes`, and the offsets of each text's transitions.

    A boundary token is inserted before, between and after the texts.
    """
    values, offsets = arrays.from_binary_array(
        paths, np.int32 if classes is None else classes.dtype
    )
    entries, entry_offsets = arrays.from_lists(rare_units)
    indices, units = np.divmod(entries.to_numpy(), 1 << 32)
    rare_positions = np.flatnonzero(values < 0)
    path = np.abs(values)
    indices += np.searchsorted(rare_positions, offsets)[
        arrays.parent_indices(entry_offsets)
    ]
    path[rare_positions[indices]] = units if classes is None else classes[units]
    return np.insert(path, offsets, BOUNDARY), offsets + np.arange(len(offsets))
