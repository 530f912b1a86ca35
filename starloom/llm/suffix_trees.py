"""Find repeated word sequences with a distributed suffix tree.

A suffix tree over a whole corpus does not fit on one machine, so it is partitioned by prefix
(Mansour et al., "ERA", 2011). A prefix is extended one word at a time while too many suffixes start
with it. The suffixes under each final prefix are shuffled to one task, which builds their subtree
top-down. An internal node at the target depth is a repeat, and its leaves are the occurrences.
The occurrences in each text are then merged into maximal repeated spans.

Each edge is labelled with a 64-bit hash of `EDGE_WORDS` words. Labels are only compared between
siblings, so the probability of a collision misplacing a suffix is below one in 10**13 at any
corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from starloom.llm import arrays
from starloom.llm.tasks import (
    PACKED_SCHEMA,
    bucket_count,
    apply_per_bucket,
    pack,
    stored_briefly,
    slice_text_batches,
    unpack,
)
from starloom.llm.words import Words, phrase_hashes

EDGE_WORDS = 12
SPANS_SCHEMA = "id_key long, text_key long, spans array<struct<start: int, end: int>>"

# Approximate number of suffixes sampled per group to estimate prefix frequencies.
_SAMPLES_PER_GROUP = 1024
# A prefix is hot, and gets extended, if it would fill more than 1 / _PREFIXES_PER_GROUP of a group.
_PREFIXES_PER_GROUP = 4
# Minimum number of samples required to treat a prefix as hot.
_MIN_SAMPLES = 8
# Maximum number of hot prefixes to collect and broadcast (8 MB).
_LISTED_PREFIXES = 1 << 20
# Number of salt values used to spread copies of a heavily duplicated row across groups.
_SCATTER = 64
_LOCATION_FIELDS = [("id_key", "i8"), ("text_key", "i8"), ("start", "i4")]


@dataclass(frozen=True)
class TreeShape:
    """The depth in words and the suffix sampling interval of a suffix tree.

    With `spacing` above 1 the tree is sparse: it contains at least one of every `spacing`
    consecutive suffixes. Sampling depends only on content, so the same words yield the same
    suffixes wherever they occur.
    """

    depth: int
    spacing: int = 1

    @property
    def edge_offsets(self) -> list[int]:
        """The word offset of each edge in a path. The last edge may overlap the previous one."""
        last_offset = max(self.depth - EDGE_WORDS, 0)
        return [*range(0, last_offset, EDGE_WORDS), last_offset]

    @property
    def suffix_type(self) -> np.dtype:
        """The dtype of a shuffled suffix record. `settled` flags an already confirmed repeat."""
        return np.dtype(
            [
                *_LOCATION_FIELDS,
                ("settled", "?"),
                ("path", "u8", (len(self.edge_offsets),)),
            ]
        )

    def suffixes(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """Return the start index in `words` of each suffix included in the tree."""
        starts = arrays.concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - self.depth + 1, 0)
        )
        if self.spacing == 1 or len(starts) < self.spacing:
            return starts
        ngram_hashes = phrase_hashes(hashes, self.depth)[starts]
        rolling_min = np.pad(
            arrays.rolling_extreme(np.minimum, ngram_hashes, self.spacing),
            self.spacing - 1,
        )
        return starts[
            arrays.rolling_extreme(np.maximum, rolling_min, self.spacing)
            == ngram_hashes
        ]


@dataclass(frozen=True)
class PrefixPlan:
    """A plan for partitioning suffixes into `groups` by prefix.

    A prefix is extended if it is hot (its hash is in `crowded`) or has fewer than `shortest` words.
    The minimum length avoids having to list the short prefixes of a very large corpus.
    """

    groups: int
    shortest: int
    crowded: np.ndarray


def find_repeated_spans(
    passages: DataFrame, shape: TreeShape, group_size: int
) -> DataFrame:
    """Return each text's maximal word `spans` covered by full-depth internal nodes of the tree.

    Each row of `passages` has the source text's `id_key` and `text_key`, the passage bytes in
    `text`, and the passage's word offset in `base`. Spans are word ranges from `start` (inclusive)
    to `end` (exclusive).

    A full tree returns exactly the words in repeats of at least `depth` words. A sparse tree
    returns spans that cover all repeats of at least `depth + spacing - 1` words and may extend past
    the end of the text. A task holds about `group_size` suffixes at a time; this setting does not
    affect the result.
    """
    plan = plan_prefixes(passages, shape, group_size)

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        salt = TaskContext.get().partitionId() % _SCATTER
        for batch in slice_text_batches(batches):
            suffixes, prefixes = suffixes_by_prefix(batch, shape, plan, salt)
            yield pack(suffixes, prefixes % plan.groups)

    def find_repeat_locations(group: pa.Table) -> pa.Table:
        suffixes = unpack(group, shape.suffix_type)
        is_repeat = suffixes["settled"].copy()
        is_repeat[find_deep_leaves(suffixes["path"], np.flatnonzero(~is_repeat))] = True
        locations = _deduplicate_locations(
            suffixes[[name for name, _ in _LOCATION_FIELDS]][is_repeat].astype(
                _LOCATION_FIELDS
            )
        )
        return pa.table(
            pack(locations, (locations["id_key"] ^ locations["text_key"]) % plan.groups)
        )

    def merge_into_spans(group: pa.Table) -> pa.Table:
        return _merge_overlapping_spans(
            _deduplicate_locations(unpack(group, np.dtype(_LOCATION_FIELDS))), shape
        )

    suffixes_df = passages.mapInArrow(partition_suffixes, PACKED_SCHEMA)
    locations_df = apply_per_bucket(
        suffixes_df, plan.groups, find_repeat_locations, PACKED_SCHEMA
    )
    return apply_per_bucket(locations_df, plan.groups, merge_into_spans, SPANS_SCHEMA)


def plan_prefixes(passages: DataFrame, shape: TreeShape, group_size: int) -> PrefixPlan:
    """Find hot prefixes (those shared by too many suffixes) and choose the number of groups.

    Like range partition boundaries, both are estimated from a random sample. They only determine
    where a suffix is processed and never cause one to be skipped.
    """
    sample_interval = max(group_size // _SAMPLES_PER_GROUP, 1)

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for batch in slice_text_batches(batches):
            words = Words(batch["text"])
            hashes = words.hashes()
            starts = shape.suffixes(words, hashes)
            starts = starts[rng.integers(sample_interval, size=len(starts)) == 0]
            prefixes = [np.zeros(len(starts), np.uint64)]
            for length in range(shape.depth):
                prefixes.append(_extend_prefixes(prefixes[-1], hashes[starts + length]))
            prefix_hashes = np.concatenate(prefixes).view(np.int64)
            lengths = np.arange(len(prefixes)).repeat(len(starts))
            yield pa.record_batch({"length": lengths, "prefix": prefix_hashes})

    samples_df = passages.select("text").mapInArrow(
        sample_prefixes, "length long, prefix long"
    )
    counts_df = (
        samples_df.groupBy("length", "prefix")
        .count()
        .filter(col("count") >= _MIN_SAMPLES)
    )
    with stored_briefly(counts_df) as frequent_df:
        # Every sampled suffix has the empty prefix, so the maximum count is the sample size.
        n_samples = frequent_df.agg(F.max("count")).first()[0] or 0
        n_groups = bucket_count(
            passages.sparkSession, n_samples * sample_interval, group_size
        )
        hot_df = frequent_df.filter(
            col("count") > n_samples / (n_groups * _PREFIXES_PER_GROUP)
        )
        sorted_df = hot_df.orderBy(desc("length"), desc("count"))
        hot_prefixes = sorted_df.limit(_LISTED_PREFIXES).toArrow()
    is_truncated = hot_prefixes.num_rows == _LISTED_PREFIXES
    min_length = (
        min(hot_prefixes["length"][-1].as_py() + 1, shape.depth) if is_truncated else 1
    )
    return PrefixPlan(
        n_groups, min_length, np.sort(hot_prefixes["prefix"].to_numpy().view(np.uint64))
    )


def find_deep_leaves(paths: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    """Return the `leaves` (indices into `paths`) that descend from a full-depth internal node.

    The subtree is built level by level. Each node sorts its leaves by their next edge to form its
    children. A child with a single leaf is not expanded further.
    """
    nodes = np.zeros(len(leaves), np.int64)
    for edges in paths.T:
        labels = edges[leaves]
        order = np.lexsort((labels, nodes))
        children = np.cumsum(arrays.run_start_mask(nodes[order], labels[order]))
        is_internal = np.bincount(children)[children] > 1
        leaves = leaves[order][is_internal]
        nodes = children[is_internal]
    return leaves


def _extend_prefixes(prefixes: np.ndarray, next_words: np.ndarray) -> np.ndarray:
    return arrays.mix64(prefixes + next_words)


def suffixes_by_prefix(
    batch: pa.RecordBatch, shape: TreeShape, plan: PrefixPlan, salt: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes in a batch of passages, each keyed by its shortest non-hot prefix."""
    words = Words(batch["text"])
    hashes = words.hashes()
    starts = shape.suffixes(words, hashes)
    prefixes = np.zeros(len(starts), np.uint64)
    active = np.arange(len(starts))
    for length in range(shape.depth):
        prefixes[active] = _extend_prefixes(
            prefixes[active], hashes[starts[active] + length]
        )
        if length + 1 >= plan.shortest:
            active = active[arrays.locate(prefixes[active], plan.crowded) >= 0]

    text_indices = arrays.parent_indices(words.bounds)[starts]
    edges = phrase_hashes(hashes, min(EDGE_WORDS, shape.depth))
    suffixes = np.zeros(len(starts), shape.suffix_type)
    for key in ("id_key", "text_key"):
        suffixes[key] = batch[key].to_numpy()[text_indices]
    suffixes["start"] = (
        starts + (batch["base"].to_numpy() - words.bounds[:-1])[text_indices]
    )
    suffixes["path"] = edges[starts[:, None] + shape.edge_offsets]
    if not len(active):
        return suffixes, prefixes

    # A prefix that is still hot at full depth is a confirmed repeat. Its suffixes need not be
    # co-located, so partition them by salted text key to avoid skew, however many there are.
    confirmed = _deduplicate_locations(suffixes[active])
    confirmed["settled"], confirmed["path"] = True, 0
    salted_keys = (confirmed["id_key"] ^ confirmed["text_key"]).view(
        np.uint64
    ) + np.uint64(salt)
    return (
        np.concatenate([np.delete(suffixes, active), confirmed]),
        np.concatenate([np.delete(prefixes, active), salted_keys]),
    )


def _deduplicate_locations(locations: np.ndarray) -> np.ndarray:
    """Sort locations by text and position, dropping the duplicates produced by duplicate rows."""
    locations = locations[
        np.lexsort((locations["start"], locations["text_key"], locations["id_key"]))
    ]
    return locations[
        arrays.run_start_mask(
            locations["id_key"], locations["text_key"], locations["start"]
        )
    ]


def _merge_overlapping_spans(locations: np.ndarray, shape: TreeShape) -> pa.Table:
    """Expand sorted `locations` into spans and merge those that overlap within each text."""
    starts = np.maximum(locations["start"] - (shape.spacing - 1), 0)
    ends = locations["start"] + (shape.depth + shape.spacing - 1)
    is_new_text = arrays.run_start_mask(locations["id_key"], locations["text_key"])
    is_new_span = is_new_text | (starts > np.roll(ends, 1))
    spans = arrays.to_struct_array(
        start=starts[is_new_span], end=ends[np.roll(is_new_span, -1)]
    )
    span_offsets = np.append(np.flatnonzero(is_new_text[is_new_span]), len(spans))
    keys = {key: locations[key][is_new_text] for key in ("id_key", "text_key")}
    return pa.table({**keys, "spans": arrays.to_list_array(spans, span_offsets)})
