"""Near-duplicate document detection using SimHash fingerprints and multi-index hashing.

If two fingerprints are within a small Hamming distance, at least one of their segments is within an
even smaller one (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
Each segment is indexed in its own table, each value probes the small Hamming ball around it, and
the candidates are verified on all 64 bits. There are no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    posexplode,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from starloom.llm import arrays
from starloom.llm.tasks import with_join_keys, sliced_udf, stored, encode_utf8
from starloom.llm.words import Words
from starloom.operators.components import contract_to_stars, connected_components
from starloom.operators.partitioning import prepare_for_skew_join

FINGERPRINT_BITS = 64
HASH_SEED = 42

_JOIN_KEYS = ["id_key", "text_key"]
_PAIRS_PER_BATCH = 1 << 20
# Approximate cost of shuffling one probe, relative to rejecting one false positive.
_PROBE_COST = 16


@dataclass(frozen=True)
class Segment:
    """`width` bits of a fingerprint starting at bit `shift`, searched within Hamming `radius`."""

    shift: int
    width: int
    radius: int

    def value(self, fingerprint: str) -> Column:
        return shiftrightunsigned(fingerprint, self.shift).bitwiseAND(
            (1 << self.width) - 1
        )

    def ball(self) -> list[int]:
        """Return every XOR mask that flips at most `radius` bits of a segment value."""
        bits = [1 << bit for bit in range(self.width)]
        return [
            sum(flips)
            for n in range(self.radius + 1)
            for flips in combinations(bits, n)
        ]

    def cost(self, num_fingerprints: int) -> float:
        """Estimate the cost of one lookup in this segment's table, in units of false positives."""
        num_probes = sum(
            math.comb(self.width, flips) for flips in range(self.radius + 1)
        )
        return num_probes * (_PROBE_COST + num_fingerprints / 2**self.width)


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text, as a long.

    A-Z are lower-cased, and each shingle of `shingle_words` consecutive words, joined by spaces, is
    hashed with XXH64. A bit is set if it is set in more than half of the hashes. A shorter text is
    a single shingle. Null text and text without words have the fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        shingles, offsets = Words(texts, fold_case=True).shingles(shingle_words)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        counts = np.diff(offsets)
        result = np.zeros(len(texts), np.uint64)
        for bit in np.uint64(1) << np.arange(FINGERPRINT_BITS, dtype=np.uint64):
            result[2 * arrays.segment_sums(hashes & bit != 0, offsets) > counts] |= bit
        return pa.array(result.view(np.int64))

    return sliced_udf(fingerprint_batch, "long", encode_utf8(text))


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `documents`.

    Fingerprints are connected if they differ in at most `max_distance` bits, and `component_id` is
    the minimum `doc_id` in the connected component. Empty and null texts are matched like any
    other. Duplicate rows are preserved. Sharing an id does not connect documents, and a component
    whose ids are all null has a null `component_id`.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    groups = _group_fingerprints(fingerprints, max_distance)
    component_ids = prepare_for_skew_join(
        groups.groupBy("root").agg(F.min("first.doc_id").alias("component_id"))
    )
    components = groups.select("fingerprint", "root").join(component_ids, "root")
    return fingerprints.join(components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the minimum `doc_id`, unchanged, from each `near_duplicate_groups` group.

    Null ids sort last, ties are broken by a hash of the text, and rows with the same id and text
    are deduplicated.
    """
    groups = _group_fingerprints(
        _compute_fingerprints(documents, shingle_words), max_distance
    )
    representatives = (
        groups.groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    )
    deduplicated = with_join_keys(documents).dropDuplicates(_JOIN_KEYS)
    return deduplicated.join(representatives, _JOIN_KEYS, "left_semi").select("row.*")


def hamming_components(
    fingerprints: DataFrame,
    max_distance: int,
    num_segments: int | None = None,
    block_size: int = 256,
) -> DataFrame:
    """Return each connected component's minimum fingerprint as the `root` of every other `node`.

    `fingerprints` must have distinct values in its `fingerprint` column. `num_segments` and
    `block_size` affect only performance. Fewer segments mean more probes but fewer false positives;
    the default is the count with the lowest estimated cost. Fingerprints that share a segment value
    are split into blocks of about `block_size`, so a hot key is verified by many tasks, each of
    which reduces the edges it finds to a spanning forest.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS // 2:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS // 2 - 1}")
    num_fingerprints = fingerprints.count()
    segment_counts = (
        [num_segments] if num_segments else range(2, max(max_distance, 2) + 1)
    )
    layout = min(
        (split_bits(count, max_distance) for count in segment_counts),
        key=lambda segments: sum(
            segment.cost(num_fingerprints) for segment in segments
        ),
    )
    candidates = _find_candidate_blocks(
        _build_segment_index(fingerprints, layout, block_size), layout, max_distance
    )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _verify_candidates(
                batch["probing"], batch["found"], max_distance
            )

    edges = candidates.hint("rebalance").mapInArrow(
        verify_partition, "node long, root long"
    )
    # Overlapping blocks produce duplicate edges.
    return connected_components(edges.distinct())


def split_bits(num_segments: int, max_distance: int) -> list[Segment]:
    """Build segments so that any pair within `max_distance` is within some segment's radius.

    A pair that exceeds every radius differs in at least sum(radius + 1) bits, and the radii are
    chosen to make that sum `max_distance + 1`.
    """
    widths = [(FINGERPRINT_BITS + i) // num_segments for i in range(num_segments)]
    thresholds = [(max_distance + 1 + i) // num_segments for i in range(num_segments)]
    return [
        Segment(sum(widths[:i]), widths[i], threshold - 1)
        for i, threshold in enumerate(thresholds)
        if threshold
    ]


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash("row.text", shingle_words).alias("fingerprint")
    return stored(
        with_join_keys(documents).select("row.doc_id", *_JOIN_KEYS, fingerprint),
        "simhashes",
    )


def _group_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct `fingerprint` with its `first` document and its component's `root`."""
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", *_JOIN_KEYS)
    distinct = stored(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct",
    )
    roots = hamming_components(distinct.select("fingerprint"), max_distance)
    return distinct.join(roots, col("fingerprint") == col("node"), "left").select(
        "fingerprint", "first", coalesce("root", "fingerprint").alias("root")
    )


def _build_segment_index(
    fingerprints: DataFrame, layout: list[Segment], block_size: int
) -> DataFrame:
    """Build segment tables: blocks of `members` with their bitwise AND (`every`) and OR (`some`)."""
    values = array(*(segment.value("fingerprint") for segment in layout))
    entries = fingerprints.select(
        posexplode(values).alias("segment", "value"), "fingerprint"
    )
    hot_keys = (
        entries.groupBy("segment", "value").count().filter(col("count") > block_size)
    )
    num_blocks = coalesce(ceil(col("count") / block_size), lit(1))
    index = (
        entries.join(prepare_for_skew_join(hot_keys), ["segment", "value"], "left")
        .groupBy(
            "segment", "value", pmod(xxhash64("fingerprint"), num_blocks).alias("block")
        )
        .agg(
            collect_list("fingerprint").alias("members"),
            bit_and("fingerprint").alias("every"),
            bit_or("fingerprint").alias("some"),
        )
    )
    return stored(index, "segment-tables")


def _find_candidate_blocks(
    index: DataFrame, layout: list[Segment], max_distance: int
) -> DataFrame:
    """Pair the members of each `probing` block with those of each block `found` in its Hamming ball.

    Each pair of blocks is emitted once. Bits that are constant within each block but differ between
    the two let the join prune most false positives, and all of them for single-member blocks.
    """
    masks_sql = ", ".join(
        f"array({'L, '.join(map(str, segment.ball()))}L)" for segment in layout
    )
    probes = (
        index.withColumn("flips", explode(expr(f"array({masks_sql})[segment]")))
        .withColumn("wanted", col("value").bitwiseXOR(col("flips")))
        .filter("wanted <= value")
    )
    join_condition = expr(
        "p.segment = t.segment AND p.wanted = t.value AND (p.flips != 0 OR p.block <= t.block)"
        f" AND bit_count(p.every & ~t.some | t.every & ~p.some) <= {max_distance}"
        " AND (p.some | t.some) != (p.every & t.every)"
    )
    candidates = probes.alias("p").join(index.alias("t"), join_condition)
    return candidates.selectExpr("p.members AS probing", "t.members AS found")


def _verify_candidates(
    left_blocks: pa.ListArray, right_blocks: pa.ListArray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forests of the candidate pairs within `max_distance` on all 64 bits."""
    (left, left_offsets), (right, right_offsets) = map(
        arrays.from_lists, (left_blocks, right_blocks)
    )
    left, right = left.to_numpy(), right.to_numpy()
    rows = arrays.parent_indices(left_offsets)
    starts = right_offsets[rows]
    sizes = np.diff(right_offsets)[rows]
    for batch in arrays.slices_by_size(sizes, _PAIRS_PER_BATCH):
        a = left[batch].repeat(sizes[batch])
        b = right[arrays.concat_ranges(starts[batch], sizes[batch])]
        matches = np.flatnonzero(
            np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
        )
        yield contract_to_stars(a[matches], b[matches])
