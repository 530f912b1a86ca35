"""Brown word classes by distributed exchange clustering (Uszkoreit and Brants, 2008).

The items being clustered are called units and have integer IDs. Unit 0 marks text boundaries and is
the only member of class 0. Every other unit is reassigned to the class that maximises the corpus
likelihood under the class bigram model. Contexts stay in a table; the driver and the tasks hold
only the class assignments, at one byte per unit for up to 128 classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from starloom.llm import arrays
from starloom.llm.tasks import PACKED_SCHEMA, apply_per_bucket, pack, stored_briefly

BOUNDARY = 0

_BIGRAM_DTYPE = np.dtype([("units", "u8"), ("count", "i8")])
# Co-occurrence count of a unit and a neighbour. `side` is 2 * neighbour ID, plus 1 if it precedes.
CONTEXT_DTYPE = np.dtype([("side", "u4"), ("count", "i8")])
# Number of units scored per batch, sized so that the arrays fit in the CPU cache.
_UNITS_PER_BATCH = 32


def pack_bigrams(unit_ids: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Count the bigrams in a unit sequence, bucketed by whole-bigram hash to avoid hot keys."""
    keys, counts = np.unique(
        unit_ids[:-1].astype(np.int64) << 32 | unit_ids[1:], return_counts=True
    )
    records = np.empty(len(keys), _BIGRAM_DTYPE)
    records["units"], records["count"] = keys, counts
    return _compress(records, arrays.mix64(records["units"]) % num_buckets)


def pack_bigram_totals(bucket: pa.Table, num_groups: int) -> pa.Table:
    """Sum one bucket of `pack_bigrams` output and route each total to both its units' groups."""
    partial_counts = _decompress(bucket)
    keys, inverse = np.unique(partial_counts["units"], return_inverse=True)
    totals = np.empty(len(keys), _BIGRAM_DTYPE)
    totals["units"], totals["count"] = keys, np.bincount(
        inverse, partial_counts["count"]
    )
    first_group = (keys >> 32) % num_groups
    second_group = (keys & 0xFFFFFFFF) % num_groups
    groups_differ = first_group != second_group
    batches = [
        _compress(totals, first_group),
        _compress(totals[groups_differ], second_group[groups_differ]),
    ]
    return pa.Table.from_batches(batches)


def pack_contexts(group: pa.Table, num_groups: int = 1) -> pa.Table:
    """Build one row of `CONTEXT_DTYPE` records per unit in a `pack_bigram_totals` group."""
    totals = _decompress(group)
    group_id = group["bucket"][0].as_py()
    first = (totals["units"] >> 32).astype(np.uint32)
    second = totals["units"].astype(np.uint32)
    first_in_group = first % num_groups == group_id
    second_in_group = second % num_groups == group_id
    units = np.append(first[first_in_group], second[second_in_group])
    records = np.empty(len(units), CONTEXT_DTYPE)
    records["side"] = np.append(
        2 * second[first_in_group], 2 * first[second_in_group] + 1
    )
    records["count"] = np.append(
        totals["count"][first_in_group], totals["count"][second_in_group]
    )
    return pa.table(pack(records, units))


def cluster_units(
    bigrams: DataFrame,
    num_buckets: int,
    initial_classes: np.ndarray,
    num_classes: int,
    max_sweeps: int,
    min_count: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster units and return their class assignments and the class transition counts.

    `bigrams` holds rows from `pack_bigrams`. Units seen fewer than `min_count` times keep their
    initial class. Reassignments are computed independently of each other, so only a random half of
    the units is updated at a time, and the highest-likelihood assignment seen is returned.
    """
    # Each total goes to two groups, so twice as many groups keeps each as small as a bucket.
    num_groups = 2 * num_buckets
    totals = apply_per_bucket(
        bigrams,
        num_buckets,
        lambda rows: pack_bigram_totals(rows, num_groups),
        PACKED_SCHEMA,
    )
    unit_contexts = apply_per_bucket(
        totals, num_groups, lambda rows: pack_contexts(rows, num_groups), PACKED_SCHEMA
    )
    rng = np.random.default_rng(0)
    with stored_briefly(unit_contexts, "zstd") as contexts:
        states = [
            (
                initial_classes,
                _count_transitions(contexts, initial_classes, num_classes),
            )
        ]
        for _ in range(max_sweeps):
            split_mask = rng.random(len(initial_classes)) < 0.5
            for update_mask in (split_mask, ~split_mask):
                classes = _run_exchange_sweep(
                    contexts, *states[-1], update_mask, min_count
                )
                states.append(
                    (classes, _count_transitions(contexts, classes, num_classes))
                )
            if np.array_equal(states[-1][0], states[-3][0]):
                break
    return max(states, key=lambda state: log_likelihood(state[1]))


def log_likelihood(transitions: np.ndarray) -> float:
    """Compute the class-dependent part of the corpus log-likelihood."""
    return _x_log_x(transitions).sum() - 2 * _x_log_x(transitions.sum(axis=1)).sum()


def find_best_classes(
    rows: pa.RecordBatch, classes: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the most likely class for each `pack_contexts` row, holding other units fixed."""
    units, context, offsets = _unpack_contexts(rows)
    row_indices = arrays.parent_indices(offsets)
    num_classes = len(transitions)
    neighbours = context["side"] >> 1
    precedes = context["side"] & 1
    non_self_counts = context["count"] * (neighbours != units[row_indices])
    flat_indices = (2 * row_indices + precedes) * num_classes + classes[neighbours]
    side_counts = np.bincount(
        flat_indices, non_self_counts, 2 * len(units) * num_classes
    )
    next_counts, prev_counts = side_counts.reshape(-1, 2, num_classes).swapaxes(0, 1)
    unit_counts = arrays.segment_sums(context["count"], offsets)[:, None] / 2
    intra_class_counts = (
        next_counts + prev_counts + unit_counts - next_counts.sum(axis=1, keepdims=True)
    )

    current_classes = classes[units]
    matrix = transitions.astype(float)
    is_current = current_classes[:, None] == np.arange(num_classes)
    gains = _cross_class_gains(
        matrix.T, current_classes, next_counts, prev_counts
    ) + _cross_class_gains(matrix, current_classes, prev_counts, next_counts)
    gains += _gain(
        matrix.diagonal() - is_current * intra_class_counts, intra_class_counts
    )
    gains -= 2 * _gain(matrix.sum(axis=1) - is_current * unit_counts, unit_counts)
    gains[:, BOUNDARY] = -np.inf
    return gains.argmax(axis=1)


def _compress(bigrams: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Apply `pack`, then compress each row, byte-shuffling its records for a better ratio."""
    packed = pack(bigrams, bucket_ids)
    compress = zstandard.ZstdCompressor(level=1).compress
    records = (np.frombuffer(row.as_buffer(), np.uint8) for row in packed["records"])
    frames = [
        compress(data.reshape(-1, _BIGRAM_DTYPE.itemsize).T.ravel()) for data in records
    ]
    return packed.set_column(1, "records", pa.array(frames, pa.binary()))


def _decompress(rows: pa.Table) -> np.ndarray:
    frames = map(
        zstandard.ZstdDecompressor().decompress, arrays.to_list(rows["records"])
    )
    planes = [
        np.frombuffer(frame, np.uint8).reshape(_BIGRAM_DTYPE.itemsize, -1)
        for frame in frames
    ]
    return np.hstack(planes).T.ravel().view(_BIGRAM_DTYPE)


def _cross_class_gains(
    transitions: np.ndarray,
    current_classes: np.ndarray,
    side_counts: np.ndarray,
    opposite_counts: np.ndarray,
) -> np.ndarray:
    """Compute the gain per unit and candidate class from cross-class neighbours on one side.

    `transitions` has one row per neighbour class. Every unit has at least one neighbour on each
    side, which may be the boundary.
    """
    units, neighbour_classes = np.nonzero(side_counts)
    deltas = side_counts[units, neighbour_classes]
    base_counts = transitions[neighbour_classes]
    pair_indices = np.arange(len(units))
    base_counts[pair_indices, current_classes[units]] -= deltas
    is_same_class = neighbour_classes == current_classes[units]
    base_counts[is_same_class] -= opposite_counts[units[is_same_class]]
    gains = _gain(base_counts, deltas[:, None])
    gains[pair_indices, neighbour_classes] = 0
    return np.add.reduceat(gains, np.flatnonzero(arrays.run_start_mask(units)))


def _unpack_contexts(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return rows["bucket"].to_numpy(), *arrays.from_binary_array(
        rows["records"], CONTEXT_DTYPE
    )


def _count_transitions(
    contexts: DataFrame, classes: np.ndarray, num_classes: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_classes**2)
        for units, context, offsets in map(_unpack_contexts, batches):
            flat_indices = (classes[units].astype(np.int64) * num_classes).repeat(
                np.diff(offsets)
            )
            flat_indices += classes.take(context["side"] >> 1)
            counts += np.bincount(
                flat_indices, context["count"] * (~context["side"] & 1), len(counts)
            )
        int_counts = counts.astype(np.int64)
        yield pa.record_batch(
            {"cell": np.flatnonzero(int_counts), "n": int_counts[int_counts > 0]}
        )

    totals = (
        contexts.mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    transitions = np.zeros(num_classes**2, np.int64)
    transitions[totals[0].to_numpy()] = totals[1].to_numpy()
    return transitions.reshape(num_classes, num_classes)


def _run_exchange_sweep(
    contexts: DataFrame,
    classes: np.ndarray,
    transitions: np.ndarray,
    update_mask: np.ndarray,
    min_count: int,
) -> np.ndarray:
    def find_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, context, offsets = _unpack_contexts(batch)
            is_frequent = (
                arrays.segment_sums(context["count"], offsets) >= 2 * min_count
            )
            eligible = np.flatnonzero(
                (units != BOUNDARY) & update_mask[units] & is_frequent
            )
            targets = classes[units].astype(np.int32)
            for start in range(0, len(eligible), _UNITS_PER_BATCH):
                indices = eligible[start : start + _UNITS_PER_BATCH]
                targets[indices] = find_best_classes(
                    batch.take(indices), classes, transitions
                )
            moved = targets != classes[units]
            yield pa.record_batch(
                {"unit": units[moved].astype(np.int32), "target": targets[moved]}
            )

    moves = contexts.mapInArrow(find_moves, "unit int, target int").toArrow()
    updated_classes = classes.copy()
    updated_classes[moves["unit"].to_numpy()] = moves["target"].to_numpy()
    return updated_classes


def _gain(counts: np.ndarray, deltas: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + deltas) - _x_log_x(counts)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
