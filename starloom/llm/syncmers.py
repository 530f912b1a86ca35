"""Document fingerprinting with closed syncmers (Edgar, 2021).

A k-mer is a sequence of k bytes. It is a closed syncmer if its first or last s-mer has the lowest
hash of all its s-mers. Selection depends only on the k-mer, so a passage yields the same anchors
regardless of its position or of surrounding edits. About 2 / (k - s + 1) of all k-mers are
selected, including at least one of every k - s consecutive k-mers.

If a text is too short to guarantee an anchor in each half, syncmers with progressively smaller k
are added until the guarantee holds. Two texts therefore share an anchor whenever they share a
passage at least half the length of the longer text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from starloom.llm import arrays
from starloom.llm.tasks import sliced_udf, encode_utf8

ANCHOR_DTYPE = np.dtype([("position", "<u4"), ("hash", "<u4")])

_MATCH_SCHEMA = "likeness double, spans array<struct<start: long, other_start: long, anchors: long>>"
_WORD_BYTES = 8
# The (k, s) sizes of the additional anchor levels used for short texts.
_FINER_SIZES = ((11, 3), (4, 2), (2, 1), (1, 1))
# Texts are shorter than 2**31 bytes, so the top bit of `position` is free to flag a finer level.
# When it is set, the level is stored above the low `_POSITION_BITS` bits.
_FINER, _POSITION_BITS = 1 << 31, 28


@dataclass(frozen=True)
class Syncmers:
    """Builds and compares fingerprints of `kmer`-byte anchors selected by `smer`-byte s-mers."""

    kmer: int = 32
    smer: int = 7

    def __post_init__(self) -> None:
        if not 0 < self.smer <= _WORD_BYTES < self.kmer:
            raise ValueError(
                f"smer must be from 1 to {_WORD_BYTES}, and kmer above that"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return all anchors of a UTF-8 text in position order, as packed `ANCHOR_DTYPE` records.

        Anchors for smaller k follow level by level, with the level encoded in the high bits of
        `position`. Null is treated as empty text, which gets a single sentinel anchor.
        """
        return sliced_udf(self._anchors, "binary", encode_utf8(text))

    def match(self, fingerprint: Column | str, other: Column | str) -> Column:
        """Return the overlap of two fingerprints as a struct. A null fingerprint matches nothing.

        The n-th occurrence of a hash in one text is matched to its n-th occurrence in the other.
        `likeness` is the fraction of all anchors that are matched, from 0 to 1. `spans` lists the
        shared passages: runs of `anchors` with the same spacing in both texts, beginning at byte
        `start` in the first and `other_start` in the second. Levels present only in the shorter
        text are ignored.
        """
        columns = (coalesce(column, lit(b"")) for column in (fingerprint, other))
        return sliced_udf(_match_fingerprints, _MATCH_SCHEMA, *columns)

    def _anchors(self, texts: pa.Array) -> pa.Array:
        lengths = np.diff(arrays.from_binary_array(texts)[1])
        empty_indices = np.flatnonzero(lengths == 0)
        sentinels = np.array([(0, xxhash.xxh32_intdigest(b""))], ANCHOR_DTYPE).repeat(
            len(empty_indices)
        )
        levels = [
            _closed_syncmers(texts, self.kmer, self.smer),
            (sentinels, empty_indices),
        ]

        guaranteed_length = _guaranteed_match_length(self.kmer, self.smer)
        finer_sizes = [
            sizes
            for sizes in _FINER_SIZES
            if _guaranteed_match_length(*sizes) < guaranteed_length
        ]
        for level, sizes in enumerate(finer_sizes, 1):
            short_indices = np.flatnonzero(lengths < 2 * guaranteed_length)
            anchors, text_indices = _closed_syncmers(
                texts.take(short_indices), *sizes, seed=level << 56
            )
            anchors["position"] += _FINER + (level << _POSITION_BITS)
            levels.append((anchors, short_indices[text_indices]))
            guaranteed_length = _guaranteed_match_length(*sizes)

        anchors, text_indices = map(np.concatenate, zip(*levels))
        offsets = arrays.lengths_to_offsets(
            np.bincount(text_indices, minlength=len(texts))
        )
        return arrays.to_binary_array(
            anchors[np.argsort(text_indices, kind="stable")], offsets
        )


def _guaranteed_match_length(kmer: int, smer: int) -> int:
    """Return the minimum passage length guaranteed to contain a syncmer."""
    return max(2 * kmer - smer - 1, kmer)


def _closed_syncmers(
    texts: pa.Array, kmer: int, smer: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchors for one (k, s) size in position order, and the text index of each."""
    data, text_offsets = arrays.from_binary_array(texts)
    padded = np.pad(data, (0, kmer + _WORD_BYTES))
    # View the eight bytes starting at each position as a uint64.
    words = np.ndarray(len(data) + kmer, "<u8", padded, strides=1)
    smer_hashes = words << np.uint64(8 * (_WORD_BYTES - smer))
    smer_hashes *= arrays.GOLDEN_RATIO_64

    last_offset = kmer - smer
    rolling_min = arrays.rolling_extreme(np.minimum, smer_hashes, last_offset + 1)
    is_closed = (smer_hashes[: len(rolling_min)] == rolling_min) | (
        smer_hashes[last_offset:] == rolling_min
    )
    starts = np.flatnonzero(is_closed[: len(data)])
    text_indices = arrays.parent_indices(np.searchsorted(starts, text_offsets))
    in_bounds = starts + kmer <= text_offsets[text_indices + 1]
    starts = starts[in_bounds]
    text_indices = text_indices[in_bounds]

    hashes = np.full(len(starts), seed, np.uint64)
    width = min(kmer, _WORD_BYTES)
    for offset in (*range(0, kmer - width, width), kmer - width):
        hashes = arrays.mix64(
            hashes + (words[starts + offset] & np.uint64(256**width - 1))
        )
    anchors = np.empty(len(starts), ANCHOR_DTYPE)
    anchors["position"], anchors["hash"] = starts - text_offsets[text_indices], hashes
    return anchors, text_indices


def levels_and_starts(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode each anchor's level (0 for the largest k) and starting byte offset."""
    positions = anchors["position"]
    levels = (np.maximum(positions, _FINER) - _FINER) >> _POSITION_BITS
    return levels, np.where(levels > 0, positions % (1 << _POSITION_BITS), positions)


def _filter_to_shared_levels(
    *fingerprints: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each column's anchors and offsets, up to each row's finest level in all columns."""
    decoded = [
        arrays.from_binary_array(column, ANCHOR_DTYPE) for column in fingerprints
    ]
    levels = [levels_and_starts(anchors)[0] for anchors, _ in decoded]
    max_levels = [
        np.where(np.diff(offsets) > 0, np.append(0, level)[offsets[1:]], 0)
        for level, (_, offsets) in zip(levels, decoded)
    ]
    for level, (anchors, offsets) in zip(levels, decoded):
        is_shared = level <= np.minimum.reduce(max_levels).repeat(np.diff(offsets))
        yield anchors[is_shared], arrays.lengths_to_offsets(is_shared)[offsets]


def _match_fingerprints(fingerprints: pa.Array, others: pa.Array) -> pa.Array:
    (anchors, offsets), (other_anchors, other_offsets) = _filter_to_shared_levels(
        fingerprints, others
    )
    row_indices = arrays.parent_indices(offsets)
    other_keys = arrays.parent_indices(other_offsets) << 32 | other_anchors["hash"]
    other_indices = _match_occurrences(row_indices << 32 | anchors["hash"], other_keys)

    matched = np.flatnonzero(other_indices >= 0)
    starts = levels_and_starts(anchors[matched])[1].astype(np.int64)
    other_starts = levels_and_starts(other_anchors[other_indices[matched]])[1].astype(
        np.int64
    )
    n_skipped = matched - np.arange(len(matched))
    run_starts = np.flatnonzero(
        arrays.run_start_mask(row_indices[matched], n_skipped, other_starts - starts)
    )
    run_lengths = np.diff(run_starts, append=len(matched))
    spans = arrays.to_struct_array(
        start=starts[run_starts],
        other_start=other_starts[run_starts],
        anchors=run_lengths,
    )

    span_offsets = np.searchsorted(matched[run_starts], offsets)
    n_anchors = np.maximum(np.diff(offsets) + np.diff(other_offsets), 1)
    return arrays.to_struct_array(
        likeness=2 * arrays.segment_sums(run_lengths, span_offsets) / n_anchors,
        spans=arrays.to_list_array(spans, span_offsets),
    )


def _match_occurrences(keys: np.ndarray, other_keys: np.ndarray) -> np.ndarray:
    """Map each key's n-th occurrence to the index of its n-th occurrence in `other_keys`, or -1."""
    order = np.argsort(keys, kind="stable")
    other_order = np.argsort(other_keys, kind="stable")
    keys = keys[order]
    other_keys = other_keys[other_order]
    indices = np.arange(len(keys))
    occurrence_ranks = indices - np.maximum.accumulate(
        indices * arrays.run_start_mask(keys)
    )
    candidates = np.minimum(
        np.searchsorted(other_keys, keys) + occurrence_ranks, len(other_keys)
    )
    is_match = np.append(other_keys, -1)[candidates] == keys
    other_indices = np.full(len(keys), -1)
    other_indices[order[is_match]] = other_order[candidates[is_match]]
    return other_indices
