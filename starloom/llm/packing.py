"""Packing tokenised documents into training sequences of a fixed capacity."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    bit_count,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    rpad,
    when,
    xxhash64,
)

from starloom.llm import arrays
from starloom.llm.differencing import pack_bins
from starloom.llm.encoding import ID_TYPE, Encoder
from starloom.llm.tasks import cache_per_worker, sliced_udf, encode_utf8

# A slice of a chunk: (chunk index, token offset within the chunk, length).
Piece = tuple[int, int, int]


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = 2048,
    least_gap: int = 64,
    pool_size: int = 1024,
) -> DataFrame:
    """Tokenise each `text`, append `eos_id`, and pack into sequences of at most `capacity` tokens.

    Returns one row per piece: its document's `doc_id` and token count `doc_tokens`, its `start` in
    the document, its `length`, its `ids` as little-endian 32-bit integers, and its `offset` in the
    sequence `sequence_id`. Sequences have no gaps, and their ids are unique but not consecutive.

    Documents are split into chunks of `capacity`, which are shuffled and then bin-packed by
    multiway differencing in pools of about `pool_size`. That leaves a few percent of padding, so
    the shortest sequences in a pool are split to fill gaps of at least `least_gap` tokens in the
    others. Set `least_gap` to `capacity` to avoid splitting documents that fit in one sequence.

    A null or empty text yields only `eos_id`. Rows with null or duplicate ids are packed too.
    """
    tokenizer_definition = Path(tokenizer_file).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(
        documents.sparkSession, Encoder, tokenizer_definition
    )

    def encode_and_chunk(texts: pa.Array) -> pa.Array:
        ids, offsets = get_encoder().encode(texts)
        ids_with_eos = np.insert(ids, offsets[1:], eos_id)
        return _split_into_chunks(
            ids_with_eos, offsets + np.arange(len(offsets)), capacity
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 32
        for pool in _rebatch_into_pools(batches, pool_size):
            sizes = np.diff(arrays.from_binary_array(pool["ids"], ID_TYPE)[1])
            sequences = plan_sequences(sizes.tolist(), capacity, least_gap)
            yield _build_piece_batch(pool, sequences, next_id)
            next_id += len(sequences)

    chunked = sliced_udf(
        encode_and_chunk, "doc_tokens long, chunks array<binary>", encode_utf8("text")
    )
    chunks = (
        documents.select("doc_id", chunked.alias("cut"))
        .select(
            "doc_id", "cut.doc_tokens", posexplode("cut.chunks").alias("place", "ids")
        )
        .selectExpr("doc_id", "doc_tokens", f"place * {capacity}L AS start", "ids")
        .withColumn("lot", xxhash64("doc_id", "start", "ids"))
    )
    # Rebalancing splits partitions skewed by heavily duplicated rows, and sorting ensures that a
    # retried task builds the same pools.
    shuffled = chunks.hint("rebalance", "lot").sortWithinPartitions("lot").drop("lot")
    schema = f"{shuffled.schema.toDDL()}, length long, sequence_id long, offset long"
    return shuffled.mapInArrow(pack_partition, schema)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Aggregate pieces into one row per `sequence_id` with `length`, `boundaries` and padded `ids`.

    `boundaries` holds the piece offsets. A sequence is padded to `capacity` unless its length is a
    power of two, in which case it can be batched as is.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        array_sort(collect_list("offset")).alias("boundaries"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    padded = rpad("ids", capacity * ID_TYPE.itemsize, padding)
    is_power_of_two = bit_count("length") == 1
    return sequences.withColumn(
        "ids", when(is_power_of_two, col("ids")).otherwise(padded)
    )


def plan_sequences(
    sizes: list[int], capacity: int, least_gap: int
) -> list[list[Piece]]:
    """Assign chunks of the given sizes to sequences and return each sequence's pieces."""
    bins = pack_bins(sizes, capacity)
    sequences = [[(chunk, 0, sizes[chunk]) for chunk in chunks] for _, chunks in bins]
    loads = np.array([load for load, _ in bins])
    gaps = np.where(capacity - loads >= least_gap, capacity - loads, 0)
    num_redistributed = np.count_nonzero(np.cumsum(loads + gaps) <= gaps.sum())

    unassigned = [
        piece for sequence in sequences[:num_redistributed] for piece in sequence
    ]
    for sequence, gap in zip(
        sequences[num_redistributed:], gaps[num_redistributed:].tolist()
    ):
        while gap and unassigned:
            chunk, offset, length = unassigned.pop()
            fill_length = min(length, gap)
            sequence.append((chunk, offset, fill_length))
            if fill_length < length:
                unassigned.append((chunk, offset + fill_length, length - fill_length))
            gap -= fill_length
    return sequences[num_redistributed:]


def _split_into_chunks(ids: np.ndarray, offsets: np.ndarray, capacity: int) -> pa.Array:
    """Return each document's token count and its ids in chunks of at most `capacity`."""
    lengths = np.diff(offsets)
    counts = -(-lengths // capacity)
    starts = offsets[:-1].repeat(counts) + capacity * arrays.concat_ranges(
        np.zeros_like(counts), counts
    )
    chunks = arrays.to_binary_array(ids, np.append(starts, len(ids)))
    return arrays.to_struct_array(
        doc_tokens=lengths,
        chunks=arrays.to_list_array(chunks, arrays.lengths_to_offsets(counts)),
    )


def _rebatch_into_pools(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Yield pools of `size` rows. The last includes the remainder, as small pools pack poorly."""
    buffer = None
    for batch in batches:
        buffer = pa.concat_batches([buffer, batch]) if buffer else batch
        while len(buffer) >= 2 * size:
            yield buffer[:size]
            buffer = buffer[size:]
    if buffer:
        yield buffer


def _build_piece_batch(
    pool: pa.RecordBatch, sequences: list[list[Piece]], first_sequence_id: int
) -> pa.RecordBatch:
    ids, id_offsets = arrays.from_binary_array(pool["ids"], ID_TYPE)
    chunk_indices, piece_starts, lengths = np.concatenate(sequences).T
    seq_offsets = arrays.lengths_to_offsets(
        np.array([len(sequence) for sequence in sequences])
    )
    seq_indices = arrays.parent_indices(seq_offsets)
    packed_offsets = arrays.lengths_to_offsets(lengths)
    packed_ids = ids[
        arrays.concat_ranges(id_offsets[chunk_indices] + piece_starts, lengths)
    ]
    return pa.record_batch(
        {
            "doc_id": pool["doc_id"].take(chunk_indices),
            "doc_tokens": pool["doc_tokens"].take(chunk_indices),
            "start": pool["start"].to_numpy()[chunk_indices] + piece_starts,
            "ids": arrays.to_binary_array(packed_ids, packed_offsets),
            "length": lengths,
            "sequence_id": first_sequence_id + seq_indices,
            "offset": packed_offsets[:-1] - packed_offsets[seq_offsets[seq_indices]],
        }
    )
