"""SentencePiece encoding with a vectorised Viterbi search, and decoding back to text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8

from starloom.llm import arrays
from starloom.llm.pieces import MAX_BATCHED_LENGTH, PieceTable, broadcast_piece_table
from starloom.llm.tasks import sliced_udf, encode_utf8


class PieceCodec:
    """Column functions that encode and decode with one SentencePiece model file."""

    def __init__(self, spark: SparkSession, model_file: str) -> None:
        self._table = broadcast_piece_table(spark, model_file)

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids with the unigram or BPE model.

        Null or empty text yields no ids. Out-of-vocabulary characters use byte fallback.
        """
        return sliced_udf(self._encode, "array<int>", encode_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids. A round trip returns the text as normalised by the model.

        The model's whitespace marker, U+2581, decodes to a space. Control, null and
        out-of-vocabulary ids are skipped, a null array decodes to an empty string, and invalid
        UTF-8 bytes are replaced with U+FFFD.
        """
        return make_valid_utf8(sliced_udf(self._decode, "binary", ids).cast("string"))

    def _encode(self, texts: pa.Array) -> pa.Array:
        unique_words, word_indices, text_offsets = self._table().pretokens(texts)
        ids, id_offsets = segment_words(self._table(), unique_words)
        counts = np.diff(id_offsets)[word_indices]
        ordered_ids = ids[arrays.concat_ranges(id_offsets[word_indices], counts)]
        return arrays.to_list_array(
            ordered_ids, arrays.lengths_to_offsets(counts)[text_offsets]
        )

    def _decode(self, id_lists: pa.ListArray) -> pa.Array:
        table = self._table()
        piece_bytes, piece_offsets = arrays.from_binary_array(
            pa.array([*table.spellings, b""])
        )
        ids, offsets = arrays.from_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(table.spellings)), ids, len(table.spellings)
        )
        sizes = np.diff(piece_offsets)[ids]
        data = piece_bytes[arrays.concat_ranges(piece_offsets[ids], sizes)]
        texts = arrays.to_binary_array(
            data, arrays.lengths_to_offsets(sizes)[offsets]
        ).to_pylist()
        dummy_prefix = b" " if table.adds_space else b""
        return pa.array(
            [text.removeprefix(dummy_prefix) for text in texts], pa.binary()
        )


def segment_words(table: PieceTable, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all words, and each word's offsets into them."""
    data, offsets = arrays.from_binary_array(words)
    lengths = np.diff(offsets)
    ids = np.full(len(data), -1, np.int32)
    for word_idx in np.flatnonzero(lengths > MAX_BATCHED_LENGTH):
        piece_ids = table.search_alone(words[word_idx].as_py())
        ids[offsets[word_idx] : offsets[word_idx] + len(piece_ids)] = piece_ids
    for length in np.unique(lengths[lengths <= MAX_BATCHED_LENGTH]):
        byte_indices = offsets[:-1][lengths == length, None] + np.arange(length)
        ids[byte_indices] = _viterbi(table, data[byte_indices])
    return ids[ids >= 0], arrays.lengths_to_offsets(ids >= 0)[offsets]


def _viterbi(table: PieceTable, words: np.ndarray) -> np.ndarray:
    """Segment equal-length words, one per row. Return the piece id ending at each byte, or -1."""
    num_words, length = words.shape
    last_ids, backpointers = np.empty((2, num_words, length), np.int32)
    frontier = table.begin(num_words)
    for end in range(length):
        frontier, last_ids[:, end], piece_lengths = table.advance(
            frontier, words[:, end]
        )
        backpointers[:, end] = end - piece_lengths

    best_paths = np.full(words.shape, -1, np.int32)
    rows = np.arange(num_words)
    ends = np.full(num_words, length - 1)
    while len(rows):
        best_paths[rows, ends] = last_ids[rows, ends]
        ends = backpointers[rows, ends]
        rows, ends = rows[ends >= 0], ends[ends >= 0]
    return best_paths
