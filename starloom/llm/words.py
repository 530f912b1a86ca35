"""Vectorised tokenisation of text batches. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from starloom.llm import arrays
from starloom.llm.arrays import lengths_to_offsets

SPACE = ord(" ")


class Words:
    """A tokenised Arrow column of UTF-8 texts.

    Word i is `data[starts[i]:ends[i]]`. Text t has `counts[t]` words, and spans the word range
    `bounds[t]:bounds[t + 1]` and the byte range `byte_bounds[t]:byte_bounds[t + 1]`.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False) -> None:
        """Tokenise `texts`. `fold_case` lower-cases ASCII letters only."""
        data, self.byte_bounds = arrays.from_binary_array(texts)
        if fold_case:
            data = data | ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(0x20)
        self.data = data
        self._in_word = (data != SPACE) & ((data < ord("\t")) | (data > ord("\r")))

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._in_word[1:] != self._in_word[:-1]
        is_boundary[self.byte_bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        start_indices = np.flatnonzero(self._in_word[boundaries[:-1]])
        self.starts = boundaries[start_indices]
        self.ends = boundaries[start_indices + 1]
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        words = arrays.to_binary_array(
            self.data[self._in_word], lengths_to_offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocabulary, indices = self.distinct()
        return _hashes(arrays.to_list(vocabulary))[indices]

    def shingles(self, size: int) -> tuple[list[bytes], np.ndarray]:
        """Return all space-joined shingles of `size` words, and each text's offsets into them.

        A text with fewer than `size` words yields one shingle, or none if it has no words.
        """
        lengths = np.minimum(self.counts, size)
        counts = np.where(lengths > 0, self.counts - lengths + 1, 0)
        start_indices = arrays.concat_ranges(self.bounds[:-1], counts)

        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        in_word = np.ones(offsets[-1], bool)
        in_word[offsets[1:] - 1] = False
        buffer = np.full(offsets[-1], SPACE, np.uint8)
        buffer[in_word] = self.data[self._in_word]
        text = buffer.tobytes()
        starts = offsets[start_indices]
        ends = offsets[start_indices + lengths.repeat(counts)] - 1
        return [
            text[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ], lengths_to_offsets(counts)


class WordIndexer:
    """Assigns sequential IDs to words as they are added, so per-word data can be kept in arrays.

    Words are identified only by their 64-bit hash, which uses a tenth of the memory of a dict.
    """

    def __init__(self) -> None:
        self._keys = np.empty(0, np.uint64)
        self._numbers = np.empty(0, np.int32)

    def add(self, distinct_words: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
        """Index `distinct_words`, returning their IDs and the newly added words in ID order."""
        keys = _hashes(distinct_words)
        order = np.argsort(keys)
        new_indices = order[arrays.locate(keys[order], self._keys) < 0]
        positions = np.searchsorted(self._keys, keys[new_indices])
        self._numbers = np.insert(
            self._numbers, positions, len(self._keys) + np.arange(len(new_indices))
        )
        self._keys = np.insert(self._keys, positions, keys[new_indices])
        word_ids = np.empty_like(order)
        word_ids[order] = self._numbers[np.searchsorted(self._keys, keys[order])]
        return word_ids, [distinct_words[index] for index in new_indices.tolist()]


def phrase_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of the n-gram starting at each position, zero-padding past the end."""
    combined = word_hashes.copy()
    for offset in range(1, ngram_size):
        combined *= arrays.GOLDEN_RATIO_64
        combined[:-offset] += word_hashes[offset:]
    return arrays.mix64(combined)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
