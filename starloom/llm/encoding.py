"""Encode text as token ids using a vocabulary file from the `tokenizers` library."""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starloom.llm import arrays
from starloom.llm.words import WordIndexer, Words

ID_TYPE = np.dtype("<u4")

# A worker clears its word cache once it exceeds this many token ids, about 60 MB in total.
_REMEMBERED_IDS = 8_000_000
# Uncached words are encoded in batches of this size, each followed by a rare word as a delimiter.
_WORDS_PER_CALL, _SEPARATOR = 128, b" ^ "
_SPACING_PROBE = " It's  two\tWords,\n\n 12 3. "


class Encoder:
    """Encodes text columns without adding special tokens.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. Each
    word is then encoded once and cached, which saves 90% of the work.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = _SPACING_PROBE.encode()
        self._separator, _ = self._encode([_SEPARATOR])
        drops_spaces = np.array_equal(
            self._encode([probe])[0], self._encode(probe.split())[0]
        )
        self._by_word = drops_spaces and len(self._separator) == 1
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, returning the flat token ids and the offsets of each text."""
        if not self._by_word:
            return self._encode(texts.to_pylist())
        words = Words(texts)
        unique_words, inverse = words.distinct()
        cache_indices = self._remember(arrays.to_list(unique_words))
        starts = self._bounds[cache_indices][inverse]
        ends = self._bounds[cache_indices + 1][inverse]
        lengths = ends - starts
        return (
            self._ids[arrays.concat_ranges(starts, lengths)],
            arrays.lengths_to_offsets(lengths)[words.bounds],
        )

    def _encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        lengths = np.fromiter(map(len, ids), np.int64)
        return np.fromiter(
            chain.from_iterable(ids), ID_TYPE
        ), arrays.lengths_to_offsets(lengths)

    def _encode_together(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids of `words` and the token count of each word.

        Encoding them as one delimited text costs half as much as encoding them separately.
        """
        ids, _ = self._encode([_SEPARATOR.join([*words, b""])])
        ends = np.flatnonzero(ids == self._separator)
        if len(ends) == len(words):
            return ids[ids != self._separator], np.diff(ends, prepend=-1) - 1
        ids, offsets = self._encode(words)
        return ids, np.diff(offsets)

    def _remember(self, unique_words: list[bytes]) -> np.ndarray:
        """Encode and cache any new words, and return the cache index of every given word."""
        if len(self._ids) > _REMEMBERED_IDS:
            self._forget()
        cache_indices, new_words = self._known.add(unique_words)
        if new_words:
            ids, lengths = zip(
                *map(self._encode_together, batched(new_words, _WORDS_PER_CALL))
            )
            ends = len(self._ids) + np.concatenate(lengths).cumsum(dtype=np.int32)
            self._bounds = np.append(self._bounds, ends)
            self._ids = np.concatenate([self._ids, *ids])
        return cache_indices

    def _forget(self) -> None:
        self._known = WordIndexer()
        self._ids, self._bounds = np.empty(0, ID_TYPE), np.zeros(1, np.int32)
