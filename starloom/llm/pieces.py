"""A SentencePiece vocabulary, indexed for finding the highest-scoring segmentation of a text."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from starloom.llm import arrays
from starloom.llm.merge_rules import MergeRules
from starloom.llm.tasks import cache_per_worker

# Scores are integer multiples of this unit, so ties do not depend on summation order.
SCORE_UNIT = 2.0**-20
# Longer pre-tokens are too rare to benefit from batching, so `search_alone` is faster for them.
MAX_BATCHED_LENGTH = 128

# SentencePiece's whitespace marker, and its unknown-character penalty below the lowest piece score.
_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10
_IMPOSSIBLE_SCORE = -(1 << 62)
_PAIR_CACHE_SIZE = 1 << 16


@dataclass(frozen=True)
class Frontier:
    """Viterbi search state for a batch of byte strings, one per row.

    Column n holds the hash of a string's last n bytes, plus the best score and last piece of the
    prefix before them.
    """

    hashes: np.ndarray
    scores: np.ndarray
    pieces: np.ndarray

    def take(self, rows: np.ndarray) -> Frontier:
        return Frontier(self.hashes[rows], self.scores[rows], self.pieces[rows])


class PieceTable:
    """The pieces of a model with byte fallback, stored as sorted hashes with their ids and scores.

    Unigram scores are log-probabilities. A BPE model only ranks its pieces, so their probabilities
    are derived from rank using Zipf's law, and adjacent pieces must satisfy the merge rules. In
    both cases the best path matches the ids from SentencePiece. User-defined symbols get no special
    treatment.
    """

    def __init__(self, model: bytes) -> None:
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        self.spellings = [
            _piece_to_bytes(processor, piece) for piece in range(len(processor))
        ]
        self.longest = max(map(len, self.spellings))
        self.adds_space = processor.normalize("a").startswith(_SPACE_MARK)
        is_unigram = _is_unigram(processor)
        self.scores_by_id = _scores(processor, self.spellings, is_unigram)
        self._rules = (
            None if is_unigram else _build_merge_rules(processor, self.scores_by_id)
        )

        # Insert fallback bytes first, so a regular piece for the same byte overwrites the entry.
        fallback_first = sorted(self.scores_by_id, key=processor.is_byte, reverse=True)
        ids_by_hash = {
            _hash_piece(self.spellings[piece]): piece for piece in fallback_first
        }
        self._keys = arrays.SortedHashIndex(np.array(sorted(ids_by_hash), np.uint64))
        self._ids = np.array(
            [ids_by_hash[key] for key in sorted(ids_by_hash)], np.int32
        )
        self._scores = np.array(
            [*map(self.scores_by_id.get, self._ids.tolist()), _IMPOSSIBLE_SCORE]
        )

        self._adjacent = np.zeros((256, 256), bool)
        byte_pairs = {pair for data in self.spellings for pair in zip(data, data[1:])}
        for before, after in byte_pairs:
            self._adjacent[before, after] = True

    def pretokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct pre-tokens, each occurrence's index into them, and per-text offsets.

        Normalised text is split at every boundary that no piece can span, such as before a word.
        Segmenting the pre-tokens independently therefore gives the best segmentation of the text.
        """
        normalised = pa.array(
            map(self._processor.normalize, texts.to_pylist()), pa.binary()
        )
        data, offsets = arrays.from_binary_array(
            pc.replace_substring(normalised, _SPACE_MARK, " ")
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._adjacent.take(
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = arrays.to_binary_array(data, boundaries).dictionary_encode()
        return (
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def begin(self, count: int) -> Frontier:
        """Return the frontier for `count` empty strings, preceded by a piece that never merges."""
        shape = count, 1
        sentinel_ids = np.full(shape, self._processor.unk_id(), np.int32)
        return Frontier(
            np.zeros(shape, np.uint64), np.zeros(shape, np.int64), sentinel_ids
        )

    def advance(
        self, frontier: Frontier, next_bytes: np.ndarray
    ) -> tuple[Frontier, np.ndarray, np.ndarray]:
        """Extend each string by one byte.

        Returns the new frontier and the id and length of each best path's last piece. Every suffix
        hash is looked up in the sorted keys. Ties go to the longest piece.
        """
        hashes = (frontier.hashes + next_bytes[:, None] + 1) * arrays.GOLDEN_RATIO_64
        indices = self._keys.locate(hashes)
        if self._rules:
            indices = np.where(self._obeys_rules(frontier.pieces, indices), indices, -1)
        totals = frontier.scores + self._scores[indices]
        lengths = totals.shape[1] - totals[:, ::-1].argmax(axis=1)
        best = np.arange(len(totals)), lengths - 1
        last_ids = self._ids[indices[best]]
        next_frontier = Frontier(
            self.push(np.zeros(len(hashes), np.uint64), hashes),
            self.push(totals[best], frontier.scores),
            self.push(last_ids, frontier.pieces),
        )
        return next_frontier, last_ids, lengths

    def push(self, column: np.ndarray, history: np.ndarray) -> np.ndarray:
        """Prepend `column` to `history`, truncating the result to the maximum piece length."""
        return np.concatenate([column[:, None], history[:, : self.longest - 1]], axis=1)

    def search_alone(self, word: bytes) -> list[int]:
        """Segment one pre-token into the same ids as `advance`, without the array overhead."""
        may_follow = self._rules and lru_cache(_PAIR_CACHE_SIZE)(
            self._rules.one_may_follow
        )
        scores, last_ids = [0], [self._processor.unk_id()]
        for end in range(1, len(word) + 1):
            best = _IMPOSSIBLE_SCORE, -1
            for start, piece in self._pieces_ending(word, end):
                total = scores[start] + self.scores_by_id[piece]
                is_best = (
                    may_follow(last_ids[start], piece)
                    if may_follow
                    else total >= best[0]
                )
                if is_best:
                    best = total, piece
            scores.append(best[0])
            last_ids.append(best[1])

        ids, end = [], len(word)
        while end:
            ids.append(last_ids[end])
            end -= len(self.spellings[ids[-1]])
        return ids[::-1]

    def _pieces_ending(self, word: bytes, end: int) -> Iterator[tuple[int, int]]:
        """Yield the start offset and id of each piece that ends at `end`, shortest first."""
        for start in reversed(range(end)):
            piece = self._ids_by_ending.get(word[start:end])
            if piece is None:
                return
            if piece >= 0:
                yield start, piece

    @cached_property
    def _ids_by_ending(self) -> dict[bytes, int]:
        """Map every piece suffix to its id, or to -1 if the suffix is not itself a piece."""
        piece_ids = {self.spellings[piece]: piece for piece in self._ids.tolist()}
        return {
            data[start:]: -1 for data in piece_ids for start in range(1, len(data))
        } | piece_ids

    def _obeys_rules(self, prev_ids: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Return a mask of the matched suffixes that may follow the pieces in `prev_ids`."""
        matched = indices >= 0
        allowed = np.zeros_like(matched)
        allowed[matched] = self._rules.may_follow(
            prev_ids[matched], self._ids[indices[matched]]
        )
        # A fallback byte never merges, so any longer piece must take precedence.
        allowed[:, 0] &= ~allowed[:, 1:].any(axis=1)
        return allowed


def broadcast_piece_table(
    spark: SparkSession, model_file: str
) -> Callable[[], PieceTable]:
    """Return a getter for the model's table on workers. Only the driver needs the model file."""
    return cache_per_worker(spark, PieceTable, Path(model_file).read_bytes())


def _piece_to_bytes(processor: SentencePieceProcessor, piece: int) -> bytes:
    """Return the bytes that a piece decodes to. Control, unknown and unused pieces are empty."""
    text = processor.id_to_piece(piece)
    if processor.is_byte(piece):
        return bytes([int(text.strip("<>"), 16)])
    if (
        processor.is_control(piece)
        or processor.is_unknown(piece)
        or processor.is_unused(piece)
    ):
        return b""
    return text.replace(_SPACE_MARK, " ").encode()


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its n-best support, as the processor does not expose its type."""
    try:
        processor.nbest_encode_as_ids("a", 1)
    except RuntimeError:
        return False
    return True


def _build_merge_rules(
    processor: SentencePieceProcessor, pieces: Iterable[int]
) -> MergeRules:
    ids = {
        processor.id_to_piece(piece): piece
        for piece in pieces
        if not processor.is_byte(piece)
    }
    return MergeRules(ids, processor.get_score(list(range(len(processor)))))


def _scores(
    processor: SentencePieceProcessor, bytes_by_id: list[bytes], is_unigram: bool
) -> dict[int, int]:
    """Score each usable piece. A byte-fallback character is penalised only on its leading byte."""
    fallback = [piece for piece in range(len(bytes_by_id)) if processor.is_byte(piece)]
    if len(fallback) != 256:
        raise ValueError("The SentencePiece model must have byte fallback")
    pieces = sorted(
        {piece for piece, data in enumerate(bytes_by_id) if data} - {*fallback}
    )
    log_probs = np.array(processor.get_score(pieces))
    if not is_unigram:
        weights = 1 / (1 + np.argsort(np.argsort(-log_probs, kind="stable")))
        log_probs = np.log(weights / weights.sum())
    scores = dict(zip(pieces, log_probs.tolist()))
    for piece in fallback:
        is_continuation = 0x80 <= bytes_by_id[piece][0] < 0xC0
        scores[piece] = 0 if is_continuation else log_probs.min() - _UNKNOWN_PENALTY
    return {piece: round(score / SCORE_UNIT) for piece, score in scores.items()}


def _hash_piece(piece_bytes: bytes) -> int:
    value = 0
    for byte in piece_bytes:
        value = (value + byte + 1) * int(arrays.GOLDEN_RATIO_64) % 2**64
    return value
