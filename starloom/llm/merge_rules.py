"""BPE merge rules, expressed as constraints on adjacent pieces.

BPE repeatedly merges the adjacent pair that forms the highest-ranked piece. A piece sequence is the
BPE encoding of a text if and only if every adjacent pair is the BPE encoding of its own characters,
since the first merge across a boundary would also occur in that pair in isolation. A left-to-right
search can therefore find the BPE ids with a lookback of one piece.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import chain, pairwise

import numpy as np

from starloom.llm import arrays

_NO_MERGE_SCORE = -np.inf
# One stage in a piece's merge history: its first and last parts, and the score of its next merge.
_STAGE_DTYPE = np.dtype([("first", "i8"), ("last", "i8"), ("next_score", "f8")])
# Pair results are cached in a table of 2**_MEMORY_BITS slots, which takes 18 MB.
_MEMORY_BITS = 21


class MergeRules:
    """Determines which pieces can be adjacent in a BPE encoding.

    `ids` maps each piece that merges can produce or consume to its id, and `scores` is indexed by
    id. Merges are applied in descending score order, with ties broken from left to right.
    """

    def __init__(self, ids: Mapping[str, int], scores: Sequence[float]) -> None:
        self._ids = ids
        self._scores = scores
        self._size = len(scores)
        self._names = {piece_id: piece for piece, piece_id in ids.items()}
        histories = [
            [(piece_id, piece_id, _NO_MERGE_SCORE)] for piece_id in range(self._size)
        ]
        merges = {}
        for piece, piece_id in ids.items():
            if any(char not in ids for char in piece):
                raise ValueError(
                    f"The letters of the piece {piece!r} must be pieces too"
                )
            histories[piece_id] = list(_stages(piece, ids, scores))
            for split in range(1, len(piece)):
                if piece[:split] in ids and piece[split:] in ids:
                    merges[ids[piece[:split]] * self._size + ids[piece[split:]]] = (
                        scores[piece_id]
                    )

        self._stages = np.fromiter(chain.from_iterable(histories), _STAGE_DTYPE)
        self._bounds = arrays.lengths_to_offsets(
            np.array([len(history) for history in histories])
        )
        self._is_reached = self._stages["first"][self._bounds[1:] - 1] == np.arange(
            self._size
        )
        hashes = _hash_pairs(np.array([*merges], np.int64))
        order = np.argsort(hashes)
        self._merges = arrays.SortedHashIndex(hashes[order])
        self._merge_scores = np.append(
            np.array([*merges.values()])[order], _NO_MERGE_SCORE
        )
        self._known_pairs = np.full(1 << _MEMORY_BITS, -1, np.int64)
        self._known_verdicts = np.zeros(1 << _MEMORY_BITS, bool)

    def may_follow(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each pair's concatenated text as exactly those two pieces."""
        pairs = before.astype(np.int64) * self._size + after
        slots = (_hash_pairs(pairs) >> (64 - _MEMORY_BITS)).view(np.int64)
        allowed = self._known_verdicts[slots]
        cache_misses = np.flatnonzero(self._known_pairs[slots] != pairs)
        if len(cache_misses):
            unique_pairs, inverse = np.unique(pairs[cache_misses], return_inverse=True)
            allowed[cache_misses] = self._stay_apart(
                *np.divmod(unique_pairs, self._size)
            )[inverse]
            unique_slots, first_indices = np.unique(
                slots[cache_misses], return_index=True
            )
            self._known_pairs[unique_slots] = pairs[cache_misses[first_indices]]
            self._known_verdicts[unique_slots] = allowed[cache_misses[first_indices]]
        return allowed

    def one_may_follow(self, before: int, after: int) -> bool:
        """Evaluate `may_follow` for a single pair by merging its characters directly."""
        if after not in self._names:
            return True
        text = self._names.get(before, "") + self._names[after]
        *_, (_, last_id, _) = _stages(text, self._ids, self._scores)
        return last_id == after

    def _stay_apart(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in order and check that no cross-boundary merge occurs."""
        allowed = self._is_reached[after]
        rows = np.flatnonzero(allowed)
        left_idx = self._bounds[before[rows]]
        right_idx = self._bounds[after[rows]]
        while len(rows):
            left = self._stages.take(left_idx)
            right = self._stages.take(right_idx)
            boundary_pairs = left["last"] * self._size + right["first"]
            boundary_score = self._merge_scores[
                self._merges.locate(_hash_pairs(boundary_pairs))
            ]
            l_score = left["next_score"]
            r_score = right["next_score"]
            merges_across = (boundary_score > l_score) & (boundary_score >= r_score)
            allowed[rows[merges_across]] = False

            active = ~merges_across & (np.maximum(l_score, r_score) > _NO_MERGE_SCORE)
            left_idx = left_idx + (l_score >= r_score)
            right_idx = right_idx + (l_score < r_score)
            rows = rows[active]
            left_idx = left_idx[active]
            right_idx = right_idx[active]
        return allowed


def _hash_pairs(pairs: np.ndarray) -> np.ndarray:
    """Hash pair keys. The hash is bijective, so there are no collisions."""
    return pairs.view(np.uint64) * arrays.GOLDEN_RATIO_64


def _stages(
    text: str, ids: Mapping[str, int], scores: Sequence[float]
) -> Iterator[tuple[int, int, float]]:
    """Yield a `_STAGE_DTYPE` record before each BPE merge of `text`, and one after the last."""
    parts = list(text)
    while True:
        pair_scores = [
            scores[ids[a + b]] if a + b in ids else _NO_MERGE_SCORE
            for a, b in pairwise(parts)
        ]
        best_score = max(pair_scores, default=_NO_MERGE_SCORE)
        yield ids[parts[0]], ids[parts[-1]], best_score
        if best_score == _NO_MERGE_SCORE:
            return
        idx = pair_scores.index(best_score)
        parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
