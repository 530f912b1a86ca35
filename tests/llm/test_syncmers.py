from __future__ import annotations

from collections import Counter
from itertools import chain
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest

from starloom.llm.arrays import GOLDEN_RATIO_64
from starloom.llm.syncmers import ANCHOR_DTYPE, Syncmers, levels_and_starts
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    apply_random_edits,
    random_words,
)


def closed_syncmers(text: str | None, k: int, s: int) -> list[tuple[int, bytes]]:
    """Return (offset, k-mer) for each closed syncmer, checking every k-mer independently."""
    data = (text or "").encode()
    smers = (
        int.from_bytes(data[i : i + s], "little") for i in range(len(data) - s + 1)
    )
    ranks = [smer * int(GOLDEN_RATIO_64) % 256**s for smer in smers]
    windows = ((i, ranks[i : i + k - s + 1]) for i in range(len(data) - k + 1))
    return [
        (i, data[i : i + k])
        for i, window in windows
        if min(window) in (window[0], window[-1])
    ]


def syncmer_levels(text: str | None, k: int, s: int) -> list[list[tuple[int, bytes]]]:
    """Return syncmers for decreasing k until each half of the text is guaranteed to contain one."""
    if not text:
        return [[(0, b"")]]
    finer_levels = [
        sizes for sizes in [(11, 3), (4, 2), (2, 1), (1, 1)] if sizes[0] < k
    ]
    should_recurse = finer_levels and len(text.encode()) // 2 < 2 * k - s - 1
    return [
        closed_syncmers(text, k, s),
        *(syncmer_levels(text, *finer_levels[0]) if should_recurse else []),
    ]


def evaluate_matches(spark, pairs: list[tuple]) -> list:
    syncmers = Syncmers()
    match = syncmers.match(syncmers.fingerprint("one"), syncmers.fingerprint("other"))
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    return [row[0] for row in pairs_df.select(match).collect()]


@pytest.mark.parametrize(("k", "s"), [(32, 7), (11, 3), (9, 8)])
def test_anchors_match_closed_syncmers(spark, small_slices, k, s):
    rng = Random(k)
    texts = [" ".join(random_words(rng, length)) for length in (*range(20), 5000)]
    docs_df = make_documents(spark, [*enumerate(texts), *EDGE_CASE_DOCUMENTS])
    kmer_hashes = set()
    for text, fingerprint in docs_df.select(
        "text", Syncmers(k, s).fingerprint("text")
    ).collect():
        anchors, expected = np.frombuffer(fingerprint, ANCHOR_DTYPE), [
            *chain(*syncmer_levels(text, k, s))
        ]
        assert levels_and_starts(anchors)[1].tolist() == [
            offset for offset, _ in expected
        ]
        kmer_hashes.update(
            zip((kmer for _, kmer in expected), anchors["hash"].tolist())
        )
    assert (
        len(kmer_hashes)
        == len(dict(kmer_hashes))
        == len(set(dict(kmer_hashes).values()))
    )


def test_similarity_is_dice_coefficient_of_anchors(spark, small_slices):
    rng = Random(0)
    words = random_words(rng, 500)
    texts = [
        " ".join(apply_random_edits(rng, words, edits)) for edits in (0, 3, 50, 2000)
    ]
    texts += [None, "", "short", "ab" * 100, "ab" * 300]
    pairs = [(left, right) for left in texts for right in texts]
    for pair, match in zip(pairs, evaluate_matches(spark, pairs), strict=True):
        pair_levels = [syncmer_levels(text, 32, 7) for text in pair]
        n_shared_levels = min(map(len, pair_levels))
        left, right = (
            Counter(kmer for _, kmer in chain(*levels[:n_shared_levels]))
            for levels in pair_levels
        )
        assert match.likeness == 2 * (left & right).total() / (
            left.total() + right.total()
        )


def test_texts_with_half_overlap_match_at_any_length(spark):
    rng, pairs = Random(0), []
    for length in [*range(1, 150)] * 5:
        overlap = "".join(rng.choices(ascii_lowercase, k=length - length // 2))
        pairs.append((overlap + "<" * (length // 2), ">" * (length // 2) + overlap))
    for (left, right), match in zip(pairs, evaluate_matches(spark, pairs), strict=True):
        assert match.likeness > 0
        assert all(left[span.start] == right[span.other_start] for span in match.spans)
    unrelated = evaluate_matches(
        spark, [(left, right.upper()) for left, right in pairs]
    )
    assert {match.likeness for match in unrelated} == {0}


def test_match_reports_both_offsets_of_moved_passage(spark):
    rng = Random(0)
    passage, prefix, suffix = (rng.randbytes(size).hex() for size in (200, 500, 300))
    (match,) = evaluate_matches(spark, [(prefix + passage, passage + suffix)])
    (span,) = match.spans
    anchors = closed_syncmers(passage, 32, 7)
    assert span == (len(prefix) + anchors[0][0], anchors[0][0], len(anchors))


def test_null_fingerprints_and_empty_input_return_no_matches(spark):
    nulls_df = spark.createDataFrame([(None, None)], "one binary, other binary")
    assert nulls_df.select(Syncmers().match("one", "other")).first()[0] == (0.0, [])
    assert evaluate_matches(spark, []) == []
