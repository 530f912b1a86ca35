from __future__ import annotations

from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest
import xxhash

from starloom.llm import jobs
from starloom.llm.simhash import (
    drop_near_duplicates,
    hamming_components,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    apply_random_edits,
    random_words,
    split_words,
)


def fingerprint(text: str | None) -> int:
    words = split_words(text, fold_case=True)
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(fingerprints: set[int], max_distance: int) -> list[set[int]]:
    """Find connected components by comparing all pairs of fingerprints by Hamming distance."""
    groups: list[set[int]] = []
    for value in fingerprints:
        adjacent = [
            g
            for g in groups
            if any(((value ^ x) % 2**64).bit_count() <= max_distance for x in g)
        ]
        groups = [group for group in groups if group not in adjacent] + [
            {value}.union(*adjacent)
        ]
    return groups


def expected_groups(rows: list) -> Counter:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    component_ids = {}
    for group in brute_force_components({value for _, value in fingerprints}, 4):
        ids = [
            doc_id
            for doc_id, value in fingerprints
            if value in group and doc_id is not None
        ]
        component_ids |= dict.fromkeys(group, min(ids, default=None))
    return Counter(
        (doc_id, value, component_ids[value]) for doc_id, value in fingerprints
    )


@pytest.fixture(scope="module")
def rows() -> list:
    rng = Random(1)
    originals = [random_words(rng, length) for length in (3, 4, 5, 400, 400, 5000)]
    texts = [
        apply_random_edits(rng, text, edits)
        for text in originals
        for edits in (0, 0, 1, 1, 2, 30)
    ]
    return [
        *enumerate(map(" ".join, texts)),
        (99, "\n".join(originals[3]).upper()),
        *EDGE_CASE_DOCUMENTS,
    ]


def test_groups_match_brute_force(spark, small_slices, rows):
    actual = near_duplicate_groups(make_documents(spark, rows)).collect()
    assert Counter(
        (doc_id, value % 2**64, component_id) for doc_id, value, component_id in actual
    ) == expected_groups(rows)


def test_deduplication_keeps_one_unchanged_row_per_group(spark, rows):
    docs_df = make_documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    actual = [(row.doc_id, row.text) for row in deduplicated_df.collect()]
    assert set(actual) <= set(rows)
    expected = {
        (doc_id, value)
        for doc_id, value, component_id in expected_groups(rows)
        if doc_id == component_id
    }
    assert Counter((doc_id, fingerprint(text)) for doc_id, text in actual) == Counter(
        expected
    )


@pytest.mark.parametrize(
    ("distance", "segments"), [(4, 2), (4, 3), (4, None), (0, None), (7, 3)]
)
def test_components_match_brute_force_for_chains_and_dense_clusters(
    spark, distance, segments
):
    rng = Random(distance)

    def flip_bits(value: int, n_bits: int, width: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(width), n_bits))

    values = {flip_bits(0, rng.randrange(9), width=16) for _ in range(100)}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(8):
            values.add(value := flip_bits(value, distance + (rng.random() < 0.3)))
    signed = {value - 2**63 for value in values}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint long"
    )

    roots = hamming_components(
        fingerprints_df, distance, segments, block_size=8
    ).collect()
    groups = brute_force_components(signed, distance)
    assert sorted(roots) == sorted(
        (x, min(g)) for g in groups for x in g if x != min(g)
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_job_formats_fingerprints_as_hex(spark, data_dir):
    docs = pq.read_table(data_dir / "sf0.001" / "documents.parquet").to_pydict()
    expected = expected_groups(list(zip(docs["doc_id"], docs["text"])))
    actual = jobs.simhash_groups(spark, str(data_dir / "sf0.001")).collect()
    assert sorted(actual) == sorted(
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    )
