"""Tests for the generic operators on skewed and edge-case inputs."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate, combinations, groupby, pairwise
from random import Random

import pytest
from pyspark.sql.functions import asc, col

from starloom.functions.amounts import (
    sum_order_totals,
    combine_amount_parts,
    signed_order_totals,
)
from starloom.functions.text import normalize_text
from starloom.operators import constraints, merge
from starloom.operators.baskets import frequent_pairs
from starloom.operators.components import connected_components
from starloom.operators.running import rank_descending, add_running_totals
from starloom.operators.stays import collapse_consecutive_states
from starloom.operators.typos import find_pairs_one_edit_apart
from tests.brute_force.quality import normalise_name


def collect_multiset(df) -> Counter:
    return Counter(df.collect())


@pytest.fixture
def many_tasks(configure):
    """Disable AQE partition coalescing so small inputs span multiple partitions, like large ones."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_merge_strategies(spark):
    schema = "key string, value string, version int"
    old = [("a", "old", 1), ("b", "old", 5), ("c", "old", None), ("d", "old", 2)]
    new = [("b", None, 4), ("c", "new", 1), ("d", "new", 2), ("e", "new", None)]
    target = spark.createDataFrame(old, schema)
    batch = spark.createDataFrame(new, schema)

    upserted = merge.upsert(target, batch, "key")
    assert (
        collect_multiset(upserted)
        == collect_multiset(merge.upsert(upserted, batch, "key"))
        == Counter([old[0], *new])
    )
    assert collect_multiset(merge.get_new_rows(target, batch, "key")) == Counter(
        [new[3]]
    )
    partially_updated = merge.upsert(
        target, merge.build_partial_upsert(target, batch, "key", ["version"]), "key"
    )
    assert collect_multiset(partially_updated) == Counter(
        [old[0], ("b", "old", 4), ("c", "old", 1), old[3], new[3]]
    )
    updated_if_newer = merge.upsert(
        target, merge.get_newer_rows(target, batch, "key", "version"), "key"
    )
    assert collect_multiset(updated_if_newer) == Counter(
        [old[0], old[1], new[1], old[3], new[3]]
    )


def test_constraint_checks_ignore_nulls(spark):
    child_df = spark.createDataFrame(
        [("a",), ("a",), ("b",), (None,), (None,)], "code string"
    )
    parent_df = spark.createDataFrame([("a",), ("a",), (None,)], "code string")
    assert constraints.find_duplicate_values(child_df, "code").collect() == [("a", 2)]
    flagged = constraints.flag_orphans(child_df, parent_df, "code")
    assert collect_multiset(flagged) == {
        ("a", False): 2,
        ("b", True): 1,
        (None, False): 2,
    }


def test_retracting_large_amounts_preserves_precision(spark):
    rows = [(0.1, 1), (1e17, 1), (1e30, 1), (None, 1), (1e17, -1), (1e30, -1)]
    deltas = spark.createDataFrame(rows, "amount double, sign int").select(
        signed_order_totals("amount", "sign")
    )
    assert deltas.agg(*sum_order_totals()).select(
        "order_count", combine_amount_parts()
    ).first() == (2, 0.1)


def test_running_totals_accumulate_across_range_partitions(spark, many_tasks):
    groups = {"hot": list(range(300)), None: [1, 2, 3], "single": [7]}
    df = spark.createDataFrame(
        [(g, n) for g in groups for n in groups[g]], "g string, n int"
    )
    totals = add_running_totals(df, ["g"], [asc("n")], {"n": col("n")})
    assert collect_multiset(totals) == Counter(
        (group, number, running_total, sum(numbers))
        for group, numbers in groups.items()
        for number, running_total in zip(numbers, accumulate(numbers))
    )


def test_ties_have_same_rank(spark, many_tasks):
    rows = [(number % 2, number % 7) for number in range(100)]
    ranked = rank_descending(
        spark.createDataFrame(rows, "g int, n int"), ["g"], col("n")
    )
    expected = [(g, n, 1 + sum(g == h and m > n for h, m in rows)) for g, n in rows]
    assert collect_multiset(ranked) == Counter(expected)


def test_consecutive_states_collapse_across_hour_boundaries(spark, many_tasks):
    rng, start = Random(0), datetime(2026, 3, 8)
    versions = [
        (key, start + timedelta(minutes=minute), rng.choice(["a", "a", "a", "b", None]))
        for key, count in (("dense", 400), ("medium", 40), ("sparse", 8), ("single", 1))
        for minute in sorted(rng.sample(range(900), count))
    ]
    expected = []
    for key, key_versions in groupby(versions, lambda version: version[0]):
        starts = [
            next(run)[1:]
            for _, run in groupby(key_versions, lambda version: version[2])
        ]
        expected += [(key, *pair) for pair in pairwise([*starts, None])]
    df = spark.createDataFrame(versions, "key string, time timestamp_ntz, state string")
    assert collect_multiset(
        collapse_consecutive_states(df, "key", "time", "state")
    ) == Counter(expected)


def test_connected_components_on_chain_star_and_cycle(spark, many_tasks):
    nodes = Random(0).sample([str(number) for number in range(700)], 700)
    chain = nodes[:400]
    star = nodes[400:690]
    cycle = nodes[690:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise(cycle + cycle),
    ]
    edges_df = spark.createDataFrame(edges, "one string, other string").repartition(4)
    assert collect_multiset(connected_components(edges_df)) == Counter(
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    )


@pytest.mark.parametrize("min_count", [1, 5])
def test_frequent_pairs_are_exact_when_large_baskets_are_split(
    spark, many_tasks, min_count
):
    rng = Random(0)
    baskets = [
        rng.choices("abcdefghijklmnopqrst", k=size)
        for size in [30] * 7 + [1, 2, 4] * 20
    ]
    item_counts = Counter(item for basket in baskets for item in set(basket))
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )
    rows = [
        (str(basket_id), item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    pairs = frequent_pairs(spark.createDataFrame(rows), min_count, block_size=4)
    assert collect_multiset(
        pairs.select("a.item", "b.item", "together", "a.baskets", "b.baskets")
    ) == Counter(
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_count
    )


def test_single_edit_matches_substitution_and_insertion_but_not_transposition(spark):
    long_text = "ab" * 2000
    texts = [
        "abcd",
        "abdc",
        "abxd",
        "abccd",
        "bcd",
        "abcde",
        long_text,
        long_text + "c",
        "c" + long_text + "c",
    ]
    pairs = find_pairs_one_edit_apart(spark.createDataFrame(texts, "string"), "value")
    assert collect_multiset(pairs.select("a.value", "b.value")) == Counter(
        [("abcd", "abxd"), ("abccd", "abcd"), ("abcd", "bcd"), ("abcd", "abcde")]
        + [(long_text, long_text + "c"), (long_text + "c", "c" + long_text + "c")]
    )


def test_normalize_text_matches_unicode_decomposition(spark):
    code_points = [
        *range(1, 0x500),
        *range(0x1E00, 0x2060),
        *range(0x2100, 0x2300),
        0xAC00,
        0x1F600,
    ]
    texts = [f"x{chr(code_point)}x" for code_point in code_points]
    normalized = (
        spark.createDataFrame(texts, "string").select(normalize_text("value")).collect()
    )
    assert [row[0] for row in normalized] == [normalise_name(text) for text in texts]
