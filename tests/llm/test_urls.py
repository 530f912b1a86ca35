"""Tests for URL filtering. All URLs are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from math import log2
from random import Random

import pytest

from starloom.llm import jobs
from starloom.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    classify_urls,
    parse_urls,
    train_url_model,
)

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def pages(spark, urls):
    pages_df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return pages_df.selectExpr(
        "*", "1 AS host", "2 AS rule", "3 AS suffix", "4 AS length"
    )


def random_url(rng: Random, blocked: bool) -> str:
    """Generate a URL. Blocked URLs get one of three anomalies, so no single feature suffices."""
    anomaly = rng.randrange(3) if blocked else None
    name = rng.choice(["news", "library", "recipes", "city-museum"])
    host = rng.randbytes(6).hex() if anomaly == 0 else name
    suffix = "test" if anomaly == 1 else rng.choice(["com", "info", "org"])
    query = "&".join(["id=1"] * (rng.randrange(2) + 5 * (anomaly == 2)))
    return f"https://{host}.example.{suffix}/{'a/' * rng.randrange(9)}?{query}"


@pytest.fixture(scope="module")
def untrained(spark):
    return train_url_model(spark.createDataFrame([], LABELLED_URL_SCHEMA))


def test_longest_matching_rule_takes_precedence(spark, untrained):
    expected = {
        "http://A.Example.NET/en/x?y#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://example.net?/en/": ("example.net", "", None, ALLOW),
        "http://planet/": ("planet", "/", None, ALLOW),
        "://net/": ("net", "/", "net/", BLOCK),
        "ftp://Ä.org/fr/a\nb://c": ("Ä.org", "/fr/a\nb://c", "org/fr/", ALLOW),
        "http://example.com/de": ("example.com", "/de", None, ALLOW),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, ALLOW),
        "http://net/" + "x" * 10**5: ("net", "/" + "x" * 10**5, "net/", BLOCK),
        "example.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = pages(spark, expected)
    actual = (
        classify_urls(pages_df.union(pages_df), jobs.URL_RULES, untrained)
        .orderBy("page_id")
        .collect()
    )
    assert [row[1:5] for row in actual] == [
        row for row in expected.values() for _ in range(2)
    ]


def test_block_rule_takes_precedence_on_tie(spark, untrained):
    rules = [Rule(ALLOW, "example.org"), Rule(BLOCK, "example.org")]
    classified_df = classify_urls(
        pages(spark, ["http://example.org/"]), rules, untrained
    )
    assert classified_df.first().verdict == BLOCK


def test_extracts_expected_url_features(spark):
    url = "http://a-1.example.org:80/x/y/z?k=1&l=2#m&n"
    train_rows = [
        (url, False),
        ("http://example.com", False),
        ("http://example.com", None),
    ]
    model = train_url_model(spark.createDataFrame(train_rows, LABELLED_URL_SCHEMA))
    row = model.features(parse_urls(pages(spark, [url]))).first()
    entropy = -sum(n / len(url) * log2(n / len(url)) for n in Counter(url).values())
    assert (row.length, row.path_depth, row.host_depth, row.parameters) == (
        len(url),
        3,
        2,
        2,
    )
    assert (row.digit_ratio, row.entropy) == pytest.approx((5 / len(url), entropy))
    assert (row.suffix, row.suffix_share, row.suffix_blocked_share) == ("org", 0.5, 0)


def test_tree_model_classifies_unseen_urls_without_python_udfs(spark):
    rng = Random(0)
    rows = [(random_url(rng, n % 4 == 0), n % 4 == 0) for n in range(1500)]
    train_df = spark.createDataFrame(
        [*rows[:1000], (None, True), ("", False)], LABELLED_URL_SCHEMA
    )
    urls, labels = zip(*rows[1000:])
    classified_df = classify_urls(
        pages(spark, urls), [], train_url_model(train_df, per_class=300)
    )
    predictions = [
        row.verdict == BLOCK for row in classified_df.orderBy("page_id").collect()
    ]
    assert sum(pred == label for pred, label in zip(predictions, labels)) >= 0.98 * len(
        labels
    )
    assert not re.search(
        "Python|Arrow|UDF",
        classified_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_empty_input_returns_no_rows(spark, untrained):
    assert classify_urls(pages(spark, []), jobs.URL_RULES, untrained).collect() == []


def test_job_blocks_hosts_with_blocked_terms_when_no_rule_matches(spark, data_dir):
    rows = (
        jobs.url_verdicts(spark, str(data_dir / "sf0.1"))
        .filter("rule IS NULL")
        .collect()
    )
    terms = set(jobs.BLOCKED_HOST_TERMS)
    expected_ids = {
        row.page_id for row in rows if terms & set(re.split("[.-]", row.host))
    }
    assert (
        expected_ids
        and {row.page_id for row in rows if row.verdict == BLOCK} == expected_ids
    )
