from __future__ import annotations

from collections import Counter
from hashlib import sha256
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starloom.llm import jobs, suffix_trees
from starloom.llm.job_sql import REPEATED_PASSAGES_SQL
from starloom.llm.substrings import remove_repeats, deduplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    apply_random_edits,
    random_words,
    split_words,
)


def expected_remaining_words(texts: list[str | None], length: int) -> list[list[str]]:
    """Count all n-grams and return each text's words that no repeated n-gram covers."""
    tokenized = [split_words(text) for text in texts]
    ngrams = [
        [tuple(w[i : i + length]) for i in range(len(w) - length + 1)]
        for w in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    remaining = []
    for words, doc_ngrams in zip(tokenized, ngrams):
        starts = [i for i, ngram in enumerate(doc_ngrams) if counts[ngram] > 1]
        covered = {start + offset for start in starts for offset in range(length)}
        remaining.append([word for i, word in enumerate(words) if i not in covered])
    return remaining


def corpus_with_repeats(length: int) -> list:
    rng = Random(length)
    common, at_threshold, too_short = (
        random_words(rng, n) for n in (length + 9, length, length - 1)
    )
    original = random_words(rng, 300)
    texts = [
        *(
            random_words(rng, rng.randrange(60)) + common + random_words(rng, n % 5)
            for n in range(40)
        ),
        *(apply_random_edits(rng, original, edits) for edits in (0, 1, 5, 20)),
        *(
            [f"a{n}", *passage, f"b{n}"]
            for n in (1, 2)
            for passage in (at_threshold, too_short)
        ),
        ["same"] * (length + 1),
        ["once"] * length,
        random_words(rng, 50) * 2,
        random_words(rng, 20_000),
    ]
    joined_texts = (
        "".join(word + rng.choice([" ", "\n", " \t"]) for word in text)
        for text in texts
    )
    return [*enumerate(joined_texts), *EDGE_CASE_DOCUMENTS]


@pytest.mark.parametrize(
    ("length", "group_size"), [(35, 1 << 19), (35, 200), (10, 200), (1, 200)]
)
def test_removes_exactly_the_repeated_ngrams(spark, small_slices, length, group_size):
    rows = corpus_with_repeats(length)
    expected = [
        (
            doc_id,
            len(split_words(text)),
            len(split_words(text)) - len(remaining),
            *remaining,
        )
        for (doc_id, text), remaining in zip(
            rows, expected_remaining_words([text for _, text in rows], length)
        )
    ]
    cleaned = remove_repeats(make_documents(spark, rows), length, group_size).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, *split_words(row.text))
        for row in cleaned
    ]
    assert Counter(actual) == Counter(expected)
    assert all(
        sum(end - start for start, end in row.removed_spans) == row.n_removed
        for row in cleaned
    )


def test_deduplication_preserves_whitespace_and_schema(spark):
    rows = [
        (1, " keep\tthis a b c\nand  that "),
        (2, "a b c"),
        (3, None),
        (4, " "),
        (5, "x\n\ny"),
    ]
    docs_df = make_documents(spark, rows)
    deduplicated_df = deduplicate_substrings(docs_df, min_words=3)
    assert deduplicated_df.dtypes == docs_df.dtypes
    actual = {row.doc_id: row.text for row in deduplicated_df.collect()}
    assert actual == {1: " keep\tthis and  that ", 3: None, 4: " ", 5: "x\n\ny"}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize("listed", [1000, 10])
def test_prefixes_are_extended_until_no_group_is_oversized(spark, monkeypatch, listed):
    """Use skewed input: a third of the suffixes share a prefix and another third are duplicates."""
    monkeypatch.setattr(suffix_trees, "_LISTED_PREFIXES", listed)
    rng = Random(0)
    passage = " ".join(f"p{n}" for n in range(12))
    texts = [
        " ".join(f"of the {word}" for word in random_words(rng, 50, 10**6))
        for _ in range(100)
    ]
    texts += [passage] * 2500
    keys = np.arange(len(texts))
    batch = pa.record_batch(
        {"id_key": keys, "text_key": 0 * keys, "base": 0 * keys, "text": texts}
    )
    shape = suffix_trees.TreeShape(depth=10)
    plan = suffix_trees.plan_prefixes(
        spark.createDataFrame(pa.table(batch)), shape, 500
    )
    suffixes, prefixes = suffix_trees.suffixes_by_prefix(batch, shape, plan)
    assert len(plan.crowded) <= listed
    assert suffixes["settled"].sum() == 7500
    assert np.bincount((prefixes % plan.groups).astype(int)).max() < 2 * 500


def test_job_hashes_remaining_text(spark, sample):
    docs = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    remaining_texts = map(" ".join, expected_remaining_words(docs["text"], 35))
    digests = (sha256(text.encode()).hexdigest() for text in remaining_texts)
    actual = (
        jobs.repeated_passages(spark, sample).select("doc_id", "kept_sha256").collect()
    )
    assert sorted(actual) == sorted(zip(docs["doc_id"], digests))


def test_job_matches_reference_sql(spark, tmp_path, data_dir):
    docs = pq.read_table(data_dir / "sf0.001" / "documents.parquet").to_pydict()
    rows = [
        *zip(docs["doc_id"], docs["text"]),
        (None, "again " * 36),
        *EDGE_CASE_DOCUMENTS,
    ]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    with duckdb.connect() as conn:
        conn.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").create_view(
            "documents"
        )
        expected = conn.sql(REPEATED_PASSAGES_SQL).fetchall()
    assert Counter(jobs.repeated_passages(spark, str(tmp_path)).collect()) == Counter(
        expected
    )
