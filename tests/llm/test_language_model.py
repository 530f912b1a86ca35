from __future__ import annotations

from collections import Counter
from itertools import pairwise
from math import log10
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import jobs, word_classes
from starloom.llm.language_model import train_language_model
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    random_words,
    split_words,
)
from tests.support.compare import assert_same_rows

END_TOKEN = None
PARTS_OF_SPEECH = [
    ["the", "a"],
    ["cat", "dog", "owl", "fox"],
    ["sees", "hears", "likes"],
]


def tokenize(text: str | None) -> list:
    return [*split_words(text, fold_case=True), END_TOKEN]


def get_word_classes(model, words) -> dict:
    word_units = dict(model.vocabulary.selectExpr("string(word)", "unit").collect())
    words = [word for word in words if word is not END_TOKEN]
    fallback_units = model.lexicon().look_up(
        pa.array([word.encode() for word in words])
    )[0]
    return {END_TOKEN: 0} | {
        w: int(model.classes[word_units.get(w) or unit])
        for w, unit in zip(words, fallback_units)
    }


@pytest.mark.parametrize("broadcast_words", [20, 1000])
def test_scores_match_reference_implementation(spark, small_slices, broadcast_words):
    rng = Random(0)
    train_rows = [
        *((n, " ".join(random_words(rng, 80 * n))) for n in range(12)),
        *EDGE_CASE_DOCUMENTS,
    ]
    rows = [
        *train_rows,
        (50, "w1 W2 unheard of"),
        (51, " ".join(random_words(rng, 5000, 900))),
    ]
    model = train_language_model(
        make_documents(spark, train_rows), 5, sweeps=1, broadcast_words=broadcast_words
    )

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    classes = get_word_classes(
        model, {word for _, text in rows for word in tokenize(text)}
    )
    class_sequences = {text: [0, *map(classes.get, tokenize(text))] for _, text in rows}
    transitions = Counter(
        bigram for _, text in train_rows for bigram in pairwise(class_sequences[text])
    )
    class_counts = Counter(classes[token] for token in counts.elements())
    total = counts.total()

    def expected_row(doc_id, text) -> dict:
        score = base_score = 0
        for token, (prev_class, curr_class) in zip(
            tokenize(text), pairwise(class_sequences[text])
        ):
            prior = (class_counts[curr_class] + 1) / (total + 5)
            score += log10(
                (transitions[prev_class, curr_class] + 5 * prior)
                / (class_counts[prev_class] + 5)
            )
            if token is not END_TOKEN:
                score += log10(
                    max(counts[token] - 0.5, 0.5) / (class_counts[curr_class] + 0.5)
                )
            base_score += log10(
                (counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1))
            )
        return {
            "doc_id": doc_id,
            "n_tokens": len(tokenize(text)),
            "n_known": sum(token in counts for token in tokenize(text)),
            "train_tokens": total,
            "base_score": base_score,
            "score": score,
            "perplexity": 10 ** (-score / len(tokenize(text))),
        }

    assert_same_rows(
        model.score(make_documents(spark, rows)), [expected_row(*row) for row in rows]
    )


def test_exchange_clustering_separates_parts_of_speech(spark):
    rng = Random(0)
    texts = [" ".join(map(rng.choice, PARTS_OF_SPEECH * 20)) for _ in range(30)]
    model = train_language_model(make_documents(spark, enumerate(texts)), class_count=8)
    classes = get_word_classes(
        model, {word for words in PARTS_OF_SPEECH for word in words}
    )
    class_sets = [{classes[word] for word in words} for words in PARTS_OF_SPEECH]
    assert sum(map(len, class_sets)) == len(set().union(*class_sets))
    rows = [(1, "the cat sees a dog hears"), (2, "cat the a hears sees dog")]
    fluent, shuffled = (
        model.score(make_documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert fluent.base_score == pytest.approx(shuffled.base_score)
    assert 10 * fluent.perplexity < shuffled.perplexity


def test_frequent_words_are_clustered_regardless_of_broadcast_limit(spark):
    # The synthetic words share a suffix, so only context distinguishes the two groups.
    groups = {
        prefix: [f"{prefix}{n}-same" for n in (*range(4500), "long" * 20)]
        for prefix in "ab"
    }
    texts = [
        f"{prefix} {word} {prefix}{prefix} " * 20
        for prefix in groups
        for word in groups[prefix]
    ]
    docs_df = make_documents(spark, enumerate(texts))
    scores = []
    for broadcast_words in (100, 1 << 17):
        model = train_language_model(
            docs_df, 9, sweeps=1, broadcast_words=broadcast_words
        )
        scores.append(
            [row.score for row in model.score(docs_df).orderBy("doc_id").collect()]
        )
        classes = get_word_classes(model, groups["a"] + groups["b"])
        assert {classes[word] for word in groups["a"]}.isdisjoint(
            map(classes.get, groups["b"])
        )
        assert (
            model.vocabulary.select("unit").dropna().distinct().count()
            == len(texts) + 4
        )
    assert scores[0] == pytest.approx(scores[1])


def test_find_best_classes_matches_brute_force():
    rng = np.random.default_rng(0)
    stream = np.pad(rng.zipf(1.5, 3000) % 15, 1)
    classes = np.append(0, rng.integers(1, 5, 14))

    def count_transitions(assignment: np.ndarray) -> np.ndarray:
        class_ids = assignment[stream]
        return np.bincount(5 * class_ids[:-1] + class_ids[1:], minlength=25).reshape(
            5, 5
        )

    contexts = word_classes.pack_contexts(
        pa.table(word_classes.pack_bigrams(stream, 1))
    )
    actual = word_classes.find_best_classes(
        contexts.to_batches()[0][1:], classes, count_transitions(classes)
    )
    for unit in range(1, 15):
        trials = (
            np.where(np.arange(15) == unit, target, classes) for target in range(1, 5)
        )
        expected = 1 + np.argmax(
            [word_classes.log_likelihood(count_transitions(trial)) for trial in trials]
        )
        assert actual[unit - 1] == expected


def test_model_trained_on_empty_input_has_no_known_tokens(spark):
    model = train_language_model(make_documents(spark, []))
    assert model.score(make_documents(spark, [])).collect() == []
    for row in model.score(make_documents(spark, EDGE_CASE_DOCUMENTS)).collect():
        assert (row.n_known, row.train_tokens, row.base_score) == (
            0,
            0,
            pytest.approx(0),
        )
        assert row.perplexity == pytest.approx(48)


def test_job_beats_baseline_on_held_out_documents(spark, sample):
    held_out_df = jobs.language_model_scores(spark, sample).filter("held_out")
    score, base_score, n_tokens = (
        held_out_df.groupBy().sum("score", "base_score", "n_tokens").first()
    )
    assert (score - base_score) / n_tokens > 0.2
