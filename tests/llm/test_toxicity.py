from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from starloom.llm import jobs
from starloom.llm.toxicity import drop_toxic, train_toxicity
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    apply_random_edits,
    random_words,
)

# Made-up insults used as synthetic toxic terms.
INSULTS = ["grobnik", "snarfle", "dunderpate", "muckwit"]


def text(rng: Random, toxic: bool, length: int = 150) -> str:
    words = random_words(rng, length)
    for _ in range(toxic * length // 50):
        words[rng.randrange(length)] = rng.choice(INSULTS)
    return " ".join(words)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    """Train on a corpus in which a third of the documents are near-duplicates of one toxic text."""
    rng = Random(0)
    rows = [(n, text(rng, n % 5 == 0)) for n in range(200)]
    toxic_template = [*text(rng, True).split(), "innocent", "bystander"]
    rows += [
        (5 * n, " ".join(apply_random_edits(rng, toxic_template, 1)))
        for n in range(100, 200)
    ]
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    edge_case_labels = [
        (-1, 0),
        (-2, 0),
        (-6, 0),
        (-6, 0),
        (-4, None),
        (None, 1),
        (-5, 7),
        (0, 0),
    ]
    docs_df = make_documents(spark, [*rows, *EDGE_CASE_DOCUMENTS])
    return train_toxicity(docs_df, labels(spark, label_rows + edge_case_labels))


def test_drops_unseen_toxic_documents_and_preserves_other_rows(
    spark, small_slices, model
):
    rng = Random(1)
    clean_rows = [
        (n, text(rng, False, length)) for n, length in enumerate([150] * 30 + [30_000])
    ]
    clean_rows += [(40, "an innocent bystander"), *EDGE_CASE_DOCUMENTS]
    toxic_rows = [
        (n, text(rng, True, length))
        for n, length in enumerate([150] * 30 + [30_000], 50)
    ]
    toxic_rows.append((99, text(rng, False, 2000) + " GROBNIK\nMuckwit" * 20))
    docs_df = make_documents(spark, clean_rows + toxic_rows)
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(filtered_df.select("doc_id", "text").collect()) == Counter(
        clean_rows
    )


@pytest.mark.parametrize(
    "verdicts", [[], [(-4, 0)], [(-1, 0), (-2, 1)], [(-4, 0), (-5, 1)]]
)
def test_scores_are_valid_probabilities_with_few_or_no_labels(spark, verdicts):
    docs_df = make_documents(spark, EDGE_CASE_DOCUMENTS)
    scores = docs_df.select(
        train_toxicity(docs_df, labels(spark, verdicts)).score("text")
    ).collect()
    assert len(scores) == len(EDGE_CASE_DOCUMENTS)
    assert all(0 <= score <= 1 for (score,) in scores)


def test_empty_input_returns_no_rows(spark, model):
    assert drop_toxic(make_documents(spark, []), model).collect() == []


def test_job_recall_and_precision_on_held_out_documents(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    scored_df = jobs.toxicity_scores(spark, folder).filter("held_out")
    labelled_df = scored_df.join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"
    )
    confusion_matrix = Counter(labelled_df.select("toxic", "predicted").collect())
    assert confusion_matrix[1, 1] >= 0.75 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
