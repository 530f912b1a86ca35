from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

import corpus_pipeline
from starloom.llm.tasks import stored
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents, random_words
from tests.llm.test_toxicity import labels, text


def write_input_tables(spark, folder, rows, label_rows) -> str:
    docs_df = make_documents(spark, rows).selectExpr(
        "*", "CAST(length(text) AS long) AS n_chars"
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    labels(spark, label_rows).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = Random(0)
    passage, long_text = (
        " ".join(random_words(rng, length, 10**6)) for length in (60, 9000)
    )
    rows = [(n, text(rng, toxic=n % 4 == 0)) for n in range(100)]
    rows += [(101, long_text), (102, long_text.upper()), (103, long_text + " and more")]
    rows += [
        (104, f"{rows[1][1][::-1]}\n{passage}"),
        (105, f"{passage} {rows[2][1][::-1]}"),
    ]
    rows += [(106, passage), *EDGE_CASE_DOCUMENTS]
    folder = write_input_tables(
        spark, tmp_path, rows, [(n, int(n % 4 == 0)) for n in range(100)]
    )

    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    snapshots = [Counter(rows)]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        previous_df = docs_df
        docs_df = stored(stage(spark, docs_df, folder), name)
        assert docs_df.dtypes == previous_df.dtypes
        snapshots.append(Counter(docs_df.select("doc_id", "text").collect()))
    raw, non_toxic, deduplicated, trimmed = snapshots

    assert {doc_id for doc_id, _ in raw - non_toxic} == set(range(0, 100, 4))
    assert {doc_id for doc_id, _ in non_toxic - deduplicated} == {
        102,
        103,
        -1,
        -2,
        -6,
        None,
    }
    assert {doc_id for doc_id, _ in deduplicated - trimmed} == {104, 105, 106}
    assert set(trimmed - deduplicated) == {
        (104, rows[1][1][::-1] + "\n"),
        (105, rows[2][1][::-1]),
    }
    assert docs_df.filter("NOT n_chars <=> length(text)").isEmpty()

    first_pieces = corpus_pipeline.run(spark, folder).filter("start = 0").collect()
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(
        doc_id for doc_id, _ in trimmed
    )


def test_cli_writes_padded_sequences_and_refuses_to_overwrite(spark, tmp_path):
    folder = write_input_tables(spark, tmp_path, [(1, "two words")], [])
    output = f"{tmp_path}/sequences"
    corpus_pipeline.main([folder, output, "--pad-id", "7"])
    with pytest.raises(SystemExit):
        corpus_pipeline.main([folder, output])
    (sequence,) = spark.read.parquet(output).collect()
    assert np.frombuffer(sequence.ids, "<u4")[2:].tolist() == [1] + [7] * 2045


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_pipeline_handles_empty_and_null_input(spark, tmp_path, rows):
    pieces_df = corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, rows, [])
    )
    assert pieces_df.select("doc_id", "length").collect() == [(None, 1)] * len(rows)
