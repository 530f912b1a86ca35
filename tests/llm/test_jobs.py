from __future__ import annotations

import pytest

from starloom.llm import jobs
from tests.support.columns import assert_schema

EXPECTED_SCHEMAS = {
    jobs.simhash_groups: "doc_id bigint, fingerprint string, component_id bigint",
    jobs.repeated_passages: "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    jobs.document_token_counts: """doc_id bigint, n_tokens bigint, n_pretokens bigint,
        log_probability double""",
    jobs.embedding_neighbours: "query_id bigint, rank int, vec_id bigint, score double",
    jobs.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    jobs.language_model_scores: """doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint,
        train_tokens bigint, base_score double, score double, perplexity double""",
    jobs.piece_round_trips: """doc_id bigint, n_tokens bigint, ids array<int>,
        decoded_sha256 string, round_trip boolean""",
    jobs.packed_pieces: """doc_id bigint, start bigint, length bigint, ids_crc32 bigint,
        doc_tokens bigint, sequence_id bigint, offset bigint""",
    jobs.url_verdicts: """page_id bigint, host string, path string, rule string, verdict string,
        block_score double""",
}


@pytest.mark.parametrize("job", EXPECTED_SCHEMAS, ids=lambda job: job.__name__)
def test_output_schema(spark, data_dir, job):
    assert_schema(job(spark, str(data_dir / "sf0.001")), EXPECTED_SCHEMAS[job])
