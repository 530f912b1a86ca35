from __future__ import annotations

from collections import Counter
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from starloom.llm import arrays, jobs, merge_rules
from starloom.llm.piece_codec import PieceCodec, segment_words
from starloom.llm.pieces import SCORE_UNIT, PieceTable
from starloom.llm.token_counts import count_tokens, count_pretoken_pieces, token_totals
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents, random_words
from tests.llm.piece_models import (
    BPE,
    UNIGRAM,
    serialize_model,
    random_pieces,
    random_texts,
)

ROWS = [
    (1, "Information informs the informal informant, informally."),
    (2, "def f(x):\n" + " " * 37 + "return x  # ====================================="),
    (3, "Привет, мир! 日本語のテキスト ｆｕｌｌ 𝔘 <s> <0x41>"),
    (4, " ".join(random_words(Random(0), 3000))),
    (5, "".join(Random(0).choices("acgt", k=20_000)) + " " * 1001 + "the" * 999),
    *EDGE_CASE_DOCUMENTS,
]


@pytest.fixture(scope="module")
def unigram_model(piece_model, tmp_path_factory) -> str:
    """Write a unigram model with the BPE model's vocabulary and synthetic log-probabilities."""
    processor = SentencePieceProcessor(piece_model)
    rng = Random(0)
    normal_ids = range(processor.piece_to_id("<0xFF>") + 1, len(processor))
    scores = {
        processor.id_to_piece(piece_id): -rng.uniform(4, 14) for piece_id in normal_ids
    }
    path = tmp_path_factory.mktemp("models") / "unigram.model"
    path.write_bytes(serialize_model(UNIGRAM, scores))
    return str(path)


@pytest.fixture(scope="module")
def best_path(unigram_model):
    """Provide a reference Viterbi search that returns the score and token IDs of a full text."""
    processor = SentencePieceProcessor(model_file=unigram_model)
    table = PieceTable(Path(unigram_model).read_bytes())
    sorted_ids = sorted(table.scores_by_id, key=table.scores_by_id.get)
    piece_to_id = {table.spellings[piece_id]: piece_id for piece_id in sorted_ids}

    def viterbi_search(text: str | None) -> tuple[int, list[int]]:
        data = processor.normalize(text or "").replace("▁", " ").encode()
        best = [(0, 0, None)]
        for end in range(1, len(data) + 1):
            suffixes = (
                (n, piece_to_id.get(data[end - n : end]))
                for n in range(1, min(end, 64) + 1)
            )
            matches = [
                (n, piece_id) for n, piece_id in suffixes if piece_id is not None
            ]
            best.append(
                max(
                    (best[end - n][0] + table.scores_by_id[p], n, p) for n, p in matches
                )
            )
        ids, end = [], len(data)
        while end:
            ids.append(best[end][2])
            end -= best[end][1]
        return best[-1][0], ids[::-1]

    return viterbi_search


def test_unigram_ids_match_viterbi_and_round_trip(
    spark, small_slices, unigram_model, best_path
):
    codec = PieceCodec(spark, unigram_model)
    processor = SentencePieceProcessor(unigram_model)
    encoded_df = make_documents(spark, ROWS).select(
        "text", codec.encode("text").alias("ids")
    )
    rows = encoded_df.withColumn("decoded", codec.decode("ids")).collect()
    assert len(rows) == len(ROWS)
    for text, ids, decoded in rows:
        assert ids == best_path(text)[1]
        assert decoded == processor.decode(ids) == (text or "")


def test_decode_handles_invalid_ids_and_incomplete_utf8(spark, piece_model):
    processor = SentencePieceProcessor(piece_model)
    hello_ids = processor.encode("Hello there")
    lead_byte_id = processor.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [1, *hello_ids, None, -5, 10**6, 2],
        [*hello_ids, lead_byte_id],
    ]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    decoded = ids_df.select(PieceCodec(spark, piece_model).decode("ids")).collect()
    assert [row[0] for row in decoded] == ["", "", "Hello there", "Hello there�"]


def test_unigram_counts_match_viterbi(spark, small_slices, unigram_model, best_path):
    paths = [(doc_id, *best_path(text)) for doc_id, text in ROWS]
    counts_df = count_tokens(make_documents(spark, ROWS), unigram_model)
    actual = counts_df.select("doc_id", "log_probability", "n_tokens").collect()
    assert Counter(actual) == Counter(
        (doc_id, score * SCORE_UNIT, len(ids)) for doc_id, score, ids in paths
    )


def test_bpe_ids_and_counts_match_sentencepiece(spark, small_slices, piece_model):
    codec = PieceCodec(spark, piece_model)
    processor = SentencePieceProcessor(piece_model)
    counts_df = count_tokens(make_documents(spark, ROWS), piece_model, keep=["text"])
    encoded_df = counts_df.select("text", "n_tokens", codec.encode("text").alias("ids"))
    rows = encoded_df.withColumn("decoded", codec.decode("ids")).collect()
    assert len(rows) == len(ROWS)
    for text, n_tokens, ids, decoded in rows:
        assert ids == processor.encode(text or "")
        assert (n_tokens, decoded) == (len(ids), text or "")


@pytest.mark.parametrize("seed", range(20))
@pytest.mark.parametrize("kind", [UNIGRAM, BPE], ids=["unigram", "bpe"])
def test_ids_match_sentencepiece_for_random_vocabularies(monkeypatch, kind, seed):
    """The BPE cases cover tied ranks and pieces that outrank their constituent pieces."""
    monkeypatch.setattr(merge_rules, "_MEMORY_BITS", 6)
    rng = Random(seed)
    pieces = random_pieces(rng)
    sample_score = rng.randrange if kind == BPE else rng.uniform
    model = serialize_model(kind, {piece: -sample_score(1, 12) for piece in pieces})
    processor = SentencePieceProcessor(model_proto=model)
    table = PieceTable(model)
    texts = random_texts(rng, pieces)

    unique_pretokens, indices, offsets = table.pretokens(pa.array(texts, pa.binary()))
    ids_by_pretoken = arrays.to_list_array(
        *segment_words(table, unique_pretokens)
    ).to_pylist()
    assert count_pretoken_pieces(table, unique_pretokens)[0].tolist() == list(
        map(len, ids_by_pretoken)
    )
    assert (
        list(map(table.search_alone, unique_pretokens.to_pylist())) == ids_by_pretoken
    )
    # Ignore order for unigram models: permutations score equally, so rounding breaks the tie.
    normalize = sorted if kind == UNIGRAM else list
    for text, (start, end) in zip(texts, pairwise(offsets), strict=True):
        ids = [
            piece_id
            for index in indices[start:end]
            for piece_id in ids_by_pretoken[index]
        ]
        assert normalize(ids) == normalize(processor.encode(text))
        assert processor.decode(ids) == text


def test_rejects_bpe_model_with_missing_base_characters():
    with pytest.raises(ValueError, match="letters"):
        PieceTable(serialize_model(BPE, {"▁": -1, "a": -2, "ab": -3}))


@pytest.mark.parametrize("hashes", [[], [0, 1, 2, 2**63], [5, 2**64 - 1]])
def test_sorted_hash_index_matches_binary_search(hashes):
    table = np.array(hashes, np.uint64)
    keys = np.array([[0, 1, 2, 3], [5, 2**63, 2**64 - 2, 2**64 - 1]], np.uint64)
    assert np.array_equal(
        arrays.SortedHashIndex(table).locate(keys), arrays.locate(keys, table)
    )


def test_token_totals_aggregates_by_group(spark, piece_model):
    totals = token_totals(
        make_documents(spark, ROWS), piece_model, by=["counts"]
    ).collect()
    encoded = SentencePieceProcessor(piece_model).encode(
        [text or "" for _, text in ROWS]
    )
    assert totals == [("extra", len(ROWS), sum(map(len, encoded)))]


def test_empty_input_returns_no_counts_or_ids(spark, piece_model):
    empty_df = make_documents(spark, [])
    assert count_tokens(empty_df, piece_model).collect() == []
    assert (
        empty_df.select(PieceCodec(spark, piece_model).encode("text")).collect() == []
    )


def test_jobs_match_sentencepiece_on_every_document(spark, sample, piece_model):
    docs = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    expected = dict(
        zip(docs["doc_id"], SentencePieceProcessor(piece_model).encode(docs["text"]))
    )
    round_trips_df = jobs.piece_round_trips(spark, sample).filter("round_trip")
    assert dict(round_trips_df.select("doc_id", "ids").collect()) == expected
    counts = (
        jobs.document_token_counts(spark, sample).select("doc_id", "n_tokens").collect()
    )
    assert dict(counts) == {doc_id: len(ids) for doc_id, ids in expected.items()}
