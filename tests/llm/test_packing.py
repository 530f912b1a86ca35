from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm import encoding, jobs
from starloom.llm.differencing import balance_bins, pack_bins
from starloom.llm.packing import assemble_sequences, pack_documents, plan_sequences
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents, random_words


def decode_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def group_by_sequence(pieces: list, capacity: int) -> dict[int, list]:
    """Group pieces by sequence in offset order, asserting they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert 0 < piece.length <= capacity - piece.offset
        sequences[piece.sequence_id].append(piece)
    return sequences


def test_differencing_matches_known_partitions():
    assert [load for load, _ in balance_bins([8, 7, 6, 5, 4], 2)] == [14, 16]
    assert [load for load, _ in balance_bins([8, 7, 6, 5, 4], 3)] == [8, 11, 11]


def test_pack_bins_adds_bins_until_within_capacity():
    assert [len(pack_bins([8, 7, 6, 5, 4], capacity)) for capacity in (16, 15, 8)] == [
        2,
        3,
        5,
    ]


@given(
    st.lists(st.integers(1, 100), min_size=1, max_size=80),
    st.sampled_from([1, 10, 100]),
)
def test_plan_assigns_each_token_exactly_once(sizes, min_gap):
    plan = plan_sequences(sizes, 100, min_gap)
    assert all(0 < sum(length for *_, length in sequence) <= 100 for sequence in plan)
    pieces = [piece for sequence in plan for piece in sequence]
    assigned = [
        (chunk, start + i) for chunk, start, length in pieces for i in range(length)
    ]
    assert sorted(assigned) == [
        (chunk, i) for chunk, size in enumerate(sizes) for i in range(size)
    ]
    assert min_gap < 100 or len(pieces) == len(sizes)


@pytest.mark.parametrize("vocabulary", [jobs.PACKING_VOCABULARY, "byte_bpe_50k.json"])
def test_packing_and_assembly_preserve_token_ids(spark, small_slices, vocabulary):
    rng = Random(0)
    vocab_path = jobs.get_vocabulary_path(vocabulary)
    rows = [(n, " ".join(random_words(rng, rng.randrange(50)))) for n in range(150)]
    rows += [
        (200, " ".join(random_words(rng, 9000))),
        (201, "It's ΟΔΟΣ é ́x <|endoftext|> a^"),
    ]
    rows += [
        (202, " ".join(["a"] * 63)),
        *[(203, "one of many")] * 80,
        *EDGE_CASE_DOCUMENTS,
    ]
    packed_df = pack_documents(
        make_documents(spark, rows), vocab_path, 1, 64, least_gap=4, pool_size=100
    )
    pieces = packed_df.collect()

    tokenizer = Tokenizer.from_file(vocab_path)
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    assert Counter(
        (piece.doc_id, piece.doc_tokens, *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(decode_token_ids(piece.ids), piece.start)
    ) == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    )

    sequences = group_by_sequence(pieces, 64)
    for row in assemble_sequences(packed_df, pad_id=7, capacity=64).collect():
        seq_pieces = sequences.pop(row.sequence_id)
        padding = 0 if row.length.bit_count() == 1 else 64 - row.length
        assert (
            decode_token_ids(row.ids)
            == decode_token_ids(b"".join(piece.ids for piece in seq_pieces))
            + [7] * padding
        )
        assert [*row.boundaries, row.length] == [
            0,
            *accumulate(piece.length for piece in seq_pieces),
        ]
    assert not sequences


def test_encoder_cache_eviction_does_not_change_ids(monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_IDS", 100)
    tokenizer = Tokenizer.from_file(jobs.get_vocabulary_path(jobs.PACKING_VOCABULARY))
    encoder = encoding.Encoder(tokenizer.to_str())
    rng = Random(0)
    for text in (" ".join(random_words(rng, 25)) for _ in range(10)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )


def test_empty_input_returns_no_pieces(spark):
    assert jobs.pack_for_training(make_documents(spark, [])).collect() == []


def test_job_limits_padding_and_document_splits(spark, sample):
    docs = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    tokenizer = Tokenizer.from_file(jobs.get_vocabulary_path(jobs.PACKING_VOCABULARY))
    encodings = tokenizer.encode_batch(docs["text"], add_special_tokens=False)
    ids = {
        doc_id: np.array([*encoded.ids, 1], "<u4")
        for doc_id, encoded in zip(docs["doc_id"], encodings)
    }
    pieces = jobs.packed_pieces(spark, sample).collect()
    assert all(
        p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start :][: p.length]) for p in pieces
    )
    assert sum(map(len, ids.values())) > 0.99 * 2048 * len(
        group_by_sequence(pieces, 2048)
    )
    n_within_capacity = sum(len(token_ids) <= 2048 for token_ids in ids.values())
    assert (
        sum(piece.length == piece.doc_tokens for piece in pieces)
        > 0.9 * n_within_capacity
    )
