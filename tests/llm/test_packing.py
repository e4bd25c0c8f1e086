"""Tests that packing preserves all tokens, follows the sum-of-squares rule and wastes little space."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from cinegrove.llm import queries
from cinegrove.llm.packing import OpenSequences, assemble_sequences, pack_documents
from cinegrove.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_ids,
    documents,
    generate_words,
    token_ids,
)


def assert_contiguous_packing(pieces, capacity: int) -> int:
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps: dict) -> int:
        return sum(count**2 for gap, count in Counter(gaps.values()).items() if gap)

    rng = random.Random(3)
    sequences = OpenSequences(20)
    gaps = {}
    for length in rng.choices(range(2, 21), k=600):
        candidate_costs = [
            sum_of_squares(gaps | {n: gap - length})
            for n, gap in gaps.items()
            if gap >= length
        ]
        sequence_id, offset = sequences.place(length)
        assert (sequence_id in gaps) == bool(
            candidate_costs
        ) and offset == 20 - gaps.get(sequence_id, 20)
        gaps[sequence_id] = 20 - offset - length
        assert not candidate_costs or sum_of_squares(gaps) == min(candidate_costs)
    with pytest.raises(ValueError, match="21 tokens"):
        sequences.place(21)


def test_preserves_all_tokens_of_edge_case_long_and_duplicate_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        " ".join(generate_words(0, 40_000)),
    ]
    texts += [" ".join(generate_words(seed, seed)) for seed in range(60)]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    packed_df = pack_documents(
        documents(spark, rows), sequence_length=64, documents_per_group=20
    )
    pieces = packed_df.collect()
    assert_contiguous_packing(pieces, 64)

    expected = Counter()
    for doc_id, text in rows:
        ids = token_ids(text)
        ends = range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)
        starts = [0, *ends]
        expected.update(
            (doc_id, n, starts[n], *ids[starts[n] : end]) for n, end in enumerate(ends)
        )
    assert (
        Counter((p.doc_id, p.piece, p.start, *as_ids(p.ids)) for p in pieces)
        == expected
    )

    sequences = {
        row.sequence_id: as_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[p.sequence_id][p.offset :][: p.length] == as_ids(p.ids)
        for p in pieces
    )
    repacked_df = pack_documents(
        documents(spark, rows[::-1], 5), None, 64, documents_per_group=20
    )
    assert Counter(repacked_df.collect()) == Counter(pieces)


def test_null_id_rows_are_distributed_evenly_regardless_of_input_order(spark):
    rows = [(None, " ".join(generate_words(seed, 5))) for seed in range(400)]
    pieces, repacked_pieces = (
        pack_documents(
            documents(spark, input_rows, num_tasks), documents_per_group=100
        ).collect()
        for input_rows, num_tasks in ((rows, 3), (rows[::-1], 2))
    )
    group_sizes = Counter(piece.sequence_id >> 32 for piece in pieces)
    assert len(group_sizes) == 4 and max(group_sizes.values()) < 130
    assert Counter(repacked_pieces) == Counter(pieces)


def test_job_produces_near_optimal_sequence_count(spark, larger_data_dir):
    docs = read_corpus_table(spark, larger_data_dir, "documents").collect()
    tokens_by_doc = {doc.doc_id: np.array(token_ids(doc.text), "<u4") for doc in docs}
    pieces = queries.sequence_packing(spark, larger_data_dir).collect()
    lengths = defaultdict(int)
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        lengths[piece.doc_id] += piece.length
    assert lengths == {doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()}
    assert (
        assert_contiguous_packing(pieces, 2048) <= 1.005 * sum(lengths.values()) / 2048
    )


def test_empty_input_returns_no_rows(spark):
    assert assemble_sequences(pack_documents(documents(spark, []))).collect() == []
