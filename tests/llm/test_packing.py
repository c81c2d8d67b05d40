"""Tests that packing matches the sequential algorithm, preserves all tokens and places pieces contiguously."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pixledger.llm.packing import (
    PackingPlan,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from pixledger.llm.queries import packed_documents
from pixledger.llm.tokenizing import ID
from tests.comparing import collect_as_dict, sort_rows, rows
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_texts,
)

VARIED_LENGTH_DOCUMENTS = [
    *make_edge_case_documents(9000),
    *((n, " the" * n) for n in range(130)),
    *[(7, generate_text(1, 9))] * 70,
]


def pack_sequentially(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    fills = []
    while large_lengths:
        fills.append(large_lengths.pop())
        if candidates := [
            length for length in large_lengths if length + fills[-1] <= capacity
        ]:
            fills[-1] += large_lengths.pop(len(candidates) - 1)
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidates := [fill for fill in fills if fill + length <= capacity]:
            fills[fills.index(max(candidates))] += length
        else:
            fills.append(length)
    return sorted(fills)


def validate_and_get_fills(placements):
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    assert list(fills) == list(range(len(fills)))
    return sorted(fills.values())


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
def test_plan_matches_sequential_packing(counts):
    placements = [
        (
            run.first_sequence + i // run.each,
            run.first_offset + i % run.each * run.length,
            run.length,
        )
        for run in PackingPlan(counts, 30).placements
        for i in range(run.end_rank - run.first_rank)
    ]
    assert Counter(length for _, _, length in placements) == counts
    assert validate_and_get_fills(placements) == pack_sequentially(
        list(Counter(counts).elements()), 30
    )


def test_plan_size_is_bounded_for_large_corpus():
    plan = PackingPlan(
        {length: 10**12 // length + 7 for length in range(1, 2049)}, 2048
    )
    assert len(plan.placements) < 2048 * 11


def test_rejects_pieces_exceeding_capacity():
    with pytest.raises(ValueError, match="1 to 8"):
        PackingPlan({9: 1}, 8)


@pytest.mark.parametrize("corpus", [[], VARIED_LENGTH_DOCUMENTS])
def test_packs_edge_case_documents(strained, tokenizer, library_tokenizer, corpus):
    expected = []
    for doc_id, text in corpus:
        ids = np.array(
            [*library_tokenizer.encode(text or "", add_special_tokens=False).ids, 0], ID
        )
        ends = range(len(ids), 0, -64)[::-1]
        expected += [
            (doc_id, n, a, b - a, ids[a:b].tobytes())
            for n, (a, b) in enumerate(zip([0, *ends], ends))
        ]

    packed_df = pack_pieces(
        tokenize_into_pieces(documents(strained, corpus), tokenizer, 0, 64), 64
    )
    actual = rows(packed_df)
    assert [row[:5] for row in actual] == sort_rows(expected)
    assert validate_and_get_fills(
        (*row[5:], row[3]) for row in actual
    ) == pack_sequentially([row[3] for row in expected], 64)
    sequences = collect_as_dict(assemble_sequences(packed_df), "sequence_id", "ids")
    assert all(
        sequences[sequence_id].startswith(ids, 4 * offset)
        for *_, ids, sequence_id, offset in actual
    )


def test_sample_packing_preserves_token_ids_with_high_utilization(
    spark, sample, library_tokenizer
):
    ids = {
        n: [*library_tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for n, text in read_sample_texts(sample)
    }
    packed_df = packed_documents(spark, sample)
    for doc_id, start, length, checksum in rows(
        packed_df, "doc_id", "start", "length", "ids_crc32"
    ):
        assert checksum == zlib.crc32(np.array(ids[doc_id][start : start + length], ID))
    fills = validate_and_get_fills(rows(packed_df, "sequence_id", "offset", "length"))
    assert max(fills) == 2048 and sum(fills) > 0.99 * 2048 * len(fills)
