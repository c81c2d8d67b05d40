"""Tests that Hilbert curve packing preserves all tokens, needs no padding and groups related documents."""

import itertools
import zlib
from collections import Counter

import numpy as np
import pytest

from pixledger.llm import curve_packing
from pixledger.llm.curve_packing import pack_along_curve
from pixledger.llm.hilbert import hilbert_keys
from pixledger.llm.packing import assemble_sequences
from pixledger.llm.queries import curve_packed_documents
from pixledger.llm.tokenizing import ID
from tests.comparing import records, rows
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_texts,
)


def validate_and_sort_pieces(pieces, capacity):
    """Assert that the pieces fill their sequences without padding, and return them sorted by sequence and offset."""
    ordered = sorted(
        records(pieces), key=lambda piece: (piece["sequence_id"], piece["offset"])
    )
    lengths = Counter()
    for piece in ordered:
        assert piece["offset"] == lengths[piece["sequence_id"]] and piece["length"] > 0
        lengths[piece["sequence_id"]] += piece["length"]
    partial_lengths = [length for length in lengths.values() if length != capacity]
    assert list(lengths) == list(range(len(lengths)))
    assert sum(partial_lengths) < capacity and all(
        length.bit_count() == 1 for length in partial_lengths
    )
    assert [piece["curve_key"] for piece in ordered] == sorted(
        piece["curve_key"] for piece in ordered
    )
    return ordered


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packs_every_sample_token_exactly_once(spark, sample, library_tokenizer):
    ids_by_doc = {
        n: [*library_tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for n, text in read_sample_texts(sample)
    }
    packed_counts = Counter()
    for piece in validate_and_sort_pieces(curve_packed_documents(spark, sample), 2048):
        token_ids, start = ids_by_doc[piece["doc_id"]], packed_counts[piece["doc_id"]]
        checksum = zlib.crc32(np.array(token_ids[start : start + piece["length"]], ID))
        assert (piece["start"], piece["doc_tokens"], piece["ids_crc32"]) == (
            start,
            len(token_ids),
            checksum,
        )
        packed_counts[piece["doc_id"]] += piece["length"]
    assert packed_counts == {n: len(token_ids) for n, token_ids in ids_by_doc.items()}


@pytest.mark.parametrize(("capacity", "end_id"), [(2048, 1), (100, 70_000)])
def test_edge_case_documents_round_trip_through_sequences(
    strained, tokenizer, library_tokenizer, capacity, end_id
):
    corpus = [*make_edge_case_documents(), *((n, "a copy") for n in range(200))]
    pieces = pack_along_curve(
        documents(strained, corpus), tokenizer, end_id, capacity, range_tokens=9000
    )
    stream = b"".join(
        ids for _, ids in rows(assemble_sequences(pieces), "sequence_id", "ids")
    )
    stream = iter(np.frombuffer(stream, ID).tolist())
    first_pieces = [
        piece
        for piece in validate_and_sort_pieces(pieces, capacity)
        if piece["start"] == 0
    ]
    unpacked = Counter(
        (piece["doc_id"], *itertools.islice(stream, piece["doc_tokens"]))
        for piece in first_pieces
    )
    encoded = (
        (n, *library_tokenizer.encode(text or "", add_special_tokens=False).ids, end_id)
        for n, text in corpus
    )
    assert unpacked == Counter(encoded) and next(stream, None) is None


def test_layout_is_independent_of_partitions_and_ranges(spark, tokenizer):
    corpus = [(n, generate_text(n % 70, n % 50)) for n in range(300)]
    baseline = pack_along_curve(documents(spark, corpus, 1), tokenizer, 1, 64)
    assert rows(baseline) == rows(
        pack_along_curve(
            documents(spark, corpus, 5), tokenizer, 1, 64, range_tokens=900
        )
    )


def test_adjacent_documents_mostly_share_a_topic(spark, tokenizer):
    topics = [generate_text(f"topic {topic}", 25).split() for topic in range(10)]
    rng = np.random.default_rng(0)
    corpus = [(n, " ".join(rng.choice(topics[n % 10], 200))) for n in range(500)]
    pieces = validate_and_sort_pieces(
        pack_along_curve(documents(spark, corpus), tokenizer, 1), 2048
    )
    topic_order = [piece["doc_id"] % 10 for piece in pieces if piece["start"] == 0]
    assert (
        np.mean([left == right for left, right in itertools.pairwise(topic_order)])
        > 0.85
    )


def test_skewed_curve_key_is_split_across_ranges(spark):
    skewed = spark.range(60_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 5, id) AS curve_key", "10 AS doc_tokens"
    )
    sizes = dict(
        curve_packing._assign_ranges(skewed, 30, 600_000)
        .groupBy("range")
        .count()
        .collect()
    )
    assert sorted(sizes) == list(range(30)) and max(sizes.values()) < 3000


def test_empty_input_returns_no_pieces(spark, tokenizer):
    assert rows(pack_along_curve(documents(spark, []), tokenizer, 1)) == []
