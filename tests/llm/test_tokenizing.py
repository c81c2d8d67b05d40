"""Tests that encoding and decoding match the `tokenizers` library."""

import hashlib
import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from pixledger.llm import tokenizing
from pixledger.llm.arrays import flatten_bytes
from pixledger.llm.merges import MergeTables
from pixledger.llm.queries import token_round_trip
from pixledger.llm.tokenizing import ID, Vocabulary
from tests.comparing import sort_rows, rows
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_texts,
)

FRAGMENTS = [
    "'s",
    "'ll",
    "'r",
    "'",
    "e",
    " ",
    "  ",
    "\n",
    "　",
    "\x85",
    "\x1c",
    "a",
    "É",
    "7",
    "½",
    "!",
    "😀",
]
FRAGMENTS += ["<|endoftext|>", "<|endof", "text|>"]


@pytest.fixture(scope="module")
def vocabulary(library_tokenizer):
    return Vocabulary(json.loads(library_tokenizer.to_str()))


def encode_to_packed_ids(library_tokenizer, text):
    return np.array(
        library_tokenizer.encode(text or "", add_special_tokens=False).ids, ID
    ).tobytes()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
            "".join
        ),
        min_size=1,
    )
)
def test_arbitrary_texts_match_library_and_round_trip(
    vocabulary, library_tokenizer, texts
):
    first, cached = vocabulary.encode([pa.array(texts)] * 2)
    assert (
        first.to_pylist()
        == cached.to_pylist()
        == [encode_to_packed_ids(library_tokenizer, text) for text in texts]
    )
    assert vocabulary.decode(first).to_pylist() == texts


def test_encoding_is_unaffected_by_full_cache_from_earlier_tasks(
    library_tokenizer, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 200)
    vocabulary = Vocabulary(json.loads(library_tokenizer.to_str()))
    for text in (
        "",
        generate_text(1, 300),
        "x" * 999,
        generate_text(1, 300) + "<|endoftext|>",
        generate_text(2, 300),
    ):
        (ids,) = vocabulary.encode([pa.array([text])])
        assert ids.to_pylist() == [encode_to_packed_ids(library_tokenizer, text)]


def test_verification_distinguishes_correct_speculative_encodings(vocabulary):
    words = flatten_bytes(
        pa.array(
            [
                *generate_text(1, 2000).split(),
                *(char * n for char in "a!0 ." for n in range(1, 70)),
            ]
        )
    )
    merges = vocabulary.merges
    speculative = merges.speculate(*words)
    exact = merges.merge_exactly(*words)
    is_correct = list(
        map(
            np.array_equal,
            *(np.split(ids, offsets[1:-1]) for ids, offsets in (speculative, exact)),
        )
    )
    assert merges.verify(*speculative).tolist() == is_correct
    assert 0.2 < np.mean(is_correct) < 0.95


def test_does_not_emit_tokens_unreachable_by_merges():
    ids = {bytes([value]): value for value in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"abc": 258,
    }
    merges = MergeTables(ids, [(b"b", b"c"), (b"a", b"b"), (b"ab", b"c")])
    assert merges.encode(*flatten_bytes(pa.array(["abc"])))[0].tolist() == [
        ord("a"),
        256,
    ]


def test_decodes_invalid_utf8_and_unknown_ids(vocabulary, library_tokenizer):
    ids = [
        [random.Random(row * 99 + n).randrange(300) for n in range(20)]
        for row in range(50)
    ] + [[50256, 99999, 64]]
    decoded = vocabulary.decode(pa.array([np.array(row, ID).tobytes() for row in ids]))
    assert decoded.to_pylist() == library_tokenizer.decode_batch(
        ids, skip_special_tokens=False
    )


def test_rejects_unsupported_tokenizers(library_tokenizer):
    with pytest.raises(ValueError, match="plain byte-level"):
        Vocabulary(
            json.loads(library_tokenizer.to_str()) | {"normalizer": {"type": "NFC"}}
        )


@pytest.mark.parametrize(
    "corpus",
    [
        [],
        [
            *make_edge_case_documents(),
            (1, "a" * 50_001),
            (2, generate_text(2, 4000).replace(" ", "")),
        ],
    ],
)
def test_edge_case_documents_round_trip(spark, tokenizer, library_tokenizer, corpus):
    encoded_df = documents(spark, corpus).select(
        "doc_id", tokenizer.encode(col("text")).alias("ids")
    )
    expected = [
        (doc_id, encode_to_packed_ids(library_tokenizer, text), text or "")
        for doc_id, text in corpus
    ]
    assert rows(
        encoded_df.withColumn("text", tokenizer.decode(col("ids")))
    ) == sort_rows(expected)


def test_sample_round_trip(spark, sample, library_tokenizer):
    expected = []
    for doc_id, text in read_sample_texts(sample):
        ids = encode_to_packed_ids(library_tokenizer, text)
        expected.append(
            (
                doc_id,
                len(ids) // 4,
                *(hashlib.sha256(data).hexdigest() for data in (ids, text.encode())),
            )
        )
    assert rows(token_round_trip(spark, sample)) == sort_rows(expected)
