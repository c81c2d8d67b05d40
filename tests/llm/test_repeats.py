"""Tests for suffix arrays and repeated passage detection against brute-force implementations."""

import hashlib
import random
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pixledger.llm.queries import repeated_passages
from pixledger.llm.repeats import find_repeats, remove_repeats
from pixledger.llm.suffix_arrays import lcp_array, group_equal_strings, suffix_array
from tests.comparing import sort_rows, rows
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_texts,
)


def brute_force_repeats(corpus, min_length):
    texts = [(text or "").encode() for _, text in corpus]
    windows = [
        [
            hash(text[start : start + min_length])
            for start in range(len(text) - min_length + 1)
        ]
        for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), text, doc_windows in zip(corpus, texts, windows):
        repeat_mask = np.zeros(len(text), bool)
        for start in (
            start for start, window in enumerate(doc_windows) if counts[window] > 1
        ):
            repeat_mask[start : start + min_length] = True
        spans = [match.span() for match in re.finditer(b"\x01+", repeat_mask.tobytes())]
        retained = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        yield doc_id, len(text), [start for start, _ in spans], [
            end for _, end in spans
        ], retained


def brute_force_passages(corpus, min_length, words):
    texts = [(text or "").encode() for _, text in corpus]
    word_spans = [
        [word.span() for word in re.finditer(rb"\S+", text)] for text in texts
    ]
    windows = [
        [(first[0], last[1]) for first, last in zip(doc_spans, doc_spans[words - 1 :])]
        for doc_spans in word_spans
    ]
    counts = Counter(
        text[start:end]
        for text, doc_windows in zip(texts, windows)
        for start, end in doc_windows
    )
    for (doc_id, _, starts, ends, _), text, doc_windows in zip(
        brute_force_repeats(corpus, min_length), texts, windows
    ):
        repeat_mask = np.zeros(len(text), bool)
        for start, end in [
            *zip(starts, ends),
            *(span for span in doc_windows if counts[text[slice(*span)]] > 1),
        ]:
            repeat_mask[start:end] = True
        spans = [match.span() for match in re.finditer(b"\x01+", repeat_mask.tobytes())]
        yield doc_id, [start for start, _ in spans], [end for _, end in spans]


def assert_equals_brute_force(spark, corpus, min_length, shard_bytes, words):
    repeats_df = find_repeats(documents(spark, corpus), min_length, shard_bytes, words)
    assert collect_repeats(repeats_df) == sort_rows(
        brute_force_repeats(corpus, min_length)
    )
    passages = rows(repeats_df, "doc_id", "passages.start", "passages.end")
    assert passages == sort_rows(brute_force_passages(corpus, min_length, words))


def collect_repeats(repeats_df):
    return rows(repeats_df, "doc_id", "n_bytes", "spans.start", "spans.end", "kept")


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"a", b"ab" * 9, b"\0" * 11])).map(
        b"".join
    ),
    st.integers(1, 50),
)
def test_suffix_array_and_common_prefixes(text, depth):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data, depth)
    assert order.tolist() == sorted(
        range(len(text)), key=lambda start: text[start : start + depth]
    )
    prefixes = [b"", *(text[start : start + depth] for start in order)]
    assert lcp_array(data, order, depth).tolist() == [
        len(commonprefix(pair)) for pair in pairwise(prefixes)
    ]

    rng = random.Random(depth)
    offsets = np.array(rng.sample(range(len(text)), len(text) * 3 // 4), np.int64)
    lengths = np.array(
        [
            min(rng.choice([1, 3, depth]), depth, len(text) - offset)
            for offset in offsets
        ],
        np.int64,
    )
    groups = group_equal_strings(order, lcp_array(data, order, depth), offsets, lengths)
    strings = [
        text[offset : offset + length] for offset, length in zip(offsets, lengths)
    ]
    assert len(set(zip(strings, groups))) == len(set(strings)) == len(set(groups))


@pytest.mark.parametrize("shard_bytes", [1, 2**19])
def test_handles_edge_cases_and_boundary_lengths(strained, shard_bytes):
    passage = generate_text("shared", 200)
    long_text = generate_text("long copy", 30_000)
    texts = [
        f"<{passage[:400]}>",
        f"[{passage[:400]}]",
        f"<{passage[500:899]}>",
        f"[{passage[500:899]}]",
    ]
    texts += [
        "a" * 400,
        "b" * 401,
        "cd" * 70_000,
        f"{generate_text(1, 99)}|{generate_text(1, 99)}",
        generate_text(2, 50),
        generate_text(2, 50),
    ]
    texts += [long_text, f"é{long_text[:90_000]}é{long_text[90_000:]}"]
    texts += [
        f"{generate_text(n, 30)} {generate_text(3, 90)} {n}" for n in range(10, 310)
    ]
    texts += [f"{n} {generate_text(4, 51)} {n}" for n in range(2)] + [
        f"{n} {generate_text(5, 50)} {n}" for n in range(2)
    ]
    corpus = [*make_edge_case_documents(), *enumerate(texts), (10, long_text)]
    assert_equals_brute_force(strained, corpus, 400, shard_bytes, words=51)


def test_dense_overlapping_repeats(spark):
    corpus = [
        (n, "".join(random.Random(n).choices("ab\0", (5, 2, 1), k=n)))
        for n in range(200)
    ]
    assert collect_repeats(
        find_repeats(documents(spark, corpus), 17, 500)
    ) == sort_rows(brute_force_repeats(corpus, 17))


def test_dense_word_repeats_with_shared_prefixes_and_suffixes(spark):
    corpus = [
        (n, "".join(random.Random(n).choices("ab \n", (9, 4, 5, 1), k=n)))
        for n in range(200)
    ]
    assert_equals_brute_force(spark, corpus, 19, 500, words=4)


def test_sample_matches_brute_force(spark, sample):
    corpus = read_sample_texts(sample)
    passage_bytes = {
        doc_id: sum(ends) - sum(starts)
        for doc_id, starts, ends in brute_force_passages(corpus, 400, 51)
    }
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(starts),
            hashlib.sha256(retained).hexdigest(),
            passage_bytes[doc_id],
        )
        for doc_id, size, starts, _, retained in brute_force_repeats(corpus, 400)
    ]
    assert rows(repeated_passages(spark, sample)) == sort_rows(expected)


def test_removal_preserves_valid_utf8_and_other_columns(spark):
    passage = generate_text("shared", 99)
    unchanged = [(4, None), (5, ""), (None, "short")]
    docs = documents(
        spark,
        [(1, f"xé{passage}üy"), (2, f"vĩ{passage}äw"), (3, f"{passage}\n"), *unchanged],
    )
    assert rows(remove_repeats(docs)) == rows(
        documents(spark, [(1, "xy"), (2, "vw"), *unchanged])
    )
