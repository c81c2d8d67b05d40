"""Tests that each pipeline stage handles injected defects and preserves clean documents. The credential is fake."""

import numpy as np
import pytest

import corpus_pipeline
from pixledger.llm.tokenizing import ID
from tests.comparing import rows
from tests.llm.corpora import documents, make_edge_case_documents, generate_text

GERMAN_SYLLABLES = ("sch", "ein", "ung", "keit", "ü", "ver", "zu", "lich")


def test_each_stage_produces_expected_output(spark, tmp_path):
    passage = generate_text("passage", 55)
    original = generate_text("original", 200)
    corpus = [
        (
            (n, generate_text(n, 99, GERMAN_SYLLABLES), "de")
            if n % 3
            else (n, generate_text(n, 99), "en")
        )
        for n in range(20)
    ]
    corpus += [
        (20, original),
        (21, f"{original} more"),
        (22, original.upper()),
        (23, "12 34 !!"),
    ]
    corpus += [
        (24, f"{generate_text(24, 99)}<{passage}>"),
        (25, f"{generate_text(25, 99)}[{passage}]"),
    ]
    corpus += [
        (26, f"{generate_text(26, 99)} password: hunter22"),
        *make_edge_case_documents(),
    ]

    filtered = [row for row in corpus if any(map(str.isalpha, row[1] or ""))]
    deduplicated = [row for row in dict.fromkeys(filtered) if row[0] not in (21, 22)]
    without_repeats = [
        (doc_id, text.replace(passage, ""), *lang)
        for doc_id, text, *lang in deduplicated
    ]
    redacted = [
        (doc_id, text.replace("hunter22", "[REDACTED]"), *lang)
        for doc_id, text, *lang in without_repeats
    ]

    docs = documents(spark, corpus)
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES, (filtered, deduplicated, without_repeats, redacted)
    ):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        expected_df = documents(spark, expected)
        assert docs.dtypes == expected_df.dtypes and rows(docs) == rows(
            expected_df
        ), name
    packed_df = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    assert rows(packed_df.filter("piece = 0"), "doc_id") == rows(docs, "doc_id")


def test_removes_repeated_passages_over_fifty_short_words(spark, tmp_path):
    over_limit = generate_text("over", 51, tuple("abcdé"))
    at_limit = generate_text("fifty", 50, tuple("abcde"))
    shortest = " ".join(generate_text("letters", 51).replace(" ", "")[:51])
    assert len(over_limit.encode()) < 250 and len(shortest) == 101
    unchanged = [
        (1, f"one {at_limit} two"),
        (2, f"three {at_limit} four"),
        (3, at_limit),
        (3, at_limit),
        (4, None),
    ]
    unchanged += [(5, generate_text("once", 200, tuple("abcde")))]
    corpus = [
        (6, f"one {over_limit} two"),
        (7, f"three\n{over_limit}"),
        (8, shortest),
        (8, shortest),
        (9, f"so {'ha ' * 52}end"),
    ]
    result_df = corpus_pipeline.cut_repeated_passages(
        spark, documents(spark, unchanged + corpus), str(tmp_path)
    )
    assert rows(result_df) == rows(
        documents(spark, [*unchanged, (6, "one  two"), (7, "three\n"), (9, "so  end")])
    )


@pytest.mark.parametrize("corpus", [[], [(1, None), (2, ""), (None, " ")]])
def test_handles_empty_tables_and_blank_texts(spark, tmp_path, corpus):
    docs = documents(spark, corpus)
    for name, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs, str(tmp_path)).count() == len(corpus), name


def test_deduplication_breaks_id_and_text_ties_by_remaining_columns(spark, tmp_path):
    docs = documents(
        spark, [(1, generate_text(1, 30), language) for language in ("fr", "de", "en")]
    )
    assert rows(
        corpus_pipeline.collapse_near_duplicates(spark, docs, str(tmp_path)), "lang"
    ) == [("de",)]


def test_sequences_decode_to_retained_texts(spark, tmp_path, library_tokenizer):
    expected = [generate_text(n, 20 + 9 * n) for n in range(40)]
    documents(spark, enumerate([*expected, expected[3], "12 34", None])).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    sequences = rows(corpus_pipeline.training_sequences(spark, str(tmp_path)))
    pieces = [
        piece
        for _, ids, offsets in sequences
        for piece in np.split(np.frombuffer(ids, ID), offsets[1:])
    ]
    assert sorted(
        library_tokenizer.decode(piece[:-1].tolist()) for piece in pieces
    ) == sorted(expected)


def test_end_to_end_retention_rate(spark, sample):
    retained_count = corpus_pipeline.run(spark, sample).filter("piece = 0").count()
    assert (
        0.75
        < retained_count / spark.read.parquet(f"{sample}/documents.parquet").count()
        < 0.95
    )
