"""Tests for language identification: held-out accuracy and edge case handling."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from pixledger.llm.languages import (
    MAX_NGRAM_LENGTH,
    fit_languages,
    extract_ngram_sets,
    filter_by_language_score,
    kernel_features,
)
from pixledger.llm.queries import predicted_languages
from tests.comparing import rows
from tests.llm.corpora import documents, make_edge_case_documents, generate_text

SYLLABLES = {
    "de": ("sch", "ein", "ung", "keit", "ü", "ver"),
    "ru": ("ст", "но", "при", "ость", "ж"),
    "ja": tuple("のにはを日本"),
}


def test_kernel_approximates_ngram_cosine_similarity():
    texts = [generate_text(1, 40), generate_text(2, 40)]
    a, b = (
        {
            f" {t} "[i : i + n]
            for n in range(1, MAX_NGRAM_LENGTH + 1)
            for i in range(len(t) + 3 - n)
        }
        for t in texts
    )
    left, right = kernel_features(extract_ngram_sets(texts))
    assert left @ right == pytest.approx(
        len(a & b) / (len(a) * len(b)) ** 0.5, abs=0.02
    )


def test_ngram_features_have_no_collisions():
    text = generate_text(1, 20_000, tuple("abcdefghijklmnopqrstuvwxyzж日😀\x00"))
    data = f" {text} ".encode()
    ngrams = {
        data[i : i + n]
        for n in range(1, MAX_NGRAM_LENGTH + 1)
        for i in range(len(data) + 1 - n)
    }
    assert np.count_nonzero(kernel_features(extract_ngram_sets([text]))) == len(ngrams)


def test_filter_keeps_large_texts_unless_multilingual(spark, large_sample):
    labelled = pq.read_table(f"{large_sample}/documents.parquet").to_pylist()
    model = fit_languages(spark.read.parquet(f"{large_sample}/documents.parquet"))
    text_by_lang = {
        lang: "\n".join(row["text"] for row in labelled if row["lang"] == lang)
        for lang in model.languages
    }
    assert min(map(len, text_by_lang.values())) > 2_000_000
    mixed_text = "\n".join(text[:500_000] for text in text_by_lang.values())

    docs = documents(
        spark,
        [(0, mixed_text), *((1, text, lang) for lang, text in text_by_lang.items())],
    )
    filtered_df = filter_by_language_score(docs, model).select(
        "lang", model.classify(col("text")).alias("found")
    )
    predictions = rows(filtered_df, "lang", "found.*")
    assert [row[:2] for row in predictions] == [
        (lang, lang) for lang in model.languages
    ]
    assert all(score > 0.9 for _, _, score in predictions)


def test_matches_exact_kernel_ridge_regression_when_all_sections_are_landmarks(spark):
    def kernel(left_texts, right_texts):
        encoded = [
            [f" {text} ".encode() for text in texts]
            for texts in (left_texts, right_texts)
        ]
        left, right = (
            [{t[i : i + n] for n in range(1, 5) for i in range(len(t))} for t in texts]
            for texts in encoded
        )
        return np.array(
            [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in right] for a in left]
        )

    labelled = [
        (n, generate_text(n, 9, syllables), language)
        for language, syllables in SYLLABLES.items()
        for n in range(6)
    ]
    train = [text for _, text, _ in labelled]
    test = [generate_text("new", 7, syllables) for syllables in SYLLABLES.values()]
    targets = [
        [language == label for label in sorted(SYLLABLES)]
        for _, _, language in labelled
    ]
    expected = kernel(test, train) @ np.linalg.solve(
        kernel(train, train) + 0.3 * np.eye(len(train)), targets
    )
    assert fit_languages(documents(spark, labelled), ridge=0.3).responses(test)[
        1
    ] == pytest.approx(expected, abs=1e-4)


def test_learns_hundreds_of_languages(spark):
    scripts = [
        tuple(chr(0x4E00 + 64 * language + n) for n in range(5))
        for language in range(300)
    ]
    docs = documents(
        spark,
        [
            (n, generate_text(n, 30, scripts[n % 300]), f"made up {n % 300}")
            for n in range(1200)
        ],
    )
    model = fit_languages(docs)
    filtered_df = filter_by_language_score(docs, model)
    assert (
        filtered_df.filter(
            model.classify(col("text"))["lang_pred"] == col("lang")
        ).count()
        == 1200
    )
    with pytest.raises(ValueError, match="more than 299"):
        fit_languages(docs, max_languages=299)


def test_held_out_accuracy(spark, sample):
    labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    }
    predictions = rows(predicted_languages(spark, sample))
    assert [row[0] for row in predictions] == sorted(labels) and all(
        0 <= row[3] <= 1 for row in predictions
    )
    is_correct = [
        language == labels[doc_id]
        for doc_id, held_out, language, _ in predictions
        if held_out
    ]
    assert 0.2 < len(is_correct) / len(labels) < 0.3 and sum(is_correct) > 0.97 * len(
        is_correct
    )


def test_handles_edge_cases_and_class_imbalance(spark):
    labelled = [
        (n, generate_text(n, 30, syllables), language)
        for language, syllables in SYLLABLES.items()
        for n in range(8)
    ]
    labelled += [(n, generate_text(n % 150, 30), "en") for n in range(300)] + [
        (1, "12345", "xx"),
        (2, None, "yy"),
    ]
    model = fit_languages(
        documents(spark, labelled + make_edge_case_documents()),
        rows_per_language=20,
        landmarks=24,
    )
    assert model.languages == ("de", "en", "ja", "ru")

    expected = {
        None: "und",
        "": "und",
        "1 + 2 😀": "und",
        generate_text("new", 5).upper(): "en",
    }
    expected |= {
        "0 " * 200_000 + generate_text("end", 40, syllables): language
        for language, syllables in SYLLABLES.items()
    }
    docs = documents(spark, [(None, text) for text in expected] * 2)
    predictions = rows(
        docs.select("text", model.classify(col("text")).alias("found")),
        "text",
        "found.*",
    )
    assert (
        len(predictions) == 2 * len(expected)
        and {text: language for text, language, _ in predictions} == expected
    )
    assert all(
        score == 0 if language == "und" else score > 0.5
        for _, language, score in predictions
    )

    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns and filtered_df.count() == 8


@pytest.mark.parametrize("corpus, kept", [([], 0), (make_edge_case_documents(), 7)])
def test_unlabelled_corpus_drops_only_texts_without_letters(spark, corpus, kept):
    docs = documents(spark, corpus)
    model = fit_languages(docs)
    assert rows(docs.select(model.classify(col("text")).alias("found")), "found.*") == [
        ("und", 0.0)
    ] * len(corpus)
    assert filter_by_language_score(docs, model).count() == kept
