"""Language identification using kernel ridge regression with a string kernel.

The kernel of two texts is the number of distinct byte n-grams they share, of every length up to `MAX_NGRAM_LENGTH`,
normalized so that a text's kernel with itself is 1. The Nystroem method restricts the solution to the span of a few
landmark texts, which reduces training to one small linear system with a right-hand side per language.

Binary presence features saturate: a long enough text contains incidental n-grams from every language, and each counts
as much as one that occurs on every line. The kernel therefore compares sections of bounded length, in both training
and scoring. The sections cover the whole text and are weighted by their fraction of its letters.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    get,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    xxhash64,
)

from pixledger.llm.arrays import find_sorted, from_binary_array, run_offsets
from pixledger.llm.corpus import materialize_and_cleanup, sanitized_text
from pixledger.sources.scratch import releasing_scratch

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4

_SECTION_CHARACTERS = 4096
# Block shape for the dense matrix products in training, which have one column per landmark n-gram.
_BATCH_ROWS, _BATCH_COLUMNS = 64, 2**15
# Scoring batches sections so that the feature matrix multiplied by the weights fits in this many cells.
_MAX_SCORE_CELLS = 2**21
_TRAINING_TASKS = 16
_MIN_LANDMARKS = 2


def _grams(text: str) -> np.ndarray:
    # UTF-8 never uses byte 255, so each symbol is a non-zero byte and up to four pack into a unique 32-bit code.
    symbols = np.frombuffer(f" {text.lower()} ".encode(), np.uint8) + np.uint32(1)
    ngrams_by_length = [symbols]
    for prefix_length in range(1, MAX_NGRAM_LENGTH):
        ngrams_by_length.append(
            ngrams_by_length[-1][:-1] << 8 | symbols[prefix_length:]
        )
    return _union_ngrams(ngrams_by_length)


def _union_ngrams(ngram_arrays: list[np.ndarray]) -> np.ndarray:
    codes = np.sort(np.concatenate(ngram_arrays))
    return codes[run_offsets(codes)[:-1]]


def extract_ngram_sets(texts: list[str]) -> list[np.ndarray]:
    """Return the sorted, distinct n-gram codes of each lowercased text. The codes are collision-free."""
    return [_grams(text) for text in texts]


def kernel_features(
    ngram_sets: list[np.ndarray], columns: np.ndarray | None = None
) -> np.ndarray:
    """Build feature rows whose inner products give the kernel restricted to the sorted n-grams `columns` (default: all)."""
    columns = _union_ngrams(ngram_sets) if columns is None else columns
    features = np.zeros((len(ngram_sets), len(columns)), np.float32)
    for row, ngrams in zip(features, ngram_sets):
        indices = find_sorted(columns, ngrams)
        row[indices[indices >= 0]] = len(ngrams) ** -0.5
    return features


def _column_blocks(landmarks: list[np.ndarray]) -> list[np.ndarray]:
    columns = _union_ngrams(landmarks)
    return np.split(columns, range(_BATCH_COLUMNS, len(columns), _BATCH_COLUMNS))


def _compute_kernel(
    ngram_sets: list[np.ndarray], landmarks: list[np.ndarray]
) -> np.ndarray:
    kernel = np.zeros((len(ngram_sets), len(landmarks)))
    for columns in _column_blocks(landmarks):
        basis = kernel_features(landmarks, columns)
        for start in range(0, len(ngram_sets), _BATCH_ROWS):
            rows = slice(start, start + _BATCH_ROWS)
            kernel[rows] += kernel_features(ngram_sets[rows], columns) @ basis.T
    return kernel


def _split_sections(text: str) -> Iterator[str]:
    """Split a text into equal-length sections that overlap so that no n-gram is lost at a boundary."""
    num_sections = len(text) // _SECTION_CHARACTERS + 1
    boundaries = (len(text) * i // num_sections for i in range(num_sections + 1))
    return (
        text[start : end + MAX_NGRAM_LENGTH - 1] for start, end in pairwise(boundaries)
    )


@cache
def _letter_table() -> np.ndarray:
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))


def _count_letters(text: str) -> int:
    return np.count_nonzero(
        _letter_table().take(np.frombuffer(text.encode("utf-32-le"), "<u4"))
    )


def _weighted_sections(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the sections that contain letters, each one's text index, and its fraction of that text's letters."""
    sections = [
        (section, row, _count_letters(section))
        for row, text in enumerate(texts)
        for section in _split_sections(text)
    ]
    rows, letter_counts = (
        np.array([(row, count) for _, row, count in sections if count], np.int64)
        .reshape(-1, 2)
        .T
    )
    return (
        [section for section, _, count in sections if count],
        rows,
        letter_counts / np.bincount(rows, letter_counts)[rows],
    )


def _split_batches(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    return (
        batch[start : start + _BATCH_ROWS]
        for batch in batches
        for start in range(0, len(batch), _BATCH_ROWS)
    )


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. `weights` is landmark features times coefficients, with a row per entry of the sorted `grams`."""

    languages: tuple[str, ...]
    grams: np.ndarray
    weights: np.ndarray

    def classify(self, text: Column) -> Column:
        """Return a struct with the most likely language of the whole text, `lang_pred`, and a `score` from 0 to 1.

        The score is that language's fraction of the total positive response. Ties are broken by language name. Texts
        that are null or contain no letters get 'und' with score 0, as does every text if the model has no languages.
        Sections of a long text are weighted by letter count, so the score does not decrease with length.
        """

        @arrow_udf("lang_pred string, score double")
        def classify_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                self._classify(texts.fill_null("").to_pylist())
                for texts in _split_batches(batches)
            )

        return classify_texts(make_valid_utf8(text))

    def _classify(self, texts: list[str]) -> pa.StructArray:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            rows, responses = self.responses(texts)
            clipped = np.maximum(responses, 1e-12)
            predictions[rows] = np.array(self.languages, object)[
                responses.argmax(axis=1)
            ]
            scores[rows] = clipped.max(axis=1) / clipped.sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), pa.array(scores)],
            ["lang_pred", "score"],
        )

    def responses(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of texts with letters and their per-language responses, using one matrix product per batch."""
        sections, rows, section_weights = _weighted_sections(texts)
        responses = np.zeros((len(texts), len(self.languages)))
        batch_size = max(_MAX_SCORE_CELLS // len(self.grams), 1)
        for start in range(0, len(sections), batch_size):
            batch = slice(start, start + batch_size)
            section_responses = (
                kernel_features(extract_ngram_sets(sections[batch]), self.grams)
                @ self.weights
            )
            np.add.at(
                responses, rows[batch], section_weights[batch, None] * section_responses
            )
        return (scored_rows := np.unique(rows)), responses[scored_rows]


@releasing_scratch()
def fit_languages(
    docs: DataFrame,
    rows_per_language: int = 2000,
    landmarks: int = 256,
    ridge: float = 0.01,
    max_languages: int = 2000,
) -> LanguageModel:
    """Fit a one-vs-rest model for every label, using rows with a non-null `lang` and at least one letter in `text`.

    Training uses at most `rows_per_language` distinct texts per label, sampled by hash. Landmarks are divided evenly
    among the languages, with at least two each. Model size grows quadratically with the number of languages, so more
    than `max_languages` labels raise an error; labels are never dropped.
    """
    labelled_df = docs.select(
        "doc_id", col("lang").cast("string"), sanitized_text().alias("text")
    )
    labelled_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    counts = dict(
        labelled_df.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} distinct values")
    languages = tuple(sorted(counts))
    if not languages:
        return LanguageModel((), np.zeros(0, np.uint32), np.zeros((0, 0), np.float32))

    sample_df = materialize_and_cleanup(
        _balanced_sample(labelled_df, languages, counts, rows_per_language),
        "language-sample",
    )
    landmarks_per_language = max(landmarks // len(languages), _MIN_LANDMARKS)
    landmark_sets = _collect_ngrams(
        sample_df.orderBy("place", "label").limit(
            landmarks_per_language * len(languages)
        )
    )
    moments = _kernel_moments(sample_df, landmark_sets, len(languages))

    lhs = (
        moments[:, : len(landmark_sets)]
        + ridge * _compute_kernel(landmark_sets, landmark_sets)
        + 1e-6 * np.eye(len(landmark_sets))
    )
    coefficients = np.linalg.solve(lhs, moments[:, len(landmark_sets) :]).astype(
        np.float32
    )
    weights = [
        kernel_features(landmark_sets, columns).T @ coefficients
        for columns in _column_blocks(landmark_sets)
    ]
    return LanguageModel(languages, _union_ngrams(landmark_sets), np.vstack(weights))


def _collect_ngrams(df: DataFrame) -> list[np.ndarray]:
    """For each row of a small DataFrame, collect the n-gram set of the section with the most letters."""

    @arrow_udf("binary")
    def pack_ngrams(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _split_batches(batches):
            top_sections = [
                max(_split_sections(text), key=_count_letters)
                for text in texts.to_pylist()
            ]
            yield pa.array(
                [ngrams.tobytes() for ngrams in extract_ngram_sets(top_sections)]
            )

    packed = (
        df.select(pack_ngrams("text").alias("grams"))
        .toArrow()["grams"]
        .combine_chunks()
    )
    ngrams, offsets = from_binary_array(packed, np.uint32)
    return np.split(ngrams, offsets[1:-1])


def _balanced_sample(
    labelled_df: DataFrame,
    languages: tuple[str, ...],
    counts: dict[str, int],
    size: int,
) -> DataFrame:
    """Return a stratified sample as (label, text, place).

    Each language is first downsampled to about twice `size`, so the window never has to rank all of a large language.
    """
    label = (array_position(lit(list(languages)), col("lang")) - 1).cast("int")
    fractions = lit([2 * size / counts[language] for language in languages])
    uniform_hash = pmod(xxhash64("doc_id", "text"), lit(2**52)) / 2**52
    rank = row_number().over(Window.partitionBy("label").orderBy(xxhash64("text")))
    return (
        labelled_df.filter(uniform_hash < get(fractions, label))
        .select(label.alias("label"), "text")
        .distinct()
        .withColumn("place", rank)
        .filter(col("place") <= size)
        .repartition(_TRAINING_TASKS)
    )


def _kernel_moments(
    sample_df: DataFrame, landmarks: list[np.ndarray], num_labels: int
) -> np.ndarray:
    """Return [K'WK | K'WY], where K is the section-landmark kernel, W the section weights and Y the one-hot labels."""

    def sum_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((len(landmarks), len(landmarks) + num_labels))
        for batch in batches:
            sections, rows, section_weights = _weighted_sections(
                batch["text"].to_pylist()
            )
            kernel = _compute_kernel(extract_ngram_sets(sections), landmarks)
            moments += (kernel.T * section_weights) @ np.hstack(
                [kernel, np.eye(num_labels)[batch["label"].to_numpy()[rows]]]
            )
        yield pa.record_batch({"moments": [moments.tobytes()]})

    partial_sums = (
        sample_df.coalesce(_TRAINING_TASKS)
        .mapInArrow(sum_partition_moments, "moments binary")
        .collect()
    )
    return sum(np.frombuffer(row.moments) for row in partial_sums).reshape(
        len(landmarks), -1
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose language score exceeds `min_score`, preserving all columns.

    A model with no languages cannot score texts, so in that case only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(sanitized_text().rlike(r"\p{L}"))
    return docs.filter(model.classify(col("text"))["score"] > min_score)
