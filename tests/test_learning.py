"""Tests that evaluate classifiers on holdout data and album clusters by within-cluster sum of squares."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from pixledger.operators import learning
from pixledger.queries.subqueries import COLLECTION_FILES, latest_captions_sql
from pixledger.queries.learning import (
    caption_albums,
    subject_classifier,
    trash_suggestions,
)
from pixledger.schemas import CAPTIONS, CATALOG, METADATA
from pixledger.sources.warehouse import Warehouse
from tests.comparing import assert_matches_sql, collect_as_dict, run_duckdb_query, rows
from tests.libraries import (
    DAY_1,
    make_edge_case_library,
    catalogued,
    create_df,
    write_library,
)

LABEL_QUERIES = {
    subject_classifier: f"""
        SELECT hash, bool_or(regexp_matches(lower(relative_path), 'bird|птиц')) AS label, hash GLOB '[0-3]*' AS held_out
        FROM {COLLECTION_FILES} NATURAL JOIN core_metadata SEMI JOIN core_caption USING (hash) GROUP BY hash
    """,
    trash_suggestions: """
        SELECT hash, bool_and(type = 'trash') AS label, hash GLOB '[0-3]*' AS held_out
        FROM core_tree NATURAL JOIN core_metadata GROUP BY hash
    """,
}


def compute_holdout_auc(scored_df):
    holdout = scored_df.where("held_out").toPandas()
    positives = holdout.label.sum()
    negatives = (~holdout.label).sum()
    return (
        holdout.score.rank()[holdout.label].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)


def test_subject_model_detects_birds_and_scores_unseen_captions(
    spark, large_sample, tmp_path
):
    assert (
        compute_holdout_auc(
            subject_classifier(spark, large_sample, str(tmp_path / "model"))
        )
        >= 0.8
    )
    # Neither synthetic caption contains the search term.
    unseen_df = create_df(
        spark,
        CAPTIONS,
        [("heron", 1, "A heron wading", DAY_1), ("tram", 1, "A tram at dusk", DAY_1)],
    )
    scored_df = learning.score_examples(
        PipelineModel.load(str(tmp_path / "model")),
        learning.tokenize_captions(unseen_df),
    )
    scores = collect_as_dict(scored_df, "hash", "score")
    assert scores["heron"] > scores["tram"]


def test_discard_model_meets_auc_threshold(spark, large_sample):
    assert compute_holdout_auc(trash_suggestions(spark, large_sample)) >= 0.7


@pytest.mark.parametrize("query", LABEL_QUERIES)
def test_model_learns_synthetic_rule_despite_edge_case_rows(spark, tmp_path, query):
    # Synthetic files: heron images are in a bird folder, and long exposures are in the trash.
    library = make_edge_case_library()
    for n in range(600):
        is_bird = n % 3 == 0
        is_blurred = n % 5 == 0
        content_hash = f"{n % 16:x}-{n}"
        path = f"/m/{'Птицы' if is_bird else 'town'}/{n}.jpg"
        exif = json.dumps({"EXIF ExposureTime": "1/4" if is_blurred else "1/250"})
        library[CATALOG].append(
            catalogued(path, "trash" if is_blurred else "collection")
        )
        library[METADATA].append((path, content_hash, exif, None))
        library[CAPTIONS].append(
            (content_hash, 1, f"{'A heron' if is_bird else 'A tram'} at {n % 7}", DAY_1)
        )
    assert compute_holdout_auc(query(spark, write_library(tmp_path, library))) >= 0.95


@pytest.mark.parametrize("library", ["awkward", "blank"])
@pytest.mark.parametrize("query", LABEL_QUERIES)
def test_every_content_hash_is_labelled_and_scored(spark, request, query, library):
    location = request.getfixturevalue(library)
    scored_df = query(spark, location)
    assert_matches_sql(scored_df.drop("score"), location, LABEL_QUERIES[query])
    assert all(0 <= score <= 1 for (score,) in rows(scored_df, "score"))


def test_holdout_labels_do_not_leak_into_training(spark, awkward):
    state = Warehouse(spark, awkward)
    examples_df = learning.build_discard_examples(
        state[CATALOG], state[METADATA], state[CAPTIONS]
    )
    flipped_df = examples_df.withColumn("label", col("label") != col("held_out"))
    scores = [
        collect_as_dict(
            learning.score_examples(learning.train_classifier(input_df), examples_df),
            "hash",
            "score",
        )
        for input_df in (examples_df, flipped_df)
    ]
    assert scores[0] == pytest.approx(scores[1])


def test_discard_features_do_not_leak_zone_or_copy_count(spark):
    catalog = [
        catalogued("/m/a"),
        catalogued("/m/a2"),
        catalogued("/m/trash/b", "trash"),
    ]
    metadata = [
        (path, path.rpartition("/")[2][0], '{"Image Model": "M"}', b"x")
        for path, *_ in catalog
    ]
    inputs = (
        create_df(spark, CATALOG, catalog),
        create_df(spark, METADATA, metadata),
        create_df(spark, CAPTIONS, []),
    )
    tokens = collect_as_dict(
        learning.build_discard_examples(*inputs), "label", "tokens"
    )
    assert tokens[True] == tokens[False]


def cluster_word_sets_into_albums(spark, location):
    words_sql = rf"SELECT hash, regexp_extract_all(lower(caption), '[\pL\p{{Nd}}]+') AS words FROM {latest_captions_sql()}"
    word_sets = {
        row["hash"]: frozenset(row["words"])
        for row in run_duckdb_query(location, words_sql).to_pylist()
    }
    assignments = rows(caption_albums(spark, location))
    assert [row[:2] for row in assignments] == sorted(
        (content_hash, len(words)) for content_hash, words in word_sets.items()
    )
    albums = defaultdict(list)
    for content_hash, n_words, album in assignments:
        assert album in (range(20) if n_words else [None])
        albums[album].append(word_sets[content_hash])
    assert sum(len(set(members)) for members in albums.values()) == len(
        set(word_sets.values())
    )
    return [members for album, members in albums.items() if album is not None]


def scatter(word_sets):
    """Return the sum of squared distances from the word sets' unit vectors to their centroid."""
    totals = Counter()
    for words in word_sets:
        totals.update(dict.fromkeys(words, len(words) ** -0.5))
    return len(word_sets) - sum(total**2 for total in totals.values()) / len(word_sets)


@pytest.mark.parametrize("library", ["sample", "large_sample", "awkward"])
def test_albums_have_lower_sum_of_squares_than_single_cluster(spark, request, library):
    albums = cluster_word_sets_into_albums(spark, request.getfixturevalue(library))
    assert sum(map(scatter, albums)) <= 0.8 * scatter(
        [words for members in albums for words in members]
    )


@pytest.mark.parametrize("captions", [[], ["", "!"], ["one word set", "Set, one word"]])
def test_empty_or_equivalent_captions_yield_at_most_one_album(
    spark, tmp_path, captions
):
    location = write_library(
        tmp_path,
        {CAPTIONS: [(str(n), 1, text, DAY_1) for n, text in enumerate(captions)]},
    )
    assert len(cluster_word_sets_into_albums(spark, location)) <= 1
