"""Tests for connected components, chain resolution and folder similarity against brute-force results."""

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from pixledger.operators import folders, graph
from pixledger.queries.duplicates import linked_folder_groups
from pixledger.schemas import METADATA
from tests.comparing import sort_rows, rows
from tests.libraries import create_df, read_rows


def merge_overlapping_sets(sets):
    """Merge overlapping sets until all groups are disjoint."""
    groups = []
    for members in map(set, sets):
        groups = [g for g in groups if not g & members] + [
            members.union(*(g for g in groups if g & members))
        ]
    return sorted(map(sorted, groups))


def build_metadata_df(spark, folder_hashes):
    files = [
        (f"{folder}/{content_hash}.jpg", str(content_hash), None, None)
        for folder in folder_hashes
        for content_hash in folder_hashes[folder]
    ]
    return create_df(spark, METADATA, files)


def test_connected_components_on_path_star_and_random_graphs(strained):
    rng = random.Random(1)
    edges = [
        *itertools.pairwise(range(120)),
        *((200, leaf) for leaf in range(201, 260)),
        (3, 2),
        (999, 999),
    ]
    edges += [(rng.randint(300, 400), rng.randint(300, 400)) for _ in range(50)]
    labels_df = graph.connected_components(
        strained.createDataFrame(edges, "a int, b int")
    )
    components = defaultdict(list)
    for node, label in rows(labels_df):
        components[label].append(node)
    assert sorted(components.values()) == merge_overlapping_sets(
        edge for edge in edges if edge[0] != edge[1]
    )


def test_long_chain_resolves_in_few_iterations(spark, monkeypatch):
    calls = []
    original_materialize = graph.materialize
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda *args: calls.append(1) or original_materialize(*args),
    )
    chain_df = spark.range(500).select(
        col("id").alias("node"), (col("id") + 1).alias("next")
    )
    edges_df = chain_df.union(
        spark.createDataFrame(
            [(900, 498), (901, None), (902, 901)], "node long, next long"
        )
    )
    expected = [(node, 500, 500 - node) for node in range(500)] + [
        (900, 500, 3),
        (901, 901, 0),
        (902, 901, 1),
    ]
    assert rows(graph.resolve_chains(edges_df)) == expected
    assert len(calls) <= 11


@pytest.mark.parametrize("library", ["sample", "awkward", "blank"])
def test_linked_folder_groups(spark, request, library):
    location = request.getfixturevalue(library)
    folders_by_hash = defaultdict(set)
    for row in read_rows(location, METADATA):
        folders_by_hash[row["hash"]].add(row["abs_filename"].rpartition("/")[0])
    expected = [
        (folder, group[0], len(group))
        for group in merge_overlapping_sets(folders_by_hash.values())
        for folder in group
    ]
    assert rows(linked_folder_groups(spark, location)) == sort_rows(expected)


@pytest.mark.parametrize(
    ("min_shared", "min_similarity"), [(3, 0.5), (1, 0.3), (2, 0.7), (1, 1.0)]
)
def test_overlapping_folders_matches_brute_force(spark, min_shared, min_similarity):
    rng = random.Random(2)
    folder_hashes = {
        f"/f{n:03}": set(
            rng.sample(range(rng.choice([12, 20, 400])), rng.randint(1, 11))
        )
        for n in range(150)
    }
    expected = []
    for a, b in itertools.combinations(folder_hashes, 2):
        shared_count = len(folder_hashes[a] & folder_hashes[b])
        similarity = shared_count / len(folder_hashes[a] | folder_hashes[b])
        if shared_count >= min_shared and similarity >= min_similarity:
            expected.append(
                (
                    a,
                    b,
                    len(folder_hashes[a]),
                    len(folder_hashes[b]),
                    shared_count,
                    similarity,
                )
            )
    assert expected
    assert (
        rows(
            folders.overlapping_folders(
                build_metadata_df(spark, folder_hashes), min_shared, min_similarity
            )
        )
        == expected
    )


def test_images_shared_by_all_folders_generate_no_candidate_pairs(spark, monkeypatch):
    candidate_dfs = []
    original_fn = folders._candidate_pairs
    monkeypatch.setattr(
        folders,
        "_candidate_pairs",
        lambda *args: candidate_dfs.append(original_fn(*args)) or candidate_dfs[-1],
    )
    folder_hashes = {
        f"/f{n:03}": {"logo", "sticker", "placeholder", f"a{n}", f"b{n}"}
        for n in range(500)
    }
    folder_hashes["/twin"] = folder_hashes["/f007"]
    assert rows(
        folders.overlapping_folders(build_metadata_df(spark, folder_hashes))
    ) == [("/f007", "/twin", 5, 5, 5, 1.0)]
    assert candidate_dfs[0].count() == 1


def test_hashes_shared_by_folder_copies_are_compared_as_one_bundle(spark):
    folder_hashes = {f"/copy{n}": {*range(200), f"own{n}"} for n in range(5)}
    metadata_df = build_metadata_df(spark, folder_hashes)
    assert rows(folders._build_hash_bundles(metadata_df), "directory", "pictures") == [
        (name, n) for name in folder_hashes for n in (1, 200)
    ]
    expected = [
        (a, b, 201, 201, 200, 200 / 202)
        for a, b in itertools.combinations(folder_hashes, 2)
    ]
    assert rows(folders.overlapping_folders(metadata_df)) == expected
