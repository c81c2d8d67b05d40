"""Tests for the similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pixledger.llm.near_duplicates import (
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_classes,
)
from pixledger.llm.queries import near_duplicate_classes
from pixledger.llm.voronoi import SetSpace
from tests.comparing import collect_as_dict, sort_rows, plan_of, rows
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_texts,
)


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    } - {()}


def all_links(sets, threshold_pct):
    return {
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b), 1)
        and (100 + threshold_pct) * len(a & b) >= threshold_pct * (len(a) + len(b))
    }


def brute_force_near_duplicates(corpus, shingle_size, threshold_pct):
    sets = [shingles(text, shingle_size) for _, text in corpus]
    components = np.arange(len(corpus))
    for i, j in all_links(sets, threshold_pct):
        components[components == components[j]] = components[i]
    for row, (doc_id, _) in enumerate(corpus):
        ids = [
            corpus[member][0]
            for member in np.flatnonzero(components == components[row])
        ]
        yield doc_id, len(sets[row]), min(
            (n for n in ids if n is not None), default=None
        )


def generate_variants(text, count, max_edits):
    for seed in range(count):
        words, rng = text.split(), random.Random(seed)
        for _ in range(rng.randint(0, max_edits)):
            words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
        yield " ".join(words)


def make_near_duplicate_corpus():
    """Yield near-duplicates of one text, sliding windows over another, and clusters that share a passage."""
    chain_words = generate_text("chain", 300).split()
    yield from generate_variants(generate_text("cloud", 80), 50, 4)
    yield from (" ".join(chain_words[start : start + 90]) for start in range(0, 200, 8))
    for cluster in range(12):
        yield from generate_variants(
            f"{generate_text('passage', 25)} {generate_text(cluster, 60, ('a', 'b'))}",
            5,
            2,
        )


@settings(deadline=None)
@given(
    st.lists(st.frozensets(st.integers(0, 11), min_size=1), min_size=1, max_size=60),
    st.integers(50, 100),
)
def test_voronoi_partitioning_finds_all_similar_pairs(sets, threshold_pct):
    space = SetSpace(
        pa.array(
            [np.array(sorted(elements), np.uint64).tobytes() for elements in sets]
        ),
        threshold_pct,
    )
    assert set(space.links(every_link=True)) == all_links(sets, threshold_pct)


def test_handles_edge_cases_and_oversized_regions(strained):
    words = [f"w{n}" for n in range(13)]
    texts = [
        "One two",
        "one\ttwo ",
        "one",
        "one one",
        "one one one",
        "one one one one",
        "É b c",
        "é b c",
        "b c é",
    ]
    texts += [
        *make_near_duplicate_corpus(),
        *(" ".join(words[:end]) for end in (8, 10, 12)),
    ]
    corpus = [*make_edge_case_documents(), *enumerate(texts), (None, "one")]
    assert rows(
        find_similarity_classes(documents(strained, corpus), 3, 80, 8)
    ) == sort_rows(brute_force_near_duplicates(corpus, 3, 80))


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    corpus = list(enumerate(make_near_duplicate_corpus()))
    members_df, pairs_df = find_similar_pairs(documents(spark, corpus), region_sets=16)
    nodes = collect_as_dict(members_df, "doc_id", "node")
    edges = all_links([shingles(text, 5) for _, text in corpus], 80)
    assert rows(pairs_df) == sorted(
        {tuple(sorted((nodes[i], nodes[j]))) for i, j in edges if nodes[i] != nodes[j]}
    )


def test_dropping_few_duplicates_avoids_text_shuffle(spark):
    corpus = [
        (1, generate_text(1, 80)),
        (2, generate_text(1, 80).upper()),
        (3, generate_text(3, 80)),
        (4, None),
        (5, None),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*corpus, (6, corpus[2][1])])
    )
    expected = [
        (doc_id,)
        for doc_id, _, min_id in brute_force_near_duplicates(corpus, 5, 80)
        if doc_id == min_id
    ]
    assert rows(deduplicated_df, "doc_id") == expected
    assert "hashpartitioning" not in plan_of(deduplicated_df)


def test_sample_matches_brute_force(spark, sample):
    assert rows(near_duplicate_classes(spark, sample)) == sort_rows(
        brute_force_near_duplicates(read_sample_texts(sample), 3, 90)
    )
