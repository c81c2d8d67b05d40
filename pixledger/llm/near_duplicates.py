"""Near-duplicate detection using an exact metric-space similarity join on word shingles.

Two documents are linked if their shingle sets have a Jaccard similarity of at least `percent`. Documents with identical
sets share one `node`. Nodes are grouped into regions around pivots, and regions are split into overlapping Voronoi
cells, first across tasks and then within each task, until pairwise comparison within a cell is cheap.

Unrelated texts are all at distance 1, so randomly sampled pivots would not partition the corpus. The initial pivots
are therefore chosen by prefix filtering: two linked sets must share one of their rarest shingles (Bayardo, Ma and
Srikant 2007). A set is assigned only to the regions of those shingles' pivots, and most sets are assigned to none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from pixledger.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    text_slices,
)
from pixledger.llm.corpus import (
    document_key,
    with_document_key,
    materialize_and_cleanup,
)
from pixledger.llm.dealing import apply_to_groups
from pixledger.llm.shingles import Shingler
from pixledger.llm.voronoi import NUM_PIVOTS, SetSpace
from pixledger.operators.graph import connected_components
from pixledger.operators.skew import compute_salt_count, salted_join
from pixledger.sources.scratch import keeping_scratch, releasing_scratch

WORDS, PERCENT = 5, 80
MAX_REGION_SETS = 256

# A set's prefix extends past the minimum required length by one spare shingle per this many shingles in the set.
_SHINGLES_PER_SPARE = 16
# A set adds one unit of weight to its region's size per this many shingles.
_SHINGLES_PER_WEIGHT = 4096
_PLACEMENT_SCHEMA = "region long, node binary, weight long, shingles binary, cells array<long>, linked_pivot binary"


def find_similarity_classes(
    docs: DataFrame,
    words: int = WORDS,
    percent: int = PERCENT,
    region_sets: int = MAX_REGION_SETS,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) per row: its shingle count and the smallest id in its connected component.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Texts that are null or contain no words are
    never linked. Null ids are ignored when choosing the smallest id. `region_sets` does not affect the result.
    """
    return _compute_classes(docs, words, percent, region_sets).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """Keep the row with the smallest id in each class from `find_similarity_classes`, preserving all columns.

    Ties between rows with the same id and text go to the row whose other columns sort first as JSON. The texts are
    joined only with the materialized keys of the rows to drop, so they are not shuffled as long as those keys fit
    within Spark's broadcast threshold.
    """
    key_counts = (
        _compute_classes(docs, words, percent, MAX_REGION_SETS)
        .groupBy("document", "first")
        .count()
    )
    duplicate_keys = materialize_and_cleanup(
        key_counts.filter(~col("first") | (col("count") > 1)).drop("count"), "contested"
    )
    keyed_df = with_document_key(docs)
    tied_keys = duplicate_keys.filter("first")
    deduplicated_df = keyed_df.join(duplicate_keys, "document", "left_anti")
    if not tied_keys.isEmpty():
        first_row = min_by("row", to_json(col("row").dropFields("text")))
        deduplicated_df = deduplicated_df.union(
            keyed_df.join(tied_keys, "document", "left_semi")
            .groupBy("document")
            .agg(first_row)
        )
    return deduplicated_df.select("row.*")


def find_similar_pairs(
    docs: DataFrame,
    words: int = WORDS,
    percent: int = PERCENT,
    region_sets: int = MAX_REGION_SETS,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's (doc_id, n_shingles, node), and every link (a, b) between distinct nodes, with a < b.

    Empty sets have a null node. Unlike `find_similarity_classes`, this takes O(n^2) time and space for n near-duplicates.
    """
    profiles, links = _similarity_join(
        docs, words, percent, region_sets, every_link=True
    )
    pairs = links.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
    return profiles.select("doc_id", "n_shingles", "node"), pairs


@releasing_scratch()
def _compute_classes(
    docs: DataFrame, words: int, percent: int, region_sets: int
) -> DataFrame:
    profiles, links = _similarity_join(
        docs, words, percent, region_sets, every_link=False
    )
    node_salt_count = compute_salt_count(profiles, ["node"], region_sets, stored=True)
    members = salted_join(
        profiles,
        connected_components(links),
        ["node"],
        "left",
        spread_by=["document"],
        slices=node_salt_count,
    )
    component = coalesce("component", "node", "document").alias("component")
    members = materialize_and_cleanup(
        members.select("document", "doc_id", "n_shingles", component), "components"
    )

    min_doc = F.min(struct(col("doc_id").isNull(), "doc_id", "document"))
    representatives = members.groupBy("component").agg(min_doc.alias("lowest"))
    component_salt_count = compute_salt_count(
        members, ["component"], region_sets, stored=True
    )
    classes = salted_join(
        members,
        representatives,
        ["component"],
        spread_by=["document"],
        slices=component_salt_count,
    ).select(
        "document",
        "doc_id",
        "n_shingles",
        col("lowest.doc_id").alias("component_id"),
        (col("lowest.document") == col("document")).alias("first"),
    )
    with keeping_scratch():
        return materialize_and_cleanup(classes, "classes")


def _similarity_join(
    docs: DataFrame, words: int, percent: int, region_sets: int, every_link: bool
) -> tuple[DataFrame, DataFrame]:
    if words < 1 or not 0 < percent <= 100 or region_sets < 4:
        raise ValueError(
            "words must be positive, percent 1 to 100 and region_sets at least 4"
        )
    texts = docs.select(
        document_key().alias("document"), "doc_id", col("text").cast("binary")
    )
    shingler = Shingler.fit(texts, words)

    @arrow_udf("binary")
    def compute_shingle_sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            to_binary_array(*shingler.sets(chunk))
            for batch in batches
            for chunk in text_slices(batch)
        )

    profiles = texts.select(
        "document", "doc_id", _shingle_profile(shingler, percent).alias("set")
    )
    profiles = materialize_and_cleanup(
        profiles.select("document", "doc_id", "set.*"), "profiles"
    )
    weight = least(
        ceil(col("n_shingles") / _SHINGLES_PER_WEIGHT), lit(region_sets // 4)
    ).alias("weight")
    sets = texts.join(
        _assign_initial_regions(profiles, percent), "document"
    ).dropDuplicates(["document"])
    sets = materialize_and_cleanup(
        sets.select(
            "regions", "node", weight, compute_shingle_sets("text").alias("shingles")
        ),
        "sets",
    )
    members = sets.select(
        explode("regions").alias("region"), "node", "weight", "shingles"
    )
    return profiles, _join_within_regions(members, percent, region_sets, every_link)


def _shingle_profile(shingler: Shingler, percent: int) -> Column:
    """Return a struct with each shingle set's size, its 128-bit digest as `node`, and its prefix as `rarest`.

    The prefix holds more of the set's rarest shingles than a linked set can be missing.
    """

    def build_profiles(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingler.sets(texts)
        sizes = np.diff(offsets)
        nodes = [
            xxh3_128_digest(shingle_set) if len(shingle_set) else None
            for shingle_set in np.split(shingles, offsets[1:-1])
        ]
        prefix_lengths = np.minimum(
            sizes, (100 - percent) * sizes // 100 + 1 + sizes // _SHINGLES_PER_SPARE
        )
        prefixes = pa.ListArray.from_arrays(
            lengths_to_offsets(prefix_lengths),
            shingles[concat_ranges(offsets[:-1], prefix_lengths)].view(np.int64),
        )
        return pa.StructArray.from_arrays(
            [sizes, pa.array(nodes, "binary"), prefixes],
            ["n_shingles", "node", "rarest"],
        )

    @arrow_udf("n_shingles long, node binary, rarest array<long>")
    def profile_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            build_profiles(chunk) for batch in batches for chunk in text_slices(batch)
        )

    return profile_texts("text")


@releasing_scratch()
def _assign_initial_regions(profiles: DataFrame, percent: int) -> DataFrame:
    """Return (document, node, n_shingles, regions) for one document per set that shares enough prefix shingles.

    Linked sets share more prefix shingles than the smaller set has spares. Each set can therefore ignore that many of
    its most frequent prefix shingles, which filters out boilerplate shared with unrelated documents.

    A shingle's pivot is the node with the lowest hash among those with it in their prefix. Near-duplicates have the
    same pivot for most shingles, so each set is assigned to few regions. A hash collision only makes regions larger.
    """
    representative = F.min(struct("document", "n_shingles", "rarest")).alias("first")
    nodes = profiles.filter(col("node").isNotNull()).groupBy("node").agg(representative)
    nodes = materialize_and_cleanup(
        nodes.select("node", xxhash64("node").alias("hash"), "first.*"), "nodes"
    )
    postings = nodes.select("hash", explode("rarest").alias("shingle"))
    pivots = postings.groupBy("shingle").agg(
        F.min("hash").alias("pivot"), F.count("*").alias("holders")
    )
    shared_postings = salted_join(
        postings, pivots.filter("holders > 1"), ["shingle"], spread_by=["hash"]
    )
    node_pivots = shared_postings.groupBy("hash").agg(
        sort_array(collect_list(struct("holders", "pivot"))).alias("shared")
    )
    num_spares = floor(col("n_shingles") * percent / (100 * _SHINGLES_PER_SPARE))
    regions = array_distinct(
        F.slice("shared.pivot", 1, (size("shared") - num_spares).cast("int"))
    ).alias("regions")
    candidates = nodes.join(node_pivots, "hash").filter(size("shared") > num_spares)
    with keeping_scratch():
        return materialize_and_cleanup(
            candidates.select("document", "node", "n_shingles", regions),
            "first-regions",
        )


def _join_within_regions(
    members: DataFrame, percent: int, region_sets: int, every_link: bool
) -> DataFrame:
    """Return the links (a, b) within each region. Regions larger than `region_sets` are first split across tasks."""
    bounded_dfs, link_dfs = [], []
    for depth in count():
        region_sizes = members.groupBy("region").agg(F.sum("weight").alias("load"))
        oversized_regions = materialize_and_cleanup(
            region_sizes.filter(col("load") > region_sets), "crowded-regions"
        )
        if oversized_regions.isEmpty():
            bounded_dfs.append(members)
            break
        salt_count = compute_salt_count(members, ["region"], stored=True)
        with_load = _join_region_info(members, oversized_regions, salt_count)
        bounded_dfs.append(
            with_load.filter(col("load").isNull()).select(members.columns)
        )

        assignments = materialize_and_cleanup(
            _assign_voronoi_cells(
                with_load.filter(col("load").isNotNull()), depth, percent, region_sets
            ),
            "cells",
        )
        assignments = assignments.withColumn(
            "linked_pivot", when(lit(not every_link), col("linked_pivot"))
        )
        link_dfs.append(
            assignments.select(
                col("node").alias("a"), col("linked_pivot").alias("b")
            ).dropna()
        )
        with_split_stats = _join_region_info(
            assignments,
            materialize_and_cleanup(
                _evaluate_split(assignments, region_sets), "splits"
            ),
            salt_count,
        )
        bounded_dfs.append(
            _tile_block_pairs(with_split_stats.filter(~col("separated"))).select(
                members.columns
            )
        )
        cells = with_split_stats.filter("separated").withColumn(
            "cell", explode("cells")
        )
        members = cells.withColumn("region", xxhash64("region", "cell")).select(
            members.columns
        )

    def self_join_region(region: pa.Table) -> pa.Table:
        region = region.sort_by("node")
        pairs = SetSpace(region["shingles"].combine_chunks(), percent).links(every_link)
        a, b = np.array(list(pairs), np.int64).reshape(-1, 2).T
        return pa.table({"a": region["node"].take(a), "b": region["node"].take(b)})

    region_links = apply_to_groups(
        reduce(DataFrame.unionByName, bounded_dfs),
        "region",
        region_sets,
        self_join_region,
        "a binary, b binary",
    )
    return reduce(DataFrame.unionByName, link_dfs, region_links)


def _join_region_info(
    members: DataFrame, region_info: DataFrame, salt_count: Column
) -> DataFrame:
    return salted_join(
        members, region_info, ["region"], "left", spread_by=["node"], slices=salt_count
    )


def _assign_voronoi_cells(
    members: DataFrame, depth: int, percent: int, region_sets: int
) -> DataFrame:
    """Assign members of oversized regions to Voronoi cells by comparing them with the region's pivots, block by block.

    `cells` lists the cells a member is assigned to. `linked_pivot` is one pivot per region, set for all members linked
    to it directly or through another pivot. Those members are known to be in the same class, so they do not need to be
    compared with each other.
    """

    def assign_cells(block: pa.Table) -> pa.Table:
        block = block.sort_by([("is_pivot", "descending"), ("node", "ascending")])
        rows = np.arange(len(block))
        num_pivots = block["is_pivot"].to_numpy().sum()
        in_cell, is_linked = SetSpace(
            block["shingles"].combine_chunks(), percent
        ).locate(rows, rows[:num_pivots])
        hub_pivot = is_linked[:num_pivots].sum(axis=0).argmax()
        pivot_indices = pa.array(
            np.full(len(block), hub_pivot),
            mask=~is_linked[:, is_linked[hub_pivot]].any(axis=1),
        )
        cells = pa.ListArray.from_arrays(
            lengths_to_offsets(in_cell.sum(axis=1)), np.nonzero(in_cell)[1]
        )
        new_columns = {
            "cells": cells,
            "linked_pivot": block["node"].take(pivot_indices),
        }
        return pa.table({name: block[name] for name in columns} | new_columns)[
            num_pivots:
        ]

    columns = "region", "node", "weight", "shingles"
    node_hash = xxhash64("node", lit(depth))
    num_blocks = ceil(col("load") / region_sets)
    min_weight_member = F.min(struct("weight", node_hash, "node", "shingles")).alias(
        "pivot"
    )
    pivots = members.groupBy("region", "load", pmod(node_hash, lit(NUM_PIVOTS))).agg(
        min_weight_member
    )
    pivots = pivots.select(
        "region", "pivot.*", explode(sequence(lit(0), num_blocks - 1)).alias("block")
    )
    partitioned_df = members.select(
        *columns,
        pmod(node_hash, num_blocks).alias("block"),
        lit(False).alias("is_pivot"),
    )
    partitioned_df = partitioned_df.union(pivots.select(*columns, "block", lit(True)))
    return partitioned_df.groupBy("region", "block").applyInArrow(
        assign_cells, _PLACEMENT_SCHEMA
    )


def _evaluate_split(assignments: DataFrame, region_sets: int) -> DataFrame:
    """Return, per region, whether its cells at least halve the pair count, and the half-size block counts to use if not."""
    cell_sizes = (
        assignments.select("region", explode("cells").alias("cell"), "weight")
        .groupBy("region", "cell")
        .sum("weight")
    )
    pair_counts = cell_sizes.groupBy("region").agg(
        F.sum(col("sum(weight)") ** 2).alias("pairs")
    )
    unlinked_weight = F.sum(
        when(col("linked_pivot").isNull(), col("weight")).otherwise(0)
    )
    unlinked_blocks, linked_blocks = (
        ceil(2 * weight / region_sets)
        for weight in (unlinked_weight, F.sum("weight") - unlinked_weight)
    )
    region_sizes = assignments.groupBy("region").agg(
        F.sum("weight"), unlinked_blocks, unlinked_blocks + linked_blocks
    )
    region_sizes = region_sizes.toDF("region", "load", "loose_blocks", "blocks")
    return region_sizes.join(pair_counts, "region").withColumn(
        "separated", 2 * col("pairs") <= col("load") ** 2
    )


def _tile_block_pairs(members: DataFrame) -> DataFrame:
    """Pair each block of unlinked members with every block, as an exact fallback for regions that pivots cannot split."""
    is_linked = col("linked_pivot").isNotNull()
    num_blocks = col("blocks")
    unlinked_blocks = col("loose_blocks")
    start = when(is_linked, unlinked_blocks).otherwise(0)
    end = when(is_linked, num_blocks).otherwise(unlinked_blocks)
    block = start + pmod(xxhash64("node"), end - start)
    partner_blocks = sequence(
        lit(0), when(is_linked, unlinked_blocks).otherwise(num_blocks) - 1
    )
    paired_df = members.filter(unlinked_blocks > 0).withColumn(
        "partner", explode(partner_blocks)
    )
    return paired_df.withColumn(
        "region",
        xxhash64("region", least(block, "partner"), greatest(block, "partner")),
    )
