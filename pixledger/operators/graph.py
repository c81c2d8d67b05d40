"""Connected components and pointer jumping in O(log n) iterations, each materialized to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from pixledger.operators.skew import salted_join
from pixledger.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node that has a neighbour in the undirected edges (a, b).

    `component` is an arbitrary member. Each iteration merges every node into the one with the lowest pseudo-random
    priority within two hops (Łącki, Mirrokni and Włodarczyk 2018, "Connected Components at Scale via Local
    Contractions"), so stars contract in one iteration and long paths shrink by a constant factor.
    """
    edges = _normalize_edges(edges)
    mappings = []
    while not edges.isEmpty():
        mapping = materialize(
            _find_two_hop_minimum(edges, seed=len(mappings)), "merges"
        )
        mappings.append(mapping)
        edges = _normalize_edges(
            _relabel_endpoint(
                _relabel_endpoint(edges, mapping, "a", "b"), mapping, "b", "a"
            )
        )

    labels = (mappings.pop() if mappings else edges).toDF("node", "component")
    for mapping in reversed(mappings):
        labelled = salted_join(
            mapping,
            labels.withColumnRenamed("node", "into"),
            ["into"],
            "left",
            spread_by=["node"],
        )
        labels = materialize(
            labelled.select("node", coalesce("component", "into").alias("component")),
            "components",
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = (
        edges.filter(col("a") != col("b"))
        .select(least("a", "b"), greatest("a", "b"))
        .toDF("a", "b")
    )
    return materialize(ordered.distinct(), "edges")


def _find_two_hop_minimum(edges: DataFrame, seed: int) -> DataFrame:
    adjacency = edges.toDF("node", "other").unionByName(edges.toDF("other", "node"))
    node_key, other_key = (
        struct(xxhash64(lit(seed), end), col(end).alias("name"))
        for end in ("node", "other")
    )
    one_hop_min = adjacency.groupBy("other").agg(
        F.min(least(node_key, other_key)).alias("lowest")
    )
    two_hop_candidates = salted_join(
        adjacency, one_hop_min, ["other"], spread_by=["node"]
    )
    return two_hop_candidates.groupBy("node").agg(F.min("lowest")["name"].alias("into"))


def _relabel_endpoint(
    edges: DataFrame, mapping: DataFrame, end: str, other_end: str
) -> DataFrame:
    joined = salted_join(
        edges, mapping.withColumnRenamed("node", end), [end], spread_by=[other_end]
    )
    return joined.select(col("into").alias(end), other_end)


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve (node, next) links to (node, last, hops). The input must be acyclic and have one row per node.

    A chain ends at a node whose `next` is null or that has no row. Each iteration doubles the distance covered by
    unresolved nodes (pointer jumping); resolved nodes are not rewritten. Other columns of `links` are preserved.
    """
    passthrough_cols = [column for column in links.columns if column != "next"]
    has_next = col("next").isNotNull()
    initial = links.select(
        *passthrough_cols, coalesce("next", "node"), has_next.cast("long"), has_next
    )
    current = materialize(
        initial.toDF(*passthrough_cols, "last", "hops", "open"), "chains"
    )
    resolved = current.filter(~col("open"))
    # Hop counts are 64-bit, so no valid chain needs more doublings than this.
    for _ in range(62):
        unresolved = current.filter("open")
        if unresolved.isEmpty():
            return resolved.drop("open")
        lookup = (
            resolved.unionByName(unresolved)
            .select("node", struct("last", "hops", "open"))
            .toDF("last", "ahead")
        )
        advanced = salted_join(
            unresolved, lookup, ["last"], "left", spread_by=["node"]
        ).select(
            *passthrough_cols,
            coalesce("ahead.last", "last").alias("last"),
            (col("hops") + coalesce("ahead.hops", lit(0))).alias("hops"),
            coalesce("ahead.open", lit(False)).alias("open"),
        )
        current = materialize(advanced, "chains")
        resolved = resolved.unionByName(current.filter(~col("open")))
    raise ValueError("the links form a cycle")
