"""Compare folders by content, defined as the set of distinct hashes of the files directly in a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    conv,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    least,
    sha2,
    struct,
    substring,
    when,
    zeroifnull,
)

from pixledger.functions import paths
from pixledger.operators.graph import connected_components
from pixledger.operators.skew import compute_salt_count, salted_join
from pixledger.sources.scratch import materialize

MIN_SHARED, MIN_SIMILARITY = 3, 0.5

_STRIPES = 1024
# One folder can generate many candidate pairs, so that join uses fewer rows per salt than a lookup join would.
_PROPOSERS_PER_SLICE = 500


def _get_directory_hashes(metadata: DataFrame) -> DataFrame:
    return metadata.select(
        paths.parent_directory("abs_filename").alias("directory"), "hash"
    )


def _fingerprint_sets(pairs: DataFrame, key: str, member_col: str) -> DataFrame:
    """Aggregate distinct (key, member) pairs to (key, size, fingerprint). Equal sets get equal fingerprints.

    The fingerprint is 240 bits of the XOR of the members' SHA-256 digests. XOR is commutative and associative, so it
    supports partial aggregation and no set has to be collected in a single task.
    """
    digest_parts = [
        conv(substring("digest", start, 15), 16, 10).cast("long")
        for start in (1, 16, 31, 46)
    ]
    return (
        pairs.withColumn("digest", sha2(member_col, 256))
        .groupBy(key)
        .agg(
            count("*").alias("size"),
            array(*map(bit_xor, digest_parts)).alias("fingerprint"),
        )
    )


def _add_group_stats(directories: DataFrame, group_col: str) -> DataFrame:
    """Replace `group_col` with the minimum directory path and the number of directories in each row's group."""
    stats = directories.groupBy(group_col).agg(
        F.min("directory").alias("group_directory"), count("*").alias("group_size")
    )
    return salted_join(directories, stats, [group_col], spread_by=["directory"]).drop(
        group_col
    )


def directory_rollup(catalog: DataFrame, metadata: DataFrame) -> DataFrame:
    """Count files, bytes and distinct hashes under every directory, including its subdirectories."""
    return (
        catalog.join(metadata.select("abs_filename", "hash"), "abs_filename", "left")
        .withColumn("parent", paths.parent_directory("abs_filename"))
        .withColumn("directory", explode(paths.ancestor_directories("parent")))
        .groupBy("directory")
        .agg(
            paths.depth("directory").alias("depth"),
            count("*").alias("files"),
            count_if(col("directory") == col("parent")).alias("direct_files"),
            F.sum("size").alias("bytes"),
            count_distinct("hash").alias("hashes"),
        )
    )


def identical_folders(metadata: DataFrame) -> DataFrame:
    """Return the folders with identical hash sets, each with its group's minimum path and size.

    Folder fingerprints are materialized to scratch space.
    """
    folders = materialize(
        _fingerprint_sets(
            _get_directory_hashes(metadata).distinct(), "directory", "hash"
        ),
        "fingerprints",
    )
    return (
        _add_group_stats(folders, "fingerprint")
        .filter(col("group_size") > 1)
        .select(
            "directory", "group_directory", "group_size", col("size").alias("hashes")
        )
    )


def linked_folder_groups(metadata: DataFrame) -> DataFrame:
    """Assign every folder to a connected component, where folders that share a hash are connected.

    Folders that share a hash are linked only to the one with the minimum path. This star graph has the same
    components as linking all pairs.
    """
    directory_hashes = _get_directory_hashes(metadata)
    hubs = (
        directory_hashes.groupBy("hash")
        .agg(F.min("directory").alias("hub"), F.max("directory").alias("farthest"))
        .filter(col("hub") != col("farthest"))
    )
    files_with_hub = salted_join(
        metadata.select("abs_filename", "hash"),
        hubs,
        ["hash"],
        spread_by=["abs_filename"],
    )
    edges = files_with_hub.select(
        col("hub").alias("a"), paths.parent_directory("abs_filename").alias("b")
    )
    components = _add_group_stats(
        connected_components(edges).withColumnRenamed("node", "directory"), "component"
    )
    return (
        directory_hashes.select("directory")
        .distinct()
        .join(components, "directory", "left")
        .withColumn("group_directory", coalesce("group_directory", "directory"))
        .fillna({"group_size": 1})
    )


def overlapping_folders(
    metadata: DataFrame,
    min_shared: int = MIN_SHARED,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Find all folder pairs with at least `min_shared` common hashes and `min_similarity` Jaccard similarity.

    This is an exact similarity join with prefix filtering (Xiao, Wang, Lin and Yu 2008, "Efficient Similarity Joins
    for Near Duplicate Detection"). With hashes ordered from rare to common, two similar folders must share a hash in
    their prefixes, so a placeholder image present in every folder generates no candidates. Candidate pairs are then
    verified against their full hash sets. Intermediate tables are materialized to scratch space.
    """
    bundles = materialize(_build_hash_bundles(metadata), "bundles")
    folders = materialize(
        _compute_prefix_bounds(bundles, min_shared, min_similarity), "folders"
    )
    shareable = bundles.filter(col("rarity") > 0)
    candidates = _candidate_pairs(shareable, folders, min_similarity)

    sides = [
        struct(col(side).alias("name"), col(f"{side}_size").alias("size"))
        for side in ("smaller", "larger")
    ]
    folder_a = least(*sides)
    folder_b = greatest(*sides)
    shared = col("shared")
    return (
        salted_join(
            shareable.withColumnRenamed("directory", "smaller"),
            candidates,
            ["smaller"],
            spread_by=["bundle"],
        )
        .join(
            shareable.select(col("directory").alias("larger"), "bundle"),
            ["larger", "bundle"],
        )
        .groupBy("smaller", "smaller_size", "larger", "larger_size")
        .agg(F.sum("pictures").alias("shared"))
        .select(
            folder_a["name"].alias("directory_a"),
            folder_b["name"].alias("directory_b"),
            folder_a["size"].alias("hashes_a"),
            folder_b["size"].alias("hashes_b"),
            shared,
            (shared / (col("smaller_size") + col("larger_size") - shared)).alias(
                "similarity"
            ),
        )
        .filter((shared >= min_shared) & (col("similarity") >= min_similarity))
    )


def _build_hash_bundles(metadata: DataFrame) -> DataFrame:
    """Return (directory, bundle, rarity, pictures), where a bundle groups hashes found in exactly the same folders.

    A fully copied folder is then compared once per bundle rather than once per hash. `rarity` is 0 for hashes unique
    to one folder and otherwise increases with the number of folders. Ties between equally frequent bundles are broken
    by hash bucket, which keeps prefixes short while limiting the number of distinct rarity values per folder.
    """
    directory_hashes = _get_directory_hashes(metadata).distinct()
    rarity = col("size") * _STRIPES + col("fingerprint")[0] % _STRIPES
    shared_hashes = _fingerprint_sets(directory_hashes, "hash", "directory").filter(
        col("size") > 1
    )
    hash_bundles = shared_hashes.select(
        "hash", col("fingerprint").alias("bundle"), rarity.alias("rarity")
    )
    num_salts = compute_salt_count(metadata, ["hash"])
    return (
        salted_join(
            directory_hashes,
            hash_bundles,
            ["hash"],
            "left",
            spread_by=["directory"],
            slices=num_salts,
        )
        .groupBy("directory", "bundle", zeroifnull("rarity").alias("rarity"))
        .agg(count("*").alias("pictures"))
    )


def _compute_prefix_bounds(
    bundles: DataFrame, min_shared: int, min_similarity: float
) -> DataFrame:
    """Return each matchable folder's size and maximum prefix rarity as the smaller and the larger side of a pair.

    If a folder must share k of its n hashes, the rarest shared one is among its first n - k + 1. The smaller folder
    of a pair must share a greater fraction of its hashes than the larger one, so its prefix is shorter.
    """
    folder_window = Window.partitionBy("directory")
    size, suffix_size = col("size"), col("rest")

    def max_prefix_rarity(min_overlap_ratio: float) -> Column:
        in_prefix = (suffix_size >= min_shared) & (
            suffix_size >= size * min_overlap_ratio * (1 - 1e-12)
        )
        return F.max(when(in_prefix, col("rarity")))

    return (
        bundles.groupBy("directory", "rarity")
        .agg(F.sum("pictures").alias("pictures"))
        .withColumn("size", F.sum("pictures").over(folder_window))
        .withColumn(
            "rest", F.sum("pictures").over(folder_window.orderBy(desc("rarity")))
        )
        .groupBy("directory", "size")
        .agg(
            max_prefix_rarity(2 * min_similarity / (1 + min_similarity)).alias(
                "smaller_bound"
            ),
            max_prefix_rarity(min_similarity).alias("larger_bound"),
        )
        .filter(col("larger_bound") > 0)
    )


def _candidate_pairs(
    shareable: DataFrame, folders: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the distinct (smaller, larger) folder pairs that pass the size filter and have overlapping prefixes."""
    bundles_with_bounds = salted_join(
        shareable, folders, ["directory"], spread_by=["bundle"]
    )

    def get_prefixes(side: str) -> DataFrame:
        prefix_bundles = bundles_with_bounds.filter(
            col("rarity") <= col(f"{side}_bound")
        )
        return prefix_bundles.select(
            "bundle", col("directory").alias(side), col("size").alias(f"{side}_size")
        )

    num_salts = compute_salt_count(shareable, ["bundle"], _PROPOSERS_PER_SLICE)
    return (
        salted_join(
            get_prefixes("larger"),
            get_prefixes("smaller"),
            ["bundle"],
            spread_by=["larger"],
            slices=num_salts,
        )
        .filter(struct("smaller_size", "smaller") < struct("larger_size", "larger"))
        .filter(col("smaller_size") / col("larger_size") >= min_similarity)
        .drop("bundle")
        .distinct()
    )
