"""Jobs that build and persist the search indexes and trained models used for image discovery."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pixledger.operators import learning, substrings
from pixledger.operators.changes import filter_by_changed_hashes
from pixledger.operators.search import word_index
from pixledger.plans.changes import has_change_feed
from pixledger.schemas import (
    CAPTIONS,
    CATALOG,
    CHANGES,
    GRAM_POSTINGS,
    INDEX_STATUS,
    INDEXED_TEXTS,
    METADATA,
    RETIRED_SLOTS,
    WORD_INDEX,
    Table,
)
from pixledger.sources.folders import with_partition_column
from pixledger.sources.scratch import materialize, releasing_scratch
from pixledger.sources.tables import single_row
from pixledger.sources.warehouse import (
    TableChange,
    Warehouse,
    append_rows,
    clear_table,
    replace_table,
)

# A search opens the files written by every update, so compact the index after this many updates.
COMPACT_AFTER_UPDATES = 64


@dataclass(frozen=True)
class IndexStatus:
    """The substring index's change feed checkpoint, if any, and its counters since the last full rewrite."""

    source: str | None
    version: int
    shards: int = 0
    entries: int = 0
    retired: int = 0
    updates: int = 0


def index_status(index: Warehouse) -> IndexStatus | None:
    """Return the status of the warehouse's substring index, or None if it has none."""
    row = index[INDEX_STATUS].first()
    return IndexStatus(**row.asDict()) if row else None


def refresh_word_index(state: Warehouse, target: Warehouse) -> None:
    """Rebuild the keyword index. Each file is sorted by word, so lookups can skip most of its data."""
    index = word_index(state[CAPTIONS], state.light(METADATA))
    target.commit(replace_table(WORD_INDEX, index.sortWithinPartitions("word")))


@releasing_scratch()
def refresh_substring_index(
    state: Warehouse, target: Warehouse, shard_files: int = substrings.FILES_PER_SHARD
) -> None:
    """Rebuild the substring index over the full text of each collection image's latest caption and relative path."""
    files = state[CATALOG].join(
        state.light(METADATA).select("abs_filename", "hash"), "abs_filename", "left"
    )
    images = materialize(substrings.get_searchable_images(files), "pictures")
    status = IndexStatus(
        state.location if has_change_feed(state) else None, state.version
    )
    texts = substrings.with_caption_texts(images, state[CAPTIONS])
    target.commit(
        *_build_new_shards(texts, images.count(), status, shard_files, replace_table),
        clear_table(RETIRED_SLOTS),
    )


@releasing_scratch()
def update_substring_index(
    state: Warehouse,
    target: Warehouse,
    shard_files: int = substrings.FILES_PER_SHARD,
    merge_after: int = COMPACT_AFTER_UPDATES,
) -> None:
    """Incrementally update the index from the state's change feed, or rebuild it if it does not track that feed yet.

    An update reads neither the catalog nor the metadata, and indexes only the images that changed. The feed checkpoint
    is stored in the same commit, so a restart never applies a change twice. Once most entries are retired, or after
    `merge_after` updates, the active entries are compacted into new shards, which does not affect search results.
    """
    status = index_status(target)
    if not status or status.source != state.location:
        refresh_substring_index(state, target, shard_files)
        return
    changes = state.announcements(CHANGES, after=status.version)
    if not changes.isEmpty():
        stale_entries = materialize(
            substrings.find_stale_entries(_get_active_entries(target), changes),
            "outdated",
        )
        images = materialize(
            substrings.find_images_to_index(stale_entries, changes), "pictures"
        )
        texts = substrings.with_caption_texts(
            images, filter_by_changed_hashes(state[CAPTIONS], images)
        )
        retired_count = status.retired + stale_entries.count()
        update_count = status.updates + 1
        new_status = replace(
            status, version=state.version, retired=retired_count, updates=update_count
        )
        shard_writes = _build_new_shards(
            texts, images.count(), new_status, shard_files, append_rows
        )
        target.commit(*shard_writes, append_rows(RETIRED_SLOTS, stale_entries))
        status = index_status(target)
    if 2 * status.retired > status.entries or status.updates >= merge_after:
        reset_status = IndexStatus(status.source, status.version)
        active_count = status.entries - status.retired
        shard_writes = _build_new_shards(
            _get_active_entries(target),
            active_count,
            reset_status,
            shard_files,
            replace_table,
        )
        target.commit(*shard_writes, clear_table(RETIRED_SLOTS))


def _get_active_entries(index: Warehouse) -> DataFrame:
    return substrings.filter_active_entries(index[INDEXED_TEXTS], index[RETIRED_SLOTS])


def _build_new_shards(
    texts: DataFrame,
    text_count: int,
    status: IndexStatus,
    shard_files: int,
    write_fn: Callable[[Table, DataFrame], TableChange],
) -> list[TableChange]:
    """Build the table changes that index `text_count` texts into new shards, numbered after those in `status`."""
    shard_ids = range(status.shards, status.shards + text_count // shard_files + 1)
    entries = materialize(substrings.assign_shard_slots(texts, shard_ids), "texts")
    new_status = replace(
        status, shards=shard_ids.stop, entries=status.entries + text_count
    )
    return [
        write_fn(
            INDEXED_TEXTS,
            with_partition_column(entries, INDEXED_TEXTS).hint(
                "rebalance", INDEXED_TEXTS.partition.name
            ),
        ),
        write_fn(GRAM_POSTINGS, substrings.gram_postings(entries)),
        replace_table(
            INDEX_STATUS, single_row(texts.sparkSession, **asdict(new_status))
        ),
    ]


def search_substrings(index: Warehouse, terms: Sequence[str]) -> DataFrame:
    """Return (term, abs_filename, in_caption, in_path) for each indexed image that contains a term, ignoring case.

    Terms are matched literally, without wildcards. Only the terms' posting lists are read, and the text table, which
    has a fixed number of partitions, is pruned to the partitions that contain a candidate.
    """
    if GRAM_POSTINGS not in index:
        raise FileNotFoundError(f"{index.location} has no substring index")
    partition_col = INDEXED_TEXTS.partition.name
    all_candidates = substrings.find_candidate_files(index[GRAM_POSTINGS], terms)
    candidates = materialize(
        substrings.filter_active_entries(all_candidates, index[RETIRED_SLOTS]),
        "candidates",
    )
    partition_values = [
        value
        for (value,) in with_partition_column(candidates, INDEXED_TEXTS)
        .select(partition_col)
        .distinct()
        .collect()
    ]
    return substrings.verify_matches(
        candidates,
        index.partitioned(INDEXED_TEXTS).filter(
            col(partition_col).isin(partition_values)
        ),
    )


def train_and_score(examples: DataFrame, model_path: str) -> DataFrame:
    """Train a classifier, save it for `PipelineModel.load`, and score all examples. `model_path` must not exist yet."""
    examples = materialize(examples, "examples")
    model = learning.train_classifier(examples)
    model.save(model_path)
    return learning.score_examples(model, examples)
