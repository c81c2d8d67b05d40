"""Incremental maintenance and search of the inverted keyword index."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame

from pixledger.operators import keywords
from pixledger.operators.changes import consolidate_changes, filter_by_changed_hashes
from pixledger.operators.search import MAX_RESULTS
from pixledger.plans.changes import has_change_feed, snapshot_as_changes
from pixledger.schemas import (
    CHANGES,
    KEYWORD_LEDGER,
    KEYWORD_POSTINGS,
    KEYWORD_STATUS,
    Table,
)
from pixledger.sources.scratch import materialize, releasing_scratch
from pixledger.sources.tables import single_row
from pixledger.sources.warehouse import (
    TableChange,
    Warehouse,
    append_rows,
    replace_table,
)

# A search opens the files written by every update, so compact them after this many updates.
COMPACT_AFTER_UPDATES = 64


@dataclass(frozen=True)
class KeywordIndexStatus:
    """The index's change feed checkpoint, if any, and the collection's captioned document and word counts."""

    source: str | None
    version: int
    documents: int = 0
    words: int = 0
    updates: int = 0


def keyword_status(index: Warehouse) -> KeywordIndexStatus | None:
    """Return the status of the keyword index, or None if it has not been built."""
    row = index[KEYWORD_STATUS].first()
    return KeywordIndexStatus(**row.asDict()) if row else None


@releasing_scratch()
def update_keywords(
    state: Warehouse, target: Warehouse, net_after: int = COMPACT_AFTER_UPDATES
) -> None:
    """Update the index incrementally from the state's change feed, or rebuild it if it does not track that feed yet.

    An incremental update reads only the changes and its own ledger, not the state tables, and writes postings only for
    changed content hashes. The feed checkpoint is saved in the same commit, so a restart never applies a change twice.
    After `net_after` updates, compaction drops rows that cancel out, without affecting search results.
    """
    status = keyword_status(target)
    if not status or status.source != state.location:
        initial_status = KeywordIndexStatus(
            state.location if has_change_feed(state) else None, state.version
        )
        facts = materialize(
            keywords.extract_keyword_facts(
                snapshot_as_changes(state), only_additions=True
            ),
            "facts",
        )
        _apply(target, None, facts, initial_status, replace_table)
        return
    changes = state.announcements(CHANGES, after=status.version)
    if not changes.isEmpty():
        facts = materialize(keywords.extract_keyword_facts(changes), "facts")
        status = replace(status, version=state.version, updates=status.updates + 1)
        status = _apply(
            target,
            filter_by_changed_hashes(target[KEYWORD_LEDGER], facts),
            facts,
            status,
            append_rows,
        )
    if status.updates >= net_after:
        compacted = consolidate_changes(target[KEYWORD_LEDGER]), consolidate_changes(
            target[KEYWORD_POSTINGS]
        )
        _write_index(target, *compacted, replace(status, updates=0), replace_table)


def _apply(
    target: Warehouse,
    existing_facts: DataFrame | None,
    new_facts: DataFrame,
    status: KeywordIndexStatus,
    write: Callable[[Table, DataFrame], TableChange],
) -> KeywordIndexStatus:
    document_changes = materialize(
        keywords.compute_document_changes(existing_facts, new_facts), "documents"
    )
    document_delta, word_delta = keywords.compute_corpus_delta(document_changes)
    status = replace(
        status,
        documents=status.documents + document_delta,
        words=status.words + word_delta,
    )
    _write_index(
        target,
        new_facts,
        keywords.build_signed_postings(document_changes),
        status,
        write,
    )
    return status


def _write_index(
    target: Warehouse,
    facts: DataFrame,
    postings: DataFrame,
    status: KeywordIndexStatus,
    write: Callable[[Table, DataFrame], TableChange],
) -> None:
    """Commit the index tables. Sorting postings by word within partitions enables data skipping without a shuffle."""
    target.commit(
        write(KEYWORD_LEDGER, facts),
        write(KEYWORD_POSTINGS, postings.sortWithinPartitions("word")),
        replace_table(KEYWORD_STATUS, single_row(target.spark, **asdict(status))),
    )


def read_postings(index: Warehouse) -> DataFrame:
    """Read the signed postings. Raises if the index has not been built."""
    if KEYWORD_POSTINGS not in index:
        raise FileNotFoundError(f"{index.location} has no keyword postings")
    return index[KEYWORD_POSTINGS]


def search_keywords(
    index: Warehouse, terms: Sequence[str], results: int = MAX_RESULTS
) -> DataFrame:
    """Return the `ranked_image_search` results for the indexed state, using only the terms' postings and status row."""
    hits = materialize(
        keywords.get_postings_for_terms(read_postings(index), terms), "hits"
    )
    status = keyword_status(index)
    return keywords.rank(hits, status.documents, status.words, results)
