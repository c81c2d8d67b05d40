"""Enrichment jobs that call external services and store their responses.

Service calls dominate the cost. A single pass processes the whole backlog, and each task appends its responses to a
pending table in batches as they arrive. A final commit moves them into the state tables. A restarted job only sends
requests for subjects without a pending response.

If a service outage is detected, the run ends early with the responses received so far and is recorded in
`halted_runs`. The remaining subjects stay in the backlog for the next run.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from pixledger.functions.messages import CAPTION_SERVICE, METADATA_SERVICE, OK
from pixledger.functions.times import instant
from pixledger.operators import captions, metadata
from pixledger.operators.answers import (
    get_run_failures,
    summarize_run,
    filter_failed_responses,
    filter_valid_responses,
)
from pixledger.operators.captions import CaptionConf
from pixledger.operators.lookups import broadcast_if_small
from pixledger.plans.changes import commit_state
from pixledger.plans.marts import read_history_between
from pixledger.schemas import (
    CAPTION_ATTEMPTS,
    CAPTION_CONF,
    CAPTION_FAILURES,
    CAPTION_RUNS,
    CAPTIONS,
    CATALOG,
    CONF_SELECTION,
    HALTED_RUNS,
    LIVE_RESPONSE_SCHEMA,
    LOG,
    METADATA,
    METADATA_ATTEMPTS,
    METADATA_FAILURES,
    METADATA_RUNS,
    PENDING_CAPTIONS,
    PENDING_METADATA,
    SERVICE_REPLIES,
    UNUSABLE_REPLIES,
    Table,
)
from pixledger.sources.scratch import materialize
from pixledger.sources.services import Service, write_service_responses
from pixledger.sources.tables import empty_table, pad_missing_columns
from pixledger.sources.warehouse import (
    TableChange,
    Warehouse,
    publish_rows,
    append_rows,
    clear_table,
    replace_table,
    upsert_rows,
)

METADATA_JOB, CAPTION_JOB = "metadata", "captions"
# At one second per call, an interrupted task loses at most a few minutes of responses.
CALLS_PER_COMMIT = 500

_RUN_TABLES = {
    METADATA_SERVICE: (
        PENDING_METADATA,
        METADATA_RUNS,
        METADATA_ATTEMPTS,
        METADATA_FAILURES,
    ),
    CAPTION_SERVICE: (
        PENDING_CAPTIONS,
        CAPTION_RUNS,
        CAPTION_ATTEMPTS,
        CAPTION_FAILURES,
    ),
}

_log = logging.getLogger(__name__)


class NoCaptionConfError(LookupError):
    """Raised when no existing caption configuration is selected."""


def _exclude_answered(
    backlog: DataFrame, pending: DataFrame, join_key: str
) -> DataFrame:
    return backlog.join(
        pending.select(col("subject").alias(join_key)), join_key, "left_anti"
    )


def _read_run_attempts(state: Warehouse, table: Table, run_time: datetime) -> DataFrame:
    return read_history_between(state, table, run_time, run_time).drop("run_ts")


def _build_run_records(
    state: Warehouse,
    service: str,
    backlog: DataFrame,
    decoded: DataFrame,
    run_time: datetime,
) -> tuple[bool, list[TableChange]]:
    """Return whether any response is valid, and the changes that record the run and clear its pending table."""
    pending_table, runs_table, attempts_table, failures_table = _RUN_TABLES[service]
    request_count, valid_count, halted = decoded.agg(
        count("*"), count_if(col("outcome") == OK), bool_or("halted")
    ).first()
    attempts = decoded.withColumns(
        {"run_ts": instant(run_time), "tries": 1 + zeroifnull(array_size("earlier"))}
    )
    changes = [
        *record_calls(state, service, state[pending_table]),
        append_rows(runs_table, summarize_run(decoded, run_time)),
        append_rows(attempts_table, attempts),
        append_rows(failures_table, get_run_failures(decoded, run_time)),
        clear_table(pending_table),
    ]
    if halted:
        remaining_count = backlog.count() - request_count
        _log.warning(
            "the %s service is down; %d subjects were not asked about",
            service,
            remaining_count,
        )
        halted_run = state.spark.range(0, 1, 1, 1).select(
            instant(run_time), lit(service), lit(remaining_count)
        )
        changes.append(append_rows(HALTED_RUNS, halted_run.toDF(*HALTED_RUNS.columns)))
    return valid_count > 0, changes


def record_calls(
    state: Warehouse, service: str, responses: DataFrame
) -> list[TableChange]:
    """Return the changes that record each call, including retries, under a new ID. Replayed responses are skipped."""
    calls = responses.filter(col("replied_at").isNotNull())
    if calls.isEmpty():
        return []
    # Ignore IDs in the upper half of the range, since incrementing from them could overflow.
    max_id = (
        state[SERVICE_REPLIES]
        .filter(col("reply_id") < 2**62)
        .agg(F.max("reply_id"))
        .first()[0]
        or 0
    )
    attempt_fields = LIVE_RESPONSE_SCHEMA["earlier"].dataType.elementType.names
    attempts = array_append(coalesce("earlier", array()), struct(*attempt_fields))
    calls = calls.select(*calls.drop(*attempt_fields).columns, inline(attempts))
    calls = calls.withColumns(
        {
            "service": lit(service),
            "reply_id": max_id + 1 + monotonically_increasing_id(),
        }
    )
    calls = materialize(pad_missing_columns(calls, SERVICE_REPLIES), "calls")
    return [append_rows(SERVICE_REPLIES, calls), publish_rows(SERVICE_REPLIES, calls)]


def build_metadata_events(
    updates: DataFrame, updated_log: DataFrame
) -> list[TableChange]:
    """Return the changes that publish the updated paths' hashes and log timestamps to streaming consumers.

    EXIF data and previews are omitted to avoid writing them twice.
    """
    hashes = updates.select("abs_filename", "hash")
    log_entries = updated_log.join(hashes, "abs_filename", "left_semi")
    return [
        publish_rows(METADATA, pad_missing_columns(hashes, METADATA)),
        publish_rows(LOG, log_entries),
    ]


def update_metadata(
    state: Warehouse,
    service: Service,
    run_time: datetime,
    skip: DataFrame | None = None,
    calls_per_commit: int = CALLS_PER_COMMIT,
) -> DataFrame:
    """Fetch and store missing metadata for catalog files, update the log timestamps and record the run.

    A failed call is recorded with its raw response, and its path stays in the backlog for the next run. Returns the
    run's attempts with their `outcome`. Rerunning a completed run time returns the same attempts without any calls.
    """
    if state.has_run(METADATA_JOB, run_time):
        _log.info("the metadata run of %s has already finished", run_time)
        return _read_run_attempts(state, METADATA_ATTEMPTS, run_time)

    backlog = materialize(
        metadata.metadata_backlog(state[CATALOG], state.light(METADATA), skip),
        "metadata-backlog",
    )
    requests = metadata.build_metadata_requests(
        _exclude_answered(backlog, state[PENDING_METADATA], "abs_filename")
    )
    write_service_responses(
        service,
        requests,
        state.inbox(PENDING_METADATA),
        PENDING_METADATA,
        calls_per_commit,
    )

    responses = state[PENDING_METADATA].join(
        backlog, col("subject") == col("abs_filename"), "left_semi"
    )
    decoded = materialize(metadata.decode_metadata(responses), "decoded")
    has_valid_responses, changes = _build_run_records(
        state, METADATA_SERVICE, backlog, decoded, run_time
    )
    valid_responses = filter_valid_responses(decoded)
    updated_paths = broadcast_if_small(valid_responses, "abs_filename", "hash")
    if has_valid_responses:
        log = metadata.set_log_metadata_timestamps(state[LOG], updated_paths, run_time)
        changes += [
            append_rows(METADATA, valid_responses),
            replace_table(LOG, log),
            *build_metadata_events(updated_paths, log),
        ]
    commit_state(state, *changes, touched=updated_paths, runs={METADATA_JOB: run_time})
    return _read_run_attempts(state, METADATA_ATTEMPTS, run_time)


def merge_recorded_replies(
    state: Warehouse, replies: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert the latest valid recorded reply for each catalog path, including paths that already have metadata.

    Only changed rows are replaced, but every applied reply updates its log timestamp. Returns the applied updates
    with their `action`.
    """
    latest_replies = metadata.last_reply_per_path(
        filter_valid_responses(
            metadata.decode_metadata(metadata.metadata_replies(replies))
        )
    )
    updates = materialize(
        latest_replies.join(state[CATALOG], "abs_filename", "left_semi"), "updates"
    )
    existing_metadata = state.previews.fetch(
        state.light(METADATA).join(updates, "abs_filename", "left_semi")
    )
    classified = materialize(
        metadata.classify_updates(existing_metadata, updates), "compared-updates"
    )
    upsert = upsert_rows(
        METADATA, classified.filter(col("action") != metadata.UNCHANGED)
    )
    log = metadata.set_log_metadata_timestamps(state[LOG], classified, run_time)
    commit_state(
        state,
        upsert,
        replace_table(LOG, log),
        *build_metadata_events(classified, log),
        touched=classified,
    )
    return classified


def validate_recorded_replies(state: Warehouse, replies: DataFrame) -> DataFrame:
    """Decode and return all distinct recorded metadata replies, quarantining invalid ones with their raw bodies."""
    decoded = materialize(
        metadata.decode_metadata(metadata.metadata_replies(replies).distinct()),
        "decoded",
    )
    state.commit(upsert_rows(UNUSABLE_REPLIES, filter_failed_responses(decoded)))
    return decoded


def get_active_caption_conf(state: Warehouse) -> CaptionConf:
    """Return the active caption configuration."""
    row = captions.current_caption_conf(
        state[CAPTION_CONF], state[CONF_SELECTION]
    ).first()
    if row is None:
        raise NoCaptionConfError(
            f"no existing captioning configuration is selected in {state.location}"
        )
    return CaptionConf(**row.asDict())


def set_active_caption_conf(
    state: Warehouse, model: str, prompt: str, run_time: datetime
) -> CaptionConf:
    """Activate a model and prompt as of `run_time`, reusing their existing ID or assigning one never used before."""
    existing_id = (
        state[CAPTION_CONF]
        .filter((col("model") == model) & (col("prompt") == prompt))
        .agg(F.min("id"))
    )
    conf_id = existing_id.first()[0]
    if conf_id is None:
        referenced_ids = (
            state[CAPTIONS]
            .select("caption_conf_id")
            .union(state[CONF_SELECTION].select("caption_conf_id"))
        )
        conf_id = 1 + (
            state[CAPTION_CONF]
            .select("id")
            .union(referenced_ids)
            .agg(F.max("id"))
            .first()[0]
            or 0
        )
    row = state.spark.range(0, 1, 1, 1).select(
        *map(lit, (conf_id, conf_id, model, prompt)), instant(run_time)
    )
    row = row.toDF("id", "caption_conf_id", "model", "prompt", "selection_ts")
    state.commit(upsert_rows(CAPTION_CONF, row), upsert_rows(CONF_SELECTION, row))
    return CaptionConf(conf_id, model, prompt)


def update_captions(
    state: Warehouse,
    model: Service,
    run_time: datetime,
    calls_per_commit: int = CALLS_PER_COMMIT,
) -> DataFrame:
    """Caption each uncaptioned content hash once, update the log timestamps and record the run.

    Uses the active configuration, and fails before any call or write if there is none. A failed call leaves its hash
    in the backlog. Returns the run's attempts with their `outcome`. Rerunning a completed run time returns the same
    attempts without any calls.
    """
    conf = get_active_caption_conf(state)
    if state.has_run(CAPTION_JOB, run_time):
        _log.info("the captioning run of %s has already finished", run_time)
        return _read_run_attempts(state, CAPTION_ATTEMPTS, run_time)

    backlog = materialize(
        captions.caption_backlog(state.light(METADATA), state[CAPTIONS]),
        "caption-backlog",
    )
    matches_conf = col("caption_conf_id") == conf.id
    images = state.previews.attach(
        _exclude_answered(backlog, state[PENDING_CAPTIONS].filter(matches_conf), "hash")
    )
    requests = captions.build_caption_requests(images, conf)
    write_service_responses(
        model,
        requests,
        state.inbox(PENDING_CAPTIONS),
        PENDING_CAPTIONS,
        calls_per_commit,
    )

    decoded = materialize(
        captions.decode_captions(state[PENDING_CAPTIONS].filter(matches_conf), backlog),
        "decoded",
    )
    has_valid_responses, changes = _build_run_records(
        state, CAPTION_SERVICE, backlog, decoded, run_time
    )
    if has_valid_responses:
        new_rows = captions.build_caption_rows(
            filter_valid_responses(decoded), run_time
        )
        log = captions.set_log_caption_timestamps(
            state[LOG],
            broadcast_if_small(filter_valid_responses(decoded), "abs_filename"),
            run_time,
        )
        changes += [
            append_rows(CAPTIONS, new_rows),
            publish_rows(CAPTIONS, new_rows),
            replace_table(LOG, log),
        ]
    # Caption timestamps are not part of the change feed.
    commit_state(
        state,
        *changes,
        touched=empty_table(state.spark, LOG),
        runs={CAPTION_JOB: run_time},
    )
    return _read_run_attempts(state, CAPTION_ATTEMPTS, run_time)


def backfill_caption_stamps(state: Warehouse) -> DataFrame:
    """Backfill log caption timestamps for every copy of a captioned image, and return the log with `backfilled`."""
    log = captions.backfill_caption_stamps(
        state[LOG], state.light(METADATA), state[CAPTIONS]
    )
    log = materialize(log, "stamped-log")
    state.commit(replace_table(LOG, log))
    return log
