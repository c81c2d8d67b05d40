"""Run photo warehouse jobs and queries with `python -m pixledger` or spark-submit."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pixledger import schemas
from pixledger.functions.messages import CAPTION_SERVICE, METADATA_SERVICE
from pixledger.functions.times import instant
from pixledger.operators.answers import summarize_run
from pixledger.operators.changes import summarize_file_changes
from pixledger.operators.keywords import MAX_SUGGESTIONS, suggest_completions
from pixledger.operators.reports import CAPTION_TERM
from pixledger.operators.search import MAX_RESULTS
from pixledger.plans import (
    changes,
    discovery,
    enrich,
    exports,
    ingest,
    keywords,
    layout,
    marts,
    previews,
    refresh,
    repair,
    sync,
    views,
)
from pixledger.queries import discover_queries
from pixledger.session import build_session
from pixledger.sources import services
from pixledger.sources.calling import CallPolicy
from pixledger.sources.database import Database
from pixledger.sources.listing_files import FORMATS
from pixledger.sources.media_files import hashing_service
from pixledger.sources.scratch import releasing_scratch
from pixledger.sources.warehouse import Warehouse
from pixledger.streaming import monitors, snapshots
from pixledger.streaming.changes import (
    compact_received_changes,
    watch_album,
    watch_changes,
)
from pixledger.streaming.sink import Sink
from pixledger.streaming.source import stream_listings, stream_table

_ArgumentAdder = Callable[[ArgumentParser], object]
_Command = Callable[[Namespace], None]

_COMMANDS: dict[_Command, Sequence[_ArgumentAdder]] = {}
_TABLES = {table.name: table for table in schemas.ALL_TABLES}
_HISTORY_MARTS = [table.name for table in schemas.MART_TABLES if table.partition]
_MONITORS = "new-files duplicates service-health saved-search metadata-replies caption-delay changes album".split()
# Parsers for query parameter values, keyed by the parameter's type annotation.
_PARSERS = {
    "str": str,
    "str | None": str,
    "int": int,
    "datetime": datetime.fromisoformat,
    "Sequence[str]": str.split,
}


def _command(*arguments: _ArgumentAdder) -> Callable[[_Command], _Command]:
    """Register a function as a subcommand. Its name becomes the command name and its docstring the help text."""

    def register(handler: _Command) -> _Command:
        _COMMANDS[handler] = arguments
        return handler

    return register


def _make_argument(
    name: str, help_text: str | None = None, **kwargs: Any
) -> _ArgumentAdder:
    return lambda parser: parser.add_argument(name, help=help_text, **kwargs)


def _key_value_argument(name: str, help_text: str) -> _ArgumentAdder:
    def pair(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    return _make_argument(
        name, help_text, type=pair, action="append", default=[], metavar="NAME=VALUE"
    )


_STATE_ARG = _make_argument("--state", "location of the warehouse", required=True)
_RUN_TIME_ARG = _make_argument(
    "--run-time",
    "by default now; repeat it when restarting a run",
    type=datetime.fromisoformat,
)
_TABLE_ARG = _make_argument("table", choices=_TABLES, metavar="table")
_LISTINGS_ARG = _make_argument(
    "--listings", "location of the listing tables, by default the warehouse"
)
_SYNC_ARGS = (
    _make_argument(
        "--alarm-share",
        "remove nothing from a root that would lose more than this share",
        type=float,
    ),
    _make_argument(
        "--spare-malformed",
        "keep files whose record in this snapshot was unreadable",
        action="store_true",
    ),
    _make_argument(
        "--reuse-moves", "let moved files keep their metadata", action="store_true"
    ),
)
_METADATA_SERVICE_ARG = _make_argument(
    "--metadata-service",
    "a URL, 'files' to hash them here, or 'recorded'",
    required=True,
)
_CAPTION_MODEL_ARG = _make_argument(
    "--caption-model", "a URL, or 'recorded'", required=True
)
_FAIL_ON_ERROR_ARG = _make_argument(
    "--fail-on-error",
    "store the good answers, but fail if any call did",
    action="store_true",
)
_SERVICE_CALL_ARGS = (
    _make_argument("--tasks", "tasks that call a service at once", type=int),
    _make_argument("--time-limit", "seconds allowed for one call", type=float),
    _make_argument(
        "--calls-per-commit",
        "answers that a task stores at a time",
        type=int,
        default=enrich.CALLS_PER_COMMIT,
    ),
    _make_argument(
        "--tries",
        "calls per subject while a service is unavailable",
        type=int,
        default=CallPolicy.tries,
    ),
    _make_argument(
        "--pause",
        "seconds before the second try; it then doubles",
        type=float,
        default=CallPolicy.pause,
    ),
    _make_argument(
        "--calls-per-second", "rate limit of all tasks together", type=float
    ),
    _make_argument(
        "--outage-calls",
        "most calls to a service that is down",
        type=int,
        default=CallPolicy.outage_calls,
    ),
)
_SKIP_REFUSED_ARG = _make_argument(
    "--skip-refused",
    "leave out paths refused while the service was up",
    action="store_true",
)
_STAGE_ARGS = (
    _SKIP_REFUSED_ARG,
    _make_argument(
        "--renew", "enrich files anew that changed on disk", action="store_true"
    ),
)
_STREAM_ARGS = (
    _make_argument(
        "--source", "warehouse or table folder in which new rows appear", required=True
    ),
    _make_argument(
        "--progress",
        "shared folder in which this stream keeps its progress",
        required=True,
    ),
    _make_argument("--files-per-batch", type=int),
)
_DATABASE_ARGS = (
    _make_argument("--url", "JDBC URL", required=True),
    _key_value_argument("--option", "JDBC option"),
)
_OUTPUT_ARGS = (
    _make_argument(
        "--output", "new Parquet folder for the result, which is otherwise printed"
    ),
    _make_argument("--rows", "rows to print", type=int, default=20),
)


def _open(location: str, create: bool = False) -> Warehouse:
    return Warehouse(build_session(), location, create=create)


def _read_listings(args: Namespace) -> DataFrame:
    return ingest.read_listings(_open(args.listings or args.state))


def _build_sync_options(args: Namespace) -> sync.SyncOptions:
    return sync.SyncOptions(args.alarm_share, args.spare_malformed, args.reuse_moves)


def _policy(args: Namespace) -> CallPolicy:
    return CallPolicy(args.tries, args.pause, args.calls_per_second, args.outage_calls)


def _build_refresh_options(
    args: Namespace,
) -> tuple[sync.SyncOptions, int, refresh.Stages]:
    return (
        _build_sync_options(args),
        args.calls_per_commit,
        refresh.Stages(args.renew, args.skip_refused),
    )


def _build_metadata_service(args: Namespace, warehouse: Warehouse) -> services.Service:
    if args.metadata_service == "recorded":
        return services.recorded_service(
            warehouse[schemas.SERVICE_REPLIES], METADATA_SERVICE
        )
    if args.metadata_service == "files":
        return hashing_service(args.tasks)
    timeout = args.time_limit or services.METADATA_TIME_LIMIT
    return services.http_metadata_service(
        args.metadata_service, timeout, args.tasks, _policy(args)
    )


def _build_caption_service(args: Namespace, warehouse: Warehouse) -> services.Service:
    if args.caption_model == "recorded":
        return services.recorded_service(
            warehouse[schemas.SERVICE_REPLIES], CAPTION_SERVICE
        )
    timeout = args.time_limit or services.CAPTION_TIME_LIMIT
    return services.http_caption_model(
        args.caption_model, timeout, args.tasks, _policy(args)
    )


def _fail_on_outages(
    warehouse: Warehouse, run_times: Sequence[datetime], *service_names: str
) -> None:
    """Exit with an error if any of these runs hit an outage of a named service. Results are already committed."""
    run_filter = col("run_ts").isin(*map(instant, run_times)) & col("service").isin(
        *service_names
    )
    if halted_run := warehouse[schemas.HALTED_RUNS].filter(run_filter).first():
        raise SystemExit(
            f"the {halted_run.service} service is down; {halted_run.unasked} subjects were not asked about"
        )


def _report_calls(attempts_df: DataFrame, args: Namespace) -> None:
    summary = summarize_run(attempts_df, args.run_time).first()
    message = f"{summary.failed} of {summary.attempts} calls failed"
    if summary.failed and args.fail_on_error:
        raise SystemExit(message)
    print(message)


def _output_result(result_df: DataFrame, args: Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=80)


@_command(
    _make_argument("zone", choices=schemas.ZONES),
    _make_argument("folder"),
    _make_argument("--format", choices=FORMATS, default="csv"),
    _STATE_ARG,
)
def _load(args: Namespace) -> None:
    """Load one zone's listing files and quarantine malformed records."""
    ingest.load_listing(
        _open(args.state, create=True), args.folder, args.format, args.zone
    )


@_command(_STATE_ARG, _RUN_TIME_ARG, _LISTINGS_ARG, *_SYNC_ARGS)
def _sync(args: Namespace) -> None:
    """Sync the catalog, metadata and logs with the latest listings."""
    sync.sync_catalog(
        _open(args.state, create=True),
        _read_listings(args),
        args.run_time,
        _build_sync_options(args),
    )


@_command(
    _STATE_ARG,
    _RUN_TIME_ARG,
    _METADATA_SERVICE_ARG,
    *_SERVICE_CALL_ARGS,
    _FAIL_ON_ERROR_ARG,
    _SKIP_REFUSED_ARG,
)
def _enrich(args: Namespace) -> None:
    """Fetch the hash, EXIF and preview for files that are missing them."""
    warehouse = _open(args.state)
    if args.skip_refused:
        repair.refresh_skip_list(warehouse)
    skip_df = warehouse[schemas.SKIP_LIST] if args.skip_refused else None
    attempts_df = enrich.update_metadata(
        warehouse,
        _build_metadata_service(args, warehouse),
        args.run_time,
        skip_df,
        args.calls_per_commit,
    )
    _fail_on_outages(warehouse, [args.run_time], METADATA_SERVICE)
    _report_calls(attempts_df, args)


@_command(_STATE_ARG, _RUN_TIME_ARG)
def _merge_replies(args: Namespace) -> None:
    """Upsert recorded metadata responses into the metadata table."""
    warehouse = _open(args.state)
    enrich.merge_recorded_replies(
        warehouse, warehouse[schemas.SERVICE_REPLIES], args.run_time
    )


@_command(_make_argument("model"), _make_argument("prompt"), _STATE_ARG, _RUN_TIME_ARG)
def _select_model(args: Namespace) -> None:
    """Set the model and prompt for future caption runs."""
    print(
        enrich.set_active_caption_conf(
            _open(args.state, create=True), args.model, args.prompt, args.run_time
        )
    )


@_command(
    _STATE_ARG,
    _RUN_TIME_ARG,
    _CAPTION_MODEL_ARG,
    *_SERVICE_CALL_ARGS,
    _FAIL_ON_ERROR_ARG,
)
def _caption(args: Namespace) -> None:
    """Generate one caption for each uncaptioned image."""
    warehouse = _open(args.state)
    attempts_df = enrich.update_captions(
        warehouse,
        _build_caption_service(args, warehouse),
        args.run_time,
        args.calls_per_commit,
    )
    _fail_on_outages(warehouse, [args.run_time], CAPTION_SERVICE)
    _report_calls(attempts_df, args)


@_command(_STATE_ARG)
def _backfill_stamps(args: Namespace) -> None:
    """Backfill caption timestamps in the live log for every copy of a captioned image."""
    enrich.backfill_caption_stamps(_open(args.state))


@_command(
    _STATE_ARG,
    _RUN_TIME_ARG,
    _make_argument("--marts", "location of the marts, by default the warehouse"),
)
def _marts(args: Namespace) -> None:
    """Append to the five history marts and overwrite the duplicates table, using the change feed if available."""
    marts.update_marts(
        _open(args.state), _open(args.marts or args.state, create=True), args.run_time
    )


@_command(
    _make_argument("table", choices=_HISTORY_MARTS, metavar="table"),
    _make_argument(
        "first", "time of the first run to show", type=datetime.fromisoformat
    ),
    _make_argument("last", "time of the last run to show", type=datetime.fromisoformat),
    _STATE_ARG,
    *_OUTPUT_ARGS,
)
def _history(args: Namespace) -> None:
    """Show the rows appended to a history mart by runs in a time range."""
    _output_result(
        marts.read_history_between(
            _open(args.state), _TABLES[args.table], args.first, args.last
        ),
        args,
    )


@_command(_STATE_ARG, _RUN_TIME_ARG)
def _start_feed(args: Namespace) -> None:
    """Enable the change feed, which drives incremental updates of the marts and `watch changes`."""
    changes.start_change_feed(_open(args.state, create=True), args.run_time)


@_command(
    _make_argument("version", "the number of a commit", type=int),
    _STATE_ARG,
    *_OUTPUT_ARGS,
)
def _changed_since(args: Namespace) -> None:
    """Show the files changed since a version according to the change feed, and print the current version."""
    warehouse = _open(args.state)
    _output_result(
        summarize_file_changes(changes.read_changes_since(warehouse, args.version)),
        args,
    )
    print(f"now at version {warehouse.version}")


@_command(
    _STATE_ARG,
    _make_argument(
        "--check-only",
        "change nothing, and fail if the feed lacks changes",
        action="store_true",
    ),
)
def _reconcile_feed(args: Namespace) -> None:
    """Add table changes made by external writers to the change feed."""
    warehouse = _open(args.state)
    if not args.check_only:
        print(f"announced {changes.reconcile_change_feed(warehouse).count()} changes")
    elif missing_count := changes.feed_drift(warehouse).count():
        raise SystemExit(f"the feed lacks {missing_count} changes")


@_command(_STATE_ARG)
def _store_previews(args: Namespace) -> None:
    """Copy previews from the source tables into the preview store."""
    previews.store_previews(_open(args.state))


@_command(_STATE_ARG, _RUN_TIME_ARG)
def _purge_previews(args: Namespace) -> None:
    """Delete unreferenced previews from the preview store."""
    print(
        f"purged {previews.purge_previews(_open(args.state), args.run_time).count()} previews"
    )


@_command(
    _STATE_ARG,
    _make_argument(
        "--substrings-only", "leave the keyword index as it is", action="store_true"
    ),
)
def _index(args: Namespace) -> None:
    """Rebuild the keyword index, then update the substring index using the change feed if available."""
    warehouse = _open(args.state)
    if not args.substrings_only:
        discovery.refresh_word_index(warehouse, warehouse)
    discovery.update_substring_index(warehouse, warehouse)


@_command(_make_argument("terms", nargs="+", metavar="term"), _STATE_ARG, *_OUTPUT_ARGS)
def _search(args: Namespace) -> None:
    """Search the substring index for images whose caption or path contains a term."""
    _output_result(discovery.search_substrings(_open(args.state), args.terms), args)


@_command(_STATE_ARG)
def _index_keywords(args: Namespace) -> None:
    """Update the keyword postings read by `rank` and `complete`, using the change feed if available."""
    warehouse = _open(args.state)
    keywords.update_keywords(warehouse, warehouse)


@_command(
    _make_argument("terms", nargs="+", metavar="word"),
    _make_argument("--results", type=int, default=MAX_RESULTS),
    _STATE_ARG,
    *_OUTPUT_ARGS,
)
def _rank(args: Namespace) -> None:
    """Rank images by caption relevance to the search terms, using the keyword postings."""
    _output_result(
        keywords.search_keywords(_open(args.state), args.terms, args.results), args
    )


@_command(
    _make_argument("beginning"),
    _make_argument("--results", type=int, default=MAX_SUGGESTIONS),
    _STATE_ARG,
    *_OUTPUT_ARGS,
)
def _complete(args: Namespace) -> None:
    """Suggest the most frequent caption words that start with a prefix."""
    _output_result(
        suggest_completions(
            keywords.read_postings(_open(args.state)), args.beginning, args.results
        ),
        args,
    )


@_command(
    _STATE_ARG,
    _RUN_TIME_ARG,
    _LISTINGS_ARG,
    *_SYNC_ARGS,
    _METADATA_SERVICE_ARG,
    _CAPTION_MODEL_ARG,
    *_SERVICE_CALL_ARGS,
    *_STAGE_ARGS,
)
def _refresh(args: Namespace) -> None:
    """Sync, enrich, caption and refresh the marts."""
    warehouse = _open(args.state, create=True)
    clients = _build_metadata_service(args, warehouse), _build_caption_service(
        args, warehouse
    )
    refresh.full_refresh(
        warehouse,
        _read_listings(args),
        *clients,
        args.run_time,
        *_build_refresh_options(args),
    )
    _fail_on_outages(warehouse, [args.run_time], METADATA_SERVICE, CAPTION_SERVICE)


@_command(
    _STATE_ARG,
    *_STREAM_ARGS,
    _make_argument(
        "--complete-through",
        "start of the last finished crawl",
        type=datetime.fromisoformat,
    ),
    *_SYNC_ARGS,
    _METADATA_SERVICE_ARG,
    _CAPTION_MODEL_ARG,
    *_SERVICE_CALL_ARGS,
    *_STAGE_ARGS,
)
def _catch_up(args: Namespace) -> None:
    """Run one refresh per complete snapshot received. By default, all but the latest are treated as complete."""
    warehouse = _open(args.state, create=True)
    clients = _build_metadata_service(args, warehouse), _build_caption_service(
        args, warehouse
    )
    listing_stream = stream_listings(warehouse.spark, args.source, args.files_per_batch)
    applied_snapshots = snapshots.incremental_refresh(
        listing_stream,
        warehouse,
        args.progress,
        *clients,
        args.complete_through,
        *_build_refresh_options(args),
    )
    print(f"applied {len(applied_snapshots)} snapshots", *applied_snapshots, sep="\n")
    _fail_on_outages(warehouse, applied_snapshots, METADATA_SERVICE, CAPTION_SERVICE)


@_command(
    _make_argument("monitor", choices=_MONITORS),
    _STATE_ARG,
    *_STREAM_ARGS,
    _make_argument("--target", "location of this job's own tables", required=True),
    _make_argument(
        "--interval", "keep running and look for input this often, such as '5 minutes'"
    ),
    _make_argument("--term", "the saved search's term", default=CAPTION_TERM),
)
def _watch(args: Namespace) -> None:
    """Update tables from a stream. 'changes' and 'album' handle deletes; the others join against the current state."""
    warehouse = _open(args.state)
    sink = Sink(_open(args.target, create=True), args.progress, args.interval)
    catalog_df = warehouse[schemas.CATALOG]
    metadata_df = warehouse.light(schemas.METADATA)

    def read_stream(table: schemas.Table) -> DataFrame:
        return stream_table(warehouse.spark, args.source, table, args.files_per_batch)

    match args.monitor:
        case "new-files":
            listing_stream = stream_listings(
                warehouse.spark, args.source, args.files_per_batch
            )
            query = monitors.watch_new_files(listing_stream, catalog_df, sink)
        case "duplicates":
            query = monitors.watch_duplicates(
                read_stream(schemas.METADATA), catalog_df, sink
            )
        case "service-health":
            query = monitors.watch_service_health(
                read_stream(schemas.SERVICE_REPLIES), sink
            )
        case "saved-search":
            query = monitors.watch_saved_search(
                read_stream(schemas.CAPTIONS), catalog_df, metadata_df, args.term, sink
            )
        case "metadata-replies":
            query = monitors.watch_metadata_replies(
                read_stream(schemas.SERVICE_REPLIES), sink
            )
        case "changes":
            query = watch_changes(read_stream(schemas.CHANGES), sink)
        case "album":
            query = watch_album(read_stream(schemas.CHANGES), args.term, sink)
        case _:
            query = monitors.watch_caption_delay(
                read_stream(schemas.LOG), read_stream(schemas.CAPTIONS), sink
            )
    query.awaitTermination()


@_command(
    _make_argument("tables", nargs="+", choices=_TABLES, metavar="table"),
    _STATE_ARG,
    *_DATABASE_ARGS,
    _make_argument("--connections", type=int, default=Database.connections),
    _make_argument(
        "--prefix",
        "put before each name in the database, such as 'photos.'",
        default="",
    ),
)
def _export(args: Namespace) -> None:
    """Export tables to a relational database, overwriting any previous export."""
    database = Database(args.url, dict(args.option), args.connections)
    ingest.export_tables(
        _open(args.state),
        database,
        {_TABLES[name]: args.prefix + name for name in args.tables},
    )


@_command(
    _TABLE_ARG,
    _make_argument("name", "the table's name in the database"),
    _STATE_ARG,
    *_DATABASE_ARGS,
    _make_argument(
        "--where",
        "one of several disjoint parts to read at once",
        action="append",
        default=[],
    ),
)
def _import(args: Namespace) -> None:
    """Overwrite a table with the rows of a database table, for example to migrate from an existing database."""
    database = Database(args.url, dict(args.option))
    ingest.import_table(
        _open(args.state, create=True),
        database,
        _TABLES[args.table],
        args.name,
        args.where,
    )


@_command(_TABLE_ARG, _STATE_ARG)
def _compact(args: Namespace) -> None:
    """Compact a table's small files and sort its rows by key."""
    layout.compact_table(_open(args.state), _TABLES[args.table])


@_command(
    _STATE_ARG,
    _make_argument(
        "--target",
        "location of the marts or of a stopped stream, by default the warehouse",
    ),
)
def _compact_ledgers(args: Namespace) -> None:
    """Compact the change ledgers of incremental marts or a stream, dropping changes that cancel out."""
    target = _open(args.target or args.state)
    marts.compact_mart_ledger(target)
    compact_received_changes(_open(args.state), target)


@_command(
    _make_argument("prefix", "put before each name, such as 'photos.'"),
    _make_argument("buckets", type=int),
    _STATE_ARG,
)
def _bucket(args: Namespace) -> None:
    """Publish the path-keyed tables to the Spark catalog as bucketed tables, so they join without a shuffle."""
    layout.publish_bucketed(_open(args.state), args.prefix, args.buckets)


@_command(
    _TABLE_ARG,
    _make_argument("folder"),
    _key_value_argument("--rename", "a source column and its name here"),
    _STATE_ARG,
)
def _import_files(args: Namespace) -> None:
    """Add rows from a Parquet directory to a table, for example to import history from a previous warehouse."""
    warehouse = _open(args.state, create=True)
    ingest.import_rows(
        warehouse,
        warehouse.spark.read.parquet(args.folder),
        _TABLES[args.table],
        dict(args.rename),
    )


@_command(_make_argument("folder"), _STATE_ARG)
def _export_reports(args: Namespace) -> None:
    """Export the duplicates and extensions reports as text files, sorted by count in descending order."""
    print(exports.export_reports(_open(args.state), args.folder))


@_command(_STATE_ARG, _RUN_TIME_ARG, _LISTINGS_ARG)
def _renew(args: Namespace) -> None:
    """Requeue files that changed on disk for metadata enrichment."""
    repair.requeue_modified_files(
        _open(args.state), _read_listings(args), args.run_time
    )


@_command(_STATE_ARG, _RUN_TIME_ARG)
def _repair_log(args: Namespace) -> None:
    """Reconcile the audit logs with the catalog and metadata tables."""
    repair.repair_audit_log(_open(args.state), args.run_time)


@_command(_STATE_ARG)
def _fill_from_copies(args: Namespace) -> None:
    """Backfill missing EXIF or previews from another copy of the same file."""
    repair.fill_metadata_from_copies(_open(args.state))


@_command(
    _make_argument("text"),
    _key_value_argument("--bind", "value of a :NAME marker"),
    _STATE_ARG,
    *_OUTPUT_ARGS,
)
def _sql(args: Namespace) -> None:
    """Run SQL over the tables and report views."""
    _output_result(views.run_sql(_open(args.state), args.text, dict(args.bind)), args)


@_command(
    _make_argument("name", choices=discover_queries(), metavar="name"),
    _key_value_argument("--set", "a parameter"),
    _STATE_ARG,
    *_OUTPUT_ARGS,
)
def _query(args: Namespace) -> None:
    """Run a predefined query without modifying the warehouse."""
    query = discover_queries()[args.name]
    _, _, *parameters = inspect.signature(query).parameters.values()
    parsers = {
        param.name: _PARSERS[param.annotation]
        for param in parameters
        if param.annotation in _PARSERS
    }
    if unknown_params := dict(args.set).keys() - parsers.keys():
        raise SystemExit(
            f"{args.name} takes {sorted(parsers)}, not {sorted(unknown_params)}"
        )
    result_df = query(
        build_session(),
        args.state,
        **{name: parsers[name](value) for name, value in args.set},
    )
    if args.name in exports.REPORTS and not args.output:
        result_df = exports.sort_report(result_df, args.name)
    _output_result(result_df, args)


@_command()
def _queries(_: Namespace) -> None:
    """List the predefined queries."""
    for name, query in sorted(discover_queries().items()):
        print(f"{name:<28}{inspect.getdoc(query).splitlines()[0]}")


@releasing_scratch()
def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = ArgumentParser(prog="pixledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__[1:].replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler, run_time=datetime.now(UTC))
        for add_argument in arguments:
            add_argument(subparser)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pixledger").setLevel(logging.INFO)
    args.run(args)
