"""Names, schemas and keys of all tables. Every read uses these definitions; schemas are never inferred."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

COLLECTION, ARCHIVE, TRASH = ZONES = ("collection", "archive", "trash")
RUN_DATE = "run_date"

_TEXT = StringType()
_BYTES = BinaryType()
_TIME = TimestampType()
_FLAG = BooleanType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Points to a preview either in the preview store (`id` is its digest) or in the input table `source` (`id` is a path).
PREVIEW_REFERENCE = _struct(source=_TEXT, id=_TEXT, bytes=_INT)


@dataclass(frozen=True)
class PartitionSpec:
    """A partition column and the SQL expression that derives it from the table's columns."""

    name: str
    kind: DataType
    formula: str


@dataclass(frozen=True)
class Table:
    """A table definition. Storage does not enforce `key` or NOT NULL constraints; `operators.quality` checks both."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    partition: PartitionSpec | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.schema if not field.nullable]

    @property
    def has_previews(self) -> bool:
        return (
            "preview" in self.columns
            and self.schema["preview"].dataType == _BYTES
            and self != PREVIEWS
        )

    @property
    def light(self) -> Table:
        """The table as stored by jobs, with binary previews replaced by references."""
        if not self.has_previews:
            return self
        reference = StructField("preview", PREVIEW_REFERENCE)
        return replace(
            self,
            schema=StructType(
                [
                    reference if field.name == "preview" else field
                    for field in self.schema
                ]
            ),
        )


def _table(
    name: str,
    columns: dict[str, DataType],
    key: Sequence[str] = (),
    optional: Sequence[str] = (),
) -> Table:
    fields = [
        StructField(column, data_type, column in optional)
        for column, data_type in columns.items()
    ]
    return Table(name, StructType(fields), tuple(key))


def _table_by_run_date(
    name: str, columns: dict[str, DataType], optional: Sequence[str] = ()
) -> Table:
    """Define a table that each run appends to, partitioned by the UTC date of its first column, the run timestamp."""
    partition_expr = f"date_from_unix_date(CAST(floor(unix_seconds({next(iter(columns))}) / 86400) AS INT))"
    return replace(
        _table(name, columns, optional=optional),
        partition=PartitionSpec(RUN_DATE, DateType(), partition_expr),
    )


# Input tables, written by the crawler and the service call recorder.

_LISTING_FIELDS = dict(
    abs_filename=_TEXT,
    last_modified_ts=_LONG,
    size=_LONG,
    snapshot_time=_TIME,
    base_path=_TEXT,
    relative_path=_TEXT,
)
_RESPONSE_FIELDS = dict(status=_INT, body=_TEXT)
_CALL_FIELDS = dict(**_RESPONSE_FIELDS, replied_at=_TIME, elapsed_ms=_INT)
# A subject's last attempt, its `earlier` attempts in the same run, and whether its task `halted` due to an outage.
_RETRY_FIELDS = dict(
    **_CALL_FIELDS, earlier=ArrayType(_struct(**_CALL_FIELDS)), halted=_FLAG
)
LIVE_RESPONSE_SCHEMA = _struct(**_RETRY_FIELDS)

LISTINGS = {zone: _table(f"tree_{zone}", _LISTING_FIELDS) for zone in ZONES}
SERVICE_REPLIES = _table(
    "service_replies",
    dict(
        reply_id=_LONG,
        service=_TEXT,
        subject=_TEXT,
        caption_conf_id=_LONG,
        replied_at=_TIME,
        status=_INT,
        elapsed_ms=_INT,
        body=_TEXT,
    ),
    key=["reply_id"],
    optional=["caption_conf_id", "status", "elapsed_ms", "body"],
)

# State tables. A path identifies a file, a hash identifies its content, and `type` is the file's zone.

_AUDIT_FIELDS = dict(
    tree_add_ts=_TIME, metadata_add_ts=_TIME, caption_add_ts=_TIME, hash=_TEXT
)
_OPTIONAL_AUDIT_COLUMNS = ["metadata_add_ts", "caption_add_ts", "hash"]

CATALOG = _table(
    "core_tree",
    dict(
        abs_filename=_TEXT,
        size=_LONG,
        last_modified_ts=_LONG,
        type=_TEXT,
        base_path=_TEXT,
        relative_path=_TEXT,
    ),
    key=["abs_filename"],
)
METADATA = _table(
    "core_metadata",
    dict(abs_filename=_TEXT, hash=_TEXT, exif=_TEXT, preview=_BYTES),
    key=["abs_filename"],
    optional=["exif", "preview"],
)
CAPTIONS = _table(
    "core_caption",
    dict(hash=_TEXT, caption_conf_id=_LONG, caption=_TEXT, create_ts=_TIME),
    key=["hash", "create_ts"],
)
CAPTION_CONF = _table(
    "caption_conf", dict(id=_LONG, model=_TEXT, prompt=_TEXT), key=["id"]
)
CONF_SELECTION = _table(
    "caption_conf_selection",
    dict(selection_ts=_TIME, caption_conf_id=_LONG),
    key=["selection_ts"],
)
LOG = _table(
    "core_log",
    dict(abs_filename=_TEXT, **_AUDIT_FIELDS),
    key=["abs_filename"],
    optional=_OPTIONAL_AUDIT_COLUMNS,
)
DELETED_LOG = _table(
    "core_deleted_log",
    dict(abs_filename=_TEXT, tree_del_ts=_TIME, **_AUDIT_FIELDS),
    key=["abs_filename", "tree_del_ts"],
    optional=_OPTIONAL_AUDIT_COLUMNS,
)
STATE_TABLES = (
    CATALOG,
    METADATA,
    CAPTIONS,
    CAPTION_CONF,
    CONF_SELECTION,
    LOG,
    DELETED_LOG,
)

PREVIEWS = _table(
    "previews", dict(preview_id=_TEXT, preview=_BYTES), key=["preview_id"]
)

_CHANGE_FIELDS = dict(
    abs_filename=_TEXT,
    type=_TEXT,
    size=_LONG,
    relative_path=_TEXT,
    hash=_TEXT,
    preview=PREVIEW_REFERENCE,
    has_exif=_FLAG,
    logged_hash=_TEXT,
    metadata_add_ts=_TIME,
    caption_conf_id=_LONG,
    caption=_TEXT,
    create_ts=_TIME,
)
# The change feed; see `operators.changes` for the row format. `version` is the commit number.
CHANGES = _table(
    "changes",
    dict(version=_LONG, sign=_LONG, **_CHANGE_FIELDS),
    optional=[*_CHANGE_FIELDS],
)

# Job audit and quarantine tables.

MALFORMED_LISTING_ROWS = _table(
    "malformed_listing_rows",
    dict(type=_TEXT, **_LISTING_FIELDS, raw_record=_TEXT, source_file=_TEXT),
    optional=[*_LISTING_FIELDS, "raw_record"],
)
SYNC_JOURNAL = _table_by_run_date(
    "sync_journal", dict(run_ts=_TIME, abs_filename=_TEXT, action=_TEXT)
)
# Conflicting rows share a key in this table and are replaced together.
SYNC_QUARANTINE = _table(
    "sync_quarantine",
    dict(type=_TEXT, **_LISTING_FIELDS),
    key=["abs_filename", "snapshot_time"],
)
CARRIED_MOVES = _table(
    "carried_moves", dict(run_ts=_TIME, abs_filename=_TEXT, moved_from=_TEXT)
)
SKIP_LIST = _table("skip_list", dict(abs_filename=_TEXT), key=["abs_filename"])
PENDING_METADATA = _table(
    "pending_metadata_answers",
    dict(subject=_TEXT, **_RETRY_FIELDS),
    optional=[*_RETRY_FIELDS],
)
PENDING_CAPTIONS = _table(
    "pending_caption_answers",
    dict(subject=_TEXT, caption_conf_id=_LONG, **_RETRY_FIELDS),
    optional=[*_RETRY_FIELDS],
)
METADATA_ATTEMPTS = _table_by_run_date(
    "metadata_attempts",
    dict(run_ts=_TIME, abs_filename=_TEXT, outcome=_TEXT, tries=_INT),
)
CAPTION_ATTEMPTS = _table_by_run_date(
    "caption_attempts",
    dict(
        run_ts=_TIME,
        hash=_TEXT,
        abs_filename=_TEXT,
        caption_conf_id=_LONG,
        outcome=_TEXT,
        tries=_INT,
    ),
)
METADATA_RUNS = _table(
    "metadata_runs",
    dict(run_ts=_TIME, attempts=_LONG, stored=_LONG, failed=_LONG),
    ["run_ts"],
)
CAPTION_RUNS = _table(
    "caption_runs",
    dict(run_ts=_TIME, attempts=_LONG, stored=_LONG, failed=_LONG),
    ["run_ts"],
)
METADATA_FAILURES = _table(
    "metadata_failures",
    dict(run_ts=_TIME, abs_filename=_TEXT, outcome=_TEXT, **_RESPONSE_FIELDS),
    optional=[*_RESPONSE_FIELDS],
)
CAPTION_FAILURES = _table(
    "caption_failures",
    dict(
        run_ts=_TIME,
        hash=_TEXT,
        abs_filename=_TEXT,
        caption_conf_id=_LONG,
        outcome=_TEXT,
        **_RESPONSE_FIELDS,
    ),
    optional=[*_RESPONSE_FIELDS],
)
UNUSABLE_REPLIES = _table(
    "unusable_replies",
    dict(
        reply_id=_LONG,
        abs_filename=_TEXT,
        replied_at=_TIME,
        outcome=_TEXT,
        **_RESPONSE_FIELDS,
    ),
    key=["reply_id"],
    optional=[*_RESPONSE_FIELDS],
)
HALTED_RUNS = _table(
    "halted_runs",
    dict(run_ts=_TIME, service=_TEXT, unasked=_LONG),
    key=["run_ts", "service"],
)
PURGED_PREVIEWS = _table_by_run_date(
    "purged_previews", dict(run_ts=_TIME, preview_id=_TEXT, preview_bytes=_LONG)
)
JOB_TABLES = (
    MALFORMED_LISTING_ROWS,
    SYNC_JOURNAL,
    SYNC_QUARANTINE,
    CARRIED_MOVES,
    SKIP_LIST,
    METADATA_RUNS,
    METADATA_ATTEMPTS,
    METADATA_FAILURES,
    CAPTION_RUNS,
    CAPTION_ATTEMPTS,
    CAPTION_FAILURES,
    UNUSABLE_REPLIES,
    HALTED_RUNS,
    PURGED_PREVIEWS,
)

# Data marts. The first five are history tables, with the run timestamp in `ts`.

COVERAGE_HISTORY = _table_by_run_date(
    "coverage_counts",
    dict(
        ts=_TIME,
        known_files_archive=_LONG,
        known_files_collection=_LONG,
        known_files_trash=_LONG,
        known_files_total=_LONG,
        metadata_ratio=_DOUBLE,
        metadata_total=_LONG,
        metadata_nopreview=_LONG,
        metadata_noexif=_LONG,
        metadata_full=_LONG,
    ),
    optional=["metadata_ratio"],
)
EXTENSION_HISTORY = _table_by_run_date(
    "files_and_types",
    dict(ts=_TIME, file_type=_TEXT, cnt=_LONG),
    optional=["ts", "file_type", "cnt"],
)
TOTAL_HISTORY = _table_by_run_date(
    "total_count_by_type", dict(ts=_TIME, type=_TEXT, count=_LONG)
)
PREVIEW_HISTORY = _table_by_run_date(
    "preview_count_by_type", dict(ts=_TIME, type=_TEXT, count=_LONG)
)
CAPTION_HISTORY = _table_by_run_date(
    "caption_count_by_type",
    dict(ts=_TIME, type=_TEXT, caption_conf_id=_LONG, model=_TEXT, count=_LONG),
)
DUPLICATES = _table(
    "collection_duplicates",
    dict(abs_filename=_TEXT, hash=_TEXT, preview=_BYTES, cnt=_LONG, delete=_FLAG),
    key=["abs_filename"],
    optional=["preview"],
)
MART_TABLES = (
    COVERAGE_HISTORY,
    EXTENSION_HISTORY,
    TOTAL_HISTORY,
    PREVIEW_HISTORY,
    CAPTION_HISTORY,
    DUPLICATES,
)

# State persisted between refreshes by marts that update incrementally from the change feed.

APPLIED_CHANGES = _table("applied_changes", dict(source=_TEXT, version=_LONG))
MART_TOTALS = _table(
    "mart_totals",
    dict(mart=_TEXT, item=_TEXT, caption_conf_id=_LONG, value=_LONG),
    key=["mart", "item", "caption_conf_id"],
    optional=["caption_conf_id"],
)
MART_LEDGER = _table(
    "mart_ledger",
    dict(
        hash=_TEXT,
        abs_filename=_TEXT,
        type=_TEXT,
        preview=PREVIEW_REFERENCE,
        caption_conf_id=_LONG,
        sign=_LONG,
    ),
    optional=["abs_filename", "type", "preview", "caption_conf_id"],
)

# Derived tables: search indexes and tables maintained by the streaming jobs.

WORD_INDEX = _table(
    "word_index",
    dict(word=_TEXT, hash=_TEXT, occurrences=_LONG, files=_LONG),
    key=["word", "hash"],
)
_KEYWORD_LEDGER_FIELDS = dict(
    abs_filename=_TEXT,
    type=_TEXT,
    caption_conf_id=_LONG,
    caption=_TEXT,
    create_ts=_TIME,
)
KEYWORD_LEDGER = _table(
    "keyword_ledger",
    dict(hash=_TEXT, sign=_LONG, **_KEYWORD_LEDGER_FIELDS),
    optional=[*_KEYWORD_LEDGER_FIELDS],
)
KEYWORD_POSTINGS = _table(
    "keyword_postings",
    dict(
        word=_TEXT,
        hash=_TEXT,
        occurrences=_LONG,
        length=_INT,
        files=_LONG,
        abs_filename=_TEXT,
        sign=_LONG,
    ),
    optional=["abs_filename"],
)
# Single row: the source feed and last `version` applied to the keyword postings, plus the totals used for ranking.
KEYWORD_STATUS = _table(
    "keyword_status",
    dict(source=_TEXT, version=_LONG, documents=_LONG, words=_LONG, updates=_INT),
    optional=["source"],
)
GRAM_POSTINGS = _table(
    "gram_postings",
    dict(gram=_TEXT, shard=_INT, files=_INT, slots=ArrayType(_INT)),
    key=["gram", "shard"],
)
_INDEXED_TEXT_FIELDS = dict(
    shard=_INT,
    slot=_INT,
    abs_filename=_TEXT,
    hash=_TEXT,
    path_text=_TEXT,
    caption_text=_TEXT,
)
INDEXED_TEXTS = replace(
    _table(
        "indexed_texts",
        _INDEXED_TEXT_FIELDS,
        key=["shard", "slot"],
        optional=["hash", "caption_text"],
    ),
    partition=PartitionSpec("shelf", _INT, "shard % 1024"),
)
RETIRED_SLOTS = _table(
    "retired_slots", dict(shard=_INT, slot=_INT), key=["shard", "slot"]
)
# Single row: the source feed and last `version` applied to the substring index, plus index statistics.
INDEX_STATUS = _table(
    "index_status",
    dict(
        source=_TEXT,
        version=_LONG,
        shards=_INT,
        entries=_LONG,
        retired=_LONG,
        updates=_INT,
    ),
    optional=["source"],
)
UNKNOWN_FILES = _table(
    "unknown_files",
    dict(abs_filename=_TEXT, first_seen=_TIME, last_seen=_TIME, max_size=_LONG),
    key=["abs_filename"],
)
REPLIED_METADATA = _table(
    "replied_metadata",
    dict(
        abs_filename=_TEXT,
        reply_id=_LONG,
        replied_at=_TIME,
        hash=_TEXT,
        exif=_TEXT,
        preview=_BYTES,
    ),
    key=["abs_filename"],
    optional=["exif", "preview"],
)
DUPLICATE_COUNTS = _table(
    "duplicate_counts",
    dict(hash=_TEXT, cnt=_LONG, first_filename=_TEXT, extra_bytes=_LONG),
    key=["hash"],
)
ALBUM = _table(
    "album",
    dict(abs_filename=_TEXT, hash=_TEXT, caption=_TEXT, create_ts=_TIME),
    key=["abs_filename"],
)
ALBUM_CAPTIONS = _table(
    "album_captions", dict(hash=_TEXT, caption=_TEXT, create_ts=_TIME), key=["hash"]
)
SERVICE_HEALTH = _table(
    "service_health",
    dict(
        service=_TEXT,
        hour_start=_TIME,
        calls=_LONG,
        timeouts=_LONG,
        errors=_LONG,
        mean_ms=_DOUBLE,
        max_ms=_INT,
    ),
    key=["service", "hour_start"],
    optional=["mean_ms", "max_ms"],
)
ENRICHMENT_EVENTS = _table(
    "enrichment_events",
    dict(hash=_TEXT, event_ts=_TIME, abs_filename=_TEXT),
    optional=["abs_filename"],
)
CAPTION_DELAYS = _table(
    "caption_delays",
    dict(
        abs_filename=_TEXT,
        hash=_TEXT,
        metadata_add_ts=_TIME,
        caption_ts=_TIME,
        delay_us=_LONG,
    ),
    key=["abs_filename"],
)
_RECEIVED_CHANGE_FIELDS = dict(
    abs_filename=_TEXT, size=_LONG, caption_conf_id=_LONG, caption=_TEXT, event_ts=_TIME
)
RECEIVED_CHANGES = _table(
    "received_changes",
    dict(hash=_TEXT, kind=_TEXT, version=_LONG, sign=_LONG, **_RECEIVED_CHANGE_FIELDS),
    optional=[*_RECEIVED_CHANGE_FIELDS],
)
# Single row: the version up to which all changes have been received and consolidated into net changes.
NETTED_CHANGES = _table("netted_changes", dict(version=_LONG))
ALBUM_TERM = _table("album_term", dict(term=_TEXT))
DERIVED_TABLES = (
    WORD_INDEX,
    UNKNOWN_FILES,
    REPLIED_METADATA,
    DUPLICATE_COUNTS,
    ALBUM,
    SERVICE_HEALTH,
    CAPTION_DELAYS,
)

ALL_TABLES = (
    *LISTINGS.values(),
    SERVICE_REPLIES,
    *STATE_TABLES,
    *JOB_TABLES,
    *MART_TABLES,
    *DERIVED_TABLES,
)
PREVIEW_TABLES = tuple(table for table in ALL_TABLES if table.has_previews)
