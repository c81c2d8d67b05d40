"""Shared SQL expressions and subqueries for the DuckDB statements."""

from __future__ import annotations

from pixledger.queries.inputs import RUN_TIME

RUN_TIME_SQL = f"TIMESTAMPTZ '{RUN_TIME.isoformat()}'"

LISTING_ROWS = """(
    SELECT 'archive' AS type, * FROM tree_archive
    UNION ALL BY NAME SELECT 'collection' AS type, * FROM tree_collection
    UNION ALL BY NAME SELECT 'trash' AS type, * FROM tree_trash
)"""
HAS_MEDIA_EXTENSION = (
    r"regexp_matches(lower(abs_filename), '\.(gif|heic|jpeg|jpg|mov|mp4|nef|png|rw2)$')"
)
IS_LATEST_SNAPSHOT = f"snapshot_time = (SELECT max(snapshot_time) FROM {LISTING_ROWS})"
MEDIA_ROWS = f"""(
    SELECT DISTINCT * FROM {LISTING_ROWS}
    WHERE size != 0 AND {HAS_MEDIA_EXTENSION}
      AND NOT contains(abs_filename, '/.') AND NOT contains(lower(abs_filename), '/captureone/')
)"""
LATEST_MEDIA_ROWS = f"(FROM {MEDIA_ROWS} WHERE {IS_LATEST_SNAPSHOT})"

COLLECTION_FILES = "(FROM core_tree WHERE type = 'collection')"
FILE_NAME = "string_split(abs_filename, '/')[-1]"
FILE_TYPE = "if(ends_with(abs_filename, '.'), abs_filename, string_split(abs_filename, '.')[-1])"
PARENT_DIRECTORY = "regexp_extract(abs_filename, '(?s)^(.*)/', 1)"
ALL_LOG_ROWS = "(FROM core_deleted_log UNION ALL BY NAME FROM core_log)"


def latest_captions_sql(table: str = "core_caption") -> str:
    return f"""(
        FROM {table}
        QUALIFY row_number() OVER (PARTITION BY hash ORDER BY create_ts DESC, caption_conf_id DESC, caption DESC) = 1
    )"""


def uncaptioned_hashes_sql(metadata: str = "core_metadata") -> str:
    return f"""(
        SELECT hash, arg_max(preview, abs_filename) AS preview, max(abs_filename) AS abs_filename
        FROM {metadata} ANTI JOIN core_caption USING (hash)
        WHERE preview IS NOT NULL GROUP BY hash
    )"""


def json_object_sql(expr: str) -> str:
    """Return SQL that evaluates to `expr` if it is a valid JSON object, and to null otherwise."""
    return f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr} END END"


def exif_tag_sql(tag: str) -> str:
    return f"""json_extract_string({json_object_sql("exif")}, '$."{tag}"')"""


DECODED_METADATA_REPLIES = f"""(
    WITH parsed AS (
        SELECT DISTINCT *, {json_object_sql("body")} AS object FROM service_replies WHERE service = 'metadata'
    ), checked AS (
        SELECT *, CASE
            WHEN status IS NULL THEN 'no_reply'
            WHEN status >= 400 THEN 'http_error'
            WHEN json_type(object, '$.hash') = 'VARCHAR' AND json_type(object, '$.exif') IN ('OBJECT', 'NULL')
                AND (json_type(object, '$.preview') = 'NULL' OR json_type(object, '$.preview') = 'VARCHAR'
                    AND regexp_full_match(
                        object ->> '$.preview', '([A-Za-z0-9+/]{{4}})*([A-Za-z0-9+/]{{2}}==|[A-Za-z0-9+/]{{3}}=)?'))
                THEN 'ok'
            ELSE 'bad_body' END AS outcome,
            if(outcome = 'ok', object, NULL) AS good
        FROM parsed
    )
    SELECT reply_id, replied_at, subject AS abs_filename, outcome,
           good ->> '$.hash' AS hash, good ->> '$.exif' AS exif, from_base64(good ->> '$.preview') AS preview
    FROM checked
)"""
_IS_LATEST_REPLY = "row_number() OVER (PARTITION BY abs_filename ORDER BY replied_at DESC, reply_id DESC) = 1"
LATEST_METADATA_REPLIES = (
    f"(FROM {DECODED_METADATA_REPLIES} QUALIFY {_IS_LATEST_REPLY})"
)
LATEST_VALID_METADATA_REPLIES = (
    f"(FROM {DECODED_METADATA_REPLIES} WHERE outcome = 'ok' QUALIFY {_IS_LATEST_REPLY})"
)

SELECTED_CONF_ID = (
    "(SELECT arg_max(caption_conf_id, selection_ts) FROM caption_conf_selection)"
)
LATEST_CAPTION_REPLIES = f"""(
    SELECT subject AS hash,
           if(status = 200 AND json_type(object, '$.response') = 'VARCHAR', object ->> '$.response', NULL) AS caption
    FROM (SELECT *, {json_object_sql("body")} AS object FROM service_replies)
    WHERE service = 'caption' AND caption_conf_id = {SELECTED_CONF_ID}
    QUALIFY row_number() OVER (PARTITION BY subject ORDER BY replied_at DESC, reply_id DESC) = 1
)"""
