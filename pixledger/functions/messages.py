"""Build requests and validate responses for the metadata service and the captioning model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    base64,
    lit,
    octet_length,
    replace,
    struct,
    to_json,
    unbase64,
    when,
)

from pixledger.functions.jsontext import json_value_types, parse_json_map
from pixledger.functions.structs import expand_struct, let

METADATA_SERVICE = "metadata"
CAPTION_SERVICE = "caption"
OK = "ok"
NO_REPLY = "no_reply"
HTTP_ERROR = "http_error"
BAD_BODY = "bad_body"
TIMEOUT, CALL_FAILED = "timeout", "call_failed"
# Bad Gateway, Service Unavailable and Gateway Timeout. Any other error is attributed to the requested item.
UNAVAILABLE_STATUSES = (502, 503, 504)

_BASE64_PATTERN = r"\A[A-Za-z0-9+/]*+={0,2}\z"


def is_http_error(status: Column) -> Column:
    """Return whether the HTTP status is an error, or null if the call got no response."""
    return status >= 400


def call_error_label(outcome: Column, body: Column) -> Column:
    """Map an outcome to an error label: null for a valid response, 'timeout' or 'call_failed' for no response."""
    no_response_label = when(body.startswith(CALL_FAILED), CALL_FAILED).otherwise(
        TIMEOUT
    )
    return when(outcome == NO_REPLY, no_response_label).when(outcome != OK, outcome)


def build_metadata_request(path: Column) -> Column:
    """Build the JSON request body for a file's hash, EXIF and preview."""
    return to_json(struct(path.alias("path")))


def build_caption_request(model: str, prompt: str, preview: Column) -> Column:
    """Build the JSON request body for captioning one image with a vision model."""
    preview_base64 = replace(base64(preview), lit("\r\n"))
    return to_json(
        struct(
            lit(model).alias("model"),
            lit(prompt).alias("prompt"),
            lit(False).alias("stream"),
            array(preview_base64).alias("images"),
        )
    )


def _parse_body(body: Column) -> Column:
    return struct(
        parse_json_map(body).alias("value"), json_value_types(body).alias("kind")
    )


def parse_metadata_response(status: Column, body: Column) -> Column:
    """Parse a response into `outcome`, `hash`, `exif` and `preview`. The last three are null unless outcome is 'ok'.

    A valid body contains all three keys: `hash` (string), `exif` (object or null) and `preview` (padded base64 or null).
    """

    def decode(response: Column) -> Column:
        values = response["value"]
        value_types = response["kind"]
        preview = values["preview"]
        is_base64 = (
            (value_types["preview"] == "string")
            & (octet_length(preview) % 4 == 0)
            & preview.rlike(_BASE64_PATTERN)
        )
        is_valid = (
            values.isNotNull()
            & (value_types["hash"] == "string")
            & value_types["exif"].isin("object", "null")
            & ((value_types["preview"] == "null") | is_base64)
        )
        return when(
            is_valid,
            struct(
                values["hash"].alias("hash"),
                values["exif"].alias("exif"),
                unbase64(preview).alias("preview"),
            ),
        )

    return _expand_with_outcome(
        status,
        ~is_http_error(status),
        let(_parse_body(body), decode),
        ["hash", "exif", "preview"],
    )


def parse_caption_response(status: Column, body: Column) -> Column:
    """Parse a response into `outcome` and `caption`. Only status 200 with a string 'response' field is valid."""

    def decode(response: Column) -> Column:
        is_valid = response["value"].isNotNull() & (
            response["kind"]["response"] == "string"
        )
        return when(is_valid, struct(response["value"]["response"].alias("caption")))

    return _expand_with_outcome(
        status, status == 200, let(_parse_body(body), decode), ["caption"]
    )


def _expand_with_outcome(
    status: Column, is_success: Column, payload: Column, field_names: list[str]
) -> Column:
    def add_outcome(parsed: Column) -> Column:
        outcome = (
            when(status.isNull(), NO_REPLY)
            .when(~is_success, HTTP_ERROR)
            .when(parsed.isNull(), BAD_BODY)
        )
        return struct(
            outcome.otherwise(OK).alias("outcome"),
            *(parsed[name].alias(name) for name in field_names),
        )

    return expand_struct(let(when(is_success, payload), add_outcome))
