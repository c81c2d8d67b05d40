"""Tests for column expressions on hand-picked and generated text. All JSON is synthetic, often deliberately invalid."""

import base64
import json
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from pixledger.functions import exif, jsontext, messages, paths, text, times
from tests.comparing import records


@pytest.fixture(scope="module")
def value(spark):
    """Return the input column populated by `evaluate_expression`."""
    return col("value")


def evaluate_expression(spark, expression, values, data_type=pa.string()):
    """Evaluate the expression for each value, in order. Multi-column results are returned as tuples."""
    results = records(
        spark.createDataFrame(pa.table({"value": pa.array(values, data_type)})).select(
            expression
        )
    )
    return [
        next(iter(row.values())) if len(row) == 1 else tuple(row.values())
        for row in results
    ]


def check(spark, expression, expected, data_type=pa.string()):
    assert (
        dict(
            zip(
                expected,
                evaluate_expression(spark, expression, list(expected), data_type),
                strict=True,
            )
        )
        == expected
    )


def test_file_type_falls_back_to_full_path(spark, value):
    fallback_cases = {path: path for path in ("/a/noext", "/a/b.", "")}
    check(
        spark,
        paths.file_type(value),
        {"/a/b.JPG": "JPG", "/a.d/noext": "d/noext", "a.b\n": "b\n"} | fallback_cases,
    )


def test_extension_and_stem_only_inspect_file_name(spark, value):
    check(
        spark,
        paths.extension(value),
        {"/a/b.c.JPG": "jpg", "/a.d/noext": "", "/a/b.": ""},
    )
    check(
        spark,
        paths.stem(value),
        {"/ё/b.c.JPG": "/ё/b.c", "/a.d/noext": None, "/a/.xmp": "/a/"},
    )
    check(
        spark,
        paths.has_extension(value, ["JPG"]),
        {"a.jPg": True, "jpg": False, "a.jpg\n": False, ".jpg": True},
    )


def test_directories_preserve_empty_path_segments(spark, value):
    check(
        spark,
        paths.parent_directory(value),
        {"/\U0001f426/b": "/\U0001f426", "/a": "", "a": "", "/a//b": "/a/"},
    )
    check(
        spark,
        paths.ancestor_directories(value),
        {"/a//b": ["/a", "/a/", "/a//b"], "a/b": ["a", "a/b"], "": []},
    )
    check(spark, paths.piece(value, 3), {"/a/b/c/d": "b", "/a/": "", "/a": None})


def test_words_are_runs_of_letters_and_decimal_digits(spark, value):
    check(
        spark,
        text.words(value),
        {"Two_BIRDS, 2x": ["two", "birds", "2x"], "ПТИЦА x²": ["птица", "x"], " ": []},
    )


def test_search_terms_are_tokenized_like_captions(spark, value):
    terms = ["Black-headed", "New York", "ПТИЦА_2²"]
    assert [text.tokenize_search_terms([*terms, "york"])] == evaluate_expression(
        spark, text.words(value), [" ".join(terms)]
    )


def test_search_terms_treat_wildcards_as_literals(spark, value):
    check(
        spark,
        text.contains_ignore_case(value, "Ц_%"),
        {"птиц_%": True, "птицы у озера": False},
    )


def test_date_functions_use_utc_in_any_session_time_zone(strained, value):
    leap_day = datetime(2024, 2, 29, 23, 59, tzinfo=UTC)
    before_1970 = datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)
    data_type = pa.timestamp("us", "UTC")
    check(
        strained,
        times.utc_day(value),
        {leap_day: date(2024, 2, 29), before_1970: date(1969, 12, 31)},
        data_type,
    )
    check(strained, times.utc_month(value), {leap_day: date(2024, 2, 1)}, data_type)
    hours = {
        leap_day: leap_day.replace(minute=0),
        before_1970: datetime(1969, 12, 31, 23, tzinfo=UTC),
    }
    check(strained, times.period_start(value, timedelta(hours=1)), hours, data_type)
    assert times.from_micros(times.to_micros(leap_day.replace(tzinfo=None))) == leap_day


def test_exif_tag_values_preserve_original_formatting(spark, value):
    cases = {
        '{"Image Make": " Z\\u00e9 \\"x\\" "}': ' Zé "x" ',
        '{"Image\\u0020Make": 1.50}': "1.50",
        '{"a": ": 2.50, \\": 3.0", "b": [1.0], "Image Make" : -1E+2, "c": 0.10}': "-1E+2",
        '{"Image Make": "f: 2.80"}': "f: 2.80",
        '{"Image Make": -0}': "-0",
        '{"Image Make": {"a": 1.50}}': '{"a":1.50}',
        '{"Image Make": [1.50, 1e2, "3.0"]}': '[1.50,1e2,"3.0"]',
        '{"Image Make": "a number is no key", 1.5: 2}': None,
        '{"Image Make": 123456789012345678901234567890}': "123456789012345678901234567890",
        '{"Image Make": false}': "false",
        '{"Image Make": "first", "Image Make": "last"}': "last",
        '{"Image Make": null}': None,
        '{"image make": "other key"}': None,
        '{"inner": {"Image Make": "nested"}}': None,
        '[{"Image Make": "listed"}]': None,
        '{"Image Make": "junk follows"}]': None,
        '{"Image Make": 01.5}': None,
        "{'Image Make': 'single quotes'}": None,
    }
    check(spark, exif.parse_camera_tags(value)["maker"], cases)
    check(spark, exif.parse_all_tags(value)["Image Make"], cases)


def test_shutter_count_accepts_only_32_bit_integers(spark, value):
    valid = {" +7 ": 7, "-2147483648": -(2**31), "0" * 30 + "1": 1}
    invalid = ["abc", "12.5", "12.", "2147483648", "7\n", "1 2", "", "+", "٣"]
    check(spark, exif.shutter_count(value), valid | dict.fromkeys(invalid))


def test_capture_time_accepts_only_valid_timestamps(strained, value):
    valid = {
        "2024:02:29 23:59:59": datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC),
        "1582:10:10 00:00:00": datetime(1582, 10, 10, tzinfo=UTC),
    }
    invalid = [
        "2023:02:29 10:00:00",
        "0000:01:01 00:00:00",
        "2024:01:01 24:00:00",
        "2024:01:01 10:00:60",
    ]
    malformed = ["2024:1:1 1:1:1", "2024:01:01 10:00:00\n", ""]
    check(
        strained,
        exif.parse_capture_time(value),
        valid | dict.fromkeys(invalid + malformed),
    )


def test_json_compares_by_content(spark, value):
    stored = lit('{"a": "é", "n": {"x": 1.5, "y": [100, null]}}')
    cases = {
        '{"n":{"y":[100,null],"x":1.50},"a":"\\u00e9"}': True,
        '{"a": "é", "n": {"x": 15e-1, "y": [1e2, null]}}': True,
        '{"a": "é", "n": {"x": "1.5", "y": [100, null]}}': False,
        '{"a": "é", "n": {"x": 1.5, "y": [null, 100]}}': False,
        '{"a": "é"': False,
        None: False,
    }
    check(spark, jsontext.json_equals(value, stored), cases)
    check(
        spark,
        jsontext.json_equals(value, lit(None).cast("string")),
        {None: True, "null": False},
    )


def test_json_numbers_compare_by_value(spark, value):
    stored = lit('{"n": [0.0001, -10000000, 12345678901234567890], "s": "7"}')
    cases = {
        '{"n": [1.0E-4, -1e7, 12345678901234567890], "s": "7"}': True,
        '{"n": [0.0001, -10000000, 12345678901234567891], "s": "7"}': False,
        '{"n": [0.0001, -10000000, 12345678901234567890], "s": "7e0"}': False,
    }
    check(spark, jsontext.json_equals(value, stored), cases)


def test_json_numbers_compare_with_arbitrary_precision(spark, value):
    stored = lit("[1000000000000000, 0.1, -0, 1e400]")
    cases = {
        "[1e15, 0.0010E+2, 0.0, 10e399]": True,
        "[1e15, 0.10000000000000000001, 0, 1e400]": False,
        "[1e15, 0.1, 0, 1e401]": False,
        "[-1e15, 0.1, 0, 1e400]": False,
    }
    check(spark, jsontext.json_equals(value, stored), cases)


def test_exif_numbers_are_stored_verbatim(spark, value):
    tags = '{"a":1e400,"b":[0.12345678901234567890123,{"c":-0.0}]}'
    body = f'{{"hash": "h", "exif": {tags}, "preview": null}}'
    check(
        spark,
        messages.parse_metadata_response(lit(200), value),
        {body: ("ok", "h", tags, None)},
    )


def test_metadata_outcome_uses_first_matching_condition(spark, value):
    body = lit('{"preview": "QQ==", "extra": 1, "exif": {"hash": 2}, "hash": "007"}')
    success = ("ok", "007", '{"hash":2}', b"A")
    null_fields = (None, None, None)
    cases = {
        None: ("no_reply", *null_fields),
        400: ("http_error", *null_fields),
        399: success,
        200: success,
    }
    check(spark, messages.parse_metadata_response(value, body), cases, pa.int32())


def test_large_response_is_decoded_without_truncation(spark, value):
    preview = bytes(range(256)) * 90_000
    note = 'a"\\' * 200_000
    body = json.dumps(
        {
            "hash": "h",
            "exif": {"note": note},
            "preview": base64.b64encode(preview).decode(),
        }
    )
    [(outcome, _, tags, decoded)] = evaluate_expression(
        spark, messages.parse_metadata_response(lit(200), value), [body]
    )
    assert (outcome, json.loads(tags) == {"note": note}, decoded == preview) == (
        "ok",
        True,
        True,
    )


def decode_in_python(body):
    try:
        response = json.loads(body)
        content_hash = response["hash"]
        tags = response["exif"]
        preview = response["preview"]
        if isinstance(content_hash, str) and isinstance(tags, dict | None):
            return (
                "ok",
                content_hash,
                tags,
                None if preview is None else base64.b64decode(preview, validate=True),
            )
    except (ValueError, KeyError, TypeError):
        pass
    return "bad_body", None, None, None


SPECIAL_CHAR_TEXT = st.text('"\\:,{}[] \n1eé\U0001f426', max_size=6)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | SPECIAL_CHAR_TEXT,
    lambda inner: st.lists(inner, max_size=2)
    | st.dictionaries(SPECIAL_CHAR_TEXT | st.just("hash"), inner, max_size=2),
    max_leaves=4,
)
VALID_REPLIES = st.fixed_dictionaries(
    {
        "hash": SPECIAL_CHAR_TEXT,
        "exif": st.none() | st.dictionaries(SPECIAL_CHAR_TEXT, JSON_VALUES, max_size=2),
        "preview": st.none()
        | st.binary(max_size=5).map(lambda data: base64.b64encode(data).decode()),
    }
)
REPLY_OVERRIDES = st.dictionaries(
    st.sampled_from(["hash", "exif", "preview", "extra"]),
    JSON_VALUES | st.text("Q/=\n", max_size=8),
    max_size=1,
)
RESPONSE_BODIES = st.builds(
    lambda response, overrides, indent, end, suffix: json.dumps(
        response | overrides, indent=indent
    )[:end]
    + suffix,
    VALID_REPLIES,
    REPLY_OVERRIDES,
    st.sampled_from([None, 1]),
    st.sampled_from([None, None, None, -1, -3]),
    st.sampled_from(["", "", "", " \n", "]", "}", ",{}"]),
)


@settings(
    max_examples=15,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(RESPONSE_BODIES, min_size=40, max_size=40))
def test_metadata_response_parsing_matches_python_reference(spark, value, bodies):
    decoded = evaluate_expression(
        spark, messages.parse_metadata_response(lit(200), value), bodies
    )
    actual = [
        (outcome, content_hash, tags and json.loads(tags), preview)
        for outcome, content_hash, tags, preview in decoded
    ]
    assert actual == [decode_in_python(body) for body in bodies]


def test_caption_requires_status_200_and_string_response(spark, value):
    valid = {
        '{"response": ""}': ("ok", ""),
        '{"done": true, "response": "5"}': ("ok", "5"),
    }
    invalid = ['{"response": 5}', '{"response": null}', "{}", '{"response": "a"', None]
    check(
        spark,
        messages.parse_caption_response(lit(200), value),
        valid | dict.fromkeys(invalid, ("bad_body", None)),
    )
    check(
        spark,
        messages.parse_caption_response(lit(204), value),
        {'{"response": "a"}': ("http_error", None)},
    )


def test_requests_follow_the_wire_format(spark, value):
    path = '/m/"ё"\n\\.jpg'
    image_bytes = bytes(range(200))
    assert json.loads(
        *evaluate_expression(spark, messages.build_metadata_request(value), [path])
    ) == {"path": path}
    request = json.loads(
        *evaluate_expression(
            spark,
            messages.build_caption_request("m", 'Say "it".', value),
            [image_bytes],
            pa.binary(),
        )
    )
    images = [base64.b64encode(image_bytes).decode()]
    assert request == {
        "model": "m",
        "prompt": 'Say "it".',
        "stream": False,
        "images": images,
    }
