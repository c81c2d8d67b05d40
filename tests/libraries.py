"""Small test libraries. All paths, tags, captions and service replies are synthetic, many deliberately malformed."""

from __future__ import annotations

import base64
import hashlib
import json
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from pixledger import schemas
from pixledger.operators.listings import union_zone_listings
from pixledger.schemas import LISTINGS, ZONES, Table

Library = dict[Table, list[tuple]]

DAY_1, DAY_2, DAY_3, DAY_4 = (
    datetime(2025, 6, day, 2, tzinfo=UTC) for day in (27, 28, 29, 30)
)
INPUT_TABLES = (
    *LISTINGS.values(),
    *schemas.STATE_TABLES,
    schemas.EXTENSION_HISTORY,
    schemas.SERVICE_REPLIES,
)


def _to_arrow_table(table: Table, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema.toNullable()))


def create_df(spark: SparkSession, table: Table, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, rows))


def create_listing_df(spark: SparkSession, **zones: Iterable[tuple]) -> DataFrame:
    return union_zone_listings(
        **{
            zone: create_df(spark, table, zones.get(zone, []))
            for zone, table in LISTINGS.items()
        }
    )


def write_library(
    data_dir: Path, library: Mapping[Table, Iterable[tuple]], part: str = "all"
) -> str:
    """Write one Parquet part file per table under `data_dir` and return that directory."""
    for table, rows in library.items():
        table_dir = data_dir / f"{table.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write, then rename, so that a running stream never sees a partial file.
        pq.write_table(_to_arrow_table(table, rows), table_dir / "_unfinished")
        (table_dir / "_unfinished").rename(table_dir / f"{part}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def listed(
    path: str, snapshot_time: datetime, size: int = 10, modified: int = 1
) -> tuple:
    """Build a listing row for a path under /m."""
    return path, modified, size, snapshot_time, "/m", path.removeprefix("/m/")


def catalogued(
    path: str, zone: str = "collection", size: int = 10, modified: int = 1
) -> tuple:
    """Build a catalog row for a path under /m."""
    return path, size, modified, zone, "/m", path.removeprefix("/m/")


def build_metadata_body(
    content_hash: str, exif: dict | None = None, preview: bytes | None = b"picture"
) -> str:
    encoded = None if preview is None else base64.b64encode(preview).decode()
    return json.dumps({"hash": content_hash, "exif": exif, "preview": encoded})


def make_empty_library() -> Library:
    """Build a library that is empty except for a selected captioning configuration."""
    tables = {table: [] for table in INPUT_TABLES}
    return tables | {
        schemas.CAPTION_CONF: [(1, "small", "Describe.")],
        schemas.CONF_SELECTION: [(DAY_1, 1)],
    }


_FOLDERS = [
    *(
        "",
        "/",
        "/m/",
        "/m/a//b/",
        "/m/a/b/c/",
        "/m/a/b/c/d/",
        "/m/a/b/C/",
        "/m/x/y/c/",
        "/m/v.2/",
        "relative/",
    ),
    *(
        "/m/.cache/",
        "/m/CAPTUREone/",
        "/m/a/b/ПТИЦЫ/",
        "/m/a/b/Birds/",
        "/m/a/b/café/",
        "/m/a/b/café/",
    ),
    *(
        "/m/a/b/\U0001f426/",
        "/m/a/b/～/",
        '/m/a/b/ 100%_,"q"\\ /',
        "/m/a/b/two\nlines\r\n\t/",
    ),
]
_FILENAMES = [
    *(
        "a.jpg",
        "a.JPG",
        "a.jpeg",
        "a.NEF",
        "a.rw2",
        "a.xmp",
        "a.NEF.XMP",
        "b.c.nef",
        "b.xmp",
        "b.c.xmp",
        "_d.Png",
    ),
    *(
        "e.mov",
        "e.MP4",
        "f.heic",
        "g.gif",
        ".h.jpg",
        "i.jpg ",
        "j.jpg\n",
        "jpg",
        "mov",
        "k.",
        "k.xmp",
        "l.jp_",
    ),
    *("m.txt", "tree.csv", "n.avi"),
]
_SIZES = [-1, 0, 1, 5, 5, 5, 7, 7, 7, 999_999_999, 1_000_000_000, 2**40]
_PREVIEWS = [
    None,
    None,
    b"",
    b"\x00" * 99,
    b"\xff" * 100,
    b"\xfe" * 101,
    bytes(range(256)),
]
_CAPTIONS = [
    *("", " ", "A BLACKBIRD", "bird, bird; lake", "Snow_on\nthe lake 2"),
    *("ПТИЦА у озера", "\U0001f426", "～", "x²"),
]
_TAG_VALUES = {
    "EXIF BodySerialNumber": ["1", "1", "1", 1, "2", "", None],
    "Image Make": ["Zé", "Zé", "Zé", "Zé  ", 'q"\\'],
    "Image Model": ["M", "M", "M", None, True],
    "MakerNote TotalShutterReleases": [
        *("10", " +25 ", -3, 70, "12.5", "2147483647"),
        *("2147483648", "\t4", "٣", "", "1e2"),
    ],
    "EXIF DateTimeOriginal": [
        *(
            "2024:02:29 23:15:00",
            "2024:02:29 23:45:00",
            "2024:03:01 00:15:01",
            "2024:03:01 00:16:00",
        ),
        *(
            "2024:03:01 23:15:00",
            "1969:12:31 23:50:00",
            "1970:01:01 00:10:00",
            "2023:02:29 10:00:00",
        ),
        *("0000:00:00 00:00:00", "2024:03:01 24:00:00", "2024:03:01 10:00:60"),
        *("2024:3:1 1:0:0", "2024:03:01 10:00:00 "),
    ],
}
_EXIF_WITHOUT_TAGS = [
    None,
    "{}",
    "{ }",
    "[]",
    '[{"Image Make": "in a list"}]',
    "null",
    '"text"',
    '{"Image Make": "cut',
    "{} {}",
]
_MALFORMED_BODIES = [
    *(
        None,
        "",
        "<html>",
        "null",
        "[]",
        '{"hash": "h", "exif": null}',
        '{"hash": "h", "preview": null}',
    ),
    *(
        '{"hash": 5, "exif": null, "preview": null}',
        '{"hash": "h", "exif": "{}", "preview": null}',
    ),
    *(
        '{"hash": "h", "exif": null, "preview": "QQ"}',
        '{"hash": "h", "exif": null, "preview": 1234}',
    ),
    *(
        '{"hash": "h", "exif": null, "preview": null} junk',
        '{"response": null}',
        '{"response": 5}',
        '{"response": "x"',
    ),
]


def make_edge_case_library(seed: int = 1) -> Library:
    """Generate a few hundred files from small value pools to force ties, duplicates, boundary cases and orphan rows."""
    rng = random.Random(seed)
    choice = rng.choice
    paths = rng.sample(
        [folder + name for folder in _FOLDERS for name in _FILENAMES], 380
    )
    hashes = [hashlib.sha256(bytes([n])).hexdigest()[:6] for n in range(40)] + [
        "",
        "123456",
    ]
    hashes += hashes[:6] * 8 + hashes[:1] * 40

    def sample_paths(fraction: float) -> list[str]:
        return rng.sample(paths, int(fraction * len(paths)))

    def random_ts() -> datetime:
        base_ts = choice(
            [datetime(2025, 1, 1, tzinfo=UTC)] * 4
            + [datetime(2024, 10, 31, 23, tzinfo=UTC), DAY_1]
        )
        return base_ts + timedelta(
            hours=choice([-24, -2, -1, 0, 1, 2, 3, 24]),
            microseconds=choice([0, 0, 0, 1, -1]),
        )

    def maybe_null(value):
        return choice([value, value, value, None])

    def random_tags() -> dict:
        return {
            key: choice(values)
            for key, values in _TAG_VALUES.items()
            if rng.random() < 0.9
        }

    def random_exif() -> str | None:
        return (
            json.dumps(random_tags())
            if rng.random() < 0.8
            else choice(_EXIF_WITHOUT_TAGS)
        )

    def random_log_fields() -> tuple:
        return (
            random_ts(),
            maybe_null(random_ts()),
            maybe_null(random_ts()),
            maybe_null(choice(hashes)),
        )

    files = {
        path: (choice(ZONES + ZONES[:1] * 3), choice(_SIZES), choice([-1, 0, 1, 1]))
        for path in paths
    }
    library = {table: [] for table in INPUT_TABLES}
    for snapshot_time in (DAY_2, DAY_3, DAY_4):
        for path in sample_paths(0.75):
            zone, size, modified = files[path]
            versions = [(zone, size, modified)] * choice([1, 1, 2]) + choice(
                [[]] * 6 + [[(choice(ZONES), choice(_SIZES), 1)]]
            )
            for zone, size, modified in versions:
                if (zone, snapshot_time) != ("trash", DAY_3):
                    library[LISTINGS[zone]].append(
                        listed(path, snapshot_time, size, modified)
                    )

    library[schemas.CATALOG] = [
        catalogued(path, *files[path]) for path in sample_paths(0.7)
    ]
    library[schemas.CATALOG].append(catalogued("/m/other zone.jpg", "Collection"))
    metadata = [
        (path, choice(hashes), random_exif(), choice(_PREVIEWS))
        for path in [*sample_paths(0.6), "/m/other zone.jpg"]
    ]
    for folder, folder_hashes in dict(
        p="abcd", q="abcd", r="abcef", s="abc", t="abcdwxyz", u="z", v="z"
    ).items():
        metadata += [
            (f"/copies/{folder}/{content_hash}.jpg", content_hash, None, b"")
            for content_hash in folder_hashes
        ]
    library[schemas.METADATA] = metadata
    captions = [
        (choice(hashes[3:25]), choice([1, 2, 3, 9]), choice(_CAPTIONS), random_ts())
        for _ in range(90)
    ]
    library[schemas.CAPTIONS] = [
        *captions,
        *captions[:9],
        (hashes[0], 1, "a bird", DAY_1),
        ("gone", 1, "lost", DAY_1),
    ]
    library[schemas.CAPTION_CONF] = [
        (1, "small", "Describe."),
        (2, "small", 'Say "what".\n'),
        (3, "large", "Опиши."),
    ]
    library[schemas.CONF_SELECTION] = [
        (datetime(2024, 11, 1, tzinfo=UTC), 3),
        (datetime(2025, 1, 1, 1, tzinfo=UTC), 2),
    ]
    library[schemas.LOG] = [(path, *random_log_fields()) for path in sample_paths(0.7)]
    deletions = sorted({(choice(paths[:60]), random_ts()) for _ in range(260)})
    library[schemas.DELETED_LOG] = [
        (*deletion, *random_log_fields()) for deletion in deletions
    ]
    library[schemas.DELETED_LOG] += [
        (f"/m/{name}.jpg", DAY_2, DAY_1, None, None, name)
        for name in ("gone", "unseen")
    ]
    extensions = [None, "txt", "TXT", "jp_", "%", "JPG", "avi", "xmp", "/m/k.", ""]
    library[schemas.EXTENSION_HISTORY] = [
        (
            choice([random_ts()] * 9 + [None]),
            choice(extensions),
            maybe_null(choice([1, 2, 3])),
        )
        for _ in range(90)
    ]

    def random_reply(reply_id: int) -> tuple:
        status = choice([200] * 9 + [204, 399, 400, 500, None])
        if reply_id % 4:
            service = "metadata"
            subject = choice(paths)
            conf_id = None
            body = build_metadata_body(
                choice(hashes), maybe_null(random_tags()), choice(_PREVIEWS)
            )
        else:
            service = "caption"
            subject = choice(hashes[:42])
            conf_id = choice([2, 2, 2, 1, None])
            body = json.dumps({"response": choice(_CAPTIONS)})
        body = choice([body] * 3 + [choice(_MALFORMED_BODIES)])
        return (
            reply_id,
            service,
            subject,
            conf_id,
            random_ts(),
            status,
            maybe_null(reply_id),
            body,
        )

    replies = [random_reply(reply_id) for reply_id in range(700)]
    for reply_id, (path, content_hash, exif_json, preview) in enumerate(
        metadata[:60], 1000
    ):
        if exif_json not in _EXIF_WITHOUT_TAGS:
            reordered_body = build_metadata_body(
                content_hash, dict(reversed(json.loads(exif_json).items())), preview
            )
            replies.append(
                (reply_id, "metadata", path, None, DAY_4, 200, 1, reordered_body)
            )
    for reply_id, status in enumerate([200, 500, 503, None], 2000):
        replies.append((reply_id, "caption", "stuck", 2, DAY_4, status, 1, None))
    for reply_id, path in enumerate([*paths[:6], "/m/only in the outage.jpg"], 3000):
        outage_ts = DAY_3 + timedelta(minutes=15 * (reply_id - 3000))
        replies.append(
            (
                reply_id,
                "metadata",
                path,
                None,
                outage_ts,
                [503, None, 504][reply_id % 3],
                1,
                None,
            )
        )
    library[schemas.SERVICE_REPLIES] = replies + rng.sample(replies, 80)
    for rows in library.values():
        rng.shuffle(rows)
    return library
