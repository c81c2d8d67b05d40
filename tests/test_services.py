"""Tests for HTTP transports using a fake socket, and for hashing real files. URLs and responses are synthetic."""

import hashlib
import io
import itertools
import socket
import time

import pytest

from pixledger.plans.enrich import update_metadata
from pixledger.schemas import CATALOG, METADATA, METADATA_FAILURES
from pixledger.sources.media_files import hash_files, hashing_service
from pixledger.sources.transports import http_transport
from pixledger.sources.warehouse import Warehouse
from tests.comparing import collect_as_dict, rows
from tests.libraries import DAY_1, catalogued, create_df, write_library

URL = "http://service.invalid/describe"


class FakeSocket:
    """Socket stub that records sent data and returns a canned response without opening a port."""

    def __init__(self, monkeypatch, status, body):
        self.sent, self.timeout = b"", None
        self.reply = (
            f"HTTP/1.1 {status} Any\r\nContent-Length: {len(body)}\r\n\r\n".encode()
            + body
        )
        monkeypatch.setattr(socket, "create_connection", self.connect)

    def connect(self, address, timeout, *_):
        self.timeout = timeout
        return self

    def sendall(self, data):
        self.sent += data

    def makefile(self, mode):
        return io.BufferedReader(io.BytesIO(self.reply))

    def setsockopt(self, *_):
        pass

    def close(self):
        pass


@pytest.mark.parametrize(
    ("method", "status"), [("GET", 200), ("POST", 200), ("GET", 503)]
)
def test_http_transport_sends_json_and_returns_any_status(monkeypatch, method, status):
    connection = FakeSocket(monkeypatch, status, "ответ".encode() * 20_000)
    assert http_transport(URL, method, 2.5)('{"path": "ё"}') == (
        status,
        "ответ" * 20_000,
    )
    head, body = connection.sent.decode().split("\r\n\r\n")
    assert head.startswith(method) and "Content-Type: application/json" in head
    assert (body, connection.timeout) == ('{"path": "ё"}', 2.5)


def test_http_transport_times_out_on_slow_response_body(monkeypatch):
    FakeSocket(monkeypatch, 200, bytes(10**6))
    monkeypatch.setattr(time, "monotonic", itertools.count().__next__)
    with pytest.raises(TimeoutError):
        http_transport(URL, "GET", 3)("{}")


def test_http_transport_rejects_non_http_urls():
    with pytest.raises(ValueError, match="not an HTTP address"):
        http_transport("file:///notes.txt", "GET", 1)


def test_hash_files_handles_special_filenames(spark, tmp_path):
    contents = {
        "_DSC1.NEF": b"raw",
        ".hidden": b"",
        "a [1]*%20?#.gz": b"not compressed",
        "ё\n": bytes(3 * 2**20 + 1),
    }
    expected = [
        (str(tmp_path), None, None, "unreadable"),
        (f"{tmp_path}/gone.jpg", None, None, "missing"),
    ]
    expected.append(("unknown://store/a.jpg", None, None, "unreadable"))
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
        for scheme in ("", "file://"):
            expected.append(
                (
                    f"{scheme}{tmp_path}/{name}",
                    hashlib.sha256(content).hexdigest(),
                    len(content),
                    None,
                )
            )
    assert rows(
        hash_files(create_df(spark, CATALOG, [catalogued(row[0]) for row in expected]))
    ) == sorted(expected)


def test_hashing_service_can_replace_metadata_service(spark, tmp_path):
    existing_path = str(tmp_path / "a.jpg")
    missing_path = str(tmp_path / "b.jpg")
    (tmp_path / "a.jpg").write_bytes(b"picture")
    warehouse = Warehouse(
        spark,
        write_library(
            tmp_path / "state",
            {CATALOG: map(catalogued, [existing_path, missing_path])},
        ),
    )
    update_metadata(warehouse, hashing_service(), DAY_1)
    assert rows(warehouse[METADATA]) == [
        (existing_path, hashlib.sha256(b"picture").hexdigest(), None, None)
    ]
    assert collect_as_dict(warehouse[METADATA_FAILURES], "abs_filename", "status") == {
        missing_path: 404
    }
