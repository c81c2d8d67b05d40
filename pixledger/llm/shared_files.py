"""Files that tasks read and write themselves, on a mounted file system or any store that PyArrow can reach."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    if mounted := re.fullmatch(r"(?:file:(?://)?)?(/.*)", uri):
        return fs.LocalFileSystem(use_mmap=True), mounted[1]
    return fs.FileSystem.from_uri(uri)


def make_folder(uri: str) -> None:
    """Create a folder unless it exists."""
    system, path = _resolve_uri(uri)
    system.create_dir(path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading at any offset. Files of a mounted file system are memory-mapped."""
    system, path = _resolve_uri(uri)
    return system.open_input_file(path)


@contextmanager
def publishing(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file under a hidden name and rename it when complete, so a lost task leaves no partial file."""
    system, path = _resolve_uri(uri)
    draft = f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
    with system.open_output_stream(
        draft, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    system.move(draft, path)
