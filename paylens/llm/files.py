"""Binary files that tasks read and write directly, on any file system that PyArrow reaches."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs

# Hadoop's names for file systems that PyArrow knows under another scheme.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    parts = urlsplit(uri)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), parts.path
    scheme = _SCHEME_ALIASES.get(parts.scheme, parts.scheme)
    return fs.FileSystem.from_uri(parts._replace(scheme=scheme).geturl())


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reads at any position."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file that gets its name only once it is complete.

    An attempt that dies leaves at most a hidden draft, so a task may safely run more than once.
    """
    file_system, path = _resolve_filesystem(uri)
    folder, name = posixpath.split(path)
    draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(draft, compression=None) as stream:
        yield stream
    file_system.move(draft, path)
