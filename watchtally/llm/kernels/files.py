"""File I/O for formats that Spark cannot write, on any shared filesystem supported by Arrow."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    if re.match(r"(?!file:)[\w+.-]+://", path):
        return FileSystem.from_uri(quote(path, safe=":/@"))
    return LocalFileSystem(), re.sub(r"^file:(//)?", "", path)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    file_system, location = _resolve_filesystem(path)
    return file_system.open_input_file(location)


@contextmanager
def new_file(directory: str, filename: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``filename`` on success.

    A failed attempt leaves a hidden temporary file, which readers ignore. All successful attempts must
    write the same bytes, since the last to finish overwrites the others.
    """
    file_system, location = _resolve_filesystem(directory)
    temp_path = f"{location}/.{filename}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, f"{location}/{filename}")
