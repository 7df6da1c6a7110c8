"""Binary file I/O from Spark tasks, on any filesystem that Arrow supports.

Each task attempt writes uniquely named files and lists them in rows that Spark commits as an
index. Readers use that index, so orphaned files from failed or duplicate attempts are never read.
"""

import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def new_file_name(suffix: str) -> str:
    """Return a file name that sorts by partition id and is unique across task attempts."""
    return f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"


def create_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for writing. `folder` must be a fully qualified URI."""
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    return filesystem.open_output_stream(f"{path}/{name}", compression=None)


def read_range(folder: str, name: str, offset: int, length: int) -> bytes:
    """Read `length` bytes starting at `offset`. Raise `OSError` if the file is too short."""
    filesystem, path = _resolve_filesystem(folder)
    with filesystem.open_input_file(f"{path}/{name}") as file:
        data = file.read_at(length, offset)
    if len(data) != length:
        raise OSError(f"{folder}/{name} ends before byte {offset + length}.")
    return data
