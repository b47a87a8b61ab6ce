"""Binary files that tasks write to and read from a folder which all executors share."""

import re
import uuid
from urllib.parse import urlsplit

from pyarrow import fs


def mounted_path(uri: str) -> str | None:
    """The path under which every machine sees ``uri``, or None if it lies in a remote store."""
    scheme = urlsplit(uri).scheme
    if scheme == "file":
        return "/" + uri.removeprefix("file:").lstrip("/")
    return None if scheme else uri


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    if (path := mounted_path(uri)) is not None:
        return fs.LocalFileSystem(), path
    # Hadoop and Arrow have different names for the same store.
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def write_file(uri: str, *parts) -> None:
    """Write buffers to a file that appears only once it is whole, even if the task is lost."""
    filesystem, path = _locate(uri)
    folder = path.rpartition("/")[0]
    filesystem.create_dir(folder)
    unfinished = f"{folder}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(unfinished, compression=None) as file:
        for part in parts:
            file.write(part)
    filesystem.move(unfinished, path)


def read_file(uri: str) -> bytes:
    """The content of a file."""
    filesystem, path = _locate(uri)
    with filesystem.open_input_file(path) as file:
        return file.read()
