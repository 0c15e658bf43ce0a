"""Files that tasks write to and read from shared storage, at any byte range.

Paths are URIs as Spark takes them. A writer gives each file a name of its own, and
only files named in the rows it returns count, so a repeated task leaves no harm.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", re.sub("^s3[an]:", "s3:", uri)))


def new_file(folder: str, ending: str):
    """``(uri, stream)`` of a new file in ``folder``, which is made if need be."""
    uri = f"{folder}/{uuid.uuid4().hex}{ending}"
    system, path = _located(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, system.open_output_stream(path)


def open_file(uri: str):
    """A seekable stream of ``uri``."""
    system, path = _located(uri)
    return system.open_input_file(path)


def read_range(stream, start: int, length: int) -> bytes:
    stream.seek(start)
    return stream.read(length)
