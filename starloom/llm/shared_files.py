"""Files that tasks write to and read from a shared folder, wherever it is."""

from __future__ import annotations

import re

from pyarrow import fs


def shared_path(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it of a local path or a URI (file, hdfs, s3, gs...)."""
    if re.match(r"file:/|/", uri):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", uri)
    return fs.FileSystem.from_uri(uri)
