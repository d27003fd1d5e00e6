"""Byte access to files in shared storage from inside tasks."""

from __future__ import annotations

import re

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI, and the path on it. A plain path is on a mounted file system."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def write_whole(uri: str, attempt: int, data: bytes) -> None:
    """Writes a file under a name of this attempt, then moves it into place, so that a
    repeated or lost task leaves either the whole file or none."""
    store, path = locate(uri)
    part = f"{path}.attempt-{attempt}"
    store.create_dir(path.rpartition("/")[0], recursive=True)
    with store.open_output_stream(part) as out:
        out.write(data)
    store.move(part, path)
