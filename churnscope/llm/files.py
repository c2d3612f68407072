"""Binary files that tasks write and read themselves, on any storage pyarrow can reach by URI."""

from __future__ import annotations

import uuid

from pyarrow import fs


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def write_new(folder: str, suffix: str):
    """Open a new file in ``folder`` for writing: (uri, stream).

    Every attempt of a task gets a file of its own, and only files named by
    the attempt that succeeded are ever read, so lost executors and
    speculative tasks do no harm.
    """
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, path = _open(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, system.open_output_stream(path, compression=None)


def open_read(uri: str):
    """Open a file for random access."""
    system, path = _open(uri)
    return system.open_input_file(path)
