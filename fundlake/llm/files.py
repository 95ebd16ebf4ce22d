"""Files of own formats in the session's shared folder, written and read inside tasks."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """A file that appears under ``uri`` only once it is complete; a repeated task replaces it."""
    store, path = fs.FileSystem.from_uri(uri)
    draft = f"{path}.{uuid.uuid4().hex}.tmp"
    with store.open_output_stream(draft) as out:
        yield out
    store.move(draft, path)


def open_file(uri: str) -> pa.NativeFile:
    """The file under ``uri`` for reading at any place."""
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)
