"""Files in shared storage that Python tasks write, read and map into memory.

Paths are those Spark uses, with or without a scheme. Files of a local or mounted
file system are mapped in place; from any other store they are copied to a
temporary file once per worker.
"""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
from pyarrow import fs


def write_file(path: str, data: bytes | memoryview) -> None:
    """Write a file in one step: a repeated or concurrent attempt replaces it whole."""
    store, name = fs.FileSystem.from_uri(path)
    folder, _, leaf = name.rpartition("/")
    store.create_dir(folder, recursive=True)
    part = f"{folder}/_{leaf}.{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(data)
    store.move(part, name)


def mapped_array(path: str, dtype: str) -> np.ndarray:
    """A file's numbers as a read-only array backed by the page cache."""
    store, name = fs.FileSystem.from_uri(path)
    if not store.get_file_info(name).size:
        return np.zeros(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(name, dtype, mode="r")
    with tempfile.TemporaryFile() as copy, store.open_input_stream(name) as data:
        while block := data.read(1 << 24):
            copy.write(block)
        copy.flush()
        return np.memmap(copy, dtype, mode="r")
