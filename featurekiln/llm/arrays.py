"""Sorted arrays in a shared folder, written by tasks and memory-mapped by workers.

A folder on a mounted file system is mapped in place.  From any other store that pyarrow can read, a
worker copies an array to local disk once and unlinks the copy as soon as it is mapped.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from functools import lru_cache

import numpy as np
from pyarrow import fs


def _location(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{os.path.abspath(folder)}")


def write_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array whole or not at all; a repeated task replaces its own earlier file."""
    files, path = _location(folder)
    files.create_dir(path, recursive=True)
    draft = f"{path}/.{name}-{uuid.uuid4().hex}"
    with files.open_output_stream(draft) as out:
        out.write(np.ascontiguousarray(values))
    files.move(draft, f"{path}/{name}")


@lru_cache(maxsize=4096)
def read_array(folder: str, name: str, dtype: str) -> np.ndarray:
    """The array as a read-only memory map."""
    files, path = _location(folder)
    size = files.get_file_info(f"{path}/{name}").size
    if not size:
        return np.empty(0, dtype)
    if isinstance(files, fs.LocalFileSystem):
        return np.memmap(f"{path}/{name}", dtype, "r")
    with tempfile.NamedTemporaryFile() as copy, files.open_input_stream(f"{path}/{name}") as source:
        shutil.copyfileobj(source, copy)
        copy.flush()
        return np.memmap(copy.name, dtype, "r")
