"""Arrays written by tasks to the shared folder and memory-mapped by others."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

import numpy as np


def local_path(uri: str) -> str | None:
    """The path that a local or mounted folder's address names; None for other stores."""
    if uri.startswith("file:"):
        return "/" + uri[5:].lstrip("/")
    return uri if "://" not in uri else None


def save(uri: str, array: np.ndarray) -> None:
    """Write an array under its final name in one step, so repeated tasks do no harm."""
    path, name = local_path(uri), f"{uri}.{uuid.uuid4().hex}"
    if path is not None:
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(local_path(name), "wb") as out:
            np.save(out, array)
        os.replace(local_path(name), path)
        return
    from pyarrow.fs import FileSystem

    store, inner = FileSystem.from_uri(name)
    store.create_dir(os.path.dirname(inner), recursive=True)
    with store.open_output_stream(inner) as out:
        np.save(out, array)
    store.move(inner, FileSystem.from_uri(uri)[1])


def load(uri: str) -> np.ndarray:
    """Map an array into memory. From a store that cannot be mapped, a temporary copy is mapped."""
    path = local_path(uri)
    if path is not None:
        return np.load(path, mmap_mode="r")
    from pyarrow.fs import FileSystem

    store, inner = FileSystem.from_uri(uri)
    with tempfile.NamedTemporaryFile() as copy, store.open_input_stream(inner) as source:
        shutil.copyfileobj(source, copy)
        copy.flush()
        return np.load(copy.name, mmap_mode="r")  # the mapping outlives the file's name
