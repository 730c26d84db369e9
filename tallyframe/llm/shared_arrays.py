"""Arrays in the cluster's shared folder, written by tasks and mapped into memory by others."""

from __future__ import annotations

import gc
import re
import tempfile
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_OPEN: dict[str, np.ndarray] = {}


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the shared checkpoint folder."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def free_finished_steps(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of steps whose tables are no longer used.

    Spark does so when the driver collects garbage. In a loop of many small
    jobs that may not happen for long, while the files of all its steps pile up
    on the executors' disks.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address, and the path on it."""
    if "://" not in uri and not uri.startswith("file:"):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def write_array(folder: str, array: np.ndarray) -> str:
    """Write an array to a new file and return its address.

    The name is new for each attempt, so a repeated task disturbs no file
    that another may be reading.
    """
    system, path = file_system(folder)
    system.create_dir(path)
    name = f"{uuid.uuid4().hex}.bin"
    with system.open_output_stream(f"{path}/{name}") as out:
        out.write(memoryview(np.ascontiguousarray(array)).cast("B") if array.size else b"")
    return f"{folder}/{name}"


def open_array(uri: str, dtype: type, columns: int = 1) -> np.ndarray:
    """Map a written array into memory, once for each process.

    A file that is not on a mounted folder is first copied to a temporary
    file without a name, which goes away with the process.
    """
    if uri not in _OPEN:
        system, path = file_system(uri)
        if system.get_file_info(path).size == 0:
            array = np.zeros(0, dtype)
        elif isinstance(system, fs.LocalFileSystem):
            array = np.memmap(path, dtype, "r")
        else:
            copy = tempfile.TemporaryFile()
            with system.open_input_stream(path) as source:
                while part := source.read(1 << 24):
                    copy.write(part)
            copy.flush()
            array = np.memmap(copy, dtype, "r")
        _OPEN[uri] = array.reshape(-1, columns) if columns > 1 else array
    return _OPEN[uri]


class ArrayWriter:
    """Appends arrays to a new file, whose ``name`` is new for each attempt of a task."""

    def __init__(self, folder: str):
        system, path = file_system(folder)
        system.create_dir(path)
        self.name, self._size = f"{uuid.uuid4().hex}.bin", 0
        self._out = system.open_output_stream(f"{path}/{self.name}")

    def __enter__(self) -> ArrayWriter:
        return self

    def __exit__(self, *_) -> None:
        self._out.close()

    def append(self, array: np.ndarray) -> int:
        """Write an array; returns how many items came before it."""
        start = self._size
        if array.size:
            self._out.write(memoryview(np.ascontiguousarray(array)).cast("B"))
        self._size += array.size
        return start


@lru_cache(maxsize=64)
def _opened(uri: str) -> pa.NativeFile:
    system, path = file_system(uri)
    return system.open_input_file(path)


def read_slice(uri: str, dtype: type, start: int, size: int) -> np.ndarray:
    """Read ``size`` items of a written array, from ``start`` on, and nothing else of the file."""
    width = np.dtype(dtype).itemsize
    return np.frombuffer(_opened(uri).read_at(size * width, start * width), dtype)
