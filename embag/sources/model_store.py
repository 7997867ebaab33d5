"""Model arrays on shared storage, read by Python workers directly.

A model's size is set by its dimensions (a default classifier has about 123 million
parameters), not by the data it scores. Instead of a JVM broadcast, which would hold
the whole model in the driver's and every executor's heap, the arrays are written once
to the shared job folder and each Python worker reads them through ``pyarrow.fs``
(local paths, HDFS or object stores) and keeps one model per process.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.dataset as pads
import pyarrow.fs as pafs

_CACHE: dict[str, dict[int, np.ndarray]] = {}


def _fs(uri: str):
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri[5:] if uri.startswith("file:") else uri
    return pafs.FileSystem.from_uri(uri)


def save_arrays(arrays: dict[int, np.ndarray], folder: str) -> str:
    """Write each tensor as raw float32 bytes plus a shape file; returns ``folder``."""
    fs, path = _fs(folder)
    fs.create_dir(path, recursive=True)
    shapes = {}
    for t, a in arrays.items():
        a = np.ascontiguousarray(a, dtype=np.float32)
        with fs.open_output_stream(f"{path}/tensor-{t}.bin") as f:
            f.write(memoryview(a).cast("B"))
        shapes[str(t)] = list(a.shape)
    with fs.open_output_stream(f"{path}/shapes.json") as f:
        f.write(json.dumps(shapes).encode("utf-8"))
    return folder


def remove_folder(folder: str) -> None:
    """Delete a folder of arrays or rows that the calling job wrote itself in this run."""
    fs, path = _fs(folder)
    if fs.get_file_info(path).type != pafs.FileType.NotFound:
        fs.delete_dir(path)
    _CACHE.pop(folder, None)


def _remember(key: str, arrays: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    _CACHE.clear()
    _CACHE[key] = arrays
    return arrays


def load_arrays(folder: str) -> dict[int, np.ndarray]:
    """The arrays written by :func:`save_arrays`, read once per process. On a mounted file
    system they are mapped, so the workers of one machine share their memory."""
    hit = _CACHE.get(folder)
    if hit is not None:
        return hit
    # The model kept so far goes before the next one comes.
    _CACHE.clear()
    fs, path = _fs(folder)
    with fs.open_input_stream(f"{path}/shapes.json") as f:
        shapes = json.loads(f.read().decode("utf-8"))
    out = {}
    for t, shape in shapes.items():
        file = f"{path}/tensor-{t}.bin"
        local = isinstance(fs, pafs.LocalFileSystem) and all(shape)
        with pa.memory_map(file) if local else fs.open_input_file(file) as f:
            buf = f.read_buffer()
        out[int(t)] = np.frombuffer(buf, dtype=np.float32).reshape(shape)
    return _remember(folder, out)


def read_weight_table(folder: str, shapes: dict[int, tuple[int, int]]) -> dict[int, np.ndarray]:
    """Arrays of a ``(tensor, row, vec)`` Parquet weight table, read once per process.

    The arrays are filled batch by batch, so reading takes little more memory than they do.
    """
    key = "weights:" + folder
    hit = _CACHE.get(key)
    if hit is not None:
        return hit
    _CACHE.clear()
    fs, path = _fs(folder)
    out = {t: np.zeros(shape, dtype=np.float32) for t, shape in shapes.items()}
    table = pads.dataset(path, filesystem=fs, format="parquet")
    for batch in table.to_batches(columns=["tensor", "row", "vec"], batch_size=8192, batch_readahead=1, fragment_readahead=1):
        tensors, rows, vecs = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2)
        for t in np.unique(tensors):
            if t in out:
                own = np.flatnonzero(tensors == t)
                values = vecs.take(pa.array(own)).flatten().to_numpy(zero_copy_only=False)
                out[t][rows[own]] = values.reshape(len(own), -1)
    return _remember(key, out)


class ModelSource:
    """Where workers get a model's arrays: a small in-memory model (broadcast), a folder
    of arrays, or a Parquet weight table."""

    def __init__(self, arrays=None, array_folder: str | None = None, weight_folder: str | None = None,
                 shapes: dict[int, tuple[int, int]] | None = None):
        self.arrays = arrays
        self.array_folder = array_folder
        self.weight_folder = weight_folder
        self.shapes = shapes
        self._bc = None

    def prepare(self, spark) -> "ModelSource":
        if self.arrays is not None and self._bc is None:
            self._bc = spark.sparkContext.broadcast(self.arrays)
        return self

    def __getstate__(self):
        state = dict(self.__dict__)
        state["arrays"] = None
        return state

    def load(self) -> dict[int, np.ndarray]:
        if self._bc is not None:
            return self._bc.value
        if self.array_folder is not None:
            return load_arrays(self.array_folder)
        return read_weight_table(self.weight_folder, self.shapes)
