"""Add up fixed-length count vectors over a whole table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kedai.llm.encoding import rows

_SLICE = 1 << 12
_SCHEMA = "key string, at long, counts binary"


def summed_counts(df: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], dict[str, np.ndarray]],
                  size: int) -> dict[str, np.ndarray]:
    """The sums of the vectors (``size`` whole numbers, by key) that ``count`` gives for each partition of ``df``.

    Vectors travel and are added in slices. What reaches the Spark driver is one vector per key, whatever the rows.
    """
    def batch(key: str, at: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([key]), pa.array([at]), pa.array([counts.tobytes()])],
                                          ["key", "at", "counts"])

    def one(batches):
        for key, counts in count(batches).items():
            for at in range(0, size, _SLICE):
                yield batch(key, at, counts[at:at + _SLICE].astype(np.int64))

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield batch(key[0].as_py(), key[1].as_py(), sum(np.frombuffer(counts, np.int64) for _, _, counts in rows(batches)))

    totals: dict[str, np.ndarray] = {}
    for key, at, counts in df.mapInArrow(one, _SCHEMA).groupBy("key", "at").applyInArrow(add, _SCHEMA).collect():
        totals.setdefault(key, np.zeros(size, np.int64))[at:at + _SLICE] = np.frombuffer(counts, np.int64)
    return totals
