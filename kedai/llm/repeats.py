"""A filter of fixed size that tells which keys may occur more than once in a whole table.

Each key has slots in an array of counters that stop at two. Tasks count their own rows, and the counters of all
tasks are added slot by slot, so only counters cross the network. A key whose slots have not all reached two is
certainly unique; one whose slots have may be unique all the same, the more often the fuller the array is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kedai.llm.encoding import give_back_memory

_SLICE = 1 << 16  # bytes of a slice of the packed array, one slice a row


def repeat_filter(df: DataFrame, slots_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], slots: int):
    """The packed bits of all slots that were counted at least twice over ``df``, as a broadcast of ``slots / 8`` bytes.

    ``slots_of`` gives, for a batch, arrays of slots to count once each; a slot that repeats within one array counts
    once. ``slots`` is a power of two from 8.
    """
    spark = df.sparkSession

    def count(batches):
        once, twice = np.zeros((2, slots // 8), np.uint8)
        for batch in batches:
            for own in slots_of(batch):
                place, bit = own >> 3, np.uint8(128) >> (own & 7).astype(np.uint8)
                np.bitwise_or.at(twice, place, once[place] & bit)
                np.bitwise_or.at(once, place, bit)
        for at in range(0, slots // 8, _SLICE):
            part = once[at:at + _SLICE]
            if part.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([at]), pa.array([part.tobytes()]), pa.array([twice[at:at + _SLICE].tobytes()])],
                    ["at", "once", "twice"])
        del once, twice, part
        give_back_memory()

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once = twice = np.uint8(0)
        for batch in batches:
            for more, again in zip(batch["once"], batch["twice"], strict=True):
                more = np.frombuffer(more.as_py(), np.uint8)
                twice = twice | once & more | np.frombuffer(again.as_py(), np.uint8)
                once = once | more
        if np.any(twice):
            yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([twice.tobytes()])], ["at", "twice"])

    packed = np.zeros(slots // 8, np.uint8)
    counted = df.mapInArrow(count, "at long, once binary, twice binary")
    for at, twice in counted.groupBy("at").applyInArrow(add, "at long, twice binary").collect():
        packed[at:at + len(twice)] = np.frombuffer(twice, np.uint8)
    return spark.sparkContext.broadcast(packed)


def marked(packed: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Whether each of the slots was counted at least twice."""
    return packed[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1 > 0
