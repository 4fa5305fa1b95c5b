"""Words of many texts as numpy arrays, and sums of arrays over all tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 21
SPACE, WORD, MARK = 0, 1, 2

# The class of every byte: white space, part of a word (letters, digits, any non-ASCII), other signs.
CLASSES = np.full(256, WORD, np.uint8)
CLASSES[:128] = [SPACE if chr(c).isspace() or c < 32 else WORD if chr(c).isalnum() else MARK for c in range(128)]
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_MIX = np.uint64(0xD6E8FEB86659FD93)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in a row, and where each begins (one more: the end). Null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``text_bytes`` of runs of texts that hold about ``size`` bytes, or one text, each."""
    data, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        last = min(last, len(texts))
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


class Words(NamedTuple):
    """Words in text order: number of the text, start and end byte, 64-bit hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


class WordReader:
    """Cuts texts into words and hashes each; made once for a task."""

    def __init__(self, classes: np.ndarray = CLASSES, fold: np.ndarray | None = None):
        self.classes = classes
        codes = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
        self.codes = codes if fold is None else codes[fold]
        self._extend(SLICE_BYTES)

    def _extend(self, n: int) -> None:
        self.powers, self.inverses = (np.cumprod(np.r_[np.uint64(1), np.full(n, b, np.uint64)], dtype=np.uint64)
                                      for b in (_BASE, pow(_BASE, -1, 1 << 64)))

    def read(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        if len(data) >= len(self.powers):
            self._extend(len(data))
        kind = self.classes[data]
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = kind[1:] != kind[:-1]
        cut[offsets] = True
        at = np.flatnonzero(cut)
        start, end = at[:-1], at[1:]
        real = kind[start] != SPACE
        start, end = start[real], end[real]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.powers[:len(data)], out=sums[1:])
        return Words(np.searchsorted(offsets, start, side="right") - 1, start, end,
                     mixed((sums[end] - sums[start]) * self.inverses[start]))


def summed_over_tasks(df: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
                      size: int, blocks: int = 64) -> np.ndarray:
    """The sum over all tasks of the ``size`` whole numbers that ``count`` makes of a task's rows.

    Each task sends one packed array, cut into blocks; a block's arrays are
    added as they stream in, so neither a task nor the driver holds more than
    ``size`` numbers.
    """
    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = np.array_split(count(batches).astype(np.int64), blocks)
        yield pa.RecordBatch.from_arrays([pa.array(range(blocks), pa.int32()),
                                          pa.array([p.tobytes() for p in parts], pa.binary())], ["block", "part"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for batch in batches:
            for block, part in zip(batch["block"].to_pylist(), batch["part"].to_pylist(), strict=True):
                part = np.frombuffer(part, np.int64)
                total[block] = total[block] + part if block in total else part
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()),
                                          pa.array([p.tobytes() for p in total.values()], pa.binary())],
                                         ["block", "part"])

    schema = "block int, part binary"
    # Some tasks' arrays are added up before all of them meet.
    early = df.mapInArrow(local, schema).withColumn("turn", F.pmod(F.spark_partition_id(), F.lit(16)))
    parts = (early.repartition("block", "turn").select("block", "part").mapInArrow(add, schema)
             .repartition("block").mapInArrow(add, schema).collect())
    if not parts:
        return np.zeros(size, np.int64)
    return np.concatenate([np.frombuffer(p.part, np.int64) for p in sorted(parts, key=lambda r: r.block)])
