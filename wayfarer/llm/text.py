"""Small helpers that the text operators run inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from wayfarer.session import ship_package

SLICE_BYTES = 8 << 20
STEP = 0x9E3779B97F4A7C15  # an odd multiplier for hashes of runs


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each slice holds about ``limit`` bytes of text.

    Batches are cut by row count upstream, so a run of long texts could
    otherwise need far more working memory than a run of short ones. A text
    longer than the limit gets a slice of its own.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def map_text(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema,
             limit: int = SLICE_BYTES) -> DataFrame:
    """Apply ``fn`` to every bounded slice of ``df``, which has a ``text`` column."""
    ship_package(df.sparkSession)

    def run(batches):
        for part in slices(batches, limit=limit):
            out = fn(part)
            if out is not None and out.num_rows:
                yield out

    return df.mapInArrow(run, schema)


def words_of(text: str | None) -> list[bytes]:
    """UTF-8 words of a text, separated by space, tab, line and page breaks only."""
    return text.encode().split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def path_labels(hashes: np.ndarray, words: int) -> np.ndarray:
    """One label for every run of ``words`` hashes: the value of a polynomial in them."""
    n = len(hashes) - words + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done, run, width = np.zeros(n, np.uint64), 0, hashes, 1
    while width <= words:
        if words & width:
            out = out * np.uint64(pow(STEP, width, 1 << 64)) + run[done:done + n]
            done += width
        if width * 2 <= words:
            run = run[:-width] * np.uint64(pow(STEP, width, 1 << 64)) + run[width:]
        width *= 2
    return out


def split_blobs(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Binary array whose item i holds ``values[starts[i]:starts[i + 1]]`` as raw bytes."""
    width = values.dtype.itemsize
    offsets = np.append(starts, len(values)).astype(np.int64) * width
    if offsets[-1] >= 2**31:
        raise ValueError("one slice of text produced more than 2 GiB of values")
    return pa.Array.from_buffers(pa.binary(), len(starts),
                                 [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])
