"""A membership filter for 64-bit hashes, built by Spark and sent to every task.

Its size is fixed, or grows with the data up to a limit, so it is safe to broadcast. It only spares work: a hash
that passes may still be absent, one that is stopped is certainly absent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2**24 bits are two megabytes.
BITS = 1 << 24
#: A filter that grows with the data ends at 32 megabytes.
MOST_BITS = 1 << 28
#: Repeated values are searched in this many parts, each by the bits above those of the filter.
PARTS = 1 << 10
#: So many values are held at once.
_HELD = 1 << 20


def bits_for(wanted: int) -> int:
    """The size of a filter of ``wanted`` bits or more, within the limits."""
    return min(MOST_BITS, max(BITS, 1 << max(wanted - 1, 0).bit_length()))


def bitmap_of(frame: DataFrame, column: str, bits: int = BITS) -> np.ndarray:
    """The bits of all non-null values of a long column, as ``bits / 64`` words; ``bits`` is a power of two."""
    bit = F.col(column).bitwiseAND(bits - 1)
    words = frame.where(F.col(column).isNotNull()).select(F.shiftright(bit, 6).alias("word"), F.expr(f"shiftleft(1L, cast({column} & 63 AS int))").alias("bit"))
    rows = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    out = np.zeros(bits // 64, dtype=np.int64)
    out[rows["word"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.int64)
    return out.view(np.uint64)


def _dealt(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Pack values into one row per part, which costs Spark far less than a row per value."""

    def packed(values: list[np.ndarray]) -> pa.RecordBatch:
        low = np.sort(np.concatenate(values).view(np.uint64) & np.uint64(BITS * PARTS - 1))
        edges = np.searchsorted(low, np.arange(PARTS + 1, dtype=np.uint64) * np.uint64(BITS)).astype(np.int32)
        low = (low & np.uint64(BITS - 1)).astype(np.uint32)
        packs = pa.Array.from_buffers(pa.binary(), PARTS, [None, pa.py_buffer(edges * np.int32(4)), pa.py_buffer(low)])
        return pa.RecordBatch.from_arrays([pa.array(np.arange(PARTS, dtype=np.int32)), packs], ["part", "pack"])

    held, size = [], 0
    for batch in batches:
        held.append(batch[column].to_numpy(zero_copy_only=False).astype(np.int64))
        size += batch.num_rows
        if size >= _HELD:
            yield packed(held)
            held, size = [], 0
    if size:
        yield packed(held)


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The values that occur more than once in a part; rows come ordered by part."""
    none = np.zeros(0, dtype=np.uint32)
    last, seen, held, size = None, none, [], 0
    for batch in batches:
        for part, pack in zip(batch["part"].to_pylist(), batch["pack"].to_pylist()):
            if held and (part != last or size >= _HELD):
                seen, times = np.unique(np.concatenate([seen, *held]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(seen[times > 1].astype(np.int64) + last * BITS)], ["value"])
                held, size = [], 0
            if part != last:
                last, seen = part, none
            held.append(np.frombuffer(pack, dtype=np.uint32))
            size += len(held[-1])
    if held:
        seen, times = np.unique(np.concatenate([seen, *held]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(seen[times > 1].astype(np.int64) + last * BITS)], ["value"])


def bitmap_of_repeated(frame: DataFrame, column: str, values: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter, bits: int = BITS) -> np.ndarray:
    """The bits of all values of a long column, which holds no null, that occur in several rows.

    With ``values``, that function makes the column from the frame's batches, within the same tasks.
    """
    tasks = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    source = frame.select(column) if values is iter else frame
    packs = source.mapInArrow(lambda batches: _dealt(values(batches), column), "part int, pack binary")
    return bitmap_of(packs.repartition(tasks, "part").sortWithinPartitions("part").mapInArrow(_repeated, "value long"), "value", bits)


def may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of these uint64 hashes may be in the bitmap."""
    words = bitmap[(hashes & np.uint64(len(bitmap) * 64 - 1)) >> np.uint64(6)]
    return (words >> (hashes & np.uint64(63))) & np.uint64(1) == 1


def only_held(frame: DataFrame, column: str, bitmap: np.ndarray, inside: bool = True, rows: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter, schema: str | None = None) -> DataFrame:
    """Drop rows whose long ``column`` is null or certainly not in the bitmap, before the others are shuffled for a join.

    With ``inside`` false, return just the rows that are dropped otherwise. With ``rows``, that
    function makes the rows, of ``schema``, from the frame's batches, within the same tasks.
    """

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows(batches):
            values = pc.fill_null(batch[column], 0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            held = may_hold(bitmap, values) & pc.is_valid(batch[column]).to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array(held == inside))

    return frame.mapInArrow(kept, schema or frame.schema)
