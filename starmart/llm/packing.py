"""Packing of tokenised documents into sequences of one length, with little padding.

Documents are cut into full sequences and a rest. Packing is decided on the histogram of
piece lengths alone: longest lengths first, each into the shortest packs that still have
room, whole groups of equal packs at a time. Pieces then find their place by their rank
among the pieces of their length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.links import stored
from starmart.llm.text import slices
from starmart.llm.tokens import encode, read_vocabulary

#: Ends every document.
SEPARATOR = 0
#: Pieces of one length are ranked in this many groups, so that a common length isn't one task's work.
_GROUPS = 64


def pack_histogram(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Return patterns ``(count, lengths)`` that hold every piece of ``histogram {length: pieces}`` once."""
    open_packs: dict[int, dict[tuple[int, ...], int]] = defaultdict(lambda: defaultdict(int))  # by room left
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        if left and length > capacity:
            raise ValueError(f"a piece of {length} does not fit into {capacity}")
        filled: dict[tuple[int, tuple[int, ...]], int] = defaultdict(int)
        for room in sorted((room for room in open_packs if room >= length), reverse=True):
            for pattern in list(open_packs[room]):
                if not left:
                    break
                count = open_packs[room].pop(pattern)
                times = max(1, min(room // length, -(-left // count)))  # as many as the shortest packs take in a row
                used = min(count, left // times)
                if used < count:
                    open_packs[room][pattern] = count - used
                if used:
                    filled[room - times * length, pattern + (length,) * times] += used
                    left -= times * used
            if not open_packs[room]:
                del open_packs[room]
        times = capacity // length
        if left >= times:
            filled[capacity - times * length, (length,) * times] += left // times
        if left % times:
            filled[capacity - left % times * length, (length,) * (left % times)] += 1
        for (room, pattern), count in filled.items():
            open_packs[room][pattern] += count
    return [(count, pattern) for packs in open_packs.values() for pattern, count in packs.items()]


def _pieces(batches: Iterator[pa.RecordBatch], vocabulary: str, capacity: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        out: dict[str, list] = {name: [] for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")}
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            ids = np.append(encode(vocabulary, text), np.uint32(SEPARATOR)).astype("<u4")
            for start in range(0, len(ids), capacity):
                piece = ids[start : start + capacity]
                for name, value in zip(out, (doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids))):
                    out[name].append(value)
        yield pa.RecordBatch.from_arrays([pa.array(values, pa.int64()) for values in out.values()], list(out))


def _places(patterns: list[tuple[int, tuple[int, ...]]]) -> dict[int, np.ndarray]:
    """For each length, rows of: first rank, first sequence, pieces a sequence, offset of the first of them."""
    places: dict[int, list] = defaultdict(list)
    ranks: dict[int, int] = defaultdict(int)
    sequence = 0
    for count, lengths in patterns:
        offset = 0
        for length in dict.fromkeys(lengths):
            times = lengths.count(length)
            places[length].append((ranks[length], sequence, times, offset))
            ranks[length] += count * times
            offset += times * length
        sequence += count
    return {length: np.array(rows, dtype=np.int64) for length, rows in places.items()}


def _placed(batches: Iterator[pa.RecordBatch], places: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rank, lengths = batch["rank"].to_numpy(), batch["length"].to_numpy()
        sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
        for length in np.unique(lengths):
            own, table = lengths == length, places[int(length)]
            first, start, times, begins = table[np.searchsorted(table[:, 0], rank[own], side="right") - 1].T
            sequence[own] = start + (rank[own] - first) // times
            offset[own] = begins + (rank[own] - first) % times * length
        kept = [batch[name] for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)], ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])


def packed_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024) -> DataFrame:
    """Place every token of ``docs`` in a sequence of at most ``capacity`` tokens.

    Takes ``doc_id`` and ``text``; ``vocabulary`` is the text of a tokenizer's JSON file. Each
    document ends with one separator id, which is all that a null or empty text has. Returns
    one row per piece: ``doc_id``, ``start`` (tokens of its document before it), ``length``,
    ``ids_crc32`` of its little-endian 32-bit ids, ``doc_tokens``, ``sequence_id`` and
    ``offset`` there. Rows that repeat a doc_id are packed one by one.
    """
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = stored(texts.mapInArrow(partial(_pieces, vocabulary=vocabulary, capacity=capacity), schema))
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(_GROUPS)))
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("pieces"))
    histogram = {row["length"]: row["pieces"] for row in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}  # at most capacity rows
    before = F.sum("pieces").over(Window.partitionBy("length").orderBy("part")) - F.col("pieces")
    ranked = pieces.withColumn("rank", F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32")) - 1)
    ranked = ranked.join(counts.select("length", "part", before.alias("before")), ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before"))
    places = _places(pack_histogram(histogram, capacity))
    return ranked.drop("part", "before").mapInArrow(partial(_placed, places=places), f"{schema}, sequence_id long, offset long")


def pack_tokens(spark: SparkSession, sf_dir: str, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """Pack all documents into sequences of 1024 tokens, by a tokenizer in the folder TOKENIZER_DIR."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], tokenizer))
    return packed_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary)
