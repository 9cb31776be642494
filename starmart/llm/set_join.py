"""Similarity join of documents on their word shingles, exact at a Jaccard threshold.

Shingles are hashed into the segments of their set's size band. Two sets of one band that
reach the threshold differ in a bounded number of shingles, so some segment of both must be
equal, or nearly so: segments are indexed as they are or with their one-deletion
neighbourhood, whichever costs less for the band. Sets that share an index entry form
candidate families, within which overlaps are counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.bitmap import bitmap_of, only_held
from starmart.llm.links import checked_links, connected, families, stored
from starmart.llm.text import SPACED, mixed, shingle_sets, slices, words_of

#: What an index entry that unlike sets share by accident costs, in entries.
_ACCIDENT_COST = 50.0


@lru_cache(maxsize=None)
def _band(size: int) -> tuple[int, int]:
    """The band of set sizes [low, high) that holds ``size``."""
    low = 1
    while (high := max(low + 1, low * 3 // 2)) <= size:
        low = high
    return low, high


@lru_cache(maxsize=None)
def _allocation(low: int, high: int, percent: int) -> tuple[int, int, int]:
    """For a band: numbers of segments, of those indexed with their one-deletion neighbourhoods, and of spare ones.

    Sets of the band that reach the threshold differ in at most ``most`` shingles. A plain
    segment is lost to one difference, a neighbourhood segment to two. With ``segments +
    deletions = most + 1 + spare``, segments that count for more than ``spare`` still agree.
    """
    most = (100 - percent) * 2 * (high - 1) // (100 + percent)
    best = (np.inf,)
    for spare in sorted({0, *np.geomspace(1, most, 60).astype(int).tolist()} if most else {0}):
        segments = np.arange((most + 2 + spare) // 2, most + 2 + spare)
        deletions = most + 1 + spare - segments
        mean = (low + high) / 2 / segments
        thin = np.exp(-mean) * ((segments - deletions) * (1 + mean) + deletions * (1 + mean + mean**2 / 2))
        room = np.where(deletions > 0, spare // 2, spare) + 1.0
        too_many = np.where(room > thin, np.exp(np.minimum(0, room - thin + room * np.log(thin / room))), 1)
        cost = segments + deletions * mean + _ACCIDENT_COST * (segments * np.exp(-0.6 * mean) + 1000 * too_many)
        k = int(cost.argmin())
        best = min(best, (float(cost[k]), int(segments[k]), int(deletions[k]), spare))
    return best[1:]


def _least_content(sizes: np.ndarray, deletions: int, spare: int) -> int:
    """How many shingles an index entry must hold: as many, up to four, as the spare segments make up for.

    Entries of few shingles are shared by unlike sets. Of two similar sets, the one that asks
    for more still has an entry of that content in common with the other, which has it too.
    """
    for least in (4, 3, 2, 1):
        if 2 * np.count_nonzero(sizes[:deletions] <= least) + np.count_nonzero(sizes[deletions:] < least) <= spare:
            return least
    return 0


def index_entries(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The index entries of a set: two sets at or above the threshold have at least one in common."""
    size = len(shingles)
    if not size:
        return np.zeros(0, dtype=np.uint64)
    bands = [_band(size)]
    if percent * bands[0][1] <= 100 * size:  # a partner can lie in the next band
        bands.append(_band(bands[0][1]))
    out = []
    for low, high in bands:
        segments, deletions, spare = _allocation(low, high, percent)
        values = mixed(shingles + np.uint64(low))
        where = (values % np.uint64(segments)).astype(np.int64)
        halves = [np.bincount(where, (values >> np.uint64(s)) & np.uint64(0xFFFFFFFF), segments).astype(np.uint64) for s in (0, 32)]
        sums = halves[0] + (halves[1] << np.uint64(32))
        names = mixed(np.arange(segments, dtype=np.uint64) + np.uint64(low << 20))
        sizes = np.bincount(where, minlength=segments)
        least = _least_content(sizes, deletions, spare)
        near = (where < deletions) & (sizes[where] > least)
        out += [(sums ^ names)[sizes >= least], (sums[where[near]] - values[near]) ^ names[where[near]]]
    return np.unique(np.concatenate(out))


def _sets(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = shingle_sets(words_of(batch["text"], SPACED), shingle)
        whole = mixed(np.array([mixed(s).sum(dtype=np.uint64) + np.uint64(len(s)) for s in sets], dtype=np.uint64))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(whole.view(np.int64))], ["doc_id", "n_shingles", "set_id"])


def _entries(batches: Iterator[pa.RecordBatch], shingle: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        entries = [index_entries(s, percent) for s in shingle_sets(words_of(batch["text"], SPACED), shingle)]
        ids = np.repeat(batch["doc_id"].to_numpy(), [len(e) for e in entries])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(entries).view(np.int64)), pa.array(ids)], ["key", "id"])


def overlap_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first one that it is linked with, directly or through others, by exact overlaps."""
    first, sizes = np.arange(len(sets)), np.array([len(s) for s in sets])
    alive = np.flatnonzero(sizes)
    while len(alive):  # a shingle of one set only counts against every partner
        owner = np.repeat(np.arange(len(alive)), sizes[alive])
        _, column, times = np.unique(np.concatenate([sets[i] for i in alive]), return_inverse=True, return_counts=True)
        shared = times[column] > 1
        enough = 100 * np.bincount(owner[shared], minlength=len(alive)) >= percent * sizes[alive]
        if enough.all():
            break
        alive = alive[enough]
    if len(alive) < 2:
        return first
    columns = (np.cumsum(times > 1) - 1)[column[shared]]
    owner, n = owner[shared], len(alive)
    common = np.zeros((n, n), dtype=np.float32)
    order = np.argsort(columns, kind="stable")
    width = max(256, (1 << 22) // n)
    for low in range(0, int(columns.max()) + 1, width):
        part = order[slice(*np.searchsorted(columns[order], [low, low + width]))]
        table = np.zeros((n, width), dtype=np.float32)
        table[owner[part], columns[part] - low] = 1
        common += table @ table.T
    either = sizes[alive][:, None] + sizes[alive][None, :] - common
    first[alive] = alive[connected(100 * common >= percent * either)]
    return first


def _check(table: pa.Table, shingle: int, percent: int) -> np.ndarray:
    return overlap_links(shingle_sets(words_of(table["text"].combine_chunks(), SPACED), shingle), percent)


def similar_documents(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``shingle``-word runs reach a Jaccard similarity of ``percent`` in 100.

    Takes ``doc_id`` and ``text`` of ``docs``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id reachable
    over links. Texts are split at white space with A-Z lower-cased. A text of fewer words
    than a shingle is one shingle; a null, empty or blank text has none and links with nothing.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = stored(texts.mapInArrow(partial(_sets, shingle=shingle), "doc_id long, n_shingles long, set_id long"))
    # Equal sets are checked as one record, that of the smallest doc_id.
    lowest = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("id"))
    # The index is larger than the texts' words are many: it is made anew for each use, not stored.
    candidates = families(texts, partial(_entries, shingle=shingle, percent=percent))
    candidates = stored(candidates.join(lowest.select("id"), "id"))
    records = only_held(texts.withColumnRenamed("doc_id", "id"), "id", bitmap_of(candidates, "id"))
    linked = checked_links(candidates, records, partial(_check, shingle=shingle, percent=percent))
    groups = lowest.join(linked, "id", "left").select("set_id", F.coalesce("component", "id").alias("component_id"))
    return sets.join(groups, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def link_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link documents that share nine tenths of their three-word shingles."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle=3, percent=90)
