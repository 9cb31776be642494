"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Scores are exact integer inner products, without multiplications. For every group of eight
dimensions, a table holds the sums of all 256 subsets of an anchor's components. A candidate's
components are packed into bit planes: the byte of a plane and a group says which components
have that bit, and looks up their sum. Sums of a plane count twice those of the plane below.

Anchors and candidates are dealt into blocks, and every two blocks are scored in a task of their
own: the work grows with anchors times candidates, the memory of a task doesn't.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.links import stored

#: Anchors and candidates of a block.
ANCHORS, CANDIDATES = 1024, 8192
#: Larger components could overflow a sum of products.
_LARGEST = 1 << 26


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Two's-complement bit planes of integer rows, packed to bytes: ``[plane, group, row]``, the sign's plane first."""
    planes = int(max(vectors.max(initial=0), -1 - vectors.min(initial=0))).bit_length() + 1
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % 8)))
    bits = (padded[None] >> np.arange(planes)[::-1, None, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").transpose(0, 2, 1)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions, every subset and every anchor, the sum of its components."""
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8)))
    groups = padded.reshape(len(anchors), -1, 8).transpose(1, 2, 0)
    sums = np.zeros((groups.shape[0], 256, len(anchors)), dtype=np.int64)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + groups[:, bit, None]
    return sums


def scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products ``[row, anchor]`` by shifting and adding looked-up subset sums."""
    total = np.zeros((planes.shape[2], tables.shape[2]), dtype=np.int64)
    for number, plane in enumerate(planes):
        total <<= 1
        for table, index in zip(tables, plane):
            if number:
                total += table[index]
            else:  # the sign's plane counts negatively
                total -= table[index]
    return total


def _first(score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """The places of the ``most`` highest scores, highest first, ties by smaller id."""
    some = np.arange(len(score))
    if len(score) > most:
        some = np.flatnonzero(score >= np.partition(score, -most)[-most])
    return some[np.lexsort((ids[some], -score[some]))][:most]


def quantised(rows: DataFrame, scale: int) -> DataFrame:
    """``id``, ``label`` and integer components ``floor(scale * x)`` of the rows that can take part."""
    values = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    large = F.exists(values, lambda x: F.abs(x) * scale >= _LARGEST)
    whole = F.when(large, F.raise_error(F.lit("a component is too large to score exactly"))).otherwise(F.transform(values, lambda x: F.floor(x * scale).cast("int")))
    return usable.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole.alias("vector"))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of one width; shorter ones are filled with 0, longer ones cut, which changes no product."""
    vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy()
    if (sizes == width).all():
        return flat.reshape(-1, width).astype(np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out, kept = np.zeros((len(sizes), width), dtype=np.int64), place < width
    out[row[kept], place[kept]] = flat[kept]
    return out


def _scored(anchors: DataFrame, candidates: DataFrame, choose: Callable, schema: str) -> DataFrame:
    """Meet every block of anchors with every block of candidates; ``choose`` takes one anchor and its scores."""
    n_anchors, n_candidates = anchors.count(), candidates.count()
    a_blocks, c_blocks = -(-n_anchors // ANCHORS) or 1, -(-n_candidates // CANDIDATES) or 1
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    left = anchors.withColumn("a_block", dealt(a_blocks)).withColumn("c_block", every(c_blocks))
    right = candidates.withColumn("c_block", dealt(c_blocks)).withColumn("a_block", every(a_blocks))
    right = right.toDF(*right.columns)  # anchors are candidates too: Spark must tell their columns apart
    names = [part.split()[0] for part in schema.split(", ")]

    def met(own: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if own.num_rows and others.num_rows:
            width = int(max(map(len, own["vector"])))
            ids, labels = others["id"].to_numpy(), others["label"].to_numpy()
            table = scores(subset_sums(_matrix(own["vector"], width)), bit_planes(_matrix(others["vector"], width)))
            for number, anchor in enumerate(own.drop_columns("vector").to_pylist()):
                found += choose(anchor, np.ascontiguousarray(table[:, number]), ids, labels)
        return pa.table(dict(zip(names, map(list, zip(*found)) if found else [[] for _ in names])), schema=pa.schema([(name, pa.int64()) for name in names]))

    keys = ["a_block", "c_block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(met, schema)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels within a range of the positive's score.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` has the ``vec_id`` of those to
    mine for. An anchor's positives are its first ``positives`` other rows of the same label. Its
    negatives for one are the first ``negatives`` rows of another label whose score is within
    ``percent`` of the positive's, in 100. Higher scores come first, ties by smaller id. Scores are
    inner products of components ``floor(scale * x)``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows without id, label or vector, or with a component that is null or not
    finite, take no part; an anchor without positives has no rows. Repeated rows count each time.
    """
    low, high = percent
    candidates = stored(quantised(rows, scale))
    wanted = stored(candidates.join(anchors.select(F.col("vec_id").alias("id")).distinct(), "id", "left_semi"))

    def near(anchor, score, ids, labels):
        same = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["id"]))
        return [(anchor["id"], ids[k], score[k]) for k in same[_first(score[same], ids[same], positives)]]

    def ranked(found: DataFrame, keys: list[str], most: int) -> DataFrame:
        """The first ``most`` per key of all blocks; each block gave that many at most."""
        entries = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), F.col("other"))))
        kept = found.groupBy(*keys).agg(F.slice(entries, 1, most).alias("kept"))
        return kept.select(*keys, F.posexplode("kept").alias("place", "entry")).select(*keys, "place", F.col("entry.other").alias("other"), (-F.col("entry.minus")).alias("score"))

    best = stored(ranked(_scored(wanted, candidates, near, "anchor long, other long, score long"), ["anchor"], positives))
    lists = best.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(F.struct("place", F.col("other").alias("id"), "score"))).alias("positives"))

    def hard(anchor, score, ids, labels):
        other = np.flatnonzero(labels != anchor["label"])
        hundred, found = 100 * score[other], []
        for positive in anchor["positives"]:
            some = other[(hundred >= low * positive["score"]) & (hundred <= high * positive["score"])]
            found += [(anchor["id"], positive["id"], positive["score"], ids[k], score[k]) for k in some[_first(score[some], ids[some], negatives)]]
        return found

    mined = _scored(wanted.join(lists, "id"), candidates, hard, "anchor long, positive long, positive_score long, other long, score long")
    return ranked(mined, ["anchor", "positive", "positive_score"], negatives).select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        (F.col("place") + 1).alias("rank"),
        F.col("other").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
