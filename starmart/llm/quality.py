"""Quality scores of texts from how well dictionaries of good and of bad text compress them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.links import stored

#: Texts are compressed in blocks, so that a dictionary helps everywhere in a long one.
_BLOCK = 2048
_LEVEL = 3
#: A dictionary is made of so many blocks at once; of more text several are made, and one of those.
_AT_ONCE = 3000
#: The size of a dictionary.
_DICTIONARY = 112_000


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    ready = zstandard.ZstdCompressionDict(dictionary)
    ready.precompute_compress(level=_LEVEL)
    return zstandard.ZstdCompressor(level=_LEVEL, dict_data=ready, write_content_size=False, write_dict_id=False)


def _blocks(data: bytes) -> list[bytes]:
    return [data[i : i + _BLOCK] for i in range(0, len(data), _BLOCK)] or [b""]


def _dictionary(blocks: list[bytes]) -> bytes:
    blocks = [blocks[i] for i in np.random.default_rng(0).permutation(len(blocks))]
    try:
        return zstandard.train_dictionary(_DICTIONARY, blocks).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: take it as it is
        return b"".join(blocks)[:_DICTIONARY]


def _dictionaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dictionaries of all texts of each label."""
    held: dict[int, list[bytes]] = {}

    def made(label: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"label": pa.array([label], pa.int32()), "data": pa.array([_dictionary(held.pop(label))], pa.binary())})

    for batch in batches:
        for label, data in zip(batch["label"].to_pylist(), batch["data"]):
            held.setdefault(label, []).extend(_blocks(data.as_py()))
            if len(held[label]) >= _AT_ONCE:
                yield made(label)
    for label in list(held):
        yield made(label)


@dataclass
class QualityModel:
    """Dictionaries of good and bad text, and the calibration of the sizes they give.

    Without any dictionaries every text scores ``prior``.
    """

    prior: float = 0.5
    good: bytes = b""
    bad: bytes = b""
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def sizes(self, text: str | None) -> tuple[float, ...]:
        """The normalised difference of compressed sizes, and the compressed share that it is judged against."""
        blocks = _blocks((text or "").encode())
        good, bad = (sum(len(_compressor(d).compress(block)) for block in blocks) for d in (self.good, self.bad))
        length = sum(map(len, blocks)) + 1
        return (bad - good) / (bad + good), (bad - good) / length, good / length, float(np.log(good / length)), 1.0

    def scores(self, texts: pd.Series) -> pd.Series:
        if not len(self.weights):
            return pd.Series(self.prior, index=texts.index, dtype=float)
        sizes = np.array([self.sizes(text) for text in texts]).reshape(-1, 5)
        return pd.Series(1 / (1 + np.exp(-np.clip(sizes @ self.weights, -50, 50))), index=texts.index)


def _summed(measured: DataFrame, values: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of ``measured`` of what ``values`` gives for the sizes and labels of some."""

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [values(np.stack(batch["sizes"].to_numpy(zero_copy_only=False)), batch["label"].to_numpy()) for batch in batches if batch.num_rows]
        if sums:
            yield pa.RecordBatch.from_pydict({"sums": [np.sum(sums, axis=0)]})

    return np.sum([row["sums"] for row in measured.mapInArrow(of_task, "sums array<double>").collect()], axis=0)


def _calibrated(measured: DataFrame, penalty: float = 0.3) -> np.ndarray:
    """Logistic regression of ``label`` by Newton steps, in the units of ``sizes``; nothing if a label is missing."""
    sums = _summed(measured, lambda sizes, good: np.append(sizes.sum(axis=0), good.sum()))
    if not sums.ndim or not 0 < sums[-1] < sums[-2]:
        return np.zeros(0)
    rows, mean = sums[-2], sums[:-1] / sums[-2]
    spread = np.sqrt(_summed(measured, lambda sizes, good: ((sizes - mean) ** 2).sum(axis=0)) / rows) + 1e-9
    mean[-1], spread[-1] = 0, 1
    weights, step = np.zeros(len(mean)), np.ones(len(mean))

    def slopes(sizes: np.ndarray, good: np.ndarray) -> np.ndarray:
        table = (sizes - mean) / spread
        chance = 1 / (1 + np.exp(-np.clip(table @ weights, -30, 30)))
        return np.vstack([(table.T * (chance * (1 - chance))) @ table, table.T @ (chance - good)]).ravel()

    for _ in range(30):
        found = _summed(measured, slopes).reshape(-1, len(weights))
        step = np.linalg.solve(found[:-1] + penalty * np.eye(len(weights)), found[-1] + penalty * weights)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    weights = weights / spread
    weights[-1] -= mean @ weights
    return weights


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from all ``labels`` (``doc_id``, ``label`` 1 for good and 0 for bad) and the texts of ``docs``.

    Half of the texts, by the hash of their ids, fill the dictionaries, the others calibrate them.
    Every task makes dictionaries of its texts, from which common ones are made in turn. A label
    without texts leaves nothing to compare: all scores are then 0.5.
    """
    labels = labels.where("label IN (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    # Labels grow with the texts: they aren't sent whole to every task.
    halves = [docs.select("doc_id", "text").where(F.pmod(F.xxhash64("doc_id"), F.lit(2)) == half).join(labels.hint("merge"), "doc_id") for half in (0, 1)]
    kind = "label int, data binary"
    made = stored(halves[0].where("text IS NOT NULL").select("label", F.encode("text", "UTF-8").alias("data")).mapInArrow(_dictionaries, kind))
    while (most := made.groupBy("label").count().agg(F.max("count")).first()[0] or 0) > 1:
        made = stored(made.coalesce(max(1, most * _DICTIONARY // (_BLOCK * _AT_ONCE))).mapInArrow(_dictionaries, kind))
    found = {row["label"]: bytes(row["data"]) for row in made.collect()}
    if len(found) < 2:
        return QualityModel()
    model = QualityModel(good=found[1], bad=found[0])
    sizes = F.pandas_udf(lambda texts: pd.Series([np.array(model.sizes(text)) for text in texts], dtype=object), "array<double>")
    model.weights = _calibrated(stored(halves[1].where("text IS NOT NULL").select("label", sizes("text").alias("sizes"))))
    return model


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """The chance from 0 to 1 that a text is good; null counts as empty."""
    return F.pandas_udf(model.scores, "double")(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in four, by the checksum of its id: never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def learned_labels(labels: DataFrame) -> DataFrame:
    """The quality labels that may be learned from."""
    return labels.where(~held_out()).select("doc_id", F.col("quality").alias("label"))


def score_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labelled ones."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = train_quality(docs, learned_labels(labels))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
