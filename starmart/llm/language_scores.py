"""Log probabilities of whole texts by a trained language model, beside those of plain word frequencies.

The model (see ``starmart.llm.attention``) learns from all learned documents, each in one of a few
rounds. Every task trains on its own documents from common weights; after each round the weights
are averaged.

Word frequencies are exact. The counts of frequent words, of which there can't be many, are sent to
all tasks. Rare words are looked up by a join: none occurs often enough to crowd a partition.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import attention
from starmart.llm.links import stored
from starmart.llm.text import SPACED, slices, words_of
from starmart.llm.tokens import encode, read_vocabulary

#: The learned documents are dealt to so many rounds of training.
ROUNDS = 3
#: Subwords per task and round, below which training isn't spread further: each task needs many steps.
TAUGHT = 300_000
#: A word is frequent from this share of all words on: there are at most as many such words.
FREQUENT = 1 << 20
#: Stands for the end of a text among the hashes of words.
_END = np.uint64(0x5EED0E4D)
_CHUNK = 1024
#: Words that a task counts before it passes the counts on.
_HELD = 1 << 22


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64))


def _ids_type(size: int) -> np.dtype:
    """What ids below ``size`` are stored as: two bytes each for most vocabularies."""
    return np.dtype(np.min_scalar_type(size - 1))


def train_model(docs: DataFrame, vocabulary: str, end: int, size: int) -> tuple[np.ndarray, attention.Vocabulary]:
    """Weights and vocabulary learned from all ``docs``; ``vocabulary`` has ids below ``size``, one of them ``end``."""
    kind = _ids_type(size)

    def ids_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids = [encode(vocabulary, text).astype(kind).tobytes() for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["round"], pa.array(ids, pa.binary())], ["round", "ids"])

    return learn(stored(docs.select(_round(), "text").mapInArrow(ids_of, "round int, ids binary")), end, size)


def _round() -> Column:
    """The round of training that a document is dealt to."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)).cast("int").alias("round")


def learn(taught: DataFrame, end: int, size: int) -> tuple[np.ndarray, attention.Vocabulary]:
    """Weights and vocabulary learned from all texts of ``taught``: their ``round`` and the bytes of their ``ids``."""
    kind = _ids_type(size)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, dtype=np.int64)
        for batch in slices(batches, "ids"):
            counts += np.bincount(np.frombuffer(b"".join(batch["ids"].to_pylist()), dtype=kind), minlength=size)
            counts[end] += batch.num_rows
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["id", "times"])

    rows = taught.mapInArrow(counted, "id long, times long").groupBy("id").agg(F.sum("times").alias("times")).toPandas()
    counts = np.zeros(size)
    counts[rows["id"].to_numpy(dtype=np.int64)] = rows["times"].to_numpy(dtype=float)
    known = attention.Vocabulary.of(counts, end)
    weights = attention.initial_weights(known)
    taught = taught.coalesce(max(1, int(counts.sum()) // (TAUGHT * ROUNDS)))

    def averaged(own: pa.Table) -> pa.Table:
        many, windows = np.stack(own["weights"].to_numpy()), own["windows"].to_numpy()
        return pa.table({"chunk": own["chunk"][:1], "weights": [np.average(many, axis=0, weights=windows).astype(np.float32)]})

    for number in range(ROUNDS):

        def taught_here(batches: Iterator[pa.RecordBatch], start: np.ndarray = weights, rate: float = 0.01 / 2**number) -> Iterator[pa.RecordBatch]:
            texts = ([np.frombuffer(ids, dtype=kind) for ids in piece["ids"].to_pylist()] for batch in batches for piece in slices(iter([batch]), "ids"))
            after, windows = attention.trained(start, known, texts, rate)
            if windows:
                chunks = [after[k : k + _CHUNK] for k in range(0, len(after), _CHUNK)]
                yield pa.RecordBatch.from_pydict({"chunk": np.arange(len(chunks)), "weights": chunks, "windows": np.full(len(chunks), windows)})

        learned = taught.where(F.col("round") == number).mapInArrow(taught_here, "chunk long, weights array<float>, windows long")
        rows = learned.groupBy("chunk").applyInArrow(averaged, "chunk long, weights array<float>").collect()
        if rows:
            weights = np.concatenate([np.array(row["weights"], dtype=np.float32) for row in sorted(rows, key=lambda row: row["chunk"])])
    return weights, known


def word_counts(docs: DataFrame) -> DataFrame:
    """For every word of ``docs`` (and the end of texts), by its hash: ``times`` in all texts, and ``known`` times in learned ones."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, learned, size = [], [], 0

        def summed() -> pa.RecordBatch:
            words, times = np.unique(np.concatenate(held), return_counts=True)
            known = np.zeros(len(words), dtype=np.int64)
            some, count = np.unique(np.concatenate(learned), return_counts=True)
            known[np.searchsorted(words, some)] = count
            return pa.RecordBatch.from_arrays([_longs(words), pa.array(times), pa.array(known)], ["word", "times", "known"])

        for batch in slices(batches, "text"):
            words, taught = words_of(batch["text"], SPACED), batch["learned"].to_numpy(zero_copy_only=False)
            held += [words.hashes, np.full(len(taught), _END)]
            learned += [words.hashes[np.repeat(taught, words.counts)], np.full(taught.sum(), _END)]
            size += len(words.hashes)
            if size >= _HELD:
                yield summed()
                held, learned, size = [], [], 0
        if held:
            yield summed()

    counts = docs.select("text", "learned").mapInArrow(counted, "word long, times long, known long")
    return counts.groupBy("word").agg(F.sum("times").alias("times"), F.sum("known").alias("known"))


def language_scores(docs: DataFrame, vocabulary: str, end: int, size: int) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``, ``learned``) by what the learned ones say.

    ``vocabulary`` is the text of a tokenizer's JSON file with ids below ``size``; the id ``end`` ends
    a text. Returns one row per input row:

    * ``n_tokens``: words between ASCII white space, A-Z lower-cased, and one end;
    * ``n_known`` of them occur in learned texts, which have ``train_tokens`` in all;
    * ``base_score``: log10 probability by word frequencies, each raised by one;
    * ``score``: log10 probability of the text's subwords and its end by the attention model.

    Null counts as empty; ``learned`` null as false. Without learned documents the model is untrained.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("learned", F.lit(False)).alias("learned"))
    counts = stored(word_counts(texts))
    total, n, distinct = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.coalesce(F.sum("known"), F.lit(0)), F.count_if(F.col("known") > 0)).first()
    frequent = counts.where((F.col("times") * FREQUENT >= total) | (F.col("word") == int(_END))).select("word", "known").toPandas()
    table = frequent["word"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(table)
    table, times = table[order], frequent["known"].to_numpy(dtype=np.int64)[order]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = np.log10(times + 1.0)
        end_at = np.searchsorted(table, _END)
        for batch in slices(batches, "text"):
            words = words_of(batch["text"], SPACED)
            row = np.repeat(np.arange(batch.num_rows), words.counts)
            place = np.minimum(np.searchsorted(table, words.hashes), len(table) - 1)
            found = table[place] == words.hashes
            of_rows = lambda values: np.bincount(row[found], values[place[found]], batch.num_rows)
            rare = np.concatenate([[0], np.cumsum(np.bincount(row[~found], minlength=batch.num_rows))]).astype(np.int32)
            ids = [encode(vocabulary, text).astype(kind).tobytes() for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict(
                {
                    "row": batch["row"],
                    "round": batch["round"],
                    "doc_id": batch["doc_id"],
                    "n_tokens": words.counts + 1,
                    "n_known": of_rows((times > 0).astype(float)).astype(np.int64) + int(times[end_at] > 0),
                    "logs": of_rows(logs) + logs[end_at],
                    "rare": pa.ListArray.from_arrays(pa.array(rare), _longs(words.hashes[~found])),
                    "ids": pa.array(ids, pa.binary()),
                }
            )

    # Texts are encoded once, for training and for their scores. Only learned ones have a round.
    kind, columns = _ids_type(size), f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_tokens long, n_known long, logs double"
    rows = texts.select(F.monotonically_increasing_id().alias("row"), F.when(F.col("learned"), _round()).alias("round"), "doc_id", "text")
    rows = stored(rows.mapInArrow(encoded, f"row long, round int, {columns}, rare array<long>, ids binary"))
    weights, known = learn(rows.where("round IS NOT NULL").select("round", "ids"), end, size)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            ids = [np.frombuffer(ids, dtype=kind) for ids in batch["ids"].to_pylist()]
            scores = pa.array(attention.log_probabilities(weights, known, ids) / np.log(10))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], scores], [*batch.schema.names[:-1], "score"])

    texts_scored = stored(rows.select("row", "doc_id", "n_tokens", "n_known", "logs", "ids").mapInArrow(scored, f"row long, {columns}, score double"))
    met = rows.select("row", F.explode("rare").alias("word")).join(counts.where("known > 0").select("word", "known"), "word")
    looked_up = met.groupBy("row").agg(F.count(F.lit(1)).alias("also_known"), F.sum(F.log10(F.col("known") + 1)).alias("more_logs"))
    base = F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(n + distinct + 1))
    return texts_scored.join(looked_up, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("also_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        "score",
    )


def score_documents(spark: SparkSession, sf_dir: str, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """Score all documents; those whose id has a CRC-32 of remainder 2 by 7 are held out of learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", (~held_out).alias("learned"))
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], tokenizer))
    return language_scores(docs, vocabulary, end=50256, size=50257).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
