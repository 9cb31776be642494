"""Exact corpus token counts for every context limit, from one histogram of document lengths."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.text import slices
from starmart.llm.tokens import encode, read_vocabulary


def _histogram(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        lengths = [len(encode(vocabulary, text)) for text in batch["text"].to_pylist()]
        length, documents = np.unique(np.array(lengths, dtype=np.int64), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(length), pa.array(documents.astype(np.int64))], ["length", "documents"])


def length_histogram(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Return ``length`` and ``documents``: how many texts of ``docs`` have that many tokens.

    ``vocabulary`` is the text of a tokenizer's JSON file. Null and empty texts have length 0;
    an empty table gives an empty histogram. Other columns than ``text`` are ignored.
    """
    counts = docs.select("text").mapInArrow(partial(_histogram, vocabulary=vocabulary), "length long, documents long")
    return counts.groupBy("length").agg(F.sum("documents").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """Answer totals, quantiles and truncated totals for every context limit.

    One row per length that occurs, as the ``context_limit``:
    ``documents`` of just that length, ``documents_over`` and ``tokens_over`` it,
    ``tokens_kept`` when longer documents are cut to the limit, ``tokens_lost`` by that, and
    ``quantile``, the share of documents that fit whole. Between two such limits every figure
    but ``tokens_kept`` and ``tokens_lost`` stays; these change by ``documents_over`` a token.

    The suffix sums run over distinct lengths, at most the longest document's, never over documents.
    """
    above = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy()
    over = histogram.select(
        F.col("length").alias("context_limit"),
        "documents",
        F.coalesce(F.sum("documents").over(above), F.lit(0)).alias("documents_over"),
        F.coalesce(F.sum(F.col("documents") * F.col("length")).over(above), F.lit(0)).alias("tokens_over"),
        F.sum("documents").over(total).alias("_documents"),
        F.sum(F.col("documents") * F.col("length")).over(total).alias("_tokens"),
    )
    lost = F.col("tokens_over") - F.col("documents_over") * F.col("context_limit")
    return over.select(
        "context_limit",
        "documents",
        "documents_over",
        "tokens_over",
        (F.col("_tokens") - lost).alias("tokens_kept"),
        lost.alias("tokens_lost"),
        (1 - F.col("documents_over") / F.col("_documents")).alias("quantile"),
    )


def count_tokens(spark: SparkSession, sf_dir: str, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """Token totals of the documents for every context limit, by a tokenizer in the folder TOKENIZER_DIR."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], tokenizer))
    return context_limits(length_histogram(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary))
