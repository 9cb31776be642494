"""Search for passages of a test set in documents, by winnowed fingerprints.

Of every ``window`` consecutive words, the k-gram with the smallest hash is kept as a
fingerprint. Two texts with a window in common keep the same k-gram of it, so a join of
fingerprints finds every shared window; extending each hit word by word gives its exact span.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.bitmap import bitmap_of, may_hold
from starmart.llm.text import Words, mixed, runs, slices, words_of

WINDOW = 10
GRAM = 5
_PRINTS = "array<struct<print: long, at: int, words: string, lead: int>>"


def _fingerprints(words: Words, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the winnowed k-grams begin, and their hashes: the last smallest one of each window of words."""
    hashes, _ = runs(words, gram)
    _, fits = runs(words, window)
    starts = np.flatnonzero(fits)
    best, low = starts + window - gram, hashes[starts + window - gram]
    for step in range(window - gram - 1, -1, -1):
        smaller = hashes[starts + step] < low
        best, low = np.where(smaller, starts + step, best), np.where(smaller, hashes[starts + step], low)
    at = np.unique(best)
    return at, mixed(hashes[at] + np.uint64(window))


def _marked(batches: Iterator[pa.RecordBatch], windows: list[int], items: bool, wanted: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Each text's word count and fingerprints, with the words around them that a window may reach.

    An item of fewer words than a window is compared whole: its only window is itself, its
    fingerprint all of its words. ``windows`` are the lengths that occur among the items.
    """
    for batch in slices(batches, "text"):
        words = words_of(batch["text"])
        row_of = np.repeat(np.arange(batch.num_rows), words.counts)
        found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        for window in windows:
            gram = GRAM if window == WINDOW else window
            at, prints = _fingerprints(words, window, gram)
            if items and window < WINDOW:
                short = words.counts[row_of[at]] == window
                at, prints = at[short], prints[short]
            if wanted is not None:
                some = may_hold(wanted, prints)
                at, prints = at[some], prints[some]
            for start, value in zip(at.tolist(), prints.view(np.int64).tolist()):
                row = row_of[start]
                low, high = max(words.first[row], start + gram - window), min(words.first[row + 1], start + window)
                found[row].append({"print": value, "at": start - words.first[row], "words": words.text(low, high), "lead": start - low})
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(words.counts, pa.int64()), pa.array(found, pa.list_(pa.struct([("print", pa.int64()), ("at", pa.int32()), ("words", pa.string()), ("lead", pa.int32())])))],
            ["id", "n_words", "prints"],
        )


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word spans that document and item share around a common fingerprint, where they fill a window."""
    for batch in batches:
        rows = batch.to_pydict()
        out: dict[str, list] = {"id": [], "n_words": [], "item": [], "start": [], "stop": []}
        for id_, n_words, at, text, lead, item, other, other_lead, size in zip(*rows.values()):
            start = stop = None
            if item is not None:
                ours, theirs = text.split(" "), other.split(" ")
                window = min(size, WINDOW)
                before = after = 0
                while before < min(lead, other_lead) and ours[lead - before - 1] == theirs[other_lead - before - 1]:
                    before += 1
                while lead + after < len(ours) and other_lead + after < len(theirs) and ours[lead + after] == theirs[other_lead + after]:
                    after += 1
                if before + after >= window:
                    start, stop = at - before, at + after
            for name, value in zip(out, (id_, n_words, item if start is not None else None, start, stop)):
                out[name].append(value)
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("item", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Mark the words of documents that lie in a window of ten words of a benchmark item.

    Takes ``doc_id`` and ``text``, and ``item_id`` and ``text``. Words are runs of letters and
    digits, A-Z lower-cased. An item of fewer than ten words is one window; null, empty and
    wordless texts have none. Returns one row per doc_id: ``n_words``, ``n_hit`` (words within
    an occurring window), ``items`` (item_ids with such windows, sorted as strings) and
    ``contaminated``.
    """
    items = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("string").alias("id"), "text")
    schema = f"id string, n_words long, prints {_PRINTS}"
    sizes = items.mapInArrow(partial(_marked, windows=[], items=True), schema).select(F.least("n_words", F.lit(WINDOW)).cast("int").alias("size"))
    windows = sorted(row[0] for row in sizes.where("size > 0").distinct().collect())
    marked = items.mapInArrow(partial(_marked, windows=windows, items=True), schema).select("id", "n_words", F.inline("prints"))
    marked = marked.select("print", F.col("id").alias("item"), F.col("words").alias("other"), F.col("lead").alias("other_lead"), F.col("n_words").alias("size"))
    wanted = bitmap_of(marked, "print")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    found = texts.mapInArrow(partial(_marked, windows=windows, items=False, wanted=wanted), schema.replace("id string", "id long"))
    found = found.select("id", "n_words", F.inline_outer("prints")).withColumn("print", F.coalesce("print", F.xxhash64("id")))
    pairs = found.join(marked, "print", "left").select("id", "n_words", "at", "words", "lead", "item", "other", "other_lead", "size")
    hits = pairs.mapInArrow(_extended, "id long, n_words long, item string, start int, stop int")
    hits = hits.groupBy("id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.collect_set("item")).alias("items"),
        F.array_sort(F.collect_set(F.when(F.col("item").isNotNull(), F.struct("start", "stop")))).alias("spans"),
    )
    covered = F.expr(
        "aggregate(spans, named_struct('n', 0L, 'stop', 0), (seen, span) -> named_struct("
        "'n', seen.n + greatest(0, span.stop - greatest(seen.stop, span.start)), 'stop', greatest(seen.stop, span.stop))).n"
    )
    return hits.select(F.col("id").alias("doc_id"), "n_words", covered.alias("n_hit"), "items", (F.size("items") > 0).alias("contaminated"))


def find_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in every document, with a digest of the items they come from."""
    read = lambda name: spark.read.parquet(f"{sf_dir}/{name}.parquet")
    found = contaminated_documents(read("documents"), read("benchmark"))
    digest = F.sha2(F.concat_ws(",", "items"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated")
