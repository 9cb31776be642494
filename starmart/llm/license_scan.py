"""Search for short licence notices in documents, also with typing or scanning errors.

A notice that may hold ``k`` errors is cut into ``k + 1`` seeds, of which one must occur
unchanged. Seeds are searched exactly; around each one a bounded-error match decides.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.text import ALPHANUMERIC, LOWER, slices

#: Phrases that mark a licence by themselves, and their labels.
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Longer or rarer notices that are searched besides.
NOTICES = {
    "under the apache license": "apache",
    "under the mit license": "mit",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution": "cc-by",
    "dedicated to the public domain": "public-domain",
}
#: One error is allowed for so many letters.
LETTERS_PER_ERROR = 8

_WORDS = bytes(int(low) if word else 32 for low, word in zip(LOWER, ALPHANUMERIC))


@lru_cache(maxsize=None)
def _search(phrase: str) -> tuple[list[tuple[int, bytes]], int, regex.Pattern]:
    """Seeds with their places in the phrase, errors allowed, and the pattern that bounds them."""
    errors, text = len(phrase) // LETTERS_PER_ERROR, phrase.encode()
    cuts = [round(len(text) * k / (errors + 1)) for k in range(errors + 2)]
    pattern = regex.compile(rb"(?<= )(?:%s){e<=%d}(?= )" % (regex.escape(text, literal_spaces=True), errors), regex.BESTMATCH)
    return [(low, text[low:high]) for low, high in zip(cuts[:-1], cuts[1:])], errors, pattern


def notices_in(words: bytes, phrases: dict[str, str]) -> list[dict]:
    """Places of notices in words that single spaces separate and surround, in order.

    Every exact place is reported; inexact ones where they don't overlap another of their phrase.
    """
    found = []
    for phrase, label in phrases.items():
        seeds, errors, pattern = _search(phrase)
        whole, starts = b" %s " % phrase.encode(), set()
        for offset, seed in seeds:
            at = words.find(seed)
            while at >= 0:
                starts.add(at - offset)
                at = words.find(seed, at + 1)
        exact = sorted(start for start in starts if start > 0 and words.startswith(whole, start - 1))
        spans, last = [(start, start + len(phrase), 0) for start in exact], -len(phrase)

        def taken(low: int, high: int) -> bool:
            """Whether an exact place or the last inexact one, which lies behind all others, overlaps this span."""
            return low < last or bisect_right(exact, low - len(phrase)) < bisect_left(exact, high)

        for start in sorted(starts.difference(exact)) if errors else ():
            if not taken(start, start + len(phrase)):
                match = pattern.search(words, max(0, start - errors - 1), start + len(phrase) + errors + 1)
                if match and not taken(*match.span()):
                    spans.append((*match.span(), sum(match.fuzzy_counts)))
                    last = match.end()
        word, counted = 0, 1
        for low, high, wrong in sorted(spans):
            word, counted = word + words.count(b" ", counted, low), low
            found.append({"phrase": phrase, "label": label, "word": word, "n_words": words.count(b" ", low, high) + 1, "errors": wrong})
    return sorted(found, key=lambda one: (one["word"], one["phrase"]))


_FOUND = "array<struct<phrase: string, label: string, word: long, n_words: long, errors: long>>"
_FOUND_ARROW = pa.list_(pa.struct([("phrase", pa.string()), ("label", pa.string()), ("word", pa.int64()), ("n_words", pa.int64()), ("errors", pa.int64())]))


def _scanned(batches: Iterator[pa.RecordBatch], phrases: dict[str, str]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        split = [(text or "").encode().translate(_WORDS).split() for text in batch["text"].to_pylist()]
        found = [notices_in(b" " + b" ".join(words) + b" ", phrases) for words in split]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(map(len, split), pa.int64()), pa.array(found, _FOUND_ARROW)], ["doc_id", "n_words", "notices"])


def license_notices(docs: DataFrame, phrases: dict[str, str] | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``notices`` of every row of ``docs`` (``doc_id``, ``text``).

    ``phrases`` maps lower-case words to a label. Each notice has its phrase, label, first word
    (from 0), length in words and number of wrong letters. Words are runs of letters and
    digits, A-Z lower-cased; null, empty and wordless texts have none.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(partial(_scanned, phrases=phrases or BASE | NOTICES), f"doc_id long, n_words long, notices {_FOUND}")


def scan_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence labels of every document, with the places of the phrases that mark them by themselves.

    ``score`` is the share of right letters in the best notice, 0 without one.
    """
    found = license_notices(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    base = F.filter("notices", lambda one: one["phrase"].isin(*BASE) & (one["errors"] == 0))
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda one: one["label"]))), ",")
    right = F.transform("notices", lambda one: 1 - one["errors"] / F.length(one["phrase"]))
    return found.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        labels(F.col("base")).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(right), F.lit(0.0)).alias("score"),
        "notices",
    )
