"""Language of texts by character models: interpolated Kneser-Ney, one per language.

Each model keeps its n-grams as sorted arrays of 64-bit hashes with their probabilities. The
language whose model needs the fewest bits per character wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.text import mixed, slices

ORDER = 4
UNKNOWN = "und"
_GAP = np.uint32(32)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(code).isalpha() for code in range(0x110000)])


def characters(text: str | None) -> np.ndarray:
    """Lower-case letters as code points, with one gap for whatever stands between words and around them."""
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    letters = _letters()[codes]
    return np.where(letters, codes, _GAP)[letters | np.append(True, letters[:-1])]


def _hashes(runs: np.ndarray) -> np.ndarray:
    """One hash for each row of characters."""
    out = np.zeros(len(runs), dtype=np.uint64)
    for column in runs.T:
        out = out * np.uint64(0x9E3779B97F4A7C15) + column + np.uint64(1)
    return mixed(out)


def _distinct(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows of characters, how often each occurs, and which one every row is."""
    same, _ = pd.factorize(_hashes(runs))
    counts = np.bincount(same)
    one = np.zeros(len(counts), dtype=np.int64)
    one[same] = np.arange(len(same))
    return runs[one], counts, same


@dataclass
class LanguageModel:
    """By n-gram length: sorted hashes with log2 probabilities, and sorted contexts with log2 weights of shorter n-grams."""

    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    unseen: float

    def bits(self, runs: np.ndarray) -> np.ndarray:
        """Bits that the last character of each run of ORDER characters costs after the others."""
        cost, left = np.zeros(len(runs)), np.arange(len(runs))
        for size in range(ORDER, 0, -1):
            own = runs[left, ORDER - size :]
            place, found = _place(self.grams[size - 1][0], _hashes(own))
            cost[left[found]] -= self.grams[size - 1][1][place[found]]
            left, own = left[~found], own[~found]
            if size > 1:
                place, found = _place(self.contexts[size - 1][0], _hashes(own[:, :-1]))
                cost[left[found]] -= self.contexts[size - 1][1][place[found]]
        cost[left] -= self.unseen
        return cost


def _place(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
    return place, known[place] == hashes if len(known) else np.zeros(len(hashes), dtype=bool)


def train_language(texts: list[str]) -> LanguageModel:
    """Fit the model of one language: shorter n-grams count how many different characters precede them."""
    texts_codes = [codes for text in texts if len(codes := characters(text)) >= ORDER] or [np.array([32] * ORDER, dtype=np.uint32)]
    runs = np.concatenate([np.lib.stride_tricks.sliding_window_view(codes, ORDER) for codes in texts_codes])
    tables = [_distinct(runs)[:2]]
    while tables[0][0].shape[1] > 1:
        tables.insert(0, _distinct(tables[0][0][:, 1:])[:2])
    uniform = 1 / (len(tables[0][0]) + 1)
    grams, contexts, shorter = [], [], None
    for runs, counts in tables:
        once, twice = (counts == 1).sum(), (counts == 2).sum()
        discount = min(0.95, max(0.1, once / max(once + 2 * twice, 1)))
        keys = _hashes(runs[:, :-1]) if runs.shape[1] > 1 else np.zeros(len(runs), dtype=np.uint64)
        context, owner = np.unique(keys, return_inverse=True)
        total = np.bincount(owner, counts)
        weight = discount * np.bincount(owner) / total
        if shorter is None:
            lower = np.full(len(runs), uniform)
            unseen = float(np.log2(weight[0] * uniform))
        else:
            lower = 2 ** shorter[1][_place(shorter[0], _hashes(runs[:, 1:]))[0]]
        chance = np.maximum(counts - discount, 0) / total[owner] + weight[owner] * lower
        hashes = _hashes(runs)
        order = np.argsort(hashes)
        shorter = hashes[order], np.log2(chance[order])
        grams.append(shorter)
        contexts.append((context, np.log2(weight)))
    return LanguageModel(grams, contexts, unseen)


@dataclass
class LanguageModels:
    """The models of all languages; ``sharpness`` and ``limit`` turn bits per character into scores and rejections."""

    models: dict[str, LanguageModel]
    sharpness: float = 4.0
    limit: float = float("inf")

    def entropies(self, texts: list[str | None]) -> np.ndarray:
        """Bits per character of each text under each model; not-a-number for texts without letters."""
        codes = padded([characters(text) for text in texts])
        counts = np.array([max(0, len(c) - ORDER + 1) for c in codes], dtype=np.int64)
        out = np.full((len(texts), len(self.models)), np.nan)
        if not counts.sum():
            return out
        runs = np.concatenate([np.lib.stride_tricks.sliding_window_view(c, ORDER) for c, n in zip(codes, counts) if n])
        runs, _, same = _distinct(runs)
        some, starts = np.flatnonzero(counts), np.cumsum(counts) - counts
        for k, model in enumerate(self.models.values()):
            out[some, k] = np.add.reduceat(model.bits(runs)[same], starts[some]) / counts[some]
        return out

    def best(self, texts: list[str | None], reject: bool) -> tuple[list[str], np.ndarray]:
        """The language of each text and the chance that it is right."""
        bits = self.entropies(texts)
        names, known = list(self.models), ~np.isnan(bits).any(axis=1) if self.models else np.zeros(len(texts), dtype=bool)
        out, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for row in np.flatnonzero(known):
            k = int(bits[row].argmin())
            if not (reject and bits[row, k] > self.limit):
                out[row], score[row] = names[k], 1 / np.exp2(self.sharpness * (bits[row, k] - bits[row])).sum()
        return out, score


def padded(codes: list[np.ndarray]) -> list[np.ndarray]:
    """Texts with letters, after two gaps more, so that a first letter has a whole context."""
    return [np.concatenate([[_GAP] * (ORDER - 2), c]).astype(np.uint32) if (c != _GAP).any() else c[:0] for c in codes]


def train_languages(docs: DataFrame, rows: int = 400, longest: int = 20_000) -> LanguageModels:
    """Learn one model per value of ``lang`` in ``docs`` (``doc_id``, ``text``, ``lang``).

    Of each language about ``rows`` texts, drawn by the hash of their doc_id, of up to ``longest``
    characters are used: that bounds what one machine learns from. Every fifth calibrates the
    scores, and the limit beyond which a text is in none of the languages. Null values are left out.
    """
    known = docs.where(F.col("lang").isNotNull() & (F.length("text") <= longest)).select("doc_id", "text", "lang")
    shares = {row["lang"]: rows / row["count"] for row in known.groupBy("lang").count().collect()}
    if not shares:
        return LanguageModels({})
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    found = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).limit(2 * rows * len(shares)).toPandas()
    found = found.sort_values(["lang", "doc_id", "text"], ignore_index=True)
    checked = found.index % 5 == 4
    models = LanguageModels({lang: train_language(own["text"].tolist()) for lang, own in found[~checked].groupby("lang")})
    bits = models.entropies(found[checked]["text"].tolist())
    right = found[checked]["lang"].map({name: k for k, name in enumerate(models.models)})
    usable = ~np.isnan(bits).any(axis=1) & right.notna().to_numpy()
    if usable.any():
        bits, right = bits[usable], right[usable].to_numpy(dtype=int)
        own = bits[np.arange(len(bits)), right]
        fit = lambda sharp: np.log2(np.exp2(sharp * (own[:, None] - bits)).sum(axis=1)).mean() + 0.001 * sharp
        models.sharpness = min((0.5, 1.0, 2.0, 4.0, 8.0, 16.0), key=fit)
        models.limit = float(np.quantile(own, 0.99) + 2.0)
    return models


def _identified(batches: Iterator[pa.RecordBatch], models: LanguageModels, reject: bool) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        langs, scores = models.best(batch["text"].to_pylist(), reject)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(langs, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])


def identified_languages(docs: DataFrame, models: LanguageModels, reject: bool = True) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row of ``docs`` (``doc_id``, ``text``).

    Texts that are null or without letters are ``und`` with score 0; so are, with ``reject``, those that
    no language's model expects. Whole texts are scored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(partial(_identified, models=models, reject=reject), "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in three, by the checksum of its id: never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of those that name theirs."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = identified_languages(docs, train_languages(docs.where(~held_out())), reject=False)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
