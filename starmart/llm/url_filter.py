"""Allow and block decisions for page URLs: explicit rules first, a learned classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and path. It
learns from a small labelled table, on one machine, and is applied by every task.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rules as (host and path prefix, verdict); a rule holds for its host and all subdomains.
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))

#: Made-up URLs with the verdicts that the classifier learns.
LABELLED = (
    ("https://casino-royal.example/en/1", "block"),
    ("http://m.big-casino.example/win/22", "block"),
    ("https://www.win-money.example/en/play", "block"),
    ("http://lucky-casino.example/de/8", "block"),
    ("https://casino-night.example/fr/7", "block"),
    ("http://blog.track-click.example/es/2", "block"),
    ("http://sports-bets.example/today", "block"),
    ("https://blog.free-spins.example/de/31", "block"),
    ("https://free-coupons.example/fr/9", "block"),
    ("http://www.cheap-watches.example/buy", "block"),
    ("https://diet-pills.example/en/order", "block"),
    ("http://m.online-pills.example/es/77", "block"),
    ("https://ads-server.example/click", "block"),
    ("http://www.track-ads.example/pixel/3", "block"),
    ("https://adult-chat.example/en/4", "block"),
    ("https://www.riverside.example/en/1", "allow"),
    ("http://blog.thornton.example/en/play", "allow"),
    ("https://m.weather.example/today", "allow"),
    ("https://history.example/de/31", "allow"),
    ("http://www.gardening.example/fr/9", "allow"),
    ("https://recipes.example/es/77", "allow"),
    ("http://m.northern.example/en/22", "allow"),
    ("https://blog.theory.example/en/4", "allow"),
    ("https://www.cityhall.example/order", "allow"),
    ("http://thinking.example/buy/3", "allow"),
    ("https://stations.example/en/1234", "allow"),
    ("http://www.library.example/click", "allow"),
    ("https://m.theatre.example/en/31", "allow"),
    ("http://blog.mountain.example/de/9", "allow"),
    ("https://notation.example/fr/4", "allow"),
    ("http://www.northshore.example/es/22", "allow"),
    ("https://m.hearing.example/pixel/7", "allow"),
    ("http://other.example/de/1234", "allow"),
    ("https://blog.edition.example/en/77", "allow"),
    ("http://thread.example/es/3", "allow"),
    ("https://www.breath.example/fr/today", "allow"),
    ("http://m.tables.example/de/1", "allow"),
    ("https://blog.these.example/en/9", "allow"),
    ("http://www.ration.example/win/4", "allow"),
)


def ngram_columns(host: str, path: str, columns: int) -> np.ndarray:
    """The hashed columns of all 3- to 5-grams of a host and a path; host and path never share an n-gram."""
    grams = {f"{part}{text[i : i + n]}" for part, text in (("h", f"^{host}$"), ("p", f"^{path}$")) for n in (3, 4, 5) for i in range(len(text) - n + 1)}
    return np.array([zlib.crc32(gram.encode("utf-8", "replace")) % columns for gram in sorted(grams)], dtype=np.int64)


def _split(url: str) -> tuple[str, str]:
    rest = url.partition("://")[2]
    host, slash, path = rest.partition("/")
    return host, slash + path


def train(labelled: Sequence[tuple[str, str]], columns: int = 1 << 14, steps: int = 300, penalty: float = 1e-3) -> np.ndarray:
    """Weights (the last one constant) of a logistic regression for ``block``, by gradient descent."""
    table = np.zeros((len(labelled), columns + 1), dtype=np.float32)
    table[:, -1] = 1
    for row, (url, _) in enumerate(labelled):
        found = ngram_columns(*_split(url), columns)
        table[row, found] = 1 / np.sqrt(max(len(found), 1))
    block, weights = np.array([verdict == "block" for _, verdict in labelled]), np.zeros(columns + 1, dtype=np.float32)
    for _ in range(steps):
        weights -= 2.0 * (table.T @ (1 / (1 + np.exp(-table @ weights)) - block) / max(len(labelled), 1) + penalty * weights)
    return weights


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda one: len(one[0])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judged_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, labelled: Sequence[tuple[str, str]] = LABELLED, limit: float = 0.5) -> DataFrame:
    """Decide for every row of ``pages`` (``page_id``, ``url``) whether its URL is allowed.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest that fits, else null),
    ``verdict`` and ``block_score``, the classifier's probability of ``block``; from ``limit`` on
    it blocks URLs without a rule. A null URL or one without ``://`` has an empty host and path.
    """
    weights = train(labelled)

    def probability(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        sums = []
        for host, path in zip(hosts, paths):
            found = ngram_columns(host, path, len(weights) - 1)
            sums.append(weights[found].sum() / np.sqrt(max(len(found), 1)) + weights[-1])
        return pd.Series(1 / (1 + np.exp(-np.array(sums, dtype=np.float64))))

    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    scored = parts.withColumn("found", _rule(F.col("host"), F.col("path"), rules)).withColumn("block_score", F.pandas_udf(probability, "double")("host", "path"))
    learned = F.when(F.col("block_score") >= limit, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", learned).alias("verdict"), "block_score")


def judge_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block the URL of every page."""
    return judged_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
