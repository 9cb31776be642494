"""Language-model scores: true probabilities, exact word counts, and better than frequencies on held-out texts."""

from __future__ import annotations

import json
import math
import random
from collections import Counter

import numpy as np
import pytest

from starmart.llm import attention, language_scores


@pytest.fixture(scope="module")
def vocabulary() -> str:
    """A byte-level vocabulary without merges, and an end, made up for the test."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    tokens = [chr(b) for b in plain] + [chr(0x100 + k) for k in range(256 - len(plain))]
    return json.dumps({"added_tokens": [{"content": "<|end|>", "id": 256}], "model": {"vocab": {t: k for k, t in enumerate(tokens)}}})


def _model():
    rng = np.random.default_rng(4)
    known = attention.Vocabulary.of(rng.integers(0, 50, 300), end=299)
    weights = attention.initial_weights(known)
    return weights + rng.normal(0, 0.3, len(weights)).astype(np.float32), known, rng


def test_next_tokens_have_a_total_probability_of_one():
    weights, known, rng = _model()
    for length in (0, 1, 15, 16, 17, 40):
        start = rng.integers(0, 299, length)
        one_more = [np.append(start, k) for k in range(299)]
        before_end = [attention.log_probabilities(weights, known, [text])[0] for text in (start,)]
        # The probability of a text without its end is that of all texts that go on from it.
        upto = attention.log_probabilities(weights, known, one_more) - [_last(weights, known, text) for text in one_more]
        whole = before_end[0] - _last(weights, known, start)
        assert math.isclose(np.exp(upto - whole).sum() + np.exp(before_end[0] - whole), 1, rel_tol=1e-3)


def _last(weights, known, text) -> float:
    """The log probability that the text ends there, worked out token by token."""
    w = attention.parts(weights)
    ranks = [min(known.rank[k], attention.INPUTS - 1) for k in [known.end, *text]]
    at = len(ranks) - 1
    window = range(max(0, at // attention.SPAN * attention.SPAN - attention.SPAN), at + 1)
    own = w["embed"][ranks[at]]
    look = np.array([own @ w["query"] @ (w["embed"][ranks[j]] @ w["key"]) / 4 + w["near"][at - j] for j in window])
    share = np.exp(look - look.max())
    state = own + (share / share.sum()) @ (w["embed"][[ranks[j] for j in window]] @ w["value"])
    logits = state @ w["out"] + w["bias"]
    return float(logits[0] - np.log(np.exp(logits).sum()))


def test_texts_score_alike_alone_and_together():
    weights, known, rng = _model()
    texts = [rng.integers(0, 299, length) for length in (0, 5, 16, 31, 32, 33, 1000)]
    alone = [attention.log_probabilities(weights, known, [text], at_once=3)[0] for text in texts]
    assert np.allclose(attention.log_probabilities(weights, known, texts), alone, rtol=1e-4)


def test_gradient_equals_differences():
    weights, known, rng = _model()
    weights = weights.astype(np.float64)
    seen, wanted, _, begins = attention.windows([rng.integers(0, 299, 40), rng.integers(0, 299, 3)], known)
    seen, wanted = known.rank[seen], np.where(wanted >= 0, np.minimum(known.rank[wanted], attention.OUTPUTS - 1), -1)
    slopes = attention.gradient(weights, seen, wanted, begins)[1]
    for k in [*np.flatnonzero(slopes)[::500], len(weights) - 1]:
        step = np.zeros_like(weights)
        step[k] = 1e-5
        difference = attention.gradient(weights + step, seen, wanted, begins)[0] - attention.gradient(weights - step, seen, wanted, begins)[0]
        assert math.isclose(slopes[k], difference / 2e-5, rel_tol=1e-3, abs_tol=1e-8)


@pytest.mark.parametrize("frequent", [1 << 20, 4])
def test_counts_are_exact_and_held_out_texts_are_likelier_than_by_frequency(spark, vocabulary, monkeypatch, frequent):
    monkeypatch.setattr(language_scores, "FREQUENT", frequent)
    rng = random.Random(3)
    words = "river Stone paper light garden window silver morning station bridge".split()
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(300)] + [None, "", " \n", "unseen words", "é x"]
    rows = [(k, text, k % 3 > 0 if k < 300 else None, "x", 1.0) for k, text in enumerate(texts)] + [(1, texts[1], False, "y", None)]
    found = language_scores.language_scores(spark.createDataFrame(rows, "doc_id long, text string, learned boolean, row string, score double"), vocabulary, 256, 257).collect()
    split = lambda text: [w for w in "".join(c.lower() if c < "\x80" else c for c in text or "").replace("\n", " ").split(" ") if w] + [None]
    counts = Counter(w for _, text, learned, *_ in rows if learned for w in split(text))
    total = sum(counts.values())
    expected = sorted(
        (k, len(split(text)), sum(counts[w] > 0 for w in split(text)), total, round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in split(text)), 6))
        for k, text, *_ in rows
    )
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    held = [r.score for r in found if r.doc_id < 300 and r.doc_id % 3 == 0]
    letters = Counter(c for _, text, learned, *_ in rows if learned for c in [*text, None])
    by_letter = [sum(math.log10(letters[c] / sum(letters.values())) for c in [*texts[k], None]) for k in range(0, 300, 3)]
    assert sum(held) > 0.8 * sum(by_letter)


def test_the_model_learns_from_every_document(spark, vocabulary, monkeypatch):
    learned, of = [], attention.Vocabulary.of
    monkeypatch.setattr(attention.Vocabulary, "of", lambda counts, end: learned.append(counts) or of(counts, end))
    docs = spark.createDataFrame([(k, "x" * k) for k in range(1, 101)], "doc_id long, text string")
    language_scores.train_model(docs, vocabulary, 256, 257)
    assert learned[0].sum() == 5050 + 100 and learned[0][256] == 100


def test_every_text_is_encoded_once(spark, vocabulary, monkeypatch, tmp_path):
    encode, noted = language_scores.encode, str(tmp_path / "texts")

    def noting(vocabulary: str, text: str) -> np.ndarray:
        with open(noted, "a") as file:
            file.write(f"{text}\n")
        return encode(vocabulary, text)

    monkeypatch.setattr(language_scores, "encode", noting)
    docs = spark.createDataFrame([(k, f"text {k}", k % 3 > 0) for k in range(30)], "doc_id long, text string, learned boolean")
    assert language_scores.language_scores(docs, vocabulary, 256, 257).count() == 30
    with open(noted) as file:
        assert sorted(file.read().splitlines()) == sorted(f"text {k}" for k in range(30))


def test_no_documents(spark, vocabulary):
    none = spark.createDataFrame([], "doc_id long, text string, learned boolean")
    assert language_scores.language_scores(none, vocabulary, 256, 257).count() == 0
