"""A small causal self-attention language model over subword ids, in NumPy.

Each token is scored once, from its window: the tokens of its own span and of the span before.
Windows overlap by one span and are computed many at a time. Keys after a token, and those before
its text, are masked. Frequent ids are predicted one by one; all others share a class, within
which their frequency decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np

#: Tokens scored per window; it sees twice as many.
SPAN = 16
#: Numbers per token, ids that the model tells apart as input, and as output.
WIDTH, INPUTS, OUTPUTS = 16, 1024, 128
#: Exponents beyond this are cut, so that none overflows.
_HIGHEST = np.float32(80)
_SHAPES = {"embed": (INPUTS, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "near": (2 * SPAN,), "out": (WIDTH, OUTPUTS), "bias": (OUTPUTS,)}
_SIZES = np.cumsum([0, *(int(np.prod(shape)) for shape in _SHAPES.values())])
#: How far each key of a window lies before each scored token; negative if after it.
_BACK = np.arange(SPAN)[:, None] + SPAN - np.arange(2 * SPAN)[None, :]


def parts(weights: np.ndarray) -> dict[str, np.ndarray]:
    """Views of the model's matrices in its one weight vector."""
    return {name: weights[a:b].reshape(shape) for (name, shape), a, b in zip(_SHAPES.items(), _SIZES, _SIZES[1:])}


@dataclass(frozen=True)
class Vocabulary:
    """Ids by falling frequency: ``rank`` of each, and its log probability ``within`` the class of rare ones."""

    end: int
    rank: np.ndarray
    within: np.ndarray
    share: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, end: int) -> Vocabulary:
        """``counts`` has one entry per id; the id ``end`` ends every text and always has a class of its own."""
        order = np.argsort(-counts, kind="stable")
        order = np.concatenate([[end], order[order != end]])
        rank = np.empty(len(counts), dtype=np.int32)
        rank[order] = np.arange(len(counts))
        rare, within = order[OUTPUTS - 1 :], np.zeros(len(counts), dtype=np.float32)
        within[rare] = np.log((counts[rare] + 1) / (counts[rare].sum() + len(rare)))
        classes = np.bincount(np.minimum(rank, OUTPUTS - 1), counts, OUTPUTS) + 1
        return cls(end, rank, within, (classes / classes.sum()).astype(np.float32))


def initial_weights(vocabulary: Vocabulary) -> np.ndarray:
    """Weights that predict every class by its frequency."""
    weights = np.random.default_rng(0).normal(0, 0.1, _SIZES[-1]).astype(np.float32)
    parts(weights)["near"][:] = -0.1 * np.arange(2 * SPAN)
    parts(weights)["bias"][:] = np.log(vocabulary.share)
    return weights


def windows(texts: list[np.ndarray], vocabulary: Vocabulary) -> tuple[np.ndarray, ...]:
    """Cut texts into windows: ids before each token, ids to score (-1 where a text has ended), text, and whether it begins there."""
    spans = np.array([len(ids) // SPAN + 1 for ids in texts], dtype=np.int64)
    first = np.cumsum(spans) - spans
    flat = np.full((spans.sum() + 1) * SPAN, -1, dtype=np.int64)
    seen = np.full((spans.sum() + 1) * SPAN, vocabulary.end, dtype=np.int64)
    for ids, start in zip(texts, first * SPAN):
        flat[start : start + len(ids)] = ids
        flat[start + len(ids)] = vocabulary.end
        seen[start + SPAN + 1 : start + SPAN + 1 + len(ids)] = ids[: len(seen) - start - SPAN - 1]
        seen[start + SPAN] = vocabulary.end
    begins = np.zeros(spans.sum(), dtype=bool)
    begins[first] = True
    seen = seen.reshape(-1, SPAN)
    return np.hstack([seen[:-1], seen[1:]]), flat[: spans.sum() * SPAN].reshape(-1, SPAN), np.repeat(np.arange(len(texts)), spans), begins


def _cut(values: np.ndarray) -> np.ndarray:
    """Cut exponents in place. Most arrays have none to cut, and finding that out is faster."""
    return np.minimum(values, _HIGHEST, out=values) if values.max(initial=0) > _HIGHEST else values


def log_probabilities(weights: np.ndarray, vocabulary: Vocabulary, texts: list[np.ndarray], at_once: int = 128) -> np.ndarray:
    """The natural log probability of each text, its end included."""
    w = parts(weights)
    queries, keys, values = w["embed"] @ w["query"] / np.sqrt(np.float32(WIDTH)), w["embed"] @ w["key"], w["embed"] @ w["value"]
    nearness = np.where(_BACK >= 0, np.exp(w["near"][np.maximum(_BACK, 0)]), np.float32(0))
    out, ones = np.vstack([w["out"], w["bias"]]), np.ones(OUTPUTS, dtype=np.float32)
    seen, wanted, text, begins = windows(texts, vocabulary)
    seen, classes = np.minimum(vocabulary.rank[seen], INPUTS - 1), np.minimum(vocabulary.rank[wanted], OUTPUTS - 1)
    state = np.ones((at_once * SPAN, WIDTH + 1), dtype=np.float32)
    logits, every = np.empty((at_once * SPAN, OUTPUTS), dtype=np.float32), np.arange(at_once * SPAN)
    found = np.empty(wanted.shape, dtype=np.float32)
    for k in range(0, len(wanted), at_once):
        here = seen[k : k + at_once]
        own, n = here[:, SPAN:], len(here) * SPAN
        look = queries.take(own, axis=0) @ keys.take(here, axis=0).transpose(0, 2, 1)
        np.exp(_cut(look), out=look)
        look *= nearness
        look[begins[k : k + at_once], :, :SPAN] = 0
        mixed = look @ values.take(here, axis=0) / look.sum(axis=2, keepdims=True)
        state[:n, :WIDTH] = (mixed + w["embed"].take(own, axis=0)).reshape(n, WIDTH)
        np.matmul(state[:n], out, out=logits[:n])
        _cut(logits[:n])
        chosen = logits[every[:n], classes[k : k + at_once].ravel()]
        np.exp(logits[:n], out=logits[:n])
        found[k : k + at_once] = (chosen - np.log(logits[:n] @ ones)).reshape(-1, SPAN)
    found = np.where(wanted >= 0, found + vocabulary.within[wanted], 0).sum(axis=1, dtype=np.float64)
    return np.bincount(text, found, len(texts))


def _space(held: dict[str, np.ndarray], name: str, like: np.ndarray, *shape: int) -> np.ndarray:
    """An array to write into, kept from step to step: a fresh one costs more time than what is computed in it."""
    size = int(np.prod(shape))
    if name not in held or len(held[name]) < size:
        held[name] = np.empty(size, like.dtype)
    return held[name][:size].reshape(shape)


def gradient(weights: np.ndarray, seen: np.ndarray, wanted: np.ndarray, begins: np.ndarray, held: dict[str, np.ndarray] | None = None) -> tuple[float, np.ndarray]:
    """Mean loss over the wanted classes (-1: none) of some windows, and its gradient by the weights.

    ``held`` keeps the arrays of one call for the next with weights of the same type.
    """
    w, slopes = parts(weights), np.zeros_like(weights)
    out, root, count, n = parts(slopes), np.sqrt(np.float32(WIDTH)), len(wanted), wanted.size
    new, flat = partial(_space, {} if held is None else held), lambda values: values.reshape(-1, values.shape[-1])
    both, ids = np.hstack([w["key"], w["value"]]), seen.ravel()
    all_in = w["embed"].take(ids, axis=0, out=new("all_in", weights, 2 * n, WIDTH), mode="clip")
    own = new("own", weights, n, WIDTH)
    own.reshape(count, SPAN, WIDTH)[:] = all_in.reshape(count, 2 * SPAN, WIDTH)[:, SPAN:]
    queries = (own @ (w["query"] / root)).reshape(count, SPAN, WIDTH)
    keys_values = np.matmul(all_in, both, out=new("keys_values", weights, 2 * n, 2 * WIDTH)).reshape(count, 2 * SPAN, 2 * WIDTH)
    keys, values = keys_values[:, :, :WIDTH], keys_values[:, :, WIDTH:]
    look = np.matmul(queries, keys.transpose(0, 2, 1), out=new("look", weights, count, SPAN, 2 * SPAN))
    np.exp(_cut(look), out=look)
    look *= np.where(_BACK >= 0, np.exp(w["near"][np.maximum(_BACK, 0)]), np.float32(0))
    look[begins, :, :SPAN] = 0
    look /= (look @ np.ones(2 * SPAN, dtype=look.dtype))[:, :, None]
    mixed = flat(look @ values)
    state = new("state", weights, n, WIDTH + 1)
    state[:, WIDTH] = 1
    np.add(own, mixed, out=state[:, :WIDTH])
    share = np.matmul(state, np.vstack([w["out"], w["bias"]]), out=new("share", weights, n, OUTPUTS))
    np.exp(_cut(share), out=share)
    total = share @ np.ones(OUTPUTS, dtype=share.dtype)
    some, every = wanted.ravel() >= 0, np.arange(n)
    picked = share[every, wanted.ravel()]
    loss = -np.log(picked[some] / total[some] + 1e-30).mean()

    # Shares aren't divided by their total; the fewer numbers that they are multiplied with are.
    share[every, wanted.ravel()] = picked - total
    scale = (some / (total * np.count_nonzero(some))).astype(share.dtype)[:, None]
    state *= scale
    by_out = state.T @ share
    out["out"][:], out["bias"][:] = by_out[:WIDTH], by_out[WIDTH]
    by_own = share @ w["out"].T
    by_own *= scale
    by_state = by_own.reshape(count, SPAN, WIDTH)
    by_look = np.matmul(by_state, values.transpose(0, 2, 1), out=new("by_look", weights, count, SPAN, 2 * SPAN))
    by_look -= np.einsum("ij,ij->i", by_own, mixed).reshape(count, SPAN, 1)
    by_look *= look
    by_query = flat(by_look @ keys) / root
    by_keys_values = new("by_keys_values", weights, count, 2 * SPAN, 2 * WIDTH)
    by_keys_values[:, :, :WIDTH] = by_look.transpose(0, 2, 1) @ queries
    by_keys_values[:, :, WIDTH:] = look.transpose(0, 2, 1) @ by_state
    out["near"][:] = np.bincount(_BACK[_BACK >= 0], by_look.sum(axis=0)[_BACK >= 0], 2 * SPAN)
    by_both = all_in.T @ flat(by_keys_values)
    out["query"][:], out["key"][:], out["value"][:] = own.T @ by_query, by_both[:, :WIDTH], by_both[:, WIDTH:]
    by_input = np.matmul(both, flat(by_keys_values).T, out=new("by_input", weights, WIDTH, 2 * n))
    by_input.reshape(WIDTH, count, 2 * SPAN)[:, :, SPAN:] += (by_own + by_query @ w["query"].T).T.reshape(WIDTH, count, SPAN)
    for column, values in enumerate(by_input):
        out["embed"][:, column] = np.bincount(ids, values, INPUTS)
    return float(loss), slopes


def trained(weights: np.ndarray, vocabulary: Vocabulary, texts: Iterator[list[np.ndarray]], rate: float = 0.01, at_once: int = 128) -> tuple[np.ndarray, int]:
    """Weights after one pass over the texts by Adam, and how many windows it took."""
    weights, steps, count = weights.copy(), 0, 0
    mean, square, held = np.zeros_like(weights), np.zeros_like(weights), {}
    for some in texts:
        seen, wanted, _, begins = windows(some, vocabulary)
        seen = np.minimum(vocabulary.rank[seen], INPUTS - 1)
        wanted = np.where(wanted >= 0, np.minimum(vocabulary.rank[wanted], OUTPUTS - 1), -1)
        order = np.random.default_rng(count).permutation(len(wanted))
        for k in range(0, len(order), at_once):
            batch = order[k : k + at_once]
            slopes = gradient(weights, seen[batch], wanted[batch], begins[batch], held)[1]
            steps, count = steps + 1, count + len(batch)
            mean += 0.1 * (slopes - mean)
            square += 0.01 * (slopes * slopes - square)
            weights -= rate * (mean / (1 - 0.9**steps)) / (np.sqrt(square / (1 - 0.99**steps)) + 1e-8)
    return weights, count
