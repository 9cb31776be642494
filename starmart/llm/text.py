"""Words of whole texts as flat NumPy arrays, for use inside Spark's Arrow batches.

A text column of an Arrow batch is one byte buffer; words and their 64-bit hashes are
found over the whole buffer at once instead of row by row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _class(separators: set[int]) -> np.ndarray:
    return np.array([byte not in separators for byte in range(256)])


#: Words of letters and digits; every byte outside ASCII belongs to a word.
ALPHANUMERIC = _class({*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)} - {*range(0x41, 0x5B)})
#: Words between ASCII white space.
SPACED = _class({0x20, *range(0x09, 0x0E)})


@dataclass
class Words:
    """All words of some texts: word ``i`` is ``data[begin[i]:end[i]]``; row ``r`` has words ``first[r]:first[r + 1]``."""

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text(self, start: int, stop: int) -> str:
        """Words ``start:stop`` joined by single spaces."""
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.begin[start:stop], self.end[start:stop])).decode()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible finalizer)."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_kept = {base: _powers(base, 1) for base in (_BASE, _INVERSE)}


def _powers_up_to(base: int, n: int) -> np.ndarray:
    if n > 1 << 23:  # a single very long text: not kept afterwards
        return _powers(base, n)
    if len(_kept[base]) < n:
        _kept[base] = _powers(base, n)
    return _kept[base]


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins (one more entry than texts); null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _unspaced(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where characters of scripts without spaces between words begin and end: Thai to Tibetan, Myanmar, Khmer, kana and Han."""
    at = np.flatnonzero(data >= 0xE0)
    lead, second = data[at], data[at + 1]
    some = (lead >= 0xE3) & (lead <= 0xE9) | (lead == 0xF0) & (second >= 0xA0) & (second < 0xB8)
    some |= (lead == 0xE0) & (second >= 0xB8) | (lead == 0xE1) & np.isin(second, (0x80, 0x81, 0x82, 0x9E, 0x9F))
    return at[some], at[some] + 3 + (lead[some] == 0xF0)


def words_of(texts: pa.Array, word_bytes: np.ndarray = ALPHANUMERIC, unspaced: bool = False) -> Words:
    """Split texts, A-Z lower-cased, into runs of ``word_bytes``. Null and empty texts have no words.

    With ``unspaced``, each character of a script without spaces between words is a word.
    """
    raw, offsets = buffer_of(texts)
    data, n = LOWER[raw], len(raw)
    inside = np.zeros(n + 1, dtype=bool)
    inside[:n] = word_bytes[raw]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:n] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]  # a word ends where its text ends
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    if unspaced:
        for edge in _unspaced(raw):
            starts[edge] = inside[edge]
            ends[edge - 1] = inside[edge - 1]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers_up_to(_BASE, n)[:n], out=sums[1:])
    hashes = mixed((sums[end] - sums[begin]) * _powers_up_to(_INVERSE, n + 1)[begin])
    return Words(data, begin, end, np.searchsorted(begin, offsets), hashes)


def runs(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words at every word, and whether such a run fits in its text there."""
    n = len(words.begin)
    hashes = np.zeros(n, dtype=np.uint64)
    for step in range(min(size, n)):
        hashes[: n - step] = hashes[: n - step] * np.uint64(0xD6E8FEB86659FD93) + words.hashes[step:]
    left = np.repeat(words.first[1:], words.counts) - np.arange(n)
    return mixed(hashes), left >= size


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle, one without words has none."""
    hashes, fits = runs(words, size)
    out = []
    for start, stop in zip(words.first[:-1], words.first[1:]):
        if stop - start >= size:
            out.append(np.unique(hashes[start:stop][fits[start:stop]]))
        elif stop > start:
            short = np.uint64(stop - start)
            with np.errstate(over="ignore"):
                for value in words.hashes[start:stop]:
                    short = short * np.uint64(0xA0761D6478BD642F) + value
            out.append(mixed(np.array([short])))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Cut batches so that their texts hold about ``most_bytes`` at once; a longer text comes alone and whole."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
