"""Token ids of whole texts from the vocabulary file of a byte-level BPE tokenizer."""

from __future__ import annotations

import json
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import tiktoken
import tokenizers

#: How such tokenizers cut a text into pieces before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The faster encoder can't split runs of white space of about a million characters.
LONG_SPACE = re.compile(r"\s{500000}")


def read_vocabulary(path: str) -> str:
    """The text of a tokenizer's JSON file, to send to tasks that may not see the file."""
    return Path(path).read_text(encoding="utf-8")


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> tiktoken.Encoding:
    """An encoder with the ids of a byte-level BPE vocabulary whose ids follow its merge order.

    Such files write each byte as a visible character: printable Latin-1 bytes as themselves,
    the others, in order, as the characters from U+0100 on. Added tokens have no merges: their
    strings in a text become their ids at once.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}
    model = json.loads(vocabulary)
    special = {token["content"]: token["id"] for token in model.get("added_tokens", [])}
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _patient_encoder(vocabulary: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_str(vocabulary)


def encode(vocabulary: str, text: str | None) -> np.ndarray:
    """The token ids of a text; null has none."""
    text = text or ""
    if len(text) >= 500_000 and LONG_SPACE.search(text):
        return np.array(_patient_encoder(vocabulary).encode(text, add_special_tokens=False).ids, dtype=np.uint32)
    return encoder(vocabulary).encode_to_numpy(text, allowed_special="all")
