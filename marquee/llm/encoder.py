"""Byte-level BPE token ids from a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
import re
import zlib
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = 50_000
_long_space = re.compile(rf"\s{{{LONG_SPACE}}}")


def read_vocabulary(folder: str | None = None) -> bytes:
    """The vocabulary file's content, packed small enough to travel with a task."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        return zlib.compress(f.read())


@lru_cache(maxsize=2)
def encoder(vocabulary: bytes) -> tiktoken.Encoding:
    """An encoder giving the ids that ``tokenizers`` gives for the same file, several times faster.

    Such files spell bytes as printable characters: those that are printable in
    Latin-1 stand for themselves, the others for the characters from U+0100 on.  Ids follow the order of
    the merges, which makes them usable as merge ranks.
    """
    spec = json.loads(zlib.decompress(vocabulary))
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    spelled = {chr(b): b for b in plain}
    spelled |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
    ranks = {bytes(spelled[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _tokenizer(vocabulary: bytes) -> Tokenizer:
    return Tokenizer.from_str(zlib.decompress(vocabulary).decode())


def token_ids(text: str, vocabulary: bytes) -> np.ndarray:
    """The ids of a whole text; where it spells a special token, that token's id.

    Very long white space is beyond the fast encoder's patterns, so texts with it go to ``tokenizers`` itself.
    """
    if len(text) >= LONG_SPACE and _long_space.search(text):
        return np.array(_tokenizer(vocabulary).encode(text, add_special_tokens=False).ids)
    return encoder(vocabulary).encode_to_numpy(text, allowed_special="all")
