"""Load a byte-level BPE tokenizer file as a fast function from text to token ids."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cache

import numpy as np
import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter by which a byte-level vocabulary writes each byte: itself if printable, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@cache
def load_encoder(path: str) -> Callable[[str], np.ndarray]:
    """The encoder of a tokenizer file (JSON, byte-level BPE without added tokens).

    Its merges come in the order of its ids, so the ids serve as merge ranks. Strings of special tokens are ordinary text.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    letters, special = _byte_letters(), {t["content"] for t in model["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): k for token, k in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
