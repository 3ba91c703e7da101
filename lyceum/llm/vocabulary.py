"""Byte-level BPE vocabularies in the JSON format of the tokenizers library."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import cache

# How byte-level vocabularies split a text before merging, and the name of the split in their files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte: itself, or the next free one from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass(frozen=True)
class Vocabulary:
    tokens: dict[bytes, int]
    merges: dict[tuple[int, int], int]  # joined pair -> token; a smaller token is joined earlier
    special: dict[str, int]


@cache
def load_vocabulary(path: str) -> Vocabulary:
    """Reads a vocabulary whose tokens are numbered in the order of their merges."""
    with open(path, encoding="utf-8") as f:
        data = json.load(f)
    letters, model = byte_letters(), data["model"]
    if model["type"] != "BPE" or data["pre_tokenizer"]["type"] != "ByteLevel" or data["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError(f"{path} is not a byte-level BPE vocabulary without a prefix space")
    special = {t["content"]: t["id"] for t in data["added_tokens"]}
    ids = {k: v for k, v in model["vocab"].items() if k not in special}
    pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    merges = {(ids[a], ids[b]): ids[a + b] for a, b in pairs}
    order = list(merges.values())
    if order != sorted(order):
        raise ValueError(f"{path} does not number its tokens in the order of their merges")
    return Vocabulary({bytes(letters[c] for c in k): v for k, v in ids.items()}, merges, special)
