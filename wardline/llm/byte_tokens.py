"""A byte-level BPE vocabulary file read into a fast encoder."""

from __future__ import annotations

import json
from functools import lru_cache

import tiktoken

#: How byte-level vocabularies split texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file, mapped back to the byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def load(path: str) -> tiktoken.Encoding:
    """The encoder of the tokenizers file at ``path``, giving the same ids as that library.

    The ids of such a vocabulary are its merge order, which is all the encoder
    needs. Strings of added tokens, such as one that ends a text, stand for their
    own id wherever ``allowed_special`` lets them.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    added = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in added}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
