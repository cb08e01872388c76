"""Token ids of whole texts under a byte-level BPE tokenizer file.

The ids are those of the ``tokenizers`` library for the same file, special tokens within a text included. The
merging itself is done by ``tiktoken``, several times faster; it needs only the vocabulary, as the ids of such a
vocabulary follow the order of its merges. It cannot divide texts with very long white space; ``tokenizers`` does those.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE divides a text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_encodings: dict[int, tiktoken.Encoding] = {}


def _bytes_of_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """The encoding of a tokenizer file's content, kept by the worker between tasks."""
    key = hash(tokenizer_json)
    if key not in _encodings:
        definition, byte = json.loads(tokenizer_json), _bytes_of_characters()
        special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in definition["model"]["vocab"].items() if token not in special}
        _encodings[key] = tiktoken.Encoding("byte_level", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)
    return _encodings[key]


@lru_cache(maxsize=4)
def _tokenizer(tokenizer_json: str) -> Tokenizer:
    return Tokenizer.from_str(tokenizer_json)


def encoder(tokenizer_json: str) -> Callable[[str], list[int]]:
    """Gives a text's ids; a special token written out in the text gets its own id."""
    fast = encoding(tokenizer_json)

    def ids(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:  # white space too long for its pattern
            return _tokenizer(tokenizer_json).encode(text, add_special_tokens=False).ids

    return ids
