"""Byte-level tokens of a public vocabulary."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

#: How these vocabularies split a text before merging bytes within each part.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary(path: str | None = None) -> bytes:
    """The content of a vocabulary's rank file, to be sent to the executors.

    ``path`` names the file; by default it is looked up in the folder that the environment
    variable ``TOKENIZER_DIR`` names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


def token_bytes(vocab: bytes) -> dict[bytes, int]:
    """Each token's bytes and its id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocab.splitlines())}


def encoder(vocab: bytes) -> Callable[[str], list[int]]:
    """A function that encodes whole texts; what looks like a special token is plain text.

    The split pattern recurses along white space, so very long runs are encoded in parts.
    """
    import tiktoken

    encode = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=token_bytes(vocab), special_tokens={}).encode_ordinary
    long_space = re.compile(r"(\s{1000})")

    def whole(text: str) -> list[int]:
        parts = long_space.split(text)
        return encode(text) if len(parts) == 1 else [t for part in parts for t in encode(part)]

    return whole
