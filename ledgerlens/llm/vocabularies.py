"""Public tokenizer vocabularies, read from rank files."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load(rank_file: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The encoding of a rank file, and the bytes of each of its tokens."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding(os.path.basename(rank_file), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return encoding, sorted(ranks, key=ranks.__getitem__)
