"""Token ids from a byte-pair rank file, loaded once per Python worker."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken

#: Splits text into the pieces that byte pairs are merged in; possessive, as pieces are never given back.
PIECES = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
RANK_FILE = "byte_bpe_50k.tiktoken"


def default_rank_file() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


@lru_cache(maxsize=2)
def encoding(rank_file: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file: one base64 token and its id a line."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})


def encode(text: str | None, rank_file: str) -> np.ndarray:
    """The text's token ids; strings that look like special tokens are ordinary text, null has none."""
    return np.array(encoding(rank_file).encode_ordinary(text or ""), np.int32)
