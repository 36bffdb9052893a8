"""Subword ids of texts by a public byte-level BPE vocabulary.

The rank file and the JSON file of the vocabulary give the same ids; the rank file's
library is several times faster, so texts go through it. Only texts with a very long run of
blanks or line breaks, which it refuses, are read by way of the JSON file.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
VOCABULARY = "byte_bpe_50k.tiktoken"
#: White-space characters in a row from which on a text goes through the JSON file.
LONG_BLANK = 50_000


def vocabulary_file(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    lines = Path(path).read_bytes().splitlines()
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


@lru_cache(maxsize=4)
def load_reader(path: str, markers: bool) -> Tokenizer:
    reader = Tokenizer.from_file(str(Path(path).with_suffix(".json")))
    reader.encode_special_tokens = not markers
    return reader


def _has_long_blank(text: str) -> bool:
    return len(text) >= LONG_BLANK and re.search(rf"(?<!\s)\s{{{LONG_BLANK}}}", text) is not None


def encode(text: str, path: str, markers: bool = True) -> np.ndarray:
    """Ids of the whole text as unsigned 32-bit numbers; with ``markers`` the end-of-text marker is one id, else plain text."""
    if _has_long_blank(text):
        return np.asarray(load_reader(path, markers).encode(text, add_special_tokens=False).ids, np.uint32)
    allowed = {"allowed_special": "all"} if markers else {"disallowed_special": ()}
    return np.asarray(load_encoding(path).encode_to_numpy(text, **allowed), np.uint32)
