"""Byte-level BPE encoding of whole texts inside tasks."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken

#: Rank file of the 50,257-entry byte-level vocabulary, in the tokenizer folder.
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Ids of the vocabulary, its end-of-text id included; templates reserve ids from here on.
VOCABULARY = 50_257

#: Text that stands for the vocabulary's end-of-text id.
END_OF_TEXT = "<|endoftext|>"

#: How the vocabulary splits text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_folder() -> str:
    """The folder that the environment variable TOKENIZER_DIR names."""
    return os.environ["TOKENIZER_DIR"]


@lru_cache(maxsize=1)
def encoder(folder: str) -> tiktoken.Encoding:
    """The encoder, loaded once in each Python worker.

    ``encode(text, allowed_special="all")`` gives :data:`END_OF_TEXT` its own id, as the vocabulary's file
    does; ``encode_ordinary`` takes it for ordinary text.
    """
    with open(os.path.join(folder, RANKS_FILE), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: VOCABULARY - 1})
