"""Readers for the vocabulary files of public tokenizers."""

import base64
import os
from pathlib import Path

BYTE_RANKS = "byte_bpe_50k.tiktoken"
MULTILINGUAL_BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
SENTENCE_PIECES = "piece_bpe_32k.model"

# Pre-tokenization regex that splits text into pieces for the rank files. No token spans two pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file as bytes. Relative paths are resolved against TOKENIZER_DIR, if it is set.

    Jobs read the file on the driver and send it to their tasks, so executors need no local copy.
    """
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file into a mapping from token to id. Lower ids are merged first."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    return ranks
