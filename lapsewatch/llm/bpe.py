"""Byte-level BPE tokenisation, using a finite-state transducer to encode and a UTF-8 state machine to decode.

No shuffle is required. Each Python worker caches its partially built transducer for later tasks.
"""

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.columns import text_or_empty
from lapsewatch.llm.transducers import StreamDecoder, TextEncoder, build_token_table
from lapsewatch.llm.vocabularies import (
    BYTE_RANKS,
    SPLIT_PATTERN,
    parse_ranks,
    read_vocabulary,
)
from lapsewatch.llm.workers import with_computed_columns

# Maximum number of token ids passed to the decoder at once.
DECODE_BATCH_SIZE = 4096


def encode(
    docs: DataFrame, ranks_file: str = BYTE_RANKS, *, split_pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode the full `text` into a `token_ids` column. Null or empty text produces an empty array.

    Each match of `split_pattern` is encoded separately, with no special tokens. Every token in the
    rank file must be reachable by merges, as in any trained vocabulary. Rows are encoded independently,
    so duplicate rows and nulls in other columns are preserved. An existing `token_ids` column is overwritten.
    """
    vocabulary = _broadcast_vocabulary(docs, ranks_file)

    def encode_batch(texts: pa.Array) -> dict:
        return {
            "token_ids": text_encoder(vocabulary.value, split_pattern).encode(texts)
        }

    return with_computed_columns(
        docs, text_or_empty("text"), encode_batch, "token_ids array<int>"
    )


def decode(docs: DataFrame, ranks_file: str = BYTE_RANKS) -> DataFrame:
    """Decode `token_ids` into a `decoded` text column.

    A null array decodes to an empty string. Null ids, unknown ids and invalid UTF-8 bytes decode to U+FFFD.
    """
    vocabulary = _broadcast_vocabulary(docs, ranks_file)
    ids = F.coalesce(F.col("token_ids").cast("array<bigint>"), F.array())
    return with_computed_columns(
        docs,
        ids,
        lambda batch: {"decoded": _decode_token_lists(batch, vocabulary.value)},
        "decoded string",
    )


def round_trip(
    docs: DataFrame, ranks_file: str = BYTE_RANKS, *, split_pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode and decode in one pass, so callers can verify that tokenisation is lossless.

    Adds `packed_ids` (token ids as little-endian unsigned 32-bit integers) and `decoded` (the decoded text).
    """
    vocabulary = _broadcast_vocabulary(docs, ranks_file)

    def round_trip_batch(texts: pa.Array) -> dict:
        token_lists = text_encoder(vocabulary.value, split_pattern).encode(texts)
        packed_ids = [
            ids.astype("<u4").tobytes() for ids in _to_numpy_arrays(token_lists)
        ]
        return {
            "packed_ids": packed_ids,
            "decoded": _decode_token_lists(token_lists, vocabulary.value),
        }

    return with_computed_columns(
        docs,
        text_or_empty("text"),
        round_trip_batch,
        "packed_ids binary, decoded string",
    )


@lru_cache(2)
def text_encoder(
    rank_file_content: bytes, split_pattern: str = SPLIT_PATTERN
) -> TextEncoder:
    """Return the encoder for a vocabulary, cached per process."""
    return TextEncoder(parse_ranks(rank_file_content), split_pattern)


@lru_cache(2)
def _tokens(rank_file_content: bytes) -> np.ndarray:
    return build_token_table(parse_ranks(rank_file_content))


def _broadcast_vocabulary(docs: DataFrame, ranks_file: str) -> Broadcast:
    return docs.sparkSession.sparkContext.broadcast(read_vocabulary(ranks_file))


def _decode_token_lists(
    token_lists: pa.ListArray, rank_file_content: bytes
) -> list[str]:
    decoder = StreamDecoder(_tokens(rank_file_content))
    texts = []
    for ids in _to_numpy_arrays(token_lists):
        chunks = [
            decoder.feed(ids[i : i + DECODE_BATCH_SIZE])
            for i in range(0, len(ids), DECODE_BATCH_SIZE)
        ]
        texts.append("".join(chunks) + decoder.finish())
    return texts


def _to_numpy_arrays(token_lists: pa.ListArray) -> list[np.ndarray]:
    values = token_lists.flatten().fill_null(-1).to_numpy()
    offsets = token_lists.offsets.to_numpy()
    return [
        values[start:end] for start, end in pairwise((offsets - offsets[0]).tolist())
    ]
