"""Batch text metrics for the quality rules: basic counts, repetition, script and tokeniser fertility."""

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from sentencepiece import SentencePieceProcessor

from lapsewatch.llm.arrays import (
    TextSegments,
    unique_counts,
    to_list_array,
    flatten_segments,
    mix_hash64,
    window_hashes,
    split_words,
)
from lapsewatch.llm.columns import SYMBOLS
from lapsewatch.llm.transducers import MergeTransducer, build_token_table
from lapsewatch.llm.vocabularies import parse_ranks

REPEAT_WINDOW = 8

# Unicode script names. Texts without letters map to "Common", and texts in unlisted scripts to "Other".
SCRIPTS = (
    "Common",
    "Other",
    "Latin",
    "Cyrillic",
    "Greek",
    "Arabic",
    "Hebrew",
    "Devanagari",
    "Bengali",
    "Tamil",
)
SCRIPTS += ("Thai", "Han", "Hangul", "Katakana", "Hiragana")

COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, script string"
FERTILITY_SCHEMA = "struct<n_tokens: long, chars_per_token: double, fallback_share: double, entropy: double>"


class PieceVocabulary:
    """A SentencePiece model with byte fallback for out-of-vocabulary characters."""

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        ids = list(range(len(self._model)))
        self.is_fallback = np.logical_or(
            self._model.is_byte(ids), self._model.is_unknown(ids)
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, encoded with a leading space."""
        ids = self._model.encode(words.to_pylist(), num_threads=1)
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), np.int32),
            np.fromiter(map(len, ids), np.int64),
        )


class ByteVocabulary:
    """A byte-level BPE vocabulary loaded from a rank file. Tokens containing a partial character count as fallback."""

    def __init__(self, content: bytes):
        ranks = parse_ranks(content)
        self._transducer = MergeTransducer(ranks)
        self.is_fallback = np.array(
            [
                token.decode(errors="ignore").encode() != token
                for token in build_token_table(ranks)
            ]
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, encoded with a leading space."""
        return self._transducer.encode(pc.binary_replace_slice(words, 0, 0, " "))


@lru_cache(4)
def vocabulary(content: bytes, is_rank_file: bool) -> PieceVocabulary | ByteVocabulary:
    """Load a tokenizer from the contents of a vocabulary file, cached per process."""
    return ByteVocabulary(content) if is_rank_file else PieceVocabulary(content)


def measure(
    texts: pa.Array, vocabularies: list[PieceVocabulary | ByteVocabulary]
) -> dict:
    """Compute the COUNTS_SCHEMA columns and a `fertility` array with one FERTILITY_SCHEMA struct per vocabulary."""
    words, n_texts = split_words(texts), len(texts)
    lengths = pc.utf8_length(words.distinct).to_numpy()
    starts = np.cumsum(lengths) - lengths
    code_points = np.frombuffer(
        "".join(words.distinct.to_pylist()).encode("utf-32-le"), "<u4"
    )
    symbol_counts = np.add.reduceat(
        np.isin(code_points, list(map(ord, SYMBOLS))), starts, dtype=np.int64
    )
    script_ids = np.maximum.reduceat(_script_index_table()[code_points], starts)

    def sum_by_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(words.text, word_values, n_texts).astype(np.int64)

    word_chars = sum_by_text(lengths[words.index])
    script_weights = np.where(script_ids > 0, lengths, 0)[words.index]
    chars_by_script = np.bincount(
        words.text * len(SCRIPTS) + script_ids[words.index],
        script_weights,
        n_texts * len(SCRIPTS),
    )
    fertility = [
        _compute_fertility(words, word_chars, tokenizer) for tokenizer in vocabularies
    ]
    return {
        "n_words": np.bincount(words.text, minlength=n_texts),
        "word_chars": word_chars,
        "n_symbols": sum_by_text(symbol_counts[words.index]),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": sum_by_text(_in_repeated_window(words)),
        "script": pa.array(SCRIPTS).take(
            chars_by_script.reshape(n_texts, len(SCRIPTS)).argmax(axis=1)
        ),
        "fertility": list(map(list, zip(*fertility, strict=True))),
    }


def _compute_fertility(
    words: TextSegments,
    word_chars: np.ndarray,
    tokenizer: PieceVocabulary | ByteVocabulary,
) -> list[tuple]:
    """Compute fertility metrics from per-text token histograms, tokenising each distinct word only once."""
    n_texts = len(word_chars)
    id_bits = len(tokenizer.is_fallback).bit_length()
    word_tokens = tokenizer.encode(words.distinct).take(words.index)
    text_keys = np.repeat(
        words.text << id_bits, pc.list_value_length(word_tokens).to_numpy()
    )
    packed_keys, counts = unique_counts(text_keys | word_tokens.flatten().to_numpy())
    text_ids = packed_keys >> id_bits
    token_ids = packed_keys & ((1 << id_bits) - 1)
    n_tokens = np.bincount(text_ids, counts, n_texts).astype(np.int64)
    divisor = np.maximum(n_tokens, 1)
    fallback_share = (
        np.bincount(text_ids, counts * tokenizer.is_fallback[token_ids], n_texts)
        / divisor
    )
    entropy = (
        np.log2(divisor)
        - np.bincount(text_ids, counts * np.log2(counts), n_texts) / divisor
    )
    columns = n_tokens, word_chars / divisor, fallback_share, np.maximum(entropy, 0.0)
    return list(zip(*(column.tolist() for column in columns), strict=True))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = flatten_segments(pc.split_pattern(texts, "\n"))
    has_word = ~pc.ascii_is_space(lines.distinct).to_numpy(zero_copy_only=False)
    packed_keys, counts = unique_counts(
        ((lines.text << 32) | lines.index)[has_word[lines.index]]
    )
    return np.bincount(packed_keys >> 32, counts - 1, len(texts)).astype(np.int64)


def _in_repeated_window(words: TextSegments) -> np.ndarray:
    """Flag the words that belong to an n-gram occurring more than once in the same text.

    Word hashes include the text index, so an n-gram that crosses a text boundary matches no other.
    """
    ngram_hashes = window_hashes(
        mix_hash64(((words.text << 32) | words.index).astype(np.uint64) + 1),
        REPEAT_WINDOW,
    )
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeat_starts = np.concatenate(
        [order[duplicate_indices], order[duplicate_indices + 1]]
    )
    is_repeated = np.zeros(len(words.text), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return is_repeated


@lru_cache(1)
def _script_index_table() -> np.ndarray:
    """Build a lookup table from each code point to its index in SCRIPTS."""
    all_chars = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    script_ids = np.zeros(len(all_chars), np.uint8)
    for script_id, name in enumerate(("L", *SCRIPTS[2:]), start=1):
        for run in regex.finditer(rf"\p{{{name}}}+", all_chars):
            script_ids[run.start() : run.end()] = script_id
    return script_ids
