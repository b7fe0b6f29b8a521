"""Shared NumPy and Arrow helpers that operators run on the executors."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Fibonacci hashing multiplier for bit mixing: an odd number close to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TextSegments(NamedTuple):
    """Dictionary-encoded words or lines, in order: each segment's source text index and its index in `distinct`."""

    text: np.ndarray
    index: np.ndarray
    distinct: pa.Array


def flatten_segments(split_texts: pa.Array) -> TextSegments:
    """Flatten and dictionary-encode each text's list of strings, dropping empty strings."""
    strings = split_texts.flatten()
    non_empty = pc.greater(pc.binary_length(strings), 0)
    encoded = strings.filter(non_empty).dictionary_encode()
    text_indices = pc.list_parent_indices(split_texts).filter(non_empty)
    return TextSegments(
        text_indices.to_numpy(), encoded.indices.to_numpy(), encoded.dictionary
    )


def split_words(texts: pa.Array) -> TextSegments:
    """Split texts into words on ASCII whitespace."""
    return flatten_segments(pc.ascii_split_whitespace(texts))


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes, and their start offsets followed by the final end offset."""
    binary = strings.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    ends = lengths.cumsum()
    return (starts - (ends - lengths)).repeat(lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    return np.unique(values, return_counts=True)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit integers."""
    values = values * _HASH_MULTIPLIER
    return (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash for each sliding window of `width` 64-bit hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows]
    for offset in range(1, width):
        combined = mix_hash64(combined) + hashes[offset : offset + n_windows]
    return combined


def differing_suffix_bits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the bits after the longest common prefix of each pair of non-negative 64-bit integers."""
    diff_mask = left ^ right
    for shift in (1, 2, 4, 8, 16, 32):
        diff_mask |= diff_mask >> shift
    return np.bitwise_count(diff_mask).astype(np.int64)


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node from 0 to `n_nodes` - 1 with the smallest node in its connected component."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates arrays in place with an adaptive learning rate per weight."""

    def __init__(self, *weights: np.ndarray):
        self._weights = weights
        self._means = [np.zeros_like(array) for array in weights]
        self._squares = [np.zeros_like(array) for array in weights]
        self._steps = 0

    def step(self, learning_rate: float, *gradients: np.ndarray) -> None:
        """Apply one optimization step to each weight array using its gradient."""
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for weights, mean, mean_sq, gradient in zip(
            self._weights, self._means, self._squares, gradients, strict=True
        ):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.001 * (gradient * gradient - mean_sq)
            weights -= learning_rate * mean / (np.sqrt(mean_sq) + 1e-8)
