"""Finite-state transducers for byte-level BPE: encoding bytes to tokens, and decoding tokens to characters.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded in
isolation, yields the same two tokens. A transducer can therefore hypothesize token boundaries and keep only the
hypotheses in which every adjacent pair is valid. Tracking all hypotheses at once makes it
deterministic, and a token is emitted as soon as they all agree on it. The required lookahead is
bounded by the vocabulary, not by the text (Berglund and van der Merwe, "Formalizing BPE Tokenization").
"""

import marshal
import struct
from collections.abc import Mapping, Sequence
from functools import lru_cache
from itertools import repeat
from operator import add

import numpy as np
import pyarrow as pa
import regex

from lapsewatch.llm.arrays import (
    to_byte_buffer,
    to_list_array,
    concat_ranges,
    mix_hash64,
)
from lapsewatch.llm.splitting import split_texts

# A hypothesis holds the packed ids not yet emitted, and the bytes of the partial token that follows them.
# A state lists all active hypotheses; the last is the one that ends on a token boundary.
Hypothesis = tuple[bytes, bytes]
State = tuple[Hypothesis, ...]

START_STATE: State = ((b"", b""),)
END_OF_PIECE = 256
ID_BYTES = 4

_BYTES = [bytes([byte]) for byte in range(256)]
_ALPHABET_SIZE = END_OF_PIECE + 1
_NO_MERGE = 1 << 32
_EMPTY_SLOT = -1

# Below this many pieces, sequential processing is faster than one vectorized operation per byte.
_SMALL_BATCH_PIECES = 16


class MergeTransducer:
    """Encodes pieces of text to token ids.

    The full deterministic transducer is far too large to build, so arcs are computed lazily and
    cached. At `max_arcs` the cache is cleared and refills, which costs time but does not affect results.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = 800_000):
        self._ranks = ranks
        self._packed_ids = {
            token: struct.pack("<I", rank) for token, rank in ranks.items()
        }
        self._tokens = {b"": b""} | {
            packed: token for token, packed in self._packed_ids.items()
        }
        self._unfinished = {
            token[:end] for token in ranks for end in range(1, len(token))
        }
        self._may_follow = lru_cache(1 << 17)(self._stay_apart)
        self._max_arcs = max_arcs
        self._forget()

    def step(self, state: State, symbol: int) -> tuple[State, bytes]:
        """Consume a byte or END_OF_PIECE, and return the next state and the packed ids that can now be emitted."""
        if symbol == END_OF_PIECE:
            return START_STATE, state[-1][0]
        hypotheses, completed = [], None
        for pending, partial in state:
            extended = partial + _BYTES[symbol]
            if extended in self._unfinished:
                hypotheses.append((pending, extended))
            if (
                completed is None
                and (token := self._packed_ids.get(extended))
                and self._may_follow(pending[-ID_BYTES:] + token)
            ):
                completed = pending + token
        hypotheses.append((completed, b""))
        common_prefix = completed
        for pending, _ in hypotheses:
            while not pending.startswith(common_prefix):
                common_prefix = common_prefix[:-ID_BYTES]
        return (
            tuple(
                [
                    (pending[len(common_prefix) :], partial)
                    for pending, partial in hypotheses
                ]
            ),
            common_prefix,
        )

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece. Pieces are processed in vectorized batches, one byte per step."""
        data, offsets = to_byte_buffer(pieces)
        symbols = np.insert(data.astype(np.int16), offsets[1:], END_OF_PIECE)
        starts = offsets[:-1] + np.arange(len(pieces))
        # A piece has no more tokens than bytes, so its ids fit at the same offsets as its symbols.
        ids = np.full(len(symbols), -1, np.int32)
        batch_size = self._max_arcs // 8
        for batch_start in range(0, len(starts), batch_size):
            self._run_together(
                symbols, starts[batch_start : batch_start + batch_size], ids
            )
        counts = np.add.reduceat(ids >= 0, starts, dtype=np.int64)
        return to_list_array(ids[concat_ranges(starts, counts)], counts)

    def _run_together(
        self, symbols: np.ndarray, starts: np.ndarray, ids: np.ndarray
    ) -> None:
        read_pos = starts
        write_pos = starts
        state_ids = np.zeros(len(starts), np.int32)
        while len(read_pos) > _SMALL_BATCH_PIECES:
            current_symbols = symbols[read_pos]
            _, state_ids, offsets, counts = self._arcs_for(
                self._with_room(state_ids), current_symbols
            ).T
            ids[concat_ranges(write_pos, counts)] = np.frombuffer(self._outputs, "<i4")[
                concat_ranges(offsets, counts)
            ]
            active = current_symbols != END_OF_PIECE
            read_pos = read_pos[active] + 1
            write_pos = (write_pos + counts)[active]
            state_ids = state_ids[active]
        for state_id, read_start, write_start in zip(
            state_ids.tolist(), read_pos.tolist(), write_pos.tolist(), strict=True
        ):
            tail_ids = np.frombuffer(
                self._run_alone(
                    self._state(state_id), memoryview(symbols[read_start:])
                ),
                "<i4",
            )
            ids[write_start : write_start + len(tail_ids)] = tail_ids

    def _run_alone(self, state: State, symbols: Sequence[int]) -> bytearray:
        cached_step = lru_cache(1 << 14)(self.step)
        output = bytearray()
        for symbol in symbols:
            state, emitted = cached_step(state, symbol)
            output += emitted
            if symbol == END_OF_PIECE:
                break
        return output

    def _arcs_for(self, state_ids: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Look up arcs in the hash table by linear probing, computing and inserting any that are missing."""
        keys = state_ids * np.int64(_ALPHABET_SIZE) + symbols
        slots = (mix_hash64(keys.view(np.uint64)) % len(self._arcs)).view(np.int64)
        unresolved = np.arange(len(keys))
        while len(unresolved):
            misses = unresolved[self._arcs[slots[unresolved], 0] == _EMPTY_SLOT]
            new_slots, first_idx = np.unique(slots[misses], return_index=True)
            if len(new_slots):
                self._arcs[new_slots] = list(
                    map(self._new_arc, keys[misses[first_idx]].tolist())
                )
            unresolved = unresolved[
                self._arcs[slots[unresolved], 0] != keys[unresolved]
            ]
            slots[unresolved] = (slots[unresolved] + 1) % len(self._arcs)
        return self._arcs.take(slots, axis=0)

    def _new_arc(self, key: int) -> tuple[int, int, int, int]:
        next_state, emitted = self.step(
            self._state(key // _ALPHABET_SIZE), key % _ALPHABET_SIZE
        )
        output_offset = len(self._outputs) // ID_BYTES
        self._outputs += emitted
        self._arc_count += 1
        return key, self._number(next_state), output_offset, len(emitted) // ID_BYTES

    def _number(self, state: State) -> int:
        # A serialized state uses a fifth of the memory. Marshal version 2 gives equal states identical bytes.
        serialized = marshal.dumps(state, 2)
        state_id = self._numbers.setdefault(serialized, len(self._states))
        if state_id == len(self._states):
            self._states.append(serialized)
        return state_id

    def _state(self, state_id: int) -> State:
        return marshal.loads(self._states[state_id])

    def _with_room(self, state_ids: np.ndarray) -> np.ndarray:
        """Ensure capacity for one more arc per state. Return the state ids, reassigned if the cache was cleared."""
        if self._arc_count + len(state_ids) <= self._max_arcs:
            return state_ids
        active_states = list(map(self._state, state_ids))
        self._forget()
        return np.array(list(map(self._number, active_states)), np.int32)

    def _forget(self) -> None:
        # Arc layout: (combined state and symbol key, target state id, output offset, output length).
        self._arcs = np.full((2 * self._max_arcs + 1, 4), _EMPTY_SLOT, np.int32)
        self._arc_count = 0
        self._outputs = bytearray()
        self._states: list[bytes] = []
        self._numbers: dict[bytes, int] = {}
        self._number(START_STATE)

    def _stay_apart(self, pair: bytes) -> bool:
        left = self._tokens[pair[:-ID_BYTES]]
        right = self._tokens[pair[-ID_BYTES:]]
        return apply_bpe_merges(left + right, self._ranks) == (
            [left, right] if left else [right]
        )


def apply_bpe_merges(data: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Apply reference BPE: merge the lowest-ranked adjacent pair, leftmost first, until no merge applies."""
    parts = [_BYTES[byte] for byte in data]
    while len(parts) > 1:
        pair_ranks = list(map(ranks.get, map(add, parts, parts[1:]), repeat(_NO_MERGE)))
        if (min_rank := min(pair_ranks)) == _NO_MERGE:
            break
        merge_idx = pair_ranks.index(min_rank)
        parts[merge_idx] += parts.pop(merge_idx + 1)
    return parts


class TextEncoder:
    """Pre-tokenizes texts into pieces and runs the transducer once per distinct piece."""

    def __init__(self, ranks: Mapping[bytes, int], split_pattern: str):
        self._pattern = regex.compile(split_pattern)
        self._transducer = MergeTransducer(ranks)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        pieces_per_text = split_texts(texts, self._pattern)
        pieces = (
            pa.chunked_array(pieces_per_text, pa.string())
            .combine_chunks()
            .dictionary_encode()
        )
        ids = self._transducer.encode(pieces.dictionary).take(pieces.indices)
        piece_offsets = np.cumsum([0, *map(len, pieces_per_text)])
        return pa.ListArray.from_arrays(ids.offsets.take(piece_offsets), ids.values)


# Well-formed UTF-8 (Unicode standard, table 3-7): the valid range of each continuation byte, by lead byte.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_CONTINUATIONS_BY_LEAD_BYTE = {
    **dict.fromkeys(range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    **dict.fromkeys(range(0xE1, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    **dict.fromkeys(
        range(0xF1, 0xF4),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    0xE0: (range(0xA0, 0xC0), _CONTINUATION_BYTES),
    0xED: (range(0x80, 0xA0), _CONTINUATION_BYTES),
    0xF0: (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    0xF4: (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
}


def build_token_table(ranks: Mapping[bytes, int]) -> np.ndarray:
    """Build a lookup table from token id to bytes. Unused ids and a trailing sentinel entry map to U+FFFD."""
    table = np.full(
        max(ranks.values()) + 2, "\N{REPLACEMENT CHARACTER}".encode(), object
    )
    for token, rank in ranks.items():
        table[rank] = token
    return table


class StreamDecoder:
    """Decodes token ids incrementally, buffering the bytes of a character that is split across tokens.

    Malformed bytes and unknown ids decode to U+FFFD. The output does not depend on how the ids are chunked.
    """

    def __init__(self, token_table: np.ndarray):
        self._tokens = token_table
        self._pending = b""

    def feed(self, ids: Sequence[int] | np.ndarray) -> str:
        """Consume token ids and return the characters that they complete."""
        clamped_ids = np.minimum(
            np.asarray(ids, np.int64).view(np.uint64), len(self._tokens) - 1
        )
        data = self._pending + b"".join(self._tokens[clamped_ids].tolist())
        # The decoder state is the continuation ranges still expected. It resets at every lead
        # byte, and a character has at most four bytes, so the last three bytes determine the state.
        expected, char_start = (), 0
        for pos in range(max(len(data) - 3, 0), len(data)):
            if expected and data[pos] in expected[0]:
                expected = expected[1:]
            else:
                expected = _CONTINUATIONS_BY_LEAD_BYTE.get(data[pos], ())
                char_start = pos
        decode_end = char_start if expected else len(data)
        self._pending = data[decode_end:]
        return data[:decode_end].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer at the end of the stream. An incomplete character is treated as malformed."""
        pending, self._pending = self._pending, b""
        return pending.decode(errors="replace")
