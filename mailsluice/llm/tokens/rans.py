"""Interleaved rANS coding of a block of token ids using a static frequency table.

Token ``i`` of a block belongs to lane ``i % n_lanes``. Each lane is a coder with a 63-bit state, and
all lanes share one stream of 32-bit words, so each vectorised step codes one token per lane. A
*checkpoint* stores the lane states and stream position at the start of a *segment* of steps, plus
the CRC-32 of the segment's ids. Any segment can therefore be decoded and verified independently.
"""

import math
import zlib

import numpy as np

PRECISION = 20
STEPS_PER_SEGMENT = 512

_STEPS_PER_BLOCK = 1024
_MAX_LANES = 8192
_STATE_LOWER_BOUND = 2**31


class CorruptBlockError(ValueError):
    """Raised when a stored block is incomplete or fails checksum verification."""


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale positive counts to positive frequencies that sum to ``2**PRECISION``."""
    if len(counts) > 2**PRECISION:
        raise ValueError(f"A table holds at most {2**PRECISION} different tokens.")
    frequencies = 1 + np.floor(
        counts / counts.sum() * (2**PRECISION - len(counts))
    ).astype(np.int64)
    if len(counts):
        frequencies[counts.argmax()] += 2**PRECISION - frequencies.sum()
    return frequencies


class RansCoder:
    """Encodes and decodes blocks using the scaled ``frequencies`` of ``tokens``. Every id must be in ``tokens``."""

    def __init__(self, tokens: np.ndarray, frequencies: np.ndarray):
        self._frequency = np.zeros(tokens.max(initial=0) + 1, np.int64)
        self._frequency[tokens] = frequencies
        self._first_slot = np.cumsum(self._frequency) - self._frequency
        self._token_at = np.repeat(
            np.arange(len(self._frequency), dtype="<u4"), self._frequency
        )

    def encode(self, ids: np.ndarray) -> tuple[bytes, list[dict]]:
        """Encode a block into a stream and checkpoints. Encoding runs in reverse so that decoding runs forwards."""
        n_lanes = min(math.ceil(len(ids) / _STEPS_PER_BLOCK), _MAX_LANES)
        states = np.full(n_lanes, _STATE_LOWER_BOUND, "<i8")
        words, n_words, checkpoints = [], 0, []
        for step in reversed(range(math.ceil(len(ids) / n_lanes))):
            tokens = ids[step * n_lanes : (step + 1) * n_lanes].astype(np.intp)
            frequency = self._frequency.take(tokens)
            state = states[: len(tokens)]
            overflow_lanes = np.flatnonzero(state >> (63 - PRECISION) >= frequency)
            words.append(state[overflow_lanes].astype("<u4"))
            n_words += len(overflow_lanes)
            state[overflow_lanes] >>= 32
            state += state // frequency * (
                2**PRECISION - frequency
            ) + self._first_slot.take(tokens)
            if step % STEPS_PER_SEGMENT == 0:
                segment = ids[step * n_lanes : (step + STEPS_PER_SEGMENT) * n_lanes]
                checkpoints.append(
                    (states.tobytes(), n_words, zlib.crc32(segment.astype("<u4")))
                )
        return np.concatenate(words[::-1]).tobytes(), [
            {
                "states": lane_states,
                "position": n_words - n_remaining_words,
                "crc32": crc32,
            }
            for lane_states, n_remaining_words, crc32 in reversed(checkpoints)
        ]

    def decode(
        self, stream: bytes, checkpoints: list[dict], n_tokens: int
    ) -> np.ndarray:
        """Decode all token ids in a block."""
        segment_indices = range(len(checkpoints))
        ids = np.concatenate(
            [
                self.decode_segment(stream, checkpoints, n_tokens, index)
                for index in segment_indices
            ]
        )
        if len(ids) != n_tokens:
            raise CorruptBlockError("A block lacks a checkpoint.")
        return ids

    def decode_segment(
        self, stream: bytes, checkpoints: list[dict], n_tokens: int, segment_index: int
    ) -> np.ndarray:
        """Decode and verify the token ids from one checkpoint up to the next."""
        checkpoint = checkpoints[segment_index]
        words = np.frombuffer(stream, "<u4")
        states = np.frombuffer(checkpoint["states"], "<i8")
        position = checkpoint["position"]
        n_lanes = len(states)
        ids = np.empty(
            min(
                STEPS_PER_SEGMENT * n_lanes,
                n_tokens - segment_index * STEPS_PER_SEGMENT * n_lanes,
            ),
            "<u4",
        )
        for start in range(0, len(ids), n_lanes):
            states = states[: len(ids) - start]
            slots = states & (2**PRECISION - 1)
            ids[start : start + n_lanes] = tokens = self._token_at.take(slots).astype(
                np.intp
            )
            states = (
                self._frequency.take(tokens) * (states >> PRECISION)
                + slots
                - self._first_slot.take(tokens)
            )
            underflow_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
            if position + len(underflow_lanes) > len(words):
                raise CorruptBlockError("A block's stream ends too early.")
            states[underflow_lanes] = (states[underflow_lanes] << 32) | words[
                position : position + len(underflow_lanes)
            ]
            position += len(underflow_lanes)
        if zlib.crc32(ids) != checkpoint["crc32"]:
            raise CorruptBlockError("A block's tokens do not match their checksum.")
        return ids
