"""Static rANS entropy coding (Duda, 2013) with interleaved states (Giesen, 2014).

Token ``i`` of a block is assigned to state ``i mod lanes``. All states share one stream of 32-bit
words, so a single NumPy operation advances them all. Each block depends only on the frequency
table. Every *segment* of a block stores a checkpoint (the states and stream position to start
decoding from) and the CRC-32 of its token ids.
"""

import zlib
from typing import NamedTuple

import numpy as np

# Renormalization keeps each state between this bound and 2**64.
_STATE_LOWER_BOUND = 2**32


class EncodedBlock(NamedTuple):
    """A block's encoded stream, with per-segment states, stream positions and checksums."""

    n_tokens: int
    stream: bytes
    states: list[bytes]
    positions: list[int]
    checksums: list[int]


def ids_crc32(ids: np.ndarray) -> int:
    """Compute the CRC-32 of token ids serialized as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to sum to a power of two, giving every observed id a frequency of at least 1."""
    is_observed = counts > 0
    total = 2 ** max(16, int(is_observed.sum()).bit_length() + 4)
    frequencies = (counts / max(counts.sum(), 1) * (total - is_observed.sum())).astype(
        np.int64
    ) + is_observed
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies


class RansCodec:
    """Encodes and decodes blocks using a frequency table from ``normalize_frequencies``."""

    def __init__(self, frequencies: list[int], lanes: int, steps_per_segment: int):
        self._frequencies = np.array(frequencies, np.uint64)
        self._first_slots = np.cumsum(self._frequencies) - self._frequencies
        self._id_of_slot = np.repeat(
            np.arange(len(frequencies), dtype=np.uint32), frequencies
        )
        self._bits = len(self._id_of_slot).bit_length() - 1
        self._lanes = lanes
        self.segment_tokens = lanes * steps_per_segment

    def encode(self, ids: np.ndarray) -> EncodedBlock:
        """Encode token ids in reverse order so that they decode in forward order."""
        lane_states = np.full(min(self._lanes, len(ids)), _STATE_LOWER_BOUND, np.uint64)
        words, n_written, checkpoints = [], 0, []
        for start in reversed(range(0, len(ids), self._lanes)):
            step_ids = ids[start : start + self._lanes].astype(np.intp)
            states, frequencies = lane_states[: len(step_ids)], self._frequencies.take(
                step_ids
            )
            if not frequencies.all():
                raise ValueError("An id has no frequency in the table")
            flush_lanes = np.flatnonzero(states >> (64 - self._bits) >= frequencies)
            words.append(states[flush_lanes].astype("<u4"))
            n_written += len(flush_lanes)
            states[flush_lanes] >>= 32
            quotient, remainder = np.divmod(states, frequencies)
            states[:] = (
                (quotient << self._bits) + remainder + self._first_slots.take(step_ids)
            )
            if start % self.segment_tokens == 0:
                checksum = ids_crc32(ids[start : start + self.segment_tokens])
                checkpoints.insert(
                    0, (lane_states.astype("<u8").tobytes(), n_written, checksum)
                )
        return EncodedBlock(
            n_tokens=len(ids),
            stream=b"".join(reversed(words)),
            states=[states for states, _, _ in checkpoints],
            positions=[n_written - words_after for _, words_after, _ in checkpoints],
            checksums=[checksum for _, _, checksum in checkpoints],
        )

    def decode_segment(self, block: EncodedBlock, segment: int) -> np.ndarray:
        """Decode one segment's token ids, raising ValueError on a checksum mismatch."""
        words = np.frombuffer(block.stream, "<u4", offset=4 * block.positions[segment])
        lane_states = np.frombuffer(block.states[segment], "<u8").copy()
        n_tokens = min(
            self.segment_tokens, block.n_tokens - segment * self.segment_tokens
        )
        ids, n_read = np.empty(n_tokens, np.uint32), 0
        for start in range(0, n_tokens, self._lanes):
            states = lane_states[: n_tokens - start]
            slots = states & (2**self._bits - 1)
            ids[start : start + self._lanes] = step_ids = self._id_of_slot.take(
                slots.view(np.int64)
            )
            states >>= self._bits
            states *= self._frequencies.take(step_ids)
            states += slots - self._first_slots.take(step_ids)
            refill_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)[
                : len(words) - n_read
            ]
            states[refill_lanes] = (
                states[refill_lanes] << 32 | words[n_read : n_read + len(refill_lanes)]
            )
            n_read += len(refill_lanes)
        if ids_crc32(ids) != block.checksums[segment]:
            raise ValueError(f"Segment {segment} of a token block fails its checksum")
        return ids

    def decode(self, block: EncodedBlock, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, decoding only the overlapping segments."""
        first = start // self.segment_tokens
        last = (end - 1) // self.segment_tokens
        ids = np.concatenate(
            [self.decode_segment(block, i) for i in range(first, last + 1)]
        )
        return ids[start - first * self.segment_tokens :][: end - start]
