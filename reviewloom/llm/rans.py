"""Static range asymmetric numeral system (rANS) coding for blocks of token ids.

Ids are interleaved across coders (*lanes*) that share one stream of 32-bit words (Giesen,
"Interleaved entropy coders", 2014), so each step is vectorized over all lanes. Decoding a block
requires only the frequency table. Blocks are split into segments, each with a *checkpoint* (lane
states and stream offset) and a checksum, so segments can be decoded in parallel or individually.
"""

import zlib
from dataclasses import dataclass

import numpy as np

from reviewloom.llm.arrays import counts_to_offsets

PRECISION = 20
"""The frequencies in a table sum to `2**PRECISION`."""

SEGMENTS = 4
STEPS_PER_SEGMENT = 512

_STATE_LOWER_BOUND = 2**31
_WORD_BITS = 32


class CorruptBlockError(ValueError):
    """Raised when a decoded block fails checksum validation."""


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to sum to `2**PRECISION`, giving every observed id a frequency of at least 1."""
    is_observed = counts > 0
    remaining_slots = 2**PRECISION - is_observed.sum()
    if remaining_slots < 0:
        raise ValueError(f"A table cannot hold more than {2**PRECISION} different ids.")
    frequencies = is_observed + (
        counts / max(counts.sum(), 1) * remaining_slots
    ).astype(np.int64)
    frequencies[counts.argmax()] += 2**PRECISION - frequencies.sum()
    return frequencies


@dataclass(frozen=True)
class EncodedBlock:
    """Encoded ids with per-segment `states`, `cursors` and `checksums`. Bytes are little-endian."""

    n_tokens: int
    states: bytes
    cursors: list[int]
    checksums: list[int]
    stream: bytes


class RansCoder:
    """Encodes and decodes blocks using a frequency table indexed by token id."""

    def __init__(self, frequencies: np.ndarray):
        if frequencies.sum() != 2**PRECISION:
            raise ValueError(f"The frequencies must add up to {2**PRECISION}.")
        self._frequency = frequencies.astype(np.int64)
        self._first_slot = counts_to_offsets(frequencies)[:-1]
        self._id_of_slot = np.repeat(
            np.arange(len(frequencies), dtype="<u4"), frequencies
        )

    def encode(self, ids: np.ndarray) -> EncodedBlock:
        """Encode token ids into a block. Every id must have a nonzero frequency."""
        lanes, steps = _block_layout(len(ids))
        padded = np.full(SEGMENTS * steps * lanes, self._frequency.argmax(), "<u4")
        padded[: len(ids)] = ids
        if not (self._frequency > 0).take(padded).all():
            raise ValueError("An id is missing from the frequency table.")

        # Encode in reverse so that the decoder emits ids in their original order.
        state = np.full(lanes, _STATE_LOWER_BOUND, np.int64)
        words, checkpoints = [], []
        for segment in padded.reshape(SEGMENTS, steps, lanes)[::-1]:
            for symbols in segment[::-1]:
                frequency = self._frequency.take(symbols)
                overflow = np.flatnonzero(state >> (63 - PRECISION) >= frequency)
                words.append(state[overflow].astype("<u4"))
                state[overflow] >>= _WORD_BITS
                quotient, remainder = np.divmod(state, frequency)
                state = (
                    (quotient << PRECISION) + remainder + self._first_slot.take(symbols)
                )
            checkpoints.append(state.astype("<u8"))
        words.reverse()
        return EncodedBlock(
            n_tokens=len(ids),
            states=np.concatenate(checkpoints[::-1]).tobytes(),
            cursors=counts_to_offsets([*map(len, words)])[:-1:steps].tolist(),
            checksums=[zlib.crc32(segment) for segment in padded.reshape(SEGMENTS, -1)],
            stream=np.concatenate(words).tobytes(),
        )

    def decode(
        self, block: EncodedBlock, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return the ids in `[start, stop)`, decoding only the segments that overlap that range."""
        stop = block.n_tokens if stop is None else min(stop, block.n_tokens)
        lanes, steps = _block_layout(block.n_tokens)
        segment_slice = slice(start // (lanes * steps), -(-stop // (lanes * steps)))
        state = (
            np.frombuffer(block.states, "<i8")
            .reshape(SEGMENTS, lanes)[segment_slice]
            .flatten()
        )
        cursors = np.array(block.cursors[segment_slice], np.int64)
        stream = np.frombuffer(block.stream + bytes(4), "<u4")
        lane_offsets = np.arange(len(cursors) + 1) * lanes

        ids = np.empty((len(cursors), steps, lanes), "<u4")
        for step in range(steps):
            slot = state & (2**PRECISION - 1)
            symbols = self._id_of_slot.take(slot)
            ids[:, step] = symbols.reshape(-1, lanes)
            slot -= self._first_slot.take(symbols)
            state = self._frequency.take(symbols) * (state >> PRECISION) + slot
            underflow = np.flatnonzero(state < _STATE_LOWER_BOUND)
            read_offsets = np.searchsorted(underflow, lane_offsets)
            n_reads = read_offsets[1:] - read_offsets[:-1]
            positions = np.repeat(cursors - read_offsets[:-1], n_reads) + np.arange(
                len(underflow)
            )
            state[underflow] = state[underflow] << _WORD_BITS | stream.take(
                positions, mode="clip"
            )
            cursors += n_reads

        if [zlib.crc32(segment) for segment in ids] != block.checksums[segment_slice]:
            raise CorruptBlockError("A block of token ids fails its checksum.")
        n_skipped = segment_slice.start * lanes * steps
        return ids.ravel()[start - n_skipped : stop - n_skipped]


def _block_layout(n_tokens: int) -> tuple[int, int]:
    """Return the number of lanes and the number of steps per segment for a block."""
    lanes = max(-(-n_tokens // (SEGMENTS * STEPS_PER_SEGMENT)), 1)
    return lanes, max(-(-n_tokens // (SEGMENTS * lanes)), 1)
