"""Patched frame-of-reference (PFOR) encoding for blocks of 128 unsigned 32-bit integers.

See Zukowski et al., "Super-Scalar RAM-CPU Cache Compression" (2006). A block is a sequence of little-endian words:

    1 word        the block's minimum, which is subtracted from every value
    1 word        bytes 0 to 2: bit width, exception count, bytes per exception
    4 * width     the low `width` bits of each value, least significant bit first
    remainder     one position byte per exception, then each exception's high bits; padded to a word boundary

Encoding and decoding are vectorized across all blocks of an array, one bit width at a time.
"""

import math

import numpy as np

from reelmill.llm.arrays import lengths_to_offsets, owners, concat_ranges

BLOCK_VALUES = 128
WORD_DTYPE = np.dtype("<u4")

_HEADER_WORDS = 2
_WORD_BITS = 32
_WORDS_PER_BIT = BLOCK_VALUES // _WORD_BITS


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded words and each block's size in words. The last block is padded with its final value.

    Each block uses the smallest bit width that fits `percentile` percent of its values.
    """
    blocks = np.pad(
        values.astype(WORD_DTYPE), (0, -len(values) % BLOCK_VALUES), "edge"
    ).reshape(-1, BLOCK_VALUES)
    sorted_blocks = np.sort(blocks, axis=1)
    minimum = sorted_blocks[:, 0]
    width = _bit_length(
        sorted_blocks[:, max(1, math.ceil(percentile / 100 * BLOCK_VALUES)) - 1]
        - minimum
    )
    high_bytes = (_bit_length(sorted_blocks[:, -1] - minimum) - width + 7) // 8
    blocks -= minimum[:, None]
    low_mask = ((1 << width) - 1).astype(WORD_DTYPE)[:, None]
    block_ids, positions = np.divmod(np.flatnonzero(blocks > low_mask), BLOCK_VALUES)
    high_bits = blocks[block_ids, positions] >> width[block_ids]
    exception_counts = np.bincount(block_ids, minlength=len(blocks))
    blocks &= low_mask

    sizes = (
        _HEADER_WORDS
        + _WORDS_PER_BIT * width
        + (exception_counts * (1 + high_bytes) + 3) // 4
    )
    starts = lengths_to_offsets(sizes)[:-1]
    words = np.zeros(sizes.sum(), WORD_DTYPE)
    words[starts], words[starts + 1] = (
        minimum,
        width | exception_counts << 8 | high_bytes << 16,
    )
    for bits in np.unique(width[width > 0]).tolist():
        words[_packed_word_indices(starts[width == bits], bits)] = _pack(
            blocks[width == bits], bits
        )
    position_offsets, high_offsets = _exception_byte_offsets(
        starts, width, exception_counts, high_bytes
    )
    words.view(np.uint8)[position_offsets] = positions
    for byte in range(high_bytes.max(initial=0)):
        has_byte = high_bytes[block_ids] > byte
        words.view(np.uint8)[high_offsets[has_byte] + byte] = (
            high_bits[has_byte] >> 8 * byte & 0xFF
        )
    return words, sizes


def decode_blocks(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the word offsets `starts` into a flat array of values."""
    header = words[starts + 1].astype(np.int64)
    width = header & 0xFF
    exception_counts = header >> 8 & 0xFF
    high_bytes = header >> 16
    blocks = np.zeros((len(starts), BLOCK_VALUES), WORD_DTYPE)
    for bits in np.unique(width[width > 0]).tolist():
        blocks[width == bits] = _unpack(
            words[_packed_word_indices(starts[width == bits], bits)], bits
        )
    position_offsets, high_offsets = _exception_byte_offsets(
        starts, width, exception_counts, high_bytes
    )
    block_ids = owners(exception_counts)
    high_bits = np.zeros(len(position_offsets), np.int64)
    for byte in range(high_bytes.max(initial=0)):
        has_byte = high_bytes[block_ids] > byte
        high_bits[has_byte] |= (
            words.view(np.uint8)[high_offsets[has_byte] + byte].astype(np.int64)
            << 8 * byte
        )
    blocks[block_ids, words.view(np.uint8)[position_offsets]] |= (
        high_bits << width[block_ids]
    ).astype(WORD_DTYPE)
    blocks += words[starts][:, None]
    return blocks.ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _packed_word_indices(starts: np.ndarray, bits: int) -> np.ndarray:
    return starts[:, None] + _HEADER_WORDS + np.arange(_WORDS_PER_BIT * bits)


def _exception_byte_offsets(
    starts: np.ndarray,
    width: np.ndarray,
    exception_counts: np.ndarray,
    high_bytes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets of each exception's position byte and high bits."""
    base_offsets = 4 * (starts + _HEADER_WORDS + _WORDS_PER_BIT * width)
    block_ids = owners(exception_counts)
    indices = concat_ranges(0, exception_counts)
    return (
        base_offsets[block_ids] + indices,
        (base_offsets + exception_counts)[block_ids] + indices * high_bytes[block_ids],
    )


def _pack(blocks: np.ndarray, bits: int) -> np.ndarray:
    """Bit-pack the blocks. 32 values fill exactly `bits` words, so every 32nd value has the same bit offset."""
    lanes = blocks.reshape(-1, _WORD_BITS).T
    packed = np.zeros((bits, lanes.shape[1]), WORD_DTYPE)
    for lane_index, lane in enumerate(lanes):
        word, shift = divmod(lane_index * bits, _WORD_BITS)
        packed[word] |= lane << shift
        if shift + bits > _WORD_BITS:
            packed[word + 1] |= lane >> _WORD_BITS - shift
    return packed.T.reshape(len(blocks), -1)


def _unpack(words: np.ndarray, bits: int) -> np.ndarray:
    packed = np.ascontiguousarray(words.reshape(-1, bits).T)
    lanes = np.empty((_WORD_BITS, packed.shape[1]), WORD_DTYPE)
    for lane_index, lane in enumerate(lanes):
        word, shift = divmod(lane_index * bits, _WORD_BITS)
        lane[:] = packed[word] >> shift
        if shift + bits > _WORD_BITS:
            lane |= packed[word + 1] << _WORD_BITS - shift
    lanes &= (1 << bits) - 1
    return lanes.T.reshape(len(words), BLOCK_VALUES)
