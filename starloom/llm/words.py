"""Vectorized word tokenization and hashing over UTF-8 bytes."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    to_string_array,
    to_utf8_buffers,
)

# Lookup tables of word bytes: all but ASCII whitespace, or all but ASCII non-alphanumerics.
NOT_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """The words of a batch of texts, in order, with ASCII letters lowercased."""

    data: np.ndarray  # concatenated bytes of all words
    offsets: np.ndarray  # byte offset of each word in ``data``
    firsts: np.ndarray  # index of each text's first word

    def as_strings(self) -> pa.Array:
        return to_string_array(self.data, self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte blocks."""
        starts = self.offsets[:-1]
        lengths = np.diff(self.offsets)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            block = (
                uint64_windows[positions] & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            return mix64(mix64(block) + remaining.astype(np.uint64) * GOLDEN_GAMMA)

        hashes = hash_blocks(starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_blocks)
        block_offsets = 8 * concat_ranges(1, extra_blocks)
        np.add.at(
            hashes,
            word_idx,
            hash_blocks(
                starts[word_idx] + block_offsets, lengths[word_idx] - block_offsets
            ),
        )
        return hashes


def find_words(texts: pa.Array, word_bytes: bytes) -> Words:
    """Tokenize into maximal runs of ``word_bytes``. Nulls have no words; newlines delimit texts."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", "\n"
    )
    data, text_offsets = to_utf8_buffers(pc.ascii_lower(terminated))
    word_mask = np.frombuffer(data.tobytes().translate(word_bytes), bool)
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    return Words(
        data[word_mask],
        lengths_to_offsets(ends - starts),
        np.searchsorted(starts, text_offsets),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)
