"""Language-agnostic, document-level text statistics for quality filtering."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from starloom.llm.arrays import (
    lengths_to_segment_ids,
    run_start_mask,
    slice_texts,
    to_utf8_buffers,
)
from starloom.llm.words import GOLDEN_GAMMA, NOT_SPACE, Words, find_words, mix64

# Byte values by character class. A non-ASCII character is counted once, by its lead byte.
_CHAR_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "beyond_ascii": bytes(range(0xC0, 0x100)),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "quote_or_bracket": b"\"'()-",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "control": bytes([*range(9), *range(14, 32), 127]),
}
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_CHAR_CLASSES.values())
            if byte in members
        ),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)
_NOT_NEWLINE = bytes(byte not in b"\r\n" for byte in range(256))
_IS_LETTER = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])
_ENDS_SENTENCE = np.array([chr(byte) in '.!?"' for byte in range(256)])

STATISTIC_NAMES = (
    "characters",
    *(f"{char_class}_share" for char_class in _CHAR_CLASSES),
    "words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "unlettered_word_share",
    "doubled_word_share",
    "repeated_word_share",
    "top_word_share",
    "repeated_pair_share",
    "top_pair_share",
    "repeated_five_word_share",
    "top_five_word_share",
    "lines",
    "mean_line_bytes",
    "finished_line_share",
    "repeated_line_share",
    "top_line_share",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text in :data:`STATISTIC_NAMES` order, all 0 for a null or empty text."""
    stats = np.zeros((len(texts), len(STATISTIC_NAMES)), np.float32)
    for rows in slice_texts(texts):
        chunk = texts[rows]
        stats[rows] = np.column_stack(
            [
                *_character_statistics(chunk),
                *_word_statistics(chunk),
                *_line_statistics(chunk),
            ]
        )
    return stats


def _character_statistics(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = to_utf8_buffers(texts)
    class_ids = np.frombuffer(data.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8)
    num_classes = len(_CHAR_CLASSES) + 1
    bins = np.repeat(np.arange(len(texts)) * num_classes, np.diff(offsets))
    bins += class_ids
    counts = np.bincount(bins, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )[:, :-1]
    total = counts.sum(axis=1)
    return [total, *(counts.T / np.maximum(total, 1))]


def _word_statistics(texts: pa.Array) -> list[np.ndarray]:
    words = find_words(texts, NOT_SPACE)
    sizes = np.diff(words.offsets)
    hashes = words.hashes()
    text_ids = lengths_to_segment_ids(np.diff(words.firsts))
    starts_with_non_letter = ~_IS_LETTER[words.data[words.offsets[:-1]]]
    features = (
        sizes,
        sizes <= 3,
        sizes >= 20,
        starts_with_non_letter,
        ~run_start_mask(hashes, text_ids),
    )
    stats = [
        np.diff(words.firsts),
        *(_mean_per_text(words, feature) for feature in features),
    ]
    for width in (1, 2, 5):
        stats += _ngram_repetition_ratios(hashes, text_ids, width, len(texts))
    return stats


def _line_statistics(texts: pa.Array) -> list[np.ndarray]:
    lines = find_words(texts, _NOT_NEWLINE)
    counts = np.diff(lines.firsts)
    ends_sentence = _ENDS_SENTENCE[lines.data[lines.offsets[1:] - 1]]
    repetition = _ngram_repetition_ratios(
        lines.hashes(), lengths_to_segment_ids(counts), 1, len(texts)
    )
    return [
        counts,
        _mean_per_text(lines, np.diff(lines.offsets)),
        _mean_per_text(lines, ends_sentence),
        *repetition,
    ]


def _mean_per_text(words: Words, values: np.ndarray) -> np.ndarray:
    prefix_sums = np.concatenate([[0], np.cumsum(values)])
    return np.diff(prefix_sums[words.firsts]) / np.maximum(np.diff(words.firsts), 1)


def _ngram_repetition_ratios(
    hashes: np.ndarray, text_ids: np.ndarray, width: int, num_texts: int
) -> list[np.ndarray]:
    """Return each text's fraction of n-grams that are repeats, overall and of its top n-gram."""
    count = max(len(hashes) - width + 1, 0)
    ngrams = hashes[:count]
    for shift in range(1, width):
        ngrams = ngrams * GOLDEN_GAMMA + hashes[shift : shift + count]
    # Pack the text index above 40 hash bits so that one sort groups equal n-grams within each text.
    keys = text_ids[:count].astype(np.uint64) << 40 | mix64(ngrams) >> 24
    keys = np.sort(keys[text_ids[:count] == text_ids[width - 1 :]])
    run_starts = np.flatnonzero(run_start_mask(keys))
    run_text_ids = (keys[run_starts] >> 40).astype(np.int64)
    repeats = np.diff(run_starts, append=len(keys)) - 1
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, run_text_ids, repeats)
    total = np.maximum(np.bincount(run_text_ids, repeats + 1, num_texts), 1)
    return [np.bincount(run_text_ids, repeats, num_texts) / total, max_repeats / total]
