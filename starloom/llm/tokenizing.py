"""Convert texts to token ids with a ``tokenizers`` file, encoding each distinct word only once."""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    to_string_array,
    slice_texts,
    to_utf8_buffers,
)

# Per-worker cache size limit, counting both the words and their token ids.
CACHE_BYTES = 64 << 20

_BYTES_PER_CALL = 16 << 10

_IS_ASCII_LETTER = bytes(byte < 128 and chr(byte).isalpha() for byte in range(256))

# Byte values that cannot start a whitespace character in UTF-8.
_IS_NON_SPACE_LEAD_BYTE = bytes(
    byte > 32 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)
)


class CachingEncoder:
    """Produce the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` several times faster.

    A byte-level tokenizer never merges across the space before a word or across the end of a run
    of letters. Texts are split at those boundaries, and only uncached words are passed to the
    tokenizer. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._token_bytes = (
            _token_bytes(config) if _is_plain_byte_level(config) else None
        )
        self._memo_bytes = cache_bytes
        self._words = pa.array([], pa.string())
        self._ids = np.zeros(0, np.uint32)
        self._id_offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids with per-text offsets. Nulls are treated as empty."""
        texts = texts.fill_null("")
        if self._token_bytes is None:
            ids_per_text = [self._ids_of(text) for text in texts.to_pylist()]
            return np.concatenate(ids_per_text), lengths_to_offsets(
                [len(ids) for ids in ids_per_text]
            )
        data, text_offsets = to_utf8_buffers(texts)
        word_offsets = self._cuts(texts, data, text_offsets)
        words = to_string_array(data, word_offsets).dictionary_encode()
        cache_indices = self._entries(words.dictionary)
        starts = self._id_offsets[cache_indices]
        ends = self._id_offsets[cache_indices + 1]
        word_indices = words.indices.to_numpy()
        counts = (ends - starts)[word_indices]
        ids = self._ids[concat_ranges(starts[word_indices], counts)]
        return (
            ids,
            lengths_to_offsets(counts)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        raw = data.tobytes()
        is_letter = np.frombuffer(raw.translate(_IS_ASCII_LETTER), bool)
        is_non_space = np.frombuffer(raw.translate(_IS_NON_SPACE_LEAD_BYTE), bool)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
        is_boundary[:-2] |= (data[:-1] == ord(" ")) & is_non_space[1:]
        # A boundary could fall inside an added token, so texts containing one are not split.
        for token in self._added:
            if token.encode() in raw:
                for text_index in np.flatnonzero(pc.match_substring(texts, token)):
                    is_boundary[
                        text_offsets[text_index] : text_offsets[text_index + 1]
                    ] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, adding any that are missing."""
        self._make_room()
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        if len(misses):
            self._remember(words.take(misses))
        return cache_indices

    def _remember(self, words: pa.Array) -> None:
        chunks = slice_texts(words, _BYTES_PER_CALL)
        ids = np.concatenate(
            [self._ids_of(words[chunk].to_pylist()) for chunk in chunks]
        )
        ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), to_utf8_buffers(words)[1][1:]
        )
        self._id_offsets = np.concatenate([self._id_offsets, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])
        self._words = pa.concat_arrays([self._words, words])

    def _make_room(self) -> None:
        """Evict the newest entries until the cache fits, as frequent words tend to appear early."""
        while self._ids.size and self._memo_size() > self._memo_bytes:
            num_retained = len(self._words) * 3 // 4
            self._words, self._id_offsets = (
                self._words[:num_retained],
                self._id_offsets[: num_retained + 1],
            )
            self._ids = self._ids[: self._id_offsets[-1]]

    def _memo_size(self) -> int:
        return self._words.nbytes + self._ids.nbytes + self._id_offsets.nbytes

    def _ids_of(self, text: str | list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
        )
    )


def _token_bytes(config: dict) -> np.ndarray:
    """Return the byte length of each token, by id. Each vocabulary character represents a byte."""
    vocab_lengths = (
        (token_id, len(token)) for token, token_id in config["model"]["vocab"].items()
    )
    added_lengths = (
        (token["id"], len(token["content"].encode()))
        for token in config["added_tokens"]
    )
    lengths = dict(chain(vocab_lengths, added_lengths))
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])
