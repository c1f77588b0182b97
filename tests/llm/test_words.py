import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.arrays import concat_ranges, slice_by_size
from starloom.llm.shingles import build_shingle_sets
from starloom.llm.words import ALPHANUMERIC, NOT_SPACE, find_words
from tests.llm.corpus import ascii_lower

TEXTS = st.lists(
    st.none() | st.text("aAb É\0\t\n\x0b\x1c\xa0_1.", max_size=40), min_size=1
)
hypothesis_settings = settings(database=None, deadline=None)


@hypothesis_settings
@given(TEXTS)
def test_tokenization_matches_regex(texts):
    patterns = {
        NOT_SPACE: r"[^\x20\x09-\x0D]+",
        ALPHANUMERIC: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
    }
    for word_bytes, pattern in patterns.items():
        words = find_words(pa.array(["skipped", *texts], pa.string())[1:], word_bytes)
        tokens = words.as_strings().to_pylist()
        actual = [
            tokens[start:end] for start, end in zip(words.firsts, words.firsts[1:])
        ]
        assert actual == [re.findall(pattern, ascii_lower(text)) for text in texts]


def test_word_hashes_match_only_for_equal_words():
    long_prefix = "x" * 5_000
    text = f"a a\0 a\0\0 12345678abcdefgh abcdefgh12345678 {long_prefix}a {long_prefix}b {long_prefix}a A"
    hashes = find_words(pa.array([text]), NOT_SPACE).hashes().tolist()
    assert [hashes.index(value) for value in hashes] == [0, 1, 2, 3, 4, 5, 6, 5, 0]


@hypothesis_settings
@given(TEXTS, st.integers(1, 5))
def test_shingle_counts_match_distinct_word_ngrams(texts, width):
    expected = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        starts = range(max(len(words) - width + 1, bool(words)))
        expected.append({tuple(words[start : start + width]) for start in starts})
    shingles, offsets = build_shingle_sets(pa.array(texts, pa.string()), width)
    assert np.diff(offsets).tolist() == [len(ngrams) for ngrams in expected]
    assert len(set(shingles)) == len(set().union(*expected))


def test_slices_respect_size_limit_without_splitting_large_items():
    slices = list(slice_by_size(np.array([3, 3, 9, 1, 5, 1]), 6))
    assert slices == [slice(0, 2), slice(2, 3), slice(3, 5), slice(5, 6)]
    assert concat_ranges(np.array([7, 0, 2]), np.array([2, 0, 1])).tolist() == [7, 8, 2]
