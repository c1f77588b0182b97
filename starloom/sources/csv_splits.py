"""The CSV record grammar and executor-side parsing of the lines in a file split."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'

_FIELD_PATTERN = rf'(?:{QUOTED_PATTERN}|"[\s\S]*+)?+[^,\r\n]*+'
RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
BALANCED_QUOTES_PATTERN = (
    rf'\A(?:(?:{QUOTED_PATTERN}|(?!"))[^,\r\n]*+[,\r\n]?+)*+(?![\s\S])'
)

# Fast path: most lines are a single well-formed record, found by a vectorized Arrow match.
_NON_EMPTY_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\r\n][^,\r\n]*)'
_SIMPLE_RECORD_PATTERN = rf"\A[\r\n]*(?:{_NON_EMPTY_FIELD_PATTERN}|,{_NON_EMPTY_FIELD_PATTERN}?)(?:,{_NON_EMPTY_FIELD_PATTERN}?)*[\r\n]*\z"

UNCLOSED_QUOTE_MESSAGE = "A quote is not closed in "

# A split is identified by its file name and its start and end byte offsets.
Split = tuple[str, int, int]

SPLIT_SUMMARY_SCHEMA = "file_name string, start long, end long, leads_to array<boolean>, begins array<long>"
FRAGMENT_SCHEMA = "file_name string, start long, before long, value binary, opens boolean, is_whole boolean"


def summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield whether each split ends inside quotes and how many records start in it.

    A task cannot know whether its split starts inside quotes, so it reports both cases as
    two-element arrays indexed by the initial quote state.
    """
    for (file_name, start, end), split_batches in groupby(
        _group_by_split(batches), itemgetter(0)
    ):
        end_states, totals = [False, True], [0, 0]
        for _, lines in split_batches:
            results = {
                state: _track_quote_state(lines, state) for state in set(end_states)
            }
            for i, state in enumerate(end_states):
                ends_quoted, counts = results[state]
                end_states[i], totals[i] = bool(ends_quoted[-1]), totals[i] + int(
                    counts.sum()
                )
        row = dict(
            file_name=file_name,
            start=start,
            end=end,
            leads_to=end_states,
            begins=totals,
        )
        yield pa.RecordBatch.from_pylist([row])


def pieces(
    batches: Iterable[pa.RecordBatch],
    states: Mapping[Split, tuple[bool, int]],
    most_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Merge lines at quoted line breaks and yield fragments with their record offset, ``before``.

    ``states`` maps each split to its initial quote state and record offset. ``is_whole`` is false
    for fragments of a chunk that spans splits, and ``opens`` marks a chunk's first fragment.
    """
    for split, split_batches in groupby(_group_by_split(batches), itemgetter(0)):
        file_name, start, _ = split
        if start and split not in states:
            raise ValueError(
                f"{file_name} was split in another way when its records were counted"
            )
        in_quotes, offset = states[split] if start else (False, 0)
        buffer = bytearray()
        chunk_offset = offset
        starts_chunk = not in_quotes
        for _, lines in split_batches:
            ends_quoted, counts = _track_quote_state(lines, in_quotes)
            starts_quoted = np.append(in_quotes, ends_quoted[:-1])
            offsets = offset + np.cumsum(counts) - counts
            is_multiline = starts_quoted | ends_quoted
            merged = []
            for i in np.flatnonzero(is_multiline).tolist():
                if not starts_quoted[i]:
                    buffer = bytearray()
                    chunk_offset = offsets[i]
                    starts_chunk = True
                buffer += lines[i].as_py()
                if len(buffer) > most_bytes:
                    raise ValueError(UNCLOSED_QUOTE_MESSAGE + file_name)
                if not ends_quoted[i]:
                    merged.append(
                        (chunk_offset, bytes(buffer), starts_chunk, starts_chunk)
                    )
            is_whole = np.ones(len(lines) - is_multiline.sum(), bool)
            yield _build_record_batch(
                split,
                offsets[~is_multiline],
                lines.filter(~is_multiline),
                is_whole,
                is_whole,
            )
            if merged:
                yield _build_record_batch(split, *zip(*merged))
            in_quotes = bool(ends_quoted[-1])
            offset = offset + int(counts.sum())
        if in_quotes:
            yield _build_record_batch(
                split, [chunk_offset], [bytes(buffer)], [starts_chunk], [False]
            )


def _track_quote_state(
    lines: pa.Array, in_quotes: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each line ends inside quotes and how many records start in it."""
    record_re = re.compile(RECORD_PATTERN.encode())
    balanced_re = re.compile(BALANCED_QUOTES_PATTERN.encode())
    simple_mask = pc.match_substring_regex(lines, _SIMPLE_RECORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    ends_quoted = np.zeros(len(lines), bool)
    counts = np.ones(len(lines), np.int64)
    for i, is_simple in enumerate(simple_mask.tolist()):
        if in_quotes or not is_simple:
            line = b'"' * in_quotes + lines[i].as_py()
            counts[i] = len(record_re.findall(line)) - in_quotes
            ends_quoted[i] = in_quotes = not balanced_re.match(line)
    return ends_quoted, counts


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Split, pa.Array]]:
    """Slice batches by split. A scan returns each split's lines contiguously and in order."""
    for batch in filter(len, batches):
        names, starts, ends, lines = batch.columns
        changes = pc.or_(
            pc.not_equal(names[1:], names[:-1]), pc.not_equal(starts[1:], starts[:-1])
        )
        boundaries = [
            0,
            *(i + 1 for i in pc.indices_nonzero(changes).to_pylist()),
            len(batch),
        ]
        for low, high in zip(boundaries, boundaries[1:]):
            yield (names[low].as_py(), starts[low].as_py(), ends[low].as_py()), lines[
                low:high
            ]


def _build_record_batch(split: Split, *values: Sequence) -> pa.RecordBatch:
    types = dict(
        before=pa.int64(), value=pa.binary(), opens=pa.bool_(), is_whole=pa.bool_()
    )
    split_columns = [pa.repeat(part, len(values[0])) for part in split[:2]]
    columns = [pa.array(column, dtype) for column, dtype in zip(values, types.values())]
    return pa.record_batch(split_columns + columns, ["file_name", "start", *types])
