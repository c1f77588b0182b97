"""Format conversations for training, with a loss mask over the assistant's messages.

Formatting is vectorized over a batch of turns. A cumulative sum of the segment lengths (markers,
roles and texts) gives their output offsets, and each segment type is then scattered into a
single preallocated Arrow buffer.

Turns are ordered by ``turn`` (nulls last), then by role and text; duplicate rows are kept.
A null role or text is treated as empty. Rows with a null ``conv_id`` form one conversation. Other
columns are ignored, and empty input produces no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    floor,
    lit,
    octet_length,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from starloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
    to_string_array,
    to_struct_array,
    to_utf8_buffers,
)
from starloom.llm.documents import null_to_empty, estimate_row_bytes
from starloom.operators.joins import lookup
from starloom.scratch import materialize

# Larger conversations are split into parts of about this size and formatted across tasks.
PART_BYTES = 1 << 20

FORMATTED_CHAT_SCHEMA = (
    "conv_id bigint, part array<bigint>, text string, "
    "loss_spans array<struct<start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders a turn as ``start``, role, ``after_role``, text and ``end``.

    Roles and texts are escaped so they cannot be parsed as markers: backslashes are doubled and
    ``controls[n]`` becomes a backslash and the digit n. ``after_role`` is escaped in roles only.
    """

    start: str = "### "
    after_role: str = ":\n"
    end: str = "</turn>\n"
    controls: tuple[str, ...] = ("###", "</turn>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        reserved = (*self.controls, self.after_role)
        if len(reserved) > 10 or not all(
            re.fullmatch(r"[^\\\d][^\\]*", token) for token in reserved
        ):
            raise ValueError(
                "At most nine controls, without a backslash or a leading digit"
            )
        if not all(
            any(token in marker for token in self.controls)
            for marker in (self.start, self.end)
        ):
            raise ValueError(
                "The start and the end of a turn must each contain a control"
            )
        for marker in (self.after_role, self.end):
            if any(marker.endswith(marker[:size]) for size in range(1, len(marker))):
                raise ValueError(
                    f"{marker!r} overlaps itself, so a text could end in part of it"
                )

    def escape(self, texts: pa.Array, *, is_role: bool = False) -> pa.Array:
        texts = pc.replace_substring(texts, "\\", "\\\\")
        for digit, token in enumerate(self.controls + (self.after_role,) * is_role):
            texts = pc.replace_substring(texts, token, f"\\{digit}")
        return texts

    def unescape(self, text: str) -> str:
        reserved = (*self.controls, self.after_role)
        return re.sub(
            r"\\(?:\\|(\d))",
            lambda match: reserved[int(match[1])] if match[1] else "\\",
            text,
        )

    def turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse a formatted conversation into ``(role, text)`` pairs."""
        for turn in formatted.split(self.end)[:-1]:
            role, _, text = turn.removeprefix(self.start).partition(self.after_role)
            yield self.unescape(role), self.unescape(text)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return one row per conversation with its ``text`` and ``loss_spans`` (code point offsets).

    ``part`` is null for unsplit conversations. Those larger than ``part_bytes`` are split into
    rows at turn boundaries; concatenating the texts in ``part`` order restores the conversation.
    Split points may differ between runs.
    """
    turn_number = col("turn").cast("bigint").alias("number")
    keyed_turns = turns.select(
        struct(col("conv_id").cast("bigint").alias("conv_id")).alias("key"),
        struct(
            turn_number.isNull(),
            turn_number,
            null_to_empty("role"),
            null_to_empty("text"),
        ).alias("turn"),
        (estimate_row_bytes() + octet_length(null_to_empty("role"))).alias("size"),
    )
    chunk_window = Window.partitionBy("key", "stretch").orderBy("turn")
    preceding_bytes = F.sum("size").over(
        chunk_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("size")
    part = when(
        col("stretch").isNotNull(),
        array("stretch", floor(preceding_bytes / part_bytes)),
    )
    parts = (
        _assign_turn_chunks(keyed_turns, part_bytes)
        .withColumn("part", part)
        .groupBy("key", "stretch", "part")
        .agg(
            sort_array(collect_list("turn")).alias("turns"), F.sum("size").alias("size")
        )
        .select("key.conv_id", "part", "turns", "size")
    )
    return parts.mapInArrow(
        partial(_format_batches, template=template), FORMATTED_CHAT_SCHEMA
    )


def _assign_turn_chunks(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Range-partition long conversations into ordered chunks. Others get a null chunk id."""
    totals = turns.groupBy("key").agg(F.sum("size").alias("total"))
    oversized_keys = materialize(
        totals.where(col("total") > part_bytes).select("key"), "long-chats"
    )
    unchunked = turns.withColumn("stretch", lit(None).cast("bigint"))
    if oversized_keys.isEmpty():
        return unchunked
    # The input partition id acts as a salt to spread identical rows. Range bounds are resampled on
    # every execution, so materialize the result to keep chunk ids stable.
    salted = turns.withColumn("stretch", spark_partition_id())
    partitioned = lookup(salted, oversized_keys, "key", "left_semi").repartitionByRange(
        "key", "turn", "stretch"
    )
    chunked = materialize(
        partitioned.withColumn("stretch", spark_partition_id()), "stretches"
    )
    return lookup(unchunked, oversized_keys, "key", "left_anti").unionByName(chunked)


def _format_batches(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(batch["size"].to_numpy(), PART_BYTES):
            yield _format_batch(batch[row_slice], template)


def _format_batch(chats: pa.RecordBatch, template: ChatTemplate) -> pa.RecordBatch:
    turns = chats["turns"].flatten()
    turn_counts = chats["turns"].value_lengths().to_numpy()
    roles = turns.field("role")
    turn_offsets = lengths_to_offsets(turn_counts)
    segments = [
        pa.repeat(template.start, len(turns)),
        template.escape(roles, is_role=True),
        pa.repeat(template.after_role, len(turns)),
        template.escape(turns.field("text")),
        pa.repeat(template.end, len(turns)),
    ]
    segments_per_turn, text_index = len(segments), 3
    byte_offsets, char_offsets = (
        lengths_to_offsets(
            np.column_stack([length_fn(segment) for segment in segments]).ravel()
        )
        for length_fn in (pc.binary_length, pc.utf8_length)
    )

    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    for segment_index, segment in enumerate(segments):
        data, offsets = to_utf8_buffers(segment)
        output[
            concat_ranges(
                byte_offsets[segment_index:-1:segments_per_turn], np.diff(offsets)
            )
        ] = data

    trained_roles = pa.array(template.trained_roles, pa.string())
    loss_turns = np.flatnonzero(pc.is_in(roles, trained_roles))
    chat_starts = np.repeat(
        char_offsets[turn_offsets[:-1] * segments_per_turn], turn_counts
    )[loss_turns]
    spans = to_struct_array(
        start=char_offsets[loss_turns * segments_per_turn + text_index] - chat_starts,
        end=char_offsets[loss_turns * segments_per_turn + text_index + 1] - chat_starts,
    )
    return pa.record_batch(
        {
            "conv_id": chats["conv_id"],
            "part": chats["part"],
            "text": to_string_array(
                buffer, byte_offsets[turn_offsets * segments_per_turn]
            ),
            "loss_spans": to_list_array(
                spans, np.searchsorted(loss_turns, turn_offsets)
            ),
        }
    )
