"""Compute checksums of formatted conversations to verify the round trip and the loss mask."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.arrays import split_batches
from starloom.llm.chat import ChatTemplate

_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, "
    "loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)
_DIGEST_ARROW_SCHEMA = pa.schema(
    (name, pa.string() if data_type == "string" else pa.int64())
    for name, data_type in map(str.split, _DIGEST_SCHEMA.split(", "))
)


def digest_chats(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return counts and SHA-256 digests of each conversation's turns and loss span text.

    A turn is hashed as its role and its text, each followed by a line feed. SHA-256 must be computed
    sequentially, so the parts of a long conversation are streamed through a single task in order.
    """
    digest_fn = partial(_digest_batches, template=template)
    unsplit = formatted.where("part IS NULL")
    parts = formatted.where("part IS NOT NULL").repartition("conv_id")
    sorted_parts = parts.sortWithinPartitions("conv_id", "part")
    return unsplit.mapInArrow(digest_fn, _DIGEST_SCHEMA).union(
        sorted_parts.mapInArrow(digest_fn, _DIGEST_SCHEMA)
    )


def _digest_batches(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    parts = (
        part for batch in split_batches(batches, "text") for part in batch.to_pylist()
    )
    digests = (
        _digest_conversation(*chat, template)
        for chat in groupby(parts, itemgetter("conv_id"))
    )
    while records := list(islice(digests, 10_000)):
        yield pa.RecordBatch.from_pylist(records, _DIGEST_ARROW_SCHEMA)


def _digest_conversation(
    conv_id: int | None, parts: Iterable[dict], template: ChatTemplate
) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    stats = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        stats["formatted_chars"] += len(part["text"])
        for role, text in template.turns(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            stats["n_turns"] += 1
        for span in part["loss_spans"]:
            text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            stats["loss_chars"] += len(text)
    return stats | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
