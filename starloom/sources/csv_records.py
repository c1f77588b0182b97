"""Detect CSV record boundaries, using the same grammar for files of any size.

A quote starts a quoted field only as the field's first character, and is literal anywhere else.
Records end at LF, CR or CRLF; line breaks inside quotes are preserved. Empty lines are skipped. An
unclosed quote fails the read, as does a record so long that its quote must have been closed by an
unrelated one.

Both readers produce *chunks*: text aligned to record boundaries, with the number of preceding
records in the file in ``before``. A small file is a single chunk. A large file is read line by line
in parallel, and only multiline records are reassembled. Text is not shuffled, except for the few
records that span a split boundary.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    length,
    lit,
    ltrim,
    octet_length,
    posexplode_outer,
    raise_error,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
)

from starloom.scratch import materialize
from starloom.sources import csv_splits
from starloom.sources.csv_splits import (
    BALANCED_QUOTES_PATTERN,
    RECORD_PATTERN,
    UNCLOSED_QUOTE_MESSAGE,
    Split,
)

MOST_RECORD_BYTES = 8 << 20

# Pickle by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(csv_splits)


def extract_records(chunks: DataFrame) -> DataFrame:
    """Return ``file_name``, ``line_no`` and each raw ``record``, skipping the header (line 1)."""
    record_arrays = chunks.select(
        "file_name",
        "before",
        regexp_extract_all("value", lit(RECORD_PATTERN), 0).alias("records"),
    )
    records = record_arrays.select(
        "file_name",
        "before",
        size("records").alias("count"),
        posexplode_outer("records").alias("place", "record"),
    )
    is_unclosed = (col("place") == col("count") - 1) & ~col("record").rlike(
        BALANCED_QUOTES_PATTERN
    )
    is_valid = ~is_unclosed & (octet_length("record") <= MOST_RECORD_BYTES)
    quote_error = raise_error(concat(lit(UNCLOSED_QUOTE_MESSAGE), "file_name"))
    line_no = when(~is_valid, quote_error).otherwise(col("before") + col("place") + 1)
    return records.select("file_name", line_no.alias("line_no"), "record").where(
        "line_no > 1"
    )


def chunk_whole_files(files: DataFrame) -> DataFrame:
    """Build chunks from a text scan with one row per file."""
    without_bom = ltrim("value", lit("\N{BYTE ORDER MARK}")).alias("value")
    return files.select(
        _file_name(), lit(0).cast("bigint").alias("before"), without_bom
    )


def chunk_lines(
    text: DataFrame, line_sep: str, *, splittable: bool = True
) -> DataFrame:
    """Build chunks from a text scan whose lines are delimited by ``line_sep``.

    ``splittable`` files take an extra pass to determine the initial parser state of each split.
    """
    start = col("_metadata.file_block_start")
    lines = text.select(
        _file_name(),
        start.alias("start"),
        (start + col("_metadata.file_block_length")).alias("end"),
        concat("value", lit(line_sep)).cast("binary").alias("value"),
    )
    states, partial_splits = {}, []
    if splittable:
        lines = _with_fixed_splits(lines)
        states, partial_splits = _resolve_split_states(lines)
    to_fragments = partial(
        csv_splits.pieces, states=states, most_bytes=2 * MOST_RECORD_BYTES
    )
    chunks = lines.mapInArrow(to_fragments, csv_splits.FRAGMENT_SCHEMA)
    if partial_splits:
        split_keys = [f"{file_name} {start}" for file_name, start, _ in partial_splits]
        affected_lines = lines.where(
            concat_ws(" ", "file_name", "start").isin(split_keys)
        )
        reassembled = _reassemble_chunks(
            affected_lines.mapInArrow(to_fragments, csv_splits.FRAGMENT_SCHEMA).where(
                "NOT is_whole"
            )
        )
        chunks = chunks.where("is_whole").select(reassembled.columns).union(reassembled)
    return chunks.select("file_name", "before", col("value").cast("string"))


def _with_fixed_splits(scan: DataFrame) -> DataFrame:
    """Pin the input splits via an RDD, as Spark otherwise resizes them per job by core count."""
    spark, jdf = scan.sparkSession, scan._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def _resolve_split_states(
    lines: DataFrame,
) -> tuple[dict[Split, tuple[bool, int]], list[Split]]:
    """Return each split's initial state, and the splits that contain a partial record.

    A state holds whether the split starts inside quotes and how many records precede it. Collecting
    a few numbers per split is safe because Spark already plans every scan's splits on the driver.
    """
    states, partial_splits, file_states = {}, [], {}
    summaries = lines.mapInArrow(
        csv_splits.summaries, csv_splits.SPLIT_SUMMARY_SCHEMA
    ).collect()
    for file_name, start, end, end_states, record_counts in sorted(summaries):
        in_quotes, offset = states[file_name, start, end] = file_states.get(
            file_name, (False, 0)
        )
        file_states[file_name] = (
            end_states[in_quotes],
            offset + record_counts[in_quotes],
        )
        if in_quotes or end_states[in_quotes]:
            partial_splits.append((file_name, start, end))
    for file_name, (in_quotes, _) in file_states.items():
        if in_quotes:
            raise ValueError(UNCLOSED_QUOTE_MESSAGE + file_name)
    return states, partial_splits


def _reassemble_chunks(pieces: DataFrame) -> DataFrame:
    """Concatenate the fragments of chunks that span splits. Each split has at most two."""
    file_window = Window.partitionBy("file_name").orderBy("start", "opens")
    numbered = pieces.withColumn("chunk", count_if("opens").over(file_window))
    chunks = materialize(numbered, "torn-records").groupBy("file_name", "chunk")
    sizes = chunks.agg(F.sum(length("value")).alias("size"))
    if oversized := sizes.where(col("size") > 2 * MOST_RECORD_BYTES).first():
        raise ValueError(UNCLOSED_QUOTE_MESSAGE + oversized.file_name)
    fragment = struct("start", col("value").cast("string").alias("text"))
    text = array_join(sort_array(collect_list(fragment))["text"], "").cast("binary")
    return chunks.agg(F.min("before").alias("before"), text.alias("value")).drop(
        "chunk"
    )


def _file_name() -> Column:
    return col("_metadata.file_path").alias("file_name")
