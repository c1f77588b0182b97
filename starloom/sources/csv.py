"""Read CSV deliveries as strings, mapping fields to columns by position.

The dialect is comma-separated UTF-8 with an optional byte-order mark and one header line. Fields
containing a comma, quote or line break are double-quoted, and embedded quotes are doubled.
Backslashes are literal. File size affects only read parallelism, never the result.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    from_csv,
    inline,
    lit,
    regexp_count,
    regexp_replace,
    when,
)

from starloom.files import HadoopFileSystem
from starloom.operators.frames import union_all
from starloom.sources.csv_records import chunk_whole_files, chunk_lines, extract_records
from starloom.sources.csv_splits import QUOTED_PATTERN

# Session config: files larger than this many bytes are read by multiple tasks.
WHOLE_FILE_BYTES_CONF = "spark.starloom.csv.wholeFileBytes"
DEFAULT_WHOLE_FILE_BYTES = 32 << 20

# Holds the raw text of a record with the wrong number of fields; null otherwise.
CORRUPT_RECORD_COLUMN = "malformed_record"

_CSV_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_EMPTY_CHUNKS_SQL = "SELECT '' AS file_name, 0L AS before, '' AS value LIMIT 0"
_SNIFF_BYTES = 64 << 10

# Gzip files are not splittable. The compression ratio is used to estimate their uncompressed size.
_GZIP, _GZIP_RATIO = ".gz", 10


@dataclass(frozen=True)
class Delivery:
    """A batch of CSV files, listed with their ``path``, ``length`` and ``modificationTime``."""

    files: DataFrame

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Delivery:
        """List the files matching a file path, directory or glob pattern without opening them."""
        return cls(spark.read.format("binaryFile").load(path).drop("content"))

    def read(self, columns: Sequence[str]) -> DataFrame:
        """Parse the files into one row per record.

        The result has ``file_name``, ``line_no``, ``columns`` and :data:`CORRUPT_RECORD_COLUMN`.
        """
        spark, chunks = self.files.sparkSession, []
        for (line_sep, splittable), paths in self._by_line_end().items():
            if line_sep:
                lines = spark.read.text(paths, lineSep=line_sep)
                chunks.append(chunk_lines(lines, line_sep, splittable=splittable))
            else:
                chunks.append(chunk_whole_files(spark.read.text(paths, wholetext=True)))
        schema = ", ".join(
            f"{name} string" for name in (*columns, CORRUPT_RECORD_COLUMN)
        )
        fields = inline(array(from_csv("record", schema, _CSV_OPTIONS)))
        records = extract_records(union_all(chunks or [spark.sql(_EMPTY_CHUNKS_SQL)]))
        return records.select("file_name", "line_no", fields)

    def _by_line_end(self) -> dict[tuple[str | None, bool], list[str]]:
        """Group paths by line separator (None for small files) and whether they are splittable.

        Collecting the paths is safe because Spark already lists every scan's files on the driver.
        """
        spark = self.files.sparkSession
        paths = defaultdict(list)
        limit = int(
            spark.conf.get(WHOLE_FILE_BYTES_CONF, str(DEFAULT_WHOLE_FILE_BYTES))
        )
        for path, size in self.files.select("path", "length").collect():
            splittable = not path.endswith(_GZIP)
            text_size = size if splittable else size * _GZIP_RATIO
            line_sep = (
                _detect_line_separator(HadoopFileSystem(spark), path)
                if text_size > limit
                else None
            )
            paths[line_sep, splittable].append(
                re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)
            )
        return paths


def read_file_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream metadata of files arriving at ``path``. Each micro-batch forms a :class:`Delivery`."""
    return spark.readStream.load(path, "binaryFile", _BINARY_FILE_SCHEMA).drop(
        "content"
    )


def malformed_reason(record: Column | str, expected_fields: int) -> Column:
    """Classify a malformed record's text as 'too_short' or 'too_long'. Null input returns null."""
    commas = regexp_count(
        regexp_replace(record, f"(?<![^,]){QUOTED_PATTERN}", ""), lit(",")
    )
    return when(commas + 1 < expected_fields, "too_short").when(
        commas.isNotNull(), "too_long"
    )


def _detect_line_separator(fs: HadoopFileSystem, path: str) -> str:
    """Detect the separator (CR or LF) that yields short lines. Compressed files use LF."""
    head = re.sub(
        f"(?<![^,\r\n]){QUOTED_PATTERN}".encode(), b"", fs.read_head(path, _SNIFF_BYTES)
    )
    return (
        "\r"
        if b"\0" not in head and head.count(b"\r") > 2 * head.count(b"\n")
        else "\n"
    )
