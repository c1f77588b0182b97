"""A Parquet table store with atomic multi-table commits.

Plain Parquet has no transactions, so published files are immutable. A run writes new directories
and then publishes a release: a small JSON manifest listing the data paths of each table. Readers
use the latest release, and a run that fails or is killed publishes nothing::

    <location>/_releases/0000000002.json
    <location>/dim_category/<random name>/part-....parquet

A store supports one writer at a time. If two runs overlap, the second to publish fails.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession

from starloom.files import HadoopFileSystem
from starloom.model.table import Table
from starloom.operators.joins import prune_by_key_range
from starloom.operators.sizes import is_small
from starloom.scratch import new_folder, scratch_scope

# Compaction merges the files below this size.
SMALL_FILE_BYTES = 32 << 20

# Zstandard compresses keys and text much better than Spark's default, Snappy.
PARQUET_CODEC = "zstd"


class ConcurrentRunError(RuntimeError):
    """Another run published a release while this one was in progress."""


@dataclass
class _TableManifest:
    """One table's entry in a release manifest."""

    schema: str
    # Directories and individual files, relative to the store's location.
    parts: list[str] = field(default_factory=list)
    # High-water mark of each serial column, excluding the directories in ``unscanned``.
    last_keys: dict[str, int] = field(default_factory=dict)
    unscanned: list[str] = field(default_factory=list)


class Release:
    """A snapshot of the tables after a run. ``marks`` tracks the loads and batches it includes."""

    def __init__(self, store: Store, version: int, manifest: dict) -> None:
        self.spark = store.spark
        self.number = version
        self.marks: dict[str, int] = dict(manifest["marks"])
        self._location = store.location
        self._tables = {
            name: _TableManifest(**entry) for name, entry in manifest["tables"].items()
        }

    @property
    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def holds(self, table: Table) -> bool:
        """Return whether the table exists with a matching schema, even if it is empty."""
        return (
            table.name in self._tables
            and self._tables[table.name].schema == table.schema
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has never been written."""
        return self._scan(table, self._contents(table).parts)

    def read_named(self, name: str) -> DataFrame:
        """Read a table by name, using its stored schema."""
        return self.spark.read.schema(self._tables[name].schema).parquet(
            *self.paths_of(name)
        )

    def paths_of(self, name: str) -> list[str]:
        """Return a table's data directories and files, for external readers."""
        return self._paths(self._tables[name].parts)

    def _contents(self, table: Table) -> _TableManifest:
        entry = self._tables.get(table.name, _TableManifest(table.schema))
        if entry.schema != table.schema:
            raise ValueError(
                f"{table.name} is stored in another layout: {entry.schema}"
            )
        return entry

    def _scan(self, table: Table, parts: Collection[str]) -> DataFrame:
        if not parts:
            return table.empty(self.spark)
        return self.spark.read.schema(table.schema).parquet(*self._paths(parts))

    def _paths(self, parts: Collection[str]) -> list[str]:
        return [f"{self._location}/{part}" for part in parts]


class Run(Release):
    """A transaction that builds the next release. Its uncommitted writes are visible only to it.

    Different tables may be written from different threads.
    """

    def __init__(self, store: Store, version: int, manifest: dict) -> None:
        super().__init__(store, version, manifest)
        self.written: dict[Table, list[str]] = {}
        self._files = store.files
        self._made: list[str] = []

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to the table and return them as stored. Empty input changes no data."""
        return self._write(table, rows, self._contents(table))

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored. The schema may change."""
        return self._write(table, rows, _TableManifest(table.schema))

    def upsert(self, table: Table, rows: DataFrame, key: str) -> None:
        """Insert ``rows``, replacing any existing rows with the same unique ``key``."""
        if self.holds(table) and rows.isEmpty():
            return
        keys, rows = rows.select(key), table.conform(rows)
        self.rewrite(
            table, keys, lambda df: df.join(keys, key, "left_anti").unionByName(rows)
        )

    def rewrite(
        self,
        table: Table,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        predicate: str = "true",
    ) -> None:
        """Rewrite the files that contain any of ``keys`` by applying ``transform`` to their rows.

        ``keys`` must have a single column, on which the table is not skewed. New files are sorted
        by it, so that later changes to nearby keys also touch only a few files. Small tables are
        rewritten in full without a key lookup. ``predicate`` lets the lookup skip files, and must
        hold for every row with one of these keys.
        """
        (key,) = keys.columns
        existing = self.read(table)
        if is_small(existing):
            affected_parts = self._contents(table).parts
        else:
            key_files = existing.where(predicate).select(key, "_metadata.file_path")
            key_files = prune_by_key_range(key_files, keys, key)
            matched_files = (
                key_files.join(keys.distinct(), key, "left_semi")
                .select("file_path")
                .distinct()
            )
            affected_parts = [
                _relative_path(row.file_path) for row in matched_files.collect()
            ]
        rows = transform(self._take_out(table, affected_parts))
        self.append(
            table, rows if is_small(rows) else rows.orderBy(*table.clustered_by, key)
        )

    def compact(self, table: Table) -> None:
        """Merge the table's small files, which accumulate over many small loads."""
        sizes = self._data_files(self._contents(table).parts)
        small_files = [name for name, size in sizes.items() if size < SMALL_FILE_BYTES]
        if len(small_files) > 1:
            rows = self._take_out(table, small_files)
            self.append(table, rows.orderBy(*table.clustered_by, *table.columns))

    def added(self, table: Table) -> DataFrame:
        """Return the table's rows that were written by this run."""
        return self._scan(table, self._parts_in(table, self.written.get(table, [])))

    def continues(self, name: str) -> bool:
        """Return whether the table still has files from earlier runs."""
        return bool(self._earlier_paths(name))

    def earlier(self, name: str) -> DataFrame:
        """Read the table's files that remain from earlier runs."""
        return self.spark.read.schema(self._tables[name].schema).parquet(
            *self._earlier_paths(name)
        )

    def last_keys(self, table: Table) -> dict[str, int]:
        """Return the maximum of each serial column (at least 0), scanning only new directories."""
        entry = self._contents(table)
        max_keys = {name: entry.last_keys.get(name, 0) for name in table.serials}
        unscanned = self._parts_in(table, entry.unscanned)
        if unscanned:
            (row,) = self._scan(table, unscanned).groupBy().max(*max_keys).collect()
            max_keys = {
                name: max(max_keys[name], value or 0)
                for name, value in zip(max_keys, row)
            }
        entry.last_keys, entry.unscanned = max_keys, []
        return max_keys

    def _write(self, table: Table, rows: DataFrame, entry: _TableManifest) -> DataFrame:
        folder = f"{table.name}/{uuid.uuid4().hex}"
        (path,) = self._paths([folder])
        self._made.append(path)
        table.conform(rows).write.option("compression", PARQUET_CODEC).parquet(path)
        stored = self._scan(table, [folder])
        if entry.parts and stored.isEmpty():
            self._files.remove(path)
            return table.empty(self.spark)
        self.written.setdefault(table, []).append(folder)
        entry.parts.append(folder)
        if table.serials:
            entry.unscanned.append(folder)
        self._tables[table.name] = entry
        return stored

    def _take_out(self, table: Table, parts: Collection[str]) -> DataFrame:
        """Remove ``parts`` from this release's manifest and return their rows."""
        entry = self._contents(table)
        parent_dirs = {dirname(part) for part in parts}.intersection(entry.parts)
        expanded = (
            set(entry.parts)
            .difference(parent_dirs)
            .union(self._data_files(parent_dirs))
        )
        entry.parts = sorted(expanded.difference(parts))
        return self._scan(table, parts)

    def _earlier_paths(self, name: str) -> list[str]:
        created_paths = set(self._made)
        return [
            path
            for path in self.paths_of(name)
            if not {path, dirname(path)} & created_paths
        ]

    def _parts_in(self, table: Table, folders: Collection[str]) -> list[str]:
        folder_set = set(folders)
        return [
            part
            for part in self._contents(table).parts
            if {part, dirname(part)} & folder_set
        ]

    def _data_files(self, parts: Collection[str]) -> dict[str, int]:
        if not parts:
            return {}
        listing = self.spark.read.load(self._paths(parts), "binaryFile").select(
            "path", "length"
        )
        return {_relative_path(path): size for path, size in listing.collect()}

    def _visible_state(self) -> tuple[dict, dict]:
        return dict(self.marks), {
            name: list(entry.parts) for name, entry in self._tables.items()
        }

    def _discard(self) -> None:
        for path in self._made:
            self._files.remove(path)

    def _publish(self, manifest_path: str) -> None:
        tables = {name: asdict(entry) for name, entry in self._tables.items()}
        temp_path = f"{manifest_path}.{uuid.uuid4().hex}.draft"
        self._made.append(temp_path)
        self._files.write_text(
            temp_path, json.dumps({"marks": self.marks, "tables": tables})
        )
        if not self._files.rename(temp_path, manifest_path):
            self._discard()
            raise ConcurrentRunError(f"{manifest_path} was published by another run")


class Store:
    """A storage location that holds a set of tables and their releases."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self.files = HadoopFileSystem(spark)
        self._last_seen = 0

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> Store:
        """Create an empty store in the cluster's shared scratch directory."""
        return cls(spark, new_folder(spark, label))

    def release(self, version: int | None = None) -> Release:
        """Return the given release, or the latest by default. Release 0 is the empty store."""
        version = self._latest_number() if version is None else version
        return Release(self, version, self._document(version))

    def read(self, table: Table) -> DataFrame:
        return self.release().read(table)

    @contextmanager
    def run(self) -> Iterator[Run]:
        """Open a transaction that publishes its writes on success and rolls back on failure.

        Staging and other intermediate tables created in the block are dropped either way.
        """
        latest_version = self._latest_number()
        run = Run(self, latest_version + 1, self._document(latest_version))
        initial_state = run._visible_state()
        try:
            with scratch_scope(self.spark):
                yield run
        except BaseException:
            run._discard()
            raise
        if run._visible_state() != initial_state:
            run._publish(self._release_path(run.number))

    def _latest_number(self) -> int:
        """Return the latest release number, probing from the cached one to avoid relisting."""
        version = self._last_seen
        if not version or not self.files.exists(self._release_path(version)):
            name = self.files.last_name(f"{self.location}/_releases/*.json")
            version = int(name.removesuffix(".json")) if name else 0
        while self.files.exists(self._release_path(version + 1)):
            version += 1
        self._last_seen = version
        return version

    def _release_path(self, version: int) -> str:
        return f"{self.location}/_releases/{version:010d}.json"

    def _document(self, version: int) -> dict:
        if version == 0:
            return {"marks": {}, "tables": {}}
        return json.loads(self.files.read_text(self._release_path(version)))


def _relative_path(data_file: str) -> str:
    """Return a data file's path as ``<table>/<folder>/<file>``."""
    return "/".join(data_file.split("/")[-3:])
