"""A keyed, merge-on-read Parquet table that supports upserts and deletes without a full rewrite."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tastemesh.operators.joins import filter_by_any_id, skew_join
from tastemesh.sources.location import Location

# After this many deltas, the next merge compacts them into one. The whole table is rewritten only
# once they reach half the size of the snapshot.
MAX_CHANGE_FOLDERS = 8

# Maximum number of ids to look up via Parquet page indexes. More would read most pages anyway.
MAX_LOOKUP_IDS = 500

_ROWS_PER_PAGE = 1000
# Parquet pushes down IN lists up to this size value by value, but longer ones only as a range.
_IDS_PER_LIST = 10
_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_FOLDED = "folded"
_METADATA_FILE = "_table.json"
# Deltas without this column are insert-only and contain only new keys.
_TOMBSTONE_COLUMN = "_deleted"


class VersionedTable:
    """A table of numbered, immutable version directories: a full snapshot followed by deltas.

    Each write commits one new version, so a failure leaves the last committed state readable, and a
    DataFrame from `read` is unaffected by later merges. Keys must not be null.

    A version stores one copy of its rows per lookup key in `sought_by` (default: the first key).
    Each file is sorted by that column, so looking up a few ids reads only the matching pages.
    """

    def __init__(
        self,
        location: Location,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        sought_by: Sequence[str] = (),
    ) -> None:
        self.location = location
        self.keys = list(keys)
        self.partition_by = list(partition_by)
        self.sought_by = list(sought_by) or self.keys[:1]

    def exists(self) -> bool:
        return any(
            (self.location / n).is_complete()
            for n in reversed(self.location.children())
        )

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._current(self.sought_by[0], lit(True))

    def seek(self, column: str, ids: DataFrame) -> DataFrame | None:
        """Return current rows matching `ids` on a `sought_by` column, or None for too many ids."""
        id_list = sorted(
            row[0] for row in ids.dropna().distinct().take(MAX_LOOKUP_IDS + 1)
        )
        if len(id_list) > MAX_LOOKUP_IDS:
            return None
        chunks = (
            id_list[i : i + _IDS_PER_LIST]
            for i in range(0, len(id_list), _IDS_PER_LIST)
        )
        return self._current(
            column, reduce(or_, map(col(column).isin, chunks), lit(False))
        )

    def lookup(self, rows: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in `rows`."""
        candidates = self.seek(self.sought_by[0], rows.select(self.sought_by[0]))
        stored = self.read() if candidates is None else candidates
        return stored.join(rows.select(self.keys), self.keys, "left_semi")

    def naming_any(self, ids: Mapping[str, DataFrame]) -> DataFrame:
        """Return the current rows that match `ids` on any of the given `sought_by` columns."""
        matches = []
        for column, column_ids in ids.items():
            matches.append(self.seek(column, column_ids))
            if matches[-1] is None:
                return filter_by_any_id(self.read(), ids)
        return reduce(DataFrame.union, matches).distinct()

    def properties(self) -> dict[str, Any]:
        """Return the table properties set by the last `replace`."""
        return self._describe(self._live_folders()[0])["properties"]

    def replace(
        self, rows: DataFrame, properties: Mapping[str, Any] | None = None
    ) -> None:
        """Overwrite the table with `rows`."""
        self._write(_SNAPSHOT, rows, "", properties)

    def merge(
        self, upserts: DataFrame, deletes: DataFrame | None = None, label: str = ""
    ) -> None:
        """Atomically apply `upserts` and delete the keys in `deletes`.

        Each key may occur at most once. A merge whose `label` was already applied is skipped, which
        makes read-modify-write updates, such as incrementing a count, idempotent.
        """
        if not self.exists():
            self._write(_SNAPSHOT, upserts, label)
            return
        same_label = (
            n for n in self.location.children() if n.split("-", 2)[2:] == [label]
        )
        if any((self.location / name).is_complete() for name in same_label):
            return
        changes = upserts.withColumn(_TOMBSTONE_COLUMN, lit(False))
        if deletes is not None:
            tombstones = deletes.select(*self.keys, lit(True).alias(_TOMBSTONE_COLUMN))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._add_changes(changes, label)

    def insert_new(self, rows: DataFrame) -> None:
        """Insert the rows whose key does not exist yet. Reading them back requires no join."""
        self._add_changes(
            rows.join(self.lookup(rows), self.keys, "left_anti"), label=""
        )

    def expunge(self, column: str, ids: DataFrame) -> None:
        """Purge the rows that match `ids` on `column`, if any, by writing a new snapshot.

        A regular delete only writes a tombstone. After a purge, no active version has the rows.
        """
        rows = self.read()
        if not skew_join(rows, ids, column, "left_semi").isEmpty():
            remaining = skew_join(rows, ids, column, "left_anti").select(rows.columns)
            self.replace(remaining, self.properties())

    def superseded_folders(self) -> list[str]:
        """Return the obsolete paths that new readers no longer need. Cleanup is up to the owner."""
        active = self._live_folders()
        return [
            f"{self.location}/{n}"
            for n in self.location.complete_children()
            if n not in active
        ]

    def _live_folders(self) -> list[str]:
        """List the latest snapshot, the latest compacted delta after it, and any newer deltas."""
        active, is_compacted = [], False
        for name in reversed(self.location.children()):
            kind = name.split("-")[1]
            if (kind == _SNAPSHOT or not is_compacted) and (
                self.location / name
            ).is_complete():
                active.insert(0, name)
                is_compacted = kind == _FOLDED
                if kind == _SNAPSHOT:
                    return active
        raise FileNotFoundError(f"no complete table in {self.location}")

    def _current(self, sort_key: str, predicate: Column) -> DataFrame:
        snapshot, *deltas = (
            self._read_folder(n, sort_key).filter(predicate)
            for n in self._live_folders()
        )
        return self._apply(snapshot, deltas)

    def _add_changes(self, changes: DataFrame, label: str) -> None:
        versions = self._live_folders()
        if len(versions) <= MAX_CHANGE_FOLDERS:
            self._write(_CHANGES, changes, label)
            return
        snapshot, *deltas = (
            self._read_folder(name, self.sought_by[0]) for name in versions
        )
        snapshot_bytes, *delta_bytes = (
            (self.location / name).n_bytes() for name in versions
        )
        if 2 * sum(delta_bytes) >= snapshot_bytes:
            rows = self._apply(snapshot, [*deltas, changes])
            self._write(_SNAPSHOT, rows, label, self.properties())
        else:
            upserts = self._apply(snapshot.limit(0), [*deltas, changes])
            changed_keys = reduce(
                DataFrame.union, (rows.select(self.keys) for rows in [*deltas, changes])
            )
            compacted = changed_keys.distinct().join(
                upserts.withColumn(_TOMBSTONE_COLUMN, lit(False)), self.keys, "left"
            )
            self._write(_FOLDED, compacted.fillna(True, _TOMBSTONE_COLUMN), label)

    def _apply(self, snapshot: DataFrame, deltas: Sequence[DataFrame]) -> DataFrame:
        """Apply `deltas` to `snapshot`, dropping tombstones and rows superseded by later deltas."""
        parts, newer_keys = [], None
        for rows in reversed([snapshot, *deltas]):
            visible = (
                rows
                if newer_keys is None
                else rows.join(newer_keys, self.keys, "left_anti")
            )
            if _TOMBSTONE_COLUMN in rows.columns:
                visible = visible.filter(f"NOT {_TOMBSTONE_COLUMN}")
                changed_keys = rows.select(self.keys)
                newer_keys = (
                    changed_keys
                    if newer_keys is None
                    else newer_keys.union(changed_keys)
                )
            parts.append(visible.select(snapshot.columns))
        return reduce(DataFrame.union, parts)

    def _describe(self, name: str) -> dict[str, Any]:
        return (self.location / name / _METADATA_FILE).read_json()

    def _copy(self, version_dir: Location, sort_key: str) -> str:
        return (
            version_dir.path
            if len(self.sought_by) == 1
            else f"{version_dir}/by_{sort_key}"
        )

    def _read_folder(self, name: str, sort_key: str) -> DataFrame:
        schema = StructType.fromJson(self._describe(name)["schema"])
        rows = self.location.spark.read.schema(schema).parquet(
            self._copy(self.location / name, sort_key)
        )
        return rows.select(schema.names)

    def _write(
        self,
        kind: str,
        rows: DataFrame,
        label: str,
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        def write_version(staging: Location) -> None:
            source = rows
            for sort_key in self.sought_by:
                writer = source.sortWithinPartitions(*self.partition_by, sort_key).write
                paged_writer = writer.option(
                    "parquet.page.row.count.limit", _ROWS_PER_PAGE
                )
                paged_writer.partitionBy(self.partition_by).parquet(
                    self._copy(staging, sort_key)
                )
                source = staging.spark.read.schema(rows.schema).parquet(
                    self._copy(staging, sort_key)
                )
            metadata = {
                "schema": rows.schema.jsonValue(),
                "properties": dict(properties or {}),
            }
            (staging / _METADATA_FILE).write_json(metadata)

        version_nos = (int(name.split("-")[0]) for name in self.location.children())
        name = "-".join(
            filter(None, [f"{max(version_nos, default=0) + 1:09d}", kind, label])
        )
        (self.location / name).publish(write_version)
