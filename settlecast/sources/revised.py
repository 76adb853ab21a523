"""Merge-on-read upserts on plain Parquet, using immutable, numbered revision folders.

A *snapshot* folder holds all rows as of its revision; a *changes* folder holds only the rows that
its revision updated, inserted or deleted. A folder is visible only once Spark has committed it, so
an interrupted write leaves the previous revision readable. An upsert writes only the changed rows.

When changes accumulate, the newest are compacted into one folder, along with older folders that
are not much larger. The whole table is rewritten only if that includes the snapshot. Write
amplification is therefore logarithmic, and a few changes never force a rewrite of a large table.
A table supports one writer at a time, which deletes its superseded folders after two compactions.
"""

import math
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import islice, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from settlecast.errors import MissingInputError
from settlecast.sources import storage
from settlecast.sources.buckets import BUCKET, write_bucketed

# Among folders with the same revision, the kind that sorts last takes precedence.
CHANGES = "changes"
MERGED = "merged"
SNAPSHOT = "snapshot"

# Compaction includes an older folder if it is at most this many times the newer ones' total size.
MERGE_RATIO = 2

_KEY_METADATA_FIELD = "is_key"
_REVISION_PATH_PATTERN = re.compile(
    rf".*/(\d+)-({CHANGES}|{MERGED}|{SNAPSHOT})(?:-from-(\d+))?-\w+"
)


class _RevisionFolder(NamedTuple):
    """A folder holding the changes of revisions ``first`` to ``revision``, or a full snapshot."""

    revision: int
    kind: str
    first: int
    path: str


@dataclass(frozen=True)
class VersionedTable:
    """A keyed table at ``path`` that is compacted once it has ``compact_after`` change folders.

    Key columns are marked in the schema metadata, so a reader needs only the path. Without a key,
    upserts are append-only. Setting ``in_buckets`` enables ticker lookups without a full scan.
    """

    spark: SparkSession
    path: str
    key: tuple[str, ...] = ("ticker",)
    compact_after: int = 20
    in_buckets: bool = False
    _written: list[_RevisionFolder] = field(
        default_factory=list, init=False, compare=False
    )

    def latest_revision(self, before: float = math.inf) -> int | None:
        """Return the highest committed revision below ``before``, or None if there is none."""
        return next(
            (f.revision for f in self._newest_first() if f.revision < before), None
        )

    def read(
        self,
        as_of: float = math.inf,
        key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read the table at revision ``as_of`` (default: latest), restricted by ``key_filter``."""
        *change_folders, snapshot = self._in_force(as_of)
        df = key_filter(self.spark.read.parquet(snapshot.path))
        if change_folders:
            changes = key_filter(self._read_changes(df, change_folders))
            key = _get_key_columns(df)
            unchanged = df.join(changes, key, "left_anti") if key else df
            df = _get_current_rows(changes).unionByName(unchanged)
        return df.drop(BUCKET)

    def upserted_since(self, revision: int) -> DataFrame:
        """Return the current rows upserted after ``revision``, without a full table scan."""
        snapshot = self.spark.read.parquet(self._in_force(revision)[-1].path)
        newer_folders = takewhile(
            lambda folder: folder.revision > revision, self._newest_first()
        )
        if folders := [folder for folder in newer_folders if folder.kind != SNAPSHOT]:
            changes = self._read_changes(snapshot, folders).where(
                col("_revision") > revision
            )
            return _get_current_rows(changes).drop(BUCKET)
        return snapshot.where(lit(False)).drop(BUCKET)

    def replace(self, rows: DataFrame, revision: int) -> None:
        """Overwrite the table with ``rows``, unless ``revision`` or a later one is committed."""
        latest = self.latest_revision()
        if latest is None or latest < revision:
            self._commit(rows, revision, SNAPSHOT)

    def upsert(
        self, rows: DataFrame, revision: int, delete_where: Column | None = None
    ) -> None:
        """Upsert ``rows`` by key, unless ``revision`` or a later one is committed.

        Rows matching ``delete_where`` delete their key from the table instead.
        """
        is_deleted = (
            lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        latest = self.latest_revision()
        if latest is None:
            self._commit(rows.where(~is_deleted), revision, SNAPSHOT)
        elif latest < revision:
            changes = _add_change_columns(rows, revision, is_deleted)
            output_df = (
                changes if self.in_buckets else changes.hint("rebalance", *self.key)
            )
            self._commit(output_df, revision, CHANGES)
            if len(folders := self._in_force(revision)) > self.compact_after:
                self._compact(folders)

    def _compact(self, folders: Sequence[_RevisionFolder]) -> None:
        sizes = [storage.get_size_bytes(self.spark, folder.path) for folder in folders]
        n_merged = max(self.compact_after // 2, 2)
        revision = folders[0].revision
        while n_merged < len(folders) and sizes[n_merged] <= MERGE_RATIO * sum(
            sizes[:n_merged]
        ):
            n_merged += 1
        if n_merged == len(folders):
            self._commit(self.read(), revision, SNAPSHOT)
        else:
            snapshot = self.spark.read.parquet(folders[-1].path)
            to_merge = folders[:n_merged]
            changes = _get_latest_changes(self._read_changes(snapshot, to_merge))
            self._commit(changes, revision, MERGED, to_merge[-1].first)

    def _commit(
        self, rows: DataFrame, revision: int, kind: str, first: int | None = None
    ) -> None:
        for column in rows.columns:
            if column in self.key or column in _get_key_columns(rows):
                rows = rows.withMetadata(
                    column, {_KEY_METADATA_FIELD: column in self.key}
                )
        suffix = "" if first is None else f"-from-{first}"
        path = storage.child(
            self.path, f"{revision:08d}-{kind}{suffix}-{uuid.uuid4().hex[:12]}"
        )
        if self.in_buckets:
            write_bucketed(rows, path)
        else:
            rows.write.parquet(path)
        self._written.append(_parse_revision_folder(path))
        if kind != CHANGES:
            self._retire()

    def _retire(self) -> None:
        """Vacuum this writer's old folders, retaining the previous compaction for slow readers."""
        compacted = (
            folder for folder in self._newest_first() if folder.kind != CHANGES
        )
        *_, oldest_retained = islice(compacted, 2)
        retained = {folder[:2] for folder in self._in_force(oldest_retained.revision)}
        for folder in list(self._written):
            if (
                folder.revision < oldest_retained.revision
                and folder[:2] not in retained
            ):
                storage.delete_owned_dir(self.spark, folder.path)
                self._written.remove(folder)

    def _read_changes(
        self, snapshot: DataFrame, folders: Sequence[_RevisionFolder]
    ) -> DataFrame:
        schema = _add_change_columns(snapshot, 0, lit(False)).schema
        return self.spark.read.schema(schema).parquet(
            *(folder.path for folder in folders)
        )

    def _newest_first(self) -> Iterator[_RevisionFolder]:
        """Yield committed folders, newest first. Callers stop early, so a long history is cheap."""
        for path in storage.iter_paths_descending(self.spark, self.path):
            if _REVISION_PATH_PATTERN.fullmatch(path) and storage.is_committed(
                self.spark, path
            ):
                yield _parse_revision_folder(path)

    def _in_force(self, as_of: float) -> list[_RevisionFolder]:
        """Return the change folders up to ``as_of``, newest first, then their base snapshot."""
        folders = []
        pending_starts = set()
        max_revision = as_of
        for folder in self._newest_first():
            if folder.first <= as_of < folder.revision:
                pending_starts.add(folder.first)
            elif folder.revision <= max_revision:
                folders.append(folder)
                pending_starts.discard(folder.first)
                max_revision = folder.first - 1
                if folder.kind == SNAPSHOT and not pending_starts:
                    return folders
        raise MissingInputError(
            f"the table at {self.path} has no committed revision to read"
        )


def _parse_revision_folder(path: str) -> _RevisionFolder:
    revision, kind, first = _REVISION_PATH_PATTERN.fullmatch(path).groups()
    return _RevisionFolder(int(revision), kind, int(first or revision), path)


def _add_change_columns(
    rows: DataFrame, revision: int, is_deleted: Column
) -> DataFrame:
    return rows.withColumns(
        {"_revision": lit(revision).cast("long"), "_deleted": is_deleted}
    )


def _get_key_columns(rows: DataFrame) -> list[str]:
    return [
        column.name
        for column in rows.schema
        if column.metadata.get(_KEY_METADATA_FIELD)
    ]


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    if not _get_key_columns(changes):
        return changes
    latest_change = max_by(struct(*changes.columns), "_revision").alias("_change")
    return (
        changes.groupBy(*_get_key_columns(changes))
        .agg(latest_change)
        .select("_change.*")
    )


def _get_current_rows(changes: DataFrame) -> DataFrame:
    """Return the latest row per key, dropping tombstones and change metadata columns."""
    return (
        _get_latest_changes(changes)
        .where(~col("_deleted"))
        .drop("_revision", "_deleted")
    )
