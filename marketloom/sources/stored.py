"""Versioned Parquet tables with atomic commits.

Each write creates a new folder under the table's location. It is committed by adding a numbered manifest to
``_commits`` that lists the folders in the new version. Readers use the latest manifest, which gives them snapshot
isolation: they never see in-progress or aborted writes, and reads of older versions are unaffected.
Concurrent writers are not supported.

On file systems with atomic renames, data is staged in the shared folder and moved into place once complete, so
even a killed job leaves no partial output in the table.
"""

from __future__ import annotations

import dataclasses
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from marketloom.operators.dedup import deduplicate_by_key
from marketloom.operators.skew import estimated_bytes, fits_broadcast, fits_hash_join
from marketloom.operators.summaries import union_by_name
from marketloom.sources.files import Location, UniqueFolder
from marketloom.sources.layout import Layout
from marketloom.sources.workspace import get_shared_folder

log = logging.getLogger(__name__)

# Upserts are stored as patches (merge-on-read). At MAX_PATCHES they are compacted into a single patch, or the
# whole table is rewritten if they have reached MAX_PATCH_SHARE of the base data's size.
MAX_PATCHES = 16
MAX_PATCH_SHARE = 0.25
# Tiered compaction: this many appended folders in one tier are merged into one folder in the next, so the folder
# count and write amplification grow logarithmically with the number of appends.
APPENDS_PER_MERGE = 8
_PATCH, _PATCH_KEY = "_patch", "_patch_key"


@dataclasses.dataclass(frozen=True)
class Commit:
    """One version of a table. Rows in ``patches``, oldest first, replace earlier rows with the same ``key``."""

    number: int = 0
    schema: str = ""
    parts: Sequence[str] = ()
    patches: Sequence[str] = ()
    key: Sequence[str] = ()
    appends: int = 0
    layout: Sequence[Sequence[str]] = ()
    notes: dict[str, Any] = dataclasses.field(default_factory=dict)


class StoredTable:
    """A versioned table stored at ``<folder>/<name>``.

    Writers may attach commit metadata (``notes``), such as the last batch ID applied. It is committed atomically
    with the data, so an interrupted job knows exactly where to resume. The ``layout`` is committed too, and later
    writers inherit it unless they override it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, name: str, layout: Layout | None = None
    ) -> None:
        self.spark = spark
        self.name = name
        self.location = Location(spark, f"{folder}/{name}")
        self._layout = layout
        self._known: Commit | None = None

    def version(self) -> int:
        """Return the latest commit number, or 0 if nothing has been committed."""
        return self._latest().number

    def exists(self) -> bool:
        return self.version() > 0

    def notes(self) -> dict[str, Any]:
        return self._latest().notes

    def read(self) -> DataFrame:
        return self._merged(self._existing())

    def read_with_replaced(self) -> DataFrame:
        """Scan the table without merging patches, including rows superseded by upserts since the last full rewrite."""
        commit = self._existing()
        return self._scan(commit, [*commit.parts, *commit.patches])

    def replace(
        self,
        rows: DataFrame,
        check: Callable[[DataFrame], dict] | None = None,
        **notes: Any,
    ) -> StoredTable:
        """Overwrite the table with ``rows``.

        ``check`` validates the written rows before they are committed. It returns additional commit metadata, or
        raises to abort the write and leave the table unchanged.
        """
        return self._commit(
            rows, lambda _, folder: Commit(parts=[folder], notes=notes), check
        )

    def append(self, rows: DataFrame, **notes: Any) -> StoredTable:
        previous = self._latest()
        if previous.patches:
            raise ValueError(f"{self.name} is kept by key; upsert the rows instead")
        merge_start, count = len(previous.parts), previous.appends + 1
        while count % APPENDS_PER_MERGE == 0:
            merge_start, count = (
                merge_start - (APPENDS_PER_MERGE - 1),
                count // APPENDS_PER_MERGE,
            )
        if merge_start < len(previous.parts):
            rows = rows.unionByName(self._scan(previous, previous.parts[merge_start:]))

        def build_append_commit(_: Commit, folder: str) -> Commit:
            return Commit(
                parts=[*previous.parts[:merge_start], folder],
                appends=previous.appends + 1,
                notes=previous.notes | notes,
            )

        return self._commit(rows, build_append_commit)

    def upsert(self, rows: DataFrame, key: Sequence[str], **notes: Any) -> StoredTable:
        """Upsert ``rows``, replacing all existing rows with a matching ``key``. Only ``rows`` are written."""
        if not self.exists():
            return self.replace(rows, **notes)
        if len(self._latest().patches) >= MAX_PATCHES:
            self._fold_patches()

        def build_upsert_commit(previous: Commit, folder: str) -> Commit:
            return Commit(
                parts=previous.parts,
                patches=[*previous.patches, folder],
                key=key,
                notes=previous.notes | notes,
            )

        return self._commit(rows, build_upsert_commit)

    def compact(self) -> StoredTable:
        """Rewrite the table into a single folder, preserving its rows and commit metadata."""
        return self.replace(self.read(), **self.notes())

    def only_folder(self) -> Location:
        """Return the single Parquet folder of a freshly overwritten or compacted table, for external readers."""
        commit = self._existing()
        if commit.patches or len(commit.parts) > 1:
            raise ValueError(
                f"{self.name} is made of several folders; compact it first"
            )
        return self.location / commit.parts[0]

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from older versions and aborted writes. Retention is left to the caller."""
        commit = self._latest()
        unused = set(self.location.names()) - {
            "_commits",
            *commit.parts,
            *commit.patches,
        }
        return sorted(f"{self.location.path}/{name}" for name in unused)

    def _fold_patches(self) -> None:
        commit = self._latest()
        base = self._scan(commit, commit.parts)
        patches = self._patches(commit)
        if estimated_bytes(patches) >= MAX_PATCH_SHARE * estimated_bytes(base):
            self.compact()
        else:
            self._commit(
                _get_latest_records(patches, commit.key),
                lambda previous, folder: dataclasses.replace(
                    previous, patches=[folder]
                ),
            )

    def _commit(
        self,
        rows: DataFrame,
        build_commit: Callable[[Commit, str], Commit],
        check: Callable[[DataFrame], dict] | None = None,
    ) -> StoredTable:
        previous = self._latest()
        folder = self.location.new_folder(f"v{previous.number + 1:06d}")
        fields = {
            "number": previous.number + 1,
            "schema": rows.schema.json(),
            "layout": self._layout or previous.layout,
        }
        commit = dataclasses.replace(build_commit(previous, folder.name), **fields)
        try:
            self._write(rows, commit, folder)
            if check:
                commit = dataclasses.replace(
                    commit, notes=commit.notes | check(self._merged(commit))
                )
        except BaseException:
            folder.discard()
            raise
        self._commit_file(commit.number).create_text(
            json.dumps(dataclasses.asdict(commit))
        )
        self._known = commit
        log.info("stored version %d of %s", commit.number, self.location.path)
        return self

    def _write(self, rows: DataFrame, commit: Commit, folder: UniqueFolder) -> None:
        shared_folder = Location(self.spark, get_shared_folder(self.spark))
        write_folder = (
            shared_folder.new_folder("marketloom-draft")
            if shared_folder.can_move_to(folder)
            else folder
        )
        try:
            Layout(*commit.layout).write(
                rows, write_folder.path, across_files=not commit.patches
            )
        except BaseException:
            write_folder.discard()
            raise
        if write_folder is not folder:
            write_folder.move_to(folder)

    def _commit_file(self, number: int) -> Location:
        return self.location / f"_commits/{number:06d}.json"

    def _latest(self) -> Commit:
        if self._known is None or self._commit_file(self._known.number + 1).exists():
            names = (self.location / "_commits").names()
            number = max(
                (
                    int(name.removesuffix(".json"))
                    for name in names
                    if name.endswith(".json")
                ),
                default=0,
            )
            self._known = (
                Commit(**json.loads(self._commit_file(number).read_text()))
                if number
                else Commit()
            )
        return self._known

    def _existing(self) -> Commit:
        commit = self._latest()
        if not commit.number:
            raise FileNotFoundError(f"no table has been stored at {self.location.path}")
        return commit

    def _scan(self, commit: Commit, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(json.loads(commit.schema))
        return self.spark.read.schema(schema).parquet(
            *(f"{self.location.path}/{name}" for name in folders)
        )

    def _patches(self, commit: Commit) -> DataFrame:
        numbered = enumerate(commit.patches)
        return union_by_name(
            self._scan(commit, [name]).withColumn(_PATCH, lit(number))
            for number, name in numbered
        )

    def _merged(self, commit: Commit) -> DataFrame:
        base = self._scan(commit, commit.parts)
        if not commit.patches:
            return base
        # Wrap the key columns in a struct to make the join null-safe.
        patches = self._patches(commit)
        key = struct(*commit.key).alias(_PATCH_KEY)
        upserted_keys = patches.select(key)
        if fits_hash_join(patches) and not fits_broadcast(upserted_keys):
            # A shuffled hash join on the small set of upserted keys avoids sorting and spilling the whole table.
            upserted_keys = upserted_keys.hint("shuffle_hash")
        unchanged_rows = (
            base.select("*", key)
            .join(upserted_keys, _PATCH_KEY, "left_anti")
            .drop(_PATCH_KEY)
        )
        return unchanged_rows.unionByName(_get_latest_records(patches, commit.key))


def _get_latest_records(patches: DataFrame, key: Sequence[str]) -> DataFrame:
    return deduplicate_by_key(patches, key, [_PATCH]).drop(_PATCH)
