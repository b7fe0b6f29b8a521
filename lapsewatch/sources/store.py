"""Output tables with atomic commits.

Every write goes to a new numbered folder inside the table's folder and is committed only once Spark
has written its `_SUCCESS` marker there::

    members/000001.full/            full snapshot
    members/000002.upsert-msno/     rows upserted by msno
    logs/000007.append.batch-6/     rows appended by micro-batch 6 of a stream
    logs/000016.compacted/          all earlier commits, compacted into one

Readers start at the latest committed `full` or `compacted` folder. An interrupted write therefore leaves
the table unchanged, and nothing is ever overwritten or deleted. Concurrent writers are not supported.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import (
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F

from lapsewatch.sources.folders import glob_paths
from lapsewatch.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

# The number of active commits at which a table is due for compaction.
COMPACT_AFTER = 16

_COMMIT_GLOB = "[0-9]" * 6 + "*.{full,compacted,append,append.batch-*,upsert-*}"
_APPLIED_FILES = "_applied_files"
_MAX_LOGGED_ROWS = 50


@dataclass(frozen=True, order=True)
class _Commit:
    number: int
    folder: str
    kind: str
    key: tuple[str, ...]
    batch: int | None

    @property
    def is_whole(self) -> bool:
        return self.kind in ("full", "compacted")

    @classmethod
    def at(cls, folder: str) -> "_Commit":
        number, action, *batch = folder.rsplit("/", 1)[1].split(".")
        kind, *key = action.split("-")
        batch_id = int(batch[0].removeprefix("batch-")) if batch else None
        return cls(int(number), folder, kind, tuple(key), batch_id)


class StoredTable:
    """A table that supports atomic replace, append and upsert.

    Two mechanisms make retries idempotent. A write that passes `batch` is committed once per batch
    id. A write that passes `files`, a DataFrame with a `file_name` column, records those files as
    applied in the same commit, and `unapplied` skips them from then on.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._schema = None

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._finished())

    def was_started(self) -> bool:
        """Return whether any write has started, which distinguishes a table from a folder of plain files."""
        return bool(self._started())

    def read(self) -> DataFrame:
        """Read the current snapshot. The DataFrame stays valid across later commits."""
        commits = self._current()
        upserts = [commit for commit in commits if commit.key]
        base_commits = [commit for commit in commits if not commit.key]
        if not upserts:
            return self._scan(base_commits)
        key = list(upserts[-1].key)
        changes_df = self._scan(upserts)
        if len(upserts) > 1:
            latest_first_window = Window.partitionBy(*key).orderBy(F.desc("_commit"))
            commit_number = F.expr(
                "int(split_part(split_part(_metadata.file_path, '/', -2), '.', 1))"
            )
            changes_df = (
                changes_df.withColumn("_commit", commit_number)
                .withColumn("_place", F.row_number().over(latest_first_window))
                .filter("_place = 1")
                .drop("_commit", "_place")
            )
        if not base_commits:
            return changes_df
        return changes_df.unionByName(
            self._scan(base_commits).join(self._scan(upserts), key, "left_anti")
        )

    def replace(self, rows: DataFrame, *, files: DataFrame | None = None) -> DataFrame:
        """Replace the table's contents with `rows`, and return the written rows."""
        return self._write_rows("full", rows, files, None)

    def append(
        self,
        rows: DataFrame,
        *,
        files: DataFrame | None = None,
        batch: int | None = None,
    ) -> DataFrame:
        """Append `rows`, and return the written rows."""
        return self._write_rows("append", rows, files, batch)

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        *,
        files: DataFrame | None = None,
        batch: int | None = None,
    ) -> DataFrame:
        """Upsert `rows` by `key`, and return the written rows. Keys must be unique and non-null."""
        self.compact_if_due()
        return self._write_rows("-".join(["upsert", *key]), rows, files, batch)

    def replace_with(
        self,
        writer: DataFrameWriter,
        pre_write_hook: Callable[[str], None] | None = None,
    ) -> str:
        """Replace the table with the output of `writer`, and return the commit folder.

        `pre_write_hook` is called with that folder first, to write extra data as part of the same commit.
        """
        return self._commit("full", writer, pre_write_hook)

    def compact_if_due(
        self, reducer: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Compact the table once it has `COMPACT_AFTER` active commits, applying `reducer` to its rows."""
        if self.exists() and len(self._current()) >= COMPACT_AFTER:
            self._write_rows(
                "compacted", reducer(self.read()), self.applied_files(), None
            )

    def newest_folder(self) -> str:
        """Return the folder of the latest commit."""
        return self._current()[-1].folder

    def superseded_folders(self) -> list[str]:
        """Return the folders that new readers no longer need, for a retention policy to delete."""
        base_version = self._current()[0].number
        return [
            commit.folder for commit in self._started() if commit.number < base_version
        ]

    def applied_files(self) -> DataFrame | None:
        """Return the rows recorded through `files`, or None if there are none."""
        if not self.exists():
            return None
        active_folders = {commit.folder for commit in self._current()}
        all_parts = glob_paths(
            self.spark, f"{self.path}/{_COMMIT_GLOB}/{_APPLIED_FILES}/part-*"
        )
        active_parts = [
            part for part in all_parts if part.rsplit("/", 2)[0] in active_folders
        ]
        return self.spark.read.parquet(*active_parts) if active_parts else None

    def unapplied(self, lines: DataFrame) -> DataFrame:
        """Return the rows of `lines` whose `file_name` has not been applied to this table."""
        applied_df = self.applied_files()
        return (
            lines
            if applied_df is None
            else lines.join(applied_df, "file_name", "left_anti")
        )

    def version(self) -> int:
        """Return the number of the latest commit."""
        return self._current()[-1].number

    def written_since(self, version: int) -> DataFrame | None:
        """Return the rows committed after `version`, or None if there are no such commits.

        Compactions change no rows and are ignored. If retention has deleted a needed commit, scan all active commits.
        """
        new_commits = [commit for commit in self._finished() if commit.number > version]
        is_complete = {commit.number for commit in self._started()} >= set(
            range(version + 1, self.version())
        )
        commits = (
            [commit for commit in new_commits if commit.kind != "compacted"]
            if is_complete
            else self._current()
        )
        return self._scan(commits) if commits else None

    def appended_folders(self) -> str:
        """Return a glob pattern matching the committed folders of an append-only table."""
        commits = self._finished()
        if any(commit.kind != "append" for commit in commits[1:]) or commits[
            0
        ].kind not in ("append", "full"):
            raise ValueError(
                f"Rows of {self.path} have been replaced or rewritten, so a stream cannot follow it."
            )
        return f"{self.path}/{{{','.join(commit.folder.rsplit('/', 1)[1] for commit in commits)}}}"

    def _write_rows(
        self, label: str, rows: DataFrame, files: DataFrame | None, batch: int | None
    ) -> DataFrame:
        self._schema = rows.schema
        if batch is not None:
            if batch_commits := [
                commit for commit in self._finished() if commit.batch == batch
            ]:
                return self._scan(batch_commits)
            label = f"{label}.batch-{batch}"

        def record_files(folder: str) -> None:
            files.write.parquet(f"{folder}/{_APPLIED_FILES}")

        folder = self._commit(
            label, rows.write.format("parquet"), None if files is None else record_files
        )
        return self._scan([_Commit.at(folder)])

    def _commit(
        self,
        label: str,
        writer: DataFrameWriter,
        pre_write_hook: Callable[[str], None] | None,
    ) -> str:
        next_version = max((commit.number for commit in self._started()), default=0) + 1
        folder = f"{self.path}/{next_version:06d}.{label}"
        if pre_write_hook:
            pre_write_hook(folder)
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("append" if pre_write_hook else "errorifexists").save(folder)
        return folder

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        reader = (
            self.spark.read
            if self._schema is None
            else self.spark.read.schema(self._schema)
        )
        rows = reader.parquet(*(commit.folder for commit in commits))
        self._schema = rows.schema
        return rows

    def _started(self) -> list[_Commit]:
        return sorted(
            map(_Commit.at, glob_paths(self.spark, f"{self.path}/{_COMMIT_GLOB}"))
        )

    def _finished(self) -> list[_Commit]:
        markers = glob_paths(self.spark, f"{self.path}/{_COMMIT_GLOB}/_SUCCESS")
        return sorted(
            _Commit.at(marker.removesuffix("/_SUCCESS")) for marker in markers
        )

    def _current(self) -> list[_Commit]:
        commits = self._finished()
        if not commits:
            raise FileNotFoundError(f"No finished table at {self.path}")
        base_index = max(
            (index for index, commit in enumerate(commits) if commit.is_whole),
            default=0,
        )
        return commits[base_index:]


class Store:
    """A job's output folder. Defaults to a new folder in the shared scratch space."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/") if path else new_scratch_path(spark)

    def table(self, name: str) -> StoredTable:
        """Return the named table, which may not exist yet."""
        return StoredTable(self.spark, f"{self.path}/{name}")

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace the named table, and return the written rows."""
        return self.table(name).replace(rows)

    def report(self, name: str, rows: DataFrame) -> DataFrame:
        """Publish a human-readable report table and log its first rows."""
        published_df = self.publish(name, rows)
        log_rows(name, published_df)
        return published_df


def load_parts(spark: SparkSession, reader: DataFrameReader, path: str) -> DataFrame:
    """Load the `part-*` files of a stored table's latest commit, or any other path or glob pattern."""
    table = StoredTable(spark, path)
    return (
        reader.load(table.newest_folder(), pathGlobFilter="part-*")
        if table.was_started()
        else reader.load(path)
    )


def log_rows(title: str, rows: DataFrame) -> None:
    """Log the first rows of a report at INFO level. No Spark action runs if that level is disabled."""
    if log.isEnabledFor(logging.INFO):
        for row in rows.take(_MAX_LOGGED_ROWS):
            log.info("%s: %s", title, row.asDict())
