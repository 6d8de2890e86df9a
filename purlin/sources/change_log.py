"""Parquet tables updated through atomic, incremental commits."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from purlin.sources.files import Location
from purlin.workspace import run_concurrently

COMMITS_PER_MERGE = 16
# In append-only tables, commits of at least this size are excluded from incremental compaction.
COMPACTION_LIMIT_BYTES = 64 * 2**30
# How long superseded commits are retained after compaction so in-flight readers can finish.
GRACE_SECONDS = 60 * 60

_COMMIT_MARKERS_DIR = "_commits"


class Commit:
    """A multi-table commit covering the commit numbers ``first`` through ``number``."""

    def __init__(self, spark: SparkSession, root: str, first: int, number: int):
        self._spark = spark
        self._root = root
        self._number = number
        self.schemas: dict[str, StructType] = {}
        self.name = f"{number:012d}-{first:012d}-{uuid.uuid4().hex}"

    def folder(self, table: str) -> str:
        """Return the path of this commit's data for a table."""
        return f"{self._root}/{table}/{self.name}"

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table and return them read back from storage."""
        folder = self.folder(table)
        versioned_df = rows.withColumn("_commit", F.lit(self._number).cast("long"))
        versioned_df.write.parquet(folder)
        self.schemas[table] = versioned_df.schema
        return self._spark.read.schema(rows.schema).parquet(folder)

    def write_all(
        self, tables: Mapping[str, DataFrame], *, first_alone: bool = False
    ) -> None:
        """Append rows to several tables concurrently.

        ``first_alone`` writes the first table before the rest. Set it when the tables share a cache
        that is not yet materialized, or concurrent writes may each compute it.
        """
        names = list(tables)
        for group in (names[:1], names[1:]) if first_alone else (names,):
            run_concurrently(
                self._spark, lambda table: self.write(table, tables[table]), group
            )

    def publish(self) -> None:
        """Create the commit marker, making the written data visible to readers."""
        Location(self._spark, self.folder(_COMMIT_MARKERS_DIR)).mark()

    def withdraw(self) -> None:
        """Delete the commit marker and the data folders created by this instance."""
        for table in (_COMMIT_MARKERS_DIR, *self.schemas):
            Location(self._spark, self.folder(table)).remove()


class ChangeLog:
    """A group of tables under one root, supporting a single writer at a time.

    A commit writes its rows to ``<root>/<table>/<commit>`` and then creates a marker in
    ``<root>/_commits``. Readers only use folders that have a marker, so commits are atomic across
    tables and an interrupted job leaves the tables unchanged.

    With a ``key``, each row committed to the ``index`` table supersedes all earlier rows with that
    key, in every table that has the key column. This supports upserts, deletes and replacing a
    parent's child rows. Without a key, the tables are append-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: str | None = None,
        index: str | None = None,
    ):
        self.spark = spark
        self.root = root
        self.key = key
        self.index = index
        self._own: dict[str, Commit] = {}
        self._merged: list[tuple[float, Commit]] = []
        self._sizes: dict[str, int] = {}

    @contextmanager
    def commit(
        self, number: int | None = None, snapshot: bool = False
    ) -> Iterator[Commit]:
        """Yield a commit and publish it on success. A snapshot replaces all earlier rows."""
        number = self.last_number() + 1 if number is None else number
        commit = Commit(self.spark, self.root, 0 if snapshot else number, number)
        yield commit
        self._publish(commit)

    def commits(self) -> list[str]:
        """Return the active commits (those not superseded by another), oldest first."""
        active_commits: list[str] = []
        for name in sorted(
            self._names(_COMMIT_MARKERS_DIR),
            key=lambda name: (-_number(name), _parse_first_commit_number(name)),
        ):
            if not active_commits or _number(name) < _parse_first_commit_number(
                active_commits[-1]
            ):
                active_commits.append(name)
        return active_commits[::-1]

    def last_number(self) -> int:
        """Return the latest commit number, or -1 if there are no commits."""
        return max(map(_number, self.commits()), default=-1)

    def has(self, table: str) -> bool:
        """Return whether any active commit has written to the table."""
        return bool(self._folders(table, self.commits()))

    def read(self, table: str) -> DataFrame:
        """Read the table's current snapshot. Later commits do not affect the returned DataFrame."""
        return self._read(table, self.commits())

    def compact(self) -> None:
        """Compact all commits into one so that reads need no join."""
        if len(commits := self.commits()) > 1:
            self._merge(commits)

    def merge_small_commits(self) -> None:
        """Compact small commits to keep the commit count low. Call this after every commit.

        A commit is only rewritten together with later commits whose total size is at least its own.
        Sizes therefore decrease geometrically from the oldest commit, and each row is rewritten a
        logarithmic number of times.
        """
        commits = self.commits()
        later_bytes = 0
        merge_count = 0
        for position, name in enumerate(reversed(commits), 1):
            size = self._size(name)
            if size >= COMPACTION_LIMIT_BYTES and not self.key:
                break
            merge_count = position if size <= later_bytes else merge_count
            later_bytes += size
        if merge_count >= COMMITS_PER_MERGE:
            self._merge(commits[-merge_count:])
        while self._merged and time.monotonic() - self._merged[0][0] >= GRACE_SECONDS:
            self._merged.pop(0)[1].withdraw()

    def unused_paths(self) -> list[str]:
        """List paths of superseded and incomplete commits, safe to delete while no job runs."""
        active_commits = set(self.commits())
        return [
            f"{self.root}/{table}/{name}"
            for table in (_COMMIT_MARKERS_DIR, *self._tables())
            for name in self._names(table)
            if name not in active_commits
        ]

    def _publish(self, commit: Commit) -> None:
        commit.publish()
        self._own[commit.name] = commit

    def _read(self, table: str, commits: list[str]) -> DataFrame:
        folders = self._folders(table, commits)
        if not folders:
            raise FileNotFoundError(
                f"Nothing has been committed to {self.root}/{table}"
            )
        # Without an explicit schema, Spark runs a job to infer it from the oldest folder.
        reader = self.spark.read
        oldest_commit = self._own.get(folders[0].rpartition("/")[2])
        if oldest_commit and table in oldest_commit.schemas:
            reader = reader.schema(oldest_commit.schemas[table])
        df = reader.parquet(*folders)
        if self.key in df.columns and (
            later_index_folders := self._folders(self.index, commits[1:])
        ):
            keys_df = self.spark.read.schema(
                df.select(self.key, "_commit").schema
            ).parquet(*later_index_folders)
            is_superseded = F.expr(f"{self.key} = _key AND _commit < _replaced_in")
            df = df.join(
                keys_df.toDF("_key", "_replaced_in"), is_superseded, "left_anti"
            )
        return df.drop("_commit")

    def _merge(self, commits: list[str]) -> None:
        """Merge the latest commits into one. Only this run's commits are queued for deletion."""
        tables = [table for table in self._tables() if self._folders(table, commits)]
        merged_commit = Commit(
            self.spark,
            self.root,
            _parse_first_commit_number(commits[0]),
            _number(commits[-1]),
        )
        merged_commit.write_all({table: self._read(table, commits) for table in tables})
        self._publish(merged_commit)
        for name in commits:
            self._sizes.pop(name, None)
            if name in self._own:
                self._merged.append((time.monotonic(), self._own.pop(name)))

    def _size(self, commit: str) -> int:
        if commit not in self._sizes:
            folders = (f"{self.root}/{table}/{commit}" for table in self._tables())
            self._sizes[commit] = sum(
                Location(self.spark, folder).size() for folder in folders
            )
        return self._sizes[commit]

    def _tables(self) -> list[str]:
        return [name for name in self._names("") if not name.startswith("_")]

    def _folders(self, table: str, commits: list[str]) -> list[str]:
        existing_names = set(self._names(table)) if commits else set()
        return [
            f"{self.root}/{table}/{name}" for name in commits if name in existing_names
        ]

    def _names(self, folder: str) -> list[str]:
        return Location(self.spark, f"{self.root}/{folder}").names()


def _number(commit: str) -> int:
    return int(commit.split("-")[0])


def _parse_first_commit_number(commit: str) -> int:
    return int(commit.split("-")[1])
