"""Incrementally maintain a landing folder's eight tables, processing only the changed files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from purlin.operators.deliveries import PRECEDENCE, as_initial_load, effective_changes
from purlin.operators.flatten import TableSpec
from purlin.operators.staging import has_json_suffix
from purlin.schema import TYPED_DOCUMENT_SCHEMA
from purlin.sources.change_log import ChangeLog
from purlin.sources.datasets import read_landed_files, table
from purlin.sources.documents import StoredStagingResults, stage_typed
from purlin.tables import PLANE_TABLE, TABLES
from purlin.workspace import new_temp_path, run_concurrently

_FILES_TABLE = "files"
_VERSION_COLUMNS = ("file_name", *PRECEDENCE)


class IncrementalTables:
    """Stored tables that track the source file of every row.

    A batch writes the rows of its changed files and supersedes their earlier rows, atomically
    across all tables. Identical rows from different files are deduplicated on read, so a row
    remains while any current file produces it. Call ``log.compact()`` periodically for fast reads.
    """

    def __init__(
        self, spark: SparkSession, root: str, tables: Sequence[TableSpec] = TABLES
    ):
        self.log = ChangeLog(spark, root, key="file_name", index=_FILES_TABLE)
        self.tables = tables

    def load(self, files: DataFrame) -> None:
        """Run a full load of a landing folder, replacing any existing data."""
        self._store(as_initial_load(files).filter(has_json_suffix()), snapshot=True)

    def apply(self, deliveries: DataFrame) -> None:
        """Apply a batch. Deliveries older than one already applied are skipped before parsing."""
        json_deliveries = deliveries.filter(has_json_suffix()).select(
            *_VERSION_COLUMNS, "file_text"
        )
        self._store(
            effective_changes(json_deliveries, self.files().select(*_VERSION_COLUMNS)),
            snapshot=False,
        )

    def files(self) -> DataFrame:
        """Return the latest version, status and typed document (if any) of every file seen."""
        return self.log.read(_FILES_TABLE)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table. The result is identical to a full load of the current folder."""
        return spec.merge(self.log.read(spec.name).drop("file_name"))

    def _store(self, versions: DataFrame, snapshot: bool) -> None:
        files = stage_typed(versions).selectExpr(
            *_VERSION_COLUMNS, "status", *TYPED_DOCUMENT_SCHEMA.names
        )
        with self.log.commit(snapshot=snapshot) as commit:
            schema = commit.write(_FILES_TABLE, files).schema
            staged = StoredStagingResults(
                self.log.spark, commit.folder(_FILES_TABLE), schema
            )

            def write_table(spec: TableSpec) -> None:
                commit.write(spec.name, spec.adding("file_name").clean_rows(staged))

            run_concurrently(self.log.spark, write_table, self.tables)


def incremental_load(
    spark: SparkSession, data_dir: str, second_batch_from: str = "2024-07-08T00:00:00Z"
) -> DataFrame:
    """Load the landing folder, apply its deliveries in two batches, and return the plane table."""
    tables = IncrementalTables(spark, new_temp_path(spark, "incremental"))
    tables.load(read_landed_files(spark, data_dir))
    deliveries = table(spark, data_dir, "roof_deliveries")
    in_first_batch = deliveries["received_at"] < second_batch_from
    tables.apply(deliveries.filter(in_first_batch))
    tables.apply(deliveries.filter(~in_first_batch))
    return tables.read(PLANE_TABLE)
