"""Incrementally sync a staging area with a changed landing folder, leaving no stale copies.

Each run atomically commits only the changed files, superseding their earlier rows. A deleted or
malformed file keeps a tombstone row without text, so later runs know how recent that change was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from purlin.operators.deliveries import PRECEDENCE, as_initial_load, effective_changes
from purlin.operators.staging import has_json_suffix, is_document
from purlin.sources.change_log import ChangeLog
from purlin.sources.datasets import read_landed_files, table
from purlin.sources.documents import StagedDocuments, stage_typed
from purlin.workspace import new_temp_path

_STAGED_TABLE = "staged"


class IncrementalStagingArea:
    """Stored ``stage`` output for the current version of each file, with its ``roof_id``."""

    def __init__(self, spark: SparkSession, root: str):
        self.log = ChangeLog(spark, root, key="file_name", index=_STAGED_TABLE)

    def stage(self, files: DataFrame) -> None:
        """Stage a full landing folder, replacing any existing data."""
        self._commit(as_initial_load(files).filter(has_json_suffix()), snapshot=True)

    def restage(self, deliveries: DataFrame) -> None:
        """Apply deliveries without reading stored text or parsing stale or duplicate deliveries."""
        current_versions = self.outcomes().select("file_name", *PRECEDENCE)
        self._commit(
            effective_changes(deliveries.filter(has_json_suffix()), current_versions),
            snapshot=False,
        )
        self.log.merge_small_commits()

    def outcomes(self) -> DataFrame:
        """Return the staging result for the current version of every file seen."""
        return self.log.read(_STAGED_TABLE)

    def documents(self) -> StagedDocuments:
        """Return the current documents, using the declared schema."""
        return StagedDocuments(self.outcomes().filter(is_document()).drop("roof_id"))

    def _commit(self, versions: DataFrame, snapshot: bool) -> None:
        raw_files = versions.select("file_name", "sender", *PRECEDENCE, "file_text")
        staged = stage_typed(raw_files, fields=["roof_id"]).drop(
            "file_text", "source_file_name"
        )
        with self.log.commit(snapshot=snapshot) as commit:
            commit.write(_STAGED_TABLE, staged)


def restage_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the landing folder, apply its deliveries in place, and list the staged documents."""
    staging_area = IncrementalStagingArea(spark, new_temp_path(spark, "staging"))
    staging_area.stage(read_landed_files(spark, data_dir))
    staging_area.restage(table(spark, data_dir, "roof_deliveries"))
    staged = staging_area.outcomes().filter(is_document())
    return staged.select("file_name", "staged_name", "roof_id", "delivery_id")
