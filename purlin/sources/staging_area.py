"""The staging area: a Parquet table with each file's staging result and repaired document.

Documents are staged as rows rather than individual files. This prevents overwrites on name
collisions and avoids the small files problem with billions of documents.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from purlin.operators.staging import SKIPPED, has_status, is_document
from purlin.sources.documents import StagedDocuments, StoredStagingResults

log = logging.getLogger(__name__)


class StagingArea:
    """The output of ``stage``, stored without the raw text in ``<root>/staged``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path = spark, f"{root}/staged"
        self._schema: StructType | None = None

    @property
    def schema(self) -> StructType:
        """The schema of the staging table."""
        self._schema = self._schema or self.spark.read.parquet(self.path).schema
        return self._schema

    def write(
        self, staged_df: DataFrame, partition_by: str | None = None
    ) -> StagingArea:
        """Create or overwrite the staging table, and log the staged and skipped counts."""
        observation = Observation()
        observed_df = staged_df.drop("file_text").observe(
            observation,
            F.count_if(is_document()).alias("documents"),
            F.count_if(has_status(SKIPPED)).alias("skipped"),
        )
        observed_df.write.parquet(self.path, mode="overwrite", partitionBy=partition_by)
        self._schema, counts = observed_df.schema, observation.get
        log.info("Staged %s documents in %s", counts["documents"], self.path)
        if counts["skipped"]:
            log.warning(
                "Skipped %s malformed files, listed in %s", counts["skipped"], self.path
            )
        return self

    def outcomes(self) -> DataFrame:
        """Return the result for every file, whether staged, fixed or skipped."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def skipped(self) -> DataFrame:
        """Return each malformed file with its error, for reporting back to the sender."""
        return (
            self.outcomes()
            .filter(has_status(SKIPPED))
            .select("file_name", "reason", "detail")
        )

    def documents(self) -> StagedDocuments | StoredStagingResults:
        """Return the staged documents in the declared schema, with their staged names.

        Tables written from ``stage_typed`` already have typed columns; otherwise the JSON is parsed.
        """
        if "site_model" in self.schema.names:
            return StoredStagingResults(self.spark, self.path, self.schema)
        return StagedDocuments(self.outcomes().filter(is_document()))
