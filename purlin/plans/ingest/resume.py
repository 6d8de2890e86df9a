"""A load that can be interrupted at any point and resumed without repeating completed steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from purlin.operators.flatten import TableSpec
from purlin.operators.frames import union_all
from purlin.operators.repair import DEFAULT_REPAIR_RULES, RepairRule
from purlin.plans.ingest.load import stage_source
from purlin.sources.csv_tables import read_csv, write_csv
from purlin.sources.datasets import read_landed_files
from purlin.sources.files import Location
from purlin.sources.staging_area import StagingArea
from purlin.tables import TABLES
from purlin.workspace import new_temp_path, run_concurrently

_START, _STAGING = "start", "staging"


class ResumableLoad:
    """A resumable load of a single source. Each new load needs its own staging location.

    A step is complete once the empty marker file ``<staging>/progress/<step>@<run>`` exists. It is
    created after the step's output is fully written. Output without a marker is overwritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | DataFrame,
        staging: str,
        output: str,
        *,
        rules: Sequence[RepairRule] = DEFAULT_REPAIR_RULES,
        single_file: bool = False,
    ):
        self.spark = spark
        self.source = source
        self.staging = staging
        self.output = output
        self.rules, self.single_file = rules, single_file
        self._area = StagingArea(spark, staging)

    def progress(self) -> dict[str, int]:
        """Map each completed step to the number of the run that completed it."""
        marker_names = Location(self.spark, f"{self.staging}/progress").names()
        markers = (name.rpartition("@") for name in marker_names)
        return dict(sorted((step, int(run_number)) for step, _, run_number in markers))

    def run(self, tables: Sequence[TableSpec] = TABLES) -> None:
        """Run the remaining steps needed to complete the given tables."""
        completed_steps = self.progress()
        run_number = completed_steps.get(_START, 0) + 1

        def mark_complete(step: str) -> None:
            Location(self.spark, f"{self.staging}/progress/{step}@{run_number}").mark()

        def write_and_mark(table: TableSpec) -> None:
            self.write(table)
            mark_complete(table.name)

        mark_complete(_START)
        if _STAGING not in completed_steps:
            self._area = stage_source(self.spark, self.source, self.staging, self.rules)
            mark_complete(_STAGING)
        run_concurrently(
            self.spark,
            write_and_mark,
            [table for table in tables if table.name not in completed_steps],
        )

    def write(self, table: TableSpec) -> None:
        """Write one table from the staged documents, without marking it complete."""
        write_csv(
            table.build(self._area.documents()),
            self.output,
            table.name,
            self.single_file,
        )

    def read(self, table: TableSpec) -> DataFrame:
        """Read a table from its CSV output folder."""
        schema = table.flat_rows(self._area.documents()).schema
        return read_csv(self.spark, self.output, table.name, schema)

    def summary(self, tables: Sequence[TableSpec] = TABLES) -> DataFrame:
        """Return each completed table's row count and the run that completed it."""
        completed_steps = self.progress()
        return union_all(
            self.read(table).selectExpr(
                f"'{table.name}' AS table_name",
                f"{completed_steps[table.name]} AS finished_in_run",
                "count(*) AS row_count",
            )
            for table in tables
        )


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure between writing the fourth table and marking it complete, then resume."""
    temp_dir = new_temp_path(spark, "resume")
    load_args = (
        read_landed_files(spark, data_dir),
        f"{temp_dir}/staging",
        f"{temp_dir}/output",
    )

    interrupted_load = ResumableLoad(spark, *load_args)
    interrupted_load.run(TABLES[:3])
    interrupted_load.write(TABLES[3])

    resumed_load = ResumableLoad(spark, *load_args)
    resumed_load.run()
    return resumed_load.summary()
