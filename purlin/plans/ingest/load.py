"""End-to-end load: validate, repair and stage a folder of site models, then write CSV tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession

from purlin import tables as specs
from purlin.operators.flatten import TableSpec
from purlin.operators.frames import constants
from purlin.operators.repair import DEFAULT_REPAIR_RULES, RepairRule
from purlin.operators.staging import has_json_suffix
from purlin.sources.csv_tables import write_csv
from purlin.sources.datasets import read_landed_files
from purlin.sources.documents import LandedDocuments, stage_typed
from purlin.sources.landing import read_landing
from purlin.sources.staging_area import StagingArea
from purlin.workspace import new_temp_path, run_concurrently


class MalformedFilesError(ValueError):
    """Raised when a strict load encounters malformed JSON files."""


@dataclass(frozen=True)
class LoadResult:
    """The output tables (as read back) and their row counts by table name, plus skipped files."""

    tables: dict[str, DataFrame]
    records: dict[str, int]
    skipped: DataFrame

    def summary(self) -> DataFrame:
        """Return the column count and written row count of each table."""
        table_stats = [
            (name, len(self.tables[name].columns), n)
            for name, n in self.records.items()
        ]
        schema = "table_name string, column_count int, row_count bigint"
        return constants(self.skipped.sparkSession, table_stats, schema)


def load(
    spark: SparkSession,
    source: str | DataFrame,
    staging_dir: str,
    output_dir: str,
    *,
    rules: Sequence[RepairRule] = DEFAULT_REPAIR_RULES,
    tables: Sequence[TableSpec] = specs.TABLES,
    single_file: bool = False,
    strict: bool = False,
) -> LoadResult:
    """Load a landing folder, or an equivalent table of raw files, into one CSV folder per table.

    Malformed files are skipped and reported; if ``strict``, they fail the load before any table
    is written. Rerunning overwrites the staged documents and the tables.
    """
    staging_area = stage_source(spark, source, staging_dir, rules)
    skipped = staging_area.skipped()
    if strict and (example := skipped.first()):
        raise MalformedFilesError(
            f"{example.file_name}: {example.detail}. All malformed files are listed in {staging_area.path}."
        )
    documents = staging_area.documents()
    observations = {table.name: Observation() for table in tables}

    def write_table(table: TableSpec) -> DataFrame:
        df = table.build(documents)
        return write_csv(
            df, output_dir, table.name, single_file, observations[table.name]
        )

    output_tables = dict(
        zip(observations, run_concurrently(spark, write_table, tables))
    )
    return LoadResult(
        output_tables,
        {name: observations[name].get["records"] for name in output_tables},
        skipped,
    )


def stage_source(
    spark: SparkSession,
    source: str | DataFrame,
    staging_dir: str,
    rules: Sequence[RepairRule] = DEFAULT_REPAIR_RULES,
) -> StagingArea:
    """Stage each repaired document as text and as typed columns, in one pass over the source.

    This is the only step of a load that parses JSON; each table then reads just its own columns.
    """
    files = read_landing(spark, source).filter(has_json_suffix())
    return StagingArea(spark, staging_dir).write(stage_typed(files, rules))


def load_table(files: DataFrame, table: TableSpec, output_dir: str) -> DataFrame:
    """Write one table directly from landed files, converting only the fields it needs."""
    return write_csv(table.build(LandedDocuments(files)), output_dir, table.name)


def _load_single_table(
    spark: SparkSession, data_dir: str, table: TableSpec
) -> DataFrame:
    return load_table(
        read_landed_files(spark, data_dir), table, new_temp_path(spark, "table")
    )


def _load_all_tables(
    spark: SparkSession, data_dir: str, tables: Sequence[TableSpec]
) -> DataFrame:
    files = read_landed_files(spark, data_dir)
    temp_dir = new_temp_path(spark, "load")
    return load(
        spark, files, f"{temp_dir}/staging", f"{temp_dir}/output", tables=tables
    ).summary()


def load_site_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full load and return column and row counts for the eight CSV tables."""
    return _load_all_tables(spark, data_dir, specs.TABLES)


def load_with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full load with lineage columns (roof, file, array indexes) so tables join safely."""
    return _load_all_tables(spark, data_dir, specs.TABLES_WITH_LINEAGE)


def roof_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load table 1 from landed files: each site model's ids, orientation and units."""
    return _load_single_table(spark, data_dir, specs.ROOF_TABLE)


def mounting_plane_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load table 2 from landed files: each mounting plane's size, orientation and material."""
    return _load_single_table(spark, data_dir, specs.PLANE_TABLE)


def penetration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load table 3 from landed files: mounting plane penetrations."""
    return _load_single_table(spark, data_dir, specs.PENETRATION_TABLE)


def penetration_edge_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load table 4 from landed files: penetration ring edges."""
    return _load_single_table(spark, data_dir, specs.PENETRATION_EDGE_TABLE)


def exterior_edge_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load table 5 from landed files: exterior ring edges of the mounting planes."""
    return _load_single_table(spark, data_dir, specs.EXTERIOR_EDGE_TABLE)


def interior_edge_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load table 6 from landed files: interior ring (hole) edges of the mounting planes."""
    return _load_single_table(spark, data_dir, specs.INTERIOR_EDGE_TABLE)


def obstruction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load table 7 from landed files: each site's obstructions."""
    return _load_single_table(spark, data_dir, specs.OBSTRUCTION_TABLE)


def obstruction_edge_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load table 8 from landed files: obstruction ring edges."""
    return _load_single_table(spark, data_dir, specs.OBSTRUCTION_EDGE_TABLE)
