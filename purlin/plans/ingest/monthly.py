"""Publish the tables as Parquet partitioned by creation month, so single months can be reloaded."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from purlin.functions.values import parse_utc_timestamp
from purlin.operators.flatten import Documents, TableSpec, scan
from purlin.operators.frames import union_all
from purlin.sources.datasets import archive
from purlin.sources.files import Location
from purlin.tables import TABLES
from purlin.workspace import new_temp_path, run_concurrently

MONTH_COLUMN = "created_month"
UNKNOWN_MONTH = "unknown"


class MonthlyDocuments:
    """Documents with a ``created_month`` column (e.g. 2023-04), optionally filtered by month."""

    def __init__(self, documents: Documents, only: Sequence[str] | None = None):
        self.sparkSession = documents.sparkSession
        self.documents, self.only = documents, only

    def scan(self, fields: Iterable[str]) -> DataFrame:
        """Return one row per document, with its month and the given dotted field paths."""
        month = F.when(
            parse_utc_timestamp().isNotNull(), F.substring("date_created", 1, 7)
        )
        df = scan(self.documents, "date_created", *fields)
        df = df.withColumn(MONTH_COLUMN, month.otherwise(UNKNOWN_MONTH))
        if self.only is None:
            return df
        if self.only and UNKNOWN_MONTH not in self.only:
            # Unlike a filter on the derived month, a prefix filter is pushed down to skip other months.
            df = df.filter(
                reduce(or_, map(F.col("date_created").startswith, self.only))
            )
        return df.filter(F.col(MONTH_COLUMN).isin(*self.only))

    @cached_property
    def months(self) -> set[str]:
        """The distinct months with at least one document."""
        return set(self.scan([]).agg(F.collect_set(MONTH_COLUMN)).first()[0])


def write_monthly_partitions(
    documents: MonthlyDocuments, output_dir: str, tables: Sequence[TableSpec] = TABLES
) -> dict[str, DataFrame]:
    """Overwrite only the month partitions present in ``documents``, and return the full tables.

    Every row includes its source file name, so rows merge only within a document and months are
    independent. One range shuffle serves both the merge and the write: it produces a single file
    for a small month and splits a large month across many tasks.
    """
    spark = documents.sparkSession
    input_months = documents.months

    def write_table(table: TableSpec) -> tuple[str, DataFrame]:
        df = table.adding("source_file_name", MONTH_COLUMN).clean_rows(documents)
        df = table.merge(df.repartitionByRange(MONTH_COLUMN, "source_file_name"))
        table_dir = f"{output_dir}/{table.name}"
        _overwrite_month_partitions(df, table_dir, input_months)
        return table.name, spark.read.schema(df.schema).parquet(table_dir)

    return dict(run_concurrently(spark, write_table, tables))


def _overwrite_month_partitions(
    df: DataFrame, table_dir: str, months: set[str]
) -> None:
    existing_partitions = Location(df.sparkSession, table_dir).names()
    observation = Observation()
    writer = df.observe(
        observation, F.collect_set(MONTH_COLUMN).alias("months")
    ).write.partitionBy(MONTH_COLUMN)
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        table_dir, mode="overwrite"
    )
    # Dynamic overwrite only replaces partitions that receive rows, so clear months that are now empty.
    for month in months.difference(observation.get["months"]):
        if (partition := f"{MONTH_COLUMN}={month}") in existing_partitions:
            df.drop(MONTH_COLUMN).limit(0).write.parquet(
                f"{table_dir}/{partition}", mode="overwrite"
            )


def write_monthly_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive's tables by month, reload the latest month, and count rows per partition."""
    documents = archive(spark, data_dir)
    output_dir = new_temp_path(spark, "monthly")
    all_documents = MonthlyDocuments(documents)
    output_tables = write_monthly_partitions(all_documents, output_dir)
    if known_months := all_documents.months - {UNKNOWN_MONTH}:
        output_tables = write_monthly_partitions(
            MonthlyDocuments(documents, only=[max(known_months)]), output_dir
        )
    table_months = union_all(
        df.select(F.lit(name).alias("table_name"), MONTH_COLUMN)
        for name, df in output_tables.items()
    )
    return table_months.groupBy("table_name", MONTH_COLUMN).agg(
        F.count("*").alias("row_count")
    )
