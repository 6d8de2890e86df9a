"""Read and write CSV tables with lossless round trips.

The dialect is RFC 4180: UTF-8, a header row, comma delimiters, and quotes escaped by doubling.
Null is written as an empty field and the empty string as a pair of quotes.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from purlin.operators.flatten import Documents, TableSpec
from purlin.workspace import run_concurrently

log = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "header": True,
    "sep": ",",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    rows: DataFrame,
    output: str,
    name: str,
    single_file: bool = False,
    tally: Observation | None = None,
) -> DataFrame:
    """Overwrite the table ``name`` under ``output`` and return it read back from the files.

    Each task writes its own file. With ``single_file`` the rows are still computed in parallel,
    but one task writes them all, so use it only for tables small enough to consume as one file.
    If given, ``tally`` collects the number of rows written as its ``records`` metric.
    """
    folder = _table_folder(output, name)
    rows = rows.repartition(1) if single_file else rows
    rows = rows.observe(tally, F.count("*").alias("records")) if tally else rows
    rows.write.csv(folder, mode="overwrite", **_CSV_OPTIONS)
    log.info("Wrote %s", folder)
    return read_csv(rows.sparkSession, output, name, rows.schema)


def read_csv(
    spark: SparkSession, output: str, name: str, schema: StructType
) -> DataFrame:
    """Read a CSV table, failing on any record that does not match the schema."""
    # Spark reads both empty fields and values equal to nullValue (the empty string by default) as
    # null. A nullValue that never occurs in the data keeps empty strings distinct from nulls.
    options = {
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
        **_CSV_OPTIONS,
    }
    return spark.read.csv(_table_folder(output, name), schema, **options)


def write_tables(
    documents: Documents,
    tables: Sequence[TableSpec],
    output: str,
    single_file: bool = False,
) -> dict[str, DataFrame]:
    """Build and write each table to its own folder. Return the tables read back, keyed by name."""

    def write_table(table: TableSpec) -> tuple[str, DataFrame]:
        return table.name, write_csv(
            table.build(documents), output, table.name, single_file
        )

    return dict(run_concurrently(documents.sparkSession, write_table, tables))


def _table_folder(output: str, name: str) -> str:
    """Return a table's path, rejecting names that could resolve to ``output`` or outside it."""
    if not re.fullmatch(r"\w[\w-]*", name):
        raise ValueError(
            f"A table name consists of letters, digits, '_' and '-', unlike {name!r}"
        )
    return f"{output}/{name}"
