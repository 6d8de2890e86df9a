"""Compact a folder of small files into one table, from which loads can be replayed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purlin.functions.values import byte_count
from purlin.operators.staging import has_json_suffix, is_well_formed
from purlin.sources.datasets import table_path
from purlin.sources.landing import read_bytes, with_file_text

PACKED_TABLE = "raw_files"


def pack_folder(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Replace ``<output>/raw_files.parquet`` by the folder's top-level JSON files, and return it.

    Each file keeps its name and its ``content``, unrepaired and also if malformed, and gains
    ``byte_count``, ``sha256`` and ``well_formed``. A load takes the table's path as its source.
    """
    files = with_file_text(read_bytes(spark, input_dir).filter(has_json_suffix()))
    packed = files.withColumns(
        {
            "byte_count": byte_count("content"),
            "sha256": F.sha2("content", 256),
            "well_formed": is_well_formed(),
        }
    ).drop("file_text")
    path = table_path(output_dir, PACKED_TABLE)
    packed.write.parquet(path, mode="overwrite")
    return spark.read.schema(packed.schema).parquet(path)
