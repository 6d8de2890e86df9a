"""Profile and flatten documents without a predefined schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purlin.operators.census import count_paths
from purlin.operators.splitting import VALUE_TYPES, plain_path, split_into_tables
from purlin.operators.staging import repair_well_formed_files
from purlin.session import default_settings
from purlin.sources.datasets import read_landed_files, table
from purlin.workspace import checkpoint, new_temp_path

SAMPLE_FRACTION = 0.1
MIN_FILES_FOR_SAMPLING = 1000
# Maximum number of derived tables a task writes concurrently. Each writer buffers one row group.
MAX_CONCURRENT_WRITERS = 64
ROW_GROUP_BYTES = 16 * 2**20

_DERIVED_TABLES_DIR = "derived_tables"
# Column data type, keyed by the maps that hold its values. Other combinations fall back to string.
_COLUMN_TYPES = {
    ("booleans",): "boolean",
    ("integers",): "bigint",
    ("fractions",): "double",
    ("fractions", "integers"): "double",
}


def profile_json_paths(files: DataFrame) -> DataFrame:
    """Count values and files for each path and JSON type in the unrepaired documents."""
    counts = count_paths(repair_well_formed_files(files, rules=()))
    return counts.filter("path IS NOT NULL").drop("filled_count")


def estimate_path_frequencies(
    files: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = 0
) -> DataFrame:
    """Return the fraction of sampled documents with a non-null value at each path.

    Files are sampled by a hash of their name before parsing, so the sample is independent of
    content and partitioning, and is deterministic across task retries.
    """
    normalized_hash = (
        F.shiftrightunsigned(F.xxhash64("file_name", F.lit(seed)), 11) / 2.0**53
    )
    counts = checkpoint(
        count_paths(
            repair_well_formed_files(files.filter(normalized_hash < fraction), rules=())
        )
    )
    root_row = counts.filter("path IS NULL").first()
    sample_size = F.lit(root_row.file_count if root_row else None).cast("long")
    return (
        counts.filter("path IS NOT NULL AND filled_count > 0")
        .groupBy("path")
        .agg((F.sum("filled_count") / sample_size).alias("file_share"))
        .withColumn("sample_size", sample_size)
    )


def write_derived_tables(files: DataFrame, output_dir: str) -> DataFrame:
    """Write the repaired documents as linked tables, partitioned by table, and return all rows.

    Concurrent writers avoid Spark's default sort by partition column, which is expensive because
    the output is many times larger than the input. A task falls back to sorting its remaining
    rows only when it exhausts ``MAX_CONCURRENT_WRITERS``.
    """
    derived_rows = split_into_tables(repair_well_formed_files(files)).withColumn(
        "folder", _folder_name(F.col("table_path"))
    )
    writer = derived_rows.write.option("parquet.block.size", ROW_GROUP_BYTES)
    writer_conf = {
        "spark.sql.maxConcurrentOutputFileWriters": str(MAX_CONCURRENT_WRITERS)
    }
    with default_settings(files.sparkSession, writer_conf):
        writer.parquet(
            f"{output_dir}/{_DERIVED_TABLES_DIR}",
            mode="overwrite",
            partitionBy="folder",
        )
    written_rows = files.sparkSession.read.schema(derived_rows.schema).parquet(
        f"{output_dir}/{_DERIVED_TABLES_DIR}"
    )
    return written_rows.drop("folder")


def describe_derived_tables(derived_rows: DataFrame) -> DataFrame:
    """Return the parent, row count and sorted column names of each derived table."""
    layout = F.concat(*map(F.map_keys, VALUE_TYPES)).alias("layout")
    layout_counts = derived_rows.groupBy("table_path", "parent_path", layout).count()
    column_names = F.transform("layout", plain_path)
    # To avoid double counting after the explode, sum only position 0 (null for an empty layout).
    return (
        layout_counts.select(
            "*", F.posexplode_outer(column_names).alias("position", "name")
        )
        .groupBy("table_path")
        .agg(
            F.max("parent_path").alias("parent_path"),
            F.expr("sum(count) FILTER (WHERE coalesce(position, 0) = 0)").alias(
                "row_count"
            ),
            F.sort_array(F.collect_set("name")).alias("column_names"),
        )
    )


def read_derived_table(
    spark: SparkSession, output_dir: str, table_path: str
) -> DataFrame:
    """Read one table written by ``write_derived_tables``, with a typed column per scalar field."""
    tables = spark.read.parquet(f"{output_dir}/{_DERIVED_TABLES_DIR}")
    rows = tables.filter(F.col("folder") == _folder_name(F.lit(table_path)))
    keys_by_type = F.create_map(
        *(
            expr
            for map_col in VALUE_TYPES
            for expr in (F.lit(map_col), F.map_keys(map_col))
        )
    )
    typed_keys = rows.select(F.explode(keys_by_type)).select(
        "key", F.explode("value").alias("name")
    )
    fields = (
        typed_keys.groupBy("name").agg(F.sort_array(F.collect_set("key"))).collect()
    )

    def build_column(name: str, map_cols: list[str]) -> Column:
        data_type = _COLUMN_TYPES.get(tuple(map_cols), "string")
        return F.coalesce(
            *(F.col(map_col)[name].cast(data_type) for map_col in map_cols)
        ).alias(name)

    return rows.select(
        "file_name", "positions", *(build_column(*field) for field in sorted(fields))
    )


def _folder_name(table_path: Column) -> Column:
    """Build a readable, filesystem-safe name with a hash suffix to avoid collisions."""
    sanitized_path = F.regexp_replace(
        F.right(table_path, F.lit(100)), "[^A-Za-z0-9]+", "_"
    )
    return F.concat_ws("-", sanitized_path, F.hex(F.xxhash64(table_path)))


def schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON path in the landed files with its observed types."""
    return profile_json_paths(read_landed_files(spark, data_dir))


def sampled_schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate path frequencies from a 10% sample of landed files, or all files if there are few."""
    is_small = table(spark, data_dir, "roof_files").count() < MIN_FILES_FOR_SAMPLING
    return estimate_path_frequencies(
        read_landed_files(spark, data_dir), 1.0 if is_small else SAMPLE_FRACTION
    )


def flatten_any_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten landed documents of any schema into one table per array, and describe the tables."""
    derived_rows = write_derived_tables(
        read_landed_files(spark, data_dir), new_temp_path(spark, "derived")
    )
    return describe_derived_tables(derived_rows)
