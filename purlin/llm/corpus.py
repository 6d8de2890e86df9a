"""Shared DataFrame helpers for the corpus operators.

A corpus is any DataFrame with a bigint ``doc_id`` and a string ``text``. Both may contain
duplicates and nulls, and other columns may have any names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from purlin.llm.arrays import to_ragged_bytes, batch_slices
from purlin.operators.frames import repartition_if_small
from purlin.sources import datasets

SLICE_BYTES = 2**20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus from a data directory."""
    return repartition_if_small(datasets.table(spark, data_dir, "documents"), "doc_id")


def text_or_empty(col_name: str = "text") -> Column:
    """Replace nulls in a string column with the empty string."""
    return F.coalesce(col_name, F.lit(""))


def sanitized_text() -> Column:
    """Make ``text`` safe for Python UDFs: nulls become empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def id_sort_keys() -> list[Column]:
    """Return struct fields that sort documents by id, nulls last."""
    return [F.isnull("doc_id").alias("lacks_id"), F.col("doc_id")]


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest as 32 bytes."""
    return F.unhex(F.sha2(content, 256))


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch into slices of about 1 MiB to keep memory use independent of batch size."""
    return (
        texts[batch_slice]
        for batch_slice in batch_slices(to_ragged_bytes(texts)[1], SLICE_BYTES)
    )


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Column:
    """Apply ``func`` to slices of ``sanitized_text`` in an Arrow UDF."""

    @F.arrow_udf(from_arrow_type(return_type))
    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            func(text_slice).cast(return_type) for text_slice in text_slices(texts)
        ]
        return pa.chunked_array(chunks, return_type).combine_chunks()

    return process_batch(sanitized_text())


def with_struct_fields(
    df: DataFrame, struct_col: Column, struct_type: pa.StructType
) -> DataFrame:
    """Add the fields of a struct as columns, replacing any columns with the same names."""
    return df.withColumns({name: struct_col[name] for name in struct_type.names})


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def select_one_row_per_key(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Select and unpack one ``row`` per key in ``keys_df``, whose columns all form the join key.

    Matching is null-safe, and ties are broken deterministically by row hash. A single aggregation
    performs both the join and the deduplication, so the rows are shuffled only once.
    """
    key = F.struct(*keys_df.columns).alias("key")
    flagged_keys_df = keys_df.select(key, F.lit(True).alias("is_wanted"))
    union_df = df.select(key, "row").unionByName(
        flagged_keys_df, allowMissingColumns=True
    )
    tiebreaker = F.when(F.isnull("is_wanted"), F.xxhash64(F.col("row").cast("string")))
    deduplicated_df = union_df.groupBy("key").agg(
        F.min_by("row", tiebreaker).alias("row"),
        F.bool_or("is_wanted").alias("is_wanted"),
    )
    return deduplicated_df.where("is_wanted").select("row.*")
