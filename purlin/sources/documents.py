"""Typed document sources that use schema pruning to read only the requested fields."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from purlin.functions.nested import prune
from purlin.operators.enforce import enforce_schema
from purlin.operators.repair import DEFAULT_REPAIR_RULES, RepairRule
from purlin.operators.staging import is_document, stage, parse_documents
from purlin.schema import DOCUMENT_SCHEMA, ROOT_COLUMNS, TYPED_DOCUMENT_SCHEMA

_ROOT_KEYS = {column: key for key, column in ROOT_COLUMNS.items()}
_SOURCE_FILE_NAME_EXPR = "staged_name AS source_file_name"


class StoredDocuments:
    """Typed documents in a Parquet table. A scan reads only the leaf columns it needs."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.sparkSession = spark
        self.path = path
        self.schema = schema or spark.read.parquet(path).schema

    @classmethod
    def write(cls, documents: DataFrame, root: str) -> StoredDocuments:
        """Write typed documents to ``<root>/documents``, overwriting any existing data."""
        path = f"{root}/documents"
        documents.write.mode("overwrite").parquet(path)
        return cls(documents.sparkSession, path, documents.schema)

    def scan(self, fields: Iterable[str]) -> DataFrame:
        """Return one row per document, pruned to the given dotted field paths."""
        return self.sparkSession.read.schema(prune(self.schema, fields)).parquet(
            self.path
        )


class StoredStagingResults(StoredDocuments):
    """Stored output of ``stage_typed``. Scans filter out files that contained no document."""

    def scan(self, fields: Iterable[str]) -> DataFrame:
        """Return one row per valid document, with the given dotted field paths."""
        return super().scan([*fields, "status"]).filter(is_document())


class StagedDocuments:
    """A typed view of the output of ``stage``. Scans convert only the requested fields.

    ``staged_name`` is exposed as ``source_file_name``; the other staging columns pass through.
    """

    def __init__(self, staged: DataFrame):
        self.sparkSession = staged.sparkSession
        self.staged = staged

    def scan(self, fields: Iterable[str]) -> DataFrame:
        """Return each staged row with the given dotted field paths (null if it has no document)."""
        schema = _prune_declared_schema(fields)
        return _with_root_columns(
            enforce_schema(self.staged, schema), schema, _SOURCE_FILE_NAME_EXPR
        )

    def typed(self) -> DataFrame:
        """Return the complete typed documents, identified by their staged names."""
        return self.scan(TYPED_DOCUMENT_SCHEMA.names).select(
            TYPED_DOCUMENT_SCHEMA.names
        )


class LandedDocuments:
    """Well-formed JSON documents from landed files or deliveries, repaired and typed in one pass.

    Staging is bypassed, so the documents keep their ``file_name`` and have no staged name.
    """

    def __init__(
        self, files: DataFrame, rules: Sequence[RepairRule] = DEFAULT_REPAIR_RULES
    ):
        self.sparkSession = files.sparkSession
        self.files, self.rules = files, rules

    def scan(self, fields: Iterable[str]) -> DataFrame:
        """Return one row per valid file, with its own columns and the given dotted field paths."""
        schema = _prune_declared_schema(fields)
        return _with_root_columns(
            parse_documents(self.files, schema, self.rules), schema
        )


def stage_typed(
    files: DataFrame,
    rules: Sequence[RepairRule] = DEFAULT_REPAIR_RULES,
    fields: Iterable[str] = tuple(ROOT_COLUMNS.values()),
) -> DataFrame:
    """Run ``stage`` and add the typed document columns, parsing each file only once."""
    schema = _prune_declared_schema(fields)
    return _with_root_columns(
        stage(files, rules, schema=schema), schema, _SOURCE_FILE_NAME_EXPR
    )


def _prune_declared_schema(fields: Iterable[str]) -> StructType:
    """Prune ``DOCUMENT_SCHEMA`` to the JSON fields that the given typed fields map to."""
    split_paths = (field.partition(".") for field in fields)
    json_paths = [
        _ROOT_KEYS[column] + dot + rest
        for column, dot, rest in split_paths
        if column in _ROOT_KEYS
    ]
    return prune(DOCUMENT_SCHEMA, json_paths or ["id"])


def _with_root_columns(
    df: DataFrame, schema: StructType, *extra_exprs: str
) -> DataFrame:
    root_exprs = (f"document.{key} AS {ROOT_COLUMNS[key]}" for key in schema.names)
    return df.selectExpr("*", *extra_exprs, *root_exprs).drop("document")
