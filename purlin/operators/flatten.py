"""Flatten nested documents into tables using declarative table specs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from purlin.functions.sql import quoted
from purlin.functions.values import replace_null_token


class DocumentSource(Protocol):
    """A source of typed documents that supports nested column pruning.

    Spark does not prune nested fields through a chain of ``explode`` calls or into ``from_json``,
    so jobs name the fields they use and the source reads only those.
    """

    sparkSession: SparkSession

    def scan(self, fields: Iterable[str]) -> DataFrame:
        """Return one row per document, with at least the given dotted field paths."""


Documents = DataFrame | DocumentSource


def scan(documents: Documents, *fields: str) -> DataFrame:
    """Read documents with at least the given fields, such as ``site_model.obstructions.id``."""
    return documents if isinstance(documents, DataFrame) else documents.scan(fields)


@dataclass(frozen=True)
class Level:
    """A nested array. ``name`` is the element alias; ``items`` is the array's path in its parent."""

    name: str
    items: str
    parent: Level | None = None

    @property
    def chain(self) -> tuple[Level, ...]:
        """The levels from the document root down to this one."""
        return (*self.parent.chain, self) if self.parent else (self,)

    @property
    def field(self) -> str:
        """The array's dotted path from the document root."""
        return ".".join(level.items for level in self.chain)

    @property
    def list(self) -> str:
        """The SQL expression that selects the array from its parent element."""
        return f"{self.parent.name}.{self.items}" if self.parent else self.items

    @property
    def index(self) -> str:
        """The name of the column holding an element's 0-based index, counting null elements."""
        return f"{self.name}_index"


def unnest(
    documents: Documents,
    level: Level | None,
    columns: Mapping[str, str],
    *,
    keep_null_elements: bool = False,
    only: Sequence[str] = (),
) -> DataFrame:
    """Return one row per element of ``level``, or per document if it is None, without a shuffle.

    ``columns`` maps output names to dotted paths that start at a document column or at a level's
    name, or to a level's index. ``only`` prunes struct and array columns to the given subfields.
    Null and empty arrays produce no rows.
    """
    chain = level.chain if level else ()
    level_paths = {lvl.name: lvl.field for lvl in chain}
    unpruned_fields = [
        field
        for field in columns.values()
        if not any(_is_subfield(path, field) for path in only)
    ]
    path_parts = (field.partition(".") for field in (*unpruned_fields, *only))
    df = scan(
        documents,
        *(level_paths.get(head, head) + dot + rest for head, dot, rest in path_parts),
    )

    # Project a parent's columns before exploding its array. Projecting them afterwards would
    # copy the whole parent, array included, into every child row.
    depths = {
        name: depth
        for depth, lvl in enumerate(chain, 1)
        for name in (lvl.name, lvl.index)
    }

    def build_projection(depth: int) -> list[str]:
        return [
            name if field_depth < depth else f"{field} AS {name}"
            for name, field in columns.items()
            if (field_depth := depths.get(field.partition(".")[0], 0)) <= depth
        ]

    for depth, lvl in enumerate(chain):
        df = df.selectExpr(*build_projection(depth), f"{lvl.list} AS _items")
        df = df.selectExpr("*", f"posexplode(_items) AS ({lvl.index}, {lvl.name})")
    if level and not keep_null_elements:
        df = df.filter(f"{level.name} IS NOT NULL")
    return df.selectExpr(*build_projection(len(chain)))


def identity_mapping(*names: str) -> dict[str, str]:
    """Build an ``unnest`` column mapping that maps each name to itself."""
    return {name: name for name in names}


def _is_subfield(path: str, parent_path: str) -> bool:
    return path.startswith(f"{parent_path}.")


def string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def clean_null_tokens(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace null tokens with null in the given columns (default: all string columns)."""
    columns = string_columns(df) if columns is None else columns
    return df.withColumns({name: replace_null_token(quoted(name)) for name in columns})


@dataclass(frozen=True)
class TableSpec:
    """A flat table definition: the level to explode, the ordered columns and cleaning options."""

    name: str
    level: Level | None
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    cleans_null_tokens: bool = False
    merges_equal_rows: bool = True
    added: tuple[str, ...] = ()

    def adding(self, *names: str, **fields: str) -> TableSpec:
        """Return a copy with extra columns, which are never cleaned but count in deduplication."""
        extra_columns = {**identity_mapping(*names), **fields}
        return replace(
            self,
            columns={**self.columns, **extra_columns},
            added=(*self.added, *extra_columns),
        )

    def flat_rows(self, documents: Documents) -> DataFrame:
        """Return one row per element, including null elements, before cleaning or deduplication."""
        return unnest(documents, self.level, self.columns, keep_null_elements=True)

    def cleans(self, column_name: str) -> bool:
        """Return whether null tokens are replaced with null in the given string column."""
        return self.cleans_null_tokens and column_name not in self.added

    def clean(self, df: DataFrame) -> DataFrame:
        """Replace null tokens in the flattened rows, if enabled for this table."""
        return clean_null_tokens(df, filter(self.cleans, string_columns(df)))

    def clean_rows(self, documents: Documents) -> DataFrame:
        """Return the flattened and cleaned rows, before deduplication."""
        return self.clean(self.flat_rows(documents))

    def merge(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows, if enabled for this table. Tasks deduplicate locally before the shuffle."""
        return df.distinct() if self.merges_equal_rows else df

    def build(self, documents: Documents) -> DataFrame:
        """Build the table, applying the configured cleaning and deduplication."""
        return self.merge(self.clean_rows(documents))
