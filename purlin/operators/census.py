"""Profile the JSON paths and types of documents with an unknown schema."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from purlin.functions import json_text

_COUNTS_SCHEMA = pa.schema(
    {"path": pa.string(), "json_type": pa.string()}
    | dict.fromkeys(["value_count", "file_count", "filled_count"], pa.int64())
)


def count_paths(staged: DataFrame) -> DataFrame:
    """Return one row per ``path`` and ``json_type`` in the staged texts; the root has a null path.

    ``value_count`` counts the values and ``file_count`` the files that contain one. Summed over the
    types of a path, ``filled_count`` is the number of files with a non-null value at that path.
    Tasks pre-aggregate each batch of documents, so only a few rows per batch are shuffled.
    """
    partial_counts = staged.select("staged_text").mapInArrow(
        _count_batches, from_arrow_schema(_COUNTS_SCHEMA)
    )
    return partial_counts.groupBy("path", "json_type").sum().toDF(*_COUNTS_SCHEMA.names)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        value_counts, file_counts, non_null_counts = Counter(), Counter(), Counter()
        for texts in json_text.few_at_a_time(batch["staged_text"]):
            doc_ids_by_key = defaultdict(set)
            counted_doc_ids = defaultdict(set)
            for path, value_type, doc_ids in _iter_path_occurrences(
                list(map(json_text.parse, texts))
            ):
                value_counts[path, value_type] += len(doc_ids)
                doc_ids_by_key[path, value_type].update(doc_ids)
            for (path, value_type), doc_ids in doc_ids_by_key.items():
                file_counts[path, value_type] += len(doc_ids)
                if value_type is not type(None):
                    non_null_counts[path, value_type] += len(
                        doc_ids - counted_doc_ids[path]
                    )
                    counted_doc_ids[path] |= doc_ids
        columns = [
            [
                json_text.encodable(path[1:]) if path else None
                for path, _ in file_counts
            ],
            [json_text.JSON_TYPES[value_type] for _, value_type in file_counts],
            *(
                [counter[key] for key in file_counts]
                for counter in (value_counts, file_counts, non_null_counts)
            ),
        ]
        yield pa.record_batch(columns, schema=_COUNTS_SCHEMA)


def _iter_path_occurrences(
    documents: list,
) -> Iterator[tuple[str, type, Sequence[int]]]:
    """Yield each path (with a leading dot) and type, with the document index of each occurrence."""
    stack = [("", documents, range(len(documents)))]
    while stack:
        path, values, doc_ids = stack.pop()
        value_types = set(map(type, values))
        for value_type in value_types:
            type_mask = (type(value) is value_type for value in values)
            yield path, value_type, (
                doc_ids if len(value_types) == 1 else list(compress(doc_ids, type_mask))
            )
        if value_types & {dict, list}:
            # Each list interleaves values and document indices. Array elements use the key None.
            children = defaultdict(list)
            for value, doc_id in zip(values, doc_ids):
                if type(value) is dict:
                    for key, member in value.items():
                        children[key] += member, doc_id
                elif type(value) is list:
                    for element in value:
                        children[None] += element, doc_id
            for key, interleaved in children.items():
                segment = "[]" if key is None else f".{key}"
                stack.append((path + segment, interleaved[::2], interleaved[1::2]))
