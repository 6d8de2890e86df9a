"""Connected components of a graph of any size and shape, by randomized contraction.

Each iteration ranks the nodes randomly, merges every node into the lowest-ranked node it is known
to reach, and drops the edges between merged nodes. The expected number of iterations is
logarithmic (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Tasks
fully resolve the components within a bounded chunk, so most graphs need only one or two iterations.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purlin.operators.keyed import lookup_join
from purlin.workspace import checkpoint, checkpoint_iteration

LINKS_PER_CHUNK = 500_000


def connected_components(links: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Find the components of undirected edges between the non-null bigint columns ``a`` and ``b``.

    The optional ``scope`` columns identify separate graphs with independent node ids. Returns the
    scope, each ``node`` with an edge, and its ``component``, the id of an arbitrary member.
    """
    mappings = []
    for seed in count():
        links = checkpoint_iteration(links, seed)
        mapping = checkpoint(_contract(links, scope, seed))
        mappings.append(mapping.drop("is_split"))
        if mapping.where("is_split").isEmpty():
            break
        links = _relabel_nodes(
            _relabel_nodes(links, "a", mappings[-1], scope), "b", mappings[-1], scope
        )
        links = links.where("a <> b").distinct()

    labels = mappings.pop()
    while mappings:
        labels = _relabel_nodes(mappings.pop(), "component", labels, scope)
    return labels


def _relabel_nodes(
    rows: DataFrame, column: str, mapping: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Replace the node ids in a column with their component labels, keeping unmapped ids."""
    targets = mapping.withColumnRenamed("component", "_target").withColumnRenamed(
        "node", column
    )
    joined = lookup_join(rows, targets, [*scope, column])
    return joined.withColumn(column, F.coalesce("_target", column)).drop("_target")


def _contract(links: DataFrame, scope: Sequence[str], seed: int) -> DataFrame:
    """Label each node, flagging conflicts between chunks that require another iteration."""

    def label_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for first_batch in batches:
            chunk = [first_batch, *islice(batches, LINKS_PER_CHUNK // len(first_batch))]
            yield _label_chunk(pd.concat(chunk), list(scope))

    # Full chunks contract the most, so the partition count scales with the remaining edges. Range
    # partitioning colocates neighbours while still spreading a high-degree node's edges over many
    # tasks. Sorting keeps the chunks deterministic across task retries.
    sort_columns = [*scope, "a", "b"]
    num_partitions = -(-links.count() // LINKS_PER_CHUNK)
    ranked = (
        (
            links.repartitionByRange(num_partitions, *sort_columns)
            if num_partitions > 1
            else links.repartition(1)
        )
        .sortWithinPartitions(*sort_columns)
        .withColumns(
            {f"{endpoint}_rank": F.xxhash64(endpoint, F.lit(seed)) for endpoint in "ab"}
        )
    )
    schema = links.selectExpr(*scope, "a AS node", "b AS component").schema
    return (
        ranked.mapInPandas(label_chunks, schema)
        .groupBy(*scope, "node")
        .agg(
            F.min_by("component", F.xxhash64("component", F.lit(seed))).alias(
                "component"
            ),
            (F.min("component") != F.max("component")).alias("is_split"),
        )
    )


def _label_chunk(links: pd.DataFrame, scope: list[str]) -> pd.DataFrame:
    """Label each node in a chunk with the lowest-ranked node reachable within that chunk."""
    endpoints = pd.concat(
        links[[f"{endpoint}_rank", endpoint, *scope]].set_axis(
            ["rank", "node", *scope], axis=1
        )
        for endpoint in "ab"
    )
    node_indices = (
        endpoints.groupby(list(endpoints.columns), dropna=False).ngroup().to_numpy()
    )
    nodes = endpoints.iloc[np.unique(node_indices, return_index=True)[1]]
    root = min_component_labels(*np.split(node_indices, 2), len(nodes))
    return nodes[[*scope, "node"]].assign(component=nodes["node"].to_numpy()[root])


def min_component_labels(
    first: np.ndarray, second: np.ndarray, size: int
) -> np.ndarray:
    """Return the lowest node reachable from each node 0 to ``size`` - 1 of an in-memory graph."""
    root = np.arange(size)
    while (root[first] != root[second]).any():
        low, high = np.sort([root[first], root[second]], axis=0)
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    return root
