"""Cluster documents by the Jaccard similarity of their word shingles, without materializing pairs.

Exact duplicates are collapsed and compared once. Texts that share LSH forest nodes, directly or
transitively, form a *neighbourhood*. Large neighbourhoods are partitioned into *tiles*, and each
pair of tiles (a *cell*) verifies its candidates by computing exact similarities from their words.
A cell returns one row per text, with its link count and a text in the same connected component.

A huge group of near-duplicates would still need a quadratic number of cells. Jaccard distance is a
metric, so large neighbourhoods are first pruned by each text's distance to a *centre*. Texts within
half the maximum distance form the *core* and are all linked, by the triangle inequality. Texts more
than the maximum distance outside the core are *far* and cannot link to it. Only the *rim* between
the two is compared with the core, so the work for such a group is linear. When link counts are not
needed, the core can be widened to all texts linked to one central text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purlin.llm import corpus
from purlin.llm.lsh_forest import LshForest
from purlin.llm.shingles import ShingleSets
from purlin.operators.components import connected_components, min_component_labels
from purlin.operators.keyed import (
    broadcast_if_small,
    lookup_join,
    with_group_aggregates,
)
from purlin.workspace import checkpoint

# A text takes one extra tile slot per this many bytes, which bounds the memory used by a cell.
BYTES_PER_SLOT = 4096

CORE, RIM, FAR = "core", "rim", "far"
COMPARED_ZONES = {CORE: [RIM], RIM: [CORE, RIM, FAR], FAR: [RIM, FAR]}
# Floating-point tolerance: texts this close to a zone boundary are assigned to the rim.
EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, target recall at that threshold, and LSH and tiling settings."""

    threshold: float = 0.8
    recall: float = 0.9999
    forest: LshForest = LshForest()
    tile_places: int = 1024


def cluster_near_duplicates(
    docs: DataFrame, search: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` for each input row, ignoring other columns.

    Two rows are linked if their shingle sets have a Jaccard similarity of at least ``threshold``.
    Text is lowercased and split on whitespace. A cluster is a connected component of the links,
    identified by its smallest id. There are no false positives. A link exactly at the threshold is
    found with probability ``recall``, and more similar pairs with much higher probability.

    A text with too few words is a single shingle, so null, empty and blank texts link only to each
    other. Duplicate rows are linked like any other copies. A cluster whose ids are all null has a
    null id. Texts are never truncated, and empty input returns no rows.
    """
    rows = _with_digests(docs)
    clusters = _assign_clusters(rows, search, counts_links=True)
    labelled = lookup_join(rows.select("doc_id", "digest"), clusters, ["digest"])
    return labelled.select("doc_id", F.col("head.doc_id").alias("class_id"), "n_links")


def drop_near_duplicates(
    docs: DataFrame, search: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one full row, with the smallest id, per ``cluster_near_duplicates`` cluster."""
    rows = _with_digests(docs)
    clusters = _assign_clusters(rows, search, counts_links=False)
    return corpus.select_one_row_per_key(
        rows, clusters.filter("digest = head.digest").select("head.*")
    )


def _with_digests(docs: DataFrame) -> DataFrame:
    text = corpus.sanitized_text()
    digest = corpus.sha256(text).alias("digest")
    return docs.select(
        corpus.row_struct(), *corpus.id_sort_keys(), text.alias("text"), digest
    )


def _assign_clusters(
    rows: DataFrame, search: SimilarityConfig, counts_links: bool
) -> DataFrame:
    """Return each distinct text's ``digest``, cluster ``head`` and, if counted, ``n_links``."""
    prefix_lengths = search.forest.prefix_lengths(search.threshold, search.recall)
    texts = _distinct_texts(rows, search.forest)
    nodes = checkpoint(search.forest.nodes(texts, prefix_lengths))
    members = _assign_neighbourhoods(nodes, texts)
    verified = checkpoint(
        _find_similar_pairs(rows, nodes, members, search, counts_links)
    )

    link_counts = verified.groupBy(F.col("a").alias("key")).agg(
        F.sum("links").alias("links")
    )
    components = connected_components(verified.select("a", "b")).withColumnRenamed(
        "node", "key"
    )
    labelled = texts.join(link_counts.join(components, "key"), "key", "left").select(
        "digest",
        "first",
        F.coalesce("component", "key").alias("component"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    return with_group_aggregates(
        checkpoint(labelled), ["component"], F.min("first").alias("head")
    )


def _distinct_texts(rows: DataFrame, forest: LshForest) -> DataFrame:
    """Deduplicate texts, giving each a surrogate key, signature, copy count and smallest id."""
    slots = 1 + F.floor(F.octet_length("text") / BYTES_PER_SLOT)
    with_signatures = rows.withColumns(
        {"signature": forest.signature(), "places": slots}
    )
    texts = with_signatures.groupBy("digest").agg(
        F.count("*").alias("copies"),
        F.min(F.struct("lacks_id", "doc_id", "digest")).alias("first"),
        *(F.any_value(name).alias(name) for name in ("signature", "places")),
    )
    return checkpoint(texts.withColumn("key", F.monotonically_increasing_id()))


def _assign_neighbourhoods(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the texts that share an LSH node with another, each with its ``neighbourhood``."""
    edges = nodes.selectExpr("head AS a", "key AS b").filter("a <> b").distinct()
    members = connected_components(edges).selectExpr(
        "node AS key", "component AS neighbourhood"
    )
    return members.join(texts.select("key", "digest", "copies", "places"), "key")


def _find_similar_pairs(
    rows: DataFrame,
    nodes: DataFrame,
    members: DataFrame,
    search: SimilarityConfig,
    counts_links: bool,
) -> DataFrame:
    """Return edges from text ``a`` to a connected text ``b``, with partial ``links`` for ``a``."""

    def verify_tiles(tiled: DataFrame) -> DataFrame:
        """Replicate each text to the cells pairing its ``tile`` and ``partners``, then verify."""
        texts = _with_texts(
            rows, tiled.select("digest", "key", "copies", "tile", "partners")
        )
        exploded = texts.select(
            "tile", "key", "copies", "text", F.explode("partners").alias("partner")
        )
        cell_keys = {
            "low": F.least("tile", "partner"),
            "high": F.greatest("tile", "partner"),
        }
        cells = exploded.withColumns(cell_keys).groupBy(*cell_keys)
        return cells.applyInArrow(
            lambda cell: _verify(cell, search), "a long, b long, links long"
        )

    members = _assign_tiles(members.withColumn("zone", F.lit(RIM)), search)
    single_tile = members.filter("tiles = 1").withColumn("partners", F.array("tile"))
    multi_tile = members.filter("tiles > 1")
    if multi_tile.isEmpty():
        return verify_tiles(single_tile)

    multi_tile = _assign_tiles(
        _assign_zones(rows, multi_tile, search, counts_links), search
    )
    tiled = checkpoint(
        single_tile.unionByName(
            multi_tile.join(_candidate_tiles(nodes, multi_tile), "key")
        )
    )
    core_members = multi_tile.filter(F.col("zone") == CORE)
    return verify_tiles(tiled).union(
        core_members.selectExpr("key", "zone_key", "zone_copies - copies")
    )


def _assign_tiles(members: DataFrame, search: SimilarityConfig) -> DataFrame:
    """Hash-partition each zone of a neighbourhood into as many ``tiles`` as its texts need."""
    totals = with_group_aggregates(
        checkpoint(members),
        ["neighbourhood", "zone"],
        F.ceil(F.sum("places") / search.tile_places).alias("tiles"),
        F.sum("copies").alias("zone_copies"),
        F.min("key").alias("zone_key"),
    )
    return checkpoint(totals.withColumn("tile", _tile_id("key")))


def _tile_id(key: str) -> Column:
    return F.xxhash64("neighbourhood", "zone", F.pmod(F.xxhash64(key), "tiles"))


def _with_texts(rows: DataFrame, members: DataFrame) -> DataFrame:
    texts = rows.select("digest", "text").join(broadcast_if_small(members), "digest")
    return texts.dropDuplicates(["key"])


def _assign_zones(
    rows: DataFrame, members: DataFrame, search: SimilarityConfig, counts_links: bool
) -> DataFrame:
    """Assign each text a ``zone``. Any centre gives valid zones, so compute it from one tile."""
    output_schema = members.select(
        "key", "neighbourhood", "digest", "copies", "places", "zone"
    ).schema
    shingle_size = search.forest.shingle_words
    max_distance = 1 - search.threshold
    radius = max_distance / 2 if counts_links else max_distance

    def find_centre(tile: pa.Table) -> pa.Table:
        centre = ShingleSets(tile["text"], shingle_size).centre(
            search.threshold, blended=counts_links
        )
        centre_array = pa.ListArray.from_arrays([0, len(centre)], centre)
        return pa.table(
            {"neighbourhood": tile["neighbourhood"][:1], "centre": centre_array}
        )

    def classify_by_distance(tile: pa.Table, centres: pa.Table) -> pa.Table:
        distance = 1 - ShingleSets(tile["text"], shingle_size).similarity_to(
            centres["centre"][0].values
        )
        conditions = [
            distance < radius - EPSILON,
            distance > radius + max_distance + EPSILON,
        ]
        zones = pa.array(np.select(conditions, [CORE, FAR], RIM))
        return (
            tile.drop_columns("zone")
            .append_column("zone", zones)
            .select(output_schema.names)
        )

    texts = checkpoint(_with_texts(rows, members))
    samples = texts.filter(F.col("tile") == _tile_id("zone_key")).groupBy(
        "neighbourhood"
    )
    centres = samples.applyInArrow(
        find_centre, "neighbourhood long, centre array<binary>"
    )
    tile_centres = (
        members.select("tile", "neighbourhood")
        .distinct()
        .join(centres, "neighbourhood")
    )
    return (
        texts.groupBy("tile")
        .cogroup(tile_centres.groupBy("tile"))
        .applyInArrow(classify_by_distance, output_schema)
    )


def _candidate_tiles(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Find the tiles with each text's candidates. Skipping other tiles keeps long chains cheap."""
    entries = checkpoint(
        nodes.join(members, "key").select("node", "key", "zone", "tile")
    )
    compared_zones = F.create_map(
        *(F.lit(part) for entry in COMPARED_ZONES.items() for part in entry)
    )
    tiles_by_node = (
        entries.select(
            "node", "tile", F.explode(compared_zones[F.col("zone")]).alias("zone")
        )
        .groupBy("node", "zone")
        .agg(F.sort_array(F.collect_set("tile")).alias("tiles"))
    )
    partners = F.array_distinct(F.flatten(F.collect_set("tiles"))).alias("partners")
    return (
        lookup_join(entries, tiles_by_node, ["node", "zone"], "inner")
        .groupBy("key")
        .agg(partners)
    )


def _verify(cell: pa.Table, search: SimilarityConfig) -> pa.Table:
    """Return each linked text in a cell with its local component root and count of linked rows."""
    tile_ids, keys, copies = (
        cell[name].to_numpy() for name in ("tile", "key", "copies")
    )
    side_masks = [tile_ids == cell[side][0].as_py() for side in ("low", "high")]
    similarities = ShingleSets(cell["text"], search.forest.shingle_words).similarities(
        *side_masks
    )
    matches = np.nonzero(similarities >= search.threshold)
    left, right = (
        np.flatnonzero(mask)[indices] for mask, indices in zip(side_masks, matches)
    )
    is_pair = (left < right) | (tile_ids[left] != tile_ids[right])
    left = left[is_pair]
    right = right[is_pair]
    num_rows = len(cell)

    link_counts = np.bincount(left, copies[right], num_rows) + np.bincount(
        right, copies[left], num_rows
    )
    roots = keys[min_component_labels(left, right, num_rows)]
    return pa.table(
        {"a": keys, "b": roots, "links": link_counts.astype(np.int64)}
    ).filter(link_counts > 0)


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents linked to it."""
    return cluster_near_duplicates(corpus.documents(spark, data_dir))
