"""A MinHash LSH forest for finding near-duplicate candidates by word shingle similarity.

Each *tree* is a trie, stored as a sorted list of *labels* made of a few MinHash values per text.
Texts with Jaccard similarity ``s`` share a node at depth ``d`` with probability ``s ** d``.
Signatures are independent of the similarity threshold: a search starts at the leaves and shortens
the matched prefixes, one tree at a time, until it reaches the target recall
(Bawa, Condie and Ganesan, "LSH forest: self-tuning indexes for similarity search", 2005).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from purlin.llm import corpus
from purlin.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    mix64,
    rolling_hashes,
    run_start_mask,
)
from purlin.llm.shingles import shingle_positions
from purlin.llm.words import WHITE_SPACE, split_words

VALUE_BYTES = 2


@dataclass(frozen=True)
class LshForest:
    """A forest of ``trees`` tries with ``depth`` MinHash values per label, over word shingles."""

    trees: int = 40
    depth: int = 8
    shingle_words: int = 5

    def signature(self) -> Column:
        """Return the MinHash signature of ``text``: its labels for all trees, concatenated."""
        return corpus.map_text_batches(self._sign, pa.binary())

    def prefix_lengths(self, threshold: float, recall: float) -> list[int]:
        """Return the longest per-tree prefix lengths that achieve ``recall`` at ``threshold``."""
        lengths = [self.depth] * self.trees
        while math.prod(1 - threshold**length for length in lengths) > 1 - recall:
            if max(lengths) == 1:
                raise ValueError(
                    f"A recall of {recall} at {threshold} needs more trees."
                )
            lengths[lengths.index(max(lengths))] -= 1
        return lengths

    def nodes(self, signatures_df: DataFrame, lengths: Sequence[int]) -> DataFrame:
        """Map each ``key``, by its ``signature``, to every ``node`` it may share with other texts.

        The tries are range-partitioned and sorted, so a skewed node spans multiple tasks. All texts
        in a node share one ``head``: their minimum key, or the node id if the node may span batches.
        """
        label_bytes = VALUE_BYTES * self.depth
        label = F.substring("signature", F.col("tree") * label_bytes + 1, label_bytes)
        entries_df = signatures_df.select(
            "*", F.posexplode(F.lit(list(lengths))).alias("tree", "length")
        )
        tries_df = (
            entries_df.select(
                "key", "length", F.concat(_tree_prefix(), label).alias("path")
            )
            .repartitionByRange("path", "key")
            .sortWithinPartitions("path")
        )
        node = F.xxhash64(F.substring("path", 1, VALUE_BYTES * (F.col("length") + 1)))
        entries_df = tries_df.select(node.alias("node"), "key")
        return entries_df.mapInArrow(_drop_singletons, "node long, key long, head long")

    def _sign(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, WHITE_SPACE)
        word_ids, starts, counts = shingle_positions(words, self.shingle_words)
        word_hashes = np.array(
            [*map(xxh3_64_intdigest, words.vocabulary.to_pylist()), 0], np.uint64
        )
        shingle_hashes = rolling_hashes(word_hashes[word_ids], self.shingle_words)[
            starts
        ].astype(np.uint32)

        # Each odd multiplier permutes the 32-bit hash space, producing another MinHash value.
        num_permutations = self.trees * self.depth
        text_offsets = sizes_to_offsets(counts)[:-1]
        minhashes = np.empty((num_permutations, len(texts)), np.uint32)
        for row, multiplier in zip(
            minhashes, mix64(np.arange(num_permutations)).astype(np.uint32) | 1
        ):
            np.minimum.reduceat(shingle_hashes * multiplier, text_offsets, out=row)
        values = mix64(minhashes.T.ravel()).astype(f"u{VALUE_BYTES}")
        return to_binary_array(values, np.arange(len(texts) + 1) * num_permutations)


def _tree_prefix() -> Column:
    """Encode the tree index as a label prefix so that a single sort covers all tries."""
    return F.unhex(F.lpad(F.hex("tree"), 2 * VALUE_BYTES, "0"))


def _drop_singletons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``head`` to sorted trie entries and drop singleton nodes, except at batch boundaries."""
    for batch in batches:
        nodes = batch["node"].to_numpy()
        keys = batch["key"].to_numpy()
        node_starts = np.flatnonzero(run_start_mask(nodes))
        node_sizes = np.diff(node_starts, append=len(nodes))
        is_boundary_node = np.isin(node_starts, node_starts[[0, -1]])
        heads = np.where(
            is_boundary_node, nodes[node_starts], np.minimum.reduceat(keys, node_starts)
        )
        batch_with_heads = batch.append_column(
            "head", pa.array(np.repeat(heads, node_sizes))
        )
        yield batch_with_heads.filter(
            np.repeat(is_boundary_node | (node_sizes > 1), node_sizes)
        )
