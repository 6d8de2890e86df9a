"""Detect benchmark contamination in training documents.

Benchmark items are indexed with BM25, and every passage of every document is used as a query. An
item is retrieved if the passage reaches a given fraction of the item's score against itself. A
bag-of-words model cannot distinguish a quotation from text on the same topic, so each hit is then
verified by word n-gram overlap, separately for the question and the answer.

The corpus is never shuffled. The index is broadcast in shards, and each pass over the corpus loads
a bounded amount of shard data. Larger benchmarks need more passes but produce the same results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from purlin.llm import corpus
from purlin.llm.arrays import sizes_to_offsets, parent_indices, concat_ranges
from purlin.llm.bm25 import BlockMaxIndex
from purlin.llm.words import PUNCTUATION_AND_SPACE, split_words
from purlin.operators.keyed import with_group_aggregates
from purlin.sources import datasets
from purlin.workspace import checkpoint, materialize

# Standard BM25 parameters: term frequency saturation and length normalization.
K1, B = 1.2, 0.75

HITS = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "score": pa.float64(),
            "question_overlap": pa.float64(),
            "answer_overlap": pa.float64(),
            "is_leak": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Contamination thresholds and the limit on benchmark words loaded per pass.

    A passage leaks an item if it reaches ``min_score`` and contains at least ``min_overlap`` of the
    ``ngram_words``-grams of both question and answer. Passages are sliding windows with 50% overlap.
    Their size starts at ``passage_words`` and doubles until the item fits in half a window, which
    guarantees that every quotation is fully contained in some passage.
    """

    min_score: float = 0.5
    min_overlap: float = 0.5
    ngram_words: int = 3
    passage_words: int = 128
    shard_words: int = 2_000_000


def detect_contamination(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add or replace the ``hits`` and ``contaminated`` columns.

    ``items`` must have ``item_id``, ``question`` and ``answer``. ``hits`` lists the retrieved items
    by id, each with the score and overlaps of its best passage and an ``is_leak`` flag. Matching
    ignores case and punctuation, and texts are never truncated. Null or empty texts have no hits.

    A question or answer with no words counts as fully matched, but an item with no words at all is
    never retrieved. Items are deduplicated; distinct items may share an id, including null. All
    rows and other columns are preserved, so duplicate rows get identical hits and an empty corpus
    gives an empty result. An empty benchmark flags no documents.
    """
    docs = docs.withColumn("hits", F.array().cast(from_arrow_type(HITS)))
    loaded_words = 0
    for shard in _build_shards(items, config):
        if loaded_words and loaded_words + shard.words > config.shard_words:
            docs, loaded_words = materialize(docs), 0
        loaded_words += shard.words
        docs = docs.withColumn(
            "hits", F.sort_array(F.concat("hits", _find_shard_hits(shard, docs)))
        )
    return docs.withColumn("contaminated", F.exists("hits", lambda hit: hit["is_leak"]))


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows flagged by ``detect_contamination``, leaving the rest unchanged."""
    flagged_df = detect_contamination(
        docs.select(corpus.row_struct(), "text"), items, config
    )
    return flagged_df.where(~F.col("contaminated")).select("row.*")


def split_into_qa_pairs(items: DataFrame) -> DataFrame:
    """Split the words of each item's ``text`` in half to form a question and an answer."""
    words = F.split(F.trim(corpus.text_or_empty()), r"\s+")
    midpoint = F.ceil(F.size(words) / 2).cast("int")
    return items.select(
        "item_id",
        F.array_join(F.slice(words, 1, midpoint), " ").alias("question"),
        F.array_join(F.slice(words, midpoint + 1, midpoint), " ").alias("answer"),
    )


def _find_shard_hits(shard: _Shard, docs: DataFrame) -> Column:
    broadcast_shard = docs.sparkSession.sparkContext.broadcast(shard)
    return corpus.map_text_batches(
        lambda texts: broadcast_shard.value.hits(texts), HITS
    )


def _build_shards(items: DataFrame, config: ContaminationConfig) -> Iterator[_Shard]:
    """Compute term weights over the whole benchmark, then collect and index one shard at a time."""
    tokenized_df = items.select("item_id", "question", "answer").distinct()
    for field in ("question", "answer"):
        words = corpus.map_text_batches(_word_lists, pa.list_(pa.binary()))
        tokenized_df = (
            tokenized_df.withColumnRenamed(field, "text")
            .withColumn(field, words)
            .drop("text")
        )

    base_stride = config.passage_words // 2
    doublings = F.greatest(F.ceil(F.log2(F.col("length") / base_stride)), F.lit(0))
    tokenized_df = checkpoint(
        tokenized_df.withColumn("length", F.size("question") + F.size("answer"))
        .withColumn("stride", (base_stride * F.pow(2, doublings)).cast("long"))
        .withColumn("item", F.monotonically_increasing_id())
    ).where("length > 0")
    stride_stats = (
        tokenized_df.groupBy("stride").agg(F.count("*"), F.sum("length")).collect()
    )
    if not stride_stats:
        return

    _, num_items, words = map(sum, zip(*stride_stats))
    indexed_df = checkpoint(
        tokenized_df.join(
            _build_postings(tokenized_df, num_items, words / num_items), "item"
        )
    )
    for stride, _, words in stride_stats:
        num_shards = -(-words // config.shard_words)
        for shard_id in range(num_shards):
            in_shard = (F.col("stride") == stride) & (
                F.pmod(F.xxhash64("item"), num_shards) == shard_id
            )
            if shard_items := indexed_df.where(in_shard).toArrow():
                yield _Shard(shard_items, stride, config)


def _build_postings(items: DataFrame, num_items: int, mean_length: float) -> DataFrame:
    """Return each ``item`` with its ``postings``: its distinct terms and their BM25 weights."""
    terms_df = items.select(
        "item", "length", F.explode(F.concat("question", "answer")).alias("term")
    )
    term_counts_df = terms_df.groupBy("item", "length", "term").agg(
        F.count("*").alias("frequency")
    )
    term_counts_df = with_group_aggregates(
        term_counts_df, ["term"], F.count("*").alias("items")
    )

    term_freq = F.col("frequency")
    doc_freq = F.col("items")
    idf = F.log1p((num_items - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = K1 * (1 - B + B * F.col("length") / mean_length)
    weight = idf * term_freq * (K1 + 1) / (term_freq + length_norm)
    postings = F.collect_list(F.struct("term", weight.alias("weight")))
    return term_counts_df.groupBy("item").agg(postings.alias("postings"))


def _word_lists(texts: pa.Array) -> pa.Array:
    words = split_words(texts, PUNCTUATION_AND_SPACE)
    return pa.ListArray.from_arrays(words.bounds, words.vocabulary.take(words.ids))


class _Shard:
    """The BM25 index and tokenized text of a subset of items, each at most ``stride`` words long."""

    def __init__(self, items: pa.Table, stride: int, config: ContaminationConfig):
        self.words = pc.sum(items["length"]).as_py()
        self._stride, self._criteria = stride, config
        self._item_ids = items["item_id"].to_pylist()

        postings = items["postings"].combine_chunks()
        terms, weights = postings.flatten().flatten()
        vocabulary = (
            terms.value_counts().sort("descending", by="counts").field("values")
        )
        self._numbers = {
            term: term_id for term_id, term in enumerate(vocabulary.to_pylist())
        }

        item_indices = postings.value_parent_indices().to_numpy()
        weights = weights.to_numpy()
        normalized_weights = weights / np.bincount(item_indices, weights)[item_indices]
        self._index = BlockMaxIndex(
            pc.index_in(terms, vocabulary).to_numpy(), item_indices, normalized_weights
        )
        self._parts = [
            pa.ListArray.from_arrays(
                words.offsets, pc.index_in(words.values, vocabulary)
            )
            for words in (
                items[field].combine_chunks() for field in ("question", "answer")
            )
        ]

    def hits(self, texts: pa.Array) -> pa.Array:
        """Search the shard and return the hits for each text as an array of type ``HITS``."""
        words = split_words(texts, PUNCTUATION_AND_SPACE)
        term_id_lookup = [
            self._numbers.get(word, -1) for word in words.vocabulary.to_pylist()
        ]
        term_ids = np.array(term_id_lookup, np.int64)[words.ids]

        passage_counts = np.maximum(-(-np.diff(words.bounds) // self._stride) - 1, 1)
        text_indices = parent_indices(passage_counts)
        starts = words.bounds[text_indices] + self._stride * concat_ranges(
            np.zeros_like(passage_counts), passage_counts
        )
        ends = np.minimum(starts + 2 * self._stride, words.bounds[text_indices + 1])
        in_vocab_offsets = sizes_to_offsets(term_ids >= 0)
        sizes = in_vocab_offsets[ends] - in_vocab_offsets[starts]
        queries = (
            parent_indices(sizes),
            term_ids[term_ids >= 0][concat_ranges(in_vocab_offsets[starts], sizes)],
        )

        best_hits: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for passage_idx, item_idx, score in self._index.search(
            *queries, self._criteria.min_score
        ):
            passage_terms = term_ids[starts[passage_idx] : ends[passage_idx]].tolist()
            overlaps = [
                self._overlap(field[item_idx].as_py(), passage_terms)
                for field in self._parts
            ]
            text_hits = best_hits[text_indices[passage_idx]]
            text_hits[item_idx] = max(
                text_hits.get(item_idx, ()), (min(overlaps), score, *overlaps)
            )
        return pa.array(
            [[self._hit(*hit) for hit in text_hits.items()] for text_hits in best_hits],
            HITS,
        )

    def _overlap(self, field: list[int], passage: list[int]) -> float:
        """Return the fraction of a field's distinct n-grams in a passage, with n capped at its length."""
        n = min(self._criteria.ngram_words, len(field))
        field_ngrams, passage_ngrams = (
            set(zip(*(ids[i:] for i in range(n)))) for ids in (field, passage)
        )
        return (
            len(field_ngrams & passage_ngrams) / len(field_ngrams)
            if field_ngrams
            else 1.0
        )

    def _hit(self, item_idx: int, metrics: tuple) -> tuple:
        lowest_overlap, *hit_fields = metrics
        return (
            self._item_ids[item_idx],
            *hit_fields,
            lowest_overlap >= self._criteria.min_overlap,
        )


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark from a data directory as question-answer pairs."""
    return split_into_qa_pairs(datasets.table(spark, data_dir, "benchmark"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, leaked item ids and top score."""

    def is_leak(hit: Column) -> Column:
        return hit["is_leak"]

    return detect_contamination(
        corpus.documents(spark, data_dir), benchmark_items(spark, data_dir)
    ).select(
        "doc_id",
        "contaminated",
        F.filter("hits", is_leak)["item_id"].alias("leaked_items"),
        F.coalesce(F.round(F.array_max("hits.score"), 6), F.lit(0.0)).alias(
            "top_score"
        ),
    )
