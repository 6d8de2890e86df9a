"""Tests for retrieval against brute-force scoring and for leak detection in synthetic documents."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from purlin.llm.bm25 import BlockMaxIndex
from purlin.llm.decontamination import (
    ContaminationConfig,
    contamination_report,
    drop_contaminated,
    detect_contamination,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

ITEM_COLUMNS = "item_id long, question string, answer string"
_RNG = random.Random(0)
BENCHMARK_ITEMS = [
    (n, generate_text(_RNG, 200 if n == 7 else 24), generate_text(_RNG, 9))
    for n in range(30)
]


def get_item_text(item_id: int) -> str:
    return " ".join(BENCHMARK_ITEMS[item_id][1:])


def select_leaks(df):
    return (
        df.select("doc_id", F.inline("hits"))
        .filter("is_leak")
        .select("doc_id", "item_id")
    )


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.6])
def test_search_returns_exactly_the_items_meeting_threshold(threshold):
    rng = np.random.default_rng(0)
    frequency = 1 / np.arange(1, 301) ** 0.7
    impacts = rng.random((90, 300)) * (rng.random((90, 300)) < frequency)
    impacts[rng.integers(90, size=300), np.arange(300)] = 0.5
    impacts /= impacts.sum(axis=1, keepdims=True)
    queries = rng.random((400, 300)) < frequency * rng.random((400, 1)) * 6

    items, terms = np.nonzero(impacts)
    index = BlockMaxIndex(terms, items, impacts[items, terms])
    scores = queries @ impacts.T
    expected = [
        (*map(int, idx), float(scores[idx]))
        for idx in zip(*np.nonzero(scores >= threshold))
    ]
    assert 0 < len(expected) < scores.size
    query_arrays = (np.tile(column, 2) for column in np.nonzero(queries))
    assert_same_rows(index.search(*query_arrays, threshold), expected, tolerance=1e-9)


def test_scores_are_bm25_normalized_by_item_self_score(spark):
    bags = [Counter(get_item_text(n).split()) for n in range(len(BENCHMARK_ITEMS))]
    mean_length = sum(bag.total() for bag in bags) / len(bags)

    def bm25(query, bag: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * bag.total() / mean_length)
        doc_freq = {
            term: sum(term in other for other in bags) for term in bag if term in query
        }
        idf = {
            term: math.log1p((len(bags) - n + 0.5) / (n + 0.5))
            for term, n in doc_freq.items()
        }
        return sum(
            idf[term] * bag[term] * 2.2 / (bag[term] + length_norm) for term in idf
        )

    rows = [(n, generate_text(random.Random(n), 100)) for n in range(100, 130)]
    expected_scores = [
        (doc_id, n, bm25(text.split(), bag) / bm25(bag, bag))
        for doc_id, text in rows
        for n, bag in enumerate(bags)
    ]
    result = detect_contamination(
        create_corpus_df(spark, rows),
        create_corpus_df(spark, BENCHMARK_ITEMS, ITEM_COLUMNS),
        ContaminationConfig(0.1),
    )
    scored = result.select("doc_id", F.inline("hits")).select(
        "doc_id", "item_id", "score"
    )
    assert_same_rows(
        scored, [hit for hit in expected_scores if hit[2] >= 0.1], tolerance=1e-9
    )


@pytest.mark.parametrize(
    "shard_words", [10**6, 400], ids=["one shard a length", "many shards"]
)
def test_detects_verbatim_leaks_at_any_offset(spark, shard_words):
    rng = random.Random(1)
    rows = [
        (
            n,
            f"{generate_text(rng, n)} {get_item_text(n % 30)} {generate_text(rng, n % 7 * 20)}",
        )
        for n in range(200)
    ]
    rows += [(1000 + n, generate_text(rng, 300)) for n in range(50)]
    rows += [(2002, f"{generate_text(rng, 200_000)} {get_item_text(22)}")]
    items = create_corpus_df(spark, BENCHMARK_ITEMS, ITEM_COLUMNS)
    result = detect_contamination(
        create_corpus_df(spark, rows),
        items,
        ContaminationConfig(shard_words=shard_words),
    )
    assert_same_rows(select_leaks(result), [(n, n % 30) for n in (*range(200), 2002)])


def test_leak_requires_question_and_answer_in_order(spark):
    rng, (_, question, answer) = random.Random(2), BENCHMARK_ITEMS[3]
    texts = {
        1: f"Q: “{question.upper()}”?\nA: {answer.replace(' ', ', ')}!",
        2: " ".join(
            [*question.split()[:9], "other", *question.split()[10:], "so then", answer]
        ),
        3: f"{question} {generate_text(rng, 9)}",
        4: " ".join(rng.sample(get_item_text(3).split(), 33)),
    }
    result = detect_contamination(
        create_corpus_df(spark, texts.items()),
        create_corpus_df(spark, BENCHMARK_ITEMS, ITEM_COLUMNS),
    )
    assert_same_rows(
        result.select("doc_id", "hits.item_id", "contaminated"),
        [(1, [3], True), (2, [3], True), (3, [3], False), (4, [3], False)],
    )


def test_handles_edge_case_items_and_documents(spark):
    edge_case_items = [
        (None, None, "loaded twice over"),
        (40, "", None),
        (41, "日本語", ""),
        *BENCHMARK_ITEMS[:2] * 2,
    ]
    items = with_conflicting_columns(
        create_corpus_df(spark, edge_case_items, ITEM_COLUMNS)
    )
    docs = with_conflicting_columns(
        create_corpus_df(spark, [*EDGE_CASE_ROWS, (1, get_item_text(1))])
    )
    expected_leaks = [(903, None), (903, None), (-5, 41), (1, 1)]
    assert_same_rows(select_leaks(detect_contamination(docs, items)), expected_leaks)
    is_clean = "doc_id IS NULL OR doc_id IN (900, 901, 902) OR text LIKE 'another%'"
    assert_same_rows(drop_contaminated(docs, items), docs.filter(is_clean))
    assert_same_rows(drop_contaminated(docs, items.limit(0)), docs)
    assert drop_contaminated(docs.limit(0), items).isEmpty()


def test_report_matches_ngram_overlap_on_sample_data(spark, given_dir, given_documents):
    def get_ngrams(text: str) -> set[tuple]:
        tokens = re.findall(r"\w+", text.lower())
        return set(zip(*(tokens[n:] for n in range(4))))

    items = pq.read_table(f"{given_dir}/benchmark.parquet").to_pylist()
    items = {item["item_id"]: get_ngrams(item["text"]) for item in items}
    expected = []
    for doc in given_documents:
        doc_ngrams = get_ngrams(doc["text"])
        leaked = [
            n
            for n, ngrams in items.items()
            if len(ngrams & doc_ngrams) > len(ngrams) / 2
        ]
        expected.append((doc["doc_id"], bool(leaked), leaked))

    result = contamination_report(spark, given_dir)
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,contaminated:boolean,leaked_items:array<bigint>,top_score:double>"
    )
    assert any(row[1] for row in expected)
    assert_same_rows(result.drop("top_score"), expected)
