"""Tests for the similarity join against a brute-force pairwise comparison on synthetic texts."""

import math
import random
from itertools import combinations

import pytest

from purlin.llm import near_duplicates
from purlin.llm.lsh_forest import LshForest
from purlin.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_clusters,
    cluster_near_duplicates,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support.compare import assert_same_rows


def get_shingles(text: str | None) -> set[tuple]:
    tokens = (text or "").lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))}


def brute_force(rows, threshold=0.8) -> list[tuple]:
    shingles = [get_shingles(text) for _, text in rows]
    degrees = [0] * len(rows)
    clusters = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        min_size, max_size = sorted([len(shingles[a]), len(shingles[b])])
        overlap = (
            len(shingles[a] & shingles[b])
            if min_size >= threshold * max_size - 1
            else 0
        )
        if overlap / (min_size + max_size - overlap) >= threshold:
            degrees[a] += 1
            degrees[b] += 1
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    member_ids = (
        [rows[n][0] for n in members if rows[n][0] is not None] for members in clusters
    )
    return [
        (row[0], min(ids, default=None), n)
        for row, ids, n in zip(rows, member_ids, degrees)
    ]


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate variants near the threshold, a chain of overlapping texts, and unrelated texts."""
    rng = random.Random(seed)
    base = words(rng, 120)
    chain_words = words(rng, 400)

    def make_variant() -> str:
        positions = rng.sample(range(len(base)), rng.randrange(4))
        return " ".join(word + "x" * (i in positions) for i, word in enumerate(base))

    texts = [make_variant() for _ in range(60)] + [
        generate_text(rng, rng.randrange(30)) for _ in range(30)
    ]
    texts += [" ".join(chain_words[i : i + 94]) for i in range(0, 300, 10)]
    texts += ["Two Words", "two\N{EM SPACE}words\n", "two words more"]
    return list(zip(rng.sample(range(800), len(texts)), texts))


@pytest.mark.parametrize(
    "search",
    [
        SimilarityConfig(),
        SimilarityConfig(tile_places=7),
        SimilarityConfig(threshold=0.5, tile_places=20),
    ],
    ids=["defaults", "small tiles", "low threshold"],
)
def test_clusters_and_link_counts_match_brute_force(spark, search):
    rows = generate_near_duplicates(seed=0) + EDGE_CASE_ROWS
    result = cluster_near_duplicates(
        with_conflicting_columns(create_corpus_df(spark, rows)), search
    )
    assert_same_rows(result, brute_force(rows, search.threshold))


def test_dense_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    base = words(random.Random(3), 200)
    original_verify = near_duplicates._verify
    verified_count = spark.sparkContext.accumulator(0)

    def verify_spy(cell, search):
        verified_count.add(len(cell))
        return original_verify(cell, search)

    def make_variant(doc_id: int, *positions: int) -> tuple:
        return doc_id, " ".join(
            f"x{doc_id}" if i in positions else w for i, w in enumerate(base)
        )

    rows = [make_variant(n, n % 200) for n in range(600)] + [
        make_variant(600, 20, 60, 100, 140)
    ]
    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    assert_same_rows(
        cluster_near_duplicates(
            create_corpus_df(spark, rows), SimilarityConfig(tile_places=20)
        ),
        brute_force(rows),
    )
    assert 0 < verified_count.value < 2 * len(rows)


def test_matches_pairs_at_threshold_but_not_just_below(spark):
    def make_text(pair_id: int, length: int) -> str:
        return " ".join(f"w{pair_id}-{n}" for n in range(length))

    rows = [
        (n, make_text(n, length)) for n in range(400) for length in (104, 84 - n % 2)
    ]
    matched = cluster_near_duplicates(create_corpus_df(spark, rows)).filter(
        "n_links = 1"
    )
    assert_same_rows(matched.select("doc_id").distinct(), zip(range(0, 400, 2)))


def test_long_texts_are_compared_without_truncation(spark):
    rng = random.Random(1)
    prefix, body, other_body = (
        generate_text(rng, count) for count in (60_000, 100_000, 100_000)
    )
    rows = [
        (1, f"{prefix} {body}"),
        (2, f"{prefix} {other_body}"),
        (3, f"{prefix[99_000:]} {body}"),
    ]
    assert_same_rows(
        cluster_near_duplicates(create_corpus_df(spark, rows)),
        [(1, 1, 1), (2, 2, 0), (3, 1, 1)],
    )


@pytest.mark.parametrize("tile_places", [1024, 9])
def test_keeps_one_row_per_cluster_with_all_columns(spark, tile_places):
    rows = generate_near_duplicates(seed=2) + EDGE_CASE_ROWS
    docs = with_conflicting_columns(create_corpus_df(spark, rows))
    deduped = drop_near_duplicates(docs, SimilarityConfig(tile_places=tile_places))
    assert deduped.dtypes == docs.dtypes
    # Two unrelated texts share the id 903, so two clusters have that id.
    expected = [903, *{cluster_id for _, cluster_id, _ in brute_force(rows)}]
    assert_same_rows(deduped.select("doc_id"), zip(expected))


def test_empty_input_has_no_clusters(spark):
    assert cluster_near_duplicates(create_corpus_df(spark, [])).isEmpty()


def test_uses_longest_prefixes_that_meet_target_recall():
    def recall(lengths: list[int], similarity: float) -> float:
        return 1 - math.prod(1 - similarity**length for length in lengths)

    for threshold, target in ((0.8, 0.9999), (0.5, 0.9), (0.3, 0.99)):
        shortest, *others = sorted(LshForest().prefix_lengths(threshold, target))
        assert recall([shortest, *others], threshold) >= target
        assert recall([shortest + 1, *others], threshold) < target
    with pytest.raises(ValueError, match="more trees"):
        LshForest(trees=2).prefix_lengths(0.5, 0.99)


def test_clusters_match_brute_force_on_sample_data(spark, given_dir, given_documents):
    result = near_duplicate_clusters(spark, given_dir)
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,class_id:bigint,n_links:bigint>"
    )
    assert_same_rows(
        result, brute_force([(d["doc_id"], d["text"]) for d in given_documents])
    )
