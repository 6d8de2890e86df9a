"""Tests for suffix sorting and repeated span removal against brute force on synthetic text."""

import hashlib
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st

from purlin.llm import prefix_free
from purlin.llm.arrays import to_ragged_bytes
from purlin.llm.parcels import ShuffleRouter, deserialize_tables
from purlin.llm.repeated_spans import remove_repeated_spans, repeated_span_report
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows


def brute_force(rows, length=50):
    def sliding_windows(content: bytes):
        return enumerate(
            content[offset : offset + length]
            for offset in range(len(content) - length + 1)
        )

    ranked_docs = [
        (i, math.inf if i is None else i, (text or "").encode()) for i, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, content in sorted(ranked_docs, key=lambda row: row[1]):
        for _, window in sliding_windows(content):
            min_rank_by_window.setdefault(window, rank)
    for doc_id, rank, content in ranked_docs:
        is_duplicate = np.zeros(len(content), bool)
        for offset, window in sliding_windows(content):
            if min_rank_by_window[window] < rank:
                is_duplicate[offset : offset + length] = True
        bounds = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).tolist()
        spans = [
            {"start": start, "end": end}
            for start, end in zip(bounds[::2], bounds[1::2])
        ]
        yield doc_id, len(content), spans, np.frombuffer(content, np.uint8)[
            ~is_duplicate
        ].tobytes()


def generate_overlapping_documents(seed: int) -> list[tuple]:
    """Generate documents mixing random text with shared excerpts near the minimum match length."""
    rng = random.Random(seed)
    passages = [generate_text(rng, 60, language) for language in ("en", "fr", "ru")]
    passages += ["ab" * 99, "\0" * 300]

    def generate_fragment() -> str:
        start = rng.randrange(100)
        excerpt = rng.choice(passages)[
            start : start + rng.choice([25, 49, 50, 51, 180])
        ]
        return rng.choice([excerpt, generate_text(rng, 3)])

    doc_ids = rng.sample(range(-100, 800), 120)
    return [
        (doc_id, "".join(generate_fragment() for _ in range(rng.randrange(7))))
        for doc_id in doc_ids
    ]


@search(deadline=None, database=None)
@given(
    st.lists(
        st.binary(max_size=30) | st.text("ab\0", max_size=120).map(str.encode),
        min_size=1,
    )
)
def test_prefix_free_parsing_sorts_all_suffixes(texts):
    texts += [first + second for first, second in zip(texts, reversed(texts))]
    content, bounds = to_ragged_bytes(pa.array(texts, pa.binary()))
    suffix_array = prefix_free.sort_suffixes(content, bounds)
    ends = bounds[np.searchsorted(bounds, suffix_array, "right")]
    expected = sorted(text[offset:] for text in texts for offset in range(len(text)))
    assert [
        content[start:end].tobytes() for start, end in zip(suffix_array, ends)
    ] == expected


def test_repetitive_text_has_a_small_dictionary():
    text = np.frombuffer(
        generate_text(random.Random(0), 300).encode() * 50 + b"\0", np.uint8
    )
    parse = prefix_free.parse_phrases(text.astype(np.uint16), np.array([0, len(text)]))
    assert len(parse.dictionary) + len(parse.phrases) < len(text) / 8


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"block_bytes": 900, "crowded": 6, "fan_out": 3},
        {"block_bytes": 4000, "length": 7},
    ],
    ids=["defaults", "small blocks, crowded anchors, several hops", "short strings"],
)
def test_removed_spans_match_brute_force(spark, options):
    rows = (
        generate_overlapping_documents(seed=len(options))
        + EDGE_CASE_ROWS
        + [(950, EDGE_CASE_ROWS[3][1] + EDGE_CASE_ROWS[5][1])]
    )
    result_df = remove_repeated_spans(
        with_conflicting_columns(create_corpus_df(spark, rows)), **options
    )
    assert_same_rows(result_df, brute_force(rows, options.get("length", 50)))


def test_ignores_matches_spanning_boundaries_or_within_one_document(spark):
    text = generate_text(random.Random(1), 40)[:80]
    rows = [(1, text[:40]), (2, text[40:]), (3, text + text)]
    result_df = remove_repeated_spans(create_corpus_df(spark, rows).coalesce(1))
    assert result_df.filter("size(spans) > 0").isEmpty()


def test_very_long_texts_are_fully_scanned(spark):
    text = generate_text(random.Random(2), 60_000)
    rows = [
        (1, text),
        (2, f"{text[:200_000]}#{text[-70:]}"),
        (3, "z" * 150_000),
        (4, "z" * 70_000),
    ]
    assert_same_rows(
        remove_repeated_spans(create_corpus_df(spark, rows), crowded=1000),
        brute_force(rows),
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["no rows", "no text"])
def test_handles_empty_input(spark, rows):
    assert_same_rows(
        remove_repeated_spans(create_corpus_df(spark, rows)), brute_force(rows)
    )


def test_shuffle_batches_per_task_do_not_exceed_fan_out():
    router = ShuffleRouter(places=1000, fan_out=10)
    addresses = np.arange(1000)
    batches = router.send(pa.table({"address": addresses}), sender=7)
    assert len(batches) <= 10
    assert (
        sorted(deserialize_tables(batches["parcel"].to_pylist())["address"].to_pylist())
        == addresses.tolist()
    )


def test_report_matches_brute_force_on_given_documents(
    spark, given_dir, given_documents
):
    report_df = repeated_span_report(spark, given_dir)
    assert report_df.schema.simpleString() == (
        "struct<doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string>"
    )
    reference_rows = brute_force(
        [(doc["doc_id"], doc["text"]) for doc in given_documents]
    )
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in reference_rows
    ]
    assert_same_rows(report_df, expected)
