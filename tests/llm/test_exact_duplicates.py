"""Tests for exact deduplication against SQL and under hash collisions. The texts are synthetic."""

import pytest
from pyspark.sql import functions as F

from purlin.llm.exact_duplicates import (
    drop_exact_duplicates,
    exact_copy_groups,
    group_exact_duplicates,
)
from tests.llm.samples import EDGE_CASE_ROWS, create_corpus_df, with_conflicting_columns
from tests.support.compare import assert_same_rows

ROWS = [
    *EDGE_CASE_ROWS,
    (1, "one two"),
    (2, "one\v\f two\r\n"),
    (3, "o n e t w o"),
    (4, "One two"),
    (5, "one\N{NO-BREAK SPACE}two"),
    (6, "🙂🙂 x"),
    (7, "🙂 🙂 x"),
    (None, "🙂 🙂 x"),
    (8, "long " * 400_000),
    (9, "long " * 400_000 + "!"),
]


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_groups_match_sql(spark, data_folder, assert_matches_sql, rows):
    docs = with_conflicting_columns(create_corpus_df(spark, rows))
    assert_matches_sql(exact_copy_groups, data_folder(documents=docs), "documents")


def test_groups_match_sql_on_sample_data(given_dir, assert_matches_sql):
    assert_matches_sql(exact_copy_groups, given_dir, "documents")


def test_hash_collisions_do_not_merge_different_texts(spark):
    def weak_digest(content):
        return (F.length(content) % 3).cast("string").cast("binary")

    docs = create_corpus_df(spark, ROWS)
    expected = group_exact_duplicates(docs).drop("digest")
    assert_same_rows(
        group_exact_duplicates(docs, digest=weak_digest).drop("digest"), expected
    )
    assert_same_rows(
        drop_exact_duplicates(docs, digest=weak_digest), drop_exact_duplicates(docs)
    )


def test_deduplication_returns_rows_flagged_kept_with_all_columns(spark):
    docs = with_conflicting_columns(create_corpus_df(spark, ROWS))
    deduped = drop_exact_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    assert_same_rows(
        deduped.select("doc_id"),
        group_exact_duplicates(docs).filter("kept").select("doc_id"),
    )
    assert deduped.filter("doc_id = 2").first() == docs.filter("doc_id = 2").first()


def test_hot_key_forms_one_group_across_salts(spark):
    docs = spark.range(0, 30_000, 1, 12).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 0, 'hot' || repeat(' ', int(id = 29997)), string(id)) AS text",
    )
    duplicates = group_exact_duplicates(docs, salts=5).filter("group_size > 1")
    totals = duplicates.groupBy("keep_id", "group_size").agg(
        F.count("*"), F.count_if("kept")
    )
    assert_same_rows(totals, [(29_997, 10_000, 10_000, 1)])
