"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st
from pyspark.sql import functions as F

from purlin.llm import pii
from purlin.llm.pii_labelers import find_strict_spans
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_records

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Maps each input sentence to its expected redacted output.
REDACTION_CASES = {
    "please call (415) 555-0132 today": "please call [phone] today",
    "a note from Maria Quintero, who left": "a note from [name], who left",
    "we met Mr. Zorvan Teskel there": "we met Mr. [name] there",
    "we saw Dr. Helen Marsh then": "we saw Dr. [name] then",
    "she lives at 12 Larch Grove Road now": "she lives at [address] now",
    "write to kim [at] example [dot] org soon": "write to [email] soon",
    "his ssn is 219-09-9999 it says": "his ssn is [national_id] it says",
    "she was born on 14.03.1988 in town": "she was born on [birth_date] in town",
    "from host 2001:db8::8a2e:370:7334 again": "from host [ip] again",
    "seat 12 4111 1111 1111 1111 paid": "seat 12 [card] paid",
}
NON_PII_SENTENCES = [
    "see the General Public License for more",
    "the Mary Foundation gave money",
    "your order 415-555-0132 has shipped",
    "it was published 2021-03-14 in print",
    "part 000-12-3456 fits",
    "code 4111 1111 1111 1112 failed",
    "serial AB-219-09-9999-X is worn",
]


def is_valid_match(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in value if digit.isdigit()]
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        doubled = "".join(str(2 * digit) for digit in digits[-2::-2])
        return (
            14 <= len(digits) <= 19
            and (sum(digits[::-2]) + sum(map(int, doubled))) % 10 == 0
        )
    return kind == "email" or 10 <= len(digits) <= 15


def find_reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_match(kind, match[0])
    ]
    return sorted(
        spans, key=lambda span: (span[1], list(REFERENCE_PATTERNS).index(span[0]))
    )


def embed_in_text(sentences, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (n, f"{generate_text(rng, 8)}; {sentence}; {generate_text(rng, 8)}")
        for n, sentence in enumerate(sentences)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_pii_model(
        create_corpus_df(
            spark, embed_in_text([*REDACTION_CASES, *NON_PII_SENTENCES] * 20, seed=0)
        )
    )


TEXT_FRAGMENTS = [*"@.+- ()_aé1", "a.b", "255", "256", "007", "1.2.3.4"]
TEXT_FRAGMENTS += ["4111111111111111", "+1 555", "x@y.z"]


@search(deadline=None, database=None, max_examples=2000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_strict_spans_match_reference_patterns(text):
    assert find_strict_spans(text) == find_reference_spans(text)


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = np.where(rng.random((50_000, 1)) < pii.PRIOR_PROBABILITY, 1, -1)
    votes = np.where(rng.random((50_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated = pii.estimate_accuracies(patterns, counts, priors=np.full(4, 0.8))
    assert estimated == pytest.approx(accuracies, abs=0.02)


def test_classifier_detects_pii_and_ignores_hard_negatives(spark, model):
    pii_df = pii.find_pii(
        create_corpus_df(
            spark, embed_in_text([*REDACTION_CASES, *NON_PII_SENTENCES], seed=1)
        ),
        model,
    )
    assert pii_df.filter("exists(pii, span -> span.is_certain)").isEmpty()
    assert_same_rows(
        pii_df.select("doc_id", pii.redact_pii(F.col("text"), F.col("pii"))),
        embed_in_text([*REDACTION_CASES.values(), *NON_PII_SENTENCES], seed=1),
    )


def test_classifier_generalizes_to_unseen_values(spark, model):
    texts = [
        "fax: 030 5550 1234.",
        "ask Pierre Valcourt!",
        "invoice 212-555-0188",
        "In Green Park",
    ]
    pii_df = pii.find_pii(create_corpus_df(spark, enumerate(texts)), model).select(
        "doc_id", "pii.kind"
    )
    assert_same_rows(pii_df, [(0, ["phone"]), (1, ["name"]), (2, []), (3, [])])


def test_strict_spans_are_kept_regardless_of_model_score(spark, model):
    docs_df = create_corpus_df(
        spark, [(1, "🙂 version 1.2.3.4.5 and +4222222222222 6")]
    )
    pii_df = pii.find_pii(docs_df, model, threshold=1.0)
    spans_df = pii_df.select(F.inline("pii")).drop("probability")
    assert_same_rows(
        spans_df, [(*span, True) for span in find_reference_spans(docs_df.first().text)]
    )
    assert (
        pii_df.select(pii.redact_pii(F.col("text"), F.col("pii"))).first()[0].count("2")
        == 0
    )


def test_handles_edge_case_and_very_long_texts(spark):
    repeated_text = " ".join(
        fragment * 200_000 for fragment in ("a", "1", "1 ", "@", "+1", "a.")
    )
    rows = [*EDGE_CASE_ROWS, (1, f"{repeated_text} {'f:' * 500} last@example.org")]
    docs_df = with_conflicting_columns(create_corpus_df(spark, rows))
    records = collect_records(
        pii.find_pii(docs_df.withColumn("pii", F.lit(1)), pii.fit_pii_model(docs_df))
    )
    kinds = [
        [span["kind"] for span in row["pii"] if span["is_certain"]] for row in records
    ]
    assert kinds == [[]] * len(EDGE_CASE_ROWS) + [["email"]]


def test_model_fit_on_empty_input_adds_no_spans(spark):
    model = pii.fit_pii_model(create_corpus_df(spark, []))
    assert pii.find_pii(create_corpus_df(spark, []), model).isEmpty()
    assert (
        pii.find_pii(create_corpus_df(spark, enumerate(REDACTION_CASES)), model)
        .filter("size(pii) > 0")
        .isEmpty()
    )


def test_report_matches_reference_on_given_documents(spark, given_dir, given_documents):
    report_df = pii.personal_data_report(spark, given_dir)
    assert report_df.schema.simpleString() == (
        "struct<doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,"
        "base_sha256:string,spans:string>"
    )
    rows_by_id = {row.doc_id: row for row in report_df.collect()}
    assert len(rows_by_id) == len(given_documents)
    for doc in given_documents:
        row, spans = rows_by_id[doc["doc_id"]], find_reference_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            [span[0] for span in spans].count(k) for k in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9]{4}|@|[0-9][.][0-9]+[.]", doc["text"])
