"""Tests for writing and reading WARC archives. Pages are synthetic, and some mimic WARC records."""

import gzip
import random
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from purlin.llm import warc
from purlin.llm.warc_format import serialize
from tests.llm.samples import create_corpus_df, generate_text, with_conflicting_columns
from tests.support.compare import assert_same_rows

PAGE_COLUMNS = "page_id long, url string, html string"
EMBEDDED_RECORD = serialize(
    {"WARC-Type": "response", "Page-ID": 666}, b"not a record", None
)
PAGES = [
    *((n, f"https://example.org/{n}", "é" * 500) for n in (3, 9, 5, 9)),
    *((n, "https://example.org/short", "x" * 999) for n in (10, 11)),
    (12, None, None),
    (13, "https://example.org/a b\r\nContent-Length: 0\r\n\r\n", ""),
    (14, "", EMBEDDED_RECORD.decode() * 30),
    (None, "no id", "<p>\0</p>\r\n\r\n"),
    (15, "https://example.org/long", generate_text(random.Random(0), 300_000)),
]


def read_warc_folder(spark, archive_dir, **options):
    return warc.read_archives(warc.list_archives(spark, str(archive_dir)), **options)


@pytest.mark.parametrize("rows", [PAGES, []], ids=["odd", "empty"])
def test_round_trip_matches_sql(spark, data_folder, assert_matches_sql, rows):
    pages_df = with_conflicting_columns(create_corpus_df(spark, rows, PAGE_COLUMNS))
    assert_matches_sql(warc.archive_round_trip, data_folder(pages=pages_df), "pages")


def test_round_trip_matches_sql_on_given_pages(given_dir, assert_matches_sql):
    assert_matches_sql(warc.archive_round_trip, given_dir, "pages")


@pytest.mark.parametrize("split_bytes", [97, 2**20])
def test_archives_embedded_in_payloads_are_not_parsed_as_records(
    spark, tmp_path, split_bytes
):
    # Compression level 0 stores the nested gzip members verbatim. The last payload omits its
    # record terminator, so the embedded record ends exactly on a real record boundary.
    payloads = [
        EMBEDDED_RECORD * 6,
        gzip.compress(EMBEDDED_RECORD) * 6,
        b"WARC/1.1\r\n",
        b"\x1f\x8b\x08",
        EMBEDDED_RECORD[:-4],
    ]
    expected = []
    for file_name, level in (
        ("a b.warc", None),
        ("stored.warc.gz", 0),
        ("packed.warc.gz", 6),
    ):
        content = b""
        for page_id, payload in enumerate(payloads * 2):
            expected.append((file_name, len(content), str(page_id), payload))
            content += serialize(
                {"WARC-Type": "resource", "Page-ID": page_id}, payload, level
            )
        (tmp_path / file_name).write_bytes(content)
    (tmp_path / "empty.warc").touch()

    records_df = read_warc_folder(spark, tmp_path, split_bytes=split_bytes)
    file_name = F.substring_index("path", "/", -1)
    assert_same_rows(
        records_df.select(file_name, "offset", "fields.page-id", "payload"), expected
    )


@pytest.mark.parametrize("level", [None, 6])
def test_corrupt_record_raises_in_strict_mode_and_stops_reading_otherwise(
    spark, tmp_path, level
):
    record = serialize({"WARC-Type": "resource"}, b"some payload", level)
    (tmp_path / "cut.warc").write_bytes(record * 5 + record[:-9] + b"junk")
    assert read_warc_folder(spark, tmp_path, split_bytes=256, strict=False).count() == 5
    with pytest.raises(
        PythonException, match=f"no complete record at offset {5 * len(record)}"
    ):
        read_warc_folder(spark, tmp_path).count()


def test_archives_follow_warc_spec_and_revisits_have_no_payload(spark, tmp_path):
    pages_df = create_corpus_df(spark, PAGES[:2], PAGE_COLUMNS).coalesce(1)
    warc.write_archives(
        pages_df, str(tmp_path), fetched_at=datetime(2024, 5, 1, tzinfo=UTC)
    )
    (archive_path,) = tmp_path.iterdir()
    _, revisit, response = (
        gzip.decompress(archive_path.read_bytes()).decode().split("WARC/1.1\r\n")
    )
    record_id = response.split("\r\n")[1].removeprefix("WARC-Record-ID: ")
    assert response.startswith("WARC-Type: response\r\n") and response.endswith(
        "éé\r\n\r\n"
    )
    assert revisit.startswith("WARC-Type: revisit\r\n") and "é" not in revisit
    assert f"WARC-Refers-To: {record_id}\r\n" in revisit
    assert "WARC-Date: 2024-05-01T00:00:00Z\r\n" in revisit
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(tmp_path))


def test_retried_write_task_leaves_no_duplicates(spark, tmp_path, settings):
    def fail_on_first_attempt(urls: pa.Array) -> pa.Array:
        if TaskContext.get().attemptNumber() == 0 and "19" in urls.to_pylist():
            raise OSError("made-up failure")
        return urls

    pages_df = spark.range(20).selectExpr(
        "id AS page_id", "string(id) AS url", "'<p>' AS html"
    )
    flaky_df = pages_df.withColumn(
        "url", F.arrow_udf(fail_on_first_attempt, "string")("url")
    )
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        warc.write_archives(flaky_df, str(tmp_path))
    result_df = warc.extract_pages(read_warc_folder(spark, tmp_path))
    assert_same_rows(result_df.select("page_id"), zip(range(20)))
