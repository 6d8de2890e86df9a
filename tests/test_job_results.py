"""Compare deterministic jobs with SQL or plain Python on edge-case, typical and empty tables."""

import tomllib
from concurrent.futures import ThreadPoolExecutor
from importlib.resources import read_text

import duckdb
import pytest
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from purlin.jobs import all_jobs
from purlin.plans.statements import has_sql, read_job_sql
from purlin.tables import TABLES
from tests.support import brute_force, plain
from tests.support.compare import assert_same_rows, collect_rows

JOBS = all_jobs()
EXPECTED_COLUMNS = tomllib.loads(read_text("tests.support", "job_columns.toml"))


@pytest.fixture(scope="session")
def data(data_dir):
    return plain.Data(data_dir)


@pytest.fixture(scope="session")
def results(request, spark, data_dir):
    """Return a future for each selected job. Jobs run concurrently because each uses few cores."""
    module_items = [
        item for item in request.session.items if item.module.__name__ == __name__
    ]
    job_names = {
        item.callspec.params.get("name") for item in module_items
    } & JOBS.keys()

    def run_job(name: str):
        return JOBS[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in sorted(job_names)}


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_expected_schema(results, name):
    schema = from_arrow_schema(results[name].result().schema)
    assert (
        schema.simpleString()
        == StructType.fromDDL(EXPECTED_COLUMNS[name]).simpleString()
    )


@pytest.mark.parametrize("name", [name for name, job in JOBS.items() if has_sql(job)])
def test_job_matches_its_sql(data_dir, results, name):
    with duckdb.connect() as connection:
        for table in plain.TABLE_NAMES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(read_job_sql(JOBS[name])).to_arrow_table()
    actual = results[name].result()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected, tolerance=1e-9)


@pytest.mark.parametrize("name", [name for name in JOBS if hasattr(brute_force, name)])
def test_job_matches_brute_force(data, results, name):
    assert_same_rows(results[name].result(), getattr(brute_force, name)(data))


def test_staged_text_matches_repaired_documents(spark, data_dir, data):
    staged = collect_rows(JOBS["stage_files"](spark, data_dir))
    files = {file.file_name: file for file in data.files if file.status != "ignored"}
    assert_same_rows(
        [row[:3] for row in staged],
        [(name, file.status, file.staged_name) for name, file in files.items()],
    )
    for name, status, _, text in staged:
        if status == "skipped":
            assert text is None
        else:
            assert plain.parse(text) == files[name].repaired
            assert "\n" not in text and "\r" not in text
            assert plain.File(name, text).status == "staged"


def test_quarantine_records_reason_for_each_malformed_file(spark, data_dir, data):
    quarantined = collect_rows(JOBS["quarantine_malformed"](spark, data_dir))
    skipped = [file for file in data.files if file.status == "skipped"]
    assert_same_rows(
        [row[:4] for row in quarantined],
        [
            (file.file_name, file.sender, file.reason, file.byte_count)
            for file in skipped
        ],
    )
    assert all(detail for *_, detail in quarantined)


def test_row_and_null_counts_match_output_tables(spark, data_dir, data):
    tables = plain.build_output_tables(data.archive.values())
    expected = [
        (spec.name, i + 1, column, len(rows), sum(row[i] is None for row in rows))
        for spec, rows in zip(TABLES, tables.values())
        for i, column in enumerate(spec.columns)
    ]
    assert len(expected) == 101
    assert_same_rows(JOBS["build_table_set"](spark, data_dir), expected)
