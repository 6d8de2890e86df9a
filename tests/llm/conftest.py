import duckdb
import pyarrow.parquet as pq
import pytest

from purlin.plans.statements import read_job_sql
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="session")
def given_documents(given_dir) -> list[dict]:
    return pq.read_table(f"{given_dir}/documents.parquet").to_pylist()


@pytest.fixture
def data_folder(tmp_path):
    """Return a function that writes DataFrames, keyed by table name, to a data directory."""

    def write_tables(**tables) -> str:
        for name, df in tables.items():
            pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_tables


@pytest.fixture
def assert_matches_sql(spark):
    def compare(job, data_dir: str, table_name: str) -> None:
        with duckdb.connect() as conn:
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
            expected = conn.sql(read_job_sql(job)).to_arrow_table()
        actual = job(spark, data_dir).toArrow()
        assert actual.column_names == expected.column_names
        assert actual.schema.types == expected.schema.types
        assert_same_rows(actual, expected)

    return compare
