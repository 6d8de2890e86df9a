"""Test that streaming results are independent of micro-batch boundaries and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from purlin.sources import change_log
from purlin.streaming import loading, monitoring
from purlin.streaming.feed import STATE_SETTINGS, read_feed
from purlin.tables import TABLES
from tests.support import brute_force, plain
from tests.support.compare import assert_same_rows
from tests.support.events import profile_action
from tests.support.samples import DELIVERY_COLUMNS, make_delivery_row

# Synthetic test data; "{" is a deliberately truncated file.
EDGE_CASE_DELIVERIES = [
    *[make_delivery_row(1, "a.json", {"id": 7}, 0)] * 3,
    make_delivery_row(2, "a.json", {"id": 7}, 1),
    make_delivery_row(3, "a.json", None, 2),
    make_delivery_row(4, None, {"id": 8}, 3),
    *[make_delivery_row(5, "cut.json", "{", 4)] * 2,
    make_delivery_row(6, "empty.json", "", 5),
    *[make_delivery_row(None, "no_id.json", {"id": 9}, 6)] * 2,
]


@pytest.fixture(scope="module")
def data(odd_dir):
    return plain.Data(odd_dir)


@pytest.fixture
def run_roughly(spark, odd_dir, tmp_path, monkeypatch):
    """Run a job over four micro-batches, injecting failures during and just after a commit."""
    monkeypatch.setattr(change_log, "COMMITS_PER_MERGE", 2)
    deliveries = pq.read_table(f"{odd_dir}/roof_deliveries.parquet")
    feed_dir = tmp_path / "feed"
    root = str(tmp_path / "root")
    feed_dir.mkdir()

    def append_batch(batch_index: int):
        rows = deliveries.take(list(range(batch_index, len(deliveries), 4)))
        pq.write_table(rows, Path(feed_dir, f"{batch_index}.parquet"))
        return read_feed(spark, str(feed_dir), files_per_batch=1)

    def run(job_class):
        class FailsDuringCommit(job_class):
            def store(self, batch_df, commit):
                super().store(batch_df, commit)
                raise OSError("made-up failure")

        class FailsAfterCommit(job_class):
            def _commit_batch(self, batch_df, batch_id):
                super()._commit_batch(batch_df, batch_id)
                raise OSError("made-up failure")

        job_class(spark, root).catch_up(append_batch(0))
        feed_df = append_batch(1)
        for failing_job_class in (FailsDuringCommit, FailsAfterCommit):
            with pytest.raises(StreamingQueryException, match="made-up failure"):
                failing_job_class(spark, root).catch_up(feed_df)
        append_batch(2)
        job = job_class(spark, root)
        job.catch_up(append_batch(3))
        assert job.log.last_number() == 3
        return job

    return run


@pytest.fixture
def deliver(spark, tmp_path):
    """Append a Parquet file of deliveries to the feed and return the streaming DataFrame."""

    def append_batch(*rows: tuple):
        df = spark.createDataFrame(list(rows), DELIVERY_COLUMNS)
        df.coalesce(1).write.parquet(f"{tmp_path}/feed", mode="append")
        return read_feed(spark, f"{tmp_path}/feed")

    return append_batch


def test_staging_stream(run_roughly, data, settings):
    with settings({"spark.sql.shuffle.partitions": "9"}):
        job = run_roughly(loading.StagingStream)
    assert_same_rows(job.result(), brute_force.stream_stage_files(data))
    staged_df = (
        job.log.read("staged").select("delivery_id", "staged_text").sort("delivery_id")
    )
    assert [
        (delivery_id, plain.parse(text)) for delivery_id, text in staged_df.collect()
    ] == sorted(
        (d.delivery_id, d.repaired) for d in plain.filter_staged_files(data.deliveries)
    )
    assert_same_rows(
        job.log.read("quarantine").select("delivery_id", "file_text"),
        [
            (d.delivery_id, d.file_text)
            for d in data.deliveries
            if d.status == "skipped"
        ],
    )


def test_table_stream(run_roughly, data):
    stored_tables = run_roughly(loading.TableStream).tables()
    expected = plain.build_output_tables(
        d.model for d in plain.filter_staged_files(data.deliveries)
    )
    for name, rows in expected.items():
        assert_same_rows(stored_tables[name], rows)


def test_current_roof_stream(run_roughly, data):
    job = run_roughly(loading.CurrentRoofStream)
    assert_same_rows(job.result(), brute_force.stream_current_roofs(data))


def test_hourly_status_stream(run_roughly, data):
    job = run_roughly(monitoring.HourlyStatusStream)
    assert_same_rows(job.result(), brute_force.stream_status_by_hour(data))


def test_drift_stream(run_roughly, data):
    job = run_roughly(monitoring.SchemaDriftStream)
    expected = brute_force.stream_schema_drift(data)
    assert_same_rows(job.result(), expected)
    assert_same_rows(job.alerts().select("new_path"), [row[:1] for row in expected])


def test_turnaround_stream(run_roughly, data):
    expected = list(brute_force.stream_fix_turnaround(data))
    assert {row[-1] is None for row in expected} == {True, False}
    assert_same_rows(run_roughly(monitoring.TurnaroundStream).result(), expected)


@pytest.mark.parametrize(
    ("job_class", "state", "expected"),
    [
        (loading.StagingStream, ["delivery_id"], brute_force.stream_stage_files),
        (loading.TableStream, ["digest"], brute_force.stream_load_tables),
    ],
)
def test_long_running_stream_compacts_commits_and_keeps_state_small(
    spark, odd_dir, data, tmp_path, monkeypatch, job_class, state, expected
):
    monkeypatch.setattr(change_log, "COMMITS_PER_MERGE", 3)
    monkeypatch.setattr(change_log, "GRACE_SECONDS", 0)
    deliveries = pq.read_table(f"{odd_dir}/roof_deliveries.parquet")
    root = tmp_path / "root"
    (tmp_path / "feed").mkdir()
    for batch_index in range(9):
        rows = deliveries.take(list(range(batch_index, len(deliveries), 9)))
        pq.write_table(rows, tmp_path / "feed" / f"{batch_index}.parquet")

    job = job_class(spark, str(root))
    query = job.start(read_feed(spark, f"{tmp_path}/feed", files_per_batch=1))
    query.awaitTermination()
    assert job.log.last_number() == 8
    assert max(len(list(subdir.glob("0*"))) for subdir in root.iterdir()) <= 4
    assert_same_rows(job.result(), expected(data))

    (operator,) = query.lastProgress.stateOperators
    assert any(name.startswith("rocksdb") for name in operator.customMetrics)
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)
    assert (
        spark.read.format("statestore").load(f"{root}/_stream").select("key.*").columns
        == state
    )


def test_initially_small_feed_is_read_without_shuffle(spark, odd_dir, capsys):
    read_feed(spark, f"{odd_dir}/roof_deliveries.parquet").explain()
    assert "Exchange" not in capsys.readouterr().out


def test_table_counts_use_parquet_footers(spark, odd_dir, data, tmp_path):
    job = loading.TableStream(spark, f"{tmp_path}/root")
    job.start(read_feed(spark, f"{odd_dir}/roof_deliveries.parquet")).awaitTermination()
    expected = brute_force.stream_load_tables(data)
    profile = profile_action(
        spark, lambda: assert_same_rows(job.result(), expected), tmp_path / "log"
    )

    rows_read = sum(task["Input Metrics"]["Records Read"] for task in profile.tasks())
    assert 0 < rows_read <= len(list(tmp_path.rglob("part-*.parquet")))
    assert len(profile.stages) <= len(TABLES) + 2
    assert all(
        spark.conf.get(key, None) is None for key in loading.FOOTER_COUNT_SETTINGS
    )


def test_table_counts_handle_empty_edge_case_and_duplicate_batches(
    spark, deliver, tmp_path
):
    for rows, roof_count in [
        ([], 0),
        (EDGE_CASE_DELIVERIES, 3),
        (EDGE_CASE_DELIVERIES, 3),
    ]:
        counts_df = loading.TableStream(spark, f"{tmp_path}/root").catch_up(
            deliver(*rows)
        )
        assert_same_rows(
            counts_df, [("1_roof", roof_count), *((t.name, 0) for t in TABLES[1:])]
        )


@pytest.mark.parametrize(
    ("job_class", "feed_scans", "cache_scans"),
    [(loading.StagingStream, 2, 4), (loading.TableStream, 1, len(TABLES))],
)
def test_batch_cache_is_materialized_without_extra_scan(
    spark, deliver, tmp_path, job_class, feed_scans, cache_scans
):
    """Expect one cache scan per output table, plus one in staging to find new IDs."""
    job = job_class(spark, f"{tmp_path}/root")
    feed_df = deliver(*EDGE_CASE_DELIVERIES)
    profile = profile_action(
        spark, lambda: job.start(feed_df).awaitTermination(), tmp_path / "log"
    )
    assert profile.operators().count("Scan parquet") == feed_scans
    assert profile.operators().count("InMemoryTableScan") == cache_scans


def test_staging_handles_empty_edge_case_and_duplicate_batches(
    spark, deliver, tmp_path
):
    outcomes = [
        (1, "a.json", "staged", "a.json", 7),
        (2, "a.json", "staged", "a.json", 7),
        (3, "a.json", "removed", None, None),
        (4, None, "removed", None, None),
        (5, "cut.json", "skipped", None, None),
        (6, "empty.json", "skipped", None, None),
    ]
    for rows, expected in [
        ([], []),
        (EDGE_CASE_DELIVERIES, outcomes),
        (EDGE_CASE_DELIVERIES, outcomes),
    ]:
        job = loading.StagingStream(spark, f"{tmp_path}/root")
        assert_same_rows(job.catch_up(deliver(*rows)), expected)
    assert_same_rows(job.log.read("staged").select("delivery_id"), zip([1, 2]))
    assert_same_rows(job.log.read("quarantine").select("file_text"), zip(["{", ""]))
