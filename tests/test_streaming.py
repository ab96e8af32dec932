"""Test that streaming results match batch results regardless of micro-batch size or restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from marketloom import StoredTable
from marketloom.catalog import JOBS
from marketloom.sources.staging import STAGING_TABLES
from marketloom.streaming import campaigns, orders, runner
from tests.compare import assert_matches_sql, collect_rows
from tests.tables import campaign, generate_dirty_tables, order

STREAMS = [name for name in JOBS if name.startswith("stream_")]


@pytest.fixture
def stop_after_writing(monkeypatch):
    """Inject a failure after a micro-batch is written but before Spark commits it, forcing a replay on restart."""
    batch_ids_to_fail = set()

    def run_stream(rows, table, write, keep_running):
        def write_then_fail(batch_df, batch_id):
            write(batch_df, batch_id)
            if batch_id in batch_ids_to_fail:
                batch_ids_to_fail.remove(batch_id)
                raise InterruptedError

        runner.run_stream(rows, table, write_then_fail, keep_running)

    for module in (orders, campaigns):
        monkeypatch.setattr(module, "run_stream", run_stream)
    return batch_ids_to_fail.add


@pytest.mark.parametrize("name", STREAMS)
def test_replayed_batch_and_late_files_are_counted_exactly_once(
    spark, staged, output_dir, stop_after_writing, name
):
    data_dir = staged(files=2, **generate_dirty_tables(seed=2))
    stop_after_writing(1)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        JOBS[name](spark, data_dir, output_dir, files_per_batch=1)

    late_tables = generate_dirty_tables(seed=3, size=90)
    staged(orders=late_tables["orders"], campaigns=late_tables["campaigns"])
    assert_matches_sql(JOBS[name](spark, data_dir, output_dir), name, data_dir)
    assert_matches_sql(JOBS[name](spark, data_dir, output_dir), name, data_dir)


def test_rows_without_ids_are_quarantined_once(
    spark, staged, output_dir, stop_after_writing
):
    data_dir = staged(orders=[order("T1", None), order("T2", "C")])
    stop_after_writing(0)
    with pytest.raises(StreamingQueryException):
        orders.stream_clean_transactions(spark, data_dir, output_dir)
    linked_df = orders.stream_clean_transactions(spark, data_dir, output_dir)
    quarantine_df = StoredTable(
        spark, output_dir, "quarantine_unidentified_transactions"
    ).read()
    assert collect_rows(linked_df, "transaction_id", "link_status") == [
        ("T2", "unknown_customer")
    ]
    assert collect_rows(quarantine_df, "transaction_id") == [("T1",)]


def test_late_order_updates_first_touch(spark, staged, output_dir):
    data_dir = staged(orders=[order("T2", "C", "2024-06-01", source="email")])
    orders.stream_customer_journeys(spark, data_dir, output_dir)
    staged(orders=[order("T1", "C", "2019-01-01", source="social")])
    journeys_df = orders.stream_customer_journeys(spark, data_dir, output_dir)
    assert collect_rows(journeys_df, "touches", "first_channel", "last_channel") == [
        (2, "Social", "Email")
    ]


def test_late_duplicate_can_remove_date_from_email_pressure(spark, staged, output_dir):
    data_dir = staged(
        campaigns=[campaign("E1", "2024-01-01"), campaign("E2", "2024-01-31")]
    )
    pressure_df = campaigns.stream_email_pressure(spark, data_dir, output_dir)
    assert sorted(collect_rows(pressure_df, "campaigns_30d")) == [(1,), (2,)]
    staged(campaigns=[campaign("E1", "2024-01-01", sent=999, delivered=0)])
    assert collect_rows(
        campaigns.stream_email_pressure(spark, data_dir, output_dir), "campaigns_30d"
    ) == [(1,)]


@pytest.mark.parametrize("name", STREAMS)
def test_stream_starts_with_empty_source_directory(
    spark, tmp_path, staged, output_dir, name
):
    for table in STAGING_TABLES:
        (tmp_path / "data" / f"{table.name}.parquet").mkdir(parents=True)
    assert JOBS[name](spark, str(tmp_path / "data"), output_dir).count() == 0
    data_dir = staged(
        orders=[order("T", "C", campaign="E")],
        campaigns=[campaign("E"), campaign("unused")],
    )
    assert_matches_sql(JOBS[name](spark, data_dir, output_dir), name, data_dir)


def test_running_stream_processes_new_files(spark, staged, output_dir):
    table = StoredTable(spark, output_dir, "daily_revenue")

    def wait_for_orders(expected_count):
        deadline = time.monotonic() + 60
        while not (
            table.exists()
            and collect_rows(table.read(), "orders") == [(expected_count,)]
        ):
            assert time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        data_dir = staged(orders=[order("T1", "C")])
        future = pool.submit(
            orders.stream_daily_revenue, spark, data_dir, output_dir, keep_running=True
        )
        try:
            wait_for_orders(1)
            staged(orders=[order("T2", "C")])
            wait_for_orders(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_rows(future.result(), "net_revenue") == [(20,)]
