"""Tests for batch and streaming jobs with incremental, out-of-order and duplicate feed rows."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from linewright.operators.feed import (
    lines_as_of,
    merge_feed,
    init_ledger,
    build_version_history,
)
from linewright.plans import ledger, outputs
from linewright.queries import feed as queries
from linewright.queries.definitions import render_sql
from linewright.sources.scratch import pin
from linewright.sources.tables import CSV_FILES, FEED, LEDGER, InputTable
from linewright.sources.warehouse import Warehouse
from linewright.streaming import monitors, versions
from tests.support import (
    NEW_YEAR,
    append_rows,
    assert_same_rows,
    make_feed_df,
    feed_row,
    keyed,
    run_sql,
    read_stored_rows,
    make_typed_df,
    typed_line,
)

_UNUSABLE_ROWS_SQL = (
    f"FROM order_line_feed ANTI JOIN ({render_sql('usable_feed')}) USING (feed_id)"
)
_FIRST_DELIVERIES_SQL = f"SELECT first_file_id FROM ({render_sql('stream_csv_ingest')})"

# Job name -> (side table it appends to, column to ignore, SQL for all expected rows).
SIDE_TABLES = {
    "merge_feed_upsert": (ledger.FEED_QUARANTINE.name, "reason", _UNUSABLE_ROWS_SQL),
    "stream_clean_lines": (versions.QUARANTINE, "reason", _UNUSABLE_ROWS_SQL),
    "stream_csv_ingest": (
        outputs.RAW,
        "file_id",
        f"""SELECT * EXCLUDE file_id FROM ({render_sql("load_raw_orders")})
            WHERE file_id IN ({_FIRST_DELIVERIES_SQL})""",
    ),
    "stream_hourly_intake": (
        monitors.LATE_ROWS,
        "",
        """FROM order_line_feed
           WHERE received_at >= date_trunc('hour', changed_at) + INTERVAL 25 HOUR""",
    ),
}
STREAMING_QUERIES = [name for name in vars(queries) if name.startswith("stream_")]


def crash_once(monkeypatch, after_commit: bool) -> None:
    """Make the next release fail immediately before or after it is committed."""
    original_commit = Warehouse.commit

    def failing_commit(self, number, release):
        monkeypatch.setattr(Warehouse, "commit", original_commit)
        if after_commit:
            original_commit(self, number, release)
        raise OSError("crash")

    monkeypatch.setattr(Warehouse, "commit", failing_commit)


@pytest.mark.parametrize("name", [*STREAMING_QUERIES, "merge_feed_upsert"])
def test_incremental_loads_and_crashes_do_not_change_the_result(
    spark, awkward_data, tmp_path, monkeypatch, name
):
    data_dir = str(tmp_path / "data")
    out_dir = str(tmp_path / "out")
    table = CSV_FILES if name == "stream_csv_ingest" else FEED
    incoming_rows = read_stored_rows(table, awkward_data)
    append_rows(LEDGER, data_dir, read_stored_rows(LEDGER, awkward_data))
    job = getattr(queries, name)

    append_rows(table, data_dir, incoming_rows[0::3])
    assert_same_rows(job(spark, data_dir, out_dir), run_sql(render_sql(name), data_dir))
    for offset, after_commit in ((1, False), (2, True)):
        append_rows(table, data_dir, incoming_rows[offset::3])
        crash_once(monkeypatch, after_commit)
        with pytest.raises((OSError, StreamingQueryException), match="crash"):
            job(spark, data_dir, out_dir)
        assert_same_rows(
            job(spark, data_dir, out_dir), run_sql(render_sql(name), data_dir)
        )

    if name in SIDE_TABLES:
        side_table, ignored_column, sql = SIDE_TABLES[name]
        stored_df = Warehouse(spark, out_dir).read(side_table).drop(ignored_column)
        assert_same_rows(stored_df, run_sql(sql, data_dir))


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_stream_without_input_files_returns_empty_result(spark, tmp_path, name):
    for table in (LEDGER, FEED, CSV_FILES):
        Path(table.path(tmp_path)).mkdir()
    assert getattr(queries, name)(spark, str(tmp_path)).isEmpty()


def test_late_row_merges_two_sessions(spark, tmp_path):
    def collect_sessions():
        sessions_df = queries.stream_order_sessions(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return [row[3:] for row in sessions_df.orderBy("session_start").collect()]

    append_rows(
        FEED, tmp_path, [feed_row(1, minute=0), feed_row(2, row_id=2, minute=60)]
    )
    assert collect_sessions() == [(1, 1, True), (1, 1, False)]
    append_rows(FEED, tmp_path, [feed_row(3, minute=30, delay=timedelta(days=14))])
    assert collect_sessions() == [(3, 2, True)]


def test_correction_retracts_line_from_previous_region(spark, tmp_path):
    def ingest_and_count_orders(*rows):
        append_rows(FEED, tmp_path, rows)
        report_df = queries.stream_sales_by_region(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return keyed(report_df, "region", "orders")

    append_rows(LEDGER, tmp_path, [typed_line(1)])
    assert ingest_and_count_orders(feed_row(1, minute=9, region="East")) == {"East": 1}
    assert ingest_and_count_orders(feed_row(2, minute=5, region="North")) == {"East": 1}


def test_running_stream_picks_up_new_files(spark, tmp_path):
    append_rows(FEED, tmp_path, [feed_row(1)])
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    job = monitors.intake_monitor(FEED.read_stream(spark, str(tmp_path)))
    query = job.start(warehouse, every="100 milliseconds")
    try:
        query.processAllAvailable()
        append_rows(
            FEED,
            tmp_path,
            [feed_row(2, minute=59, delay=timedelta(hours=24, minutes=1))],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.read(monitors.HOURLY_INTAKE).first()[1:] == (1, 1, 86_460)


def test_version_history_reconstructs_ledger_at_any_point_in_time(spark, awkward_data):
    lines_df = LEDGER.read(spark, awkward_data)
    feed_df = FEED.read(spark, awkward_data)
    history_df = pin(build_version_history(lines_df, feed_df))
    for hours in (-1, 30, 999):
        as_of = NEW_YEAR + timedelta(hours=hours)
        expected_df = merge_feed(
            init_ledger(lines_df), feed_df.where(feed_df.changed_at <= as_of)
        )
        assert_same_rows(
            lines_as_of(history_df, as_of), expected_df.select(*lines_df.columns)
        )


def test_invalid_batch_is_fully_quarantined_exactly_once(spark, tmp_path):
    rows = [
        feed_row(1),
        feed_row(2, batch_id=2),
        feed_row(3, row_id=2, batch_id=2, discount="1.5"),
    ]
    warehouse = Warehouse(spark, str(tmp_path))
    for _ in range(2):
        results_df = ledger.validate_and_publish_batches(
            make_feed_df(spark, *rows), warehouse
        )
    assert keyed(results_df, "batch_id", "accepted") == {1: True, 2: False}
    assert keyed(warehouse.read(ledger.ACCEPTED_LINES), "row_id", "batch_id") == {1: 1}
    assert_same_rows(
        warehouse.read(ledger.REJECTED_BATCH_ROWS), make_feed_df(spark, *rows[1:])
    )


def test_refresh_recomputes_only_affected_months_and_handles_reverted_correction(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    january_line = typed_line(2, order_date=date(2023, 1, 9))

    def refresh(lines, *rows):
        initial_df = make_typed_df(spark, *lines)
        feed_df = make_feed_df(spark, *rows)
        trend = ledger.refresh_trend(initial_df, feed_df, warehouse).collect()
        return {
            row.month: (row.line_items, row.line_items_change, row.touched)
            for row in trend
        }

    correction = feed_row(1, order_date="2023-02-01")
    corrected = {
        "2023-01": (1, 0, False),
        "2023-02": (1, 1, True),
        "2023-03": (0, -1, True),
    }
    assert refresh([typed_line(1), january_line], correction) == corrected
    # January's line is omitted from here on, so its row can only come from the stored trend.
    assert refresh([typed_line(1)], correction) == corrected
    reverted = {"2023-01": (1, 0, False), "2023-03": (1, 0, False)}
    assert refresh([typed_line(1)], correction, feed_row(2, minute=1)) == reverted


@pytest.mark.parametrize(
    "name",
    [
        "merge_feed_upsert",
        "refresh_monthly_trend",
        "stream_clean_lines",
        "stream_order_sessions",
        "stream_sales_by_region",
    ],
)
def test_small_increment_does_not_rewrite_unaffected_files(
    spark, tmp_path, monkeypatch, name
):
    def run_and_list_files():
        getattr(queries, name)(spark, str(tmp_path), str(tmp_path / "out"))
        tables = Warehouse(spark, str(tmp_path / "out")).snapshot().outputs.values()
        return {file for table in tables for _, _, file in table.get("files", ())}

    monkeypatch.setattr("linewright.sources.keyed.FILE_ROWS", 10)
    orders = {key: f"SO-2023-{key}" for key in range(100, 180)}
    append_rows(
        LEDGER, tmp_path, [typed_line(key, order_id=orders[key]) for key in orders]
    )
    append_rows(
        FEED, tmp_path, [feed_row(key, key, order_id=orders[key]) for key in orders]
    )
    before = run_and_list_files()
    if not name.startswith("stream"):
        monkeypatch.setattr(
            queries, "FEED", InputTable(f"later/{FEED.name}", FEED.schema)
        )
    changes = {"minute": 1, "region": "East", "order_date": "2023-02-01"}
    updates = [
        feed_row(1000 + key, key, order_id=orders[key], **changes) for key in (100, 179)
    ]
    append_rows(queries.FEED, tmp_path, updates)
    assert (
        len(before) >= 8 and len(before & run_and_list_files()) == len(before) * 3 // 4
    )


def test_daily_closes_use_arrival_time_and_are_immutable(spark, tmp_path):
    def run_daily_close(*rows):
        append_rows(FEED, tmp_path, rows)
        closes = queries.daily_ledger_close(
            spark, str(tmp_path), str(tmp_path / "out")
        ).collect()
        return sorted((row.close_date.day, *row[1:9]) for row in closes)

    day = timedelta(days=1)
    append_rows(
        LEDGER,
        tmp_path,
        [typed_line(1, sales=10), typed_line(2, order_id="B", sales=5)],
    )
    first = (1, 3, 1, 1, 1, 3, 1, 1, 37)
    invalid = feed_row(3, quantity="0")
    assert run_daily_close(
        feed_row(1, 2, 9, sales="20"), feed_row(2, 3, sales="7"), invalid
    ) == [first]

    backdated = feed_row(4, 4, customer_id="C", sales="100")
    stale = feed_row(5, 2, 5, day, sales="1")
    update = feed_row(6, 3, 1, 2 * day, sales="1")
    later = [(2, 1, 0, 0, 0, 4, 1, 2, 137), (3, 2, 0, 0, 0, 4, 1, 2, 137)]
    revert = feed_row(7, 3, 2, 2 * day, sales="7")
    assert run_daily_close(backdated, stale, update, revert) == [first, *later]
    assert run_daily_close() == [first, *later]
