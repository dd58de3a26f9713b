"""Streaming jobs on a few made-up arrival files, checked row by row."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from feedmart.operators import cleaning
from feedmart.sources.feeds import SALES, STOCK
from feedmart.streaming import jobs, operators


def _arrivals(spark, feed, files):
    """Write each list of rows as one arrival file, modification times in arrival order."""
    folder = tempfile.mkdtemp(prefix="feedmart-arrivals-")
    for i, rows in enumerate(files):
        path = os.path.join(folder, f"arrival_{i:03d}")
        spark.createDataFrame(rows, feed.schema).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_000_000_000 + i, 1_000_000_000 + i))
    return folder


def at(day, hour=0):
    return dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)


def sale(sale_id, received, store="ST01", qty="1"):
    # Made-up sales line; every line shares one duplicate key.
    return (sale_id, "PRD-00000001", "C000000001", "2024-03-01", qty, "10.00", store, None, f"f{sale_id}.csv",
            received)


def test_window_dedup_keeps_a_line_only_when_no_kept_line_is_recent(spark):
    files = [
        [sale("S2", at(1)), sale("S1", at(1), store="ST09")],   # together: the smaller sale_id is kept
        [sale("S3", at(3))],                                    # 2 days after the kept S1: dropped
        [sale("S4", at(5))],                                    # 4 days after S1: kept
        [sale("S5", at(7)), sale("S6", at(9), qty="2")],        # S5 dropped (2 days); S6 has another key: kept
    ]
    arrivals = _arrivals(spark, SALES, files)
    root = tempfile.mkdtemp(prefix="feedmart-stream-")
    kept = jobs.clean_sales_stream(spark, arrivals, window=dt.timedelta(days=3), restarts=1, root=root)
    assert sorted(r["sale_id"] for r in kept.collect()) == ["S1", "S4", "S6"]


def test_cleaning_keeps_lines_of_files_picked_up_days_late(spark):
    arrivals = _arrivals(spark, SALES, [[sale("S1", at(9))]])
    root = tempfile.mkdtemp(prefix="feedmart-stream-")
    jobs.clean_sales_stream(spark, arrivals, window=dt.timedelta(days=3), root=root)
    late = [sale("S2", at(7), qty="2"), sale("S3", at(8)), sale("S4", at(2)),
            sale("S5", at(9) - dt.timedelta(days=50))]  # S2: another key; S3: a day from S1; S5: weeks late
    spark.createDataFrame(late, SALES.schema).coalesce(1).write.mode("append").parquet(arrivals)
    kept = jobs.clean_sales_stream(spark, arrivals, window=dt.timedelta(days=3), root=root)
    assert sorted(r["sale_id"] for r in kept.collect()) == ["S1", "S2", "S4", "S5"]


def stock(qty, reorder, received, updated):
    # Made-up inventory snapshot of one product.
    return ("PRD-00000009", "Lamp", "Lighting", qty, reorder, "5.00", updated, "Acme", "inv.csv", received)


def test_inventory_alerts_fire_on_urgency_changes_only(spark):
    files = [
        [stock("100", "10", at(1), "2024-03-01")],   # OK
        [stock("90", "10", at(2), "2024-03-02")],    # still OK: no alert
        [stock("12", "10", at(3), "2024-03-03")],    # WATCH
        [stock("500", "10", at(4), "2024-02-01")],   # older snapshot arriving later: ignored
        [stock("0", "10", at(5), "2024-03-05")],     # OUT OF STOCK
    ]
    arrivals = _arrivals(spark, STOCK, files)
    root = tempfile.mkdtemp(prefix="feedmart-stream-")
    alerts = sorted(jobs.inventory_alerts_stream(spark, arrivals, restarts=0, root=root).collect(),
                    key=lambda r: r["changed_at"])
    assert [(r["reorder_urgency"], r["previous_urgency"], r["stock_qty"]) for r in alerts] == [
        ("OK", None, 100), ("WATCH", "OK", 12), ("OUT OF STOCK", "WATCH", 0)]


def line(sale_id, sale_date, received, customer="C000000001"):
    # Made-up valid sales line with its own product, so no two lines are duplicates.
    return (sale_id, f"PRD-{sale_id[1:]:0>8}", customer, sale_date, "1", "10.00", "ST01", None, "f.csv", received)


def test_daily_totals_route_lines_behind_the_lateness_allowance(spark):
    files = [
        [line("S7", "2024-12-03", at(10))],   # misread date after its arrival: counted, but no line is late for it
        [line("S1", "2024-03-10", at(12)), line("S2", "2024-03-12", at(12))],  # max becomes 03-12
        [line("S3", "2024-03-05", at(13))],   # 7 days before 03-12: not late
        [line("S4", "2024-03-04", at(14))],   # 8 days before 03-12: late, watermark 03-05
        [line("S5", "2024-03-20", at(20)), line("S6", "2024-03-12", at(20))],  # same step: S6 not late
    ]
    arrivals = _arrivals(spark, SALES, files)
    root = tempfile.mkdtemp(prefix="feedmart-stream-")
    daily = {r["sale_date"].day: r["total_transactions"] for r in jobs.stream_daily_revenue(spark, arrivals, root=root)
             .collect()}
    stores = {r["sale_date"].day: tuple(r)[2:] for r in jobs.stream_store_daily_revenue(spark, arrivals, root=root).collect()}
    late = jobs.stream_late_quarantine(spark, arrivals, root=root).collect()
    assert [(r["sale_id"], r["watermark_date"]) for r in late] == [("S4", dt.date(2024, 3, 5))]
    assert daily == {3: 1, 5: 1, 10: 1, 12: 2, 20: 1}
    assert stores == {3: (10.0, 1, 1, 1), 5: (10.0, 1, 1, 1), 10: (10.0, 1, 1, 1), 12: (20.0, 2, 2, 1), 20: (10.0, 1, 1, 1)}


def test_a_batch_keeps_sums_of_open_days_only(spark):
    arrivals = _arrivals(spark, SALES, [[line("S1", "2024-03-01", at(2))], [line("S2", "2024-03-20", at(20))]])
    root = tempfile.mkdtemp(prefix="feedmart-stream-")
    jobs.stream_daily_revenue(spark, arrivals, root=root)
    stored = {part: {row["sale_date"].day for row in spark.read.parquet(f"{root}/out/kept_sales_daily/{part}").collect()} for part in ("closed", "sums")}
    assert stored == {"closed": {1}, "sums": {20}}


def test_daily_totals_are_empty_until_a_valid_line_arrives(spark):
    arrivals = _arrivals(spark, SALES, [[line("S1", "2024-03-10", at(10), customer=None)]])
    root = tempfile.mkdtemp(prefix="feedmart-stream-")
    assert jobs.stream_daily_revenue(spark, arrivals, root=root).collect() == []
    assert jobs.stream_late_quarantine(spark, arrivals, root=root).collect() == []


def test_high_marks_rise_only_when_a_larger_sale_date_arrives():
    first, second, third = (dt.date(2024, 3, day) for day in (1, 2, 3))
    marks = operators.high_marks([(50, third), (10, first), (10, second), (30, first)], None)
    # Two dates arriving together: the smaller one holds for no time.
    assert [(since, until, day) for since, until, day in marks if since <= until] == [
        (-(2**63), 10, None), (11, 50, second), (51, 2**63 - 1, third)]
    assert operators.high_marks([(10, first)], second) == [(-(2**63), 2**63 - 1, second)]


def test_each_batch_starts_from_lines_that_the_stream_has_converted(spark, monkeypatch):
    calls = []
    convert = operators.sale_lines
    monkeypatch.setattr(operators, "sale_lines", lambda rows: calls.append(rows.isStreaming) or convert(rows))
    arrivals = _arrivals(spark, SALES, [[line("S1", "2024-03-01", at(1))], [line("S2", "2024-03-02", at(2))]])
    daily = jobs.stream_daily_revenue(spark, arrivals, root=tempfile.mkdtemp(prefix="feedmart-stream-"))
    assert daily.count() == 2 and calls == [True]


def _with_late_copy(spark, sale_date):
    """Arrivals of one sale sent again a week later, and then a file with a copy from the day after the first."""
    # Made-up lines: the copy of 3 March repeats the line of 2 March, though one of 9 March is kept as well.
    arrivals = _arrivals(spark, SALES, [[line("S9", "2024-03-01", at(1))], [line("S1", sale_date, at(2))], [line("S1", sale_date, at(9))]])
    root = tempfile.mkdtemp(prefix="feedmart-stream-")

    def add_copy():
        copy = [line("S1", sale_date, at(3))]
        spark.createDataFrame(copy, SALES.schema).coalesce(1).write.mode("append").parquet(arrivals)

    return arrivals, root, add_copy


def test_a_late_copy_is_compared_with_every_kept_line_near_it(spark):
    arrivals, root, add_copy = _with_late_copy(spark, "2024-03-01")
    jobs.clean_sales_stream(spark, arrivals, root=root)
    add_copy()
    kept = jobs.clean_sales_stream(spark, arrivals, root=root).where("sale_id = 'S1'")
    assert kept.count() == 2
    assert kept.columns == list(cleaning.SALES_COLUMNS)


def test_a_late_copy_is_not_added_to_daily_revenue(spark):
    arrivals, root, add_copy = _with_late_copy(spark, "2024-03-01")
    jobs.stream_daily_revenue(spark, arrivals, root=root)
    add_copy()
    assert [tuple(r)[1:3] for r in jobs.stream_daily_revenue(spark, arrivals, root=root).collect()] == [(30.0, 3)]


def test_a_late_copy_is_not_quarantined_again(spark):
    arrivals, root, add_copy = _with_late_copy(spark, "2024-02-01")
    jobs.stream_late_quarantine(spark, arrivals, root=root)
    add_copy()
    late = jobs.stream_late_quarantine(spark, arrivals, root=root).collect()
    assert sorted(r["received_at"].day for r in late) == [2, 9]


def test_a_late_copy_is_not_added_to_store_revenue(spark):
    arrivals, root, add_copy = _with_late_copy(spark, "2024-03-01")
    jobs.stream_store_daily_revenue(spark, arrivals, root=root)
    add_copy()
    assert [tuple(r)[2:4] for r in jobs.stream_store_daily_revenue(spark, arrivals, root=root).collect()] == [(30.0, 3)]


def test_inventory_alerts_go_on_from_the_row_current_before_a_stop(spark):
    arrivals = _arrivals(spark, STOCK, [[stock("100", "10", None, "2024-03-01")], [stock("12", "10", at(3), "2024-03-03")]])
    root = tempfile.mkdtemp(prefix="feedmart-stream-")
    jobs.inventory_alerts_stream(spark, arrivals, root=root)
    later = [stock("500", "10", at(5), "2024-02-01"), stock("11", "10", at(6), "2024-03-06"), stock("0", "10", at(7), "2024-03-07")]
    spark.createDataFrame(later, STOCK.schema).coalesce(1).write.mode("append").parquet(arrivals)
    alerts = jobs.inventory_alerts_stream(spark, arrivals, root=root).collect()
    assert alerts[0].__fields__ == [
        "product_id", "changed_at", "stock_qty", "reorder_level", "reorder_urgency", "previous_urgency"]
    # The first snapshot has no arrival time and counts as the first step.
    assert {(r["previous_urgency"], r["reorder_urgency"]) for r in alerts} == {(None, "OK"), ("OK", "WATCH"), ("WATCH", "OUT OF STOCK")}
