"""Properties: deduplication and merges do not depend on partitioning or delivery grouping; plans stay in the JVM."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from feedmart.operators import cleaning, merges, quality, reports
from feedmart.plans import layers
from feedmart.sources import feeds

from conftest import data_dir, spark_rows


def test_dedup_is_idempotent_and_partition_independent(spark):
    landed = feeds.landed_feed(spark, data_dir("odd"), feeds.SALES)
    once = Counter(spark_rows(cleaning.clean_sales(landed)))
    reshuffled = Counter(spark_rows(cleaning.clean_sales(landed.repartition(13, "store_id"))))
    assert once == reshuffled
    silver = cleaning.clean_sales(landed)
    again = cleaning.clean_sales(
        silver.select("sale_id", F.col("product_id").alias("Product_ID"), "customer_id",
                      F.date_format("sale_date", "yyyy-MM-dd").alias("Sale_Date"),
                      F.col("quantity").cast("string").alias("quantity"),
                      F.col("unit_price").cast("string").alias("unit_price"), "store_id",
                      F.lit(None).cast("string").alias("notes"), F.lit(None).cast("timestamp").alias("received_at"),
                      "_ingested_at", "_source_file"))
    assert again.count() == silver.count()


def test_landed_lines_are_valid_rows_plus_excluded(spark):
    landed = feeds.landed_feed(spark, data_dir("odd"), feeds.SALES, line_ids=True)
    valid = cleaning.clean_sales(landed).where("is_valid_record").count()
    assert landed.count() == valid + quality.excluded_records(landed).count()


def test_revenue_agrees_across_reports(spark):
    silver = layers.silver_frames(spark, data_dir("odd"), None, ("sales", "inventory"))
    daily = reports.daily_revenue(silver["sales"]).agg(F.sum("total_transactions")).first()[0]
    kpi = reports.executive_kpis(silver["sales"]).first()["total_transactions"]
    assert daily == kpi


def _split_deliveries(rows, cut):
    return rows.where(F.col("received_at") <= F.lit(cut)), rows.where(F.col("received_at") > F.lit(cut))


def test_merges_do_not_depend_on_delivery_grouping_and_replays_are_noops(spark):
    cut = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    cases = [
        (merges.CUSTOMER_UPSERT, merges.customer_upsert_rows(feeds.landed_feed(spark, data_dir("odd"), feeds.SHOPPERS)),
         merges.current_customers_table),
        (merges.STOCK_UPSERT, merges.stock_upsert_rows(feeds.landed_feed(spark, data_dir("odd"), feeds.STOCK)),
         merges.current_stock_table),
        (merges.SALE_VERSIONS, merges.sale_version_rows(feeds.read_feed(spark, data_dir("odd"), feeds.SALES)),
         merges.latest_sale_versions_table),
    ]
    for merge, rows, table in cases:
        at_once, _ = merge.merge(None, None, rows)
        first, later = _split_deliveries(rows, cut)
        state, ledger = merge.merge(None, None, first)
        state, ledger = merge.merge(state, ledger, later)
        replayed, _ = merge.merge(state, ledger, later)
        want = Counter(spark_rows(table(at_once)))
        assert Counter(spark_rows(table(state))) == want
        assert Counter(spark_rows(table(replayed))) == want


def test_refresh_twice_leaves_the_same_tables(spark):
    first = spark_rows(layers.refresh_all(spark, data_dir("sf0.001")))
    daily_first = Counter(spark_rows(layers.stored_silver(spark)["sales"]))
    second = spark_rows(layers.refresh_all(spark, data_dir("sf0.001")))
    assert first == second
    assert Counter(spark_rows(layers.stored_silver(spark)["sales"])) == daily_first


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_plans_stay_in_the_jvm_and_push_filters(spark):
    silver = layers.silver_frames(spark, data_dir("sf0.01"), None, ("sales", "inventory", "customers"))
    plans = [
        reports.daily_revenue(silver["sales"]),
        reports.product_performance(silver["sales"], silver["inventory"]),
        reports.customer_summary(silver["customers"], silver["sales"]),
        quality.excluded_records(feeds.landed_feed(spark, data_dir("sf0.01"), feeds.SALES, line_ids=True)),
    ]
    for df in plans:
        text = _plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in text, bad
    assert "IsNotNull(customer_id)" in _plan(plans[0])


def test_incremental_revenue_is_independent_of_the_cutoff_and_rerun_safe(spark):
    from feedmart.plans import incremental
    from feedmart.sources.store import table_location

    folder = data_dir("odd")
    early = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    late = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)
    a = Counter(spark_rows(incremental.incremental_daily_revenue(spark, folder, cutoff=early)))
    b = Counter(spark_rows(incremental.incremental_daily_revenue(spark, folder, cutoff=late)))
    assert a == b
    lines = cleaning.convert_sales(feeds.landed_feed(spark, folder, feeds.SALES))
    later = lines.where(F.col("received_at") > F.lit(late))
    incremental.update_daily_state(spark, later, "sales_by_day_state", "daily_revenue_incremental")
    again = spark.read.parquet(table_location(spark, "gold", "daily_revenue_incremental"))
    assert Counter(spark_rows(again.select(*reports.DAILY_COLUMNS))) == b


def test_incremental_landing_lands_each_file_once(spark):
    from feedmart.plans import incremental

    folder = data_dir("sf0.001")
    first = Counter(r[:-2] + r[-1:] for r in spark_rows(incremental.incremental_landing(spark, folder)))
    raw = feeds.read_feed(spark, folder, feeds.SALES)
    incremental.land_new_files(spark, raw, "raw_sales_incremental", incremental.SECOND_LOAD_TIME)
    table = incremental.landed_sales_table(spark, "raw_sales_incremental")
    assert Counter(r[:-2] + r[-1:] for r in spark_rows(table)) == first
    assert table.count() == raw.count()


def test_landing_stopped_before_its_ledger_entry_loses_and_repeats_nothing(spark, monkeypatch):
    from feedmart.plans import incremental
    from feedmart.sources.store import table_location

    raw, table = feeds.read_feed(spark, data_dir("sf0.001"), feeds.SALES), "raw_sales_stopped"
    times = [feeds.DEFAULT_LOAD_TIME + dt.timedelta(days=n) for n in range(3)]
    incremental.land_new_files(spark, raw, table, times[0], received_until=incremental.DEFAULT_CUTOFF, fresh=True)
    ledger, write = table_location(spark, "bronze", f"{table}_ledger"), DataFrameWriter.parquet

    def stop_at_ledger(self, path, *args, **kwargs):
        if path.startswith(ledger):
            raise KeyboardInterrupt
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stop_at_ledger)
    with pytest.raises(KeyboardInterrupt):
        incremental.land_new_files(spark, raw, table, times[1])
    monkeypatch.undo()
    assert incremental.landed_sales_table(spark, table).count() < raw.count()
    incremental.land_new_files(spark, raw, table, times[2])
    ids = lambda df: Counter(r["sale_id"] for r in df.select("sale_id").collect())
    assert ids(incremental.landed_sales_table(spark, table)) == ids(raw)


def test_results_do_not_depend_on_the_session_time_zone(spark, duck_odd):
    from conftest import assert_same_rows
    from feedmart.operators import quality_sql
    from feedmart.plans import jobs

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same_rows(jobs.vendor_scorecard(spark, data_dir("odd")), duck_odd, quality_sql.VENDOR_SCORECARD_SQL)
        late = jobs.late_arrivals(spark, data_dir("odd")).select("sale_id", "source_file", "sale_date", "days_late")
        want = duck_odd.execute(
            f"SELECT sale_id, source_file, sale_date, days_late FROM ({quality_sql.LATE_ARRIVALS_SQL})").fetchall()
        assert Counter(tuple(r) for r in late.collect()) == Counter(want)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_replace_table_replaces_in_any_file_format(spark):
    from feedmart.sources.store import replace_table

    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    second = spark.createDataFrame([(3, "c")], "k int, v string")
    for fmt in ("parquet", "orc"):
        replace_table(first, spark, "scratch", f"replace_{fmt}", fmt=fmt)
        stored = replace_table(second, spark, "scratch", f"replace_{fmt}", fmt=fmt)
        assert [tuple(r) for r in stored.collect()] == [(3, "c")]
