"""Streams against batch computations, over several micro-batches and a restart."""

import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rfmkit.plans import ledger as ledger_plans
from rfmkit.plans import profile, segments, shoppers
from rfmkit.sources.ledger import LEDGER_SCHEMA, load_ledger
from rfmkit.sources.tables import SHOPPER_UPDATES_SCHEMA, load_shopper_updates
from rfmkit.streaming import ledger_streams as streams
from tests.helpers import ledger_rows
from tests.reference import _norm


def _split(src: str, folder: str, parts: int, start: int = 0, stop: int | None = None):
    table = pq.read_table(src)
    stop = parts if stop is None else stop
    size = -(-table.num_rows // parts)
    for i in range(start, stop):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))
        time.sleep(0.02)



def _same(a, b):
    from collections import Counter

    assert Counter(tuple(_norm(v) for v in r) for r in a.collect()) == Counter(tuple(_norm(v) for v in r) for r in b.collect())


@pytest.fixture()
def feed_dir(small_dir):
    folder = tempfile.mkdtemp(prefix="run-feed-")
    _split(os.path.join(small_dir, "retail_lines.parquet"), folder, 4, 0, 3)
    return folder


def _stream(spark, folder):
    return streams.read_stream(spark, folder, LEDGER_SCHEMA, max_files_per_trigger=1)


def _batch_totals(ledger):
    sales = ledger.where(profile.is_valid_sale())
    return sales.groupBy("customer_id").agg(
        F.min("invoice_ts").alias("first_purchase_ts"),
        F.max("invoice_ts").alias("last_purchase_ts"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(38,4)").alias("monetary"),
        F.sum("quantity").cast("bigint").alias("total_units"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def test_running_totals_survive_restart(spark, small_dir, feed_dir):
    ck = tempfile.mkdtemp(prefix="run-ck-")
    streams.customer_running_totals(_stream(spark, feed_dir), "t_totals", ck)
    first = spark.read.schema(LEDGER_SCHEMA).parquet(feed_dir)
    _same(spark.table("t_totals"), _batch_totals(first).select(streams.TOTALS_SCHEMA.fieldNames()))
    # More files arrive; the restarted stream picks up only the new one.
    _split(os.path.join(small_dir, "retail_lines.parquet"), feed_dir, 4, 3, 4)
    out = streams.customer_running_totals(_stream(spark, feed_dir), "t_totals", ck)
    _same(out, _batch_totals(load_ledger(spark, small_dir)).select(streams.TOTALS_SCHEMA.fieldNames()))


def test_dedup_across_batches_equals_batch_dedup(spark, small_dir, feed_dir):
    _split(os.path.join(small_dir, "retail_lines.parquet"), feed_dir, 4, 3, 4)
    out = streams.dedup_stream(_stream(spark, feed_dir), tempfile.mkdtemp(prefix="run-out-") + "/d", tempfile.mkdtemp(prefix="run-ck-"))
    _same(out, ledger_plans.dedup_lines(load_ledger(spark, small_dir)))


def test_a_replayed_or_resent_batch_adds_only_new_lines(spark, small_dir, scratch_dir):
    ledger = load_ledger(spark, small_dir)
    half = ledger.where("quantity % 2 = 0")
    for batch in (half, half, ledger, ledger):
        streams.append_new_lines(batch, f"{scratch_dir}/lines")
    _same(spark.read.parquet(f"{scratch_dir}/lines"), ledger_plans.dedup_lines(ledger))


def test_dedup_needs_no_memory_of_the_stream(spark, feed_dir, scratch_dir):
    """What was written is all that dedup compares with; no line is kept in a stream's state."""
    streams.dedup_stream(_stream(spark, feed_dir), f"{scratch_dir}/lines", f"{scratch_dir}/checkpoint")
    assert not os.path.exists(f"{scratch_dir}/checkpoint/state")


def test_dedup_reads_a_first_batch_once(spark, feed_dir, scratch_dir):
    """Finding the number of parts does not read its files again."""
    read = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def counted(quantity):
        read.add(1)
        return quantity

    stream = streams.read_stream(spark, feed_dir, LEDGER_SCHEMA).withColumn("quantity", counted("quantity"))
    out = streams.dedup_stream(stream, f"{scratch_dir}/lines", f"{scratch_dir}/checkpoint")
    arrived = spark.read.schema(LEDGER_SCHEMA).parquet(feed_dir)
    assert read.value == arrived.count()
    _same(out, arrived.distinct())


def test_a_batch_of_unknown_size_is_counted(spark, scratch_dir):
    rows = [(None, None, None, 1, None), (None, None, None, 1, None), (1, "a", "2024-01-01 10:00:00", 1, "1.00")]
    batch = ledger_rows(spark, rows)
    assert ledger_plans.lines_by_size(batch) is None
    for _ in range(2):
        streams.append_new_lines(batch, f"{scratch_dir}/lines")
    _same(spark.read.parquet(f"{scratch_dir}/lines"), batch.distinct())


def test_ingest_keeps_every_row_once(spark, small_dir, feed_dir):
    _split(os.path.join(small_dir, "retail_lines.parquet"), feed_dir, 4, 3, 4)
    base = tempfile.mkdtemp(prefix="run-out-")
    acc, rej = streams.ingest_ledger(_stream(spark, feed_dir), base + "/ok", base + "/bad", tempfile.mkdtemp(prefix="run-ck-"))
    both = acc.withColumn("reject_reason", F.lit(None).cast("string")).unionByName(rej)
    _same(both, ledger_plans.validate_lines(load_ledger(spark, small_dir)))


def test_daily_and_hourly_match_batch(spark, small_dir, feed_dir):
    _split(os.path.join(small_dir, "retail_lines.parquet"), feed_dir, 4, 3, 4)
    ledger = load_ledger(spark, small_dir)
    amount = F.col("quantity") * F.col("unit_price")
    daily = streams.daily_revenue_upsert(_stream(spark, feed_dir), "t_daily", tempfile.mkdtemp(prefix="run-ck-"))
    want = ledger.groupBy(F.to_date("invoice_ts").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,4)").alias("net_revenue"),
        F.count_distinct("customer_id").alias("buyers"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    _same(daily, want)
    hourly, late = streams.hourly_sales(
        _stream(spark, feed_dir), "t_hourly", tempfile.mkdtemp(prefix="run-out-") + "/late", tempfile.mkdtemp(prefix="run-ck-")
    )
    counted = ledger.where(~streams.is_late_line())
    want_h = counted.groupBy(F.date_trunc("hour", "invoice_ts").cast("timestamp_ntz").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,4)").alias("net_revenue"),
        F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0)).cast("decimal(38,4)").alias("gross_sales"),
        F.count_distinct("customer_id").alias("buyers"),
    )
    _same(hourly, want_h)
    assert late.count() == ledger.where(streams.is_late_line()).count()


def test_profile_refresh_equals_batch_segments(spark, small_dir, feed_dir):
    _split(os.path.join(small_dir, "retail_lines.parquet"), feed_dir, 4, 3, 4)
    out = streams.profile_refresh(_stream(spark, feed_dir), "t_profile", "t_segments", tempfile.mkdtemp(prefix="run-ck-"))
    _same(out, segments.tactical_segments(profile.rfm_profile(load_ledger(spark, small_dir))))


def test_shopper_upsert_ignores_older_changes(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="run-feed-")
    table = pq.read_table(os.path.join(small_dir, "shopper_updates.parquet"))
    order = table.to_pandas().sort_values("change_seq", ascending=False)
    half = len(order) // 2
    # Newest changes first, older ones after: the older ones must change nothing.
    pq.write_table(pa.Table.from_pandas(order.iloc[:half], schema=table.schema, preserve_index=False), folder + "/a.parquet")
    time.sleep(0.02)
    pq.write_table(pa.Table.from_pandas(order.iloc[half:], schema=table.schema, preserve_index=False), folder + "/b.parquet")
    feed = streams.read_stream(spark, folder, SHOPPER_UPDATES_SCHEMA, max_files_per_trigger=1)
    out = streams.shopper_upsert(feed, "t_shoppers", tempfile.mkdtemp(prefix="run-ck-"))
    _same(out, shoppers.shopper_latest(load_shopper_updates(spark, small_dir)))


def test_alerts_match_arrival_order_walk(spark, small_dir, feed_dir):
    _split(os.path.join(small_dir, "retail_lines.parquet"), feed_dir, 4, 3, 4)
    out = streams.negative_balance_alerts(_stream(spark, feed_dir), "t_alerts", tempfile.mkdtemp(prefix="run-ck-"))
    pdf = load_ledger(spark, small_dir).where(F.col("customer_id").isNotNull()).toPandas()
    pdf["amount"] = [q * p if q is not None and p is not None else 0 for q, p in zip(pdf["quantity"], pdf["unit_price"])]
    want = {}
    for cust, grp in pdf.groupby("customer_id"):
        net = 0
        for ts, step in grp.groupby("ingested_at")["amount"].sum().sort_index().items():
            net += step
            if net < 0:
                want[int(cust)] = (ts.to_pydatetime(), net)
                break
    got = {r["customer_id"]: (r["alerted_at"], r["net_at_alert"]) for r in out.collect()}
    assert got == want
