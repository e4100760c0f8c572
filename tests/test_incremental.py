import tempfile

from pyspark.sql import functions as F

from rfmkit.plans import incremental
from rfmkit.plans.profile import is_valid_sale
from rfmkit.sources.ledger import load_ledger
from tests.test_streams import _same


def test_merging_in_steps_equals_rebuild_and_is_idempotent(spark, small_dir):
    ledger = load_ledger(spark, small_dir)
    root = tempfile.mkdtemp(prefix="run-merge-")
    for _ in range(3):
        incremental.merge_daily_batches(ledger, "t_metrics", root, max_batches=200)
    out = incremental.merge_daily_batches(ledger, "t_metrics", root)
    sales = ledger.where(is_valid_sale())
    want = sales.groupBy("customer_id").agg(
        F.max("invoice_ts").alias("last_purchase_ts"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(38,4)").alias("monetary"),
        F.sum("quantity").cast("bigint").alias("total_units"),
        F.count(F.lit(1)).alias("lines"),
    )
    _same(out, want)
    again = incremental.merge_daily_batches(ledger, "t_metrics", root)
    _same(again, want)


def test_a_date_that_arrives_in_two_parts_is_complete(spark, small_dir):
    ledger = load_ledger(spark, small_dir)
    root = tempfile.mkdtemp(prefix="run-merge-")
    first_half = ledger.where(F.xxhash64("invoice_no", "stock_code") % 2 == 0)
    incremental.merge_daily_batches(first_half, "t_halves", root)
    whole = incremental.merge_daily_batches(ledger, "t_halves", root)
    assert whole.agg(F.sum("lines")).first()[0] == ledger.where(is_valid_sale()).count()
    spark.sql("DROP TABLE t_halves")  # as in a new process, whose catalog is empty
    again = incremental.merge_daily_batches(ledger, "t_halves", root)
    assert again.agg(F.sum("lines")).first()[0] == ledger.where(is_valid_sale()).count()


def test_corrected_and_removed_lines_are_taken_over(spark, small_dir):
    ledger = load_ledger(spark, small_dir)
    root = tempfile.mkdtemp(prefix="run-merge-")
    incremental.merge_daily_batches(ledger, "t_corrected", root)
    first_date = ledger.where(is_valid_sale()).agg(F.min(F.to_date("ingested_at"))).first()[0]
    changed = ledger.where(F.to_date("ingested_at") > first_date).withColumn("unit_price", (F.col("unit_price") * 2).cast("decimal(18,4)"))
    merged = incremental.merge_daily_batches(changed, "t_corrected", root)
    _same(merged, incremental.merge_daily_batches(changed, "t_rebuilt", tempfile.mkdtemp(prefix="run-merge-")))
    revenue = F.sum(F.col("quantity") * F.col("unit_price"))
    assert merged.agg(F.sum("monetary")).first()[0] == changed.where(is_valid_sale()).agg(revenue).first()[0]
