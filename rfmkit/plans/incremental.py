"""Keep per-customer sales metrics current by merging newly arrived lines.

A batch is the set of lines that arrived on one calendar date (``ingested_at``).
The state keeps, for each date, its line count with a checksum of its lines, its totals
per customer and its (customer, invoice) pairs. A date whose count or checksum in the ledger
differs from the merged one has received, lost or corrected lines since, and what it
contributed is replaced; a date that is gone is taken out. So the metrics equal a full
rebuild, in whatever parts a date arrives. An invoice spread over several days counts
once. All parts are written in one commit: merging again changes nothing, and a run
that stopped part-way leaves the previous commit in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType, TimestampNTZType

from rfmkit.functions.money import line_amount
from rfmkit.plans.profile import is_valid_sale
from rfmkit.streaming.state import CommittedState

METRICS_SCHEMA = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("last_purchase_ts", TimestampNTZType()),
        StructField("frequency", LongType()),
        StructField("monetary", DecimalType(38, 4)),
        StructField("total_units", LongType()),
        StructField("lines", LongType()),
    ]
)
PAIRS_SCHEMA = StructType(
    [StructField("batch_date", DateType()), StructField("customer_id", LongType()), StructField("invoice_no", StringType())]
)
BATCHES_SCHEMA = StructType(
    [StructField("batch_date", DateType()), StructField("lines", LongType()), StructField("checksum", DecimalType(38, 0))]
)
DAILY_SCHEMA = StructType([StructField("batch_date", DateType()), *(f for f in METRICS_SCHEMA if f.name != "frequency")])


def metrics_state(spark: SparkSession, table: str, root: str) -> CommittedState:
    parts = {"metrics": METRICS_SCHEMA, "pairs": PAIRS_SCHEMA, "batches": BATCHES_SCHEMA, "daily": DAILY_SCHEMA}
    return CommittedState(spark, table, root, parts, "metrics")


def merge_daily_batches(ledger: DataFrame, table: str, root: str, max_batches: int | None = None) -> DataFrame:
    """Merge all arrival dates whose lines have changed (oldest first, at most ``max_batches``) into ``table``."""
    spark = ledger.sparkSession
    state = metrics_state(spark, table, root)
    done = state.read("batches")
    sales = ledger.where(is_valid_sale()).withColumn("batch_date", F.to_date("ingested_at"))
    content = F.xxhash64("customer_id", "invoice_no", "invoice_ts", "quantity", "unit_price").cast(DecimalType(38, 0))
    counts = sales.groupBy("batch_date").agg(F.count(F.lit(1)).alias("lines"), F.sum(content).cast(DecimalType(38, 0)).alias("checksum"))
    both = counts.alias("c").join(done.alias("d"), F.col("c.batch_date").eqNullSafe(F.col("d.batch_date")), "full")
    same = F.col("c.lines").eqNullSafe(F.col("d.lines")) & F.col("c.checksum").eqNullSafe(F.col("d.checksum"))
    pending = both.where(~same).select(F.coalesce("c.batch_date", "d.batch_date").alias("batch_date"), "c.lines", "c.checksum")
    if max_batches is not None:
        pending = pending.orderBy("batch_date").limit(max_batches)
    pending = pending.checkpoint(eager=True)
    if pending.isEmpty():
        return state.publish()

    def among(frame: DataFrame, how: str) -> DataFrame:
        dates = pending.select(F.col("batch_date").alias("pending_date"))
        return frame.join(dates, F.col("batch_date").eqNullSafe(F.col("pending_date")), how)

    batch = among(sales, "left_semi")
    fresh = batch.where(F.col("invoice_no").isNotNull()).select("batch_date", "customer_id", "invoice_no").distinct()
    pairs = among(state.read("pairs"), "left_anti").unionByName(fresh).checkpoint(eager=True)
    totals = batch.groupBy("batch_date", "customer_id").agg(
        F.max("invoice_ts").alias("last_purchase_ts"),
        F.sum(line_amount()).cast(DecimalType(38, 4)).alias("monetary"),
        F.sum("quantity").cast(LongType()).alias("total_units"),
        F.count(F.lit(1)).alias("lines"),
    )
    daily = among(state.read("daily"), "left_anti").unionByName(totals).checkpoint(eager=True)
    metrics = daily.groupBy("customer_id").agg(
        F.max("last_purchase_ts").alias("last_purchase_ts"),
        F.sum("monetary").cast(DecimalType(38, 4)).alias("monetary"),
        F.sum("total_units").alias("total_units"),
        F.sum("lines").alias("lines"),
    )
    invoices = pairs.groupBy("customer_id").agg(F.count_distinct("invoice_no").alias("frequency"))
    metrics = metrics.join(invoices, "customer_id", "left").withColumn("frequency", F.coalesce("frequency", F.lit(0)))
    batches = among(done, "left_anti").unionByName(pending.where("lines is not null"))
    state.commit(state.last_batch() + 1, {"metrics": metrics, "pairs": pairs, "batches": batches, "daily": daily})
    return spark.table(table)
