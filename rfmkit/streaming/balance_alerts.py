"""Negative-balance alerts that follow the time a line reached the warehouse, not its delivery to the stream.

The stream keeps every customer's steps: the net of the lines that share ``ingested_at``.
A micro-batch adds its steps and then walks the history of the customers that it
touches anew, day by day, so a late line may add, correct or withdraw an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmkit.functions.money import line_amount
from rfmkit.sources.files import exists
from rfmkit.sources.sinks import replace_table_version

STEP_SCHEMA = "customer_id long, ingested_at timestamp_ntz, amount decimal(38,4)"
CHANGE_SCHEMA = "customer_id long, alerted_at timestamp_ntz, net_at_alert decimal(38,4)"


def balance_steps(lines: DataFrame) -> DataFrame:
    """Per known customer and ``ingested_at``, what the lines add to the balance; a missing price adds nothing."""
    amount = F.coalesce(F.sum(line_amount()), F.lit(0)).cast("decimal(38,4)")
    return lines.where("customer_id is not null").groupBy("customer_id", "ingested_at").agg(amount.alias("amount"))


def first_below_zero(steps: DataFrame) -> DataFrame:
    """Each customer's first time with a running net below zero, and that net; others are absent.

    ``steps`` may have several rows for one time. Days are walked separately: only the first
    day that gets below zero, given the sum of the days before it, holds the alert.
    """
    nets = steps.groupBy("customer_id", "ingested_at").agg(F.sum("amount").alias("change")).withColumn("day", F.to_date("ingested_at"))
    walked = nets.withColumn("running", F.sum("change").over(Window.partitionBy("customer_id", "day").orderBy("ingested_at")))
    days = walked.groupBy("customer_id", "day").agg(F.sum("change").alias("total"), F.min("running").alias("lowest"))
    earlier = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    reached = days.withColumn("before", F.coalesce(F.sum("total").over(earlier), F.lit(0))).where("before + lowest < 0")
    first = reached.groupBy("customer_id").agg(F.min(F.struct("day", "before")).alias("first")).select("customer_id", "first.*")
    below = walked.join(first, ["customer_id", "day"]).withColumn("net", F.col("before") + F.col("running")).where("net < 0")
    alert = F.min(F.struct("ingested_at", "net")).alias("alert")
    return below.groupBy("customer_id").agg(alert).select(
        "customer_id", F.col("alert.ingested_at").alias("alerted_at"), F.col("alert.net").cast("decimal(38,4)").alias("net_at_alert")
    )


def correct_alerts(stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """One current alert per customer whose running net was ever below zero, in order of ``ingested_at``.

    Rows may come in any order and any split into batches, without a limit on lateness: the
    table is the same. Each micro-batch writes its steps, and the alerts of the customers in it, to folders
    of its own, so a replayed one replaces what it wrote before. Calling this again with the same
    ``checkpoint`` goes on where the last run ended. Lines without a customer are left out, and a line
    without a price adds nothing.
    """
    spark = stream.sparkSession
    steps, changes = f"{checkpoint}/steps", f"{checkpoint}/changes"

    def update(batch: DataFrame, batch_id: int) -> None:
        own = f"{steps}/batch={batch_id}"
        balance_steps(batch).write.mode("overwrite").parquet(own)
        touched = spark.read.schema(STEP_SCHEMA).parquet(own).select("customer_id").distinct()
        history = spark.read.schema(f"{STEP_SCHEMA}, batch long").parquet(steps)
        if batch_id > 0:
            history = history.join(touched, "customer_id", "left_semi")
        # A customer without an alert is written too, which withdraws an earlier one.
        alerts = touched.join(first_below_zero(history), "customer_id", "left")
        alerts.write.mode("overwrite").parquet(f"{changes}/batch={batch_id}")

    query = stream.writeStream.foreachBatch(update).option("checkpointLocation", f"{checkpoint}/balances").trigger(availableNow=True).start()
    query.awaitTermination()

    schema = f"{CHANGE_SCHEMA}, batch long"
    written = spark.read.schema(schema).parquet(changes) if exists(spark, changes) else spark.createDataFrame([], schema)
    latest = written.groupBy("customer_id").agg(F.max_by(F.struct("alerted_at", "net_at_alert"), "batch").alias("alert"))
    return replace_table_version(latest.where("alert.alerted_at is not null").select("customer_id", "alert.*"), table)
