"""Returns beyond purchases: customers who gave back more of a product than they had bought by then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from rfmkit.functions.money import line_amount


def with_lowest_balance(steps: DataFrame, keys: list[str], span: str, order: str, change: str) -> DataFrame:
    """Per ``keys`` the lowest running sum of ``change``, as ``lowest``.

    A sum and its lowest value so far combine: of two stretches in a row, the lower
    of the first one's lowest value and the first one's sum plus the second one's
    lowest value holds for both. So a key's history is walked in separate stretches
    (equal ``span``), and then over the stretches. ``steps`` has one row per key,
    ``span`` and ``order``, and ``span`` follows ``order``.
    """
    inner = Window.partitionBy(*keys, span).orderBy(order)
    walked = steps.withColumn("_running", F.sum(change).over(inner))
    stretches = walked.groupBy(*keys, span).agg(F.sum(change).alias("_sum"), F.min("_running").alias("_lowest"))
    earlier = Window.partitionBy(*keys).orderBy(span).rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.sum("_sum").over(earlier), F.lit(0)) + F.col("_lowest")
    return stretches.withColumn("_reached", reached).groupBy(*keys).agg(F.min("_reached").alias("lowest"))


def refund_loophole_audit(ledger: DataFrame) -> DataFrame:
    """Customers and products with more units returned than bought at some time.

    Lines that were sent again count once. What happens at one instant counts
    together. Undated purchases count from the start and undated returns at the end,
    which favours the customer. ``uncovered_units`` is how many units were missing when
    the balance was lowest: a purchase after the return does not make up for it.

    A wholesale account's long history of one product is walked day by day, so no
    task needs more than one day of it, or one row for each of its days.
    """
    units, returned = F.col("quantity"), F.col("quantity") < 0
    keys = ["customer_id", "stock_code"]
    known = ledger.where("customer_id is not null")
    # Only products with returns can be short, and most have none, so all other lines go before any are compared.
    suspects = known.where(returned).select(*keys).distinct()
    lines = known.join(suspects.hint("shuffle_hash"), keys, "left_semi").dropDuplicates()
    # Undated lines get a day of their own before or after all others.
    day = F.when(F.col("invoice_ts").isNotNull(), F.datediff("invoice_ts", F.lit("1970-01-01"))).when(returned, F.lit(2**31 - 1)).otherwise(F.lit(-(2**31)))
    steps = lines.groupBy(*keys, day.cast("long").alias("day"), "invoice_ts").agg(
        F.sum(units).alias("change"),
        F.sum(F.when(units > 0, units).otherwise(0)).alias("bought"),
        F.sum(F.when(returned, -units).otherwise(0)).alias("returned"),
        F.sum(F.when(returned, -line_amount())).alias("refunded"),
    )
    totals = steps.groupBy(*keys).agg(
        F.sum("bought").cast(LongType()).alias("bought_units"),
        F.sum("returned").cast(LongType()).alias("returned_units"),
        F.coalesce(F.sum("refunded"), F.lit(0)).cast(DecimalType(38, 4)).alias("refunded_amount"),
    )
    short = with_lowest_balance(steps, keys, "day", "invoice_ts", "change").where("lowest < 0")
    return totals.join(short, keys).select(
        *keys,
        "bought_units",
        "returned_units",
        (-F.col("lowest")).cast(LongType()).alias("uncovered_units"),
        "refunded_amount",
        F.when(F.col("bought_units") == 0, "unlinked return").otherwise("return beyond purchases").alias("finding"),
    )
