"""What to offer whom, and what to keep in stock for the most frequent buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType

from rfmkit.functions.dates import month_start
from rfmkit.functions.money import round_ratio
from rfmkit.plans.products import frequent_pairs
from rfmkit.plans.profile import is_valid_sale

#: Who gets suggestions: a tactical segment, and score codes of active low spenders.
TARGET_SEGMENT, TARGET_CODES = "Big Spenders (Infrequent)", ["421", "321"]


def cross_sell_suggestions(ledger: DataFrame, products: DataFrame, segments: DataFrame, top: int = 5) -> DataFrame:
    """Up to ``top`` products for each infrequent big spender and active low spender that they have not bought.

    A suggestion comes from a product that the customer has bought and that is often
    on one invoice with it. Of several such products the one with the highest confidence
    counts. Suggestions are ranked by confidence times list price, in binary order of
    their codes where that is equal.

    A customer's purchases and the pairs meet as a sparse product: rows spread by customer
    and candidate, so an account with a large assortment does not fill one task. Each
    task keeps the best of its rows before they are ranked together.
    """
    pairs, _ = frequent_pairs(ledger)
    one_way = [("code_a", "code_b", "n_a"), ("code_b", "code_a", "n_b")]
    a, b = (pairs.select(F.col(x).alias("bought_code"), F.col(y).alias("stock_code"), "pair_invoices", F.col(n).alias("n")) for x, y, n in one_way)
    offers = a.union(b).join(products.where("is_stock_item").select("stock_code", "list_price"), "stock_code")

    targets = segments.where((F.col("tactical_segment") == TARGET_SEGMENT) | F.col("rfm_score").isin(TARGET_CODES)).select("customer_id")
    owned = ledger.where(is_valid_sale()).select("customer_id", "stock_code").join(targets, "customer_id", "left_semi").distinct()
    confidence = F.col("pair_invoices") / F.col("n")
    best = F.min(F.struct((-confidence).alias("order"), "bought_code", "pair_invoices", "n", "list_price"))
    met = owned.withColumnRenamed("stock_code", "bought_code").join(offers, "bought_code")
    candidates = met.groupBy("customer_id", "stock_code").agg(best.alias("best")).join(owned, ["customer_id", "stock_code"], "left_anti")
    valued = candidates.select(
        "customer_id",
        "stock_code",
        F.col("best.bought_code").alias("bought_code"),
        (-F.col("best.order")).alias("confidence"),
        round_ratio(F.col("best.pair_invoices") * F.col("best.list_price"), F.col("best.n"), 6).alias("expected_value"),
    )
    order = Window.partitionBy("customer_id").orderBy(F.col("expected_value").desc(), "stock_code")
    ranked = valued.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("customer_id", "rank", "stock_code", "bought_code", "confidence", "expected_value")


def heavy_buyer_demand(ledger: DataFrame, products: DataFrame, buyers: DataFrame) -> DataFrame:
    """Per stocked product: what the most frequent buyers take, how steadily, and in which month most.

    ``buyers`` lists those customers. The mean and the deviation are over all calendar months from
    the first to the last purchase of anything. Months without sales of a product count
    as zero and are not written out: the number of months, the sum and the sum of squares suffice.
    """
    sales = ledger.where(is_valid_sale()).select("customer_id", "stock_code", "quantity", month_start("invoice_ts").alias("month"))
    span = sales.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    months = (span["last"].year - span["first"].year) * 12 + span["last"].month - span["first"].month + 1 if span["first"] else None
    stocked = sales.join(products.where("is_stock_item").select("stock_code"), "stock_code", "left_semi")
    taken = stocked.groupBy("customer_id", "stock_code", "month").agg(F.sum("quantity").alias("units"))
    heavy = taken.join(buyers.select("customer_id").distinct(), "customer_id", "left_semi")
    by_month = heavy.groupBy("stock_code", "month").agg(F.sum("units").alias("units"))
    people = heavy.groupBy("stock_code").agg(F.count_distinct("customer_id").alias("buyers"))
    everyone = taken.groupBy("stock_code").agg(F.sum("units").alias("all_units"))

    dated = F.when(F.col("month").isNotNull(), F.col("units").cast(DecimalType(19, 0)))
    summed = by_month.groupBy("stock_code").agg(
        F.sum("units").alias("units"),
        F.coalesce(F.sum(dated), F.lit(0)).cast(DecimalType(38, 0)).alias("total"),
        F.coalesce(F.sum(dated * dated), F.lit(0)).cast(DecimalType(38, 0)).alias("squares"),
        F.min(F.when(F.col("month").isNotNull(), F.struct((-F.col("units")).alias("order"), "month"))).alias("peak"),
    )
    n = F.lit(months).cast(LongType())
    spread = (F.col("squares") * n - F.col("total") * F.col("total")).cast("double")
    return summed.join(people, "stock_code").join(everyone, "stock_code").select(
        "stock_code",
        "buyers",
        F.col("units").cast(LongType()).alias("units"),
        round_ratio("units", "all_units", 6, 18).alias("share_of_units"),
        round_ratio("total", n, 6).alias("mean_monthly_units"),
        (F.sqrt(spread) / n).alias("stddev_monthly_units"),
        F.col("peak.month").cast(DateType()).alias("peak_month"),
    )
