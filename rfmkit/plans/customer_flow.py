"""How customers come, return and lapse: the monthly bridge of the active base, and second orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from rfmkit.functions.dates import month_start
from rfmkit.functions.money import line_amount, round_ratio
from rfmkit.plans.profile import anchor_day, date_literal, is_valid_sale

MONEY = DecimalType(38, 4)

#: A customer counts as active for so many days after a purchase.
ACTIVE_DAYS = 90


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def customer_base_bridge(ledger: DataFrame, active_days: int = ACTIVE_DAYS) -> DataFrame:
    """Per calendar month: who was active before, came new, came back, lapsed, and what each group spent.

    A month closes on its last day, the last one on the day of the latest line. A
    customer is active at a close if their latest purchase is at most ``active_days``
    days old. Months run from the first dated purchase to the latest line.

    Customers are not repeated for each month that they stay active. A month with
    purchases keeps its buyer active up to some later close, and where the next
    purchases come after that the customer lapses and returns. Only these changes are counted.
    """
    anchor = anchor_day(ledger)
    sales = ledger.where(is_valid_sale() & F.col("invoice_ts").isNotNull())
    months = sales.groupBy("customer_id", month_start("invoice_ts").alias("month")).agg(
        F.sum(line_amount()).alias("revenue"), F.to_date(F.max("invoice_ts")).alias("last_day")
    )
    number, end = _month_number(F.col("month")), F.date_add("last_day", active_days)
    final = _month_number(date_literal(anchor))
    # The last close that this month's purchases reach.
    reach = F.when(end >= date_literal(anchor), final).otherwise(_month_number(end) - F.when(end == F.last_day(end), 0).otherwise(1))
    order = Window.partitionBy("customer_id").orderBy("month")
    buyers = months.withColumns({"number": number, "reach": reach}).withColumns(
        {"before": F.lag("reach").over(order), "after": F.lead("number").over(order)}
    )
    is_new, is_back = F.col("before").isNull(), F.col("before") < F.col("number") - 1
    came = buyers.groupBy("number").agg(
        F.count_if(is_new).alias("new_customers"),
        F.count_if(is_back).alias("reactivated"),
        F.sum(F.when(is_new, F.col("revenue"))).alias("new_revenue"),
        F.sum(F.when(is_back, F.col("revenue"))).alias("reactivated_revenue"),
        F.sum(F.when(~is_new & ~F.coalesce(is_back, F.lit(False)), F.col("revenue"))).alias("retained_revenue"),
    )
    left = buyers.where((F.col("reach") < final) & (F.col("after").isNull() | (F.col("after") > F.col("reach") + 1)))
    lapsed = left.groupBy((F.col("reach") + 1).alias("number")).agg(F.count(F.lit(1)).alias("lapsed"))

    calendar = came.agg(F.min("number").alias("first")).where("first is not null").select(F.explode(F.sequence("first", final)).alias("number"))
    bridge = calendar.join(came, "number", "left").join(lapsed, "number", "left").na.fill(0, ["new_customers", "reactivated", "lapsed"])
    change = F.col("new_customers") + F.col("reactivated") - F.col("lapsed")
    closing = F.sum(change).over(Window.orderBy("number"))  # as many rows as there are months
    return bridge.select(
        F.make_date(F.floor(F.col("number") / 12).cast("int"), F.col("number") % 12 + 1, F.lit(1)).alias("month"),
        (closing - change).alias("opening_active"),
        "new_customers",
        "reactivated",
        "lapsed",
        closing.alias("closing_active"),
        *[F.coalesce(c, F.lit(0)).cast(MONEY).alias(c) for c in ("new_revenue", "reactivated_revenue", "retained_revenue")],
    )


def second_order_conversion(ledger: DataFrame, days: int = 90) -> DataFrame:
    """Per product of first purchases: how many new customers ordered again within ``days`` days.

    Only customers whose first day of purchase lies ``days`` days or more before the latest line
    count, so that all had the full time. Further invoices on the first day are no
    second order. ``lift`` compares a product with all counted customers.
    """
    last = F.date_sub(date_literal(anchor_day(ledger)), days)
    sales = ledger.where(is_valid_sale() & F.col("invoice_ts").isNotNull()).select("customer_id", "stock_code", F.to_date("invoice_ts").alias("day"))
    # A customer's distinct days are bounded by the calendar, however many lines there are.
    bought = F.sort_array(F.collect_set("day"))
    customers = (
        sales.groupBy("customer_id")
        .agg(bought.alias("days"))
        .select("customer_id", F.get("days", F.lit(0)).alias("day"), F.get("days", F.lit(1)).alias("second"))
        .where(F.col("day") <= last)
        .select("customer_id", "day", F.coalesce(F.datediff("second", "day") <= days, F.lit(False)).alias("converts"))
    )
    everyone = customers.agg(F.count(F.lit(1)).alias("n"), F.count_if("converts").alias("converted")).first()
    firsts = sales.join(customers, ["customer_id", "day"]).select("customer_id", "stock_code", "converts").distinct()
    counted = firsts.groupBy("stock_code").agg(F.count(F.lit(1)).alias("new_customers"), F.count_if("converts").alias("converted"))
    lift = round_ratio(
        F.col("converted").cast("decimal(19,0)") * everyone["n"], F.col("new_customers").cast("decimal(19,0)") * everyone["converted"], 6, 18
    ) if everyone["converted"] else F.lit(None).cast("decimal(18,6)")
    return counted.select(
        "stock_code",
        F.col("new_customers").cast(LongType()).alias("new_customers"),
        "converted",
        round_ratio("converted", "new_customers", 6, 18).alias("conversion_rate"),
        lift.alias("lift"),
    )
