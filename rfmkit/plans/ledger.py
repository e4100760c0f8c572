"""Feed hygiene on the raw ledger: validation, quality counts, duplicates and invoices.

These jobs run before customer-value work: they check each delivered export,
quarantine lines that cannot be sales, find re-delivered copies, summarise
invoices and match returns to the sales they undo.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from rfmkit.functions.money import line_amount, round_ratio
from rfmkit.sources.ledger import LEDGER_COLUMNS

#: Microseconds in an hour and in 24 hours.
MICROS_PER_HOUR = 3_600_000_000
LATE_AFTER_MICROS = 24 * MICROS_PER_HOUR

#: Lines that one task groups at a time when nearly every line makes a group of its own.
LINES_PER_PART = 200_000

#: Parts that lines are dealt out to, at most. Up to so many, Spark writes each line to its part's
#: file at once (``spark.shuffle.sort.bypassMergeThreshold``); beyond, a task holds all its lines in memory.
MOST_PARTS = 200

#: Bytes that a stored line takes at least, compressed. Most take more; their parts are then smaller than need be.
BYTES_PER_LINE = 5

# Rejection rules for ledger lines, first failure wins.
NO_CUSTOMER = "no_customer"
NON_POSITIVE_QUANTITY = "non_positive_quantity"
NON_POSITIVE_PRICE = "non_positive_price"


def reject_reason() -> Column:
    """Why a line cannot count as a sale, or null when it is accepted."""
    return (
        F.when(F.col("customer_id").isNull(), F.lit(NO_CUSTOMER))
        .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), F.lit(NON_POSITIVE_QUANTITY))
        .when(F.col("unit_price").isNull() | (F.col("unit_price") <= 0), F.lit(NON_POSITIVE_PRICE))
    )


def validate_lines(ledger: DataFrame) -> DataFrame:
    """Every ledger line with ``reject_reason`` (null for accepted lines)."""
    return ledger.select(*LEDGER_COLUMNS, reject_reason().alias("reject_reason"))


def delay_micros(start="invoice_ts", end="ingested_at") -> Column:
    """Microseconds from ``start`` to ``end``; null when either is null."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))


def is_late(start="invoice_ts", end="ingested_at") -> Column:
    """True when a dated line arrived 24 hours or more after its sale."""
    return F.coalesce(delay_micros(start, end) >= LATE_AFTER_MICROS, F.lit(False))


def in_parts(ledger: DataFrame, *columns: str, lines: int | None = None) -> DataFrame:
    """The ledger's lines in parts of about ``LINES_PER_PART``, with lines equal in ``columns`` in one part.

    For groups so small that grouping lines before they are dealt out would only fill memory with
    a whole file's lines. The number of parts follows the number of lines up to ``MOST_PARTS``; in
    larger ledgers the parts grow, by about 0.6 GB of memory for a million lines. Lines are counted
    unless ``lines`` says about how many there are.
    """
    lines = ledger.count() if lines is None else lines
    return ledger.repartition(min(lines // LINES_PER_PART + 1, MOST_PARTS), *columns)


def lines_by_size(ledger: DataFrame) -> int | None:
    """The most lines that stored files are likely to hold, told by their size; null when Spark does not know it.

    For a batch of a stream, where even a count reads all columns.
    """
    size = int(ledger._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    unknown = int(ledger.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes())
    return size // BYTES_PER_LINE if size < unknown else None


def copies_together(ledger: DataFrame, lines: int | None = None) -> DataFrame:
    """The ledger's lines in parts of bounded size, with all copies of a line in one part."""
    return in_parts(ledger.select(*LEDGER_COLUMNS), *LEDGER_COLUMNS, lines=lines)


def copy_counts(ledger: DataFrame) -> DataFrame:
    """Each distinct line (all ten columns, nulls equal) with its number of copies."""
    return copies_together(ledger).groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_lines(ledger: DataFrame) -> DataFrame:
    """Lines delivered more than once, with their copy count."""
    return copy_counts(ledger).where(F.col("copies") > 1)


def dedup_lines(ledger: DataFrame, lines: int | None = None) -> DataFrame:
    """One copy of each distinct line; ``lines`` as for :func:`in_parts`."""
    return copies_together(ledger, lines).dropDuplicates()


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast(LongType())


def quality_report(ledger: DataFrame) -> DataFrame:
    """Missing, invalid, cancelled, repeated and late lines per delivered export file."""
    per_file = ledger.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("customer_id").isNull()).alias("null_customer"),
        _count_if(F.col("invoice_no").isNull()).alias("null_invoice_no"),
        _count_if(F.col("invoice_ts").isNull()).alias("null_invoice_ts"),
        _count_if(F.col("unit_price").isNull()).alias("null_unit_price"),
        _count_if(F.col("quantity") <= 0).alias("non_positive_quantity"),
        _count_if(F.col("unit_price") <= 0).alias("non_positive_price"),
        _count_if(F.upper(F.substring("invoice_no", 1, 1)) == "C").alias("cancellations"),
        _count_if(is_late()).alias("late_rows"),
    )
    repeats = (
        copy_counts(ledger)
        .where(F.col("copies") > 1)
        .groupBy(F.col("source_file").alias("_file"))
        .agg(F.sum(F.col("copies") - 1).cast(LongType()).alias("repeated_rows"))
    )
    joined = per_file.join(repeats, per_file["source_file"].eqNullSafe(repeats["_file"]), "left")
    return joined.select(
        "source_file",
        "rows",
        "null_customer",
        "null_invoice_no",
        "null_invoice_ts",
        "null_unit_price",
        "non_positive_quantity",
        "non_positive_price",
        "cancellations",
        F.coalesce("repeated_rows", F.lit(0).cast(LongType())).alias("repeated_rows"),
        "late_rows",
    )


def invoice_kind() -> Column:
    first = F.substring("invoice_no", 1, 1)
    return F.when(first == "C", "cancellation").when(first == "A", "adjustment").otherwise("sale")


def invoice_totals(ledger: DataFrame) -> DataFrame:
    """One row per invoice number: buyer, time, kind, lines, units, products and net amount.

    Products are counted from one group per invoice and product, nearly as many as there are
    lines. So whole invoices are brought together first and then totalled without moving again.
    Of an invoice with very many lines, a task keeps only the distinct products.
    """
    return (
        in_parts(ledger, "invoice_no")
        .where(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("invoice_ts").alias("invoice_ts"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast(LongType()).alias("units"),
            F.count_distinct("stock_code").alias("products"),
            F.coalesce(F.sum(line_amount()), F.lit(0)).cast(DecimalType(38, 4)).alias("net_amount"),
        )
        .select("invoice_no", "customer_id", "invoice_ts", invoice_kind().alias("kind"), "lines", "units", "products", "net_amount")
    )


def late_arrivals(ledger: DataFrame) -> DataFrame:
    """Per arrival date: lines, lines a day or more late, the worst delay and the oldest sale."""
    delay = delay_micros()
    grouped = ledger.groupBy(F.to_date("ingested_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(delay >= LATE_AFTER_MICROS).alias("late_rows"),
        F.max(delay).alias("_max_delay"),
        F.min(F.to_date("invoice_ts")).alias("oldest_sale_date"),
    )
    return grouped.select(
        "arrival_date",
        "rows",
        "late_rows",
        round_ratio(F.col("_max_delay"), F.lit(MICROS_PER_HOUR), 2, 18).alias("max_delay_hours"),
        "oldest_sale_date",
    )


def match_returns(ledger: DataFrame) -> DataFrame:
    """Match each return line to the latest earlier sale of the same product to the same customer.

    An as-of join in two exact parts, so that no task holds more than one
    (customer, product, day) of lines however busy a customer or product is:

    * within the return's own day, a running maximum of the sales seen so far
      as (time, invoice number, quantity), ordered by time with sales before
      returns at the same instant;
    * from earlier days, the best sale of each (customer, product, day) is
      aggregated first (a partial aggregate, so hot pairs shrink before the
      shuffle) and carried forward over days; this window holds at most one
      row per distinct day of the pair.

    The greater of the two is the match. Returns with no earlier sale get
    nulls.
    """
    pair_day = ["customer_id", "stock_code", "_day"]
    dated = ledger.where(F.col("customer_id").isNotNull() & F.col("invoice_ts").isNotNull())
    events = dated.where((F.col("quantity") > 0) | (F.col("quantity") < 0)).select(
        "customer_id",
        "stock_code",
        "invoice_no",
        "invoice_ts",
        "quantity",
        (F.col("quantity") < 0).alias("_is_return"),
        F.unix_date(F.to_date("invoice_ts")).alias("_day"),
    )
    sale = F.when(~F.col("_is_return"), F.struct(F.col("invoice_ts").alias("ts"), F.col("invoice_no").alias("inv"), F.col("quantity").alias("qty")))

    day_best = events.where(~F.col("_is_return")).groupBy(*pair_day).agg(F.max(sale).alias("_best"))
    return_days = events.where(F.col("_is_return")).select(*pair_day).distinct()
    keys = day_best.withColumn("_ret", F.lit(False)).unionByName(
        return_days.select(*pair_day, F.lit(None).cast(day_best.schema["_best"].dataType).alias("_best"), F.lit(True).alias("_ret"))
    )
    earlier_days = Window.partitionBy("customer_id", "stock_code").orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    carried = keys.withColumn("_prior", F.max("_best").over(earlier_days)).where(F.col("_ret")).select(*pair_day, "_prior")

    same_day = (
        Window.partitionBy(*pair_day)
        .orderBy(F.col("invoice_ts").asc(), F.col("_is_return").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    returns = events.withColumn("_m", F.max(sale).over(same_day)).where(F.col("_is_return"))
    matched = returns.join(carried, pair_day, "left").withColumn("_m", F.greatest("_m", "_prior"))
    return matched.select(
        "customer_id",
        "stock_code",
        F.col("invoice_no").alias("return_invoice_no"),
        F.col("invoice_ts").alias("return_ts"),
        F.col("quantity").alias("return_quantity"),
        F.col("_m.inv").alias("matched_invoice_no"),
        F.col("_m.ts").alias("matched_ts"),
        F.col("_m.qty").alias("matched_quantity"),
    )
