"""Product views of the ledger: returns, description drift, best sellers, margin and pairs."""

from __future__ import annotations

import math
import unicodedata
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType

from rfmkit.functions.money import line_amount, round_ratio
from rfmkit.plans.profile import is_valid_sale

#: Largest catalogue that is broadcast to every task; larger ones are shuffled.
CATALOGUE_BROADCAST_LIMIT = 2_000_000

# Stock codes that are services rather than products.
SERVICE_CODES = ["POST", "M", "D", "FEE", "SHIP", "B"]


def sized_broadcast(df: DataFrame, limit: int) -> DataFrame:
    """Broadcast ``df`` only when its row count is within ``limit``."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def normalise_description(col):
    """Column of descriptions normalised: NFC, trimmed, inner white space collapsed, upper case.

    Empty results become null. Runs as a vectorised (Arrow) pandas UDF, since
    Spark SQL has no Unicode normalisation; the function is built here so it
    is shipped to executors by value.
    """

    def normalise(texts: pd.Series) -> pd.Series:
        def one(text):
            if text is None:
                return None
            out = " ".join(unicodedata.normalize("NFC", text).split()).upper()
            return out or None

        return texts.map(one)

    return F.pandas_udf(normalise, StringType())(col)


def product_returns_rate(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold and returned per stock code, with the return rate and catalogue name."""
    per_code = ledger.groupBy("stock_code").agg(
        F.coalesce(F.sum(F.when(F.col("quantity") > 0, F.col("quantity"))), F.lit(0)).cast(LongType()).alias("sold_units"),
        (-F.coalesce(F.sum(F.when(F.col("quantity") < 0, F.col("quantity"))), F.lit(0))).cast(LongType()).alias("returned_units"),
    )
    catalogue = sized_broadcast(products.select("stock_code", F.col("description").alias("_desc")), CATALOGUE_BROADCAST_LIMIT)
    joined = per_code.join(catalogue.withColumn("_in", F.lit(True)), "stock_code", "left")
    sold = F.col("sold_units")
    return joined.select(
        "stock_code",
        F.col("_desc").alias("description"),
        "sold_units",
        "returned_units",
        F.when(sold != 0, round_ratio(F.col("returned_units"), sold, 6, 18)).alias("return_rate"),
        F.coalesce(F.col("_in"), F.lit(False)).alias("in_catalogue"),
    )


def description_variants(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """How till descriptions drift from the catalogue per stock code.

    Lines are first counted per distinct (code, raw text) with map-side
    combining, so the Python normaliser runs once per distinct text of a code
    rather than once per line. Those counts are then rolled up per (code,
    normalised text) and per code; the top text per code is the minimum of
    (-rows, text), so no per-code list is ever built.
    """
    pairs = (
        ledger.where(F.col("stock_code").isNotNull())
        .groupBy("stock_code", "description")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    per_text = (
        pairs.withColumn("norm", normalise_description("description"))
        .groupBy("stock_code", "norm")
        .agg(F.sum("rows").alias("rows"), F.count("description").alias("raw"))
    )
    norm = F.col("norm")
    out = (
        per_text.groupBy("stock_code")
        .agg(
            F.sum("raw").cast(LongType()).alias("raw_variants"),
            F.count(norm).alias("normalised_variants"),
            F.min(F.when(norm.isNotNull(), F.struct((-F.col("rows")).alias("neg_rows"), norm.alias("text")))).alias("_top"),
        )
        .where(F.col("normalised_variants") > 0)
    )
    catalogue = sized_broadcast(
        products.select("stock_code", normalise_description("description").alias("_cat")), CATALOGUE_BROADCAST_LIMIT
    )
    out = out.join(catalogue, "stock_code", "left")
    top = F.col("_top.text")
    return out.select(
        "stock_code",
        "raw_variants",
        "normalised_variants",
        top.alias("top_description"),
        F.coalesce(top == F.col("_cat"), F.lit(False)).alias("catalogue_match"),
    )


def top_products_by_segment(segments: DataFrame, ledger: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products by revenue within each tactical segment.

    Valid sales are reduced to (customer, product) before the join with the
    customers' segments, so a wholesale account contributes one row per
    product it bought rather than one per line.
    """
    per_pair = (
        ledger.where(is_valid_sale())
        .groupBy("customer_id", "stock_code")
        .agg(F.sum(line_amount()).alias("revenue"))
    )
    joined = per_pair.join(segments.select("customer_id", "tactical_segment"), "customer_id", "inner")
    per_code = joined.groupBy("tactical_segment", "stock_code").agg(
        F.sum("revenue").cast(DecimalType(38, 4)).alias("revenue"), F.count(F.lit(1)).alias("buyers")
    )
    w = Window.partitionBy("tactical_segment").orderBy(F.col("revenue").desc(), F.col("stock_code").asc())
    ranked = per_code.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select("tactical_segment", "rank", "stock_code", "revenue", "buyers")


def realised_margin(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Each customer's gross margin from catalogue costs over their valid sales."""
    costs = sized_broadcast(products.select("stock_code", "unit_cost"), CATALOGUE_BROADCAST_LIMIT)
    sales = ledger.where(is_valid_sale()).select("customer_id", "stock_code", "quantity", "unit_price")
    joined = sales.join(costs, "stock_code", "left")
    costed = F.col("unit_cost").isNotNull()
    amount = line_amount()
    per = joined.groupBy("customer_id").agg(
        F.sum(amount).cast(DecimalType(38, 4)).alias("revenue"),
        F.coalesce(F.sum(F.when(costed, amount)), F.lit(0)).cast(DecimalType(38, 4)).alias("costed_revenue"),
        F.coalesce(F.sum(F.when(costed, F.col("quantity") * F.col("unit_cost"))), F.lit(0)).cast(DecimalType(38, 4)).alias("cost"),
        F.sum(F.when(costed, 0).otherwise(1)).cast(LongType()).alias("uncosted_lines"),
    )
    cr = F.col("costed_revenue")
    return per.select(
        "customer_id",
        "revenue",
        "costed_revenue",
        "cost",
        "uncosted_lines",
        F.when(cr != 0, round_ratio(cr - F.col("cost"), cr, 6, 18)).alias("margin_rate"),
    )


def frequent_pairs(ledger: DataFrame, min_share: float = 0.001, min_count: int = 2) -> tuple[DataFrame, int]:
    """Pairs of products often on one invoice, with the invoices of both, and the number of invoices.

    Counting runs in two passes (the a-priori principle): a pair can only reach
    the support threshold if both of its products do, so products below it are
    dropped before pairs are formed, and pairs are counted with map-side
    combining. Baskets are distinct (invoice, product) sets of valid sales,
    service codes left out.

    Pair counts are exact, so every co-occurrence in a basket is counted once.
    The work per basket is bounded by the catalogue rather than by the data:
    repeated lines collapse to one (invoice, product) row before pairing, so
    even an invoice holding a large share of all lines yields at most one row
    per frequent product, and the join output feeds a partial aggregation in
    the same task, so only combined (pair, count) rows are shuffled.

    Products that reach the threshold are few at any size: each is on a ``min_share`` of all
    invoices, so there are at most (mean products per invoice) / ``min_share``. That list is
    broadcast, and its row numbers, in binary order of the codes, stand for the codes while pairs are counted.
    """
    baskets = (
        ledger.where(
            is_valid_sale()
            & F.col("invoice_no").isNotNull()
            & F.col("stock_code").isNotNull()
            & ~F.col("stock_code").isin(SERVICE_CODES)
        )
        .select("invoice_no", "stock_code")
        .dropDuplicates()
    )
    n_baskets = baskets.agg(F.count_distinct("invoice_no")).first()[0]
    threshold = max(min_count, math.ceil(Fraction(str(min_share)) * n_baskets))
    item_counts = baskets.groupBy("stock_code").agg(F.count(F.lit(1)).alias("n_item"))
    frequent = F.broadcast(
        item_counts.where(F.col("n_item") >= threshold).withColumn("item", F.row_number().over(Window.orderBy("stock_code")))
    )
    kept = baskets.join(frequent, "stock_code")
    a = kept.select("invoice_no", F.col("item").alias("item_a"))
    b = kept.select("invoice_no", F.col("item").alias("item_b"))
    pairs = (
        a.join(b, "invoice_no")
        .where(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("pair_invoices"))
        .where(F.col("pair_invoices") >= threshold)
    )
    na = frequent.select(F.col("item").alias("item_a"), F.col("stock_code").alias("code_a"), F.col("n_item").alias("n_a"))
    nb = frequent.select(F.col("item").alias("item_b"), F.col("stock_code").alias("code_b"), F.col("n_item").alias("n_b"))
    named = pairs.join(F.broadcast(na), "item_a").join(F.broadcast(nb), "item_b")
    return named.select("code_a", "code_b", "pair_invoices", "n_a", "n_b"), n_baskets


def basket_pair_affinity(ledger: DataFrame, min_share: float = 0.001, min_count: int = 2) -> DataFrame:
    """Pairs of products bought on the same invoice, with support, confidence and lift."""
    out, n_baskets = frequent_pairs(ledger, min_share, min_count)
    n = float(n_baskets) if n_baskets else float("nan")
    pi = F.col("pair_invoices").cast("double")
    return out.select(
        "code_a",
        "code_b",
        "pair_invoices",
        (pi / F.lit(n)).alias("support"),
        (pi / F.col("n_a")).alias("confidence_a_to_b"),
        (pi / F.col("n_b")).alias("confidence_b_to_a"),
        (pi * F.lit(n) / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )
