"""Approximate and sampled views for very large customer bases.

These trade a bounded, stated error for plans with no global sort: cut
points from mergeable quantile summaries, distinct counts from HyperLogLog
sketches, best sellers from a weighted Misra-Gries summary, and a hash-based
sample that is the same whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from rfmkit.functions.dates import month_start
from rfmkit.operators.sketches import heavy_hitters, quantile_cuts
from rfmkit.plans import profile as prof

QUARTILES = [0.25, 0.5, 0.75]
#: Stand-in below every recency key, so undated customers rank lowest.
_NO_RECENCY = -(2**31) + 1
#: Size of the HyperLogLog sketches (2^14 registers, about 0.8% standard error).
HLL_LG_K = 14
#: Counters of the best-seller summary: estimates are within total units / 2001.
TOP_COUNTERS = 2000


def _score(value: Column, cuts: list) -> Column:
    """1 + the cut points below the value + half of those equal to it, rounded down.

    Equal values get equal scores, and a value that spans several quartiles gets a middle one.
    """
    above, equal = F.lit(0), F.lit(0)
    for cut in cuts:
        above = above + F.when(value > F.lit(cut), 1).otherwise(0)
        equal = equal + F.when(value == F.lit(cut), 1).otherwise(0)
    return (1 + above + F.shiftright(equal, 1)).cast("int")


def approx_rfm_scores(metrics: DataFrame) -> DataFrame:
    """Quartile scores from approximate cut points (4 best), with no global sort."""
    keyed = metrics.withColumn("_r", F.coalesce(-F.col("recency"), F.lit(_NO_RECENCY)))
    cuts = quantile_cuts(keyed, ["_r", "frequency", "monetary"], QUARTILES)
    scored = keyed.select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        _score(F.col("_r"), cuts["_r"]).alias("r_score"),
        _score(F.col("frequency"), cuts["frequency"]).alias("f_score"),
        _score(F.col("monetary"), cuts["monetary"]).alias("m_score"),
    )
    return prof.with_rfm_code(scored)


def approx_spend_percentile(metrics: DataFrame, fraction: float = 0.75) -> DataFrame:
    """Customer count and an approximate spend percentile (rank error at most n / 10000)."""
    return metrics.agg(
        F.count(F.lit(1)).alias("customers"),
        F.percentile_approx("monetary", fraction, 10_000).cast(DecimalType(38, 4)).alias("p75_monetary"),
    )


def monthly_sketches(ledger: DataFrame) -> DataFrame:
    """Per month of sale: line count and HyperLogLog sketches of buyers and invoices.

    Sketches of several months merge with ``hll_union_agg`` without rereading lines.
    """
    return ledger.groupBy(month_start("invoice_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.hll_sketch_agg("customer_id", HLL_LG_K).alias("buyers_sketch"),
        F.hll_sketch_agg("invoice_no", HLL_LG_K).alias("invoices_sketch"),
    )


def _estimate(sketch: str) -> Column:
    """Estimate of a merged sketch: one that never was merged uses an estimator that depends on row order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def approx_monthly_buyers(ledger: DataFrame) -> DataFrame:
    """Estimated distinct buyers and invoices per month of sale."""
    return monthly_sketches(ledger).select(
        "month",
        "lines",
        _estimate("buyers_sketch").cast(LongType()).alias("buyers_estimate"),
        _estimate("invoices_sketch").cast(LongType()).alias("invoices_estimate"),
    )


def approx_top_products(ledger: DataFrame, top: int = 20, counters: int = TOP_COUNTERS) -> DataFrame:
    """The ``top`` stock codes by units from a bounded-memory summary of valid sales."""
    sales = ledger.where(prof.is_valid_sale()).select("stock_code", "quantity")
    summary = heavy_hitters(sales, "stock_code", "quantity", counters)
    # The summary holds at most ``counters`` rows, so ranking it in one window is bounded.
    ranked = summary.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("estimate").desc(), F.col("stock_code").asc())).cast("int")
    )
    return ranked.where(F.col("rank") <= top).select("rank", "stock_code", F.col("estimate").alias("units_estimate"))


def uniform_hash(seed: int, *cols: str) -> Column:
    """A number in [0, 1) that depends only on the seed and the row's key."""
    bits = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def stratified_sample(segments: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Each customer kept independently with probability ``fraction``, reproducibly per seed."""
    return segments.where(uniform_hash(seed, "customer_id") < fraction).select("customer_id", "tactical_segment", "monetary")
