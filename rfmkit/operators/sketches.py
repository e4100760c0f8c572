"""Mergeable summaries for very large inputs: quantile cut points, distinct counts, heavy hitters.

Each summary is built per partition and merged, so memory per task is
bounded by the summary size, not by the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rfmkit.session import checkpoint_dir

#: Accuracy of ``percentile_approx``: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def quantile_cuts(df: DataFrame, columns: list[str], fractions: list[float], accuracy: int = QUANTILE_ACCURACY) -> dict:
    """Approximate quantile values of several columns from one pass over ``df``.

    Uses Spark's Greenwald-Khanna summaries (``percentile_approx``), merged
    across partitions; only the cut values reach the driver.
    """
    row = df.agg(*[F.percentile_approx(c, fractions, accuracy).alias(c) for c in columns]).first()
    return {c: (list(row[c]) if row[c] is not None else []) for c in columns}


def heavy_hitters(df: DataFrame, key: str, weight: str, counters: int) -> DataFrame:
    """Weighted Misra-Gries summary: keys with an estimated total, under-estimated by at most W / (counters + 1).

    Each partition keeps at most ``counters`` keys (exact per-key totals of the
    partition, reduced by the weight of the first key left out); the partial
    summaries are summed per key, and the sum is reduced the same way. The
    result never holds more than ``counters`` rows per partition in memory.
    """
    schema = StructType([StructField(key, StringType()), StructField("estimate", LongType())])

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def prune(totals: pd.Series) -> pd.Series:
            if len(totals) <= counters:
                return totals
            ordered = totals.sort_values(ascending=False)
            kept = ordered.iloc[:counters] - ordered.iloc[counters]
            return kept[kept > 0]

        totals: pd.Series | None = None
        for pdf in batches:
            part = pdf.groupby(key)[weight].sum()
            totals = part if totals is None else totals.add(part, fill_value=0)
            if len(totals) > 4 * counters:
                totals = prune(totals)
        if totals is not None:
            totals = prune(totals)
            yield pd.DataFrame({key: totals.index.astype(str), "estimate": totals.values.astype("int64")})

    partial = df.select(key, F.col(weight).cast(LongType()).alias(weight)).mapInPandas(summarise, schema)
    checkpoint_dir(df.sparkSession)
    merged = partial.groupBy(key).agg(F.sum("estimate").alias("estimate")).checkpoint()
    # The merged summary has at most counters rows per partition; reduce it to ``counters`` keys.
    top = merged.orderBy(F.col("estimate").desc(), F.col(key).asc()).limit(counters + 1).collect()
    if len(top) <= counters:
        return merged.where(F.col("estimate") > 0)
    cut = top[counters]["estimate"]
    return merged.select(key, (F.col("estimate") - F.lit(cut)).alias("estimate")).where(F.col("estimate") > 0)
