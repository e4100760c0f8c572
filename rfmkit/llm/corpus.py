"""What the corpus operators share: reading the tables and text helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` in a folder of ``NAME.parquet`` tables."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def bucket_count(df: DataFrame, least: int = 1) -> int:
    """Buckets for a shuffle by key: the session's shuffle partitions, ``least`` at least."""
    return max(least, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def range_bounds(df: DataFrame, key: str, ranges: int) -> list[int]:
    """The first keys of up to ``ranges`` ranges of near-equal row counts, ascending.

    All bounds occur in the data, and the first is the least key; nulls are left out.
    """
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    row = df.agg(F.min(key), F.percentile_approx(key, shares, 100 * ranges)).first()
    return sorted({row[0], *row[1]}) if row[0] is not None else []


def bucket_of(key: Column, bounds: list[int]) -> Column:
    """The range (from 0) that ``key`` falls into, given :func:`range_bounds`."""
    return F.greatest(F.size(F.filter(F.lit(bounds), lambda b: b <= key)) - 1, F.lit(0))
