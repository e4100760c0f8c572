"""Exact ranking over a whole table without a single-partition window.

``F.ntile(k).over(Window.orderBy(...))`` has no partition key, so Spark moves
every row into one task. Here the table is instead range-sorted by Spark's own
distributed sort and checkpointed to the shared checkpoint folder. Each
partition of the checkpoint then holds a contiguous slice of the order, so a
row's global position is the number of rows in earlier partitions plus its
index within its own partition. Only one count per partition reaches the
driver, so what the driver holds is bounded by the partition count, not by
the data.

Rankings inside groups (``partition_by``) sort by the group keys first and
subtract each group's first position, so one huge group is spread over many
tasks instead of landing in one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from rfmkit.functions.money import int_div
from rfmkit.session import checkpoint_dir

#: Largest number of groups whose start positions are broadcast to every task.
BROADCAST_GROUP_LIMIT = 200_000

_POS = "_pos"
_N = "_n"


def _sort_keys(partition_by: Sequence[str], order: Sequence[Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in partition_by] + list(order)


def with_positions(
    df: DataFrame,
    order: Sequence[Column],
    partition_by: Sequence[str] = (),
    position_col: str = _POS,
    count_col: str = _N,
) -> DataFrame:
    """Add each row's zero-based position in ``order`` and the row count.

    ``order`` must be a total order (end it with a unique key) for the result
    to be deterministic. With ``partition_by`` the position and count are
    within the group; null group keys form one group.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    ordered = df.orderBy(*_sort_keys(partition_by, order)).checkpoint(eager=True)

    pid = F.spark_partition_id()
    counts = dict(ordered.groupBy(pid.alias("p")).count().collect())
    n_parts = ordered.rdd.getNumPartitions()
    offsets, running = [], 0
    for p in range(n_parts):
        offsets.append(running)
        running += counts.get(p, 0)
    total = running

    local_index = F.monotonically_increasing_id() - F.shiftleft(pid.cast(LongType()), 33)
    start = F.element_at(F.array(*[F.lit(o).cast(LongType()) for o in offsets]), pid + 1) if offsets else F.lit(0)
    positioned = ordered.withColumn(position_col, (start + local_index).cast(LongType()))

    if not partition_by:
        return positioned.withColumn(count_col, F.lit(total).cast(LongType()))

    groups = positioned.groupBy(*partition_by).agg(
        F.min(position_col).alias("_group_start"), F.count(F.lit(1)).alias(count_col)
    )
    n_groups = groups.count()
    if n_groups <= BROADCAST_GROUP_LIMIT:
        groups = F.broadcast(groups)
    g = groups.alias("_g")
    p = positioned.alias("_p")
    cond = [F.col(f"_p.{c}").eqNullSafe(F.col(f"_g.{c}")) for c in partition_by]
    joined = p.join(g, on=cond, how="inner").select(
        *[F.col(f"_p.{c}") for c in positioned.columns if c != position_col],
        (F.col(f"_p.{position_col}") - F.col("_g._group_start")).alias(position_col),
        F.col(f"_g.{count_col}").alias(count_col),
    )
    return joined


def ntile_of(position, count, k: int) -> Column:
    """Bucket 1..k of a zero-based position among ``count`` rows, as SQL ``NTILE(k)``.

    Buckets are equal-count, sizes differing by at most one, larger first;
    with fewer rows than buckets the buckets are 1..count.
    """
    i = F.col(position) if isinstance(position, str) else position
    n = F.col(count) if isinstance(count, str) else count
    q = int_div(n, F.lit(k))
    r = n % F.lit(k)
    c = r * (q + 1)
    small = int_div(i, q + 1) + 1
    large = r + int_div(i - c, F.when(q > 0, q)) + 1
    return F.when(i < c, small).otherwise(large).cast("int")


def with_ntile(
    df: DataFrame,
    order: Sequence[Column],
    k: int,
    out: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add column ``out`` = ``NTILE(k)`` over ``order`` (within ``partition_by`` groups)."""
    ranked = with_positions(df, order, partition_by)
    return ranked.withColumn(out, ntile_of(_POS, _N, k)).drop(_POS, _N)


def with_ntiles(
    df: DataFrame,
    scores: Mapping[str, tuple[str, bool, bool]],
    k: int,
    tie: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add one ``NTILE(k)`` column per entry of ``scores`` with a single distributed sort.

    ``scores`` maps each new column to ``(metric, ascending, nulls_first)``:
    the column is ``NTILE(k)`` over that metric in that direction, ties broken
    by ``tie`` ascending, within ``partition_by`` groups. ``tie`` must identify
    a row within its group.

    Rather than one sort per score, each row is repeated once per score,
    tagged, carrying only the metric that score sorts on (the other metrics
    are null, so they are constant within a tag). One sort by (group, tag,
    metrics, tie) gives every score's positions, and one aggregation on
    (group, tie) folds the buckets back into the original row: every column
    is non-null on at most one of a row's copies, so ``max`` restores it
    (other columns must therefore be of orderable types).
    """
    checkpoint_dir(df.sparkSession)
    df = df.checkpoint()  # read once, not once for each score
    names = list(scores)
    metrics = {m for m, _, _ in scores.values()}
    if len(metrics) != len(names):
        raise ValueError("each score must sort on its own metric")
    keys = [*partition_by, tie]
    payload = [c for c in df.columns if c not in metrics and c not in keys]
    types = {f.name: f.dataType for f in df.schema.fields}

    def copy(i: int, name: str) -> DataFrame:
        own = scores[name][0]
        cols = [F.lit(i).alias("_tag"), *[F.col(c) for c in keys]]
        cols += [(F.col(c) if c == own else F.lit(None).cast(types[c])).alias(c) for c in sorted(metrics)]
        cols += [(F.col(c) if i == 0 else F.lit(None).cast(types[c])).alias(c) for c in payload]
        return df.select(*cols)

    stacked = copy(0, names[0])
    for i, name in enumerate(names[1:], start=1):
        stacked = stacked.unionByName(copy(i, name))

    def direction(metric: str, ascending: bool, nulls_first: bool) -> Column:
        c = F.col(metric)
        if ascending:
            return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()
        return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()

    order = [direction(*scores[n]) for n in names] + [F.col(tie).asc_nulls_first()]
    ranked = with_positions(stacked, order, partition_by=[*partition_by, "_tag"])
    bucket = ntile_of(_POS, _N, k)
    folded = ranked.groupBy(*keys).agg(
        *[F.max(c).alias(c) for c in sorted(metrics) + payload],
        *[F.max(F.when(F.col("_tag") == i, bucket)).alias(name) for i, name in enumerate(names)],
    )
    return folded.select(*df.columns, *names)


def exact_percentile(
    df: DataFrame, value: str, fraction: Fraction | float | str, tie_key: str
) -> DataFrame:
    """Exact interpolated percentile of ``value`` over all rows (``PERCENTILE_CONT``).

    Returns one row: ``customers`` = number of rows, and the interpolation
    parts ``x_lo``, ``x_hi``, ``frac_num``, ``frac_den`` such that the percentile
    equals ``x_lo + frac_num / frac_den * (x_hi - x_lo)`` exactly. Null values
    are left out. With no rows, ``customers`` is 0 and the parts are null.
    """
    p = Fraction(fraction).limit_denominator(10**6) if not isinstance(fraction, Fraction) else fraction
    values = df.select(value, tie_key).where(F.col(value).isNotNull())
    ranked = with_positions(values, [F.col(value).asc(), F.col(tie_key).asc()])
    h_num = F.col(_N) - 1
    scaled = h_num * F.lit(p.numerator)
    lo = int_div(scaled, F.lit(p.denominator))
    rem = scaled % F.lit(p.denominator)
    hi = lo + F.when(rem > 0, 1).otherwise(0)
    picked = ranked.where((F.col(_POS) == lo) | (F.col(_POS) == hi))
    return picked.agg(
        F.coalesce(F.max(_N), F.lit(0).cast(LongType())).alias("customers"),
        F.max(F.when(F.col(_POS) == lo, F.col(value))).alias("x_lo"),
        F.max(F.when(F.col(_POS) == hi, F.col(value))).alias("x_hi"),
        F.max(rem).alias("frac_num"),
        F.lit(p.denominator).cast(LongType()).alias("frac_den"),
    )
