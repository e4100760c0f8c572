from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from rfmkit.operators.ranking import exact_percentile, with_ntile, with_positions


def _ntile(spark, values, k, parts=3):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long").repartition(parts)
    out = with_ntile(df, [F.col("v").asc_nulls_first(), F.col("id").asc()], k, "b")
    return [r["b"] for r in out.orderBy("id").collect()]


def test_uneven_buckets(spark):
    assert _ntile(spark, [1, 2, 3, 4, 5, 6], 4) == [1, 1, 2, 2, 3, 4]


def test_fewer_rows_than_buckets(spark):
    assert _ntile(spark, [5, 6, 7], 4) == [1, 2, 3]


def test_all_tied_split_by_id(spark):
    assert _ntile(spark, [9] * 8, 4) == [1, 1, 2, 2, 3, 3, 4, 4]


def test_empty_input(spark):
    df = spark.createDataFrame([], "id long, v long")
    assert with_ntile(df, [F.col("v").asc()], 4, "b").count() == 0


@settings(max_examples=12, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=1, max_size=60), st.integers(1, 7), st.integers(1, 9))
def test_matches_single_partition_ntile(spark, values, k, parts):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long").repartition(parts)
    order = [F.col("v").desc_nulls_first(), F.col("id").asc()]
    got = with_ntile(df, order, k, "b").select("id", "b")
    want = df.select("id", F.ntile(k).over(Window.orderBy(*order)).alias("b"))
    assert sorted(got.collect()) == sorted(want.collect())


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 4)), min_size=1, max_size=50), st.integers(1, 5))
def test_grouped_ntile_matches_window(spark, rows, k):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id long, g string, v long").repartition(4)
    order = [F.col("v").asc(), F.col("id").asc()]
    got = with_ntile(df, order, k, "b", partition_by=["g"]).select("id", "b")
    want = df.select("id", F.ntile(k).over(Window.partitionBy("g").orderBy(*order)).alias("b"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_positions_are_a_permutation(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("v", (F.col("id") * 7919) % 101)
    out = with_positions(df, [F.col("v").asc(), F.col("id").asc()])
    rows = out.select("_pos", "_n").collect()
    assert sorted(r["_pos"] for r in rows) == list(range(1000))
    assert {r["_n"] for r in rows} == {1000}


def test_exact_percentile_interpolates(spark):
    vals = [Decimal("1.01"), Decimal("2.02"), Decimal("3.03"), Decimal("4.04")]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, v decimal(18,2)")
    row = exact_percentile(df, "v", Fraction(3, 4), "id").first()
    value = row["x_lo"] + (row["x_hi"] - row["x_lo"]) * row["frac_num"] / row["frac_den"]
    assert row["customers"] == 4
    assert value == Decimal("3.2825")


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-3, 3)), st.one_of(st.none(), st.integers(0, 4))),
        min_size=1,
        max_size=50,
    ),
    st.integers(1, 5),
    st.integers(1, 6),
)
def test_shared_sort_matches_one_window_per_score(spark, rows, k, parts):
    from rfmkit.operators.ranking import with_ntiles

    df = spark.createDataFrame(
        [(i, g, x, y, f"p{i}") for i, (g, x, y) in enumerate(rows)], "id long, g string, x long, y long, note string"
    ).repartition(parts)
    got = with_ntiles(df, {"bx": ("x", False, True), "by": ("y", True, False)}, k, "id", partition_by=("g",))
    assert got.columns == df.columns + ["bx", "by"]
    wx = Window.partitionBy("g").orderBy(F.col("x").desc_nulls_first(), F.col("id").asc())
    wy = Window.partitionBy("g").orderBy(F.col("y").asc_nulls_last(), F.col("id").asc())
    want = df.select("*", F.ntile(k).over(wx).alias("bx"), F.ntile(k).over(wy).alias("by"))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == sorted(map(tuple, want.collect()), key=lambda r: r[0])
