from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StructField, StructType

from rfmkit.functions.money import round_ratio


def exact_round(num: Fraction, scale: int) -> Decimal:
    sign = -1 if num < 0 else 1
    mag = abs(num) * 10**scale
    whole = (2 * mag.numerator + mag.denominator) // (2 * mag.denominator)
    return Decimal(sign * whole).scaleb(-scale)


def test_round_ratio_ties_and_signs(spark):
    rows = [(Decimal("1.0050"), 1), (Decimal("-1.0050"), 1), (Decimal("2.0000"), 3), (Decimal("-2.0000"), 3),
            (Decimal("1.0000"), -8), (Decimal("0.0000"), 7), (Decimal("100000000.0000"), 1)]
    schema = StructType([StructField("a", DecimalType(38, 4)), StructField("b", LongType())])
    df = spark.createDataFrame(rows, schema)
    got = [r[0] for r in df.select(round_ratio("a", "b", 2)).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("0.67"), Decimal("-0.67"), Decimal("-0.13"),
                   Decimal("0.00"), Decimal("100000000.00")]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)), min_size=1, max_size=40),
       st.sampled_from([0, 1, 2, 6]))
def test_round_ratio_matches_exact_fraction(spark, pairs, scale):
    schema = StructType([StructField("a", DecimalType(38, 4)), StructField("b", LongType())])
    rows = [(Decimal(a).scaleb(-4), b) for a, b in pairs]
    df = spark.createDataFrame(rows, schema)
    got = [r[0] for r in df.select(round_ratio("a", "b", scale)).collect()]
    want = [exact_round(Fraction(a, 10**4) / b, scale) for a, b in pairs]
    assert got == want


def test_null_propagates(spark):
    df = spark.range(1).select(F.lit(None).cast("decimal(18,4)").alias("a"), F.lit(3).alias("b"))
    assert df.select(round_ratio("a", "b", 2)).first()[0] is None


def test_ratios_beyond_64_bits(spark):
    row = spark.range(1).select(round_ratio(F.lit(20_000_000_000_000), F.lit(1), 6).alias("x")).first()
    assert row.x == 20_000_000_000_000
