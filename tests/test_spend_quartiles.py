"""Spend quartiles per segment against exact interpolation computed in Python."""

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from rfmkit.plans.reports import SPEND_QUARTILES, spend_quartiles_by_segment


def _percentile(values, p: Fraction) -> Decimal:
    xs = sorted(values)
    h = (len(xs) - 1) * p
    lo = int(h)
    hi = lo + (1 if h > lo else 0)
    exact = Fraction(xs[lo]) + (h - lo) * (Fraction(xs[hi]) - Fraction(xs[lo]))
    return (Decimal(exact.numerator) / Decimal(exact.denominator)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)


def test_matches_exact_interpolation(spark):
    # Made-up segments: ties, a single customer, two customers and an uneven spread.
    rows = [("A", Decimal("10.0001"), i) for i in range(5)]
    rows += [("A", Decimal("3.3333"), 10), ("A", Decimal("99.9999"), 11)]
    rows += [("B", Decimal("7.5000"), 20)]
    rows += [("C", Decimal("1.0000"), 30), ("C", Decimal("2.0001"), 31)]
    rows += [("D", Decimal(f"{v}.{v:04d}"), 40 + v) for v in (5, 1, 9, 2, 2, 8)]
    df = spark.createDataFrame(rows, "tactical_segment string, monetary decimal(38,4), customer_id long").repartition(3)
    got = {r["tactical_segment"]: r for r in spend_quartiles_by_segment(df).collect()}
    for seg in "ABCD":
        values = [m for s, m, _ in rows if s == seg]
        assert got[seg]["customers"] == len(values)
        for name, p in SPEND_QUARTILES.items():
            assert got[seg][name] == _percentile(values, p), (seg, name)
