from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from firstweek.functions.columns import pct_of_limit


def expected(a: Decimal, lim: Decimal | None) -> Decimal:
    """a * 100 / lim to 2 places, half to even, from an exact fraction."""
    if lim is None or lim <= 0:
        return Decimal("0.00")
    frac = Fraction(a) * 100 / Fraction(lim)
    cents = frac * 100
    floor = cents.numerator // cents.denominator
    rest = cents - floor
    if rest > Fraction(1, 2) or (rest == Fraction(1, 2) and floor % 2 == 1):
        floor += 1
    return (Decimal(floor) / 100).quantize(Decimal("0.01"))


def _pct(spark, pairs):
    df = spark.createDataFrame(pairs, "a decimal(18,2), l decimal(18,2)")
    return [r.p for r in df.select(pct_of_limit(F.col("a"), F.col("l")).alias("p")).collect()]


def test_ties_round_to_even(spark):
    pairs = [
        (Decimal("1.00"), Decimal("800.00")),  # 0.125 -> 0.12
        (Decimal("3.00"), Decimal("800.00")),  # 0.375 -> 0.38
        (Decimal("-1.00"), Decimal("800.00")),  # -0.125 -> -0.12
        (Decimal("666.67"), Decimal("1000.03")),  # 66.665 (not a tie) -> 66.67
        (Decimal("5.00"), Decimal("0.00")),
        (Decimal("5.00"), Decimal("-3.00")),
        (Decimal("5.00"), None),
    ]
    assert _pct(spark, pairs) == [
        Decimal("0.12"),
        Decimal("0.38"),
        Decimal("-0.12"),
        Decimal("66.67"),
        Decimal("0.00"),
        Decimal("0.00"),
        Decimal("0.00"),
    ]


money = st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"), places=2)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(money, money), min_size=1, max_size=30))
def test_matches_exact_decimal(spark, pairs):
    got = _pct(spark, pairs)
    assert got == [expected(a, lim) for a, lim in pairs]
