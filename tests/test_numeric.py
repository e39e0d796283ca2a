"""Exact ratios against Python fractions, including ties and signs."""

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from storelens.functions.numeric import pct, ratio


def expected(n, d, k):
    if n is None or d is None or d == 0:
        return None
    return _round(Fraction(n) / Fraction(d), k)


def _round(q: Fraction, k: int) -> Decimal:
    scaled = abs(q) * 10**k
    whole = (scaled.numerator * 2 + scaled.denominator) // (2 * scaled.denominator)
    value = Decimal(whole).scaleb(-k)
    return -value if q < 0 else value


def test_known_ties(spark):
    rows = [(201, 200), (1, 8), (-1, 8), (23, 160), (5, 0), (None, 3), (3, None), (2, 3), (-2, 3)]
    df = spark.createDataFrame(rows, "n bigint, d bigint")
    got = [r[0] for r in df.select(ratio("n", "d", 2)).collect()]
    assert got == [expected(n, d, 2) for n, d in rows]
    assert got[0] == Decimal("1.01") and got[1] == Decimal("0.13") and got[2] == Decimal("-0.13")


@settings(max_examples=1, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.decimals(min_value=-10**9, max_value=10**9, places=2, allow_nan=False),
            st.integers(min_value=-5000, max_value=5000),
        ),
        min_size=200,
        max_size=200,
    )
)
def test_decimal_ratios_match_fractions(spark, pairs):
    df = spark.createDataFrame([(n, d) for n, d in pairs], "n decimal(12,2), d bigint")
    for k in (0, 1, 2):
        got = [r[0] for r in df.select(ratio("n", "d", k)).collect()]
        assert got == [expected(n, d, k) for n, d in pairs]


def test_pct_is_hundred_times(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (7, 9)], "n bigint, d bigint")
    got = [r[0] for r in df.select(pct("n", "d")).collect()]
    assert got == [Decimal("33.33"), Decimal("66.67"), Decimal("77.78")]
    assert Decimal("77.777").quantize(Decimal("0.01"), ROUND_HALF_UP) == got[2]
