"""Rounding: half away from zero on the decimal a double stands for, as Python's decimal does."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from fleetvitals.functions.exprs import round_half_up


def expected(x: float, places: int) -> float:
    snapped = Decimal(repr(x)).quantize(Decimal("1e-9"), rounding=ROUND_HALF_UP)
    return float(snapped.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False).map(lambda v: round(v, 4)), min_size=1,
                max_size=40),
       st.integers(min_value=0, max_value=3))
def test_round_half_up_matches_decimal(spark, values, places):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_up("x", places)).collect()]
    assert got == [expected(v, places) for v in values]
