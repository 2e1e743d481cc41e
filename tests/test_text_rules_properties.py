"""Money parsing and coordinate rounding against plain-Python statements of the rules."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from depotline.functions.money import parse_money

_PREFIX = re.compile(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)")


def python_money(text):
    """Keep digits, '.' and '-'; longest numeric prefix; 0 when unusable."""
    cleaned = re.sub(r"[^0-9.\-]", "", text or "")
    match = _PREFIX.match(cleaned)
    if not match:
        return Decimal(0)
    return Decimal(match.group(0)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)


money_text = st.one_of(st.none(), st.text(alphabet="0123456789.-$, ()USDe\t", max_size=14))


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(money_text, min_size=1, max_size=40))
def test_parse_money_matches_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.v for r in df.select("i", parse_money(F.col("t")).alias("v")).orderBy("i").collect()]
    assert got == [python_money(t) for t in texts]


def python_fixed(value: float, places: int) -> str:
    """Exact binary value rounded half away from zero."""
    return str(Decimal(value).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


coordinates = st.one_of(
    st.floats(min_value=-180, max_value=180, allow_nan=False, allow_infinity=False),
    st.integers(-180 * 32, 180 * 32).map(lambda k: k / 32),
    st.integers(-18000, 18000).map(lambda k: k / 100 + 0.005))
