"""Property tests over generated values, checked in one Spark job per property."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from smogline.functions.headers import canonical_header
from smogline.functions.indices import aqi, risk_level

HEADER_TEXT = st.text(alphabet=st.sampled_from(list("PMpm2510.-_/ ()µμNOSCTHDateim")), max_size=16)


def _py_aqi(p):
    if p <= 12:
        return p * (50 / 12)
    if p <= 35.4:
        return 51 + (p - 12.1) * (49 / 23.3)
    if p <= 55.4:
        return 101 + (p - 35.5) * (49 / 19.9)
    if p <= 150.4:
        return 151 + (p - 55.5) * (49 / 94.9)
    return 201 + (p - 150.5) * (99 / 49.5)


@settings(max_examples=5, deadline=None)
@given(st.lists(HEADER_TEXT, min_size=1, max_size=60))
def test_canonical_is_idempotent_and_ignores_case(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "raw string")
    once = canonical_header(F.col("raw"))
    rows = df.select(
        once.alias("c"),
        canonical_header(once).alias("cc"),
        canonical_header(F.upper(F.col("raw"))).alias("upper"),
        canonical_header(F.lower(F.col("raw"))).alias("lower"),
    ).collect()
    for r in rows:
        assert r["cc"] == r["c"]
        assert r["upper"] == r["lower"]


BREAKPOINTS = [12.0, 12.01, 12.05, 12.1, 35.4, 35.45, 35.5, 55.4, 55.45, 55.5, 150.4, 150.45, 150.5, -999.0, 0.0]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=-1000, max_value=5000, allow_nan=False) | st.sampled_from(BREAKPOINTS), min_size=1, max_size=80))
def test_risk_and_aqi_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "pm25 double")
    rows = df.select("pm25", risk_level(F.col("pm25")).alias("r"), aqi(F.col("pm25")).alias("a")).collect()
    for row in rows:
        p = row["pm25"]
        assert row["r"] == ("Low" if p <= 12 else "Moderate" if p <= 35.4 else "High")
        assert row["a"] == _py_aqi(p)
