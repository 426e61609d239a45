"""Advice lists checked against a plain-Python computation over the stored rows."""

import math

import pyarrow.parquet as pq
import pytest

from smogline.plans import queries as q


def risk(p):
    if p is None:
        return None
    return "Low" if p <= 12 else "Moderate" if p <= 35.4 else "High"


def index(p):
    if p is None:
        return None
    if p <= 12:
        return p * (50 / 12)
    if p <= 35.4:
        return 51 + (p - 12.1) * (49 / 23.3)
    if p <= 55.4:
        return 101 + (p - 35.5) * (49 / 19.9)
    if p <= 150.4:
        return 151 + (p - 55.5) * (49 / 94.9)
    return 201 + (p - 150.5) * (99 / 49.5)


def tier(r, a):
    if r is None:
        return None
    if r == "Low" or a <= 50:
        return 1
    if r == "Moderate" or a <= 100:
        return 2
    return 3


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_recommendations_match_brute_force(spark, folder):
    messages = pq.read_table(f"{folder}/advice_messages.parquet").to_pylist()
    lists = {}
    for m in sorted(messages, key=lambda m: m["position"]):
        lists.setdefault((m["tier"], m["audience"]), []).append(m["message"])
    want = []
    for row in pq.read_table(f"{folder}/air_readings.parquet", columns=["reading_id", "pm25"]).to_pylist():
        p = row["pm25"]
        p = None if p is None or math.isnan(p) else p
        r, a = risk(p), index(p)
        t = tier(r, a)
        advice = [None] * 3 if t is None else [lists.get((t, aud), []) for aud in ("general", "sensitive_groups", "actions")]
        want.append((row["reading_id"], r, a, t, *[tuple(x) if x is not None else None for x in advice]))
    got = [
        (r["reading_id"], r["risk_level"], r["aqi"], r["advice_tier"],
         *[tuple(r[c]) if r[c] is not None else None for c in ("general", "sensitive_groups", "actions")])
        for r in q.recommendations(spark, folder).collect()
    ]
    def key(x):
        return (x[0], repr(x))

    assert sorted(got, key=key) == sorted(want, key=key)
