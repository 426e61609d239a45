"""Queries without reference SQL, checked against plain-Python computations on the stored tables."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from smogline.operators.split import holdout_quotas
from smogline.plans import queries as q
from tests.test_uploads_brute_force import canonical, read_uploads

FEATURES = ["pm25", "pm10", "no2", "so2", "co", "o3", "temperature", "humidity"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def readings(folder):
    rows = pq.read_table(f"{folder}/air_readings.parquet").to_pylist()
    for r in rows:
        for f in FEATURES:
            if r[f] is not None and math.isnan(r[f]):
                r[f] = None
    return rows


def exact_median(values):
    v = sorted(x for x in values if x is not None)
    if not v:
        return None
    return (v[(len(v) - 1) // 2] + v[len(v) // 2]) / 2


def test_feature_projection(spark, folder, readings):
    got = sorted((r["reading_id"], tuple(r["features"])) for r in q.feature_projection(spark, folder).collect())
    want = sorted((r["reading_id"], tuple(r[f] for f in FEATURES)) for r in readings)
    assert got == want


def test_rule_predict(spark, folder, readings):
    table = {"Low": (95.0, {"low": 90.0, "moderate": 8.0, "high": 2.0}),
             "Moderate": (90.0, {"low": 10.0, "moderate": 85.0, "high": 5.0}),
             "High": (85.0, {"low": 2.0, "moderate": 8.0, "high": 90.0})}
    want = []
    for r in readings:
        p = r["pm25"]
        level = None if p is None else "Low" if p <= 12 else "Moderate" if p <= 35.4 else "High"
        conf, probs = table[level] if level else (None, None)
        want.append((r["reading_id"], level, conf, None if probs is None else tuple(sorted(probs.items()))))
    got = [(r["reading_id"], r["prediction"], r["confidence"],
            None if r["probabilities"] is None else tuple(sorted(r["probabilities"].items())))
           for r in q.rule_predict(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_standardize_uses_population_std(spark, folder, readings):
    got = {r["feature"]: r for r in q.standardize(spark, folder).collect()}
    for i, f in enumerate(FEATURES):
        med = exact_median(r[f] for r in readings)
        filled = np.array([r[f] if r[f] is not None else med for r in readings], dtype=float)
        std = filled.std()
        assert got[f]["position"] == i
        assert got[f]["mean"] == pytest.approx(filled.mean(), rel=1e-12)
        assert got[f]["std"] == pytest.approx(std if std > 0 else 1.0, rel=1e-9)


def test_approx_median_rank_error_on_stored_rows(spark, folder, readings):
    originals = {r["reading_id"]: r for r in readings}
    out = q.approx_impute_median(spark, folder).collect()
    for f in FEATURES:
        values = [r[f] for r in readings if r[f] is not None]
        n = len(values)
        used = {row[f] for row in out if originals[row["reading_id"]][f] is None}
        assert len(used) <= 1
        if used:
            m = used.pop()
            assert m in set(values)
            assert sum(v < m for v in values) <= 0.501 * n and sum(v > m for v in values) <= 0.501 * n


def test_stratified_split_quotas_on_stored_rows(spark, folder, readings):
    meds = exact_median(r["pm25"] for r in readings)
    counts = {}
    for r in readings:
        p = r["pm25"] if r["pm25"] is not None else meds
        level = "Low" if p <= 12 else "Moderate" if p <= 35.4 else "High"
        counts[level] = counts.get(level, 0) + 1
    quotas = holdout_quotas(counts)
    got = q.stratified_split(spark, folder)
    rows = got.collect()
    assert len(rows) == len(readings)
    tests = {}
    for r in rows:
        if r["is_test"]:
            tests[r["risk_level"]] = tests.get(r["risk_level"], 0) + 1
    assert tests == {c: n for c, n in quotas.items() if n}


def test_union_by_name(spark, folder):
    uploads = read_uploads(folder)
    out = q.union_by_name(spark, folder)
    names = [c for c in out.columns if c not in ("file_id", "line_number")]
    want = []
    for k, f in uploads.items():
        canon = [canonical(h) for h in f["header"]]
        for n, row in enumerate(f["rows"], start=1):
            values = []
            for name in names:
                i = canon.index(name) if name in canon else None
                values.append(row[i] if i is not None and i < len(row) else None)
            want.append((k, n, *values))
    got = [tuple(r) for r in out.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert sorted(names) == sorted({canonical(h) for f in uploads.values() if f["readable"] for h in f["header"]})
