"""Upload parsing checked against a plain-Python reading of the same stored files."""

import csv
import datetime as dt
import math
import re

import pyarrow.parquet as pq
import pytest

from smogline.plans import queries as q

FEATURES = ["pm25", "pm10", "no2", "so2", "co", "o3", "temperature", "humidity"]
NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def canonical(raw):
    name = raw.strip().lower()
    for ch in "µμ":
        name = name.replace(ch, "u")
    for ch in " -/":
        name = name.replace(ch, "_")
    name = name.replace("(", "").replace(")", "").replace(".", "_")
    name = name.replace("pm2_5", "pm25").replace("pm_25", "pm25")
    return {"pm25_ug_m3": "pm25", "pm10_ug_m3": "pm10"}.get(name, name)


def number(text):
    if text is None:
        return None
    t = text.strip()
    if not NUMBER.match(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def timestamp(text):
    if text is None or not text.strip():
        return None
    t = text.strip()
    for pattern, fmt in [
        (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "%Y-%m-%d %H:%M:%S"),
        (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$", "%Y-%m-%dT%H:%M:%S"),
        (r"^\d{4}-\d{2}-\d{2}$", "%Y-%m-%d"),
        (r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$", "%m/%d/%Y %H:%M"),
    ]:
        if re.match(pattern, t):
            try:
                return dt.datetime.strptime(t, fmt)
            except ValueError:
                return None
    return None


def read_uploads(folder):
    table = pq.read_table(f"{folder}/sensor_files.parquet").to_pylist()
    files = {}
    for f in table:
        if f["folder"] != "landing" or not f["file_name"].lower().endswith(".csv"):
            continue
        text = f["content"]
        if text.startswith("﻿"):
            text = text[1:]
        lines = [line[:-1] if line.endswith("\r") else line for line in text.split("\n")]
        lines = [line for line in lines if line.strip(" ") != ""]
        readable = bool(lines) and not any(line.count('"') % 2 for line in lines)
        header = next(csv.reader([lines[0]])) if lines else []
        rows = [next(csv.reader([line])) for line in lines[1:]] if readable else []
        if readable and any(len(r) > len(header) for r in rows):
            readable, rows = False, []
        files[f["file_id"]] = {"name": f["file_name"], "readable": readable, "header": header, "rows": rows}
    return files


def field(f, row, name):
    names = [canonical(h) for h in f["header"]]
    if name not in names:
        return None
    i = names.index(name)
    return row[i] if i < len(row) else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def uploads(folder):
    return read_uploads(folder)


def test_load_report(spark, folder, uploads):
    got = {r["file_id"]: (r["file_name"], r["loaded"], r["row_count"], r["column_count"]) for r in q.file_load_report(spark, folder).collect()}
    want = {
        k: (f["name"], f["readable"], len(f["rows"]), len(f["header"]) if f["readable"] else None) for k, f in uploads.items()
    }
    assert got == want


def test_headers(spark, folder, uploads):
    got = {r["raw_header"]: r["canonical"] for r in q.normalize_columns(spark, folder).collect()}
    want = {h: canonical(h) for f in uploads.values() if f["readable"] for h in f["header"]}
    assert got == want


def test_scan(spark, folder, uploads):
    got = sorted(tuple(r) for r in q.csv_scan(spark, folder).collect())
    want = []
    for k, f in uploads.items():
        for n, row in enumerate(f["rows"], start=1):
            loc = field(f, row, "location")
            want.append((k, n, *[number(field(f, row, c)) for c in FEATURES], loc if loc else None))
    assert got == sorted(want)


def test_date_time_columns_and_timestamp(spark, folder, uploads):
    profile = {}
    for f in uploads.values():
        if not f["readable"]:
            continue
        names = [canonical(h) for h in f["header"]]
        for name in names:
            if "date" in name or "time" in name:
                profile.setdefault(name, [0, 0])
        for row in f["rows"]:
            for i, name in enumerate(names):
                if ("date" in name or "time" in name) and i < len(row) and row[i].strip():
                    profile[name][0] += 1
                    profile[name][1] += timestamp(row[i]) is None
    got = {r["column_name"]: (r["value_count"], r["bad_count"], r["parsed"]) for r in q.parse_datetimes(spark, folder).collect()}
    assert got == {k: (v[0], v[1], v[1] == 0) for k, v in profile.items()}

    names = set(profile)
    def source(f, row):
        if "datetime" in names:
            return field(f, row, "datetime")
        if "date" in names and "time" in names:
            d, t = field(f, row, "date"), field(f, row, "time")
            return None if d is None or t is None else f"{d} {t}"
        if "date" in names:
            return field(f, row, "date")
        if "timestamp" in names:
            return field(f, row, "timestamp")
        return None

    want = sorted((k, n, timestamp(source(f, row))) for k, f in uploads.items() for n, row in enumerate(f["rows"], start=1))
    got_ts = sorted(tuple(r) for r in q.unify_timestamp(spark, folder).collect())
    assert got_ts == want
