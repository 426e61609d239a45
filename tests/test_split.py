from pyspark.sql import functions as F

from smogline.operators import split


def test_quotas_largest_remainder():
    q = split.holdout_quotas({"High": 4930, "Low": 2143, "Moderate": 2927})
    assert q == {"High": 986, "Low": 429, "Moderate": 585}
    assert sum(split.holdout_quotas({"a": 1, "b": 1, "c": 1}).values()) == 1


def _rows(hot_copies):
    rows = [(i, ["High", "Low", "Moderate"][i % 7 % 3]) for i in range(5000)]
    # One reading re-delivered many times: it alone holds about a third of all rows.
    rows += [(5000, "Moderate")] * hot_copies
    return rows


def _split(spark, rows, parts, folds=5):
    df = spark.createDataFrame(rows, "reading_id bigint, risk_level string").repartition(parts)
    keys = split.distinct_keys(df, "risk_level", ["reading_id"], [])
    counts = {}
    for key, cls in rows:
        counts[cls] = counts.get(cls, 0) + 1
    n_keys = len({k for k, _ in rows})
    return split.split_keys(keys, "risk_level", ["reading_id"], counts, n_keys, folds=folds), counts


def test_split_is_exact_balanced_and_partition_invariant(spark, monkeypatch):
    monkeypatch.setattr(split, "KEYS_PER_BUCKET", 200)
    rows = _rows(2500)
    results = []
    for parts in (1, 5, 13):
        out, counts = _split(spark, rows, parts)
        quotas = split.holdout_quotas(counts)
        per_class = out.groupBy("risk_level").agg(
            F.sum("n_test").alias("t"), F.sum("copies").alias("n"), *[F.sum(F.element_at("fold_copies", j + 1)).alias(f"f{j}") for j in range(5)]
        ).collect()
        for r in per_class:
            assert r["t"] == quotas[r["risk_level"]] and r["n"] == counts[r["risk_level"]]
            folds = [r[f"f{j}"] for j in range(5)]
            assert sum(folds) == r["n"] - r["t"] and max(folds) - min(folds) <= 1
        assert out.where((F.col("n_test") + F.col("n_train")) != F.col("copies")).count() == 0
        results.append(sorted((r["reading_id"], r["n_test"], tuple(r["fold_copies"])) for r in out.collect()))
    assert results[0] == results[1] == results[2]


def test_hot_key_straddling_the_quota_is_split_by_count(spark):
    rows = [(i, "High") for i in range(10)] + [(99, "High")] * 40
    out, counts = _split(spark, rows, 4)
    assert sum(r["n_test"] for r in out.collect()) == split.holdout_quotas(counts)["High"] == 10
    expanded = split.expand(out, [("is_test", F.col("n_test")), ("_train", F.col("n_train"))], chunk=7)
    got = expanded.groupBy("reading_id", "is_test").count().collect()
    by_key = {}
    for r in got:
        by_key.setdefault(r["reading_id"], {})[r["is_test"]] = r["count"]
    assert sum(v.get(True, 0) for v in by_key.values()) == 10
    assert sum(sum(v.values()) for v in by_key.values()) == 50
    assert sum(by_key[99].values()) == 40


def test_split_does_not_depend_on_the_number_of_buckets(spark, monkeypatch):
    rows, results = _rows(50), []
    for keys_per_bucket in (100, 10**9):
        monkeypatch.setattr(split, "KEYS_PER_BUCKET", keys_per_bucket)
        out, _ = _split(spark, rows, 3)
        results.append(sorted((r["reading_id"], r["n_test"], tuple(r["fold_copies"])) for r in out.collect()))
    assert results[0] == results[1]


def test_distinct_keys_are_found_without_sorting(spark):
    df = spark.createDataFrame(_rows(1), "reading_id bigint, risk_level string")
    plan = split.distinct_keys(df, "risk_level", ["reading_id"], [])._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan


def test_row_split_equals_the_ranked_split(spark):
    rows = _rows(2500) + [(None, "High")] * 3 + [(k, "Low") for k in range(6000, 6040) for _ in range(50)]
    df = spark.createDataFrame([(k, c, float(k or 0)) for k, c in rows], "reading_id bigint, risk_level string, pm25 double")
    for seed in range(4):
        out, counts = split.split_rows(df.repartition(7), "risk_level", ["reading_id"], ["pm25"], seed=seed)
        assert counts == {c: sum(1 for _, other in rows if other == c) for c in counts}
        keys = split.distinct_keys(df, "risk_level", ["reading_id"], ["pm25"])
        ranked = split.split_keys(keys, "risk_level", ["reading_id"], counts, len(rows), seed=seed)
        per_key = [F.sum(c).alias(c) for c in ("n_test", "n_train")]
        columns = ["risk_level", "reading_id", "pm25"]
        got = {tuple(r) for r in out.groupBy(*columns).agg(*per_key).collect()}
        assert got == {tuple(r) for r in ranked.select(*columns, "n_test", "n_train").collect()}


def test_row_split_does_not_shuffle_the_rows(spark):
    df = spark.createDataFrame(_rows(0), "reading_id bigint, risk_level string")
    out, _ = split.split_rows(df, "risk_level", ["reading_id"], [])
    assert "Exchange" not in out._jdf.queryExecution().executedPlan().toString()
