from pyspark.sql import functions as F

from smogline.operators.cleaning import approx_feature_medians, backfill_features


def test_backfill_draws_follow_their_distributions(spark):
    ids = spark.range(200_000).select(F.col("id").alias("reading_id"), (F.col("id") % 50).cast("double").alias("pm25"))
    filled = backfill_features(ids, F.col("reading_id"))
    stats = filled.agg(
        F.avg(F.log("no2")).alias("log_no2"),
        F.avg("humidity").alias("humidity"),
        F.count_if(F.col("pm10") != F.col("pm25") * 2).alias("bad_pm10"),
        F.count_if(F.col("no2").isNull() | F.col("humidity").isNull()).alias("nulls"),
    ).first()
    assert abs(stats["log_no2"] - 1.5) < 0.01
    assert abs(stats["humidity"] - 70.0) < 0.1
    assert stats["bad_pm10"] == 0 and stats["nulls"] == 0


def test_backfill_depends_only_on_key(spark):
    rows = [(i % 1000, float(i % 7)) for i in range(3000)]
    df = spark.createDataFrame(rows, "reading_id bigint, pm25 double")
    a = backfill_features(df.repartition(1), F.col("reading_id")).select("reading_id", "no2", "so2", "humidity").distinct()
    b = backfill_features(df.repartition(9), F.col("reading_id")).select("reading_id", "no2", "so2", "humidity").distinct()
    assert a.count() == 1000
    assert a.exceptAll(b).count() == 0


def test_approx_median_rank_error(spark):
    values = [float((i * 7919) % 10007) / 10.0 for i in range(50_000)] + [None] * 100
    df = spark.createDataFrame([(v,) for v in values], "pm25 double").repartition(6)
    m = approx_feature_medians(df)["pm25"]
    present = [v for v in values if v is not None]
    n = len(present)
    below = sum(1 for v in present if v < m)
    above = sum(1 for v in present if v > m)
    assert m in set(present)
    assert below <= 0.5 * n + 0.001 * n and above <= 0.5 * n + 0.001 * n


def test_synthetic_twins_follow_the_fallback_distributions(spark):
    from smogline.sources.synthetic import synthetic_readings, synthetic_twins

    keys = spark.range(120_000).select((F.col("id") * 3).alias("reading_id")).union(spark.range(10).select((F.col("id") * 3).alias("reading_id")))
    twins = synthetic_twins(keys, "reading_id")
    stats = twins.agg(F.count("*").alias("n"), F.avg(F.log("pm25")).alias("lp"), F.avg("temperature").alias("t")).first()
    assert stats["n"] == 120_000
    assert abs(stats["lp"] - 2.5) < 0.01 and abs(stats["t"] - 28.0) < 0.05
    a = synthetic_readings(spark, 500).collect()
    b = synthetic_readings(spark, 500).repartition(7).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
