"""Named queries. Each takes a SparkSession and the folder holding the tables.

Queries that must leave a table behind write it under the session's shared
folder (see ``smogline.sources.tables.shared_dir``) and return the written rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogline.config import CLASSES, FEATURES, MODEL_NAME, SEED
from smogline.functions.calendar import calendar_columns
from smogline.functions.indices import (
    aqi,
    aqi_category,
    label_code,
    label_name,
    risk_level,
    rule_confidence,
    rule_probabilities,
)
from smogline.functions.numbers import nan_to_null
from smogline.ml.estimation import estimate_pm25
from smogline.ml.forecast import forecast_risk
from smogline.ml.inspect import PROFILE_SCHEMA
from smogline.ml.persistence import load_model, serving_info
from smogline.ml.scoring import predict, readings_scored
from smogline.ml.training import TrainedModel, scaling_table
from smogline.operators import metrics, reports
from smogline.operators.advice import with_advice
from smogline.operators.cleaning import (
    approx_feature_medians,
    backfill_features,
    feature_array,
    features_nan_as_null,
    fill_with,
    impute_median,
)
from smogline.operators.cleaning import median_fill_report as fill_report
from smogline.operators.drift import sample_distances
from smogline.operators.responses import RESPONSE_COLUMNS
from smogline.operators.series import hourly_series
from smogline.operators.shifts import sensor_shifts as find_shifts
from smogline.operators.split import distinct_keys, expand, split_keys
from smogline.operators.validation import validate
from smogline.plans import export, training
from smogline.plans import ingest as ingest_job
from smogline.plans import readings as reading_jobs
from smogline.plans.combined import combine_readings
from smogline.plans.full_run import run as run_full
from smogline.plans.history import update_dashboard
from smogline.plans.scoring import respond, score_batch, score_from_feed
from smogline.sources import requests as req
from smogline.sources import sensor_csv
from smogline.sources.synthetic import synthetic_twins
from smogline.sources.tables import ADVICE, READINGS, REQUESTS, SENSOR_FILES, output_dir, read_table, spread, table_path, table_state, write_parquet
from smogline.streaming import jobs as streams
from smogline.streaming import stations


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, READINGS)


def _pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    return _readings(spark, data_dir).withColumn("pm25", nan_to_null(F.col("pm25")))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row after exact median filling, with risk_level and aqi of the filled pm25."""
    cleaned, _ = reading_jobs.preprocess(_readings(spark, data_dir))
    return reports.with_labels(cleaned)


# ---- scalar columns over every stored reading ---------------------------------------------


def risk_level_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk level of every stored reading from its pm25."""
    return _pm25(spark, data_dir).select("reading_id", "pm25", risk_level(F.col("pm25")).alias("risk_level"))


def aqi_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-segment PM2.5 index of every stored reading."""
    return _pm25(spark, data_dir).select("reading_id", "pm25", aqi(F.col("pm25")).alias("aqi"))


def aqi_category_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """AQI band of every stored reading, from the unrounded index."""
    a = aqi(F.col("pm25"))
    return _pm25(spark, data_dir).select("reading_id", a.alias("aqi"), aqi_category(a).alias("aqi_category"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar fields of each reading's observation time."""
    cal = calendar_columns(F.col("observed_at"))
    return _readings(spark, data_dir).select("reading_id", "observed_at", *[c.alias(n) for n, c in cal.items()])


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk levels encoded as alphabetical class codes and decoded back."""
    risk = risk_level(F.col("pm25"))
    code = label_code(risk)
    return _pm25(spark, data_dir).select(
        "reading_id", risk.alias("risk_level"), code.alias("label"), label_name(code).alias("decoded")
    )


def rule_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-threshold scoring of every stored reading, as used when no model exists."""
    risk = risk_level(F.col("pm25"))
    return _pm25(spark, data_dir).select(
        "reading_id",
        risk.alias("prediction"),
        rule_confidence(risk).alias("confidence"),
        rule_probabilities(risk).alias("probabilities"),
    )


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advice tier and the three advice lists for every stored reading."""
    labelled = reports.with_labels(_readings(spark, data_dir))
    advised = with_advice(labelled, read_table(spark, data_dir, ADVICE), "risk_level", "aqi")
    return advised.select("reading_id", "risk_level", "aqi", "advice_tier", "general", "sensitive_groups", "actions")


def feature_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight features of each reading, in model order, as array<double>."""
    df = _readings(spark, data_dir)
    return df.select("reading_id", feature_array(df).alias("features"))


# ---- cleaning -----------------------------------------------------------------------------------


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reading_id with stored values unchanged; written as a table."""
    return reading_jobs.dedupe_readings(_readings(spark, data_dir), f"{output_dir(spark, 'dedupe_readings')}/readings")


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impossible values and clock faults of every reading; valid and bad readings are written apart."""
    return validate(_readings(spark, data_dir), output_dir(spark, "validate_readings"))


def impute_median_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing features filled with their exact whole-table medians."""
    df = features_nan_as_null(_readings(spark, data_dir))
    filled, _ = impute_median(df)
    return filled.select("reading_id", *FEATURES)


def approx_impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing features filled with one-pass approximate medians (rank error <= 0.001 n)."""
    df = features_nan_as_null(_readings(spark, data_dir))
    return fill_with(df, approx_feature_medians(df)).select("reading_id", *FEATURES)


def median_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: stored rows, missing values, the exact median and how many it filled."""
    df = features_nan_as_null(_readings(spark, data_dir))
    _, medians = impute_median(df)
    return fill_report(df, medians)


def backfill_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """An input lacking pm10, no2 and humidity, completed with the stand-in values."""
    df = features_nan_as_null(_readings(spark, data_dir).drop("pm10", "no2", "humidity"))
    return backfill_features(df, F.col("reading_id"), SEED).select("reading_id", *FEATURES)


def synthetic_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded synthetic twin of every distinct stored reading id (same keys, drawn values)."""
    return synthetic_twins(_readings(spark, data_dir), "reading_id", SEED)


def preprocess_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reading feed, written with its missing-value profile and median report."""
    return reading_jobs.preprocess_job(_readings(spark, data_dir), output_dir(spark, "preprocess_readings"))


def label_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings with risk level and AQI, written with class counts and AQI statistics."""
    return reading_jobs.label_job(_readings(spark, data_dir), output_dir(spark, "label_readings"))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned rows of the five smallest distinct reading ids."""
    cleaned, _ = reading_jobs.preprocess(_readings(spark, data_dir))
    return reports.preview(cleaned, "reading_id", 5)


# ---- reports -------------------------------------------------------------------------------------


def data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts and missing values per stored column; fails on empty input."""
    return reports.data_profile(_readings(spark, data_dir))


def risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per risk level, largest first."""
    return reports.risk_counts(reports.with_labels(_readings(spark, data_dir)))


def aqi_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and mean AQI over readings with a pm25 value."""
    return reports.aqi_stats(reports.with_labels(_readings(spark, data_dir)))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pm25 per calendar month of observation."""
    return reports.monthly_trends(reading_jobs.calendar_of(_readings(spark, data_dir)))


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of readings at each risk level."""
    return reports.risk_distribution(reports.with_labels(_readings(spark, data_dir)))


def aqi_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of readings in each AQI band."""
    return reports.aqi_distribution(reports.with_labels(_readings(spark, data_dir)))


def location_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, maximum and count of pm25 per exact location text."""
    return reports.location_stats(_readings(spark, data_dir))


def station_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, maximum and count of pm25 per station code, case and surrounding spaces folded."""
    return reports.station_stats(_readings(spark, data_dir))


def daily_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, maximum and count of pm25 and High rows per station and observation day."""
    return reports.daily_station_summary(_readings(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records per station and observation day, how many arrived over an hour late, and the largest delay."""
    return reports.late_arrivals(_readings(spark, data_dir))


def high_risk_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days with a High reading, and days observed, per station."""
    return reports.high_risk_days(_readings(spark, data_dir))


def hourly_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means per station without missing hours, short gaps interpolated; written as a table."""
    return write_parquet(hourly_series(_readings(spark, data_dir)), output_dir(spark, "hourly_station_series"))


def sensor_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a station lies lastingly higher or lower against all stations than it usually does."""
    return find_shifts(_readings(spark, data_dir))


def high_risk_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive days with a High reading per station, and when it started."""
    return reports.high_risk_streaks(_readings(spark, data_dir))


def summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline dashboard figures in one row (no model takes part)."""
    return reports.summary(reports.with_labels(_readings(spark, data_dir)), 0.0)


def dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All dashboard parts as one nested row over the stored readings."""
    labelled = reports.with_labels(reading_jobs.calendar_of(_readings(spark, data_dir)))
    return reports.dashboard(labelled, 0.0)


def dashboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the dashboard stood at the end of each day of arrival; the current one is written as JSON."""
    return update_dashboard(_readings(spark, data_dir), output_dir(spark, "dashboard_history"))


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard over the labelled (median-filled) readings, written as one JSON document."""
    out = output_dir(spark, "dashboard_export")
    labelled = reading_jobs.label_job(_readings(spark, data_dir), out)
    reading_jobs.dashboard_job(labelled, f"{out}/dashboard_json", 0.0)
    return spark.read.schema(reports.dashboard(labelled, 0.0).schema).json(f"{out}/dashboard_json")


# ---- metrics over threshold pairs ----------------------------------------------------------------


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of pairs whose pm10 / 2 risk equals the pm25 risk."""
    return metrics.accuracy(metrics.threshold_pairs(_readings(spark, data_dir)))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All nine (actual, predicted) counts of the threshold pairs, zeros included."""
    return metrics.confusion_matrix(metrics.threshold_pairs(_readings(spark, data_dir)))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the threshold pairs, with averages."""
    return metrics.classification_report(metrics.threshold_pairs(_readings(spark, data_dir)))


# ---- training inputs -----------------------------------------------------------------------------


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced weight n / (k * n_class) per risk class of the labelled rows."""
    labelled = _labelled(spark, data_dir).where(F.col("risk_level").isNotNull())
    counts = labelled.groupBy("risk_level").agg(F.count(F.lit(1)).alias("n_rows"))
    whole = Window.partitionBy()
    return counts.select(
        "risk_level",
        "n_rows",
        (F.sum("n_rows").over(whole) / (F.count(F.lit(1)).over(whole) * F.col("n_rows"))).alias("weight"),
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population standard deviation (1.0 when zero) of each filled feature."""
    cleaned, _ = reading_jobs.preprocess(_readings(spark, data_dir))
    return scaling_table(cleaned)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of the labelled rows with exact per-class test quotas, one row per row."""
    labelled = _labelled(spark, data_dir).where(F.col("risk_level").isNotNull())
    counts = training.class_counts(labelled)
    keys = distinct_keys(labelled, "risk_level", ["reading_id"], [])
    # The row count bounds the number of keys, which only sizes the hash buckets.
    split = split_keys(keys, "risk_level", ["reading_id"], counts, sum(counts.values()))
    # Written once, since light and heavy keys are expanded apart.
    split = write_parquet(split, output_dir(spark, "stratified_split"))
    rows = expand(split, [("is_test", F.col("n_test")), ("_train", F.col("n_train"))])
    return rows.select("reading_id", "risk_level", "is_test")


# ---- scoring requests ----------------------------------------------------------------------------


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return req.distinct_parsed_requests(read_table(spark, data_dir, REQUESTS))


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight valid feature values and location of each distinct request."""
    parsed = req.parse_payloads(spread(read_table(spark, data_dir, REQUESTS))).dropDuplicates(["request_id"])
    return parsed.select("request_id", "received_at", "is_object", *FEATURES, "location")


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted requests with absent inputs set to the service defaults."""
    return _parsed(spark, data_dir).where(F.col("error").isNull()).select("request_id", *FEATURES, "location")


def reject_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused requests with their reason, written to a quarantine table."""
    rejected = _parsed(spark, data_dir).where(F.col("error").isNotNull())
    out = rejected.select("request_id", "received_at", "payload", "error")
    return write_parquet(out, f"{output_dir(spark, 'reject_requests')}/quarantine")


def prediction_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full rule-path response for each accepted request."""
    accepted = _parsed(spark, data_dir).where(F.col("error").isNull())
    response = respond(accepted, read_table(spark, data_dir, ADVICE))
    return response.select(*[c for c in RESPONSE_COLUMNS if c != "error"])


def score_requests_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted requests scored with what their station last measured in place of absent inputs."""
    return score_from_feed(read_table(spark, data_dir, REQUESTS), _readings(spark, data_dir))


def requests_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests per channel and arrival day: accepted, refused and rule-path classes."""
    parsed = _parsed(spark, data_dir)
    ok = F.col("error").isNull()
    level = F.when(ok, risk_level(F.col("pm25")))
    return parsed.groupBy("channel", F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(ok).alias("accepted"),
        F.count_if(~ok).alias("refused"),
        F.count_if(level == "Low").alias("low"),
        F.count_if(level == "Moderate").alias("moderate"),
        F.count_if(level == "High").alias("high"),
    )


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-path responses and rejects for all stored requests, both written as tables."""
    return score_batch(
        read_table(spark, data_dir, REQUESTS), read_table(spark, data_dir, ADVICE), output_dir(spark, "score_requests_batch")
    )


# ---- the risk model ------------------------------------------------------------------------------

# One trained model per (Spark application, data folder), with the state of the readings it
# was trained on, so that reports on unchanged readings do not fit the model again.
_TRAINED: dict[tuple[str, str], tuple[tuple, TrainedModel]] = {}


def trained_model(spark: SparkSession, data_dir: str) -> TrainedModel:
    """Train on the labelled readings and save the model, once per session while the readings stay the same."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"))
    state = table_state(spark, table_path(data_dir, READINGS))
    if key not in _TRAINED or _TRAINED[key][0] != state:
        out = output_dir(spark, "train_risk_model")
        cleaned, _ = reading_jobs.preprocess(_readings(spark, data_dir))
        _TRAINED[key] = state, training.train_model(spark, reading_jobs.label(cleaned), out, ["reading_id"])
    return _TRAINED[key][1]


def train_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and train/test accuracy of the fitted tree."""
    stats = training.tree_summary(spark, trained_model(spark, data_dir))
    schema = "depth int, num_nodes int, num_leaves int, min_leaf_rows bigint, train_accuracy double, test_accuracy double"
    return spark.createDataFrame([stats], schema)


def model_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled reading scored by the model."""
    trained = trained_model(spark, data_dir)
    return readings_scored(trained.labelled, trained.model)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized impurity decrease per feature, ranked."""
    imp = trained_model(spark, data_dir).extras["importances"]
    order = sorted(range(len(FEATURES)), key=lambda i: (-imp[i], i))
    rows = [(FEATURES[i], float(imp[i]), rank + 1) for rank, i in enumerate(order)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def tree_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tree node with its split, impurity, share and class counts."""
    return spark.createDataFrame(training.tree_profile(spark, trained_model(spark, data_dir)), PROFILE_SCHEMA)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold stratified cross-validation accuracy over the training rows."""
    trained = trained_model(spark, data_dir)
    if "cv" not in trained.extras:
        trained.extras["cv"] = training.cross_validate(spark, trained)
    return spark.createDataFrame(trained.extras["cv"], "fold int, n_rows bigint, accuracy double")


def sample_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model predictions for the five smallest distinct reading ids."""
    trained = trained_model(spark, data_dir)
    first = reports.preview(trained.labelled.select("reading_id", "risk_level", *FEATURES), "reading_id", 5)
    scored = predict(first, trained.model)
    probs = F.create_map(*[x for i in range(3) for x in (F.lit(f"class_{i}"), F.element_at("fractions", i + 1))])
    return scored.select(
        "reading_id",
        F.struct(*FEATURES).alias("input"),
        F.col("risk_level").alias("actual"),
        F.col("prediction").alias("predicted"),
        probs.alias("probabilities"),
    ).orderBy("reading_id")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the trained and the reloaded model side by side, per distinct reading."""
    trained = trained_model(spark, data_dir)
    loaded = load_model(spark, trained.model_path)
    if loaded is None:
        raise ValueError(f"no model saved under {trained.model_path}")
    rows = trained.labelled.select("reading_id", *FEATURES).dropDuplicates(["reading_id"])
    both = predict(predict(rows, trained.model, "before_"), loaded[0], "after_")
    return both.select(
        "reading_id",
        F.col("before_prediction").alias("prediction_before"),
        F.col("after_prediction").alias("prediction_after"),
        (F.col("before_fractions") == F.col("after_fractions")).alias("same_probabilities"),
    )


def model_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """The card of the model that scoring uses."""
    loaded = load_model(spark, trained_model(spark, data_dir).model_path)
    return serving_info(spark, None if loaded is None else loaded[1])


def train_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate, cross-validate and save the classifier; one summary row."""
    trained = trained_model(spark, data_dir)
    cv = cross_validate(spark, data_dir).agg(F.avg("accuracy")).first()[0]
    row = (
        MODEL_NAME,
        trained.n_train,
        trained.n_test,
        float(trained.test_accuracy),
        cv,
        list(FEATURES),
        list(CLASSES),
    )
    schema = (
        "model_type string, n_train bigint, n_test bigint, test_accuracy double, cv_mean_accuracy double, "
        "features array<string>, classes array<string>"
    )
    return spark.createDataFrame([row], schema)


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out precision, recall, F1 and support per class (also writes the confusion matrix)."""
    trained = trained_model(spark, data_dir)
    return spark.read.parquet(f"{trained.extras['out_dir']}/evaluation/report")


def estimate_missing_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct reading's pm25 as a trained model estimates it from the other seven features."""
    return estimate_pm25(_readings(spark, data_dir), output_dir(spark, "estimate_missing_pm25"))


def forecast_station_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk level of each station's days beside the level forecast from the days before."""
    return forecast_risk(_readings(spark, data_dir), output_dir(spark, "forecast_station_risk"))


def scoring_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of arrival, how many accepted requests the model and the thresholds class differently."""
    model = trained_model(spark, data_dir).model
    accepted = req.distinct_parsed_requests(read_table(spark, data_dir, REQUESTS)).where("error is null")
    scored = predict(accepted.select("received_at", *FEATURES), model)
    months = scored.groupBy(F.year("received_at").alias("year"), F.month("received_at").alias("month"))
    counts = months.agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("prediction") != risk_level(F.col("pm25"))).alias("differing")
    )
    return counts.withColumn("differing_share", F.col("differing") / F.col("requests"))


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of arrival and feature, how far the values callers send lie from all known readings."""

    def values(rows: DataFrame, keys: list[str], columns: dict) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(f).alias("feature"), c.alias("value")) for f, c in columns.items()])
        return rows.select(*keys, F.inline(pairs)).where("value is not null")

    out = output_dir(spark, "request_feature_drift")
    month = [F.year("received_at").alias("year"), F.month("received_at").alias("month")]
    sent = {f: F.when(F.col(f"{f}_present"), F.col(f)) for f in FEATURES}
    accepted = _parsed(spark, data_dir).where("error is null").select(*month, *[c.alias(f) for f, c in sent.items()])
    accepted = write_parquet(accepted, f"{out}/accepted")
    readings = _readings(spark, data_dir).select("reading_id", *FEATURES).dropDuplicates(["reading_id"])
    known = values(readings, [], {f: nan_to_null(F.col(f)) for f in FEATURES})
    found = sample_distances(values(accepted, ["year", "month"], {f: F.col(f) for f in FEATURES}), known, ["year", "month"], out)
    months = accepted.select("year", "month").distinct().withColumn("feature", F.explode(F.array(*map(F.lit, FEATURES))))
    return months.join(found, ["year", "month", "feature"], "left").select(
        "year", "month", "feature", F.coalesce("sent", F.lit(0)).cast("long").alias("sent"), "distance"
    )


def score_requests_model_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-path responses and rejects for all stored requests, both written as tables."""
    trained = trained_model(spark, data_dir)
    loaded = load_model(spark, trained.model_path)
    if loaded is None:
        raise ValueError(f"no model saved under {trained.model_path}")
    model, card = loaded
    return score_batch(
        read_table(spark, data_dir, REQUESTS),
        read_table(spark, data_dir, ADVICE),
        output_dir(spark, "score_requests_model_batch"),
        model,
        card["accuracy"],
    )


# ---- uploaded CSV files --------------------------------------------------------------------------


def _parsed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_job.parsed_uploads(read_table(spark, data_dir, SENSOR_FILES))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every readable landed CSV file as canonical reading columns, one row per data line."""
    return sensor_csv.scan(_parsed_files(spark, data_dir))


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw header name of the readable files and its canonical name."""
    return sensor_csv.header_names(_parsed_files(spark, data_dir))


def file_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed CSV file: whether it loaded, data lines and header fields."""
    return sensor_csv.load_report(_parsed_files(spark, data_dir))


def combine_feed_and_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station feed and the uploaded CSV files as one table without repeats (written)."""
    return combine_readings(_readings(spark, data_dir), _parsed_files(spark, data_dir), output_dir(spark, "combine_feed_and_uploads"))


def parse_datetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which date or time columns of the uploads parse as timestamps in every value."""
    return sensor_csv.date_time_profile(_parsed_files(spark, data_dir))


def unify_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wall-clock timestamp per CSV data line from the date and time columns present."""
    return sensor_csv.readings_with_timestamp(_parsed_files(spark, data_dir)).select("file_id", "line_number", "timestamp")


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readable files stacked by canonical column name, raw text, missing columns NULL."""
    parsed = _parsed_files(spark, data_dir)
    return sensor_csv.raw_rows(parsed, sensor_csv.column_names(parsed))


def ingest_sensor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned, typed readings table built from all landed uploads (written)."""
    table, _ = ingest_job.ingest(spark, read_table(spark, data_dir, SENSOR_FILES), output_dir(spark, "ingest_sensor_files"))
    return table


# ---- streams -------------------------------------------------------------------------------------


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored requests as a stream on the rule path; returns the response sink."""
    out = output_dir(spark, "stream_predict")
    requests = streams.table_stream(spark, data_dir, REQUESTS, read_table(spark, data_dir, REQUESTS).schema)
    q = streams.start_request_scoring(
        requests, read_table(spark, data_dir, ADVICE), f"{out}/responses", f"{out}/quarantine", f"{out}/checkpoint"
    )
    _run_to_end(q)
    return spark.read.parquet(f"{out}/responses").select(*RESPONSE_COLUMNS)


def stream_predict_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored requests as a stream with the saved model, loaded once."""
    trained = trained_model(spark, data_dir)
    loaded = load_model(spark, trained.model_path)
    if loaded is None:
        raise ValueError(f"no model saved under {trained.model_path}")
    model, card = loaded
    out = output_dir(spark, "stream_predict_model")
    requests = streams.table_stream(spark, data_dir, REQUESTS, read_table(spark, data_dir, REQUESTS).schema)
    q = streams.start_request_scoring(
        requests,
        read_table(spark, data_dir, ADVICE),
        f"{out}/responses",
        f"{out}/quarantine",
        f"{out}/checkpoint",
        model,
        card["accuracy"],
    )
    _run_to_end(q)
    return spark.read.parquet(f"{out}/responses").select(*RESPONSE_COLUMNS)


def stream_score_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the stored readings as a stream; returns the scored-readings sink."""
    out = output_dir(spark, "stream_score_readings")
    readings = streams.table_stream(spark, data_dir, READINGS, _readings(spark, data_dir).schema)
    _run_to_end(streams.start_reading_scores(readings, f"{out}/scored", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/scored").select(*streams.SCORED_READING_COLUMNS)


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed uploads as a stream; returns the readings sink."""
    out = output_dir(spark, "stream_ingest_files")
    files = streams.table_stream(spark, data_dir, SENSOR_FILES, read_table(spark, data_dir, SENSOR_FILES).schema)
    _run_to_end(streams.start_file_ingest(files, f"{out}/readings", f"{out}/load_report", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/readings").drop("batch_id")


def stream_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station's current air quality, kept up to date while the stored readings arrive as a stream."""
    out = output_dir(spark, "stream_station_status")
    readings = streams.table_stream(spark, data_dir, READINGS, _readings(spark, data_dir).schema)
    _run_to_end(stations.start_station_status(readings, f"{out}/latest", f"{out}/checkpoint"))
    return stations.station_status(spark, f"{out}/latest")


def stream_rolling_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station's 24-hour mean pm25 at each full hour, kept up to date while the stored readings arrive."""
    out = output_dir(spark, "stream_rolling_pm25")
    readings = streams.table_stream(spark, data_dir, READINGS, _readings(spark, data_dir).schema)
    _run_to_end(stations.start_rolling_means(readings, f"{out}/hours", f"{out}/checkpoint"))
    return stations.current_rolling_means(spark, f"{out}/hours")


# ---- exports and the full run --------------------------------------------------------------------


def json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model card, dashboard and sample predictions written as JSON documents and verified."""
    trained = trained_model(spark, data_dir)
    labelled = trained.labelled
    docs = (
        export.model_info_document(spark, trained.test_accuracy)
        .unionByName(export.dashboard_document(reports.dashboard(labelled, trained.test_accuracy)))
        .unionByName(export.samples_document(sample_predictions(spark, data_dir), ["reading_id"]))
    )
    return export.export_documents(docs, output_dir(spark, "json_export"))


def full_training_run(spark: SparkSession, data_dir: str, backfill: bool = False) -> DataFrame:
    """Load uploads (or synthetic rows), clean, label, train, evaluate, save, dashboard, export.

    With ``backfill``, features that no upload carries get seeded stand-in values; otherwise they make training fail.
    """
    return run_full(spark, read_table(spark, data_dir, SENSOR_FILES), output_dir(spark, "full_training_run"), backfill)
