import re
import time

import pytest
from pyspark.sql import functions as F

from smogline.config import FEATURES
from smogline.ml.persistence import load_model
from smogline.plans import queries as q


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return q.trained_model(spark, sf001)


def test_tree_properties(spark, sf001, trained):
    stats = q.train_tree(spark, sf001).first()
    assert stats["depth"] <= 5 and stats["min_leaf_rows"] >= 5
    assert stats["test_accuracy"] >= 0.97
    imp = q.feature_importance(spark, sf001).collect()
    assert abs(sum(r["importance"] for r in imp) - 1.0) < 1e-9
    assert next(r for r in imp if r["rank"] == 1)["feature"] == "pm25"


def test_split_sizes_and_report(spark, sf001, trained):
    card = q.train_risk_model(spark, sf001).first()
    n = card["n_train"] + card["n_test"]
    assert card["n_test"] == -(-n // 5)
    report = {r["label"]: r for r in q.evaluate_model(spark, sf001).collect()}
    assert report["weighted avg"]["recall"] == pytest.approx(card["test_accuracy"])
    folds = q.cross_validate(spark, sf001).collect()
    assert sum(r["n_rows"] for r in folds) == card["n_train"]
    assert all(r["accuracy"] >= 0.95 for r in folds)


def test_predictions_and_reload(spark, sf001, trained):
    pred = q.model_predict(spark, sf001)
    stats = pred.agg(
        F.avg((F.col("prediction") == F.col("risk_level")).cast("double")).alias("agree"),
        F.max(F.abs(F.aggregate(F.map_values("probabilities"), F.lit(0.0), lambda a, b: a + b) - 100.0)).alias("err"),
    ).first()
    assert stats["agree"] >= 0.97 and stats["err"] < 1e-9
    round_trip = q.model_roundtrip(spark, sf001)
    assert round_trip.where(~F.col("same_probabilities") | (F.col("prediction_before") != F.col("prediction_after"))).count() == 0


def test_tree_profile_laws(spark, sf001, trained):
    nodes = {r["node_id"]: r for r in q.tree_profile(spark, sf001).collect()}
    root = next(r for r in nodes.values() if r["parent_id"] is None)
    assert root["share"] == 1.0
    for n in nodes.values():
        kids = [k for k in nodes.values() if k["parent_id"] == n["node_id"]]
        if kids:
            for c in ("count_high", "count_low", "count_moderate"):
                assert sum(k[c] for k in kids) == n[c]


def test_missing_model_selects_rules(spark, tmp_path):
    assert load_model(spark, str(tmp_path / "nothing")) is None
    broken = tmp_path / "broken" / "pipeline"
    broken.mkdir(parents=True)
    (broken / "metadata").write_text("not a model")
    with pytest.raises(Exception):
        load_model(spark, str(tmp_path / "broken"))


def test_samples_are_five_smallest(spark, sf001, trained):
    rows = q.sample_predictions(spark, sf001).collect()
    assert len(rows) == 5
    assert [r["reading_id"] for r in rows] == sorted(r["reading_id"] for r in rows)
    for r in rows:
        fractions = [r["probabilities"][f"class_{i}"] for i in range(3)]
        assert abs(sum(fractions) - 1.0) < 1e-9
        assert list(r["input"].asDict()) == FEATURES


def test_json_export_documents_parse(spark, sf001, trained):
    import json

    docs = {r["document"]: json.loads(r["body"]) for r in q.json_export(spark, sf001).collect()}
    assert set(docs) == {"model_info", "dashboard_data", "sample_predictions"}
    assert docs["model_info"]["features"] == FEATURES
    assert docs["dashboard_data"]["summary"]["model_accuracy"] == pytest.approx(trained.test_accuracy)
    ids = [row["reading_id"] for row in docs["sample_predictions"]]
    assert ids == sorted(ids) and len(ids) == 5


def test_model_scoring_agrees_with_rules(spark, sf001, trained):
    model_rows = q.score_requests_model_batch(spark, sf001).alias("m")
    rule_rows = q.score_requests_batch(spark, sf001).alias("r")
    joined = model_rows.join(rule_rows, "request_id")
    stats = joined.agg(
        F.count("*").alias("n"),
        F.count_if(F.col("m.success")).alias("accepted"),
        F.count_if(F.col("m.success") & (F.col("m.prediction") == F.col("r.prediction"))).alias("same"),
        F.count_if(F.col("m.success") != F.col("r.success")).alias("diff_success"),
        F.count_if(F.col("m.aqi") != F.col("r.aqi")).alias("diff_aqi"),
        F.count_if(F.col("m.success") & (F.col("m.model_info.type") != "Decision Tree")).alias("bad_type"),
    ).first()
    assert stats["n"] == model_rows.count() == rule_rows.count()
    assert stats["diff_success"] == 0 and stats["diff_aqi"] == 0 and stats["bad_type"] == 0
    assert stats["same"] >= 0.97 * stats["accepted"]


def test_failing_fold_reports_null(spark, sf001, trained, monkeypatch):
    from smogline.plans import training

    real_fit = training.fit_pipeline

    def flaky_fit(train, scaling, weights, seed=42, copies=None):
        # Fail only the fit that leaves out fold 3.
        plan = str(train._jdf.queryExecution().logical())
        if copies == "_w" and re.search(r"element_at\(fold_copies#\d+, 3,", plan):
            raise RuntimeError("fit failed for the test")
        return real_fit(train, scaling, weights, seed, copies)

    monkeypatch.setattr(training, "fit_pipeline", flaky_fit)
    folds = training.cross_validate(spark, trained)
    by_fold = {f["fold"]: f for f in folds}
    assert by_fold[3]["accuracy"] is None
    assert all(by_fold[k]["accuracy"] is not None for k in (1, 2, 4, 5))
    assert sum(f["n_rows"] for f in folds) == trained.n_train


@pytest.mark.parametrize(("keys_at_once", "most"), [(0, 1), (10**9, 5)])
def test_large_folds_take_turns(spark, trained, monkeypatch, keys_at_once, most):
    from smogline.plans import training

    running, seen = [], []

    def fit(*args, **kwargs):
        running.append(1)
        time.sleep(0.5)
        seen.append(len(running))
        running.pop()
        raise RuntimeError("no fit is needed for the test")

    monkeypatch.setattr(training, "fit_pipeline", fit)
    monkeypatch.setattr(training, "MAX_KEYS_AT_ONCE", keys_at_once)
    training.cross_validate(spark, trained)
    assert len(seen) == 5 and max(seen) <= most and (most == 1 or max(seen) > 1)
