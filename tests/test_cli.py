from smogline.__main__ import available, main


def test_every_query_is_listed():
    names = available()
    assert {"monthly_trends", "risk_level_query", "train_risk_model", "stream_predict"} <= set(names)
    assert "trained_model" not in names


def test_cli_writes_a_result(spark, sf001, tmp_path):
    out = tmp_path / "trends"
    assert main(["monthly_trends", sf001, "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() > 0
