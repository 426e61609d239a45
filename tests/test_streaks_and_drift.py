import collections
import datetime as dt

from smogline.plans import queries as q


def test_high_risk_streaks(spark, odd):
    days = collections.defaultdict(set)
    for r in spark.read.parquet(f"{odd}/air_readings.parquet").select("location", "observed_at", "pm25").collect():
        if r.location is not None:
            found = days[r.location.strip(" ").lower()]
            if r.observed_at and r.pm25 is not None and r.pm25 > 35.4:
                found.add(r.observed_at.date())
    want = {}
    for station, found in days.items():
        best = (0, None)
        for day in sorted(found):
            n = 0
            while day + dt.timedelta(n) in found:
                n += 1
            best = max(best, (n, day), key=lambda b: b[0])
        want[station] = best
    got = {r.station: (r.longest_days, r.started_on) for r in q.high_risk_streaks(spark, odd).collect()}
    assert got == want


def test_scoring_drift_compares_both_paths(spark, sf001):
    classes = lambda df: {r.request_id: r for r in df.where("success").select("request_id", "prediction").distinct().collect()}
    rule, model = classes(q.score_requests_batch(spark, sf001)), classes(q.score_requests_model_batch(spark, sf001))
    rows = q.scoring_drift(spark, sf001).collect()
    assert sum(r.requests for r in rows) == len(rule) == len(model)
    assert sum(r.differing for r in rows) == sum(rule[k].prediction != model[k].prediction for k in rule)
    assert all(r.differing_share == r.differing / r.requests for r in rows)
