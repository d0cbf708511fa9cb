"""Approximate statistics within their error bounds, and model quality on held-out data."""

import datetime as dt
import math
import random
import statistics

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from rillet.plans import approx, models
from rillet.plans.common import loaded_gallons


def test_distinct_meters_within_five_percent(spark, sf01):
    est = approx.approx_active_meters_daily(spark, sf01)
    exact = loaded_gallons(spark, sf01).groupBy(F.to_date("Flow_Time").alias("day")).agg(
        F.count_distinct("Meter_ID").alias("exact"), F.count(F.lit(1)).alias("n"))
    for r in est.join(exact, "day").collect():
        assert abs(r.est_meters - r.exact) <= 0.05 * r.exact
        assert r.n_rows == r.n


def test_quantiles_within_rank_bounds(spark, sf01):
    got = {r.day: r for r in approx.approx_flow_quantiles(spark, sf01).collect()}
    values = loaded_gallons(spark, sf01).groupBy(F.to_date("Flow_Time").alias("day")).agg(
        F.sort_array(F.collect_list("gallons")).alias("v")).collect()
    for r in values:
        v, n = r.v, len(r.v)
        q = got[r.day]
        assert q.n_rows == n
        assert v[math.ceil(0.49 * n) - 1] <= q.p50 <= v[math.ceil(0.51 * n) - 1]
        assert v[math.ceil(0.94 * n) - 1] <= q.p95 <= v[math.ceil(0.96 * n) - 1]


def test_forecast_not_worse_than_recent_mean(spark, sf01):
    start = dt.date(2024, 3, 25)
    daily = models.account_daily_gallons(loaded_gallons(spark, sf01))
    pred = models.consumption_forecast(spark, sf01, train_end=start)
    assert pred.where(F.col("predicted") < 0).count() == 0
    base = daily.where((F.col("day") < F.lit(start)) & (F.col("day") >= F.lit(start - dt.timedelta(days=28)))) \
        .groupBy("Account_ID").agg((F.sum("gallons") / 28).alias("b"))
    j = pred.join(daily, ["Account_ID", "day"]).join(base, "Account_ID", "left").fillna(0.0, ["b"])
    r = j.agg(F.sum(F.abs(F.col("predicted") - F.col("gallons"))).alias("m"),
              F.sum(F.abs(F.col("b") - F.col("gallons"))).alias("b")).first()
    assert r.m <= 1.05 * r.b


def test_leak_classifier_auc(spark, sf01):
    scores = models.leak_classifier(spark, sf01)
    labels = models.meter_day_features(loaded_gallons(spark, sf01)).select("Meter_ID", "day", "label")
    j = scores.join(labels, ["Meter_ID", "day"])
    assert j.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(j)
    assert auc >= 0.8


def test_heavy_hitters_exact_bounds(spark, sf01):
    got = {(r.Account_ID, r.Location_Name): r.est_rows for r in approx.heavy_hitter_locations(spark, sf01).collect()}
    counts = loaded_gallons(spark, sf01).groupBy("Account_ID", "Location_Name").count().collect()
    n = sum(r["count"] for r in counts)
    for r in counts:
        c = r["count"]
        if c >= 0.01 * n:
            assert abs(got[(r.Account_ID, r.Location_Name)] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert (r.Account_ID, r.Location_Name) not in got


def test_leak_features_ignore_later_days(spark):
    def features(last_flow):
        rows = [("m", dt.datetime(2024, 1, d, h), 1.0 * d, None) for d in (1, 2, 3) for h in (0, 2, 12)]
        rows += [("m", dt.datetime(2024, 1, 4, 2), last_flow, None)]
        shape = "Meter_ID string, Flow_Time timestamp_ntz, gallons double, Current_Leak_Start_Date timestamp_ntz"
        found = models.meter_day_features(spark.createDataFrame(rows, shape)).where("day < '2024-01-04'")
        return sorted(found.select("day", *models.LEAK_FEATURES).collect())

    assert features(0.0) == features(500.0)
    assert [r.min_vs_meter for r in features(0.0)] == [0.0, 1.0, 2.0]


def test_heavy_hitters_among_more_locations_than_tracked(spark, scratch, monkeypatch):
    rows = spark.range(40_000).select(
        F.lit("A").alias("Account_ID"),
        F.when(F.col("id") % 20 == 0, 'Bldg "1"').otherwise(F.col("id").cast("string")).alias("Location_Name"),
    )
    monkeypatch.setattr(approx, "loaded", lambda *_: rows)
    got = approx.heavy_hitter_locations(spark, scratch).collect()
    assert [r.Location_Name for r in got] == ['Bldg "1"'] and 2_000 <= got[0].est_rows <= 2_040


def test_spikes_score_above_all_usual_readings(spark):
    # Made-up meters with a daily rhythm; each has one reading far above what is usual at that hour.
    random_flow = random.Random(7)
    rows, spikes = [], set()
    for meter in range(5):
        spike = dt.datetime(2024, 1, 20 + meter, 3 * meter)
        spikes.add((str(meter), spike))
        for hour in range(24 * 60):
            at = dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)
            usual = (meter + 1) * (10 + at.hour) + random_flow.uniform(-2, 2)
            rows.append((str(meter), "A", "L", at, usual + 40 * (at == spike)))
    readings = spark.createDataFrame(rows, "Meter_ID string, Account_ID string, Location_Name string, Flow_Time timestamp_ntz, gallons double")
    habits = models.hourly_habits(readings)
    got = models.score_anomalies(readings, habits).collect()
    assert len(got) == len(rows) and {(r.Meter_ID, r.Flow_Time) for r in got if r.anomaly} == spikes
    for r in habits.collect():
        flows = sorted(row[4] for row in rows if row[0] == r.Meter_ID and row[3].hour == r.hour)
        exact = statistics.median(abs(x - statistics.median(flows)) for x in flows)
        assert abs(r.median - statistics.median(flows)) < 0.2 and abs(r.mad - exact) < 0.2
    unknown = models.score_anomalies(readings, habits.where("Meter_ID <> '0'")).where("score IS NULL")
    assert unknown.count() == 24 * 60
