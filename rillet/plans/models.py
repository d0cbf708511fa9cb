"""Models over the loaded readings: account demand forecasts, a leak classifier,
per-reading anomaly scores and load-profile clusters.

Features are built with DataFrame aggregations (one row per account-day,
meter-day, meter-hour or meter), so the data the learners see shrinks by
orders of magnitude before any model is fitted, and the learners are Spark ML
estimators that train across the cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.plans.common import loaded_gallons
from rillet.plans.joins import bounded
from rillet.session import checkpoint_root

# ---------------------------------------------------------------------------
# Demand forecast
# ---------------------------------------------------------------------------

LEVEL_DAYS = 28
SEASON_WEEKS = 8
SHRINK_GRID = [0.0, 0.25, 0.5, 0.75, 1.0]


def account_daily_gallons(readings: DataFrame) -> DataFrame:
    return readings.groupBy("Account_ID", F.to_date("Flow_Time").alias("day")).agg(F.sum("gallons").alias("gallons"))


def _weekly_profile(daily: DataFrame, start: dt.date) -> DataFrame:
    """Per account, features known before ``start``: recent level and day-of-week factors.

    level = mean daily gallons of the last 28 days (days without rows count
    as zero); factor[dow] = mean of that weekday over the last 8 weeks divided
    by the mean of all days of those 8 weeks.
    """
    s = F.lit(start)
    age = F.datediff(s, F.col("day"))
    recent = daily.where((age >= 1) & (age <= SEASON_WEEKS * 7))
    g = recent.groupBy("Account_ID").agg(
        (F.sum(F.when(age <= LEVEL_DAYS, F.col("gallons")).otherwise(0.0)) / LEVEL_DAYS).alias("level"),
        (F.sum("gallons") / (SEASON_WEEKS * 7)).alias("season_mean"),
        *[
            (F.sum(F.when(F.dayofweek("day") == d, F.col("gallons")).otherwise(0.0)) / SEASON_WEEKS).alias(f"dow{d}")
            for d in range(1, 8)
        ],
    )
    return g


def _predict(profile: DataFrame, start: dt.date, weights: dict[str, float]) -> DataFrame:
    """Predictions for the 7 days from ``start``: level x (1 + k (factor - 1)), never negative.

    ``weights`` gives the weight k of each column of predictions.
    """
    days = profile.select(
        "*", F.explode(F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=6)))).alias("day")
    )
    dow_mean = F.element_at(F.array(*[F.col(f"dow{d}") for d in range(1, 8)]), F.dayofweek("day"))
    factor = F.when(F.col("season_mean") > 0, dow_mean / F.col("season_mean")).otherwise(F.lit(1.0))
    return days.select("Account_ID", "day", *[
        F.greatest(F.col("level") * (F.lit(1.0) + F.lit(k) * (factor - 1.0)), F.lit(0.0)).alias(name) for name, k in weights.items()
    ])


def _eligible(daily: DataFrame, start: dt.date) -> DataFrame:
    """Accounts with rows both before ``start`` and in the week from ``start``."""
    end = start + dt.timedelta(days=7)
    g = daily.groupBy("Account_ID").agg(
        F.max((F.col("day") < F.lit(start)).cast("int")).alias("_before"),
        F.max(((F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(end))).cast("int")).alias("_in"),
    )
    return g.where((F.col("_before") == 1) & (F.col("_in") == 1)).select("Account_ID")


def _with_all(profile: DataFrame, accounts: DataFrame) -> DataFrame:
    """A profile for each of ``accounts``; one without recent rows has a level of 0."""
    return accounts.join(profile, "Account_ID", "left").na.fill(0.0)


def _choose_shrink(daily: DataFrame, train_end: dt.date, backtest_weeks: int = 3) -> float:
    """Pick the weekday-factor weight with the least absolute error on the last training weeks.

    Weight 0 is the flat recent-mean forecast, so the chosen weight is never
    worse than it on the held-out weeks.
    """
    errors = None
    for w in range(1, backtest_weeks + 1):
        start = train_end - dt.timedelta(days=7 * w)
        hist = daily.where(F.col("day") < F.lit(start))
        prof = _with_all(_weekly_profile(hist, start), _eligible(daily.where(F.col("day") < F.lit(train_end)), start))
        preds = _predict(prof, start, {f"p{i}": k for i, k in enumerate(SHRINK_GRID)})
        actual = daily.where((F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(start + dt.timedelta(days=7))))
        e = preds.join(actual, ["Account_ID", "day"]).agg(
            *[F.sum(F.abs(F.col(f"p{i}") - F.col("gallons"))).alias(f"e{i}") for i in range(len(SHRINK_GRID))]
        )
        errors = e if errors is None else errors.unionByName(e)
    totals = errors.agg(*[F.sum(f"e{i}").alias(f"e{i}") for i in range(len(SHRINK_GRID))]).first()
    scored = [(totals[f"e{i}"] if totals[f"e{i}"] is not None else float("inf"), k) for i, k in enumerate(SHRINK_GRID)]
    return min(scored)[1]


def consumption_forecast(spark: SparkSession, base: str, train_end: dt.date = dt.date(2024, 3, 25)) -> DataFrame:
    """Daily gallons per account for the week from ``train_end``, from the weeks before it.

    Forecast = recent 28-day level, scaled by weekday factors whose weight is
    chosen on held-out training weeks.  Only accounts with data both before
    and during the week are forecast.
    """
    checkpoint_root(spark)
    daily = account_daily_gallons(loaded_gallons(spark, base)).checkpoint()
    k = _choose_shrink(daily, train_end)
    prof = _weekly_profile(daily.where(F.col("day") < F.lit(train_end)), train_end)
    prof = _with_all(prof, _eligible(daily, train_end))
    return _predict(prof, train_end, {"predicted": k})


# ---------------------------------------------------------------------------
# Leak classifier
# ---------------------------------------------------------------------------

LEAK_FEATURES = [
    "min_g", "p10_g", "night_min", "night_mean", "zero_share", "mean_g", "n", "min_vs_meter", "night_vs_meter",
]


def meter_day_features(readings: DataFrame) -> DataFrame:
    """Flow-only features per meter-day, plus the leak label the meter reported.

    Leaks show as flow that never stops: a raised daily minimum, raised night
    flow and few zero readings, compared with the meter's own typical day so far.
    Only earlier days count for that; a meter's first day has nothing to compare with.
    """
    mins = F.hour("Flow_Time") * 60 + F.minute("Flow_Time")
    night = (mins >= 60) & (mins < 300)
    d = readings.groupBy("Meter_ID", F.to_date("Flow_Time").alias("day")).agg(
        F.min("gallons").alias("min_g"),
        F.percentile_approx("gallons", 0.1, 1000).alias("p10_g"),
        F.min(F.when(night, F.col("gallons"))).alias("night_min"),
        F.avg(F.when(night, F.col("gallons"))).alias("night_mean"),
        F.avg((F.col("gallons") <= 0).cast("double")).alias("zero_share"),
        F.avg("gallons").alias("mean_g"),
        F.count(F.lit(1)).cast("double").alias("n"),
        F.max(F.col("Current_Leak_Start_Date").isNotNull().cast("double")).alias("label"),
    )
    before = Window.partitionBy("Meter_ID").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    f = d.select(
        "*",
        (F.col("min_g") - F.percentile_approx("min_g", 0.5, 1000).over(before)).alias("min_vs_meter"),
        (F.col("night_min") - F.percentile_approx("night_min", 0.5, 1000).over(before)).alias("night_vs_meter"),
    )
    return f.fillna(0.0, subset=LEAK_FEATURES)


def leak_classifier(
    spark: SparkSession, base: str, train_start: dt.date = dt.date(2024, 1, 1),
    score_start: dt.date = dt.date(2024, 3, 1), score_end: dt.date = dt.date(2024, 4, 1),
) -> DataFrame:
    """Score each meter-day of the scoring month for a leak, trained on the months before it."""
    checkpoint_root(spark)
    feats = meter_day_features(loaded_gallons(spark, base)).checkpoint()
    train = feats.where((F.col("day") >= F.lit(train_start)) & (F.col("day") < F.lit(score_start)))
    score = feats.where((F.col("day") >= F.lit(score_start)) & (F.col("day") < F.lit(score_end)))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=LEAK_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])
    model = pipe.fit(train)
    out = model.transform(score).withColumn("score", vector_to_array("probability")[1])
    return out.select("Meter_ID", "day", "score", (F.col("score") >= 0.5).alias("flag"))


# ---------------------------------------------------------------------------
# Anomaly scores and load-profile clusters
# ---------------------------------------------------------------------------


def hourly_habits(readings: DataFrame) -> DataFrame:
    """Usual flow of each meter at each hour of day: its median and the median distance from it.

    Both come from the percentiles of one approximate summary, so readings are aggregated once.
    """
    percentiles = F.percentile_approx("gallons", [i / 100 for i in range(101)], 1000)
    per_hour = readings.groupBy("Meter_ID", F.hour("Flow_Time").alias("hour")).agg(percentiles.alias("p"))
    median = F.col("p")[50]
    return per_hour.select(
        "Meter_ID", "hour", median.alias("median"), F.sort_array(F.transform("p", lambda x: F.abs(x - median)))[50].alias("mad")
    )


def score_anomalies(readings: DataFrame, habits: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Distance of every reading from its meter's usual flow at that hour, in scaled median distances.

    ``habits`` may come from other readings than those scored; a meter or hour it lacks has no score.
    """
    usual = bounded(habits.withColumnsRenamed({"Meter_ID": "_meter", "hour": "_hour"}))
    same = F.col("Meter_ID").eqNullSafe(F.col("_meter")) & (F.hour("Flow_Time") == F.col("_hour"))
    score = F.abs(F.col("gallons") - F.col("median")) / F.greatest(F.lit(1.4826) * F.col("mad"), F.lit(0.01))
    return readings.join(usual, same, "left").select(
        "Meter_ID", "Account_ID", "Location_Name", "Flow_Time", "gallons", "median", "mad",
        score.alias("score"), (score >= threshold).alias("anomaly"),
    )


def flow_anomaly_model(spark: SparkSession, base: str, threshold: float = 6.0) -> DataFrame:
    """Robust z-score of every loaded reading against its meter's usual flow at that hour of day."""
    checkpoint_root(spark)
    readings = loaded_gallons(spark, base)
    return score_anomalies(readings, hourly_habits(readings).checkpoint(), threshold)


def load_profile_clusters(spark: SparkSession, base: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster meters by the shape of their average daily profile (24 hourly shares) with k-means."""
    r = loaded_gallons(spark, base).withColumn("hour", F.hour("Flow_Time"))
    hourly = r.groupBy("Meter_ID", "hour").agg(F.avg("gallons").alias("g"))
    wide = hourly.groupBy("Meter_ID").pivot("hour", list(range(24))).agg(F.first("g")).fillna(0.0)
    hours = [str(h) for h in range(24)]
    total = sum((F.greatest(F.col(h), F.lit(0.0)) for h in hours[1:]), F.greatest(F.col(hours[0]), F.lit(0.0)))
    shares = wide.select(
        "Meter_ID",
        *[F.when(total > 0, F.greatest(F.col(h), F.lit(0.0)) / total).otherwise(1.0 / 24).alias(f"h{h}") for h in hours],
    ).checkpoint()  # k-means and the result read it again and again
    assembled = VectorAssembler(inputCols=[f"h{h}" for h in hours], outputCol="features").transform(shares)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(assembled)
    out = model.transform(assembled)
    peak = F.array_position(F.array(*[F.col(f"h{h}") for h in hours]), F.array_max(F.array(*[F.col(f"h{h}") for h in hours]))) - 1
    return out.select("Meter_ID", F.col("cluster").cast("int").alias("cluster"), peak.cast("int").alias("peak_hour"),
                      F.array(*[F.col(f"h{h}") for h in hours]).alias("profile"))
