"""Learned and statistical models over green trips, trained and scored on the cluster.

* :func:`tip_model` / :func:`duration_model` -- gradient-boosted trees
  (Spark ML, absolute-error loss) trained on earlier monthly files and scored
  on later ones, against the median-of-training baseline.
* :func:`demand_forecast` -- next-day hourly pickups per zone from the same
  hour over the preceding weeks (a seasonal average of the demand series).
* :func:`profile_clusters` -- k-means over each zone's 24-hour pickup shape.
* :func:`fare_anomalies` -- a robust z-score of every fare against trips of
  similar distance and duration (median and median absolute deviation), with
  thin cells falling back to their distance band.

Features are built with built-in column expressions; Spark ML assembles and
trains in parallel over partitions, and scoring is a distributed transform.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.functions import file_month, hour_start
from fareway.sinks.tables import new_version
from fareway.sources.tables import green_trips

PICKUP = "lpep_pickup_datetime"
DROPOFF = "lpep_dropoff_datetime"
TRAIN_MONTHS = ("2025-01-01", "2025-10-01")
TEST_MONTHS = ("2025-11-01", "2025-12-01")


def _minutes(start: Column, end: Column) -> Column:
    return F.timestamp_diff("SECOND", start, end) / F.lit(60.0)


def _category(col: str) -> Column:
    """A numeric id with NULL as a category of its own (-1)."""
    return F.coalesce(F.col(col).cast("double"), F.lit(-1.0)).alias(f"{col}_f")


def _split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    month = file_month(F.col("source_file"))
    train = rows.where((month >= F.lit(TRAIN_MONTHS[0]).cast("date")) & (month <= F.lit(TRAIN_MONTHS[1]).cast("date")))
    test = rows.where((month >= F.lit(TEST_MONTHS[0]).cast("date")) & (month <= F.lit(TEST_MONTHS[1]).cast("date")))
    return train, test


def _gbt(features: list[str], label: str, seed: int = 7, depth: int = 6, step: float = 0.2,
         iterations: int = 60, min_leaf: int = 1, weight: str | None = None) -> Pipeline:
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="features", labelCol=label, lossType="absolute",
                       maxIter=iterations, maxDepth=depth, stepSize=step, seed=seed, maxBins=300,
                       minInstancesPerNode=min_leaf)
    return Pipeline(stages=[assembler, gbt.setWeightCol(weight) if weight else gbt])


def _scores(scored: DataFrame, label: str, median: float, prediction: Column) -> DataFrame:
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(F.col(label) - F.lit(median))).alias("mae_baseline"),
        F.avg(F.abs(F.col(label) - prediction)).alias("mae_model"))


def _fit_and_score(train: DataFrame, test: DataFrame, features: list[str], label: str,
                   model_path: str) -> DataFrame:
    model = _gbt(features, label).fit(train)
    model.write().save(new_version(model_path))
    median = train.agg(F.median(label)).first()[0]
    return _scores(model.transform(test), label, median, F.col("prediction"))


def _report(train: DataFrame, scores: DataFrame) -> DataFrame:
    n_train = train.count()
    return scores.select(F.lit(n_train).cast("bigint").alias("train_rows"), "test_rows",
                         "mae_baseline", "mae_model")


def tip_model(trips: DataFrame, model_path: str) -> DataFrame:
    """Predict card tips from fare, distance, duration, time and zones; report test MAE.

    Tips are a share of the fare, so the trees learn the tip-to-fare ratio
    (absolute-error loss, i.e. its conditional median) on trips with a positive
    fare, and the prediction is that ratio times the fare. Trips without a
    positive fare are predicted by the median training tip of such trips.
    """
    rows = trips.where((F.col("payment_type") == 1) & F.col("tip_amount").isNotNull()
                       & F.col("fare_amount").isNotNull() & F.col("trip_distance").isNotNull())
    feats = rows.select(
        "source_file", F.col("tip_amount").alias("label"), "fare_amount", "trip_distance",
        F.coalesce(_minutes(F.col(PICKUP), F.col(DROPOFF)), F.lit(-1.0)).alias("duration"),
        F.coalesce(F.hour(PICKUP), F.lit(-1)).cast("double").alias("hour"),
        F.coalesce(F.dayofweek(PICKUP), F.lit(-1)).cast("double").alias("weekday"),
        _category("PULocationID"), _category("DOLocationID"), _category("VendorID"))
    train, test = _split(feats)
    features = ["fare_amount", "trip_distance", "duration", "hour", "weekday",
                "PULocationID_f", "DOLocationID_f", "VendorID_f"]
    positive = F.col("fare_amount") > 0
    # Weighted by fare, a huge ratio from a tiny fare counts as little as its tip.
    ratio_rows = train.where(positive).withColumn("ratio", F.col("label") / F.col("fare_amount"))
    # The ratio is mostly noise around its median: shallow trees, small steps
    # and large leaves keep the model from chasing it.
    model = _gbt(features, "ratio", depth=3, step=0.05, iterations=40, min_leaf=200, weight="fare_amount").fit(ratio_rows)
    model.write().save(new_version(model_path))
    median = train.agg(F.median("label")).first()[0]
    other = train.where(~positive).agg(F.median("label")).first()[0]
    prediction = F.when(positive, F.col("prediction") * F.col("fare_amount")).otherwise(
        F.lit(other if other is not None else median))
    return _report(train, _scores(model.transform(test), "label", median, prediction))


def duration_model(trips: DataFrame, model_path: str) -> DataFrame:
    """Predict trip minutes from distance, zones, time, vendor and rate code; report test MAE."""
    rows = trips.where(F.col("trip_distance").isNotNull() & F.col(PICKUP).isNotNull()
                       & F.col(DROPOFF).isNotNull() & (F.col(DROPOFF) >= F.col(PICKUP)))
    feats = rows.select(
        "source_file", _minutes(F.col(PICKUP), F.col(DROPOFF)).alias("label"), "trip_distance",
        F.hour(PICKUP).cast("double").alias("hour"),
        F.dayofweek(PICKUP).cast("double").alias("weekday"),
        _category("PULocationID"), _category("DOLocationID"), _category("VendorID"),
        _category("RatecodeID"))
    train, test = _split(feats)
    features = ["trip_distance", "hour", "weekday", "PULocationID_f", "DOLocationID_f",
                "VendorID_f", "RatecodeID_f"]
    return _report(train, _fit_and_score(train, test, features, "label", model_path))


def demand_forecast(trips: DataFrame, weeks: int = 4) -> DataFrame:
    """Next-day hourly pickups per zone: the mean of the same hour over the last ``weeks`` weeks.

    The day forecast is the one after the last pickup day in the series; an
    hour with no pickup on a history day counts as zero. Every zone that ever
    had a pickup gets all 24 hours.
    """
    rows = trips.where(F.col(PICKUP).isNotNull() & F.col("PULocationID").isNotNull())
    hourly = rows.groupBy("PULocationID", hour_start(F.col(PICKUP)).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("trips"))
    last_day = hourly.agg(F.max(F.col("hour_start").cast("date"))).first()[0]
    if last_day is None:
        return trips.sparkSession.createDataFrame(
            [], "PULocationID bigint, hour_start timestamp_ntz, forecast_trips double")
    days = 7 * weeks
    first_day = F.date_sub(F.lit(last_day), days - 1)
    window = hourly.where((F.col("hour_start").cast("date") >= first_day)
                          & (F.col("hour_start").cast("date") <= F.lit(last_day)))
    per_hour = window.groupBy("PULocationID", F.hour("hour_start").alias("h")).agg(
        (F.sum("trips") / F.lit(float(days))).alias("forecast_trips"))
    zones = hourly.select("PULocationID").distinct()
    grid = zones.select("PULocationID", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h"))
    next_day = F.date_add(F.lit(last_day), 1)
    out = grid.join(per_hour, ["PULocationID", "h"], "left")
    return out.select(
        "PULocationID",
        F.make_timestamp_ntz(F.year(next_day), F.month(next_day), F.dayofmonth(next_day), F.col("h"),
                             F.lit(0), F.lit(0)).alias("hour_start"),
        F.coalesce("forecast_trips", F.lit(0.0)).alias("forecast_trips"))


def zone_hourly_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast of next-day hourly pickups per pickup zone id."""
    return demand_forecast(green_trips(spark, folder))


def profile_clusters(trips: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Cluster pickup zones by the share of their pickups in each hour of the day."""
    rows = trips.where(F.col(PICKUP).isNotNull() & F.col("PULocationID").isNotNull())
    counts = (rows.select("PULocationID", F.hour(PICKUP).alias("h"))
                  .groupBy("PULocationID").pivot("h", list(range(24))).agg(F.count(F.lit(1))))
    hours = [str(h) for h in range(24)]
    total = sum((F.coalesce(F.col(f"`{h}`"), F.lit(0)) for h in hours), F.lit(0))
    shares = counts.select("PULocationID", total.alias("trips"),
                           *[(F.coalesce(F.col(f"`{h}`"), F.lit(0)) / total).alias(f"s{h}") for h in hours])
    n_zones = shares.count()
    if n_zones == 0:
        return trips.sparkSession.createDataFrame([], "PULocationID bigint, cluster int, trips bigint, peak_hour int")
    assembler = VectorAssembler(inputCols=[f"s{h}" for h in hours], outputCol="features")
    model = KMeans(k=min(k, n_zones), seed=seed, featuresCol="features", predictionCol="cluster").fit(
        assembler.transform(shares))
    clustered = model.transform(assembler.transform(shares))
    peak = F.array_position(F.array(*[F.col(f"s{h}") for h in hours]),
                            F.array_max(F.array(*[F.col(f"s{h}") for h in hours]))) - 1
    return clustered.select("PULocationID", F.col("cluster").cast("int"),
                            F.col("trips").cast("bigint"), peak.cast("int").alias("peak_hour"))


def zone_hourly_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup zones clustered by the shape of their 24-hour pickup profile."""
    return profile_clusters(green_trips(spark, folder))


def _robust_stats(rows: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Per group of ``keys``: trips, median fare and median absolute deviation (sketches)."""
    med = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"{prefix}_n"),
                                  F.percentile_approx("fare_amount", 0.5, 10_000).alias(f"{prefix}_med"))
    dev = (rows.join(F.broadcast(med), keys)
               .groupBy(*keys).agg(F.percentile_approx(
                   F.abs(F.col("fare_amount") - F.col(f"{prefix}_med")), 0.5, 10_000).alias(f"{prefix}_mad")))
    return med.join(dev, keys)


def fare_anomalies(trips: DataFrame, mile_step: float = 0.5, max_miles: float = 30.0,
                   minute_step: float = 5.0, max_minutes: float = 120.0, min_trips: int = 30) -> DataFrame:
    """Score each trip's fare against trips of similar distance and duration.

    Trips fall into (distance, duration) cells. A cell's median fare and
    median absolute deviation (percentile sketches) give the expected fare
    and its spread; a cell with fewer than ``min_trips`` trips falls back to
    its distance band, and a thin band to the whole table. The score is
    ``|fare - median| / (1.4826 * MAD + 1)``; above 5 the trip is flagged.
    The cell and band tables are bounded by the bucket grid, so they are
    broadcast. Trips missing a distance, time or fare get no score.
    """
    minutes = _minutes(F.col(PICKUP), F.col(DROPOFF))
    dist_b = F.least(F.floor(F.greatest(F.col("trip_distance"), F.lit(0.0)) / mile_step),
                     F.lit(int(max_miles / mile_step)))
    dur_b = F.least(F.floor(F.greatest(minutes, F.lit(0.0)) / minute_step),
                    F.lit(int(max_minutes / minute_step)))
    base = trips.select("source_file", "VendorID", PICKUP, "PULocationID", "DOLocationID",
                        "trip_distance", minutes.alias("duration_minutes"), "fare_amount",
                        dist_b.alias("dist_b"), dur_b.alias("dur_b"))
    valid = base.where(F.col("fare_amount").isNotNull() & F.col("dist_b").isNotNull()
                       & F.col("dur_b").isNotNull())
    cells = _robust_stats(valid, ["dist_b", "dur_b"], "c")
    bands = _robust_stats(valid, ["dist_b"], "b")
    overall = valid.agg(F.percentile_approx("fare_amount", 0.5, 10_000)).first()[0]
    overall_mad = (valid.agg(F.percentile_approx(F.abs(F.col("fare_amount") - F.lit(overall)), 0.5, 10_000))
                        .first()[0] if overall is not None else None)
    scored = (base.join(F.broadcast(cells), ["dist_b", "dur_b"], "left")
                  .join(F.broadcast(bands), ["dist_b"], "left"))
    use_cell = F.col("c_n") >= min_trips
    use_band = F.col("b_n") >= min_trips
    expected = (F.when(use_cell, F.col("c_med")).when(use_band, F.col("b_med"))
                 .otherwise(F.lit(overall).cast("double")))
    spread = (F.when(use_cell, F.col("c_mad")).when(use_band, F.col("b_mad"))
               .otherwise(F.lit(overall_mad).cast("double")))
    has_score = F.col("fare_amount").isNotNull() & F.col("dist_b").isNotNull() & F.col("dur_b").isNotNull()
    score = F.when(has_score, F.abs(F.col("fare_amount") - expected) / (F.lit(1.4826) * spread + F.lit(1.0)))
    return scored.select("source_file", "VendorID", PICKUP, "PULocationID", "DOLocationID",
                         "trip_distance", "duration_minutes", "fare_amount",
                         F.when(has_score, expected).alias("expected_fare"),
                         score.alias("anomaly_score"), (score > 5).alias("flagged"))


def fare_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every green trip with a robust score of how unusual its fare is."""
    return fare_anomalies(green_trips(spark, folder))
