"""Approximate statistics and models over incidents.

Sketches keep memory per task fixed whatever the group size: ``percentile_approx`` (a
Greenwald-Khanna summary) and ``approx_count_distinct`` (HyperLogLog++). The hotspot model
uses Spark MLlib's k-means; the forecast is a per-state trend plus seasonal model fitted with
grouped sums in closed form, so it needs no per-group Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.dates import strict_date
from tallyspark.functions.numbers import casualties
from tallyspark.plans.incidents import latest_reports, state_key


def casualty_quantiles_by_state(incidents: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """(state, reports, p50, p90, p99) of casualties per report. Each quantile is a value of
    the state whose rank is within n / ``accuracy`` of the exact rank."""
    rows = incidents.where(
        F.col("state").isNotNull() & F.col("n_killed").isNotNull() & F.col("n_injured").isNotNull()
    ).select("state", casualties("n_killed", "n_injured").alias("c"))
    q = F.percentile_approx("c", [0.5, 0.9, 0.99], accuracy)
    per = rows.groupBy("state").agg(F.count(F.lit(1)).alias("reports"), q.alias("q"))
    return per.select(
        "state", "reports", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def distinct_cities_per_state_approx(incidents: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(state, est_cities): HyperLogLog++ estimate of distinct cities or counties per state."""
    rows = incidents.where(F.col("state").isNotNull() & F.col("city_or_county").isNotNull())
    return rows.groupBy("state").agg(
        F.approx_count_distinct("city_or_county", rsd).alias("est_cities")
    )


def incident_hotspot_clusters(incidents: DataFrame, k: int = 8, seed: int = 42, max_iter: int = 20) -> DataFrame:
    """(cluster, center_latitude, center_longitude, incidents, casualties): k-means clusters
    of incident locations (latest report of each incident with both coordinates), with each
    cluster's size and casualties (a NULL count adds 0).

    Locations are clustered as points on the unit sphere, where distances are true at every
    latitude and across the 180th meridian; a center is the mean direction of its incidents.
    The points are computed once, when the function is called, and kept in the checkpoint
    folder for the iterations of k-means and for the result.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    latest = latest_reports(incidents, ["latitude", "longitude", "n_killed", "n_injured"])
    lat, lon = F.radians("latitude"), F.radians("longitude")
    points = latest.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        (F.cos(lat) * F.cos(lon)).alias("x"),
        (F.cos(lat) * F.sin(lon)).alias("y"),
        F.sin(lat).alias("z"),
        (F.coalesce(F.col("n_killed").cast("long"), F.lit(0)) + F.coalesce(F.col("n_injured").cast("long"), F.lit(0))).alias("c"),
    )
    features = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(points.checkpoint())
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(features)
    means = model.transform(features).groupBy("cluster").agg(
        *(F.avg(axis).alias(axis) for axis in "xyz"),
        F.count(F.lit(1)).alias("incidents"),
        F.sum("c").alias("casualties"),
    )
    return means.select(
        "cluster",
        F.degrees(F.atan2("z", F.hypot("x", "y"))).alias("center_latitude"),
        F.degrees(F.atan2("y", "x")).alias("center_longitude"),
        "incidents",
        "casualties",
    )


def state_casualty_forecast(incidents: DataFrame, horizon: int = 3) -> DataFrame:
    """(state_key, month, forecast, trend_per_month): casualties forecast for the ``horizon``
    months after the last month with data, per folded state.

    Each incident counts once (latest report, real date, both counts present). A state's
    monthly series runs from its first to the last month of the data, with 0 for months
    without incidents. The model is y = a + b * t + s[month of year]: a least-squares trend
    fitted with grouped sums, plus the mean residual of each calendar month. Forecasts below
    0 are clipped to 0. The monthly series is computed eagerly when the function is called.
    """
    latest = latest_reports(incidents, ["incident_date", "state", "n_killed", "n_injured"])
    rows = latest.select(
        state_key("state").alias("state_key"),
        strict_date("incident_date").alias("day"),
        casualties("n_killed", "n_injured").alias("c"),
    ).where(F.col("state_key").isNotNull() & F.col("day").isNotNull() & F.col("c").isNotNull())
    t_of = (F.year("day") * 12 + F.month("day") - 1).alias("t")
    # The monthly series (states x months) feeds five branches; it is materialised once in the
    # checkpoint folder so that the latest-report aggregation over the input runs only once.
    monthly = rows.groupBy("state_key", t_of).agg(F.sum("c").cast("double").alias("y")).checkpoint()
    last_t = monthly.select(F.max("t")).scalar()
    spans = monthly.groupBy("state_key").agg(F.min("t").alias("t0"))
    grid = spans.select("state_key", F.explode(F.sequence(F.col("t0"), last_t)).alias("t"))
    series = grid.join(monthly, ["state_key", "t"], "left").fillna(0.0, subset=["y"])
    fit = series.groupBy("state_key").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum("t").cast("double").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.sum(F.col("t").cast("double") * F.col("t")).alias("stt"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(0.0)
    fit = fit.withColumn("b", slope).withColumn("a", (F.col("sy") - F.col("b") * F.col("st")) / F.col("n"))
    fit = fit.select("state_key", "a", "b")
    resid = series.join(fit, "state_key").withColumn("moy", F.pmod(F.col("t"), F.lit(12)))
    seasonal = resid.groupBy("state_key", "moy").agg(
        F.avg(F.col("y") - (F.col("a") + F.col("b") * F.col("t"))).alias("s")
    )
    ahead = fit.select("state_key", "a", "b", F.explode(F.sequence(last_t + 1, last_t + horizon)).alias("t"))
    ahead = ahead.withColumn("moy", F.pmod(F.col("t"), F.lit(12)))
    ahead = ahead.join(seasonal, ["state_key", "moy"], "left")
    value = F.col("a") + F.col("b") * F.col("t") + F.coalesce(F.col("s"), F.lit(0.0))
    month = F.format_string("%04d-%02d", (F.col("t") / 12).cast("int"), F.pmod(F.col("t"), F.lit(12)) + 1)
    return ahead.select(
        "state_key",
        month.alias("month"),
        F.greatest(value, F.lit(0.0)).alias("forecast"),
        F.col("b").alias("trend_per_month"),
    )
