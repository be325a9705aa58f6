"""Models trained with Spark ML. Only coefficients and centroids are collected to the driver."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tarnflow.analytics.meters import QUARTER_HOUR_SECONDS, deduplicate_readings
from tarnflow.functions.dates import SECONDS_PER_DAY
from tarnflow.functions.numbers import finite_or_null
from tarnflow.operators.intervals import with_trailing_windows
from tarnflow.operators.skew import salted_lookup_join
from tarnflow.sources.meters import SUB_METERS
from tarnflow.storage import materialize, snapshot

LOAD_MEASURES = ("global_active_power", *SUB_METERS)

_RECENT_SECONDS = 3600
_DAILY_HARMONICS = 3


def forecast_load(
    readings: DataFrame, horizon: int = QUARTER_HOUR_SECONDS
) -> DataFrame:
    """Forecast active power ``horizon`` seconds ahead for the last 20% of each file's time range.

    A single ridge regression is trained on the first 80% of all files. Features are the time of day, each
    measure at the forecast origin, and its mean over the preceding hour. ``baseline_kw`` is a persistence
    (no-change) forecast, which is also the fallback when there is no training data.
    """

    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        frames = [
            window.rangeBetween(-horizon - lookback, -horizon)
            for lookback in (0, _RECENT_SECONDS)
        ]
        return {
            "past": F.array(
                *(F.avg(name).over(frame) for frame in frames for name in LOAD_MEASURES)
            )
        }

    series_df = materialize(deduplicate_readings(readings, *LOAD_MEASURES))
    time_ranges_df = series_df.groupBy("file_id").agg(
        F.min("second").alias("first"), F.max("second").alias("last")
    )
    split_df = salted_lookup_join(series_df, time_ranges_df, "file_id").selectExpr(
        *series_df.columns, "5 * (second - first) > 4 * (last - first) AS is_held_out"
    )
    examples = snapshot(
        with_trailing_windows(
            split_df,
            ["file_id"],
            "second",
            horizon + _RECENT_SECONDS,
            build_lag_features,
        )
        .filter("past[0] IS NOT NULL")
        .selectExpr(
            "file_id",
            "second",
            "past",
            "global_active_power AS actual_kw",
            "is_held_out",
        ),
        training=F.count_if(~F.col("is_held_out")),
    )
    angle = F.pmod("second", F.lit(SECONDS_PER_DAY)) * (2 * math.pi / SECONDS_PER_DAY)
    fourier_terms = [
        trig_fn(angle * (i + 1))
        for i in range(_DAILY_HARMONICS)
        for trig_fn in (F.sin, F.cos)
    ]
    features_df = examples.rows.withColumn(
        "features", array_to_vector(F.concat("past", F.array(*fourier_terms)))
    )
    holdout_df = features_df.filter("is_held_out")
    baseline = F.col("past")[0]
    forecast = baseline
    if examples.metrics["training"]:
        regression = LinearRegression(
            labelCol="actual_kw", regParam=1e-3, solver="normal"
        )
        holdout_df = regression.fit(features_df.filter("NOT is_held_out")).transform(
            holdout_df
        )
        forecast = F.coalesce(finite_or_null(F.col("prediction")), baseline)
    return holdout_df.select(
        "file_id",
        F.timestamp_seconds("second").alias("reading_at"),
        "actual_kw",
        baseline.alias("baseline_kw"),
        forecast.alias("forecast_kw"),
    )


def cluster_states(
    df: DataFrame,
    feature_cols: Sequence[str] = LOAD_MEASURES,
    k: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Run k-means on rows whose features are all finite and return centroids numbered by the first feature.

    Each feature is divided by its standard deviation, and ``squared_distance`` is in those scaled units.
    Duplicate rows are collapsed into one weighted point before fitting.
    """
    valid_df = df.select(
        *(finite_or_null(F.col(name)).alias(name) for name in feature_cols)
    ).dropna()
    row_count, *stddevs = valid_df.agg(
        F.count("*"), *map(F.stddev_pop, feature_cols)
    ).first()
    scales = [stddev or 1.0 for stddev in stddevs]
    point = F.array(
        *(F.col(name) / scale for name, scale in zip(feature_cols, scales))
    ).alias("point")
    points_df = materialize(
        valid_df.groupBy(*feature_cols)
        .agg(F.count("*").alias("weight"))
        .select(point, "weight")
    )
    centroids = (
        _fit_centroids(points_df, k, seed) if row_count else [[0.0] * len(feature_cols)]
    )
    centroid = F.lit(centroids)[F.col("centre")]
    return _summarize_clusters(points_df, centroids).select(
        (F.col("centre") + 1).alias("state_no"),
        *(
            (centroid[axis] * scales[axis]).alias(name)
            for axis, name in enumerate(feature_cols)
        ),
        "readings",
        "squared_distance",
        F.lit(row_count).cast("long").alias("total_readings"),
    )


def _fit_centroids(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Return sorted centroids of non-empty clusters, adding the farthest points if k-means yields fewer than ``k``."""
    features_df = points.withColumn("features", array_to_vector("point"))
    model = KMeans(k=k, weightCol="weight", seed=seed, tol=0.01).fit(features_df)
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    while True:
        clusters = _summarize_clusters(points, centroids).collect()
        centroids = sorted(centroids[cluster.centre] for cluster in clusters)
        max_squared_distance, farthest_point = max(
            cluster.farthest for cluster in clusters
        )
        if len(centroids) == k or max_squared_distance == 0:
            return centroids
        centroids = sorted([*centroids, farthest_point])


def _summarize_clusters(points: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Assign points to the nearest centroid (lowest index on ties) and return one row per non-empty cluster."""

    def build_distance_struct(index: int, centroid: list[float]) -> Column:
        squared_distance = sum(
            (F.col("point")[axis] - coordinate) ** 2
            for axis, coordinate in enumerate(centroid)
        )
        return F.struct(squared_distance.alias("squared"), F.lit(index).alias("centre"))

    nearest = F.array_min(
        F.array(*itertools.starmap(build_distance_struct, enumerate(centroids)))
    )
    assignments_df = points.withColumn("nearest", nearest).select("*", "nearest.*")
    return assignments_df.groupBy("centre").agg(
        F.sum("weight").alias("readings"),
        F.sum(F.col("weight") * F.col("squared")).alias("squared_distance"),
        F.max(F.struct("squared", "point")).alias("farthest"),
    )


def predict_flair(
    posts: DataFrame, cutoff: datetime, max_examples: int = 100_000
) -> DataFrame:
    """Predict a flair for each post created at or after ``cutoff``, training on earlier labelled posts.

    The model is naive Bayes over the distinct words in a post's title and text. To bound model size, it trains
    on a hash-based sample of at most ``max_examples`` posts, keeping every label and word in that sample.
    """
    text = F.lower(F.concat_ws(" ", "title", "selftext"))
    # Add an empty-string token to every post so the vocabulary is never empty.
    tokens = F.array_union(
        F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0), F.array(F.lit(""))
    )
    derived_cols = {
        "actual_flair": F.col("link_flair_text"),
        "is_new": F.col("created_utc") >= int(cutoff.timestamp()),
        "words": tokens,
    }
    tokens_df = materialize(
        posts.withColumns(derived_cols).select("subreddit", "id", *derived_cols)
    )
    labelled_df = tokens_df.filter("NOT is_new AND actual_flair IS NOT NULL")
    new_posts_df = tokens_df.filter("is_new")
    sample_df = labelled_df.orderBy(F.xxhash64("subreddit", "id")).limit(max_examples)
    label_counts_df = (
        sample_df.groupBy("actual_flair")
        .count()
        .orderBy(F.desc("count"), "actual_flair")
    )
    labels = [row.actual_flair for row in label_counts_df.collect()]
    prediction = F.lit(None).cast("string")
    if labels:
        train_df = sample_df.withColumn(
            "label", F.array_position(F.lit(labels), F.col("actual_flair")) - 1
        )
        vocab_size = sample_df.select(F.explode("words")).distinct().count()
        vectorizer = CountVectorizer(
            inputCol="words", outputCol="features", vocabSize=vocab_size
        )
        model = Pipeline(stages=[vectorizer, NaiveBayes(smoothing=0.5)]).fit(
            train_df.filter("label >= 0")
        )
        new_posts_df = model.transform(new_posts_df)
        prediction = F.lit(labels)[F.col("prediction").cast("int")]
    return new_posts_df.select(
        "subreddit", "id", "actual_flair", prediction.alias("predicted_flair")
    )
