"""Accuracy tests for the models and distinct-count sketches."""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tarnflow.analytics import models, sketches
from tarnflow.plans.forum.reports import predict_post_flair
from tarnflow.plans.meters.reports import cluster_load_states, forecast_load
from tests.comparing import assert_rows_equal
from tests.helpers import create_df


def test_forecast_outperforms_persistence_baseline(spark, data_root):
    rmse_cols = [
        F.sqrt(F.avg((F.col(name) - F.col("actual_kw")) ** 2))
        for name in ("forecast_kw", "baseline_kw")
    ]
    row_count, model_rmse, baseline_rmse = (
        forecast_load(spark, str(data_root / "sf0.1"))
        .agg(F.count("*"), *rmse_cols)
        .first()
    )
    assert row_count >= 5000 and model_rmse <= 0.96 * baseline_rmse


def test_forecast_has_no_data_leakage_within_horizon(spark):
    def collect_forecasts(last_15_min_power: str):
        readings_df = spark.range(500).selectExpr(
            "1 AS file_id",
            "id AS line_no",
            "id * 60 AS second",
            f"if(id >= 485, {last_15_min_power}, sin(id / 20)) AS global_active_power",
            *(f"0d AS {name}" for name in models.LOAD_MEASURES[1:]),
        )
        return (
            models.forecast_load(readings_df)
            .select("reading_at", "forecast_kw")
            .collect()
        )

    expected = collect_forecasts("0")
    assert len(expected) == 100
    assert_rows_equal(collect_forecasts("1000"), expected)


def test_load_clusters_have_low_inertia_and_metrics_match_numpy(spark, data_root):
    clusters = sorted(cluster_load_states(spark, str(data_root / "sf0.1")).collect())
    archive = pq.read_table(
        data_root / "sf0.1" / "meter_archive.parquet",
        columns=list(models.LOAD_MEASURES),
    )
    points = archive.to_pandas().dropna().to_numpy()
    sq_distances = (
        (
            (points[:, None] - [cluster[1:5] for cluster in clusters])
            / points.std(axis=0)
        )
        ** 2
    ).sum(axis=2)
    labels = sq_distances.argmin(axis=1)
    assert [cluster.readings for cluster in clusters] == np.bincount(labels).tolist()
    assert [cluster.squared_distance for cluster in clusters] == pytest.approx(
        np.bincount(labels, sq_distances.min(axis=1))
    )
    assert sq_distances.min(axis=1).sum() <= 0.15 * points.size


def test_cluster_count_is_capped_by_distinct_valid_points(spark):
    df = create_df(
        spark,
        [(1.0, 0.1)] * 3 + [(4.0, 0.1), (None, 0.1), (float("inf"), 0.1)],
        "kw double, flat double",
    )
    assert_rows_equal(
        models.cluster_states(df, ["kw", "flat"]),
        [(1, 1.0, 0.1, 3, 0.0, 4), (2, 4.0, 0.1, 1, 0.0, 4)],
    )


def test_no_empty_clusters_given_enough_distinct_points(spark):
    df = create_df(
        spark, zip([1e6, *(i / 1e6 for i in range(6)), 1.0, 1e3]), "kw double"
    )
    clusters = models.cluster_states(df, ["kw"]).collect()
    assert sorted(cluster.state_no for cluster in clusters) == [1, 2, 3, 4, 5, 6]
    assert sum(cluster.readings for cluster in clusters) == 9


def test_flair_prediction_outperforms_majority_class_baseline(spark, data_root):
    labeled_pdf = (
        predict_post_flair(spark, str(data_root / "sf0.1"))
        .dropna(subset="actual_flair")
        .toPandas()
    )
    accuracy = (labeled_pdf.actual_flair == labeled_pdf.predicted_flair).mean()
    assert accuracy >= labeled_pdf.actual_flair.value_counts(normalize=True).max() + 0.3


@pytest.mark.parametrize("label", ["News", "", None])
def test_flair_prediction_handles_training_data_without_text_or_labels(spark, label):
    posts_df = create_df(
        spark,
        [("a", "old", None, None, label, 0), ("a", "new", "Words", None, "Other", 100)],
        "subreddit string, id string, title string, selftext string, link_flair_text string, created_utc long",
    )
    assert_rows_equal(
        models.predict_flair(posts_df, datetime.fromtimestamp(100, timezone.utc)),
        [("a", "new", "Other", label)],
    )


def test_merged_sketches_estimate_high_cardinality_and_ignore_duplicates(spark):
    def estimate_distinct_counts(input_df):
        counts_df = sketches.distinct_counts(
            sketches.distinct_sketches(input_df, ["half"], "author"), ["half"]
        )
        return {row.half: row.distinct for row in counts_df.collect()}

    df = spark.range(300_000).selectExpr(
        "id < 150000 AS half", "concat('author', id % 200000) AS author"
    )
    assert estimate_distinct_counts(df) == pytest.approx(
        {True: 150_000, False: 150_000, None: 200_000}, rel=0.05
    )
    assert estimate_distinct_counts(
        df.sample(0.5, seed=1).union(df).repartition(5)
    ) == estimate_distinct_counts(df)
