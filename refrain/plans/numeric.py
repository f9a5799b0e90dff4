"""Regression and clustering jobs over the ``track_features`` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeansModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.functions.text import GENRES, normalize_label
from refrain.operators.corpus import split_by_key
from refrain.operators.numeric import (
    centre_array,
    centres_of,
    cluster_profile,
    cluster_shares,
    compare_cluster_counts,
    fit_elastic_net,
    fit_kmeans,
    linear_prediction,
    nearest_centre,
    regression_terms,
)
from refrain.sources.features import flag_feature_rows, usable_for_clustering, usable_for_regression
from refrain.sources.models import save_model
from refrain.sources.tables import fingerprint, publish, read_table, table_path, workspace, write_table

TRACKS = "track_features"
SEED = 42
TRAIN_TEST = (0.7, 0.3)


def _fp(spark: SparkSession, tables_dir: str, **params) -> str:
    return fingerprint(spark, [table_path(tables_dir, TRACKS)], **params)


def flagged_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track features and labels with the usability check, without writing anything."""
    tracks = read_table(spark, tables_dir, TRACKS).select("track_id", "features", "label")
    return flag_feature_rows(tracks)


def read_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks with ``problem``; flagged rows are also written to a quarantine table."""
    flagged = flagged_tracks(spark, tables_dir)
    write_table(flagged.filter(F.col("problem").isNotNull()), workspace(spark, "quarantine", "tracks", _fp(spark, tables_dir)))
    return flagged


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each track on one side, 'train' or 'test', drawn 70/30 from a seeded hash of its id."""
    tracks = read_table(spark, tables_dir, TRACKS).select("track_id")
    return split_by_key(tracks, "track_id", TRAIN_TEST, SEED)


def _elastic_net_model(spark: SparkSession, tables_dir: str) -> LinearRegressionModel:
    root = workspace(spark, "models", "elastic-net", _fp(spark, tables_dir))

    def build(tmp: str) -> None:
        save_model(fit_elastic_net(usable_for_regression(flagged_tracks(spark, tables_dir))), f"{tmp}/model")

    publish(spark, build, root)
    return LinearRegressionModel.load(f"{root}/model")


def fit_elastic_net_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elastic-net terms (intercept, f0..f7) fitted on every usable track."""
    return regression_terms(spark, _elastic_net_model(spark, tables_dir))


def predict_elastic_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions for usable tracks; the row with the smallest track id is the preview."""
    model = _elastic_net_model(spark, tables_dir)
    usable = usable_for_regression(flagged_tracks(spark, tables_dir))
    first_id = usable.agg(F.min("track_id")).collect()[0][0]
    prediction = linear_prediction("features", model.intercept, model.coefficients.toArray())
    return usable.select("track_id", "label", prediction.alias("prediction"),
                         (F.col("track_id") == F.lit(first_id)).alias("is_preview"))


def train_regression_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on a 70% split of usable tracks; report the fit, iterations and error on both sides."""
    fp = _fp(spark, tables_dir, weights=list(TRAIN_TEST), seed=SEED)
    base = workspace(spark, "regression", fp)
    flagged = read_feature_table(spark, tables_dir)
    sides = split_by_key(usable_for_regression(flagged), "track_id", TRAIN_TEST, SEED)
    write_table(sides.select("track_id", "side"), f"{base}/sides")
    model = fit_elastic_net(sides.filter(F.col("side") == "train"))
    save_model(model, f"{base}/model")
    coefficients = [float(x) for x in model.coefficients.toArray()]
    predicted = sides.withColumn("prediction", linear_prediction("features", model.intercept, coefficients))
    write_table(predicted.filter(F.col("side") == "test").select("track_id", "label", "prediction"), f"{base}/test_predictions")
    err = predicted.groupBy("side").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(F.pow(F.col("label") - F.col("prediction"), 2))).alias("rmse")
    ).collect()
    by_side = {r["side"]: r for r in err}
    row = (
        float(model.intercept), coefficients, int(model.summary.totalIterations),
        float(by_side["train"]["rmse"]) if "train" in by_side else None,
        float(by_side["test"]["rmse"]) if "test" in by_side else None,
        int(by_side["train"]["n"]) if "train" in by_side else 0,
        int(by_side["test"]["n"]) if "test" in by_side else 0,
    )
    return spark.createDataFrame([row], "intercept double, coefficients array<double>, iterations int, "
                                        "train_rmse double, test_rmse double, n_train bigint, n_test bigint")


def _kmeans_root(spark: SparkSession, tables_dir: str, k: int) -> str:
    return workspace(spark, "models", "kmeans", _fp(spark, tables_dir, k=k, seed=SEED))


def ensure_kmeans(spark: SparkSession, tables_dir: str, k: int = 8) -> KMeansModel:
    """k-means of usable tracks, saved with its centres once per input."""
    root = _kmeans_root(spark, tables_dir, k)

    def build(tmp: str) -> None:
        model = fit_kmeans(usable_for_clustering(flagged_tracks(spark, tables_dir)), k=k, seed=SEED)
        save_model(model, f"{tmp}/model")
        centres = [(i, c) for i, c in enumerate(centres_of(model))]
        write_table(spark.createDataFrame(centres, "cluster int, centre array<double>").coalesce(1), f"{tmp}/centres")

    publish(spark, build, root)
    return KMeansModel.load(f"{root}/model")


def choose_cluster_count(spark: SparkSession, tables_dir: str, counts: Sequence[int] = range(2, 13)) -> DataFrame:
    """Centres, cost and silhouette of the usable tracks for a range of cluster counts, with the best count marked."""
    return compare_cluster_counts(usable_for_clustering(flagged_tracks(spark, tables_dir)), counts, seed=SEED)


def clustered_tracks(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Usable tracks with their nearest centre, the distance to it, and their label."""
    centres = centres_of(ensure_kmeans(spark, tables_dir, k))
    cluster, distance = nearest_centre("features", centres)
    usable = usable_for_clustering(flagged_tracks(spark, tables_dir))
    return usable.select("track_id", "label", cluster.alias("cluster"), distance.alias("distance"), "features")


def cluster_tracks(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Each usable track's cluster and centre, with the total squared distance of all tracks."""
    centres = centres_of(ensure_kmeans(spark, tables_dir, k))
    assigned = clustered_tracks(spark, tables_dir, k)
    cost = assigned.agg(F.sum(F.pow("distance", 2))).collect()[0][0]
    return assigned.select("track_id", "cluster", centre_array("cluster", centres).alias("centre"),
                           F.lit(cost).cast("double").alias("cost"))


def assign_tracks_to_centres(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Nearest centre of the saved clustering, and the distance to it, for each usable track."""
    return clustered_tracks(spark, tables_dir, k).select("track_id", "cluster", "distance")


def cluster_label_profile(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Size and label statistics of each cluster of the saved clustering."""
    return cluster_profile(clustered_tracks(spark, tables_dir, k))


def cluster_genre_mix(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """How far audio clusters agree with genres: tracks per cluster and genre of the recorded song."""
    tracks = cluster_tracks(spark, tables_dir, k).select("track_id", "cluster").join(
        read_table(spark, tables_dir, TRACKS).select("track_id", "song_id"), "track_id")
    genre = normalize_label("genre")
    songs = read_table(spark, tables_dir, "song_lyrics").groupBy("song_id").agg(
        F.min(F.when(genre.isin(*GENRES), genre)).alias("genre"))
    return cluster_shares(tracks, songs)


# Reference SQL (DuckDB, tables as views by name) for the usability check of feature rows.
READ_FEATURE_TABLE_SQL = (
    "SELECT track_id, features, label, CASE WHEN features IS NULL THEN 'null_features' "
    "WHEN len(features) <> 8 OR list_count(features) <> len(features) THEN 'wrong_length' "
    "WHEN list_bool_or(list_transform(features, lambda x: isnan(x) OR isinf(x))) THEN 'non_finite_feature' "
    "WHEN label IS NULL OR isnan(label) OR isinf(label) THEN 'null_label' END AS problem FROM track_features")
