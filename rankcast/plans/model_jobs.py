"""Fitting and testing the rank model."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from rankcast.operators import model as M
from rankcast.operators import selection as SE
from rankcast.operators.history import feature_profile, load_history
from rankcast.operators.whatif import prediction_distribution
from rankcast.plans.common import materialize, output_dir, rank_fit, table
from rankcast.sources.sinks import write_table

LOG = logging.getLogger("rankcast")


def train_rank_model(spark: SparkSession, data_dir: str, model_path: str | None = None,
                     overwrite: bool = False) -> DataFrame:
    """Fit the rank model on the history, save it, and report its terms as
    read back from the saved model.

    Saving to an existing path fails unless ``overwrite``.
    """
    fit = rank_fit(spark, data_dir)
    path = model_path or output_dir(spark, "rank-model", None)
    save_with_summary(spark, fit, path, overwrite)
    return M.load_model(path, fit.model.rows_used).terms_frame(spark)


def save_with_summary(spark: SparkSession, fit: M.FitResult, path: str, overwrite: bool) -> None:
    """Save the fitted pipeline and, inside its folder, a one-row summary of
    the training rows used and the lines left out for a null label or
    feature (the pipeline loader ignores the extra folder)."""
    M.save_model(fit.pipeline, path, overwrite=overwrite)
    summary = spark.createDataFrame(
        [(fit.model.rows_used, fit.rows_skipped, list(fit.model.features))],
        "rows_used bigint, rows_skipped bigint, features array<string>")
    summary.coalesce(1).write.mode("overwrite").json(f"{path}/training_summary")
    LOG.info("rank model saved to %s: %d rows used, %d skipped", path, fit.model.rows_used,
             fit.rows_skipped)


def train_rank_model_five_features(spark: SparkSession, data_dir: str,
                                   model_path: str | None = None,
                                   overwrite: bool = False) -> DataFrame:
    """The rank model without ``lose``: unique weights even when every club
    plays the same number of games."""
    fit = rank_fit(spark, data_dir, M.FIVE_FEATURES)
    path = model_path or output_dir(spark, "rank-model-5", None)
    save_with_summary(spark, fit, path, overwrite)
    return M.load_model(path, fit.model.rows_used).terms_frame(spark)


def evaluate_rank_model(spark: SparkSession, data_dir: str, n_clubs: int = 20) -> DataFrame:
    """In-sample RMSE of the unclamped prediction on the training rows, and
    that RMSE divided by ``n_clubs``."""
    model = rank_fit(spark, data_dir).model
    rows = M.training_rows(table(spark, data_dir, "standing_history"))
    return (M.score(rows, model, clamped=None)
            .agg(F.count(F.lit(1)).alias("rows"),
                 M.rmse(F.col("raw_prediction"), F.col("rank")).alias("rmse"))
            .withColumn("normalized_rmse", F.col("rmse") / F.lit(float(n_clubs))))


def fit_rank_model_ridge(spark: SparkSession, data_dir: str, lam: float = 0.1) -> DataFrame:
    """Ridge fit, ``(1/2n)|y - b - Xw|^2 + (lam/2)|w|^2`` on unscaled features
    with a free intercept, solved exactly from one pass of sums."""
    history = table(spark, data_dir, "standing_history")
    model = M.fit_from_sums(history, M.FEATURES, ridge=lam)
    return spark.createDataFrame([(t, w, 1) for t, w in model.terms()],
                                 "term string, weight double, iterations int")


def train_rank_model_per_league(spark: SparkSession, data_dir: str,
                                min_rows: int = 8) -> DataFrame:
    """One least-squares fit per league and its in-sample RMSE."""
    rows = M.training_rows(table(spark, data_dir, "standing_history"))
    sums = M.moment_sums(rows, M.FEATURES, group_cols=("league_id",)).filter(
        F.col("n") >= min_rows)
    weights = M.solve_groups(sums, ("league_id",))
    scored = rows.join(weights.drop("n"), "league_id")
    return (scored.groupBy("league_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 M.rmse(M.grouped_prediction(), F.col("rank")).alias("rmse")))


def _loaded_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.training_rows(load_history(table(spark, data_dir, "standing_history")))


def holdout_rmse_by_season(spark: SparkSession, data_dir: str, first: int = 2011,
                           last: int = 2023) -> DataFrame:
    """For each test season, fit on all earlier seasons and score that season.

    Per-season sums are computed in one pass; the training sums of season S
    are a running total over earlier seasons (a window over one row per
    season), so all fits together cost one pass over the history.
    """
    rows = _loaded_training_rows(spark, data_dir)
    per_season = M.moment_sums(rows, M.FEATURES, group_cols=("season",))
    sum_cols = M.sum_columns(len(M.FEATURES))
    earlier = Window.orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    training = per_season.select(
        "season", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).cast("bigint").alias(c)
                    for c in sum_cols])
    training = training.filter(F.col("season").between(first, last))
    weights = M.solve_groups(training.filter(F.col("n") > 0), ("season",))
    tests = rows.filter(F.col("season").between(first, last))
    scored = tests.join(weights.withColumnRenamed("n", "train_rows"), "season", "left")
    pred = M.grouped_prediction()
    from rankcast.functions.columns import clamp_rank
    return (scored.groupBy("season")
            .agg(F.coalesce(F.first("train_rows"), F.lit(0)).cast("bigint").alias("train_rows"),
                 F.count(F.lit(1)).alias("test_rows"),
                 M.rmse(pred, F.col("rank")).alias("rmse"),
                 M.rmse(clamp_rank(pred), F.col("rank")).alias("clamped_rmse")))


def cross_validated_rmse(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Whole-season folds (season modulo ``folds``): fit on the other folds,
    score the held-out one. Training sums are the total minus the fold's own."""
    rows = _loaded_training_rows(spark, data_dir).withColumn(
        "fold", F.pmod(F.col("season"), F.lit(folds)).cast("int"))
    per_fold = M.moment_sums(rows, M.FEATURES, group_cols=("fold",))
    sum_cols = M.sum_columns(len(M.FEATURES))
    everything = Window.partitionBy()
    training = per_fold.select(
        "fold", *[(F.sum(c).over(everything) - F.col(c)).cast("bigint").alias(c)
                  for c in sum_cols])
    weights = M.solve_groups(training.filter(F.col("n") > 0), ("fold",))
    scored = rows.join(weights.withColumnRenamed("n", "train_rows"), "fold", "left")
    return (scored.groupBy("fold")
            .agg(F.coalesce(F.first("train_rows"), F.lit(0)).cast("bigint").alias("train_rows"),
                 F.count(F.lit(1)).alias("test_rows"),
                 M.rmse(M.grouped_prediction(), F.col("rank")).alias("rmse")))


def random_prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distribution of the clamped, rounded prediction of a random season."""
    return prediction_distribution(spark, rank_fit(spark, data_dir).model)


def training_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, nulls, range, mean and spread of the label and each feature."""
    return feature_profile(table(spark, data_dir, "standing_history"))


def select_rank_model(spark: SparkSession, data_dir: str, folds: int = 5, model_path: str | None = None) -> DataFrame:
    """Compare the candidate models on seasons that they were not fitted on,
    fit the best on all rows, and save it.

    :func:`rankcast.operators.selection.score_in_service` scores with what is
    saved at ``model_path``, which must not exist yet. Without complete history
    rows nothing is saved.
    """
    rows = _loaded_training_rows(spark, data_dir).withColumn(
        "fold", F.pmod(F.col("season"), F.lit(folds)).cast("int"))
    sums = materialize(spark, SE.history_sums(rows))
    general = materialize(spark, SE.fold_models(SE.training_sums(sums)))
    by_league = materialize(spark, SE.league_models(SE.training_sums(sums, "league_id")))
    compared = materialize(spark, SE.candidate_errors(rows, general, by_league))
    terms = SE.final_terms(compared.filter("chosen").first().candidate, general, by_league)
    if not general.isEmpty():
        write_table(terms.coalesce(1), model_path or f"{output_dir(spark, 'selected-model', None)}/terms")
    return compared
