"""The rank model: fit, save and load, grouped and ridge solves, error metrics."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankcast.operators import model as M
from rankcast.plans import model_jobs

COLS = "season string, league_id bigint, name string, rank int, points int, goals_for int, " \
       "goals_against int, win int, draw int, lose int"


def invented_history(spark, n=120, seed=7, league=135):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        win = int(rng.integers(0, 30))
        draw = int(rng.integers(0, 38 - win + 1))
        lose = 38 - win - draw + int(rng.integers(0, 2))
        points = 3 * win + draw - int(rng.integers(0, 3))
        rows.append(("2020", league, f"C{i % 20}", int(rng.integers(1, 21)), points,
                     int(rng.integers(10, 90)), int(rng.integers(10, 90)), win, draw, lose))
    return spark.createDataFrame(rows, COLS)


def numpy_fit(pdf, features=M.FEATURES, ridge=0.0):
    x = pdf[list(features)].to_numpy(float)
    y = pdf["rank"].to_numpy(float)
    xm, ym = x.mean(0), y.mean()
    xc, yc = x - xm, y - ym
    n = len(y)
    w = np.linalg.solve(xc.T @ xc / n + ridge * np.eye(len(features)), xc.T @ yc / n)
    return ym - w @ xm, w


def test_fit_matches_least_squares_and_skips_nulls(spark):
    hist = invented_history(spark).union(spark.createDataFrame(
        [("2020", 135, "Gap", 5, None, 1, 1, 1, 1, 1)], COLS))
    fit = M.fit_rank_model(hist)
    b, w = numpy_fit(M.training_rows(hist).toPandas())
    assert fit.model.rows_used == 120 and fit.rows_skipped == 1
    assert np.allclose([fit.model.intercept, *fit.model.weights], [b, *w], rtol=1e-7, atol=1e-9)
    exact = M.fit_from_sums(hist)
    assert np.allclose([exact.intercept, *exact.weights], [b, *w], rtol=1e-9, atol=1e-9)


def test_save_refuses_overwrite_and_loads_same_terms(spark, workdir):
    fit = M.fit_rank_model(invented_history(spark))
    path = f"{workdir}/model"
    M.save_model(fit.pipeline, path)
    with pytest.raises(Exception):
        M.save_model(fit.pipeline, path)
    M.save_model(fit.pipeline, path, overwrite=True)
    assert M.load_model(path).terms() == fit.model.terms()


def test_rmse_of_two_rows(spark):
    df = spark.createDataFrame([(1, 3.0), (2, 0.0)], "rank int, p double")
    row = df.agg(M.rmse(F.col("p"), F.col("rank")).alias("r")).first()
    assert row.r == pytest.approx(2.0)
    assert row.r / 20 == pytest.approx(0.1)


def test_prediction_is_null_for_null_feature(spark):
    model = M.RankModel(M.FEATURES, 1.0, (1.0,) * 6)
    df = spark.createDataFrame([(1, 1, 1, 1, 1, None)], ", ".join(f"{f} int" for f in M.FEATURES))
    assert M.score(df, model).select("raw_prediction", "predicted_rank").first() == (None, None)


def test_grouped_and_ridge_solves(spark):
    hist = invented_history(spark, seed=1).union(invented_history(spark, seed=2, league=200))
    sums = M.moment_sums(M.training_rows(hist), group_cols=("league_id",))
    got = {r.league_id: r for r in M.solve_groups(sums, ("league_id",)).collect()}
    pdf = hist.toPandas()
    for league in (135, 200):
        b, w = numpy_fit(pdf[pdf.league_id == league])
        r = got[league]
        assert np.allclose([r.intercept] + [r[f"w_{f}"] for f in M.FEATURES], [b, *w], rtol=1e-7)
    ridge = M.fit_from_sums(hist, ridge=0.1)
    b, w = numpy_fit(pdf, ridge=0.1)
    assert np.allclose([ridge.intercept, *ridge.weights], [b, *w], rtol=1e-9, atol=1e-9)


def test_singular_group_predictions_are_least_squares(spark):
    # Every club plays 38 games: win + draw + lose is constant, so the
    # weights are not unique, but the fitted values are.
    hist = invented_history(spark, n=60).withColumn("lose", 38 - F.col("win") - F.col("draw"))
    sums = M.moment_sums(M.training_rows(hist), group_cols=("league_id",))
    weights = M.solve_groups(sums, ("league_id",))
    pred = hist.join(weights.drop("n"), "league_id").select(
        M.grouped_prediction().alias("p"), "rank").toPandas()
    pdf = hist.toPandas()
    x = np.column_stack([np.ones(len(pdf))] + [pdf[f].to_numpy(float) for f in M.FEATURES])
    beta = np.linalg.lstsq(x, pdf["rank"].to_numpy(float), rcond=None)[0]
    assert np.allclose(sorted(pred.p), sorted(x @ beta), atol=1e-8)


def test_training_summary_beside_model(spark, sf001, workdir):
    from rankcast.plans.model_jobs import train_rank_model
    terms = train_rank_model(spark, sf001, model_path=f"{workdir}/m")
    summary = spark.read.json(f"{workdir}/m/training_summary").first()
    assert summary.rows_used == terms.first().rows_used
    assert summary.rows_used + summary.rows_skipped == spark.read.parquet(
        f"{sf001}/standing_history.parquet").count()
    assert M.load_model(f"{workdir}/m").terms() == [(r.term, r.weight) for r in terms.collect()]


def test_per_league_error_is_that_of_each_leagues_own_fit(spark, workdir):
    leagues = {league: invented_history(spark, n, seed=league, league=league)
               for league, n in ((1, 60), (2, 90), (3, 5))}
    both = leagues[1].union(leagues[2]).union(leagues[3])
    both.write.parquet(f"{workdir}/standing_history.parquet")
    got = {r.league_id: (r.rows, r.rmse)
           for r in model_jobs.train_rank_model_per_league(spark, workdir).collect()}
    assert got.keys() == {1, 2}
    for league, (rows, error) in got.items():
        pdf = M.training_rows(leagues[league]).toPandas()
        b, w = numpy_fit(pdf)
        left = pdf["rank"].to_numpy(float) - b - pdf[list(M.FEATURES)].to_numpy(float) @ w
        assert rows == len(pdf) and error == pytest.approx(float(np.sqrt((left ** 2).mean())))
