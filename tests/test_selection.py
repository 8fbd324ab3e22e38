"""Choice of the rank model, against fits made one by one."""

import numpy as np
import pandas as pd

from rankcast.operators.model import FEATURES
from rankcast.operators.selection import CANDIDATES, score_in_service
from rankcast.plans.model_jobs import select_rank_model
from rankcast.plans.reference_sql import reference_queries
from tests.compare import duck


def fit(x, y, ridge=0.0):
    mx, my = x.mean(axis=0), y.mean()
    if ridge:
        w = np.linalg.solve((x - mx).T @ (x - mx) / len(x) + ridge * np.eye(x.shape[1]), (x - mx).T @ (y - my) / len(x))
    else:
        w = np.linalg.lstsq(x - mx, y - my, rcond=1e-9)[0]
    return lambda z: my + (z - mx) @ w


def models(train: pd.DataFrame):
    x, y = train[list(FEATURES)].to_numpy(float), train["rank"].to_numpy(float)
    games = x[:, 3:].sum(axis=1, keepdims=True)
    general = fit(x, y)
    own = {league: fit(x[rows], y[rows]) for league, rows in train.reset_index().groupby("league_id").indices.items() if len(rows) >= 8}

    def per_game(z):
        return fit(np.divide(x, games, out=np.zeros_like(x), where=games != 0), y)(z / np.maximum(z[:, 3:].sum(axis=1, keepdims=True), 1))

    return {"all_features": lambda z, _: general(z), "no_lose": lambda z, _: fit(x[:, :5], y)(z[:, :5]),
            "ridge": lambda z, _: fit(x, y, 0.1)(z), "per_game": lambda z, _: per_game(z),
            "per_league": lambda z, leagues: np.array([own.get(one, general)(row[None])[0] for row, one in zip(z, leagues)])}


def test_errors_and_saved_model(spark, sf001, workdir):
    history = duck(sf001).sql(reference_queries()["load_history_file"]).df().dropna(subset=["rank", *FEATURES])
    squares = {c: [] for c in CANDIDATES}
    for fold in range(5):
        test = history[history.season % 5 == fold]
        for name, predict in models(history[history.season % 5 != fold]).items():
            squares[name].append((predict(test[list(FEATURES)].to_numpy(float), test.league_id) - test["rank"]) ** 2)
    want = {name: float(np.sqrt(np.concatenate(s).mean())) for name, s in squares.items()}
    got = {r.candidate: r for r in select_rank_model(spark, sf001, model_path=f"{workdir}/model").collect()}
    assert sorted(got) == sorted(CANDIDATES)
    for name, row in got.items():
        assert row.rows == len(history)
        assert abs(row.rmse - want[name]) < 1e-6, name
    best = min(sorted(want), key=lambda name: round(want[name], 6))
    assert [name for name, row in got.items() if row.chosen] == [best]

    some = history.head(50)
    scored = score_in_service(spark.createDataFrame(some[["league_id", "season", "name", *FEATURES]]), spark, f"{workdir}/model").toPandas()
    expected = models(history)[best](scored[list(FEATURES)].to_numpy(float), scored.league_id)
    np.testing.assert_allclose(scored.raw_prediction, expected, atol=1e-6)


def history_of(spark, path, lines):
    spark.createDataFrame(lines, "season string, league_id long, name string, rank int, points int, goals_for int, "
                          "goals_against int, win int, draw int, lose int").write.parquet(f"{path}/standing_history.parquet")
    return path


def test_one_season_only_and_no_history(spark, workdir):
    one = history_of(spark, f"{workdir}/one", [("2020", 1, "a", 1, 9, 5, 1, 3, 0, 0), ("2020", 1, "b", 2, 0, 1, 5, 0, 0, 3)])
    none = history_of(spark, f"{workdir}/none", [])
    for path in (one, none):
        rows = select_rank_model(spark, path).collect()
        assert [(r.candidate, r.rows, r.rmse) for r in rows if r.chosen] == [("all_features", 0, None)]
        assert len(rows) == 5
