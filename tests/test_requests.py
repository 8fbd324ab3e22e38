"""Request rules, season expansion and repeatable random statistics."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from rankcast.functions.draws import draw_line
from rankcast.operators import requests as R
from rankcast.operators import whatif as W
from rankcast.operators.model import FEATURES, RankModel

REQ = ("request_id bigint, chat_id bigint, received_at timestamp, command string, league_id bigint, "
       "season int, club_name string, win int, draw int, lose int, goals_for int, goals_against int")
T0 = dt.datetime(2024, 9, 1, 12, 0)


def req(i, command, season=None, club=None, stats=(None,) * 5, league=None):
    return (i, 1, T0, command, league, season, club, *stats)


def test_season_range_and_expansion(spark):
    df = spark.createDataFrame([req(1, "analyze", 2010), req(2, "analyze", 2011),
                                req(3, "analyze", 2023), req(4, "analyze", 2024),
                                req(5, "analyze", None), req(5, "analyze", None)], REQ)
    counts = {r.request_id: r["count"] for r in R.analyze_targets(df).groupBy("request_id").count().collect()}
    assert counts == {2: 1, 3: 1, 5: 13}
    rejects = {r.request_id: r.reason for r in R.request_rejects(df).collect()}
    assert rejects == {1: "season_out_of_range", 4: "season_out_of_range"}
    urls = {r.url for r in R.request_urls(df, base="https://x.test/s?").collect()}
    assert "https://x.test/s?league=135&season=2011" in urls and len(urls) == 13


def test_predict_classification(spark):
    full = (10, 8, 20, 30, 40)
    df = spark.createDataFrame([
        req(1, "predict", 2025, "Alder"), req(2, "predict", 2025, "Alder", full),
        req(3, "predict", 2025, "Alder", (10, 8, 20, 30, None)), req(4, "predict", None, "Alder"),
        req(5, "predict", 2025, "  "), req(6, "Analyze"), req(7, "predcit")], REQ)
    reasons = {r.request_id: r.reason for r in R.request_rejects(df).collect()}
    assert reasons == {3: "partial_stats", 4: "missing_season", 5: "missing_club",
                       6: "unknown_command", 7: "unknown_command"}
    model = RankModel(FEATURES, 10.0, (0.0,) * 6)
    out = {r.request_id: r for r in W.predict_what_if(df, model).collect()}
    assert set(out) == {1, 2}
    assert out[1].random_stats and not out[2].random_stats
    assert out[2].points == 38 and out[2].off_total is False


def test_off_total_flag(spark):
    df = spark.createDataFrame([req(1, "predict", 2025, "A", (10, 8, 19, 1, 1)),
                                req(2, "predict", 2025, "B", (10, 8, 21, 1, 1))], REQ)
    model = RankModel(FEATURES, 10.0, (0.0,) * 6)
    assert all(r.off_total for r in W.predict_what_if(df, model).collect())


def test_draws_are_repeatable_and_uniform(spark):
    ids = spark.range(200_000).withColumnRenamed("id", "request_id")
    line = draw_line(3, [F.col("request_id")])
    draws = ids.select("request_id", *[c.alias(k) for k, c in line.items()])
    one = draws.repartition(1).orderBy("request_id").limit(1000).collect()
    many = draws.repartition(8).orderBy("request_id").limit(1000).collect()
    assert one == many
    pdf = draws.toPandas()
    assert ((pdf.win + pdf.draw + pdf.lose) == 38).all() and (pdf[["win", "draw", "lose"]] >= 0).all().all()
    assert pdf.goals_for.between(0, 99).all() and pdf.goals_against.between(0, 99).all()
    triples = pdf.groupby(["win", "draw"]).size()
    assert len(triples) == 780
    expected = len(pdf) / 780
    assert abs(triples.mean() - expected) < 1e-9 and triples.std() < 3 * np.sqrt(expected)
    # Uniform over triples means P(win = w) is proportional to 39 - w.
    share0 = (pdf.win == 0).mean()
    assert abs(share0 - 39 / 780) < 0.003


def test_simulate_uses_current_roster(spark):
    clubs = spark.createDataFrame(
        [(i, 135, f"Club {i}", f"C{i}", "x", 1900, i < 20, None) for i in range(26)],
        "club_id bigint, league_id bigint, club_name string, short_name string, city string, "
        "founded int, in_current_season boolean, logo_url string")
    df = spark.createDataFrame([req(1, "simulate"), req(1, "simulate"), req(2, "simulate", league=999)], REQ)
    out = W.simulate_season(df, clubs, RankModel(FEATURES, 10.0, (0.0,) * 6)).collect()
    assert len(out) == 20 and {r.season for r in out} == {2025}
    assert {r.club_id for r in out} == set(range(20))


def test_position_odds_match_brute_force(spark):
    clubs = spark.createDataFrame(
        [(i, 135, f"Club {i}", f"C{i}", "x", 1900, True, None) for i in range(6)],
        "club_id bigint, league_id bigint, club_name string, short_name string, city string, "
        "founded int, in_current_season boolean, logo_url string")
    df = spark.createDataFrame([req(1, "simulate"), req(2, "simulate", 2030)], REQ)
    model = RankModel(FEATURES, 25.0, (-0.3, 0.01, -0.01, 0.0, 0.0, 0.0))
    odds = {(r.request_id, r.club_id): r for r in W.simulated_position_odds(
        df, clubs, model, scenarios=30, seed=4, top=2, bottom=2).collect()}
    # Brute force from the same draws.
    pdf = W.simulate_season(df, clubs, model, seed=4, scenarios=30, raw=True).toPandas()
    pdf["position"] = (pdf.sort_values(["raw_prediction", "club_id"])
                       .groupby(["request_id", "scenario"]).cumcount() + 1)
    assert len(odds) == 12
    for (rid, cid), g in pdf.groupby(["request_id", "club_id"]):
        r = odds[(rid, cid)]
        assert r.scenarios == 30 and r.name == f"Club {cid}"
        assert r.season == (2025 if rid == 1 else 2030)
        assert np.isclose(r.mean_position, g.position.mean())
        assert np.isclose(r.title_share, (g.position == 1).mean())
        assert np.isclose(r.top_share, (g.position <= 2).mean())
        assert np.isclose(r.bottom_share, (g.position > 4).mean())
    one = W.simulate_season(df, clubs, model, seed=4).collect()
    assert len(one) == 12 and "scenario" not in one[0].asDict()


def test_position_odds_shuffle_no_drawn_lines(spark):
    clubs = spark.createDataFrame([(k, 135, f"Club {k}", True) for k in range(4)],
                                  "club_id bigint, league_id bigint, club_name string, in_current_season boolean")
    df = spark.createDataFrame([req(1, "simulate")], REQ)
    odds = W.simulated_position_odds(df, clubs, RankModel(FEATURES, 10.0, (0.0,) * 6), scenarios=5)
    plan = odds._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "scenario#" not in plan
    # All predictions are equal, so the clubs finish in order of their ids.
    assert {r.club_id: (r.scenarios, r.mean_position, r.title_share) for r in odds.collect()} == {
        k: (5, k + 1.0, float(k == 0)) for k in range(4)}
