"""Plain edge cases of jobs and expressions. All rows are made up for these tests."""

from decimal import Decimal

from pyspark.sql import functions as F

from rankcast import schemas
from rankcast.functions import json as J
from rankcast.functions.columns import season_from_text
from rankcast.operators import model as M
from rankcast.operators.views import season_rank_correlation
from rankcast.plans.common import append_run
from rankcast.plans.feed_jobs import ingest_standings_feed
from rankcast.plans.model_jobs import train_rank_model

LINE = ("2019", 135, "Club", 1, 60, 50, 30, 18, 6, 14)


def history(spark, lines):
    return spark.createDataFrame(lines, schemas.TABLES["standing_history"])


def test_text_after_a_document_is_no_json(spark):
    texts = ['{"a": 1}', '{"a": 1} {"a": 2}', '{"a": 1} x', "1, 2", "1], [2", "", None, "[1, 2]", " 7 ", '{"a": 1']
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, t string")
    valid = {r.k for r in rows.where(J.parse(F.col("t")).isNotNull()).select("k").collect()}
    assert valid == {0, 7, 8}


def test_season_text_ending_in_a_line_break_has_no_value(spark):
    rows = spark.createDataFrame([("2019\n",), ("2019",)], "t string")
    assert [r[0] for r in rows.select(season_from_text("t")).collect()] == [None, 2019]


def test_correlation_is_null_when_all_ranks_are_equal(spark):
    raw = history(spark, [LINE, (*LINE[:2], "Other", 1, 50, 40, 30, 15, 5, 18)])
    model = M.RankModel(tuple(M.FEATURES), 0.0, (1.0,) * len(M.FEATURES), 0)
    assert season_rank_correlation(raw, model).first().spearman is None


def test_fit_does_not_depend_on_the_number_of_rows(spark):
    """One line of 39 games among lines of 38: least squares meets it exactly, however many the others are."""
    lines = [(20, 10, 8), (10, 20, 8), (5, 5, 28), (19, 10, 10)]
    for copies in (1, 10_000, 10_000_000):
        sums = {}
        rows = [((3 * w + d, 40 + w, 30 + w * d % 7, w, d, x), r) for (w, d, x), r in zip(lines, (3, 8, 17, 19))]
        weights = [copies, copies, copies, 1]
        names = M.sum_columns(6)
        values = [sum(weights), sum(c * y for c, (_, y) in zip(weights, rows))]
        values += [sum(c * x[i] for c, (x, _) in zip(weights, rows)) for i in range(6)]
        values += [sum(c * x[i] * x[j] for c, (x, _) in zip(weights, rows)) for i in range(6) for j in range(i, 6)]
        values += [sum(c * x[i] * y for c, (x, y) in zip(weights, rows)) for i in range(6)]
        values += [sum(c * y * y for c, (_, y) in zip(weights, rows))]
        sums = dict(zip(names, map(Decimal, values)))
        intercept, found = M.solve_sums(sums, 6)
        assert abs(intercept + sum(w * v for w, v in zip(found, rows[3][0])) - 19) < 1e-6


def test_training_sees_history_added_in_the_same_session(spark, tmp_path):
    lines = [("2019", 135, f"Club {k}", k + 1, 90 - 3 * k, 80 - k * k % 11, 20 + k, 28 - k, (6 * k) % 7, 5 + k) for k in range(20)]
    path = f"{tmp_path}/standing_history.parquet"
    history(spark, lines).write.parquet(path)
    before = train_rank_model(spark, str(tmp_path)).collect()
    history(spark, [("2020", *line[1:3], 21 - line[3], *line[4:]) for line in lines[:12]]).write.mode("append").parquet(path)
    assert before != train_rank_model(spark, str(tmp_path)).collect()


def test_ingest_without_a_usable_record_gives_no_rows(spark, tmp_path):
    fetch = (1, "GET", "2024-09-01T00:00:00.000Z", "http://x.example", "agent", "{}")
    spark.createDataFrame([fetch], schemas.TABLES["feed_fetches"]).write.parquet(f"{tmp_path}/feed_fetches.parquet")
    assert ingest_standings_feed(spark, str(tmp_path), f"{tmp_path}/out").count() == 0


def test_a_run_returns_only_its_own_rows(spark, tmp_path):
    for size in (3, 2):
        assert append_run(spark.range(size), f"{tmp_path}/sink").count() == size
    assert spark.read.parquet(f"{tmp_path}/sink").count() == 5
