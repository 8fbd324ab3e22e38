"""Jobs over the history of final tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast.operators import feed as FD
from rankcast.operators import history as H
from rankcast.operators import standings as S
from rankcast.operators import views as V
from rankcast.plans.common import append_run, materialize, output_dir, rank_model, table
from rankcast.sources.sinks import write_table

LOADED_COLUMNS = ["season", "league_id", "name", "rank", "points", "goals_for",
                  "goals_against", "win", "draw", "lose"]


def load_history_file(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalize the history and write it as a clean table partitioned by
    league and season, with unreadable-season lines quarantined beside it.
    Returns the clean table as written."""
    raw = table(spark, data_dir, "standing_history")
    out = output_dir(spark, "history", out_dir)
    clean = H.load_history(raw)
    write_table(clean, f"{out}/clean", partition_by=("league_id", "season"))
    write_table(H.history_rejects(raw), f"{out}/rejects")
    written = spark.read.schema(clean.schema).parquet(f"{out}/clean")
    return written.select(*LOADED_COLUMNS)


def dedup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.dedup_lines(table(spark, data_dir, "standing_history"))


def points_deductions(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.points_deductions(table(spark, data_dir, "standing_history"))


def season_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.season_table_audit(table(spark, data_dir, "standing_history"),
                                table(spark, data_dir, "leagues"))


def club_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.club_name_variants(table(spark, data_dir, "standing_history"))


def season_stat_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.season_stat_summary(table(spark, data_dir, "standing_history"))


def club_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.club_history(table(spark, data_dir, "standing_history"))


def club_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.club_rank_moves(table(spark, data_dir, "standing_history"))


def promoted_relegated_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.promoted_relegated(table(spark, data_dir, "standing_history"))


def resolve_club_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.resolve_names(table(spark, data_dir, "standing_history"),
                           table(spark, data_dir, "chat_requests"),
                           table(spark, data_dir, "clubs"))


def club_history_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.club_history_by_id(table(spark, data_dir, "standing_history"),
                                table(spark, data_dir, "chat_requests"),
                                table(spark, data_dir, "clubs"))


def score_history_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.score_history_lines(table(spark, data_dir, "standing_history"),
                                 rank_model(spark, data_dir))


def predicted_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.predicted_table(table(spark, data_dir, "standing_history"),
                             rank_model(spark, data_dir))


def rank_error_by_league_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.rank_error_by_league_season(table(spark, data_dir, "standing_history"),
                                         rank_model(spark, data_dir))


def rank_error_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.rank_error_by_position(table(spark, data_dir, "standing_history"),
                                    rank_model(spark, data_dir))


def biggest_surprises(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return V.biggest_surprises(table(spark, data_dir, "standing_history"),
                               rank_model(spark, data_dir), k)


def residual_outliers(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    return V.residual_outliers(table(spark, data_dir, "standing_history"),
                               rank_model(spark, data_dir), threshold)


def zone_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.zone_accuracy(table(spark, data_dir, "standing_history"),
                           rank_model(spark, data_dir), table(spark, data_dir, "leagues"))


def season_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.season_rank_correlation(table(spark, data_dir, "standing_history"),
                                     rank_model(spark, data_dir))


def history_lines_from_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn landed final tables into history lines for club-seasons that the
    history lacks or holds incomplete.

    ``out_dir/lines`` gets them in the form of the history table, so that they
    can be appended to it; then this job finds nothing new. Feed names that
    match no single club go to ``out_dir/unmatched``.
    """
    rows = FD.standing_rows(table(spark, data_dir, "feed_fetches"))
    tables = materialize(spark, S.final_tables(rows, table(spark, data_dir, "leagues")))
    history = table(spark, data_dir, "standing_history")
    lines, unmatched = H.new_history_lines(tables, history, table(spark, data_dir, "clubs"))
    out = output_dir(spark, "history-lines", out_dir)
    lines = append_run(lines, f"{out}/found")
    append_run(lines.withColumn("season", F.col("season").cast("string")).select(*history.columns), f"{out}/lines")
    append_run(unmatched, f"{out}/unmatched")
    return lines


def forecast_next_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each league's coming final table, from the past seasons of its current clubs."""
    return H.forecast_tables(table(spark, data_dir, "standing_history"), table(spark, data_dir, "clubs"),
                             rank_model(spark, data_dir))


def reconcile_history_with_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Find wrong and missing history lines by the feed's final tables.

    Names of either side that match no single club go to ``out_dir/unmatched``.
    """
    rows = FD.standing_rows(table(spark, data_dir, "feed_fetches"))
    tables = materialize(spark, S.final_tables(rows, table(spark, data_dir, "leagues")))
    compared, unmatched = H.reconcile(tables, table(spark, data_dir, "standing_history"), table(spark, data_dir, "clubs"))
    append_run(unmatched, f"{output_dir(spark, 'reconciled', out_dir)}/unmatched")
    return compared


def similar_past_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precedents for every club's latest standing."""
    rows = materialize(spark, FD.standing_rows(table(spark, data_dir, "feed_fetches")))
    return H.similar_seasons(S.latest_tables(rows), table(spark, data_dir, "standing_history"))
