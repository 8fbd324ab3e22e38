"""Chat commands answered continuously, with standings as they land.

Requests and landed documents are one stream of two kinds of records, so each
micro-batch sees all that came before it, whichever side comes first. Predict
and simulate requests are answered once. An analyze answer rests on the latest
standings landed by the request's time: when a document lands late, the
requests whose answer it changes are answered again, and readers take the
answer with the latest standings.

Standings and requests of earlier micro-batches lie in folders by a hash of
their league and season. A micro-batch reads only the folders it names, so its
cost follows its own input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankcast.functions.columns import default_league
from rankcast.operators import feed as FD
from rankcast.operators import model as M
from rankcast.operators import requests as R
from rankcast.operators import standings as S
from rankcast.operators import whatif as W
from rankcast.plans.common import append_run, output_dir, rank_fit, table
from rankcast.plans.feed_jobs import ANALYZE_COLUMNS
from rankcast.session import new_work_dir
from rankcast.sources.sinks import append_to_index, index_rows, read_index
from rankcast.sources.streams import read_stream
from rankcast.sources.tables import table_path
from rankcast.streaming.live import start_batches

#: Folders that standings and requests are dealt to; fixed, so that their list stays small.
FOLDERS = 16
STANDING_DDL = ("batch_id bigint, fetch_id bigint, group_no int, position int, received_at timestamp, league_id bigint, "
                "season int, name string, rank int, points int, win int, draw int, lose int, goals_for int, goals_against int, folder int")
TARGET_DDL = "batch_id bigint, request_id bigint, received_at timestamp, league_id bigint, season int, folder int"


def folder() -> Column:
    return F.pmod(F.xxhash64("league_id", "season"), F.lit(FOLDERS)).cast("int")


def _keep(df: DataFrame, path: str, ddl: str, batch_id: int) -> DataFrame:
    """Append one micro-batch's rows to their folders and return all rows kept so far."""
    spark = df.sparkSession
    columns = [c.strip().split(" ")[0] for c in ddl.split(",")]
    df.withColumn("batch_id", F.lit(batch_id)).withColumn("folder", folder()).select(*columns).write.mode("append").partitionBy("folder").parquet(path)
    return spark.read.schema(ddl).parquet(path)


def serve_chat(spark: SparkSession, requests: str, fetches: str, clubs: DataFrame, model: M.RankModel, out_dir: str,
               seed: int = 0, commands: tuple[str, ...] = R.COMMANDS, available_now: bool = True) -> StreamingQuery:
    """Start answering ``commands`` into the shared index under ``out_dir/index``.

    Request ids are operator state, so a repeated request adds nothing. A
    request that cannot be served is kept in the index with its reason. Read the
    answers with :func:`chat_answers`.

    Documents are parsed where they are read. What a micro-batch keeps and reads
    again are their short standing rows, not their texts.
    """
    asked = read_stream(spark, "chat_requests", requests).dropDuplicates(["request_id"])
    landed = S.dated_rows(FD.standing_rows(read_stream(spark, "feed_fetches", fetches))).filter("group_no = 1")
    both = (asked.select(F.struct(*asked.columns).alias("request"))
            .unionByName(landed.select(F.struct(*landed.columns).alias("standing")), allowMissingColumns=True))

    def answer(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new = batch.filter("request is not null").select("request.*")
        tables = batch.filter("standing is not null").select("standing.*")
        answers = []
        if "predict" in commands:
            answers.append(index_rows(W.predict_what_if(new, model, seed, with_league=True).withColumn("entry", F.lit(0)), "predict"))
        if "simulate" in commands:
            answers.append(index_rows(W.simulate_season(new, clubs, model, seed).withColumn("entry", F.col("club_id")), "simulate"))
        if "analyze" in commands:
            answers.append(index_rows(analyze(new, tables, batch_id), "analyze"))
        refused = (new.withColumn("reason", R.reject_reason()).filter(F.col("reason").isNotNull())
                   .filter(F.col("command").isin(*commands) | (F.lit(len(commands)) == len(R.COMMANDS))))
        answers.append(index_rows(refused.withColumn("name", F.col("club_name")).withColumn("detail", F.col("command"))
                                  .withColumn("league_id", default_league()), "refused"))
        rows = answers[0]
        for more in answers[1:]:
            rows = rows.unionByName(more)
        append_to_index(rows, f"{out_dir}/index", "chat", batch_id)
        batch.unpersist()

    def analyze(new: DataFrame, tables: DataFrame, batch_id: int) -> DataFrame:
        """Answers to new requests, and to earlier ones whose latest standings landed only now."""
        standings = _keep(tables, f"{out_dir}/standings", STANDING_DDL, batch_id)
        targets = _keep(R.analyze_targets(new), f"{out_dir}/targets", TARGET_DDL, batch_id)
        fresh = F.col("batch_id") == batch_id
        arrived = standings.filter(fresh).groupBy("folder").agg(F.min("received_at").alias("since"))
        landed_in = {r["folder"]: r["since"] for r in arrived.collect()}
        named = {r["folder"] for r in targets.filter(fresh).select("folder").distinct().collect()} | set(landed_in)
        earlier = F.lit(False)
        if landed_in:
            earlier = F.col("folder").isin(*landed_in) & (F.col("received_at") >= F.lit(min(landed_in.values())))
        asked_now = targets.filter(F.col("folder").isin(*named) & (fresh | earlier))
        known = standings.filter(F.col("folder").isin(*named))
        pairs = asked_now.withColumnRenamed("batch_id", "asked_in").dropDuplicates(["request_id", "season"]).drop("folder")
        chosen = S.latest_fetch_as_of(pairs, known).drop("received_at")
        rows = known.filter(F.col("name").isNotNull() & M.complete(M.FEATURES, None)).dropDuplicates(["fetch_id", "league_id", "season", "position"])
        found = (chosen.join(rows, ["fetch_id", "league_id", "season"])
                 .filter((F.col("asked_in") == batch_id) | (F.col("batch_id") == batch_id)))
        return M.score(found, model, raw=None).withColumn("entry", F.col("position"))

    return start_batches(both, answer, f"{out_dir}/_checkpoints/chat", available_now)


def chat_answers(spark: SparkSession, out_dir: str) -> DataFrame:
    """The answers that hold now: of an analyze request and season, the one with the latest standings."""
    answer, latest = ["source", "request_id", "season"], F.struct("received_at", "fetch_id")
    log = read_index(spark, f"{out_dir}/index").filter("reason is null").dropna(subset=answer)
    # Only answers that were replaced or written twice have rows to compare. Their list is
    # written, so that its size is known and a short one reaches the other answers where they lie.
    changed = (log.groupBy(*answer)
               .agg(F.min(latest).alias("first"), F.max(latest).alias("latest"), F.count("*").alias("rows"), F.size(F.collect_set("entry")).alias("entries"))
               .filter(~F.col("first").eqNullSafe(F.col("latest")) | (F.col("rows") > F.col("entries"))).select(*answer, "latest"))
    changed = append_run(changed, new_work_dir(spark, "changed-answers"))
    current = log.join(changed, answer).filter(latest.eqNullSafe(F.col("latest"))).drop("latest").dropDuplicates([*answer, "entry"])
    return log.join(changed, answer, "left_anti").unionByName(current).withColumnRenamed("source", "command")


CHAT_COLUMNS = ["command", "request_id", "season", "entry", "league_id", "name", "rank", "predicted_rank",
                "goals_for", "goals_against", "win", "draw", "lose"]


def _serve_all(spark: SparkSession, data_dir: str, out: str, seed: int, commands: tuple[str, ...],
               requests: str | None, fetches: str | None) -> DataFrame:
    serve_chat(spark, requests or table_path(data_dir, "chat_requests"), fetches or table_path(data_dir, "feed_fetches"),
               table(spark, data_dir, "clubs"), rank_fit(spark, data_dir).model, out, seed, commands).awaitTermination()
    return chat_answers(spark, out)


def serve_chat_commands(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 0,
                        requests: str | None = None, fetches: str | None = None) -> DataFrame:
    """All three commands answered from one request stream while standings land."""
    out = output_dir(spark, "chat", out_dir)
    return _serve_all(spark, data_dir, out, seed, R.COMMANDS, requests, fetches).select(*CHAT_COLUMNS)


def analyze_request_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           requests: str | None = None, fetches: str | None = None) -> DataFrame:
    """Analyze requests answered from their stream, each by the standings landed by its time."""
    out = output_dir(spark, "analyze-stream", out_dir)
    return (_serve_all(spark, data_dir, out, 0, ("analyze",), requests, fetches)
            .withColumn("position", F.col("entry").cast("int")).select(*ANALYZE_COLUMNS))
