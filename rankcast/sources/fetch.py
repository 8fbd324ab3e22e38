"""Fetching standings documents once each, with a ledger of every call.

Targets are ``league_id``, ``season`` and ``url``. A service is a function from
targets to the same rows with ``received_at`` (ISO text), ``status`` and
``body``: :func:`call_service` calls a REST service from Spark tasks,
:func:`answer_from` takes the answers from a table. :func:`fetch_missing` asks a
service for what its ledger lacks, a bounded number of calls at a time, so a
lost task repeats few of them. Every body that the ledger holds can be ingested
like a landed document.
"""

from __future__ import annotations

import datetime as dt
import sys
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

USER_AGENT = "rankcast-fetch/0.1"
TARGET = ["league_id", "season", "url"]
ANSWER_DDL = "league_id bigint, season int, url string, received_at string, status int, body string"
LEDGER_DDL = "run string, fetch_id bigint, method string, user_agent string, " + ANSWER_DDL

# The fetch loop and transports run in Python workers; shipping this module's
# functions by value lets executors run it without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def http_transport(timeout: float = 10.0, headers: dict | None = None) -> Callable:
    """Factory of an HTTP GET transport; errors become a status and no body."""
    def factory():
        def fetch(url: str):
            request = urllib.request.Request(url, headers={"User-Agent": USER_AGENT,
                                                           **(headers or {})})
            try:
                with urllib.request.urlopen(request, timeout=timeout) as response:
                    return response.status, response.read().decode("utf-8", "replace")
            except urllib.error.HTTPError as err:
                return err.code, None
            except (urllib.error.URLError, TimeoutError):
                return None, None
        return fetch
    return factory


def call_service(transport_factory: Callable, partitions: int = 4, pause_seconds: float = 4.0) -> Callable:
    """A service called from ``partitions`` tasks, each of which pauses between its calls.

    ``transport_factory`` is called once per task and returns ``fetch(url) ->
    (status, body)``.
    """
    def fetch_batches(batches):
        fetch, first = transport_factory(), True
        for pdf in batches:
            rows = []
            for rec in pdf.itertuples(index=False):
                if not first and pause_seconds > 0:
                    time.sleep(pause_seconds)
                first = False
                status, body = fetch(rec.url)
                stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"
                rows.append((rec.league_id, rec.season, rec.url, stamp, status, body))
            yield pd.DataFrame(rows, columns=[*TARGET, "received_at", "status", "body"])

    return lambda targets: (targets.select(*TARGET).repartition(partitions, "league_id", "season")
                            .mapInPandas(fetch_batches, ANSWER_DDL))


def answer_from(documents: DataFrame) -> Callable:
    """A service that answers from a table of ``league_id``, ``season`` and
    ``body``, one row each; other league-seasons are not found (404)."""
    stamp = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    return lambda targets: (
        targets.select(*TARGET).join(documents.select("league_id", "season", "body"), ["league_id", "season"], "left")
        .select(*TARGET, stamp.alias("received_at"), F.when(F.col("body").isNull(), 404).otherwise(200).alias("status"), "body"))


def answered() -> Column:
    """The service gave an answer, if only that it has none. No answer, status
    429 and server errors are worth another try."""
    return F.coalesce((F.col("status") != 429) & (F.col("status") < 500), F.lit(False))


def fetch_missing(targets: DataFrame, service: Callable, ledger_dir: str, attempts: int = 3,
                  calls_at_once: int = 1000) -> DataFrame:
    """Ask ``service`` for each league-season of ``targets`` that the ledger has no
    answer for, and return the ledger.

    Failed calls are made again, at most ``attempts`` times a run. Each round
    makes up to ``calls_at_once`` calls and lands them before the next one
    begins. Filters belong before this step.
    """
    spark, run = targets.sparkSession, uuid.uuid4().hex
    spark.createDataFrame([], LEDGER_DDL).write.mode("append").parquet(ledger_dir)
    targets = targets.groupBy("league_id", "season").agg(F.min("url").alias("url"))
    while True:
        ledger = spark.read.schema(LEDGER_DDL).parquet(ledger_dir)
        tried = ledger.groupBy("league_id", "season").agg(
            F.max(answered()).alias("done"), F.count_if(F.col("run") == run).alias("tries"))
        waiting = (targets.join(tried, ["league_id", "season"], "left")
                   .filter(~F.coalesce("done", F.lit(False)) & (F.coalesce("tries", F.lit(0)) < attempts))
                   .orderBy(F.coalesce("tries", F.lit(0)), "league_id", "season").limit(calls_at_once).checkpoint())
        if waiting.isEmpty():
            return ledger
        (service(waiting).withColumn("run", F.lit(run)).withColumn("fetch_id", F.xxhash64("url", "received_at"))
         .withColumn("method", F.lit("POST")).withColumn("user_agent", F.lit(USER_AGENT))
         .select(*ledger.columns).write.mode("append").parquet(ledger_dir))
