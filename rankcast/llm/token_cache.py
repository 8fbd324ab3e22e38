"""Token counts that are worked out once for each content and tokenizer version."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast.llm.words import library_encoder, ship_file, shipped, texts_of
from rankcast.llm.workers import prepare
from rankcast.session import new_work_dir

CACHE_SCHEMA = "digest binary, version string, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_dir: str) -> DataFrame:
    """Count the tokens of whole texts, encoding only contents that the cache lacks.

    docs has doc_id and text; other columns are ignored. Returns doc_id,
    n_bytes (UTF-8) and n_tokens, one row for each input row. A null text
    counts as empty: no bytes, no tokens. cache_dir is a shared folder that
    this function adds to and never clears; another tokenizer file has another
    version there. Jobs may share it: a count appended twice is used once.
    """
    spark = docs.sparkSession
    prepare(spark)
    with open(tokenizer_file, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    name = ship_file(spark, tokenizer_file)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_dir)

    def stored() -> DataFrame:
        return (spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("version") == version)
                .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(shipped(name))
        for batch in batches:
            counts = [len(ids) // 4 for ids in encoder(texts_of(batch.column(1)))]
            yield pa.RecordBatch.from_pydict({"digest": batch.column(0), "version": pa.array([version] * len(counts), pa.string()),
                                              "n_tokens": pa.array(counts, pa.int64())})

    misses = texts.select("digest", "text").dropDuplicates(["digest"]).join(stored(), "digest", "left_anti")
    misses.select("digest", "text").mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_dir)
    return (texts.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes"))
            .join(stored(), "digest", "left").select("doc_id", "n_bytes", "n_tokens"))


def document_token_counts(spark: SparkSession, data_dir: str, cache_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 1024 tokens."""
    counts = count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                          cache_dir or new_work_dir(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)
