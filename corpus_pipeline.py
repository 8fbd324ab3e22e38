"""Turn a table of documents into packed training sequences, stage by stage.

Each stage takes the documents that its predecessor kept. All but the last
return the columns of documents; run() writes each result as Parquet and reads
it again, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast.llm import jaccard_join, language_id, packing, personal_data, suffix_dedup
from rankcast.session import new_work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without any letter; fill in lang where it is null, unless no text has one to learn from."""
    languages, prototypes = language_id.train_prototypes(docs)
    if not languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify_language(docs, languages, prototypes).where("lang_pred != 'und'")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the smallest doc_id.

    Rows are told apart by doc_id and text together: a repeated row is a copy,
    and different texts under one doc_id, or under none, are judged each on its own.
    """
    keyed = docs.withColumn("row key", F.xxhash64("doc_id", "text"))
    groups = jaccard_join.jaccard_components(keyed.select(F.col("row key").alias("doc_id"), "text"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row key")
    rows = keyed.groupBy("row key", "doc_id").agg(F.count("*").alias("copies"))
    placed = groups.select(F.col("doc_id").alias("row key"), "component_id").distinct().join(rows, "row key")
    firsts = placed.groupBy("component_id").agg(F.min_by("row key", order).alias("first"))
    # Written, so that their size is known when the texts are read: a short list reaches the texts without moving them.
    path = new_work_dir(spark, "near-copies")
    (placed.join(firsts, "component_id").select("row key", (F.col("row key") == F.col("first")).alias("first"), "copies")
     .where("not first or copies > 1").write.parquet(path))
    listed = spark.read.parquet(path)
    repeated = keyed.join(listed.where("first"), "row key", "left_semi").dropDuplicates(["row key"])
    return keyed.join(listed, "row key", "left_anti").union(repeated).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur earlier, and the rest of any character that a cut divides."""
    left = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    return _with_text(docs, suffix_dedup.remove_repeats(docs).withColumn("text", F.when(F.col("n_removed") > 0, left).otherwise(F.col("text"))))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind of each piece of personal data in its place."""
    return _with_text(docs, personal_data.mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in training sequences of at most 1024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


STAGES = [
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", cut_repeated_passages),
    ("PII", mask_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the packed pieces."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
