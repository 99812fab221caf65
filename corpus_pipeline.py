"""Turn raw documents into tokenized training data, one stage after another.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.llm import bpe, mixing, quality, substring_dedup, weighted_minhash
from quillstat.session import new_work_dir, numbered_rows


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good."""
    labelled = quality.with_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = quality.score_documents(docs.withColumnRenamed("quality", "_own_quality"), labelled)
    kept = scored.where(F.col("quality") >= 0.5).drop("quality")
    return kept.withColumnRenamed("_own_quality", "quality").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    rows = numbered_rows(docs)
    groups = weighted_minhash.near_duplicates(rows, doc_id="_number").select(F.col("doc_id").alias("_number"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_number"))
    kept = rows.select("_number", "doc_id").join(groups, "_number").groupBy("component_id").agg(first.alias("first"))
    return rows.join(kept.select("first._number"), "_number", "left_semi").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that an earlier document has too."""
    cleaned = substring_dedup.remove_repeated_passages(docs)
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    shortened = F.when(F.col("n_removed") > 0, length).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", shortened).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target shares."""
    return mixing.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    encode = bpe.encode_and_decode(spark, compare=True)
    return (docs.select("doc_id", "source", encode("text").alias("t"))
            .select("doc_id", "source", F.size("t.ids").alias("n_tokens"),
                    F.col("t.ids").alias("token_ids"), F.col("t.exact").alias("exact")))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate documents", keep_one_of_similar),
    ("repeated passages", remove_repeated_passages),
    ("source mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    folder = new_work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, start=1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
