"""The operators applied to the tables of a data folder.

Each function takes a session and a folder with the tables ``documents``,
``embeddings``, ``pages`` and ``labels``, works on every row, and returns
one small row per input row: counts and digests stand for long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.llm import (
    bpe, language, lm_scores, mixing, page_text, phrases, quality, substring_dedup, token_files, topk,
    vector_graph, weighted_minhash)
from quillstat.session import new_work_dir


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    encode = bpe.encode_and_decode(spark)
    return (read(spark, data_dir, "documents").select("doc_id", encode("text").alias("t"))
            .select("doc_id", F.size("t.ids").cast("long").alias("n_tokens"),
                    F.sha2(F.concat_ws(",", F.col("t.ids").cast("array<string>")), 256).alias("ids_sha256"),
                    F.sha2(F.col("t.decoded"), 256).alias("decoded_sha256")))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weights 1, 2, 3 takes."""
    return mixing.mix_sources(read(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all vectors."""
    vectors = read(spark, data_dir, "embeddings")
    return topk.exact_top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0), near="label")


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document in token files of the whole corpus."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(read(spark, data_dir, "documents"), path, bpe.tokenizer_path())
    return token_files.read_token_files(spark, path)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from each document because an earlier one has the same passage."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    # The digest is of the words joined by single spaces, whatever white space the text has.
    words = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return substring_dedup.remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.trim(words), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return weighted_minhash.near_duplicates(read(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of the embeddings of each label that nearly coincide."""
    return vector_graph.near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_main_text(read(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is good enough to train on, and whether to keep it."""
    docs = read(spark, data_dir, "documents")
    labelled = quality.with_labels(docs, read(spark, data_dir, "labels"))
    return quality.score_documents(docs, labelled).select(
        "doc_id", "quality", (F.col("quality") >= 0.5).alias("kept"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3, F.lit(0))
    network = language.train_network(docs.where(fold != 1))
    return language.identify_languages(docs.select("doc_id", "text"), network).select(
        "doc_id", (fold == 1).alias("held_out"), "lang_pred", "score")


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words of each language."""
    return phrases.top_phrases(read(spark, data_dir, "documents"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document is under a model learned from four fifths of them."""
    docs = read(spark, data_dir, "documents")
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5, F.lit(0))
    return lm_scores.score_texts(docs, training=fold != 1).select(
        "doc_id", (~F.col("trained_on")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")
