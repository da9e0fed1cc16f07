"""Preparing a corpus for training: from raw documents to tokens.

Stages run in order, each over all that the one before kept. All but the last return
the columns of ``documents``. ``run`` writes every stage's result to the shared
checkpoint folder and reads it again, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm import byte_bpe, decontamination, simhash, surrogates, toxicity
from clickrank.sources.tables import table_path
from clickrank.workspace import new_location


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones doesn't find toxic; empty ones stay."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return toxicity.drop_toxic(docs, toxicity.trained_model(docs, labels))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies.

    All documents without words, missing texts included, are copies of each other, so one of them stays.
    """
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a window of the benchmark; missing and empty texts have none and stay."""
    return decontamination.decontaminate(docs, spark.read.parquet(table_path(sf_dir, "benchmark")), drop_documents=True)


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str, key: str = "change me") -> DataFrame:
    """All documents, with surrogates for private data; ``n_chars`` follows the new text."""
    replaced = surrogates.replace_private(docs, key)
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else replaced


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's ``ids`` (packed 32-bit tokens), ``n_tokens``, and the ``text`` that they decode to; a missing text is an empty one."""
    found = byte_bpe.encode_and_decode(docs, byte_bpe.read_ranks(byte_bpe.vocabulary_path(tokenizer_dir)))
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids", F.col("data").cast("string").alias("text"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("private_data", replace_private_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, key: str = "change me") -> DataFrame:
    """Apply all stages to the documents of a data folder.

    ``key`` makes the surrogates. Keep it secret: whoever has it can tell which value a surrogate stands for.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = new_location(spark, name)
        extra = {"key": key} if stage is replace_private_data else {}
        stage(spark, docs, sf_dir, **extra).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
