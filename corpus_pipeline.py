"""From raw documents to a mixed, tokenized training corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that it keeps, with the columns
of ``documents``; the last returns token ids. :func:`run` writes every stage's result as Parquet, so
a stage that fails is repeated without the ones before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.llm import jobs, mixture, passages, quality, sentencepiece_wfst, simhash
from tardy.llm.staging import shared_folder


def reject_bad_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return quality.without_bad(docs, jobs.quality_model(spark, data_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages that recur; documents of which nothing is left go."""
    cut = passages.remove_repeats(docs).where("n_removed = 0 OR n_removed < n_words")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Balances forms, languages and sources; a document read in several passes stands there as often."""
    formed = docs.withColumn("domain", jobs.text_form(F.col("text")))
    return mixture.mixed(formed).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    model = sentencepiece_wfst.read_model(jobs.tokenizer_path())
    return sentencepiece_wfst.encoded(docs, model).select("doc_id", "lang", "source", "ids")


STAGES = [
    ("quality", reject_bad_text),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("mixture", mix_to_targets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    out = f"{shared_folder(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{out}/{n}")
        docs = spark.read.parquet(f"{out}/{n}")
    return docs
