"""From raw documents to a mixed, encoded training corpus, one written stage after another.

Every stage takes tables with nulls in any column, repeated rows and no rows at all.
A null text counts as empty.  Rows without a doc_id stay until the encoding, which
leaves them out and writes the repeated rows of a document once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from yieldstar.llm.decontamination import contaminated
from yieldstar.llm.line_quality import labelled_sample, score_quality, train_quality
from yieldstar.llm.mixing import mix_sources, topic_of
from yieldstar.llm.near_duplicates import near_duplicates
from yieldstar.llm.queries import MIXTURE, MIXTURE_LEAST
from yieldstar.llm.token_store import read_token_store, write_token_store
from yieldstar.session import run_folder


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is not among ``ids``."""
    gone = ids.select(F.col("doc_id").alias("gone_id")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["gone_id"], "left_anti")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the line model, fitted on the labels, finds bad."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    model = train_quality(labelled_sample(docs, labels))
    return _without(docs, score_quality(docs, model).where("score < 0.5"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates, the smallest doc_id."""
    return _without(docs, near_duplicates(docs, width=5, threshold=80).where("component_id != doc_id"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return _without(docs, contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to the target shares of sources, languages and topics."""
    return mix_sources(docs, MIXTURE, columns={"topic": topic_of(F.col("text"))}, least=MIXTURE_LEAST).drop("mix_probability")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token store and return each document's ids as read back from it."""
    store = run_folder(spark, "token-store")
    write_token_store(docs, store, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return read_token_store(spark, store)


STAGES = [("quality", good_quality), ("near_duplicates", one_of_each), ("decontamination", without_benchmarks),
          ("mixing", mixed), ("encoding", encoded)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = run_folder(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
