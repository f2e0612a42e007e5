"""Queries that apply the operators to whole tables, as functions of (spark, tables folder)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from yieldstar.llm import personal_data, secrets
from yieldstar.llm.bpe_automaton import encode_and_decode
from yieldstar.llm.centroids import cluster_vectors
from yieldstar.llm.decontamination import contaminated
from yieldstar.llm.graph import stored
from yieldstar.llm.lexical_search import index_documents, search
from yieldstar.llm.line_quality import labelled_sample, score_quality, train_quality
from yieldstar.llm.mixing import mix_sources, topic_of
from yieldstar.llm.near_duplicates import near_duplicates
from yieldstar.llm.repeated_lines import remove_repeated_lines
from yieldstar.llm.repeated_passages import remove_repeated_passages
from yieldstar.llm.spans import count_of, written
from yieldstar.llm.token_store import read_token_store, write_token_store
from yieldstar.llm.vector_search import nearest
from yieldstar.session import run_folder

# Shares of tokens in the mixture; a number flattens a column's own shares.
MIXTURE = {"source": 0.7, "lang": 0.8, "topic": 1.0}
MIXTURE_LEAST = 0.5  # share of the tokens that stays, however uneven the sources are


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of every document under word 3-gram similarity of 0.9 or more."""
    return near_duplicates(_table(spark, folder, "documents"), width=3, threshold=90)


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words left in every document once passages of 20 or more words seen earlier are gone."""
    kept = remove_repeated_passages(_table(spark, folder, "documents"), width=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_store_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from a written store."""
    store = run_folder(spark, "token-store")
    write_token_store(_table(spark, folder, "documents"), store, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return read_token_store(spark, store, with_ids=False)


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines left in every document once long lines that five documents share are gone."""
    kept = remove_repeated_lines(_table(spark, folder, "documents"), min_docs=5, min_length=40)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def _span_digest(found: DataFrame, kinds: list[str]) -> DataFrame:
    spans = F.col("spans")
    return found.select("doc_id", *[count_of(spans, k).alias(f"n_{k}") for k in kinds],
                        F.sha2(written(spans, kinds), 256).alias("base_sha256"), written(spans).alias("spans"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials found in every document, with counts per known format."""
    return _span_digest(secrets.scan_secrets(_table(spark, folder, "documents")), secrets.FORMAT_KINDS)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document, with counts per known format."""
    return _span_digest(personal_data.scan_personal_data(_table(spark, folder, "documents")), personal_data.FORMAT_KINDS)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a model fitted on two thirds of the labels."""
    docs, held_out = _table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", "quality")
    model = train_quality(labelled_sample(docs, labels))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def balanced_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Documents sampled so that large sources weigh less and languages and topics have given shares."""
    docs = _table(spark, folder, "documents")
    return mix_sources(docs, MIXTURE, columns={"topic": topic_of(F.col("text"))}, least=MIXTURE_LEAST)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, reworded ones included."""
    return contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty nearest vectors of every twentieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as checksums."""
    vocabulary = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    decoded = encode_and_decode(_table(spark, folder, "documents"), vocabulary)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents nearest in words to every benchmark item."""
    items = _table(spark, folder, "benchmark").select(F.col("item_id").alias("query_id"), "text")
    return search(index_documents(_table(spark, folder, "documents")), items, k=10).withColumnRenamed("query_id", "item_id")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector, with how compact its cluster and the whole clustering are."""
    found, centroids = cluster_vectors(_table(spark, folder, "embeddings"))
    found = stored(found, "vector-clusters")
    digests = [(i, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centroids)]
    sizes = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    facts = spark.createDataFrame(digests, "cluster int, centroid_sha256 string").join(sizes, "cluster")
    facts = facts.crossJoin(F.broadcast(found.agg(F.sum("distance").alias("inertia"))))  # one row
    return found.join(F.broadcast(facts), "cluster").select(  # one row per cluster
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
