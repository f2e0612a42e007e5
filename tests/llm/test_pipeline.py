"""The corpus pipeline keeps clean documents and drops what its stages name."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_stages(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns, name
        assert kept.join(docs, "doc_id", "left_anti").count() == 0 and kept.count() > 0
    assert corpus_pipeline.run(spark, sf0001).count() > 0


def test_stages_take_odd_and_empty_tables(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(60)
    docs = docs.withColumn("score", F.lit(0.5)).withColumn("component_id", F.lit(1))  # names used inside stages
    nulls = spark.createDataFrame([(10**9 + i, *[None] * (len(docs.columns) - 1)) for i in range(3)] + [tuple([None] * len(docs.columns))],
                                  ", ".join(f"{c} {kind}" for c, kind in docs.dtypes))
    odd = docs.union(docs.limit(5)).union(nulls)
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, odd, sf0001)
        if name != "encoding":
            assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= odd.count(), name
        assert stage(spark, docs.limit(0), sf0001).count() == 0, name
