"""Removal of lines that many documents repeat.

Line statistics live in levelled sorted runs.  Each new batch of lines is
anti-joined with the runs, so lines whose fate is settled are not stored again,
and the rest is added as a run of its own; runs of one level are merged into a
larger one of the next when there are enough of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from yieldstar.llm.graph import stored

BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RUNS_PER_LEVEL = 2


def line_key(line: Column) -> Column:
    """A line without blanks at its ends and without the case of A-Z."""
    bare = F.btrim(line, F.lit(BLANKS))
    # lower() is fast on plain ASCII; elsewhere it would also fold accented letters.
    return F.when(F.octet_length(line) == F.length(line), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def _digest(key: Column) -> Column:
    """128 bits of a key, as two independent hashes."""
    return F.struct(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"))


def _merged(runs: list[DataFrame]) -> DataFrame:
    every = reduce(DataFrame.union, runs)
    return every.groupBy("key").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))


def _add(levels: list[list[DataFrame]], batch: DataFrame, min_docs: int) -> None:
    """Add a batch (doc_id, key) of new documents to the runs."""
    fresh = batch.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
    for run in (r for level in levels for r in level):
        settled = run.where(F.col("n_docs") >= min_docs).select(F.col("key").alias("old"), F.col("last_doc").alias("old_last"))
        fresh = fresh.join(settled, (F.col("key") == F.col("old")) & (F.col("old_last") > F.col("last_doc")), "left_anti")
    level, run = 0, fresh
    while True:
        if level == len(levels):
            levels.append([])
        if len(levels[level]) + 1 < RUNS_PER_LEVEL:
            levels[level].append(stored(run.sortWithinPartitions("key"), "line-run"))
            return
        run, levels[level], level = _merged([*levels[level], run]), [], level + 1


def remove_repeated_lines(docs: DataFrame, min_docs: int = 5, min_length: int = 40, batches: int = 4) -> DataFrame:
    """Every document without lines that at least ``min_docs`` documents hold.

    ``docs`` has doc_id (long) and text.  Lines are compared without blanks at
    the ends and without the case of A-Z, and only those of ``min_length`` code
    points or more count.  The largest doc_id that holds a repeated line keeps
    its copies; all others lose theirs.  Returns doc_id, n_lines, n_dropped and
    text (other lines joined by a line feed).  A null text is one empty line;
    rows without a doc_id are left out; repeated rows of one document count as
    one holder and are each returned.  Other columns are ignored.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    long_lines = F.filter(F.split("text", "\n", -1), lambda x: F.length(x) >= min_length)
    lines = texts.select("doc_id", F.explode(long_lines).alias("line")).where(F.length(F.btrim("line", F.lit(BLANKS))) >= min_length)
    lines = stored(lines.select("doc_id", _digest(line_key(F.col("line"))).alias("key")).distinct(), "line-keys")
    levels: list[list[DataFrame]] = []
    for i in range(batches):
        _add(levels, lines.where(F.pmod(F.hash("doc_id"), F.lit(batches)) == i), min_docs)
    repeated = _merged([r for level in levels for r in level]).where(F.col("n_docs") >= min_docs)
    drops = lines.join(repeated, "key").where("doc_id != last_doc").groupBy("doc_id").agg(F.collect_set("key").alias("drops"))
    # One column each, so that neither the lines nor the kept ones are made twice.
    split = texts.join(drops.hint("shuffle_hash"), "doc_id", "left").withColumn("lines", F.split("text", "\n", -1))
    kept = split.withColumn("kept", F.when(F.col("drops").isNotNull(), F.filter("lines", lambda x: ~(
        (F.length(x) >= min_length) & F.array_contains("drops", F.transform(F.array(line_key(x)), _digest)[0])))))
    n_lines = F.size("lines").cast("long")
    return kept.select("doc_id", n_lines.alias("n_lines"), F.when(F.col("kept").isNull(), 0).otherwise(n_lines - F.size("kept")).cast("long").alias("n_dropped"),
                       F.coalesce(F.array_join("kept", "\n"), "text").alias("text"))
