"""Positions of pattern matches in texts, with DataFrame functions only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F


@dataclass(frozen=True)
class Pattern:
    """A kind of span.

    ``regex`` finds leftmost matches that do not overlap; of those, ``keep``
    (a condition on the match) drops the rest.  ``border`` is a character class
    that may not stand right before a match, unless a match just ended there: it
    states where the regex can begin, so a long run is tried once.  ``hint`` is a
    cheap regex without which a text has no match.
    """

    kind: str
    regex: str
    keep: object = None
    border: str = ""
    hint: str = ""


def find_spans(docs: DataFrame, patterns: list[Pattern], context: int = 0) -> DataFrame:
    """Rows (doc_id, kind, first, last, match, before) of every kept match.

    Positions count code points; ``last`` is exclusive; ``before`` holds up to
    ``context`` characters that precede the match.  Each match is extracted with
    the gap before it, so running sums of lengths give the positions.
    """
    found = []
    for p in patterns:
        gap = rf"|[\s\S]*?(?<!{p.border})" if p.border else r"[\s\S]*?"
        tile = F.lit(rf"\G({gap})({p.regex})")
        pieces = F.arrays_zip(F.regexp_extract_all("text", tile, F.lit(1)).alias("gap"),
                              F.regexp_extract_all("text", tile, F.lit(2)).alias("match"))
        pieces = F.transform(pieces, lambda x: F.struct(
            F.length(x["gap"]).alias("gap"), x["match"].alias("match"),
            (F.right(x["gap"], F.lit(context)) if context else F.lit("")).alias("before")))
        found.append(F.struct(F.lit(p.kind).alias("kind"), F.when(F.col("text").rlike(p.hint or p.regex), pieces).alias("pieces")))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"), F.xxhash64("text").alias("version"))
    rows = texts.select("doc_id", "version", F.explode(F.array(*found)).alias("f")).where("f.pieces is not null")
    rows = rows.select("doc_id", "version", F.col("f.kind").alias("kind"), F.posexplode("f.pieces").alias("at", "p"))
    rows = rows.select("doc_id", "version", "kind", "at", "p.*").dropDuplicates(["doc_id", "version", "kind", "at"])
    so_far = Window.partitionBy("doc_id", "version", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("last", F.sum(F.col("gap") + F.length("match")).over(so_far))
    rows = rows.withColumn("first", F.col("last") - F.length("match"))
    kept = F.lit(True)
    for p in patterns:
        if p.keep is not None:
            kept = kept & ((F.col("kind") != p.kind) | p.keep(F.col("match")))
    return rows.where(kept).select("doc_id", "kind", "first", "last", "match", "before")


def outside(spans: DataFrame, kinds: list[str]) -> DataFrame:
    """Drop spans of other kinds that overlap one of ``kinds`` in the same document."""
    fixed = F.col("kind").isin(kinds)
    order = Window.partitionBy("doc_id").orderBy("first", ~fixed)
    earlier = F.max(F.when(fixed, F.col("last"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    later = F.min(F.when(fixed, F.col("first"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    placed = spans.withColumn("earlier", earlier).withColumn("later", later)
    free = (F.coalesce("earlier", F.lit(0)) <= F.col("first")) & (F.coalesce("later", "last") >= F.col("last"))
    return placed.where(fixed | free).drop("earlier", "later")


def span_lists(docs: DataFrame, spans: DataFrame, kinds: list[str]) -> DataFrame:
    """One row per doc_id with its spans in order: by start, then kind as listed, then end."""
    order = F.array_position(F.array(*[F.lit(k) for k in kinds]), F.col("kind"))
    lists = spans.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct(
        "first", order.alias("rank"), "last", "kind"))).alias("found"))
    lists = lists.select(F.col("doc_id").alias("key"), F.transform("found", lambda s: F.struct(
        s["kind"].alias("kind"), s["first"].alias("first"), s["last"].alias("last"))).alias("spans"))
    ids = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    empty = F.array().cast("array<struct<kind:string,first:bigint,last:bigint>>")
    return ids.join(lists, F.col("doc_id") == F.col("key"), "left").select("doc_id", F.coalesce("spans", empty).alias("spans"))


def written(spans: Column, kinds: list[str] | None = None) -> Column:
    """Spans as text, ``kind:first:last`` joined by commas; ``kinds`` narrows them."""
    if kinds:
        spans = F.filter(spans, lambda s: s["kind"].isin(kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
