"""Credentials in texts: known formats, and strings of high character entropy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from yieldstar.llm.spans import Pattern, find_spans, outside, span_lists

_ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""

FORMATS = [
    Pattern("assign", _ASSIGNED + r"[A-Za-z0-9+/_.=-]+",
            keep=lambda m: F.length(F.regexp_extract(m, _ASSIGNED + r"([A-Za-z0-9+/_.=-]+)", 1)) >= 8),
    Pattern("access", r"AKIA[A-Z0-9]{12,}", hint="AKIA"),
    Pattern("hex", r"[0-9a-f]{32,}", border="[0-9a-f]"),
]
FORMAT_KINDS = [p.kind for p in FORMATS]

# Runs of key characters that hold a digit; prose has none this long.
_CANDIDATE = Pattern("entropy", r"(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}", border="[A-Za-z0-9+/_=-]",
                     hint=r"[A-Za-z0-9+/_=-]{20}")
WINDOW = 20  # characters
PIECE = 64  # windows scored in one go, so that the work on a string grows with its length only
# Bits per character that a window must reach, by the characters a string is made of.
ENTROPY_BY_CLASS = {"^[0-9a-fA-F]+$": 3.0, "^[0-9a-z]+$|^[0-9A-Z]+$": 3.5, "": 3.7}
# Long strings that are no secrets: numbers, UUIDs, and words joined by signs with a number after them.
ALLOWED = [r"^[0-9+/_=-]+$", r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$", r"^(?!.*([-_/=+]{2}|\+[0-9]))[A-Za-z][A-Za-z/_=+-]*[0-9]{1,4}$"]


def highest_entropy(text: Column) -> Column:
    """Largest Shannon entropy, in bits per character, of any window of a string.

    With counts c of a window's characters, entropy is log2(w) - sum(c log2 c) / w.
    Moving on by one character changes two counts, so only their terms are
    replaced in the running sum.  Long strings are scored in pieces that overlap by
    a window less one character, so every window lies in one piece.
    """

    def term(count: Column) -> Column:
        return F.when(count > 0, count * F.log2(count)).otherwise(0.0)

    def occurrences(part: Column, char: Column) -> Column:
        return F.length(part) - F.length(F.replace(part, char, F.lit("")))

    def least_sum(piece: Column) -> Column:
        def move(state: Column, at: Column) -> Column:
            entering, leaving = F.substring(piece, at, F.lit(1)), F.substring(piece, at - WINDOW, F.lit(1))
            held = F.substring(piece, F.greatest(at - WINDOW + 1, F.lit(1)), F.least(at - 1, F.lit(WINDOW - 1)))
            more, fewer = occurrences(held, entering), occurrences(held, leaving)
            total = (state["total"] + term(more + 1) - term(more)
                     - F.when(at > WINDOW, term(fewer + 1) - term(fewer)).otherwise(0.0))
            return F.struct(total.alias("total"), F.when(at >= WINDOW, F.least(state["least"], total))
                            .otherwise(state["least"]).alias("least"))

        start = F.struct(F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least"))
        return F.aggregate(F.sequence(F.lit(1), F.length(piece)), start, move)["least"]

    pieces = F.regexp_extract_all(text, F.lit(rf"(?=([\s\S]{{1,{PIECE + WINDOW - 1}}}))[\s\S]{{1,{PIECE}}}"), F.lit(1))
    return F.log2(F.lit(float(WINDOW))) - F.array_min(F.transform(pieces, least_sum)) / WINDOW


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every document: doc_id and spans (kind, first, last), in order.

    Kinds ``assign`` (a password, token or key given a value), ``access`` (cloud
    access key ids) and ``hex`` (long hexadecimal strings) come from formats.
    ``entropy`` marks strings outside those of at least 20 key characters in which some
    window is as random as keys are, unless an allowed form explains them.
    Positions count code points, the end is exclusive.  A null or empty text has
    no spans; rows without a doc_id are left out and repeated rows count once.
    """
    spans = outside(find_spans(docs, [*FORMATS, _CANDIDATE]), FORMAT_KINDS)
    match, needed = F.col("match"), F.lit(None)
    for shape, bits in ENTROPY_BY_CLASS.items():
        needed = F.coalesce(needed, F.when(match.rlike(shape), bits))
    allowed = F.lit(False)
    for shape in ALLOWED:
        allowed = allowed | match.rlike(shape)
    random = F.when(F.col("kind") == "entropy", ~allowed & (highest_entropy(match) >= needed)).otherwise(True)
    return span_lists(docs, spans.where(random), [*FORMAT_KINDS, "entropy"])
