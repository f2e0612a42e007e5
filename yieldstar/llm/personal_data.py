"""Personal data in texts, by formats and by labelers whose votes are weighed.

Beside the spans that fixed formats give, looser candidates are judged by weak
supervision: pattern, word-list and context labelers vote on each, expectation-
maximisation estimates how reliable each labeler is from how they agree, and the
resulting soft labels train a naive Bayes classifier over a span's own features.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from yieldstar.llm.graph import stored
from yieldstar.llm.spans import Pattern, find_spans, outside, span_lists


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check sum of card numbers: every second digit from the right counts double."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 1, F.element_at(F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), d.cast("int") + 1)).otherwise(d.cast("int")))
    return F.aggregate(places, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _octets(match: Column) -> Column:
    """Every part is at most 255, leading zeros aside."""
    parts = F.transform(F.split(match, r"\."), lambda part: F.ltrim(part, F.lit("0")))
    return F.forall(parts, lambda part: (F.length(part) < 3) | ((F.length(part) == 3) & (part <= "255")))


FORMATS = [
    Pattern("email", r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++", border="[A-Za-z0-9._%+-]", hint="@"),
    Pattern("ip", r"[0-9]++(?:\.[0-9]++){3}", border="[0-9]", hint=r"[0-9]\.[0-9]", keep=_octets),
    Pattern("card", r"[0-9](?:[\x20-]?[0-9])++", border=r"[0-9]", hint=r"[0-9](?:[\x20-]?[0-9]){13}",
            keep=lambda m: F.length(_digits(m)).between(14, 19) & passes_luhn(_digits(m))),
    Pattern("phone", r"\+[0-9][\x20().0-9-]+[0-9]", hint=r"\+[0-9]", keep=lambda m: F.length(_digits(m)).between(10, 15)),
]
FORMAT_KINDS = [p.kind for p in FORMATS]

# Candidates that no fixed format settles.
LOOSE = [
    Pattern("local_phone", r"\(?[0-9]{2,4}\)?[\x20./-][0-9]{3,4}[\x20./-][0-9]{3,4}(?![0-9])", border=r"[0-9+.(/-]",
            hint=r"[0-9]{3}[\x20./-][0-9]{3}"),
    Pattern("id_number", r"[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", border=r"[0-9-]", hint=r"-[0-9]{2}-"),
    Pattern("hidden_email", r"(?i)[a-z0-9._-]+\x20?[\[(]\x20?at\x20?[\])]\x20?[a-z0-9-]+\x20?(?:\.|[\[(]\x20?dot\x20?[\])])\x20?[a-z]{2,}",
            border="[A-Za-z0-9._-]", hint=r"(?i)[\[(]\x20?at\x20?[\])]"),
]
LOOSE_KINDS = [p.kind for p in LOOSE]

# Words that announce personal data, and words that announce other numbers.
CUES = r"(?i)(mail|phone|tel|call|mobile|cell|fax|contact|ssn|social security|whatsapp|reach)[^\n]{0,12}$"
OTHER_CUES = r"(?i)(isbn|issn|order|invoice|version|serial|article|part|no|page|room)[.:# ]{0,3}$"
# Providers and area codes common in addresses and numbers of private people.
KNOWN_PARTS = r"(?i)(gmail|yahoo|outlook|hotmail|icloud|example)|^\(?0?(1[5-7]|20|30|33|55|69|79|80|90|91)[0-9]?\)?[^0-9]"


def _votes() -> dict[str, Column]:
    """Each labeler's vote on a candidate: 1 personal, -1 not, 0 no opinion."""
    digits = F.length(_digits(F.col("match")))
    return {
        "pattern": F.when((F.col("kind") == "local_phone") & ~digits.between(9, 11), -1)
                    .when(F.regexp_replace("match", "[^0-9]", "").rlike(r"^([0-9])\1+$"), -1).otherwise(1),
        "word_list": F.when(F.col("match").rlike(KNOWN_PARTS), 1).otherwise(0),
        "context": F.when(F.col("before").rlike(CUES), 1).when(F.col("before").rlike(OTHER_CUES), -1).otherwise(0),
    }


def _features() -> list[Column]:
    """What the final classifier sees: each has a few values only."""
    return [F.col("kind"), F.least(F.length("match"), F.lit(40)).cast("string"),
            F.regexp_replace(F.regexp_replace("match", "[0-9A-Za-z]+", ""), "(.)(?=.*\\1)", ""),
            F.regexp_extract("before", r"([:(+#]?)\x20?$", 1)]


def weigh_labelers(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> list[float]:
    """Probability that a candidate is personal data, for each pattern of votes.

    ``patterns`` are (votes, how often).  Labelers are taken as independent given
    the truth; their accuracies and the share of true candidates are estimated
    together, starting from a majority vote.
    """
    truth = [1 / (1 + math.exp(-sum(votes))) for votes, _ in patterns]
    for _ in range(rounds):
        chance = []
        for side in (truth, [1 - t for t in truth]):
            weight = [t * n for t, (_, n) in zip(side, patterns)]
            total = sum(weight)
            tables = [{v: (1 + sum(w for w, (votes, _) in zip(weight, patterns) if votes[i] == v)) / (3 + total)
                       for v in (-1, 0, 1)} for i in range(len(patterns[0][0]))] if patterns else []
            chance.append((total + 1, tables))
        truth = []
        for votes, _ in patterns:
            yes, no = (math.log(total) + sum(math.log(t[v]) for t, v in zip(tables, votes)) for total, tables in chance)
            truth.append(1 / (1 + math.exp(min(no - yes, 700))))
    return truth


def scan_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every document: doc_id and spans (kind, first, last), in order.

    Kinds ``email``, ``ip``, ``card`` and ``phone`` come from formats with checks
    and always stay.  ``local_phone``, ``id_number`` and ``hidden_email`` are
    candidates that the trained classifier accepts.  Positions count code points,
    the end is exclusive.  A null or empty text has no spans; rows without a
    doc_id are left out and repeated rows count once.
    """
    found = find_spans(docs.where("doc_id is not null"), [*FORMATS, *LOOSE], context=24)
    spans = stored(outside(found, FORMAT_KINDS), "personal-data")
    votes, names = _votes(), [f"f{i}" for i in range(len(_features()))]
    loose = spans.where(F.col("kind").isin(LOOSE_KINDS)).select(
        "doc_id", "kind", "first", "last", F.array(*[v.cast("int") for v in votes.values()]).alias("votes"),
        *[f.alias(n) for f, n in zip(_features(), names)])
    # Votes have at most 3 ** labelers patterns, however many candidates there are.
    counted = [(tuple(r.votes), r.n) for r in loose.groupBy("votes").agg(F.count("*").alias("n")).orderBy("votes").collect()]
    truth = weigh_labelers(counted)
    if not counted:
        return span_lists(docs, spans, FORMAT_KINDS)
    belief = F.create_map(*[x for (v, _), t in zip(counted, truth) for x in (F.lit(",".join(map(str, v))), F.lit(t))])
    judged = loose.withColumn("truth", belief[F.array_join(F.col("votes").cast("array<string>"), ",")])
    score, totals = F.lit(0.0), judged.agg(F.sum("truth").alias("yes"), F.sum(1 - F.col("truth")).alias("no")).first()
    candidates = judged
    for name in names:
        weights = candidates.groupBy(name).agg(F.log((F.sum("truth") + 1) / (totals.yes + 2)).alias("yes"),
                                           F.log((F.sum(1 - F.col("truth")) + 1) / (totals.no + 2)).alias("no"))
        judged = judged.join(weights.select(name, (F.col("yes") - F.col("no")).alias(f"w_{name}")), name)
        score = score + F.col(f"w_{name}")
    accepted = judged.where(score + math.log((totals.yes + 1) / (totals.no + 1)) >= 0).select("doc_id", "kind", "first", "last")
    fixed = spans.where(F.col("kind").isin(FORMAT_KINDS)).select("doc_id", "kind", "first", "last")
    return span_lists(docs, fixed.union(accepted), [*FORMAT_KINDS, *LOOSE_KINDS])
