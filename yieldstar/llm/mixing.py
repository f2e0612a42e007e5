"""Sampling of documents so that tokens match target shares on several columns at once."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

MAX_CELLS = 1_000_000
SHORTFALL = 0.01  # share of the mixture that cells with too few tokens may leave to others
# What a text must contain to belong to a topic; the first topic that fits decides.
TOPICS = {"legal": ["licens", "copyright"], "account": ["password", "token"], "contact": ["@", "phone"]}


def topic_of(text: Column) -> Column:
    """Topic by the words in a text, whatever their case; ``general`` where none fits."""
    def choose(lowered: Column) -> Column:
        topic = F.lit("general")
        for name, parts in reversed(TOPICS.items()):
            found = F.lit(False)
            for part in parts:
                found = found | F.contains(lowered, F.lit(part))
            topic = F.when(found, name).otherwise(topic)
        return topic

    # As a lambda's argument the lowered text is made once.
    return F.transform(F.array(F.lower(F.coalesce(text, F.lit("")))), choose)[0]


def rake(tokens: np.ndarray, targets: list[np.ndarray], rounds: int = 200) -> np.ndarray:
    """Iterative proportional fitting: cell shares with the given marginals.

    Cells keep their interaction; an empty cell stays empty, and a target on
    categories without any token is spread over the others.
    """
    shares = tokens / max(tokens.sum(), 1)
    for _ in range(rounds):
        worst = 0.0
        for axis, target in enumerate(targets):
            now = shares.sum(tuple(i for i in range(shares.ndim) if i != axis))
            wanted = np.where(now > 0, target, 0)
            wanted = wanted / max(wanted.sum(), 1e-300)
            factor = np.divide(wanted, now, out=np.zeros_like(now), where=now > 0)
            worst = max(worst, float(np.abs(wanted - now).max(initial=0)))
            shares = shares * factor.reshape([-1 if i == axis else 1 for i in range(shares.ndim)])
        if worst < 1e-10:
            break
    return shares


def chances(tokens: np.ndarray, targets: list[np.ndarray], least: float = 0.0) -> np.ndarray:
    """Chance of each cell's documents, for a sample with the given marginals.

    The sample is as large as the cells allow that make up the mixture, all but
    ``SHORTFALL`` of it, and holds at least the share ``least`` of the tokens that
    have a place in it.  Cells with fewer tokens than their part are kept whole,
    and the others are fitted again to what is left of the targets.
    """
    shares = rake(tokens, targets)
    ratio = np.divide(shares, tokens, out=np.zeros_like(tokens), where=tokens > 0)
    order = np.argsort(-ratio, axis=None)
    held = np.cumsum(shares.ravel()[order])
    usable = tokens[shares > 0].sum()
    if not usable:
        return np.where(tokens > 0, 0.0, 1.0)
    limit = ratio.ravel()[order[min(np.searchsorted(held, SHORTFALL, "right"), len(order) - 1)]]
    size = min(max(1 / limit if limit else usable, least * usable), usable)
    goals = [size * t / max(t.sum(), 1e-300) for t in targets]
    whole = np.zeros(tokens.shape, bool)
    amount = shares * size
    while (over := ~whole & (amount > tokens * (1 + 1e-9))).any():
        whole |= over
        free = np.where(whole | (shares == 0), 0, tokens)
        kept = np.where(whole, tokens, 0)
        # A category whose whole cells fill its goal keeps a little room, so that none of its documents is shut out.
        left = [np.maximum(goal - kept.sum(tuple(k for k in range(tokens.ndim) if k != i)), goal / 1000) for i, goal in enumerate(goals)]
        amount = np.where(whole, tokens, rake(free, left) * max(size - kept.sum(), 0))
    return np.where(tokens > 0, np.minimum(amount / np.maximum(tokens, 1), 1), 1.0)


def mix_sources(docs: DataFrame, targets: dict[str, dict[str | None, float] | float], seed: int = 0,
                columns: dict[str, Column] | None = None, least: float = 0.0) -> DataFrame:
    """A large sample without repeats whose expected token shares match ``targets``.

    Small cells that lack tokens for their share are kept whole and do not limit
    the sample, see ``chances``.  With ``least``, at least that share of the tokens
    stays, even where larger cells then miss their target.

    ``targets`` maps a column to shares by value, or to one number: the power to
    which the column's own shares are raised, below 1 to flatten them.
    ``columns`` defines columns that ``docs`` lacks.  Values missing from given
    shares have no place in the sample; null is a value.  Tokens are counted as
    words between white space, whole texts.  Returns all columns of ``docs`` and
    ``mix_probability``, the chance that the row had.  The draw depends on the
    doc_id, text and ``seed`` alone, so a repeated row shares its copy's fate.
    Documents without words have no tokens and follow their cell.
    """
    names = list(targets)
    values = [F.coalesce((columns or {}).get(n, F.col(f"`{n}`") if n in docs.columns else F.lit(None)).cast("string"),
                         F.lit("\x00")) for n in names]
    cell = F.struct(*[v.alias(f"c{i}") for i, v in enumerate(values)])
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    counted = docs.select(cell.alias("cell"), size.alias("n")).groupBy("cell").agg(F.sum("n").alias("n"))
    rows = counted.limit(MAX_CELLS + 1).collect()
    if len(rows) > MAX_CELLS:
        raise ValueError(f"the columns {names} have more than {MAX_CELLS} combinations; group their values first")
    levels = [sorted({r.cell[i] for r in rows}) for i in range(len(names))]
    place = [{v: k for k, v in enumerate(level)} for level in levels]
    tokens = np.zeros([len(level) for level in levels])
    for r in rows:
        tokens[tuple(p[v] for p, v in zip(place, r.cell))] = r.n
    wanted = []
    for i, name in enumerate(names):
        own = tokens.sum(tuple(k for k in range(tokens.ndim) if k != i))
        goal = targets[name]
        wanted.append(np.array([goal.get(None if v == "\x00" else v, 0.0) for v in levels[i]], float)
                      if isinstance(goal, dict) else np.where(own > 0, np.maximum(own, 1) ** float(goal), 0))
    chance = chances(tokens, wanted, least)
    spark = docs.sparkSession
    table = spark.createDataFrame([(r.cell, float(chance[tuple(p[v] for p, v in zip(place, r.cell))])) for r in rows],
                                  StructType([counted.schema["cell"], StructField("mix_probability", DoubleType())]))
    # At most MAX_CELLS rows, so every task can hold the table.
    joined = docs.join(F.broadcast(table), cell == table["cell"]).select(*[docs[f"`{c}`"] for c in docs.columns if c != "mix_probability"],
                                                                        table["mix_probability"])
    draw = (F.xxhash64(F.lit(seed), "doc_id", "text") / F.lit(2.0**64)) + 0.5
    return joined.where(draw < F.col("mix_probability"))
