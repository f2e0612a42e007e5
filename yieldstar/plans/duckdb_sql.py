"""DuckDB statements stating what many queries return.

Each statement reads the raw tables, registered as views under their own
names, and re-derives the warehouse from them in shared CTEs (calendar, farm
dimension, latest valid yield version, input facts, the two views), written
independently of the Spark operators.  Exact half-away-from-zero ratios are
computed in 128-bit integers because DuckDB divides decimals in floating
point.  Tests compare each query with its statement at small scale.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def cents(expr: str, scale: int = 2) -> str:
    """An exact decimal expression as a 128-bit integer of its smallest unit."""
    return f"CAST(({expr}) * {10 ** scale} AS HUGEINT)"


def hq(num: str, den: str, k: int) -> str:
    """``num / den`` rounded half away from zero to ``k`` decimals, exact, as a
    DECIMAL; ``num`` and ``den`` are integer expressions and ``den`` is not 0."""
    n, d = f"CAST(({num}) AS HUGEINT)", f"CAST(({den}) AS HUGEINT)"
    q = f"(sign({n}) * sign({d}) * ((2 * abs({n}) * {10 ** k} + abs({d})) // (2 * abs({d}))))"
    unit_width = max(10, k + 1)
    unit = f"CAST('{1 / 10 ** k:.{k}f}' AS DECIMAL({unit_width},{k}))" if k else "CAST(1 AS DECIMAL(10,0))"
    return f"(CAST({q} AS DECIMAL({38 - unit_width},0)) * {unit})"


def even(expr: str, k: int) -> str:
    """Half-to-even rounding of a double on its scaled binary value."""
    return f"(round_even(({expr}) * {float(10 ** k)}, 0) / {float(10 ** k)})"


def _beta_fraction(a: str, b: str, x: str, terms: int = 300) -> str:
    """The incomplete beta continued fraction, evaluated from its tail."""
    d = (f"list_transform(range(1, {terms + 1}), lambda k: CASE WHEN k % 2 = 0 "
         f"THEN (k // 2) * ({b} - k // 2) * {x} / (({a} + k - 1) * ({a} + k)) "
         f"ELSE -({a} + (k - 1) // 2) * ({a} + {b} + (k - 1) // 2) * {x} / (({a} + k - 1) * ({a} + k)) END)")
    return f"(1.0 / list_reduce(list_prepend(1.0, list_reverse({d})), lambda acc, e: 1 + e / acc))"


def _beta_direct(a: str, b: str, x: str) -> str:
    front = f"exp(lgamma({a} + {b}) - lgamma({a}) - lgamma({b}) + {a} * ln({x}) + {b} * ln(1 - {x}))"
    return f"({front} * {_beta_fraction(a, b, x)} / {a})"


def regularized_beta(a: str, b: str, x: str) -> str:
    """I_x(a, b) as a DuckDB expression (continued fraction with the usual symmetry)."""
    a, b, x = f"({a})", f"({b})", f"({x})"
    return (f"(CASE WHEN {x} <= 0 THEN 0.0 WHEN {x} >= 1 THEN 1.0 "
            f"WHEN {x} < ({a} + 1) / ({a} + {b} + 2) THEN {_beta_direct(a, b, x)} "
            f"ELSE 1 - {_beta_direct(b, a, f'(1 - {x})')} END)")


def t_two_sided(t: str, df: str) -> str:
    """Two-sided tail probability of Student's t with ``df`` degrees of freedom."""
    return regularized_beta(f"({df}) / 2.0", "0.5", f"({df}) / (({df}) + ({t}) * ({t}))")


def _render(text: str) -> str:
    """Expand the ``{{hq:num|den|k}}``, ``{{cents:expr|scale}}``,
    ``{{even:expr|k}}`` and ``{{tp:t|df}}`` markers of a statement file."""
    out, i = [], 0
    while True:
        j = text.find("{{", i)
        if j < 0:
            out.append(text[i:])
            return "".join(out)
        depth, k = 0, j
        while True:
            if text.startswith("{{", k):
                depth += 1
                k += 2
            elif text.startswith("}}", k):
                depth -= 1
                k += 2
                if depth == 0:
                    break
            else:
                k += 1
        out.append(text[i:j])
        inner = _render(text[j + 2:k - 2])
        kind, _, args = inner.partition(":")
        parts = _split_args(args)
        if kind == "hq":
            out.append(hq(parts[0], parts[1], int(parts[2])))
        elif kind == "cents":
            out.append(cents(parts[0], int(parts[1]) if len(parts) > 1 else 2))
        elif kind == "even":
            out.append(even(parts[0], int(parts[1])))
        elif kind == "tp":
            out.append(t_two_sided(parts[0], parts[1]))
        else:
            raise ValueError(kind)
        i = k


def _split_args(args: str) -> list[str]:
    parts, depth, cur = [], 0, []
    for ch in args:
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "|" and depth == 0:
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    parts.append("".join(cur))
    return [p.strip() for p in parts]


def statement(name: str) -> str:
    """The full statement for ``name``: the shared CTEs and its own body."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    first = body.lstrip().splitlines()[0].strip().lower()
    if first.startswith("-- standalone"):
        return _render(body)
    base = first.split(":", 1)[1].strip() if first.startswith("-- prefix:") else "_warehouse"
    prefix = (SQL_DIR / f"{base}.sql").read_text()
    return _render(prefix.rstrip().rstrip(",") + ",\n" + body)


def all_statements() -> dict[str, str]:
    """Every statement, keyed by query name."""
    return {p.stem: statement(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
