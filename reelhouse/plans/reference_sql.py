"""Reference SQL for queries whose result plain SQL can state, used to test the Spark queries.

Each ``sql/<name>.sql`` file computes one query over the input tables registered as views under
their own names. Files may refer to the shared relations ``clean_titles``, ``clean_platforms``
and ``genre_map_rows`` (themselves files here); :func:`reference_sql` inlines them as CTEs.
"""

from __future__ import annotations

import pathlib
import re

SQL_DIR = pathlib.Path(__file__).with_name("sql")
# Relations other files may use, in dependency order.
SHARED = (
    "clean_titles", "clean_platforms", "genre_map_rows",
    "stored_titles", "stored_platforms", "stored_genre_map",
)

# Expression templates: exact means and shares rounded half away from zero with integer
# arithmetic (the values summed are non-negative), and the store's text comparison key.
_TEMPLATES = {
    "mean": lambda x, p, s: (
        f"(CAST((2 * sum(CAST(round(({x}) * {10 ** int(s)}) AS HUGEINT)) * {10 ** int(p)}"
        f" + count({x}) * {10 ** int(s)}) // (2 * count({x}) * {10 ** int(s)}) AS DOUBLE) / {10 ** int(p)})"
    ),
    "pct": lambda a, b: f"(CAST((2000 * ({a}) + ({b})) // (2 * ({b})) AS DOUBLE) / 10)",
    "key": lambda x: f"lower(strip_accents({x}))",
}


def _expand(sql: str) -> str:
    def repl(m: re.Match) -> str:
        fn, args = m.group(1), [a.strip() for a in m.group(2).split(";")]
        return _TEMPLATES[fn](*args)

    return re.sub(r"\{\{(\w+)\((.*?)\)\}\}", repl, sql)


def _text(name: str) -> str:
    return _expand((SQL_DIR / f"{name}.sql").read_text())


def _uses(sql: str, name: str) -> bool:
    return re.search(rf"\b(FROM|JOIN)\s+{name}\b", sql) is not None


def reference_sql(name: str) -> str:
    """The query's SQL with every shared relation it needs inlined as a CTE."""
    body = _text(name)
    needed: list[str] = []

    def visit(sql: str) -> None:
        for shared in SHARED:
            if shared != name and shared not in needed and _uses(sql, shared):
                visit(_text(shared))
                needed.append(shared)

    visit(body)
    if not needed:
        return body
    ctes = ",\n".join(f"{n} AS (\n{_text(n)}\n)" for n in needed)
    code = "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--")).lstrip()
    if code[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{code[5:]}"
    return f"WITH {ctes}\n{code}"


# Shared relations that are building blocks only, not queries of their own.
_BLOCKS = ("stored_titles", "stored_platforms", "stored_genre_map")


def available() -> list[str]:
    """Names of the queries with reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in _BLOCKS)
