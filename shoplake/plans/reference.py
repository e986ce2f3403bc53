"""Reference SQL of the queries, for checking the Spark jobs against another engine.

Each query's SQL lives in ``sql/<query>.sql`` and reads the landed tables, or
other models by name. ``reference_sql`` returns one statement: the models a query
reads, prepended as common table expressions in dependency order. The SQL is
written in the DuckDB dialect, with the jobs' default parameters as literals.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@cache
def _text(name: str) -> str:
    lines = (SQL_DIR / f"{name}.sql").read_text().splitlines()
    while lines and lines[0].lstrip().startswith("--"):
        lines.pop(0)
    return "\n".join(lines).strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _deps(name: str) -> list[str]:
    text = re.sub(r"'[^']*'", "''", _text(name))  # a model name inside a string literal is not a read
    return [m for m in available() if m != name and re.search(rf"\b{re.escape(m)}\b", text)]


def _ordered(name: str, seen: list[str]) -> list[str]:
    for d in _deps(name):
        if d not in seen:
            _ordered(d, seen)
            seen.append(d)
    return seen


def reference_sql(name: str) -> str:
    """The complete statement computing ``name`` from the landed tables."""
    body = _text(name)
    ctes = [f"{d} AS (\n{_text(d)}\n)" for d in _ordered(name, [])]
    if not ctes:
        return body
    head = re.match(r"(?is)^with\s+(recursive\s+)?", body)
    if head:
        recursive = "RECURSIVE " if head.group(1) else ""
        return f"WITH {recursive}" + ",\n".join(ctes) + ",\n" + body[head.end():]
    return "WITH " + ",\n".join(ctes) + "\n" + body
