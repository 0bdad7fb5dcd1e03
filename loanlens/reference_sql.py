"""DuckDB reference SQL for the queries, used to test the Spark jobs.

Each query's SQL lives beside its code as `<query>.sql` and reads the raw
tables by name, or the shared views `staged_book`, `staged_history` and
`transitions`, whose own SQL is prepended as common table expressions.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_FOLDERS = ("plans", "operators")
# Shared views in dependency order: (name, file).
_SHARED = (
    ("staged_book", "operators/staged_book.sql"),
    ("staged_history", "operators/staged_history.sql"),
    ("transitions", "operators/loan_month_transitions.sql"),
    ("validate_loan_book", "operators/validate_loan_book.sql"),
)
_DEPENDS = {"transitions": ("staged_history",)}
# Files that only define a shared view, not a query of their own.
_VIEW_ONLY = {"operators/staged_book.sql", "operators/staged_history.sql", "operators/loan_month_transitions.sql"}


def _read(rel: str) -> str:
    return (_HERE / rel).read_text()


def names() -> list[str]:
    """Query names that have reference SQL."""
    out = []
    for folder in _FOLDERS:
        for p in sorted((_HERE / folder).glob("*.sql")):
            if f"{folder}/{p.name}" not in _VIEW_ONLY:
                out.append(p.stem)
    return out


def _uses(sql: str, view: str) -> bool:
    return re.search(rf"\b{view}\b", sql) is not None


def query_sql(name: str) -> str:
    """Self-contained SQL for `name` over the raw tables."""
    for folder in _FOLDERS:
        p = _HERE / folder / f"{name}.sql"
        if p.exists():
            return compose(p.read_text(), name)
    raise KeyError(name)


def compose(body: str, name: str = "") -> str:
    """`body` with the shared views it reads prepended as common table expressions."""
    needed = {v for v, _ in _SHARED if v != name and _uses(body, v)}
    for v in list(needed):
        needed.update(_DEPENDS.get(v, ()))
    ctes = [f"{v} AS (\n{_read(f)}\n)" for v, f in _SHARED if v in needed]
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM (\n" + body + "\n)"
