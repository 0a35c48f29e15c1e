"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file beside this module is a query over the landed
tables, registered as views under their own names. A file may start with
``-- with: a, b``: the named files are then prepended as common table
expressions, after their own dependencies. Tests run these queries in DuckDB
and compare them with the Spark jobs.
"""

from __future__ import annotations

from functools import cache
from importlib import resources

_PACKAGE = "marketprep.plans"


@cache
def _text(name: str) -> str:
    return resources.files(_PACKAGE).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _deps(name: str) -> list[str]:
    first = _text(name).lstrip().splitlines()[0] if _text(name).strip() else ""
    if first.startswith("-- with:"):
        return [d.strip() for d in first[len("-- with:"):].split(",") if d.strip()]
    return []


def _body(name: str) -> str:
    return "\n".join(line for line in _text(name).splitlines() if not line.startswith("-- with:")).strip().rstrip(";")


def reference_sql(name: str) -> str:
    """The self-contained query for ``name``, with its dependencies as CTEs."""
    order: list[str] = []

    def visit(n: str) -> None:
        for d in _deps(n):
            visit(d)
        if n not in order:
            order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_body(n)}\n)" for n in order[:-1]]
    main = _body(name)
    if not ctes:
        return main + "\n"
    if main[:5].upper() == "WITH ":
        return f"WITH {', '.join(ctes)},\n{main[5:]}\n"
    return f"WITH {', '.join(ctes)}\n{main}\n"


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(_PACKAGE).iterdir() if p.name.endswith(".sql"))
