"""DuckDB reference queries that define the expected output of each job in tests.

Each query is stored next to its job as ``<name>.sql`` and reads the raw tables by name. A
``-- uses: a, b`` line declares other queries that it selects from.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def has_statement(name: str) -> bool:
    return name in _files()


def build_statement(name: str) -> str:
    """Build self-contained SQL for the named query, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_read_sql(cte)})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    directives = [
        line
        for line in _read_sql(name).splitlines()
        if line.startswith(_USES_DIRECTIVE)
    ]
    direct_deps = [
        dep.strip()
        for line in directives
        for dep in line.removeprefix(_USES_DIRECTIVE).split(",")
    ]
    return list(
        dict.fromkeys(
            [*(cte for dep in direct_deps for cte in _resolve_dependencies(dep)), name]
        )
    )


def _read_sql(name: str) -> str:
    if not has_statement(name):
        raise KeyError(f"no SQL statement named {name}")
    return _files()[name].read_text(encoding="utf-8")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
