"""DuckDB reference queries that define each pipeline's expected result independently of Spark.

Each query is stored next to its pipeline, in a file of the same name. It may start with ``-- uses: a, b`` to
include those files as common table expressions; ``shared/`` contains the decoders included that way.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def list_statement_names() -> set[str]:
    return set(_files())


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement over views named after the input tables."""
    *dependencies, _ = _resolve_dependencies(name)
    ctes = ",\n".join(
        f"{dep} AS MATERIALIZED (\n{_files()[dep].read_text()})" for dep in dependencies
    )
    body = _files()[name].read_text()
    return f"WITH {ctes}\nSELECT * FROM (\n{body})" if dependencies else body


def _resolve_dependencies(name: str) -> list[str]:
    header = _files()[name].read_text().partition("\n")[0]
    direct_deps = (
        header.removeprefix(_DEPENDENCY_PREFIX).split(",")
        if header.startswith(_DEPENDENCY_PREFIX)
        else []
    )
    return [
        *dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in _resolve_dependencies(direct_dep.strip())
        ),
        name,
    ]
