"""DuckDB SQL specifications of each query's expected result, written independently of the Spark implementation.

The files live in the ``sql`` directory next to each query's code, and tests compare the two results. A file can
reference another as a table. A first line ``-- with a = b`` replaces ``a`` with ``b`` in the file and its dependencies.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(FROM|JOIN) (\w+)")
_SUBSTITUTION_PATTERN = re.compile(r"^-- with (\w+) = (\w+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def has_specification(name: str) -> bool:
    """Return whether a specification with this name exists."""
    return name in _load_sql_files()


def build_specification_sql(name: str) -> str:
    """Build a single SQL statement over the source tables, with the specification's dependencies as CTEs."""
    aliases: dict[str, str] = {}

    def resolve_table(table: str, substitutions: dict[str, str]) -> str:
        if table in substitutions:
            return resolve_table(substitutions[table], {})
        if not has_specification(table):
            return table
        substitutions = substitutions | dict(
            _SUBSTITUTION_PATTERN.findall(_load_sql_files()[table])
        )
        body = _TABLE_REFERENCE_PATTERN.sub(
            lambda match: f"{match[1]} {resolve_table(match[2], substitutions)}",
            _load_sql_files()[table],
        )
        return aliases.setdefault(body, f"{table}_{len(aliases)}")

    result_alias = resolve_table(name, {})
    ctes = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{body})" for body, alias in aliases.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {result_alias}"
