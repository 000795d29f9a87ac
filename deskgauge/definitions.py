"""Reference SQL definitions of the query results.

Each package's ``sql`` directory holds straightforward reference queries, with explicit joins and
no optimization for scale. They use DuckDB's dialect and run over the tables in a data directory.
The tests compare the output of the Spark jobs against them.

A ``-- uses: first, second as other`` directive makes other definitions available as CTEs.
With ``as``, the alias shadows a table or definition in all subsequent entries. This lets records,
messages and CSV files share the same cleaning logic.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses:(.*)$", re.MULTILINE)


def resolve_definition(name: str) -> str:
    """Return the named definition as a self-contained SQL statement."""
    return with_definitions(_read_definition(name))


def with_definitions(
    statement: str, defined_names: frozenset[str] = frozenset()
) -> str:
    """Wrap a statement in CTEs for its dependencies, except unaliased ones in ``defined_names``."""
    ctes = []
    for entry in (
        entry for line in _USES_PATTERN.findall(statement) for entry in line.split(",")
    ):
        name, _, alias = entry.strip().partition(" as ")
        if alias or name not in defined_names:
            ctes.append(
                f"WITH {alias or name} AS (\n{with_definitions(_read_definition(name), defined_names)})"
            )
            defined_names |= {alias or name}
    for cte in reversed(ctes):
        statement = f"{cte}\nSELECT * FROM (\n{statement})"
    return statement


def _read_definition(name: str) -> str:
    (path,) = _PACKAGE.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")
