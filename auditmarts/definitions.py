"""Load the reference SQL definitions (DuckDB dialect) stored alongside the Spark code.

A definition specifies the expected result and is not optimized for performance. It can declare dependencies
with a ``-- uses: first, second`` line; these are added to the returned statement as CTEs.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_definition(name: str) -> str:
    """Return the SQL definition for ``name`` as a self-contained statement."""
    return with_dependencies(_text(name))


def with_dependencies(statement: str) -> str:
    """Prepend the direct and transitive dependencies of ``statement`` as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for names in _USES_PATTERN.findall(sql):
            for name in names.split(", "):
                if name not in dependencies:
                    collect_dependencies(_text(name))
                    dependencies[name] = _text(name)

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _text(name: str) -> str:
    for path in _PACKAGE_DIR.glob(f"*/sql/{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise KeyError(f"no SQL definition is named {name}")
