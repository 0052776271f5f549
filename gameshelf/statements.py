"""Reference implementations of the jobs in DuckDB SQL.

Each ``.sql`` file sits next to the code it describes and reads the input tables as views. A
``-- uses: a, b as c`` directive declares the files or tables it depends on, with ``b`` aliased as
``c``. A ``-- nests: d`` directive includes files whose dependencies stay in their own scope. Tests
compare job output against these statements; the jobs never run them.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_NESTS_PATTERN = re.compile(r"^-- nests: (.+)$", re.MULTILINE)


def list_statement_names() -> set[str]:
    """Return the names of all SQL statements."""
    return set(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained query for the named statement."""
    return resolve_dependencies(_load_sql_files()[name])


def resolve_dependencies(query: str) -> str:
    """Return ``query`` with all of its dependencies included as CTEs."""
    ctes = _parts(query) | {"result": query}
    cte_definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM result"


def _parts(sql: str) -> dict[str, str]:
    """Return the SQL of each transitive dependency, keyed by name in topological order."""
    ctes = {
        name: build_statement(name)
        for line in _NESTS_PATTERN.findall(sql)
        for name in line.split(", ")
    }
    for reference in (
        reference
        for line in _USES_PATTERN.findall(sql)
        for reference in line.split(", ")
    ):
        dependency, _, alias = reference.partition(" as ")
        if dependency in _load_sql_files():
            ctes |= _parts(_load_sql_files()[dependency]) | {
                dependency: _load_sql_files()[dependency]
            }
        if alias:
            ctes[alias] = f"SELECT * FROM {dependency}"
    return ctes


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in files}
