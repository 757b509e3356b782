"""Reference SQL for validating query results with DuckDB.

Each query's spec is the file `<query>.sql` in its package. It references source tables by name and
may start with a directive such as `-- uses: a, b as c` to include other statements as CTEs. Here `b`
is substituted for `c`, including in the statements listed after it.
"""

from collections.abc import Iterable
from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


def read_statements(paths: Iterable[Path]) -> dict[str, str]:
    return {path.stem: path.read_text("utf-8") for path in paths}


@cache
def library_statements() -> dict[str, str]:
    return read_statements(Path(__file__).parent.glob("*/*.sql"))


def has_spec(query: str) -> bool:
    """Return whether the query has a SQL spec. Estimates and most fitted models cannot be specified in SQL."""
    return query in library_statements()


def spec_sql(query: str, statements: dict[str, str] | None = None) -> str:
    """Build a self-contained DuckDB statement for the query, with its dependencies as CTEs."""
    statements = statements or library_statements()
    ctes: dict[str, str] = {}

    def add_dependencies(statement: str) -> None:
        first_line = statement.partition("\n")[0]
        for dep in (
            first_line.removeprefix(_USES_PREFIX).split(",")
            if first_line.startswith(_USES_PREFIX)
            else ()
        ):
            source, _, alias = dep.strip().partition(" as ")
            if (alias or source) not in ctes:
                add_dependencies(statements[source])
                ctes[alias or source] = statements[source]

    add_dependencies(statements[query])
    if not ctes:
        return statements[query]
    definitions = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{statements[query]})"
