"""Reference SQL definitions of the query results.

Each query whose result can be specified exactly has a `.sql` file of the same name next to its
code, written in the DuckDB dialect against the original source table names. The files favor
readability over scalability, and the tests validate the queries against them. A first line such as
`-- uses: current_orders, items_in_force` declares other files that the statement reads as tables,
and `${name}` inlines another file's full statement as a subquery.
"""

import re
from collections.abc import Iterator
from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


def has_definition(name: str) -> bool:
    return name in _load_statements()


def sql_definition(name: str) -> str:
    """Return a self-contained SQL statement for `name`, with its dependencies as CTEs."""
    ctes = (
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    statement = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return re.sub(r"\$\{(\w+)\}", lambda match: sql_definition(match[1]), statement)


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> Iterator[str]:
    first_line = _load_statements()[name].partition("\n")[0]
    if first_line.startswith(_USES_PREFIX):
        for dependency in first_line.removeprefix(_USES_PREFIX).split(","):
            yield from _resolve_dependencies(dependency.strip())
    yield name
