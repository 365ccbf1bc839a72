"""Reference implementations of the queries in plain DuckDB SQL, used by the tests to compute expected results.

A query's reference SQL is ``sql/<query name>.sql`` in its package. It may use the shared definitions in this
package's own ``sql`` folder, such as ``starts``, which are prepended as common table expressions (CTEs).
"""

import re
from collections.abc import Callable
from importlib.resources import files

# Listed in dependency order: a CTE may reference the ones before it.
_CTE_NAMES = (
    "meeting_days",
    "typed_races",
    "typed_runners",
    "starts",
    "placings",
    "current_runners",
    "logged_failures",
    "feed_responses",
    "feed_runs",
    "fed_meetings",
    "fed_races",
    "listed_races",
    "page_runs",
)


def prepend_ctes(statement: str) -> str:
    """Prepend the shared CTEs that the statement references, directly or transitively."""
    ctes = []
    for cte_name in reversed(_CTE_NAMES):
        if re.search(rf"\b(FROM|JOIN) {cte_name}\b", " ".join([statement, *ctes])):
            cte_sql = (files("furlong") / "sql" / f"{cte_name}.sql").read_text(
                encoding="utf-8"
            )
            ctes.insert(0, f"{cte_name} AS (\n{cte_sql})")
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )


def get_expected_sql(query: Callable) -> str | None:
    """Return the self-contained reference SQL for a ``queries`` function, or None if it has no SQL equivalent."""
    path = files(query.__module__.rpartition(".")[0]) / "sql" / f"{query.__name__}.sql"
    return prepend_ctes(path.read_text(encoding="utf-8")) if path.is_file() else None
