"""Reference DuckDB SQL that defines the expected result of each query.

Each statement is in a file named after its query, in the ``sql`` folder of the query's package.
It favours readability over speed, shares no code with the Spark job, and serves as the test
oracle. ``expected_relations.sql`` holds the CTEs that the statements share.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable


def has_expected_sql(query: Callable) -> bool:
    """Return whether ``query`` has reference SQL; samples, sketches and models cannot have any."""
    return _get_sql_file(query).is_file()


def expected_sql(query: Callable) -> str:
    """Return the DuckDB statement for ``query``, which reads views named after the raw tables."""
    return prepend_shared_ctes(_get_sql_file(query).read_text("utf-8"))


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs to make ``statement`` self-contained."""
    ctes = (
        resources.files(__package__)
        .joinpath("expected_relations.sql")
        .read_text("utf-8")
    )
    return f"{ctes}SELECT * FROM (\n{statement}\n)"


def _get_sql_file(query: Callable) -> Traversable:
    package = query.__module__.rpartition(".")[0]
    return resources.files(package).joinpath("sql", f"{query.__name__}.sql")
