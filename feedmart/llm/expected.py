"""Reference DuckDB SQL for the corpus queries, used by tests to compute expected results."""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def expected_sql(query: Callable) -> str:
    """Load the reference SQL for ``query``. It reads from views named after the corpus tables."""
    package = query.__module__.rpartition(".")[0]
    return (
        resources.files(package)
        .joinpath("sql", f"{query.__name__}.sql")
        .read_text("utf-8")
    )
