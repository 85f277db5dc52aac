"""End-to-end CLI tests, from landing bucket files to SQL query results."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedmart import cli
from feedmart.workspace import unique_name

pytestmark = pytest.mark.usefixtures("spark")


def run(*args: object, **options: object) -> None:
    option_args = [
        f"--{name.replace('_', '-')}={value}" for name, value in options.items()
    ]
    cli.main([*map(str, args), *option_args])


def answer(*args: object, root: Path, **options: object) -> list[dict]:
    output_path = root.parent / unique_name("answer")
    run(*args, root=root, output=output_path, **options)
    return pq.read_table(output_path).to_pylist()


def totals(root: Path, *flags: str) -> list[dict]:
    script = root.parent / "totals.sql"
    script.write_text(
        "SELECT client_name, top_client_ind, total_value FROM fact_summ"
        " JOIN fact_detail USING (client_id) JOIN dim_clients USING (client_id)"
        " WHERE client_id = :client"
    )
    options = {"database": unique_name("test"), "parameter": "client=007"}
    return answer("sql", script, *flags, root=root, **options)


EXPECTED_ROWS = [{"client_name": "Arc", "top_client_ind": "Y", "total_value": 100}]


def test_query_command_prints_results(awkward_dir, capsys):
    run("query", "csv_header_check", awkward_dir)
    assert "reordered" in capsys.readouterr().out
