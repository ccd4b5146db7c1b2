"""DuckDB SQL that states the expected result of queries, one file each.

The SQL reads the input tables as views named after them and is used by
the tests to check the Spark jobs on small tables.
"""

from __future__ import annotations

from importlib import resources


def expected_sql_in(package: str) -> dict[str, str]:
    """Query name -> SQL text, for every ``<name>.sql`` file of a package."""
    out = {}
    for entry in resources.files(package).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))


def expected_sql() -> dict[str, str]:
    """Query name -> SQL text for the batch jobs."""
    return expected_sql_in(__name__)
