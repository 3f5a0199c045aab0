"""Reference SQL (DuckDB dialect) stating what a query returns.

Each ``sql/<name>.sql`` file computes the result of the query of the same
name (or of another that returns the same) over views named after the tables; tests run both and compare them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the reference SQL for query ``name``.

    A file whose first line is ``-- after <file>`` goes on where that file ends.
    """
    folder = resources.files("tidewater.plans").joinpath("sql")
    text = folder.joinpath(f"{name}.sql").read_text()
    first, _, rest = text.partition("\n")
    return folder.joinpath(first.removeprefix("-- after ")).read_text() + rest if first.startswith("-- after ") else text
