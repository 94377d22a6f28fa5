"""DuckDB reference SQL for the jobs whose result plain SQL can state.

Each ``<job>.sql`` file computes the job's result from the tables registered
as views under their names; the tests compare the Spark job with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every .sql file of this package."""
    out = {}
    for f in resources.files(__package__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return out
