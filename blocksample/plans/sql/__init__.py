"""SQL (DuckDB dialect) stating what several jobs return.

Each file computes one job's result over the input tables registered as
views under their table names, with the job's default parameters.  The
tests run them with DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    """Text of ``<name>.sql`` from this folder."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
