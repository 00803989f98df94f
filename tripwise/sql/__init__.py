"""Reference SQL (DuckDB dialect) stating what several queries return.

The tests compare each query with its statement here, run by DuckDB over
the same Parquet tables registered as views under their table names.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
