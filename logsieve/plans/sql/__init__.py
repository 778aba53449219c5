"""Reference SQL (DuckDB dialect) stating what some jobs return, over the input
tables registered as views under their names. Tests compare each job with its
statement."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The statement in ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have a reference statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
