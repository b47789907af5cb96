"""DuckDB SQL stating what a job returns, over the input tables as views.

Each ``<job>.sql`` file holds one SELECT for the job of that name; the tests run
it in DuckDB and compare its rows with the Spark job's.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
