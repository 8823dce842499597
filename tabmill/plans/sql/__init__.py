"""Reference SQL for the queries whose result plain SQL can state exactly.

Each ``<query>.sql`` file computes, over views named after the input tables,
what the Spark job of the same name returns; the tests run it on DuckDB and
compare.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
