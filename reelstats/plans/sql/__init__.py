"""DuckDB statements stating what some analyses return, used to test them.

Each file is named for the result it computes and reads the tables as views
named ``ratings``, ``rating_lines``, ``movies``, ``users`` and ``occupations``.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the statement ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all statements in this folder."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )
