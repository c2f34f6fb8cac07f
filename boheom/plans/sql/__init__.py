"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named for the result it computes and reads the landed tables
as views of the same names. Tests compare the Spark job with it.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
