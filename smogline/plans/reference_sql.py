"""Reference SQL (DuckDB dialect) stating what some queries return, used to test them.

Each statement reads the stored tables registered as views under their names and
lives in ``sql/<query>.sql`` beside the query code.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    folder = resources.files("smogline.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    return (resources.files("smogline.plans") / "sql" / f"{name}.sql").read_text()
