"""Check SQL of the jobs whose result SQL can state exactly.

Each ``sql/<job>.sql`` file is DuckDB SQL over the landed tables registered
as views under their names; the tests compare each job with it.
"""

from __future__ import annotations

from importlib import resources


def oracle_names() -> list[str]:
    folder = resources.files("seriescast.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def oracle_sql(name: str) -> str:
    return resources.files("seriescast.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
