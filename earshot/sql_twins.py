"""Plain SQL statements of what the jobs return, written for DuckDB.

Each lies in a ``sql`` folder beside its job. They say in a few lines what a job computes, and the
tests compare every job with its twin. A first line ``-- uses: a, b`` names the statements that a
twin builds on.
"""

from functools import cache
from pathlib import Path

USES_PREFIX = "-- uses:"


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    header = _load_statements()[name].partition("\n")[0]
    used = (
        header.removeprefix(USES_PREFIX).replace(",", " ").split()
        if header.startswith(USES_PREFIX)
        else []
    )
    return list(
        dict.fromkeys(
            [*(step for each in used for step in _resolve_dependencies(each)), name]
        )
    )


def has_sql_equivalent(name: str) -> bool:
    return name in _load_statements()


def build_equivalent_sql(name: str) -> str:
    """One self-contained query over the raw tables."""
    steps = ",\n".join(
        f"{step} AS (\n{_load_statements()[step]})"
        for step in _resolve_dependencies(name)
    )
    return f"WITH {steps}\nSELECT * FROM {name}"
