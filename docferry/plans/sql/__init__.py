"""Reference SQL for jobs whose result plain SQL can state (DuckDB dialect).

Each file computes, over the export tables registered as views under their
own names, what the job of the same name returns with its default
parameters. The test suite runs both and compares the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
