"""Reference SQL: what each exact query returns, stated in plain SQL.

Each ``<name>.sql`` file computes, over tables registered under their own names
(``dose_records``, ``run_timings``), the same rows as the job of that name. They
are written for DuckDB and serve as an independent statement of the result that
tests compare the Spark jobs with.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text for ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
