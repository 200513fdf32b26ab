"""Load the reference SQL queries that define each job's expected output.

A job whose result can be expressed in SQL has a ``sql/<job>.sql`` file in its package. For
estimates and models, that folder provides the exact baselines they are evaluated against. The
queries use the DuckDB dialect, read views named after the input tables, and assume the job's
default parameters. As an independent check of the Spark code, they favour readability over scale.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_expected_sql(job: Callable, name: str | None = None) -> str | None:
    """Return the job's reference SQL, or query ``name`` from its folder; ``None`` if missing."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{name or job.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
