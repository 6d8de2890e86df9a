"""Reference DuckDB queries for cross-checking job results, stored next to the job modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def has_sql(job: Callable) -> bool:
    """Return whether the job has a reference SQL file."""
    return _sql_path(job).is_file()


def read_job_sql(job: Callable) -> str:
    """Read a job's reference SQL, which queries views named after the standard tables."""
    return _sql_path(job).read_text(encoding="utf-8")


def _sql_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
