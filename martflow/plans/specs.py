"""Load the DuckDB SQL files that specify each job's expected output."""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def read_sql_spec(job: Callable) -> str | None:
    """Read the SQL file named after ``job`` from its module's directory.

    Return ``None`` if there is no such file, as for jobs whose output cannot be expressed in SQL.
    """
    spec_file = files(job.__module__) / f"{job.__name__}.sql"
    return spec_file.read_text(encoding="utf-8") if spec_file.is_file() else None
