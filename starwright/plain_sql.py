"""Reference SQL for validating a job's output against another engine.

A job's SQL is stored next to its code in `<job name>.sql`. It targets DuckDB in a UTC session,
reads from views named after the feeds, and favors simplicity over scalability. It may use the
common table expressions (CTEs) in any `shared.sql` in its own or a parent directory.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def plain_sql(job: Callable) -> str | None:
    """Return the job's reference SQL as one statement, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return (
        with_shared_ctes(path.read_text(encoding="utf-8"), path.parent)
        if path.exists()
        else None
    )


def with_shared_ctes(query: str, sql_dir: Path) -> str:
    """Wrap `query` with the shared CTEs from `sql_dir` and its parents within the package."""
    candidates = (
        directory / "shared.sql" for directory in (*reversed(sql_dir.parents), sql_dir)
    )
    cte_files = [
        file
        for file in candidates
        if file.is_relative_to(_PACKAGE_DIR) and file.exists()
    ]
    if not cte_files:
        return query
    ctes = ",\n".join(file.read_text(encoding="utf-8").strip() for file in cte_files)
    return f"WITH\n{ctes}\nSELECT * FROM (\n{query})"
