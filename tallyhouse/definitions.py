"""Reference SQL queries that define the jobs' expected results, in the DuckDB dialect.

Each ``NAME.sql`` is stored next to the job of the same name. The queries favour clear correctness
over performance; the tests compare the Spark jobs' output against them.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent
_SHARED_CTES_PATH = _PACKAGE / "plans" / "shared_terms.sql"


def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in _PACKAGE.rglob("*.sql") if path != _SHARED_CTES_PATH
    }


def list_sql_jobs() -> list[str]:
    """Return the sorted names of jobs that have an exact reference query."""
    return sorted(_find_sql_files())


def get_job_sql(job_name: str) -> str:
    """Return the job's reference SQL as a self-contained query over the input tables."""
    return with_shared_ctes(_find_sql_files()[job_name].read_text(encoding="utf-8"))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs, such as ``ballots``, to a query."""
    ctes = _SHARED_CTES_PATH.read_text(encoding="utf-8")
    return f"{ctes}SELECT * FROM (\n{query}\n)"
