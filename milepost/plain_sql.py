"""Reference implementations of the jobs in plain SQL that DuckDB can run on the source tables.

Each ``sql/<name>.sql`` next to a job defines one result as simply as possible, ignoring
scalability, so that it can be read as a specification and compared with the job's output. A file
declares its dependencies on other files on a ``-- uses:`` line.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable

from milepost.rules import DEFAULT_RUN_TERM

_SQL_PACKAGES = ("milepost.plans", "milepost.streaming")
_USES_DIRECTIVE = "-- uses:"


def has_statement(name: str) -> bool:
    """Return whether a SQL file exists for the named result."""
    return _file(name) is not None


def build_statement(name: str, run_term: str = DEFAULT_RUN_TERM) -> str:
    """Build a standalone query for the named result, over views named after the source tables."""
    queries: dict[str, str] = {}
    _collect_dependencies(name, queries)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in queries.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}".replace(
        ":run_term", f"'{int(run_term)}'"
    )


def _collect_dependencies(name: str, queries: dict[str, str]) -> None:
    if name in queries:
        return
    if not has_statement(name):
        raise KeyError(f"no SQL states {name}")
    sql = _file(name).read_text()
    for line in sql.splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for dependency in line.removeprefix(_USES_DIRECTIVE).split():
                _collect_dependencies(dependency, queries)
    queries[name] = sql


def _file(name: str) -> Traversable | None:
    candidates = (files(package) / "sql" / f"{name}.sql" for package in _SQL_PACKAGES)
    return next((path for path in candidates if path.is_file()), None)
