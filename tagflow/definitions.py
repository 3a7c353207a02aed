"""Reference SQL definitions of the jobs' results, for documentation and tests."""

from importlib.resources import files


def get_sql_definitions() -> dict[str, str]:
    """Return the reference DuckDB queries over the input tables, keyed by job name."""
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for package in ("tagflow.plans", "tagflow.streaming")
        for path in sorted(
            (files(package) / "sql").iterdir(), key=lambda path: path.name
        )
        if path.name.endswith(".sql")
    }
