"""Reference DuckDB SQL for each job with an exact result, used by tests to check the Spark output.

These queries favour readability over performance, and share no logic with the Spark code.
A first line `-- uses: a, b` declares other queries as dependencies, exposed as CTEs of those names.
"""

from importlib import resources


def build_query(name: str) -> str:
    """Build a self-contained query over the input tables that computes the result of job `name`."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_read_sql_file(cte)})" for cte in _parts(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def list_queries() -> list[str]:
    """Return the sorted names of the available queries."""
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def _read_sql_file(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _parts(name: str) -> list[str]:
    """Return `name` and its transitive dependencies in topological order."""
    first_line = _read_sql_file(name).partition("\n")[0]
    deps = (
        first_line.removeprefix("-- uses: ").split(", ")
        if "uses:" in first_line
        else []
    )
    return list(dict.fromkeys([*(cte for dep in deps for cte in _parts(dep)), name]))
