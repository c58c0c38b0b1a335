"""Reference SQL definitions of the built-in queries, not optimised for scale.

They document the queries and serve as an independent test oracle. A file whose first line is
`-- uses: a, b` can select from the results of `a.sql` and `b.sql` as CTEs with those names.
"""

from collections.abc import Iterator
from importlib import resources

_USES_DIRECTIVE = "-- uses:"


def list_definition_names() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for file in _folder().iterdir()
        if file.name.endswith(".sql")
    )


def load_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement over the input tables, inlining dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql_file(cte_name)})"
        for cte_name in dict.fromkeys(_steps(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _steps(name: str) -> Iterator[str]:
    header = _read_sql_file(name).partition("\n")[0]
    if header.startswith(_USES_DIRECTIVE):
        for dependency in header.removeprefix(_USES_DIRECTIVE).split(","):
            yield from _steps(dependency.strip())
    yield name


def _read_sql_file(name: str) -> str:
    return (_folder() / f"{name}.sql").read_text(encoding="utf-8")


def _folder():
    return resources.files(__package__) / "sql"
