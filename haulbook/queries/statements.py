"""Loader for the DuckDB reference statements in ``sql/``, each named after the query or shared step it implements.

The statements favor simplicity, including full pairwise joins, and are not intended to scale.
"""

from importlib import resources

_DEPENDENCY_PREFIX = "-- uses:"


def list_statement_names() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for file in (resources.files(__package__) / "sql").iterdir()
    )


def build_statement(name: str) -> str:
    """Build a standalone statement over the input tables, inlining its ``-- uses:`` header dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    ctes = {}
    if sql.startswith(_DEPENDENCY_PREFIX):
        dependencies, _, sql = sql.removeprefix(_DEPENDENCY_PREFIX).partition("\n")
        for dependency in dependencies.split(","):
            ctes |= _resolve_dependencies(dependency.strip())
    return ctes | {name: sql}
