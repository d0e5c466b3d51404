"""Reference SQL queries for validating job outputs with DuckDB on small datasets.

Each query is a `.sql` file next to the job's code, named after its result, and reads the source
tables by name. It uses the most direct formulation, including pairwise joins, whereas the Spark code
is written to scale. A first line of `-- uses: a, b` declares the other queries that it depends on.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def list_reference_queries() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(_find_sql_files())


def load_reference_sql(name: str) -> str:
    """Return a reference query with its transitive dependencies prepended as common table expressions."""
    sql_files = _find_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = sql_files[cte_name].read_text(encoding="utf-8")
            if sql.startswith(_USES_DIRECTIVE):
                for dependency in (
                    sql.partition("\n")[0].removeprefix(_USES_DIRECTIVE).split(",")
                ):
                    add_cte(dependency.strip())
            ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
