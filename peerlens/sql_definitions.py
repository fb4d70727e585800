"""Reference SQL definitions of the exact queries, in DuckDB's dialect.

Each is stored in a `sql` directory next to the Spark code it describes. They are written for clarity, not scale, and
the tests compare Spark results against them. A `-- uses: a, b` line declares dependencies on other definitions.
"""

import re
from functools import cache
from pathlib import Path

USES_PATTERN = re.compile(r"^-- uses:(.*)", re.MULTILINE)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def definition_names() -> list[str]:
    return sorted(_find_sql_files())


def definition(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies inlined as CTEs.

    A dependency of the form `after = provider_year over reloaded_raw` applies a definition to a different raw table.
    """
    ctes: dict[str, str] = {}
    _collect_ctes(name, ctes)
    return _build_cte_query(ctes, name)


def _collect_ctes(name: str, ctes: dict[str, str]) -> None:
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    for declaration in (
        entry for line in USES_PATTERN.findall(sql) for entry in line.split(",")
    ):
        match declaration.split():
            case [dependency]:
                _collect_ctes(dependency, ctes)
            case [alias, "=", dependency, "over", raw_table]:
                _collect_ctes(raw_table, ctes)
                nested_ctes = {"raw_service_lines": f"SELECT * FROM {raw_table}"}
                _collect_ctes(dependency, nested_ctes)
                ctes.setdefault(alias, _build_cte_query(nested_ctes, dependency))
            case _:
                raise ValueError(f"{name}.sql: cannot read the use {declaration!r}")
    ctes.setdefault(name, sql)


def _build_cte_query(ctes: dict[str, str], final_cte: str) -> str:
    return (
        "WITH "
        + ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
        + f"\nSELECT * FROM {final_cte}"
    )
